"""Personal data in plain sight and in disguise, at its place in the source text.

Plain e-mail addresses, IP addresses, card and phone numbers are found by
pattern.  A transducer then rewrites disguises (look-alike letters, spelled
digits, "at" and "dot") and notes where each rewritten sign comes from, so what
the same patterns find in the rewritten text is reported at its source place.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from tablework.llm.common import extended

KINDS = ("email", "ip", "card", "phone")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a run of digits either matches from its start or not at all
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters and signs of other scripts that look like the Latin letter, digit or sign after them.
LOOKALIKES = {
    "а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "ѕ": "s", "ј": "j", "һ": "h",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ν": "v", "ι": "i", "κ": "k", "Α": "A", "Β": "B", "Ε": "E", "Ο": "O",
    "＠": "@", "﹫": "@", "．": ".", "。": ".", "․": ".", "＋": "+", "－": "-", "‐": "-", "‑": "-",
} | {chr(0xFF10 + n): str(n) for n in range(10)} | {
    chr(first + n): chr(latin + n) for first, latin in ((0xFF21, 0x41), (0xFF41, 0x61)) for n in range(26)}
_LOOKALIKE = re.compile("[" + "".join(LOOKALIKES) + "]")
_PLAIN = str.maketrans(LOOKALIKES)

DIGITS = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT = "(?:" + "|".join(DIGITS) + ")"
_NUMBER = rf"(?:{_DIGIT}|[0-9]++)"
_NEXT = rf"(?:[\x20,.()-]+(?:(?:dot|point)[\x20,-]+)?{_NUMBER})"
#: Digits in a row, spelled or written, perhaps after "plus" and with "dot" between them.
_SPELLED = re.compile(rf"\b(?:plus[\x20,-]+{_NUMBER}{_NEXT}*|{_NUMBER}{_NEXT}+)\b", re.I)
_SPELLED_HINT = re.compile(rf"\b(?:{_DIGIT}|plus|point|dot)\b", re.I)
_SPELLED_PART = re.compile(rf"(?P<word>{_DIGIT}|plus|(?P<dot>dot|point))|[0-9]+", re.I)
_DOT = r"(?:\s*[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*|\s+dot\s+)"
_LABEL = "[A-Za-z0-9-]++"
#: Words after "dot" that begin a sentence's next part and end no host name.
_NO_ENDING = "(?!(?:the|and|that|this|these|with|for|you|they|she|was|were|are|but|not|his|her|all|has|had|have|from|then|when|there)\\b)"
#: Ends of host names in plain sight that tell a bare "at" of an address from one in a sentence.
ENDINGS = "com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|it|nl|ch|at|us|ca|au|jp|cn|in|br|ru|dev|ai|app|pl|se"
#: Words before a bare "at" that say where something is: "more at example.com" is no address.
PLACED = "look looks looked looking more available found hosted us me them online site website page".split()
#: "[at]" anywhere between words; a bare "at" only before a host name, which has a disguised dot or a known ending.
_SIGN = re.compile(
    rf"(?<=[A-Za-z0-9])(?:(?P<at>\s*[(\[{{<]\s*(?:at|@)\s*[)\]}}>]\s*|"
    + "".join(rf"(?<!(?<![A-Za-z0-9._%+-]){word})" for word in PLACED)
    + rf"\s+at\s+(?!www\.|(?:the|an?|this|that|each|every)\s)"
    rf"(?=(?:{_LABEL}(?:{_DOT}|\.))*?{_LABEL}(?:{_DOT}{_NO_ENDING}[A-Za-z]{{2,}}|\.(?:{ENDINGS}))\b)"
    rf"(?=(?P<host>{_LABEL}(?:(?:{_DOT}|\.){_LABEL})++)(?![\w%+@])))|{_DOT})(?=[A-Za-z0-9])",
    re.I)
#: What tells that the word before a bare "at" and a host in plain sight is a mailbox and not part of a sentence:
#: a sign in it that words don't have, a disguised dot before it, or talk of mail shortly before.
_MAILBOX = re.compile(
    r"(?<![A-Za-z0-9._%+-])(?=[A-Za-z]*[0-9._%+-])[A-Za-z0-9._%+-]+$|\bdot\s+[A-Za-z0-9._%+-]+$"
    r"|(?:mail|contact|write|reach|address|send)\b[^\n]{0,30}$", re.I)
#: Every text with a ``_SIGN`` has one of these, which are faster to look for.
_SIGN_HINT = re.compile(r"dot|[(\[{<]\s*(?:at|@|\.)|\sat\s+[a-z0-9-]+\.", re.I)

Span = tuple[int, int]


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    total = 0
    for n, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + n % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Source spans of each kind, leftmost first; a match that fails its check is passed over whole."""
    digits = lambda m: "".join(c for c in m[0] if "0" <= c <= "9")
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") < 256 for p in m[0].split("."))],
        "card": [m.span() for m in CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and _luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15] if "+" in text else [],
    }


def _numbers(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits that write spelled digits as digits, and close the gaps between those of one number."""
    for run in _SPELLED.finditer(text):
        parts = list(_SPELLED_PART.finditer(text, *run.span()))
        if not any(p["word"] for p in parts):
            continue
        dotted = any(p["dot"] for p in parts)
        for part, after in zip(parts, [*parts[1:], None]):
            if part["word"]:
                word = part[0].lower()
                yield *part.span(), {"plus": "+", "dot": ".", "point": "."}.get(word) or DIGITS[word]
            if after and (part["word"] or after["word"]) and not text[part.end():after.start()].strip(" ,-"):
                # a written number keeps its distance, unless dots join the parts
                joined = dotted or (part["word"] and after["word"]) or part[0].lower() == "plus"
                yield part.end(), after.start(), "" if joined else " "


def _signs(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits that write "at" and "dot" as signs, last first."""
    taken = -1
    for m in reversed(list(_SIGN.finditer(text))):
        # what looks like the host of a bare "at" is a name if the next sign is an "at", too
        if m["host"] and (m.end("host") == taken or text[m.end("host"):m.end("host") + 1] == "@"):
            continue
        bare = m["host"] and not re.search(_DOT, m["host"], re.I)
        if bare and not _MAILBOX.search(text, max(0, m.start() - 80), m.start()):
            continue
        if m["at"]:
            taken = m.start()
        yield m.start(), m.end(), "@" if m["at"] else "."


class Rewritten:
    """A text without disguises, which knows the source place of each of its signs."""

    def __init__(self, text: str):
        plain = text if text.isascii() or not _LOOKALIKE.search(text) else text.translate(_PLAIN)
        edits = list(_numbers(plain)) if _SPELLED_HINT.search(plain) else []
        if _SIGN_HINT.search(plain):
            taken = {start for start, _, _ in edits}
            edits += [(start, end, sign) for start, end, sign in _signs(plain) if taken.isdisjoint(range(start, end))]
        self.changed = plain is not text or bool(edits)
        # parts of the new text: where each begins, and the source span it stands for
        self.starts, self.sources, parts, at, size = [], [], [], 0, 0
        for start, end, new in [*sorted(edits), (len(plain), len(plain), "")]:
            for source, piece in (((at, start), plain[at:start]), ((start, end), new)):
                if piece:
                    self.starts.append(size)
                    self.sources.append((*source, len(piece) == source[1] - source[0]))
                    parts.append(piece)
                    size += len(piece)
            at = end
        self.text = "".join(parts)

    def source(self, start: int, end: int) -> Span:
        """Source span of the signs from ``start`` up to ``end`` of the new text."""
        def place(n: int) -> Span:
            part = bisect_right(self.starts, n) - 1
            first, last, same = self.sources[part]
            return (first + n - self.starts[part], first + n - self.starts[part] + 1) if same else (first, last)

        return place(start)[0], place(end - 1)[1]


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was disguised, of all personal data in ``text``, by kind and start.

    Part of a disguised identifier can be one in plain sight: then both are reported.
    """
    base = plain_spans(text)
    found = [(kind, *span, False) for kind in KINDS for span in base[kind]]
    rewritten = Rewritten(text)
    if rewritten.changed:
        for kind, spans in plain_spans(rewritten.text).items():
            for start, end in spans:
                a, b = rewritten.source(start, end)
                hidden = text[a:b] != rewritten.text[start:end]
                # plain spans don't overlap, so only the last one that begins by then can hold this one
                before = bisect_right(base[kind], a, key=lambda span: span[0])
                if hidden and not (before and b <= base[kind][before - 1][1]):
                    found.append((kind, a, b, True))
        found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return found


SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()),
    StructField("disguised", BooleanType())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, with the ``spans`` found in it (code points, end exclusive).

    NULL and empty texts have no spans; a ``spans`` column that ``docs`` has is
    replaced.  Repeated rows give the same spans.
    """
    others = [c for c in docs.columns if c not in ("text", "spans")]
    schema = extended(docs.select(others).schema, "spans", SPANS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in SPANS.elementType.fields]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
        for batch in batches:
            found = [[dict(zip(names, span)) for span in find_spans(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(found, kind)], [*others, "spans"])

    return docs.select(*others, "text").mapInArrow(scan, schema)
