"""Token ids in compact files, coded by an adaptive model and asymmetric numeral systems.

A block of ids is cut into lanes of equal length that advance side by side and
share one model.  The model mixes three predictions of the next id: the one that
followed the last two ids before, the one that followed the last id, and the
frequencies so far.  How often the first two have been right at the same
confidence decides their weight.  Every block starts with a fresh model and
carries a checksum, so it can be read, or found damaged, alone.

A file is a row of records, each a 4-byte length, that many bytes and a line
break.  A record holds whole documents: a table of their ids and lengths, then
the coded block of their tokens.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm.bpe import Runs, byte_letters, in_slices
from tablework.llm.common import stored

#: ``cut_latin`` holds for these letters: up to U+024F, but for three whose lower case lies beyond.
BEYOND_LATIN = re.compile(r"[^\u0000-\u012F\u0131-\u0239\u023B-\u023D\u023F-\u024F]")
_LETTER, _DIGIT, _SIGN, _SPACE = range(4)
_KINDS = np.array([
    _SPACE if c in "\t\n\v\f\r \x85\xA0" else _LETTER if c.isalpha() else _DIGIT if c.isnumeric() else _SIGN
    for c in map(chr, range(0x800))], np.uint8)
LANE = 512
#: Ids after which a record is closed; a longer document has a record of its own.
RECORD_IDS = 1 << 21
_NO_ID = -(1 << 63)
_HEAD = struct.Struct("<4sIIQQI")
_FULL, _WORD = np.uint64(1 << 32), np.uint64(32)


class Model:
    """Predictions for all lanes of a block; the same steps rebuild it when decoding.

    An id's part of the whole, which is 2 to the power of 32, depends on who foresaw
    it.  The guess after two ids has the first part, the guess after one id a part
    of what is left, and the frequencies divide the rest.  All tables are whole
    numbers, so every machine gets the same ones.
    """

    PAIRS = 1 << 18
    REFRESH = 16
    #: How a guess's level changes, first for wrong guesses of each level, then for right ones.
    CHANGES = np.array([-(n + 1 >> 1) for n in range(16)] + [1] * 15 + [0])

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.zeros(vocabulary, np.int64)
        self.bits = max(20, vocabulary.bit_length() + 4)  # the frequencies add up to two to this power at most
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        # for order 1 and 2, what each context was followed by: 16 times that id, plus how well that held
        self.guesses = np.zeros(vocabulary, np.int64), np.zeros(self.PAIRS, np.int64)
        self.misses_hits = np.tile(np.repeat([3, 1], 16), (2, 1))
        self.steps = 0
        self.seen: list[np.ndarray] = []  # ids since the last refresh
        self.refresh()

    def refresh(self) -> None:
        vocabulary = len(self.counts)
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=vocabulary)
            self.seen = []
        widths = 1 + self.counts * ((1 << self.bits) - vocabulary) // max(1, self.counts.sum())
        self.upto, self.widths, self.owners = (np.cumsum(widths) - widths).astype(np.uint32), widths.astype(np.uint32), None
        misses, hits = self.misses_hits[:, :16], self.misses_hits[:, 16:]
        one, two = np.clip((hits << 16) // (hits + misses), 64, 64000)
        # parts for each level of both guesses, first for different guesses, then for equal ones
        one, two = np.broadcast_arrays(one, two[:, None])
        one, two = np.stack([one, 0 * one]), np.stack([two, np.maximum(one, two)])
        most = (1 << 32) - (4 << self.bits)
        two = most * two >> 16
        both = two + ((most - two) * one >> 16)
        self.parts = [x.ravel().astype(np.uint32) for x in (two, both, (1 << 32) - both >> self.bits)]

    def predict(self, lanes: int) -> None:
        """Find the parts of both guesses and one slot of the rest, for the first ``lanes``."""
        last, before = self.last[:lanes], self.before[:lanes]
        pair = last.astype(np.uint32) * np.uint32(40503) ^ before.astype(np.uint32) * np.uint32(2654435761)
        self.places = last, (pair & np.uint32(self.PAIRS - 1)).astype(np.int64)
        self.held = [guesses[place] for guesses, place in zip(self.guesses, self.places)]
        self.levels = one, two = [held & 15 for held in self.held]
        self.said = [held >> 4 for held in self.held]
        case = one + (two << 4) + ((self.said[0] == self.said[1]).astype(np.int64) << 8)
        self.two, self.both, self.slot = (part[case] for part in self.parts)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the part that stands for each id."""
        self.right = [said == ids for said in self.said]
        start, width = self.both + self.slot * self.upto[ids], self.slot * self.widths[ids]
        one, two = map(np.flatnonzero, self.right)
        start[one], width[one] = self.two[one], self.both[one] - self.two[one]
        start[two], width[two] = 0, self.two[two]
        return start, width

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose part holds each value."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(len(self.counts), dtype=np.min_scalar_type(len(self.counts))), self.widths)
        # damaged data may point anywhere
        ids = self.owners[np.minimum((value - self.both) // self.slot, np.uint32(len(self.owners) - 1))].astype(np.int64)
        for said, part in zip(self.said, (self.both, self.two)):
            guessed = np.flatnonzero(value < part)
            ids[guessed] = said[guessed]
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids of this step, after ``interval``."""
        for k, (held, level, right) in enumerate(zip(self.held, self.levels, self.right)):
            case = level + (right.astype(np.int64) << 4)
            self.misses_hits[k] += np.bincount(case, minlength=32)
            self.guesses[k][self.places[k]] = np.where(case == 0, ids << 4, held + self.CHANGES[case])
        self.seen.append(ids)
        self.before[:len(ids)], self.last[:len(ids)] = self.last[:len(ids)], ids
        self.steps += 1
        if self.steps < self.REFRESH or self.steps % self.REFRESH == 0:
            self.refresh()


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """The ids (each below ``vocabulary``) as one block of bytes."""
    n = len(ids)
    lanes = -(-n // LANE)
    model, parts, words = Model(vocabulary, lanes), [], []
    short = n - (lanes - 1) * LANE  # length of the last lane
    table = np.append(ids.astype(np.int64), np.zeros(lanes * LANE - n, np.int64)).reshape(lanes, LANE).T.copy()
    for step in range(min(n, LANE)):
        now = table[step, :lanes if step < short else lanes - 1]
        model.predict(len(now))
        parts.append(model.interval(now))
        model.learn(now)
    # the last id goes in first, as the decoder takes out first what went in last
    state = np.full(lanes, 1 << 32, np.uint64)
    for start, width in reversed(parts):
        now, width = state[:len(width)], width.astype(np.uint64)
        full = np.flatnonzero(now >> _WORD >= width)
        words.append(now[full].astype("<u4"))
        now[full] >>= _WORD
        times = now // width
        now += (times << _WORD) - times * width + start
    stream = b"".join([state.astype("<u8").tobytes(), *(x.tobytes() for x in reversed(words))])
    return _HEAD.pack(b"ids2", vocabulary, lanes, n, len(stream), zlib.crc32(ids.astype("<u4"))) + stream


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block; fails if they don't match its checksum."""
    magic, vocabulary, lanes, n, size, check = _HEAD.unpack_from(data)
    if magic != b"ids2":
        raise ValueError("not a block of token ids")
    state = np.frombuffer(data, "<u8", lanes, _HEAD.size).astype(np.uint64)
    stream, at = np.frombuffer(data, "<u4", size // 4 - 2 * lanes, _HEAD.size + 8 * lanes), 0
    model, short = Model(vocabulary, lanes), n - (lanes - 1) * LANE
    table = np.zeros((LANE, lanes), np.int64)
    for step in range(min(n, LANE)):
        now = state[:lanes if step < short else lanes - 1]
        model.predict(len(now))
        value = now.astype(np.uint32)
        table[step, :len(now)] = ids = model.find(value)
        start, width = model.interval(ids)
        now >>= _WORD
        now *= width
        now += value - start
        empty = np.flatnonzero(now < _FULL)
        words = stream[at:at + len(empty)]
        if len(words) < len(empty):
            break  # damaged
        now[empty] = now[empty] << _WORD | words
        at += len(empty)
        model.learn(ids)
    ids = table.T.ravel()[:n].astype("<u4")
    if zlib.crc32(ids) != check:
        raise ValueError("a block of token ids is damaged")
    return ids


def cut_latin(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in which the word vocabulary's tokenizer looks for tokens, and how many each text has.

    A piece is a run of letters or of other signs, a single digit, or an ending such as 's after an apostrophe.
    """
    whole = pa.array([t.lower() + "  " for t in texts], pa.string())  # the spaces part the texts
    _, offsets, data = whole.buffers()
    bounds, signs = np.frombuffer(offsets, np.int32, len(texts) + 1), np.frombuffer(data, np.uint8)
    signs = signs[:bounds[-1]]
    kinds = _KINDS[signs]
    wide = np.flatnonzero(signs >= 0xC0)  # letters of two bytes
    kinds[wide] = kinds[wide + 1] = _KINDS[(signs[wide] & 31).astype(np.int64) << 6 | signs[wide + 1] & 63]
    first = kinds == _DIGIT
    first[1:] |= kinds[1:] != kinds[:-1]
    first[:1] = True
    first[wide + 1] = False
    quotes = np.flatnonzero(first & (signs == ord("'")))
    quotes = quotes[kinds[quotes + 1] == _LETTER]
    one, two = signs[quotes + 1], signs[quotes + 1].astype(np.int64) << 8 | signs[quotes + 2]
    ending = np.where(np.isin(one, list(b"stmd")), 1, 2 * np.isin(two, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")]))
    quotes, ending = quotes[ending > 0], ending[ending > 0]
    first[quotes + 1], first[quotes + 1 + ending] = False, True
    starts = np.flatnonzero(first)
    runs = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(signs)).astype(np.int32)), data)
    filled = np.flatnonzero(kinds[starts] != _SPACE)
    coded = runs.dictionary_encode()
    pieces = pa.DictionaryArray.from_arrays(coded.indices.to_numpy()[filled], coded.dictionary)
    return pieces, np.diff(np.searchsorted(starts[filled], bounds))


class WordTokens:
    """Token ids by the ``tokenizers`` library, which is asked once for each distinct piece of text.

    The vocabulary file must have the parts of the one that ``cut_latin`` belongs to:
    lower case, these pieces, and tokens that don't span two of them.
    """

    def __init__(self, saved: str, remembered: int = 900_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.remembered = Tokenizer.from_str(saved), remembered
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = self.tokenizer.get_vocab_size()
        special = {n: t.content for n, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = [*special.values()]
        self.cut = re.compile("|".join(map(re.escape, self.special)).join("()"))
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.last = np.zeros(self.vocabulary, bool)  # tokens that end a piece
        self.last[[n for t, n in self.tokenizer.get_vocab().items() if n in special or t.endswith("</w>")]] = True
        # from here on it gets pieces, with a space between them
        self.normalizer, self.cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = None, pre_tokenizers.Split(" ", "removed")
        self.forget()

    def forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict(count().__next__)  # numbers the pieces as they come
        self.tokens = Runs(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def is_latin(self, text: str) -> bool:
        """Whether ``cut_latin`` cuts ``text`` as the tokenizer does."""
        return (text.isascii() or not BEYOND_LATIN.search(text)) and not any(x in text for x in self.special)

    def pieces(self, text: str) -> list[str]:
        """What the tokenizer cuts any other ``text`` into before it looks for tokens."""
        found = []
        for n, part in enumerate(self.cut.split(text) if self.special else [text]):
            if n % 2:  # a special token
                found.append(part)
            elif part:
                # other scripts have letters that combine, or whose lower case depends on their place
                part = self.normalizer.normalize_str(part)
                found += [part[a:b] for _, (a, b) in self.cutter.pre_tokenize_str(part)]
        return found

    def ask(self, pieces: list[str]) -> Runs:
        """Tokens of each piece."""
        found = [np.zeros(0, np.int64)]
        for some in batched(pieces, 5000):
            spelled = [p if p.isascii() and p.isalnum() else "".join(map(self.letters.__getitem__, p.encode())) for p in some]
            found += [np.array(x.ids, np.int64) for x in self.tokenizer.encode_batch_fast([" ".join(spelled)], add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.flatnonzero(self.last[ids])
        if len(ends) != len(pieces):
            raise ValueError("the vocabulary lacks tokens that end a piece of text")
        return Runs(ids, np.diff(ends, prepend=-1))

    def numbers(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: list[str]) -> Runs:
        """Ids of every text."""
        if len(self.known) > self.remembered:
            self.forget()
        before, latin = len(self.known), np.fromiter(map(self.is_latin, texts), bool, len(texts))
        cut, counts = cut_latin([t for t, plain in zip(texts, latin) if plain])
        which = self.numbers(cut.dictionary.to_numpy(zero_copy_only=False))[cut.indices.to_numpy()]
        if not latin.all():
            others = [self.pieces(t) for t, plain in zip(texts, latin) if not plain]
            which = np.append(which, self.numbers([*chain.from_iterable(others)]))
            places = np.argsort(np.argsort(~latin, kind="stable"))
            laid = Runs(which, np.append(counts, [*map(len, others)]).astype(np.int64)).take(places)
            which, counts = laid.flat, laid.sizes
        new = list(islice(reversed(self.known), len(self.known) - before))
        self.tokens += self.ask(new[::-1])
        return self.tokens.take(which).joined(counts)


@lru_cache(maxsize=1)
def word_tokens(saved: str) -> WordTokens:
    """The tokenizer of this process, which keeps what it knows from task to task."""
    return WordTokens(saved)


def _record(doc_ids: list[np.ndarray], sizes: list[np.ndarray], ids: list[np.ndarray], vocabulary: int) -> bytes:
    docs = zlib.compress(np.stack([np.concatenate(doc_ids), np.concatenate(sizes)]).astype("<i8").tobytes())
    data = struct.pack("<I", len(docs)) + docs + encode_block(np.concatenate(ids), vocabulary)
    return struct.pack("<I", len(data)) + data


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``text`` and write the ids, in ascending ``doc_id``, to files in folder ``path``.

    Each document ends with ``end_id``.  A NULL text is empty; NULL doc_ids come
    last.  The files' names sort in the order of their documents.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer_json)
        held: tuple[list, list, list] = ([], [], [])
        count = 0
        for batch in in_slices(batches):
            found = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            # the end of a document is one more id after its own
            ids = np.insert(found.flat, found.starts + found.sizes, end_id)
            sizes, named = found.sizes + 1, batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            ends = np.cumsum(sizes)
            first = 0
            for n in range(len(sizes)):
                if count + ends[n] - (ends[first - 1] if first else 0) >= RECORD_IDS or n == len(sizes) - 1:
                    start = ends[first - 1] if first else 0
                    for part, new in zip(held, (named[first:n + 1], sizes[first:n + 1], ids[start:ends[n]])):
                        part.append(new)
                    count, first = count + ends[n] - start, n + 1
                    if count >= RECORD_IDS:
                        yield pa.RecordBatch.from_pydict({"record": [_record(*held, encoder.vocabulary)]})
                        held, count = ([], [], []), 0
        if count:
            yield pa.RecordBatch.from_pydict({"record": [_record(*held, encoder.vocabulary)]})

    order = F.col("doc_id").asc_nulls_last()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, order)
    records = laid.sortWithinPartitions(order).mapInArrow(write, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\n").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit numbers) of every document.

    ``start`` counts the ids of all documents before it, in all files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                data, at, before = memoryview(content.as_buffer()), 0, 0
                while at < len(data):
                    size, docs_size = struct.unpack_from("<II", data, at)
                    docs = zlib.decompress(data[at + 8:at + 8 + docs_size])
                    doc_ids, sizes = np.frombuffer(docs, "<i8").reshape(2, -1)
                    ids = decode_block(data[at + 8 + docs_size:at + 4 + size])
                    starts = np.cumsum(sizes) - sizes
                    yield pa.RecordBatch.from_arrays([
                        pa.array([file.as_py()] * len(sizes)), pa.array(doc_ids, mask=doc_ids == _NO_ID),
                        pa.array(before + starts), pa.array([ids[a:a + n].tobytes() for a, n in zip(starts, sizes)], pa.binary()),
                    ], ["file", "doc_id", "inner", "ids"])
                    before += len(ids)
                    at += size + 5

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    docs = files.select("path", "content").mapInArrow(read, "file string, doc_id long, inner long, ids binary")
    docs = stored(docs, "token-documents")
    # one row for each file: the ids of all files before it
    sizes = docs.groupBy("file").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n"))
    before = sizes.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return docs.join(F.broadcast(before), "file").select("doc_id", (F.col("before") + F.col("inner")).alias("start"), "ids")
