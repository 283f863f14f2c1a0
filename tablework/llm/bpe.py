"""Byte-level BPE encoding and decoding in batches.

The symbols of many distinct words lie in one flat array.  Each round looks up
all neighbouring pairs at once by binary search over the sorted pair keys,
finds every word's pair of lowest rank, and merges it wherever it occurs in
that word; words without a known pair leave the array.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tablework.llm.common import extended

#: Pieces that are merged apart: contractions, letters, digits, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NONE = np.iinfo(np.int64).max


@dataclass
class Runs:
    """Many short arrays, end to end in one."""

    flat: np.ndarray
    sizes: np.ndarray

    def __post_init__(self):
        self.starts = np.cumsum(self.sizes) - self.sizes

    def take(self, which: np.ndarray) -> Runs:
        """The arrays ``which``, in that order and as often as asked."""
        sizes = self.sizes[which]
        before = np.cumsum(sizes) - sizes
        return Runs(self.flat[np.repeat(self.starts[which] - before, sizes) + np.arange(sizes.sum())], sizes)

    def joined(self, counts: np.ndarray) -> Runs:
        """Join each next ``counts`` arrays into one."""
        ends = np.append(0, np.cumsum(self.sizes))[np.append(0, np.cumsum(counts))]
        return Runs(self.flat, np.diff(ends))

    def __add__(self, other: Runs) -> Runs:
        return Runs(np.concatenate([self.flat, other.flat]), np.concatenate([self.sizes, other.sizes]))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, and its byte.

    Printable Latin-1 bytes stand for themselves, the others for letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """What encoding and decoding need of a tokenizer file."""

    pieces: Runs
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    results: np.ndarray
    special: dict[str, int]

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        """From the text of a byte-level BPE file of the ``tokenizers`` library."""
        saved = json.loads(text)
        letters, ids = byte_letters(), saved["model"]["vocab"]
        special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        pieces = [b""] * (1 + max(*ids.values(), *special.values(), 0))
        for token, n in ids.items():
            pieces[n] = token.encode() if token in special else bytes(letters[c] for c in token)
        for token, n in special.items():
            pieces[n] = token.encode()
        byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            byte_ids[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in saved["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        results = np.array([ids[a + b] for a, b in pairs], np.int64)
        spelled = Runs(np.frombuffer(b"".join(pieces), np.uint8), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        # a key above all others, so that every search ends at some key
        return cls(spelled, byte_ids, np.append(keys[order], _NONE), np.append(order, _NONE), results, special)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, the highest number for unknown ones."""
        pair = left << 32 | right
        at = np.searchsorted(self.pair_keys, pair)
        return np.where(self.pair_keys[at] == pair, self.pair_ranks[at], _NONE)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> Runs:
    """Token ids of each (non-empty) word, merged in rounds over all words at once."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    last = np.append(owner[1:] != owner[:-1], True)[:len(owner)]
    # rank of the pair that starts at each symbol; none across words
    rank = np.where(last, _NONE, vocabulary.ranks(symbols, np.append(symbols[1:], 0)[:len(symbols)]))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.append(True, last[:-1]))
        sizes = np.diff(np.append(starts, len(owner)))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        over = lowest == _NONE
        done.append((owner[over], symbols[over]))
        merge = (rank == lowest) & ~over
        # of overlapping pairs in a run such as "aaa", every second one counts from the left
        after = merge & np.append(False, merge[:-1])
        if after.any():
            place = np.arange(len(merge))
            run = np.maximum.accumulate(np.where(merge & ~after, place, 0))
            merge &= (place - run) % 2 == 0
        left = np.flatnonzero(merge)
        symbols[left] = vocabulary.results[rank[left]]
        last[left] = last[left + 1]
        stay = ~over
        stay[left + 1] = False
        place = np.cumsum(stay) - 1
        symbols, owner, last, rank = symbols[stay], owner[stay], last[stay], rank[stay]
        # only pairs with a new symbol have a new rank
        new = np.zeros(len(symbols) + 1, bool)
        new[place[left]] = new[place[left] - 1] = True
        new = np.flatnonzero(new[:-1])
        open_ = new[~last[new]]
        rank[new] = _NONE
        rank[open_] = vocabulary.ranks(symbols[open_], symbols[open_ + 1])
    if not done:
        return Runs(symbols, sizes)
    owner, symbols = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(owner, kind="stable")
    return Runs(symbols[order], np.bincount(owner, minlength=len(words)))


class Encoder:
    """Encodes texts; remembers the tokens of words seen before, up to a fixed number of words."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 200_000):
        self.vocabulary, self.remembered = vocabulary, remembered
        special = "|".join(regex.escape(t) for t in sorted(vocabulary.special, key=len, reverse=True))
        self.cut = regex.compile(f"({special})") if special else None
        self.piece = regex.compile(PIECES)
        self.forget()

    def forget(self) -> None:
        self.known = {t: n for n, t in enumerate(self.vocabulary.special)}
        self.tokens = Runs(np.array(list(self.vocabulary.special.values()), np.int64), np.ones(len(self.known), np.int64))

    def words(self, text: str) -> list[str]:
        """Parts of ``text`` that have the same tokens alone as together.

        A space after another sign opens a new part.  White space of several
        signs belongs together, so a text with double spaces is cut into the
        final pieces at once; so is one with special tokens.
        """
        special = self.vocabulary.special
        if any(t in text for t in special):
            return [w for part in self.cut.split(text) for w in ([part] if part in special else self.piece.findall(part))]
        if "  " in text or text.endswith(" "):
            return self.piece.findall(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)] if first else [*map(" ".__add__, others)]

    def learn(self, new: list[str]) -> None:
        """Encode words not met before: cut them into pieces and merge each distinct piece once."""
        cut = [self.piece.findall(w) for w in new]
        places: dict[str, int] = {}
        which = [places.setdefault(p, len(places)) for pieces in cut for p in pieces]
        merged = merge_words([p.encode() for p in places], self.vocabulary)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        self.tokens += merged.take(np.array(which, np.int64)).joined(counts)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))

    def encode(self, texts: list[str]) -> Runs:
        """Token ids of every text."""
        words = [self.words(t) for t in texts]
        if len(self.known) > self.remembered:
            self.forget()
        if new := list(set().union(*words).difference(self.known)):
            self.learn(new)
        counts = np.fromiter(map(len, words), np.int64, len(words))
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        return self.tokens.take(which).joined(counts)


def in_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice of several rows holds at most ``most_bytes``."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * min(1.0, most_bytes / max(batch.nbytes, 1))))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_texts(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """All columns of ``docs`` but ``text``, with its token ids as ``ids``; a NULL text has none.

    An ``ids`` column that ``docs`` has is replaced.

    Ids equal those of the ``tokenizers`` library for the same file without
    added special tokens; special tokens written in a text are recognised.
    """
    others = [c for c in docs.columns if c not in ("text", "ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary.parse(vocabulary_json))
        for batch in in_slices(batches):
            found = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.append(found.starts, len(found.flat))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.flat.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], ids], [*others, "ids"])

    schema = extended(docs.select(others).schema, "ids", ArrayType(IntegerType()))
    return docs.select(*others, "text").mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """All columns of ``docs`` with the text that its ``ids`` spell as ``decoded``; NULL ids give NULL.

    Bytes that aren't UTF-8 become U+FFFD.
    """
    docs = docs.drop("decoded")
    names = docs.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Vocabulary.parse(vocabulary_json).pieces
        for batch in in_slices(batches):
            ids = batch.column("ids")
            counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            spelled = pieces.take(ids.flatten().to_numpy()).joined(counts)
            whole, starts = spelled.flat.tobytes(), spelled.starts.tolist()
            texts = [whole[at:at + n].decode("utf-8", "replace") if there else None
                     for at, n, there in zip(starts, spelled.sizes.tolist(), ids.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    return docs.mapInArrow(decode, extended(docs.schema, "decoded", StringType()))
