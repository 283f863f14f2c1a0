"""Lines that several documents share stay only in the first of them.

One Bloom filter holds the lines seen, a second those seen again.  Tasks fill
filters of their own, which merge by bit operations.  Only lines in the second
filter are suspected repeats: their digests, not the lines of all documents,
are shuffled to confirm them and to find the first document that has each.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import stored

PROBES = 4
#: Bits of a filter for each line, and the most it has in all (128 MB): beyond
#: that more lines are suspected and shuffled, and the result stays the same.
BITS_PER_LINE = 16
MOST_BITS = 1 << 30
_CHUNK = 1 << 20


def line_keys(text: bytes | None, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Number and comparison key of each line of at least ``min_chars`` code points after trimming."""
    for n, line in enumerate((text or b"").split(b"\n")):
        key = line.strip().lower()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars):
            yield n, key


class SeenTwice:
    """The two filters of one task; hashes are added in batches."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Bit numbers of each hash, one row for each probe."""
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        return np.stack([hashes + np.uint64(k) * step for k in range(PROBES)]) & np.uint64(self.bits - 1)

    @staticmethod
    def found(filter_: np.ndarray, places: np.ndarray) -> np.ndarray:
        hit = filter_[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
        return hit.all(axis=0)

    @staticmethod
    def mark(filter_: np.ndarray, places: np.ndarray) -> None:
        flat = places.ravel()
        np.bitwise_or.at(filter_, flat >> np.uint64(3), np.uint8(1) << (flat & np.uint64(7)).astype(np.uint8))

    def add(self, hashes: np.ndarray) -> None:
        values, counts = np.unique(hashes, return_counts=True)
        places = self.places(values)
        again = (counts > 1) | self.found(self.once, places)
        self.mark(self.twice, places[:, again])
        self.mark(self.once, places)


def _merge(into: tuple[np.ndarray, np.ndarray], once: np.ndarray, twice: np.ndarray) -> None:
    """Lines of both parts' first filters have been seen twice."""
    into[1][:] |= twice | (into[0] & once)
    into[0][:] |= once


def repeated_filter(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """Bloom filter of the line keys that two or more documents have; its size is ``bits`` whatever the input."""
    size = min(_CHUNK, bits // 8)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits)
        for batch in batches:
            hashes = [
                xxhash.xxh64_intdigest(key) for text in batch.column("text").cast(pa.binary())
                for key in {key for _, key in line_keys(text.as_py(), min_chars)}]
            seen.add(np.array(hashes, np.uint64))
        for n, at in enumerate(range(0, bits // 8, size)):
            once, twice = seen.once[at:at + size], seen.twice[at:at + size]
            if once.any():  # few bits are set in one task's filter, so it packs well
                yield pa.RecordBatch.from_pydict(
                    {"chunk": pa.array([n], pa.int32()), "once": [zlib.compress(once, 1)], "twice": [zlib.compress(twice, 1)]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for n, once, twice in zip(*[batch.column(c) for c in ("chunk", "once", "twice")]):
                parts = merged.setdefault(n.as_py(), (np.zeros(size, np.uint8), np.zeros(size, np.uint8)))
                _merge(parts, *[np.frombuffer(zlib.decompress(x.as_py()), np.uint8) for x in (once, twice)])
        for n, (_, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([n], pa.int32()), "twice": [twice.tobytes()]})

    chunks = docs.select("text").mapInArrow(fill, "chunk int, once binary, twice binary")
    merged = chunks.repartition("chunk").mapInArrow(merge, "chunk int, twice binary")
    whole = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        whole[row["chunk"] * size:(row["chunk"] + 1) * size] = np.frombuffer(row["twice"], np.uint8)
    return whole


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``doc_id``, ``text_hash`` and the sorted numbers of the ``lines`` a document loses to an earlier one."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    bits = min(MOST_BITS, 1 << max(16, (BITS_PER_LINE * n - 1).bit_length()))
    shared = spark.sparkContext.broadcast(repeated_filter(docs, min_chars, bits))  # of at most MOST_BITS

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe = SeenTwice(8)
        probe.bits = bits
        for batch in batches:
            found = [(i, n, key) for i, text in enumerate(batch.column("text").cast(pa.binary()))
                     for n, key in line_keys(text.as_py(), min_chars)]
            if not found:
                continue
            hashes = np.fromiter((xxhash.xxh64_intdigest(key) for _, _, key in found), np.uint64, len(found))
            held = [found[k] for k in np.flatnonzero(probe.found(shared.value, probe.places(hashes)))]
            at = pa.array([i for i, _, _ in held], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(at), batch.column("text_hash").take(at),
                pa.array([n for _, n, _ in held], pa.int32()),
                pa.array([hashlib.blake2b(key, digest_size=16).digest() for _, _, key in held], pa.binary()),
            ], ["doc_id", "text_hash", "line", "digest"])

    suspects = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        suspect, "doc_id long, text_hash long, line int, digest binary"), "suspected-lines")
    # unnamed documents come after all others and count as one
    holder = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    # stored, so that a line which very many documents share can be joined by several tasks
    repeats = stored(suspects.groupBy("digest").agg(F.min(holder).alias("first"), F.max(holder).alias("last")).where(
        "first < last").select("digest", "first"), "confirmed-lines")
    return suspects.join(repeats, "digest").where(holder > F.col("first")).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``row`` (every input column), ``n_lines``, ``n_dropped`` and the ``kept`` text of every document.

    Lines are compared trimmed and in lower case (ASCII).  A line of at least
    ``min_chars`` code points that several documents hold stays, with all its
    repeats, in the one with the smallest doc_id and goes from the others.
    NULL and empty texts are one empty line; a NULL text stays NULL if nothing
    is done to it.  Rows that repeat a doc_id count as one document.
    """
    # the list grows with the corpus, so it is joined by a shuffle whatever its size today
    drops = stored(repeated_lines(docs, min_chars), "repeated-lines").hint("merge").alias("r")
    named = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(docs["text"]).alias("text_hash"))
    d = named.alias("d").join(drops, F.col("d.row.doc_id").cast("long").eqNullSafe(F.col("r.doc_id"))
                              & (F.col("d.text_hash") == F.col("r.text_hash")), "left")
    lines = F.split(F.coalesce("d.row.text", F.lit("")), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), F.col("gone"))
    return d.select("d.row", F.col("r.lines").alias("gone"), lines.alias("all")).select(
        "row", F.size("all").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
            F.array_join(F.transform(left, lambda i: F.get("all", i)), "\n")).alias("kept"))
