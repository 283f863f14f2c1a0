"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

Two fingerprints that differ in at most ``d`` bits differ in at most ``d // 2``
bits of one half.  On each half the codewords of a perfect Hamming code serve as
anchors: every value has one within covering radius 1.  A fingerprint settles at
its nearest anchor and visits every anchor within the radius plus ``d // 2``, so
any two near fingerprints meet, and only those at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import stored
from tablework.llm.components import component_roots

SEED = 42
#: The code has 31 bits, 26 of them free; the last bit of each 32-bit half plays no part in it.
CODE_BITS = 31
_PIECE = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of one UTF-8 text: each bit is that of most of its word shingles' hashes."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    runs = max(1, len(tokens) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, runs, _PIECE):  # a long text is hashed piece by piece
        size = min(_PIECE, runs - start)
        shifted = [tokens[start + k:start + k + size] for k in range(min(shingle_words, len(tokens)))]
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*shifted))), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``uid``, ``doc_id`` and 64-bit ``fingerprint`` of every document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("uid"), batch.column("doc_id"), pa.array(found.view(np.int64))],
                ["uid", "doc_id", "fingerprint"])

    return docs.select("uid", F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(hashed, "uid long, doc_id long, fingerprint long")


def _syndrome(half: Column) -> Column:
    """Number (1 to 31) of the bit that separates a half from its nearest codeword; 0 for a codeword."""
    checks = [sum(1 << (n - 1) for n in range(1, CODE_BITS + 1) if n >> k & 1) for k in range(5)]
    parts = [F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(c))) % 2, k) for k, c in enumerate(checks)]
    return parts[0] + parts[1] + parts[2] + parts[3] + parts[4]


def _flips(reach: int) -> Column:
    """For each syndrome, the bit masks of up to ``reach`` bits that lead to a codeword."""
    masks: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(reach + 1):
        for bits in combinations(range(1, CODE_BITS + 1), weight):
            syndrome = 0
            for n in bits:
                syndrome ^= n
            masks[syndrome].append(sum(1 << (n - 1) for n in bits))
    return F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in masks])


def _anchored(values: DataFrame, reach: int) -> DataFrame:
    """Every fingerprint with each anchor (numbered apart for the two halves) within ``reach`` bits."""
    low = (1 << CODE_BITS) - 1
    halves = F.explode(F.array(*[
        F.struct(F.lit(n).cast("long").alias("n"), F.shiftright("fingerprint", 32 * n).bitwiseAND(F.lit(low)).alias("bits"))
        for n in range(2)])).alias("half")
    return values.select("fingerprint", halves).select(
        "fingerprint", "half", F.explode(F.get(_flips(reach), _syndrome(F.col("half.bits")))).alias("flip"),
    ).select("fingerprint", (F.shiftleft("half.n", 32) + F.col("half.bits").bitwiseXOR(F.col("flip"))).alias("anchor"))


def near_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct ``fingerprint`` values that differ in 1 to ``max_bits`` bits."""
    settled, visiting = _anchored(values, 1).alias("s"), _anchored(values, 1 + max_bits // 2).alias("v")
    a, b = F.col("s.fingerprint"), F.col("v.fingerprint")
    # the planner sees the size before the rows multiply and would broadcast too much
    return settled.join(visiting.hint("merge"), (F.col("s.anchor") == F.col("v.anchor")) & (a < b)
                        & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)).select(a.alias("a"), b.alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``uid``, ``doc_id``, ``fingerprint``, ``component_id`` and ``first`` of every document.

    ``docs`` needs a unique ``uid``, ``doc_id`` and ``text``.  Documents belong
    together if a chain of fingerprints at most ``max_bits`` apart links them;
    ``component_id`` is the smallest doc_id of the group (NULL if it has none)
    and ``first`` marks one row of it, with that doc_id.  NULL and wordless
    texts have fingerprint 0.  Copies share one fingerprint, so however many
    there are, they are compared once.
    """
    hashed = stored(fingerprints(docs, shingle_words), "simhashes")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("uid"))
    values = stored(hashed.groupBy("fingerprint").agg(F.min(rank).alias("best")), "simhash-values")
    roots = component_roots(near_links(values.select("fingerprint"), max_bits))
    grouped = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "best")
    best = grouped.groupBy("root").agg(F.min("best").alias("best"))
    labels = grouped.select("fingerprint", "root").join(best, "root").select("fingerprint", "best")
    return hashed.join(labels, "fingerprint").select(
        "uid", "doc_id", "fingerprint", F.col("best.doc_id").alias("component_id"),
        (F.col("uid") == F.col("best.uid")).alias("first"))
