"""Alignment of two tokenizers: which tokens of one stand where tokens of the other do.

Where tokens of both end at one byte, they close a group, and all tokens of a
group are linked.  Most groups hold one token of each with the same bytes.
These are looked up in an array made from the vocabularies and counted in
vectors as long as the vocabulary; only the other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from tablework.llm.bpe import PIECES, Runs, byte_letters, in_slices
from tablework.llm.common import extended, row_of, stored

_LONGS = ArrayType(LongType())
#: Per document: columns to return, then token pairs with how often they are linked in it.
_COUNTS = {"n_a": LongType(), "n_b": LongType(), "n_groups": LongType(), "n_links": LongType(), "groups_sha256": StringType()}
_PAIRS = {"same": ArrayType(IntegerType()), "same_links": _LONGS, "other": _LONGS, "other_links": _LONGS}


def _runs(parts: list[bytes]) -> Runs:
    return Runs(np.frombuffer(b"".join(parts), np.uint8), np.fromiter(map(len, parts), np.int64, len(parts)))


def _totals(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order and the sum of amounts of each."""
    order = np.argsort(keys, kind="stable")
    keys, amounts = keys[order], amounts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(amounts, first) if len(first) else amounts


class Tokenizers:
    """A byte-level BPE tokenizer (A), a sentencepiece one (B), and the bytes of their tokens."""

    def __init__(self, byte_bpe_json: str, piece_model: bytes):
        saved, letters = json.loads(byte_bpe_json), byte_letters()
        special = {t["content"] for t in saved["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): n for t, n in saved["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        spelled = {n: t for t, n in ranks.items()}
        self.a_bytes = _runs([spelled.get(n, b"") for n in range(max(spelled) + 1)])
        pieces = [self.b.id_to_piece(n) for n in range(self.b.get_piece_size())]
        pieces = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.b_bytes = _runs(pieces)
        ids: dict[bytes, int] = {}
        for n, p in enumerate(pieces):  # of pieces with equal bytes, those that aren't bytes by number are the usual ones
            if p not in ids or self.b.is_byte(ids[p]):
                ids[p] = n
        self.same = np.array([ids.get(spelled.get(n), -1) for n in range(max(spelled) + 1)], np.int64)
        self.numbers = _runs([b"%d," % n for n in range(max(len(self.same), len(pieces)))])

    @staticmethod
    @lru_cache(maxsize=1)
    def load(byte_bpe_json: str, piece_model: bytes) -> Tokenizers:
        """The same tokenizers for all batches of a Python worker."""
        return Tokenizers(byte_bpe_json, piece_model)

    def encode(self, texts: list[str | None]) -> tuple[Runs, Runs]:
        """Ids of both for every text; none where a tokenizer changes the text."""
        spaced = [" " + t if t else "" for t in texts]
        found = [[self.a.encode_ordinary(t) for t in spaced], self.b.encode([t or "" for t in texts], num_threads=1)]
        a, b = (Runs(np.fromiter((i for ids in rows for i in ids), np.int64), np.fromiter(map(len, rows), np.int64, len(rows)))
                for rows in found)
        kept = np.ones(len(texts), bool)
        for ids, spelled in ((a, self.a_bytes), (b, self.b_bytes)):
            read = spelled.take(ids.flat).joined(ids.sizes)
            whole, ends = read.flat.tobytes(), read.starts + read.sizes
            kept &= np.fromiter((whole[s:e] == t.encode() for s, e, t in zip(read.starts, ends, spaced)), bool, len(texts))
        return tuple(Runs(ids.flat[np.repeat(kept, ids.sizes)], ids.sizes * kept) for ids in (a, b))

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Counts and linked pairs of every text, by column."""
        a, b = self.encode(texts)
        a_ends, b_ends = np.cumsum(self.a_bytes.sizes[a.flat]), np.cumsum(self.b_bytes.sizes[b.flat])
        closes = np.zeros((2, (a_ends[-1] if len(a_ends) else 0) + 1), bool)
        closes[0, a_ends] = closes[1, b_ends] = True
        a_closes, b_closes = closes[1, a_ends], closes[0, b_ends]
        a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        doc = np.repeat(np.arange(len(texts)), a.sizes)[a_closes]  # of every group
        n_a, n_b = (np.bincount(g, minlength=len(doc)) for g in (a_group, b_group))
        count = lambda amounts=None: _totals_by(doc, amounts, len(texts))
        columns = {"n_a": a.sizes, "n_b": b.sizes, "n_groups": count(), "n_links": count(n_a * n_b),
                   "groups_sha256": self._digests(a, b, a_group, b_group, a_closes, b_closes, n_a, n_b)}

        # groups with one token each and equal bytes, as the array tells
        a_alone, b_alone = (((n_a == 1) & (n_b == 1))[g] for g in (a_group, b_group))
        plain = np.zeros(len(doc), bool)
        plain[a_group[a_alone]] = self.same[a.flat[a_alone]] == b.flat[b_alone]
        of_plain = plain[a_group]
        same = [doc[a_group[of_plain]], a.flat[of_plain], np.ones(of_plain.sum(), np.int64)]
        # in all others, each distinct token with each; a token may stand there many times
        (a_key, a_times), (b_key, b_times) = (
            _totals(g[~plain[g]] << 32 | ids.flat[~plain[g]], np.ones((~plain[g]).sum(), np.int64))
            for g, ids in ((a_group, a), (b_group, b)))
        partners = np.bincount(b_key >> 32, minlength=len(doc))
        first = np.cumsum(partners) - partners
        repeats = partners[a_key >> 32]
        left = np.repeat(np.arange(len(a_key)), repeats)
        right = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + np.repeat(first[a_key >> 32], repeats)
        low = (1 << 32) - 1
        a_id, b_id, owner, links = a_key[left] & low, b_key[right] & low, doc[a_key[left] >> 32], a_times[left] * b_times[right]
        equal = self.same[a_id] == b_id
        same = [np.concatenate([x, y[equal]]) for x, y in zip(same, (owner, a_id, links))]
        width = len(self.b_bytes.sizes)
        other = owner[~equal], a_id[~equal] * width + b_id[~equal], links[~equal]
        for name, kind, (docs, ids, times), size in (
                ("same", pa.int32(), same, len(self.same)), ("other", pa.int64(), other, len(self.same) * width)):
            keys, times = _totals(docs * size + ids, times)
            ends = pa.array(np.append(0, np.cumsum(np.bincount(keys // size, minlength=len(texts)))), pa.int32())
            columns[name] = pa.ListArray.from_arrays(ends, pa.array(keys % size, kind))
            columns[f"{name}_links"] = pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))
        return columns

    def _digests(self, a, b, a_group, b_group, a_closes, b_closes, n_a, n_b) -> list[str]:
        """SHA-256 of the groups of every text, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        ids, marks = np.empty(len(a.flat) + len(b.flat), np.int64), np.empty(len(a.flat) + len(b.flat), np.uint8)
        for run, place, closing, mark in ((a, (np.cumsum(n_b) - n_b)[a_group], a_closes, "|"), (b, np.cumsum(n_a)[b_group], b_closes, ";")):
            at = np.arange(len(place)) + place
            ids[at], marks[at] = run.flat, np.where(closing, ord(mark), ord(","))
        written = self.numbers.take(ids)
        written.flat[written.starts + written.sizes - 1] = marks
        texts = written.joined(a.sizes + b.sizes)
        whole = memoryview(texts.flat.tobytes())
        return [hashlib.sha256(whole[s:s + n - 1]).hexdigest() if n else "" for s, n in zip(texts.starts.tolist(), texts.sizes.tolist())]


def _totals_by(doc: np.ndarray, amounts: np.ndarray | None, size: int) -> np.ndarray:
    """Sum of whole amounts (default: 1) for each of ``size`` documents; ``doc`` rises."""
    before = np.append(0, np.cumsum(np.ones(len(doc), np.int64) if amounts is None else amounts))
    return np.diff(before[np.searchsorted(doc, np.arange(size + 1))])


def linked_documents(docs: DataFrame, byte_bpe_json: str, piece_model: bytes, carry: list[str] | None = None) -> DataFrame:
    """Every document's groups and linked pairs, stored: ``row``, ``uid``, counts, and pairs with their links.

    ``same`` holds A ids linked to the B id with the same bytes, ``other``
    holds the remaining pairs as ``a * (number of B ids) + b``.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers.load(byte_bpe_json, piece_model)
        for batch in in_slices(batches, 1 << 20):
            columns = tokenizers.align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("uid"), *map(pa.array, columns.values())], ["row", "uid", *columns])

    rows = docs.select(row_of(docs, carry), F.monotonically_increasing_id().alias("uid"), docs["text"].cast("string").alias("text"))
    schema = rows.drop("text").schema
    for name, kind in {**_COUNTS, **_PAIRS}.items():
        schema = extended(schema, name, kind)
    return stored(rows.mapInArrow(align, schema), "linked-documents")


def pair_table(linked: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """All linked pairs ``a``, ``b`` with ``n``, the documents that link them.

    ``alike`` tells whether ``b`` is the partner with the same bytes, ``best``
    whether no other partner of ``a`` is linked in more documents.
    """
    same, width = tokenizers.same, len(tokenizers.b_bytes.sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(same), np.int64)
        for batch in batches:
            n += np.bincount(batch.column("same").flatten().to_numpy(), minlength=len(n))
        a = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(same[a]), pa.array(n[a])], ["a", "b", "n"])

    alike = linked.select("same").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    others = linked.select(F.explode("other").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")).select(
        F.floor(F.col("key") / width).alias("a"), (F.col("key") % width).alias("b"), "n")
    pairs = stored(alike.withColumn("alike", F.lit(True)).unionByName(others.withColumn("alike", F.lit(False))), "pairs")
    most = pairs.groupBy("a").agg(F.max("n").alias("most"))
    return stored(pairs.join(most, "a").select("a", "b", "n", "alike", (F.col("n") == F.col("most")).alias("best")), "pair-table")


def _scores(lists: pa.ListArray, links: pa.ListArray, n: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each list of pairs: links to best partners, and documents summed over links."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    doc, times = np.repeat(np.arange(len(lists)), sizes), links.flatten().to_numpy()
    return _totals_by(doc, times * best, len(lists)), _totals_by(doc, times * n, len(lists))


def align_tokens(docs: DataFrame, byte_bpe_json: str, piece_model: bytes, carry: list[str] | None = None,
                 frequent: int = 1 << 16) -> DataFrame:
    """How tokens of two vocabularies correspond in every document and in the whole corpus.

    A reads the text after a space, B adds that space itself; special tokens
    written in a text are plain text.  Returns ``row`` (the columns to
    ``carry``, default all), tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256``, ``n_best`` (links to the partner that most
    documents give their A id, ties included) and ``count_sum`` (documents that
    have the pair, summed over links).  Texts that are NULL or empty, or that
    a tokenizer alters, have zeros and an empty digest.

    Counts of pairs with equal bytes, one for each A id, and of the
    ``frequent`` commonest others go to every task.  Rarer pairs are looked up
    by a shuffle, in which no pair can be hot.
    """
    tokenizers = Tokenizers(byte_bpe_json, piece_model)
    size, width = len(tokenizers.same), len(tokenizers.b_bytes.sizes)
    linked = linked_documents(docs, byte_bpe_json, piece_model, carry)
    pairs = pair_table(linked, tokenizers)
    n, best = np.zeros(size, np.int64), np.zeros(size, bool)
    for r in pairs.where("alike").collect():
        n[r.a], best[r.a] = r.n, r.best
    others = pairs.where("NOT alike").select((F.col("a") * width + F.col("b")).alias("key"), "n", "best")
    common = sorted(others.orderBy(F.desc("n"), "key").limit(frequent).collect())
    # one key above all others, so that every search ends at some key
    keys = np.array([r.key for r in common] + [np.iinfo(np.int64).max])
    common_n, common_best = np.array([r.n for r in common] + [0]), np.array([r.best for r in common] + [False])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, other, links = batch.column("same"), batch.column("other"), batch.column("other_links")
            wanted, times = other.flatten().to_numpy(), links.flatten().to_numpy()
            at = np.searchsorted(keys, wanted)
            known = keys[at] == wanted
            ids = same.flatten().to_numpy()
            scores = zip(_scores(same, batch.column("same_links"), n[ids], best[ids]),
                         _scores(other, links, common_n[at] * known, common_best[at] & known))
            doc = np.repeat(np.arange(batch.num_rows), other.value_lengths().to_numpy())[~known]
            ends = pa.array(np.append(0, np.cumsum(np.bincount(doc, minlength=batch.num_rows))), pa.int32())
            rare = [pa.ListArray.from_arrays(ends, pa.array(x[~known])) for x in (wanted, times)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], *[pa.array(x + y) for x, y in scores], *rare], schema.names)

    kept = ["row", "uid", *_COUNTS]
    schema = linked.select(kept).schema
    for name, kind in (("n_best", LongType()), ("count_sum", LongType()), ("rare", _LONGS), ("rare_links", _LONGS)):
        schema = extended(schema, name, kind)
    scored = stored(linked.mapInArrow(look_up, schema), "scored-documents")
    links = F.col("pair.rare_links")
    rare = scored.select("uid", F.explode(F.arrays_zip("rare", "rare_links")).alias("pair")).join(
        others, F.col("pair.rare") == F.col("key")).groupBy("uid").agg(
        F.sum(F.when(F.col("best"), links).otherwise(0)).alias("more_best"), F.sum(links * F.col("n")).alias("more_sum"))
    total = lambda name, more: (F.col(name) + F.coalesce(F.col(more), F.lit(0))).alias(name)
    return scored.join(rare, "uid", "left").select(
        "row", *_COUNTS, total("n_best", "more_best"), total("count_sum", "more_sum"))
