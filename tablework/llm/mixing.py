"""Mix sources to target weights by repeating and dropping whole documents.

Each source has a target of words, hence each document an expected number of
copies.  Its fraction is rounded dependently: two documents of a source meet,
and words move at random from one to the other until one of them is whole, so
the source's sum stays on its target.  Parts of a source are rounded apart, and
the one fractional document that each part leaves goes on to the next level of
a tree, until a single one is left.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tablework.llm.common import extended, stored
from tablework.operators.sampling import positions

#: Documents of a source that one task rounds together, and residuals that meet at the next level.
PART = 8192


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``source``, ``rows``, ``source_size`` and ``target`` words of every source.

    ``weights`` go round the sources in code-point order, NULL last.  All words
    are shared out by weight; a target stops at ``most`` times its source's size
    and the rest is shared again among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    ranked = positions(sources, [F.col("source").asc_nulls_last()], out="place")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    ranked = stored(ranked.select("source", "rows", "source_size", weight.alias("weight")), "mix-sources")
    most_words = most * F.col("source_size")
    level, last = 0.0, None
    while level != last:  # words per unit of weight; it rises as more sources are full
        last = level
        full = F.col("weight") * level >= most_words
        whole, taken, free = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, most_words)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        level = ((whole or 0) - (taken or 0.0)) / free
    return ranked.select("source", "rows", "source_size", F.least(F.col("weight") * level, most_words).alias("target"))


def pivotal_round(size: np.ndarray, part: np.ndarray, rng: np.random.Generator, finish: bool) -> int | None:
    """Round the fractions ``part`` to 0 or 1 in place, keeping the sum of ``size * part``.

    Returns the place of the one document that stays fractional, if any.
    Every fraction keeps its expectation while two documents trade.  With
    ``finish`` the last one is rounded to the nearer whole, and the words that
    this adds or takes are made up by turning other rounded documents over,
    the longest that fit first.
    """
    open_ = (part > 0) & (part < 1)
    draws, held = rng.random(len(size)), None
    for i in np.flatnonzero(open_):
        if held is None:
            held = i
            continue
        a, b = i, held
        up = min(size[a] * (1 - part[a]), size[b] * part[b])  # words that can move from b to a
        down = min(size[a] * part[a], size[b] * (1 - part[b]))
        if draws[i] * (up + down) >= down:
            a, b, up, down = b, a, down, up
        # now a grows; with words moved, one of the two is whole
        full, empty = size[a] * (1 - part[a]) <= up, size[b] * part[b] <= up
        part[a], part[b] = (1.0 if full else part[a] + up / size[a]), (0.0 if empty else part[b] - up / size[b])
        held = a if 0 < part[a] < 1 else b if 0 < part[b] < 1 else None
    if held is not None and finish:
        whole = float(part[held] >= 0.5)
        extra, part[held], open_[held], held = size[held] * (whole - part[held]), whole, False, None
        for i in sorted(np.flatnonzero(open_ & (part == (extra > 0))), key=lambda i: -size[i]):
            if size[i] <= abs(extra):
                extra -= size[i] * (2 * part[i] - 1)
                part[i] = 1 - part[i]
    return held


def _round_parts(rows: pd.DataFrame) -> pd.DataFrame:
    # long documents first: the short ones after them settle their fractions, so what stays open is small
    rows = rows.sort_values(["size", "order", "doc_id"], ascending=False, kind="stable").reset_index(drop=True)
    first = rows.iloc[0]
    seed = zlib.crc32(repr((first["source"], int(first["bucket"]), int(first["buckets"]))).encode())
    part = rows["part"].to_numpy(copy=True)
    held = pivotal_round(rows["size"].to_numpy(float), part, np.random.default_rng(seed), first["buckets"] == 1)
    return rows.assign(part=part, open=np.arange(len(rows)) == (-1 if held is None else held))


def mixed_copies(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
) -> DataFrame:
    """``uid``, ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most``) of every document.

    ``docs`` needs a stored unique ``uid``, ``doc_id``, ``source`` and ``text``;
    a size is a number of words.  Documents without words get no copies beyond
    the whole part of their source's rate.  Draws depend on the documents'
    contents only, so a rerun mixes alike.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(docs.select(
        "uid", F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        size.alias("size"), F.xxhash64("doc_id", "text").alias("order")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    buckets = F.ceil(F.col("rows") / PART).cast("long")
    d, t = sizes.alias("d"), targets.alias("t")
    rated = d.join(t, F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "source_size", "target", F.floor(rate).alias("whole"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(F.lit(0.0)).alias("part"),
        F.pmod(F.col("order"), buckets).alias("bucket"), buckets.alias("buckets"))
    schema = extended(rated.schema, "open", BooleanType())
    done, level = [], rated
    widest = targets.agg(F.max(F.ceil(F.col("rows") / PART))).first()[0] or 1
    for _ in range(1 + math.ceil(math.log(max(widest, 1), PART))):
        rounded = stored(level.groupBy("source", "bucket").applyInPandas(_round_parts, schema), "mix-level")
        done.append(rounded.where("NOT open"))
        level = rounded.where("open").drop("open").withColumns({
            "bucket": F.floor(F.col("bucket") / PART), "buckets": F.ceil(F.col("buckets") / PART)})
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    return every.select("uid", "doc_id", "size", "source_size", "target",
                        (F.col("whole") + F.col("part").cast("long")).alias("copies"))
