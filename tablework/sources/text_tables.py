"""Readers for catalogue and graph tables kept as raw text, faults included.

Item titles: ``id|title|...`` with bytes of mixed encodings and short lines.
Vertex names: ``id "name"``.  Neighbour lists: ``id n1 n2 ...``, of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as valid text: every malformed sequence of bytes is one U+FFFD."""
    return spark.read.text(path).select(F.make_valid_utf8("value").alias("line"))


def read_item_titles(spark: SparkSession, path: str, seen: Observation | None = None) -> DataFrame:
    """``movie_id`` and ``title``, the first two fields of pipe-separated lines.

    Lines without a second field or a whole number before it are skipped.  After
    an action, ``seen`` (if given) holds their number as ``skipped``.
    """
    fields = F.split("line", r"\|", 3)
    parsed = _lines(spark, path).select(F.get(fields, F.lit(0)).try_cast("long").alias("movie_id"), F.get(fields, F.lit(1)).alias("title"))
    bad = F.col("movie_id").isNull() | F.col("title").isNull()
    if seen is not None:
        parsed = parsed.observe(seen, F.count_if(bad).alias("skipped"))
    return parsed.where(~bad)


def read_vertex_names(spark: SparkSession, path: str) -> DataFrame:
    """``hero_id`` and ``name`` from lines such as ``12 "ANT "BIG" MAN"``.

    A name is everything between a line's first and last double quote, so it may
    hold quotes and spaces.  Lines without a name or with an empty one are skipped.
    """
    pattern = r'(?s)^\s*(-?[0-9]+)[^"]*"(.+)"'
    parsed = _lines(spark, path).select(
        F.regexp_extract("line", pattern, 1).try_cast("long").alias("hero_id"), F.regexp_extract("line", pattern, 2).alias("name"))
    return parsed.where("hero_id IS NOT NULL AND name <> ''")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """One row ``src``, ``dst`` for every entry of lines ``src dst dst ...``, repeats kept.

    Files are cut at spaces, not at line ends, so a line of any length is read
    by many tasks and never held as a whole.  Entries that come before the first
    line end of a split belong to the last line begun in an earlier one.  A line
    begins with its vertex; entries are whole numbers.
    """
    entries = spark.read.option("lineSep", " ").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, src = None, None  # the split being read and the vertex of its present line

        def row(dst: np.ndarray, sources: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
            n = len(dst)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, place[0])), pa.array(np.full(n, place[1])), pa.array(sources, mask=~known), pa.array(dst)],
                ["file", "split", "src", "dst"])

        def last_line() -> pa.RecordBatch:
            """A row without ``dst`` that tells the next splits where this one ended."""
            return pa.RecordBatch.from_arrays(
                [pa.array([x], pa.int64()) for x in (*place, src, None)], ["file", "split", "src", "dst"])

        for batch in batches:
            file, split = (batch.column(n).to_numpy() for n in (1, 2))
            cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(split) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                begins = place != (file[start], split[start])
                if begins:
                    if place:
                        yield last_line()
                    place, src = (file[start], split[start]), None
                parts = pc.split_pattern(pc.replace_substring(batch.column(0).slice(start, end - start), "\r", ""), "\n")
                sizes = pc.list_value_length(parts).to_numpy()
                heads = np.ones(sizes.sum(), bool)  # what follows a line end
                heads[np.cumsum(sizes) - sizes] = False
                heads[0] |= begins and place[1] == 0
                tokens = pc.list_flatten(parts)
                there = pc.not_equal(tokens, "").to_numpy(zero_copy_only=False)
                numbers, heads = pc.cast(tokens.filter(pa.array(there)), pa.int64()).to_numpy(), heads[there]
                if not len(numbers):
                    continue
                # the last head up to each entry; before the first one the vertex is the one carried along
                at = np.maximum.accumulate(np.where(heads, np.arange(len(heads)), -1))
                sources = np.where(at >= 0, numbers[at], src or 0)
                known = (at >= 0) | (src is not None)
                yield row(numbers[~heads], sources[~heads], known[~heads])
                if known[-1]:
                    src = int(sources[-1])
        if place:
            yield last_line()

    found = entries.mapInArrow(connect, "file long, split long, src long, dst long")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    ends = found.where("dst IS NULL").select("file", "split", F.last("src", ignorenulls=True).over(earlier).alias("carried"))
    return found.where("dst IS NOT NULL").join(ends, ["file", "split"]).select(F.coalesce("src", "carried").alias("src"), "dst")
