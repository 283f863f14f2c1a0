"""Table layout: co-locating rows by a key so later stages need no shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablework.operators.sampling import positions
from tablework.session import work_path


def partition_by(df: DataFrame, partitions: int, *keys: str | Column) -> DataFrame:
    """Hash-partition rows on ``keys`` into ``partitions`` partitions (equal keys together)."""
    return df.repartition(partitions, *keys)


class RangeLayout:
    """A table stored in parts by ranges of ``key``, with the least and greatest key of each part.

    A later query for some keys then reads only the parts that can hold them.
    """

    def __init__(self, path: str, key: str):
        self.path, self.key = path.rstrip("/"), key

    def store(self, df: DataFrame, parts: int, then: Sequence[str] = ()) -> None:
        """Write ``df`` in at most ``parts`` parts that differ by a row at most in size.

        Rows are dealt by their place in the order of ``key`` and ``then``, so a
        key with very many rows fills several neighbouring parts.
        """
        rows = df.count()
        placed = positions(df, [F.col(c).asc_nulls_first() for c in (self.key, *then)], out="_place")
        part = F.floor(F.col("_place") * parts / max(rows, 1)).cast("int").alias("part")
        # tasks hold neighbouring rows, so each writes few parts
        placed.select(*df.columns, part).write.partitionBy("part").parquet(f"{self.path}/rows")
        stored = df.sparkSession.read.schema(self._schema(df.schema)).parquet(f"{self.path}/rows")
        stored.groupBy("part").agg(F.min(self.key).alias("least"), F.max(self.key).alias("greatest"), F.count(F.lit(1)).alias("n")
                                   ).coalesce(1).write.parquet(f"{self.path}/bounds")

    @staticmethod
    def _schema(schema: StructType) -> StructType:
        return StructType([*schema.fields, StructField("part", IntegerType())])

    def bounds(self, spark: SparkSession) -> DataFrame:
        """``part``, its ``least`` and ``greatest`` key, and its ``n`` rows."""
        return spark.read.parquet(f"{self.path}/bounds")

    def read(self, spark: SparkSession, low=None, high=None, schema: StructType | None = None) -> DataFrame:
        """All stored rows with their ``part``, or those with a key from ``low`` to ``high``.

        Giving the rows' ``schema`` saves looking it up in a file.
        """
        reader = spark.read if schema is None else spark.read.schema(self._schema(schema))
        rows = reader.parquet(f"{self.path}/rows")
        if low is None and high is None:
            return rows
        reaches = lambda least, greatest: (F.lit(True) if low is None else greatest >= low) & (F.lit(True) if high is None else least <= high)
        hit = [r.part for r in self.bounds(spark).where(reaches(F.col("least"), F.col("greatest"))).select("part").collect()]
        return rows.where(F.col("part").isin(hit) & reaches(F.col(self.key), F.col(self.key)))


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` as a table bucketed and sorted by ``key`` at ``path``.

    Reading the table back tells the planner that rows are hash-partitioned
    by ``key`` into ``buckets`` files, so joins and aggregations on ``key``
    read it without a shuffle of its rows.  Rows are dealt by bucket before the
    write, so each bucket is one file.
    """
    spark: SparkSession = df.sparkSession
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def bucketed_work_table(df: DataFrame, key: str, name: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` bucketed by ``key`` in a new folder under the checkpoint root and read it back.

    Used for tables an iterative job joins on ``key`` in every round: the
    bucketed scan tells the planner the rows are already hash-partitioned, so
    a shuffle join moves only the other side.  (A checkpoint keeps the rows but
    not the partitioning.)  When the table is small the planner may still
    broadcast it instead.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"tablework_{name.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    return save_bucketed(df, table, key, n, work_path(spark, name))


def loop_join_side(df: DataFrame, key: str, name: str, row_bytes: int) -> tuple[DataFrame, bool]:
    """Materialise a table that an iterative job joins on ``key`` in every round.

    The rows are counted once; if ``rows * row_bytes`` is under the session's
    broadcast threshold the table is checkpointed and may be broadcast each
    round (the bound is measured, not guessed).  Otherwise it is stored
    bucketed by ``key`` and cached, so shuffle joins move only the other side.
    Returns the table and whether it may be broadcast.  Call ``unpersist`` on
    the table when the loop ends.
    """
    from pyspark import StorageLevel

    from tablework.session import checkpointed

    spark = df.sparkSession
    limit = _broadcast_limit(spark)
    table = checkpointed(df)
    rows = table.count()
    if limit > 0 and rows * row_bytes < limit:
        return table, True
    bucketed = bucketed_work_table(table, key, name).persist(StorageLevel.MEMORY_AND_DISK)
    return bucketed, False


def _broadcast_limit(spark: SparkSession) -> int:
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)
