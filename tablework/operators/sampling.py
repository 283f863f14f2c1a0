"""Sampling, random splits and position-based splits without a global sort task.

Positions in a total order are computed the distributed way: rows are range
partitioned on the order (Spark samples the bounds), numbered inside each
partition, and shifted by the counts of the partitions before them.  Only
the per-partition (or per partition-and-group) counts, never the rows, are
combined in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.session import checkpointed


def sample_rows(df: DataFrame, fraction: float = 0.1, with_replacement: bool = False, seed: int = 7) -> DataFrame:
    """Bernoulli sample (or Poisson copies with replacement) at an expected fraction."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def positions(
    df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), out: str = "pos", partitions: int | None = None,
) -> DataFrame:
    """0-based position of each row in ``order`` (within each ``group`` when given).

    Range partitioning on ``group + order`` splits even a single huge group
    over many partitions; a group's offset in a partition is the number of its
    rows in earlier partitions.  The result is checkpointed so repeated use
    sees one fixed numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    keys = [F.col(g) for g in group] + list(order)
    laid = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    if not group:
        # Sorted inside each range partition, a row's place in the partition is
        # the low part of its monotonically increasing id: no further shuffle.
        laid = laid.sortWithinPartitions(*order).withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
        )
    laid = checkpointed(laid)
    if group:
        local = laid.withColumn(
            "_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order)) - 1
        )
    else:
        local = laid
    counts = laid.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, ["_pid", *group])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset"
    )


def take_sample(
    df: DataFrame, k: int = 100, with_replacement: bool = False, seed: int = 7, order: Sequence[Column] | None = None,
) -> DataFrame:
    """Exactly ``min(k, N)`` rows without replacement, or exactly ``k`` with replacement.

    Without replacement rows are ranked by a seeded random key and the first
    ``k`` kept (a bounded top-k, each subset equally likely).  With
    replacement ``k`` uniform positions are drawn and joined to the rows'
    positions in a fixed order.
    """
    if not with_replacement:
        return df.withColumn("_key", F.rand(seed)).orderBy("_key").limit(k).drop("_key")
    spark = df.sparkSession
    n = df.count()
    if n == 0 or k <= 0:
        return df.limit(0)
    order = order or [F.col(c).asc_nulls_first() for c in df.columns]
    numbered = positions(df, order, out="_pos")
    picks = spark.range(k).select(F.floor(F.rand(seed) * F.lit(n)).cast("long").alias("_pos"))
    return picks.join(numbered, "_pos").drop("_pos")


def random_parts(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 7, out: str = "part") -> DataFrame:
    """Every row with the index of its random part; weights are normalised."""
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must sum to a positive number")
    u = F.rand(seed)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return df.withColumn(out, expr.cast("int"))


def hash_split(df: DataFrame, key: str, train_fraction: float, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of ``key``: the two parts are disjoint, complete and stable."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10_000)) / F.lit(10_000.0)
    marked = df.withColumn("_u", bucket)
    return (
        marked.where(F.col("_u") < F.lit(train_fraction)).drop("_u"),
        marked.where(F.col("_u") >= F.lit(train_fraction)).drop("_u"),
    )
