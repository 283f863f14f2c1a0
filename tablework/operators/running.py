"""Running totals in a global order without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.session import checkpointed


def running_sums(
    df: DataFrame, order: Sequence[Column], values: Sequence[str], partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over this row and every row before it in ``order``.

    Rows are range partitioned on ``order``; sums run inside each partition and
    are shifted by the totals of the partitions before it (one row per
    partition is combined in one place).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = checkpointed(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = laid.select("*", *[F.sum(v).over(inside).alias(f"_loc_{v}") for v in values])
    totals = laid.groupBy("_pid").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    out = joined.select(
        *[c for c in df.columns], *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"cum_{v}") for v in values]
    )
    return out
