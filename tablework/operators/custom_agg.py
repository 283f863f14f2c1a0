"""User-defined aggregates that scale: partial buffers per partition, merged per key.

A pandas grouped-aggregate UDF sees every row of a group in one task, so on
its own it cannot be used for large groups.  Here a user aggregate is split
into the three steps Spark uses for its own aggregates:

1. ``partial``: ``mapInPandas`` folds each input partition into one buffer per
   key (zero + reduce), so raw rows never cross the network;
2. shuffle the small buffers by key;
3. ``merge`` + ``finish``: a grouped-aggregate Arrow UDF combines the
   buffers of a key (at most one per input partition) into the result.

The merge step is also registered as a SQL function so that SQL text can call
the aggregate over a view of partial buffers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [df.schema[k] for k in keys]


def mean_partials(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per input partition and key: the (sum, count) buffer of non-NULL ``value``.

    NULL keys form their own group.  A key seen only with NULL values gets a
    buffer of (0, 0), so it still appears in the result.
    """
    keys = list(keys)
    schema = StructType(
        _key_fields(df, keys) + [StructField("_sum", DoubleType()), StructField("_count", LongType())]
    )

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for batch in batches:
            vals = pd.to_numeric(batch[value], errors="coerce").astype("float64")
            frame = batch[keys].copy()
            frame["_sum"] = vals.fillna(0.0)
            frame["_count"] = vals.notna().astype("int64")
            parts.append(frame.groupby(keys, dropna=False, sort=False).sum().reset_index())
        if parts:
            out = pd.concat(parts).groupby(keys, dropna=False, sort=False).sum().reset_index()
            yield out[keys + ["_sum", "_count"]]

    return df.select(*keys, value).mapInPandas(fold, schema)


@arrow_udf(DoubleType())
def merge_mean(partial_sum: pa.Array, partial_count: pa.Array) -> float:
    """Merge (sum, count) buffers and finish with sum / count; NaN when no value was seen.

    An Arrow aggregate keeps NaN as a value (a pandas one would turn it into NULL).
    """
    total = pc.sum(partial_sum).as_py() or 0.0
    count = pc.sum(partial_count).as_py() or 0
    return total / count if count else float("nan")


def register_mean_aggregate(spark: SparkSession, name: str = "merge_mean") -> str:
    """Make the merge-and-finish step callable from SQL text under ``name``."""
    spark.udf.register(name, merge_mean)
    return name


def grouped_mean(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Mean of non-NULL ``value`` per key through the partial/merge aggregate."""
    partials = mean_partials(df, keys, value)
    return partials.groupBy(*keys).agg(merge_mean("_sum", "_count").alias(out))


def grouped_mean_sql(
    spark: SparkSession, df: DataFrame, keys: Sequence[str], value: str, out: str,
    function_name: str = "merge_mean", view: str = "mean_partials",
) -> DataFrame:
    """The same mean written as SQL text that calls the registered aggregate."""
    register_mean_aggregate(spark, function_name)
    mean_partials(df, keys, value).createOrReplaceTempView(view)
    key_list = ", ".join(f"`{k}`" for k in keys)
    return spark.sql(
        f"SELECT {key_list}, {function_name}(_sum, _count) AS `{out}` FROM {view} GROUP BY {key_list}"
    )
