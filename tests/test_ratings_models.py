import math
import os

import pytest
from pyspark.sql import functions as F

from tablework.operators.sampling import positions


def test_positions_split_hot_group_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3 == 0).cast("int").alias("g"), F.col("id"))
    out = positions(df, [F.col("id")], group=["g"], out="p", partitions=7)
    for g in (0, 1):
        ps = [r.p for r in out.where(F.col("g") == g).orderBy("id").collect()]
        assert ps == list(range(len(ps)))


@pytest.fixture(scope="module")
def small_ratings(spark, sf001):
    return spark.read.parquet(f"{sf001}/ratings.parquet")


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v")).repartition(9)
    out = positions(df, [F.col("v")], out="p", partitions=7)
    got = [(r.v, r.p) for r in out.orderBy("p").collect()]
    assert [p for _, p in got] == list(range(5000))
    assert [v for v, _ in got] == sorted(v for v, _ in got)
