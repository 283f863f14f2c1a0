import glob
import os

import pytest
from pyspark.sql import functions as F

from tablework.plans import loads, movies, storage
from tests.oracle import assert_same_rows

CASES = [
    (storage.partition_movies_by_host_job, storage.PARTITION_MOVIES_BY_HOST_SQL, False),
    (storage.ratings_partitioned_by_user_job, storage.RATINGS_PARTITIONED_BY_USER_SQL, False),
    (storage.sequence_file_roundtrip_job, storage.SEQUENCE_FILE_ROUNDTRIP_SQL, False),
    (movies.off_topic_visits_job, movies.OFF_TOPIC_VISITS_SQL, False),
    (loads.clean_ratings_load_job, loads.CLEAN_RATINGS_LOAD_SQL, False),
    (loads.latest_ratings_upsert_job, loads.LATEST_RATINGS_UPSERT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql, ordered=ordered)


def test_host_layout_law(spark, sf001):
    out = storage.partition_movies_by_host_job(spark, sf001, partitions=5)
    tagged = out.withColumn("pid", F.spark_partition_id())
    per_host = tagged.groupBy("host").agg(F.countDistinct("pid").alias("p")).where("p > 1").count()
    assert per_host == 0
    assert out.rdd.getNumPartitions() <= 5


def test_bucketed_ratings_join_without_shuffle_of_its_rows(spark, sf0001, scratch_dir):
    table = storage.ratings_partitioned_by_user_job(spark, sf0001, buckets=8, path=scratch_dir + "/b")
    other = spark.read.parquet(f"{sf0001}/ratings.parquet").groupBy("user_id").count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = table.join(other, "user_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan_side = [line for line in plan.splitlines() if "ratings_by_user" in line or "Bucketed: true" in line]
    assert scan_side, plan
    assert plan.count("Exchange hashpartitioning") <= 1
    tagged = table.withColumn("pid", F.spark_partition_id())
    assert tagged.groupBy("user_id").agg(F.countDistinct("pid").alias("p")).where("p > 1").count() == 0


def test_sequence_file_keeps_wide_keys_and_unicode(spark, scratch_dir):
    from tablework.sources.files import read_long_text_sequence_file, write_long_text_sequence_file

    # made-up titles for the test, one with a replacement character as in damaged text
    rows = [(2**40, "Ça va �"), (1, ""), (-3, "x" * 500)]
    df = spark.createDataFrame(rows, "movie_id long, title string")
    write_long_text_sequence_file(df, "movie_id", "title", scratch_dir + "/s")
    back = read_long_text_sequence_file(spark, scratch_dir + "/s", "movie_id", "title")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")


def test_load_is_idempotent_and_quarantines(spark, scratch_dir):
    # made-up catalogue and rating rows for the test
    mv = spark.createDataFrame([(1, "a", [])], "movie_id long, title string, genres array<string>")
    raw = _ratings(spark, [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (2, 1, None, 11), (3, 1, 3.5, 12), (4, 9, 5.0, 13), (5, 1, 5.0, 14)])
    target = scratch_dir + "/load"
    loaded, quarantine = loads.load_ratings(raw, mv, target, "b1")
    first = sorted(map(tuple, loaded.collect()))
    assert first == [(1, 1, 4.0, 10), (5, 1, 5.0, 14)]
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["bad_rating", "missing_rating", "unknown_movie"]
    loaded2, quarantine2 = loads.load_ratings(raw, mv, target, "b1")
    assert sorted(map(tuple, loaded2.collect())) == first and quarantine2.count() == 3
    # ids that look like a number and a date next to ones that don't
    for load_id in ("20250110", "20250110-b", "2025-01-10"):
        again, _ = loads.load_ratings(raw, mv, target, load_id)
        assert sorted(map(tuple, again.collect())) == first
    loaded3, quarantine3 = loads.load_ratings(raw, mv, target, "b2")
    assert sorted(map(tuple, loaded3.collect())) == first and quarantine3.count() == 3


def test_a_grown_table_loads_what_is_new(spark, scratch_dir):
    # made-up catalogue and rating rows for the test
    mv = spark.createDataFrame([(1, "a", [])], "movie_id long, title string, genres array<string>")
    old, new = [(1, 1, 4.0, 10), (2, 1, None, 11)], [(3, 1, 5.0, 12), (4, 1, 9.0, 13)]
    target = scratch_dir + "/grown"
    for rows, n in ((old, 1), (old[::-1], 1), (old + new, 2), (old + new, 2)):
        loaded, quarantine = loads.load_ratings(_ratings(spark, rows), mv, target)
        assert loaded.count() == quarantine.count() == n


def test_upsert_any_order_and_idempotent(spark, scratch_dir):
    b1 = _ratings(spark, [(1, 1, 3.0, 10), (1, 2, 2.0, 5), (2, 1, 6.0, 99)])
    b2 = _ratings(spark, [(1, 1, 4.0, 20), (1, 2, 1.0, 5), (2, 1, 1.0, 1)])
    expected = [(1, 1, 4.0, 20), (1, 2, 2.0, 5), (2, 1, 1.0, 1)]
    t1 = scratch_dir + "/a"
    loads.upsert_latest(b1, t1, "1", buckets=4)
    out = loads.upsert_latest(b2, t1, "2", buckets=4)
    assert sorted(map(tuple, out.collect())) == expected
    out = loads.upsert_latest(b2, t1, "2", buckets=4)
    assert sorted(map(tuple, out.collect())) == expected
    t2 = scratch_dir + "/b"
    loads.upsert_latest(b2, t2, "2", buckets=4)
    out = loads.upsert_latest(b1, t2, "1", buckets=4)
    assert sorted(map(tuple, out.collect())) == expected


@pytest.mark.parametrize("which,parts", [("sf0001", 32), ("odd_dir", 7)])
def test_range_layout_is_even_and_skips_files(spark, request, which, parts, scratch_dir):
    ratings = spark.read.parquet(f"{request.getfixturevalue(which)}/ratings.parquet")
    layout = storage.ratings_by_movie_ranges(ratings, scratch_dir + "/ranges", parts)
    bounds = sorted(layout.bounds(spark).collect())
    n = ratings.count()
    assert len(bounds) == parts and sum(b.n for b in bounds) == n and max(b.n for b in bounds) <= n / parts + 1
    assert all(a.greatest <= b.least for a, b in zip(bounds, bounds[1:]))
    rows = lambda df: sorted(map(repr, df.select(*ratings.columns).collect()))
    assert rows(layout.read(spark)) == rows(ratings)
    for low, high in ((50, 50), (60, 200), (None, 10), (10**12, None)):
        part = layout.read(spark, low, high)
        wanted = ratings.where(f"movie_id >= {low if low is not None else 0} AND movie_id <= {high if high is not None else 2**62}")
        assert rows(part) == rows(wanted)
    # with all other parts damaged on purpose, the parts in range still answer
    for b in bounds:
        if not b.least <= 50 <= b.greatest:
            for file in glob.glob(f"{scratch_dir}/ranges/rows/part={b.part}/*.parquet"):
                os.remove(file.replace("part-", ".part-") + ".crc")
                with open(file, "wb") as damaged:
                    damaged.write(b"no Parquet")
    spark.catalog.refreshByPath(scratch_dir + "/ranges/rows")
    assert rows(layout.read(spark, 50, 50, ratings.schema)) == rows(ratings.where("movie_id = 50"))
