import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablework.streaming import posts as ps
from tests.oracle import assert_same_rows


def test_posts_ingest_matches_sql(spark, sf001, scratch_dir):
    out = ps.posts_ingest_job(spark, sf001, folder=scratch_dir)
    assert_same_rows(out, sf001, ps.POSTS_INGEST_SQL)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_window_counts_match_sql(spark, request, which, scratch_dir):
    base = request.getfixturevalue(which)
    out = ps.hashtag_window_counts_stream_job(spark, base, folder=scratch_dir)
    assert_same_rows(out, base, ps.HASHTAG_WINDOW_COUNTS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_trending_matches_sql(spark, request, which, scratch_dir):
    base = request.getfixturevalue(which)
    out = ps.trending_hashtags_stream_job(spark, base, folder=scratch_dir)
    assert_same_rows(out, base, ps.TRENDING_HASHTAGS_SQL)


def _split_source(spark, base, folder, parts=3):
    posts = spark.read.parquet(f"{base}/posts.parquet")
    ordered = posts.withColumn("_r", F.percent_rank().over(Window.orderBy("ingested_at", "post_id")))
    paths = []
    for i in range(parts):
        lo, hi = i / parts, (i + 1) / parts
        part = ordered.where((F.col("_r") >= lo) & ((F.col("_r") < hi) if i < parts - 1 else F.lit(True))).drop("_r")
        path = os.path.join(folder, f"stage-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_restart_resumes_without_loss_or_double_counting(spark, sf0001, scratch_dir):
    staged = _split_source(spark, sf0001, os.path.join(scratch_dir, "staged"))
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)

    def add(i):
        for name in os.listdir(staged[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged[i], name), os.path.join(source, f"part-{i}.parquet"))

    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    table, tck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "tck")
    for i in range(3):
        add(i)
        stream = ps.read_posts_stream(spark, source, max_files_per_trigger=1)
        query, writer = ps.run_window_counts(stream, out, ck, 300, 1, top=10)
        query.awaitTermination()
        ps.ingest_posts(ps.read_posts_stream(spark, source), table, tck).awaitTermination()
    # a replay of the last run changes nothing
    query, writer = ps.run_window_counts(ps.read_posts_stream(spark, source), out, ck, 300, 1, top=10)
    query.awaitTermination()
    assert_same_rows(writer.current(spark), sf0001, ps.TRENDING_HASHTAGS_SQL)
    assert_same_rows(spark.read.parquet(table), sf0001, ps.POSTS_INGEST_SQL)


def test_window_law_tumbling_counts_each_tag_once(spark, sf0001, scratch_dir):
    out = ps.hashtag_window_counts_stream_job(spark, sf0001, folder=scratch_dir, window=60, slide=60)
    total = out.agg(F.sum("n")).first()[0]
    posts = spark.read.parquet(f"{sf0001}/posts.parquet").dropDuplicates(["post_id"])
    tags = posts.select(F.explode(ps.hashtags("text"))).count()
    assert total == tags




def test_a_post_first_delivered_hours_late_is_kept_once(spark, scratch_dir):
    source, table, ck = (os.path.join(scratch_dir, x) for x in ("source", "table", "ck"))
    row = "{} AS post_id, 1L AS author_id, timestamp'2026-06-01 {}:00:00' AS created_at, " \
          "timestamp'2026-06-01 {}:00:00' AS ingested_at, 'en' AS lang, '#made_up' AS text"
    # the second post is delivered three times, once with a later ingested_at
    for post, hour, ingested in ((1, 10, 10), (2, "07", "07"), (2, "07", "07"), (2, "07", 11)):
        spark.range(1).selectExpr(*row.format(f"{post}L", hour, ingested).split(", ")).coalesce(1).write.mode("append").parquet(source)
        ps.ingest_posts(ps.read_posts_stream(spark, source + "/"), table, ck).awaitTermination()
        query, windows = ps.run_window_counts(ps.read_posts_stream(spark, source + "/"), scratch_dir, ck + "-windows", 2, 1)
        query.awaitTermination()
    assert sorted(r.post_id for r in spark.read.parquet(table).collect()) == [1, 2]
    assert [r.n for r in windows.current(spark).orderBy("window_start").collect()] == [1, 1, 1, 1]


def test_late_posts_correct_stored_windows(spark, scratch_dir):
    import random

    # made-up tags at random seconds, delivered in random order over several batches
    rng = random.Random(3)
    rows = [(n, rng.randint(0, 50), rng.choice(["#a", "#b #b", "#c #a", "none", "#é"])) for n in range(120)]
    for window, slide, top in ((6, 2, None), (10, 1, 2)):
        folder = f"{scratch_dir}/{window}"
        for part in range(2):
            posts = spark.createDataFrame(rows[part::2], "post_id long, second int, text string").selectExpr(
                "post_id", "1L AS author_id", "timestamp_millis(second * 1000L + 900) AS created_at",
                "timestamp_seconds(99) AS ingested_at", "'en' AS lang", "text")
            posts.coalesce(1).write.mode("append").parquet(f"{folder}/source")
            query, table = ps.run_window_counts(
                ps.read_posts_stream(spark, f"{folder}/source/"), f"{folder}/out", f"{folder}/ck", window, slide, top)
            query.awaitTermination()
        want = {}
        for start in range(-window // slide * slide, 51, slide):
            tags = [t for _, second, text in rows if start <= second < start + window for t in text.split() if t[0] == "#"]
            ranked = sorted((-tags.count(t), t) for t in set(tags))
            want |= {(start, t): -n for n, t in ranked[:top]}
        found = table.current(spark).selectExpr("unix_seconds(window_start) AS start", "hashtag", "n").collect()
        assert {(r.start, r.hashtag): r.n for r in found} == want and len(found) == len(want)


def test_hashtags_are_cut_out_before_copies_of_posts_are_found(spark):
    # made-up posts: one delivered twice, one without a text, one with an empty text and one with a lone sign
    posts = spark.createDataFrame(
        [(1, 5.5, "#a b #a"), (1, 5.5, "#a b #a"), (2, 6.0, None), (3, 6.0, ""), (4, -0.5, "# #é")], "post_id long, s double, text string"
    ).selectExpr("post_id", "timestamp_micros(bigint(s * 1000000)) AS created_at", "text")
    found = ps.tag_seconds(posts)
    assert sorted(tuple(r) for r in found.collect()) == [(-1, "#"), (-1, "#é"), (5, "#a"), (5, "#a")]
    after_shuffle = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(post_id")[0]
    assert "text#" not in after_shuffle


def test_window_counts_do_not_look_up_state_rows_to_count_them(spark, scratch_dir):
    posts = spark.createDataFrame([(1, "#a"), (2, "#b")], "post_id long, text string").selectExpr(
        "post_id", "1L AS author_id", "timestamp_seconds(0) AS created_at", "timestamp_seconds(0) AS ingested_at", "'en' AS lang", "text")
    setting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = spark.conf.get(setting, None)
    for part in (1, 2):  # the second run goes on from the first one's state
        posts.where(f"post_id <= {part}").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/source")
        query, table = ps.run_window_counts(
            ps.read_posts_stream(spark, f"{scratch_dir}/source/"), f"{scratch_dir}/out", f"{scratch_dir}/ck", 2, 1)
        query.awaitTermination()
        assert {o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]} == {0}
        assert sorted((r.hashtag, r.n) for r in table.current(spark).collect()) == [("#a", 1)] * 2 + [("#b", 1)] * 2 * (part - 1)
    assert spark.conf.get(setting, None) == before


def test_neighbouring_windows_with_equal_counts_are_stored_as_one_row(spark, scratch_dir):
    # made-up tags: one occurs twice within 10 seconds, another one once
    posts = spark.createDataFrame([(1, 1000, "#a"), (2, 1010, "#a #b")], "post_id long, second long, text string").selectExpr(
        "post_id", "1L AS author_id", "timestamp_seconds(second) AS created_at", "timestamp_seconds(0) AS ingested_at", "'en' AS lang", "text")
    posts.coalesce(1).write.parquet(f"{scratch_dir}/source")
    query, table = ps.run_window_counts(
        ps.read_posts_stream(spark, f"{scratch_dir}/source/"), f"{scratch_dir}/out", f"{scratch_dir}/ck", 300, 1)
    query.awaitTermination()
    # windows from 701 to 1010 hold them; those from 900 on are in a second stretch
    found = [(r.item, r.n, r.first, r.last) for r in spark.read.parquet(table.path).collect()]
    assert sorted(found) == [("#a", 1, 701, 710), ("#a", 1, 1001, 1010), ("#a", 2, 711, 899), ("#a", 2, 900, 1000),
                             ("#b", 1, 711, 899), ("#b", 1, 900, 1010)]
    assert table.current(spark).count() == 610


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_author_sessions_match_sql(spark, request, which, scratch_dir):
    base = request.getfixturevalue(which)
    assert_same_rows(ps.author_sessions_stream_job(spark, base, folder=scratch_dir), base, ps.AUTHOR_SESSIONS_SQL)


def test_late_events_lengthen_and_join_sessions(spark, scratch_dir):
    from tablework.streaming.sessions import run_sessions

    # made-up events of two authors, in the order of arrival; the gap is 10 seconds
    for n, seconds in enumerate([[0, 30], [20, 45], [9, 12, 30]]):
        rows = [(author, s) for author in (1, 2) for s in seconds]
        events = spark.createDataFrame(rows, "key long, s int").selectExpr("key", "timestamp_seconds(s) AS at").coalesce(1)
        events.write.mode("append").parquet(f"{scratch_dir}/source")
        stream = spark.readStream.schema(events.schema).parquet(f"{scratch_dir}/source")
        query, table = run_sessions(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck", 10)
        query.awaitTermination()
        found = table.current(spark).where("key = 2").selectExpr("unix_seconds(session_start) AS a", "unix_seconds(session_end) AS b", "n")
        assert sorted(map(tuple, found.collect())) == [
            [(0, 0, 1), (30, 30, 1)], [(0, 0, 1), (20, 20, 1), (30, 30, 1), (45, 45, 1)], [(0, 20, 4), (30, 30, 2), (45, 45, 1)]][n]


def test_sessions_of_many_keys_are_kept_together(spark, scratch_dir):
    from tablework.streaming.sessions import run_sessions

    # made-up events of 3000 authors: one each, and later a second one for every third author
    for low, step, second in ((0, 1, 100), (0, 3, 105)):
        events = spark.range(low, 3000, step).selectExpr("id AS key", f"timestamp_seconds({second}) AS at").coalesce(1)
        events.write.mode("append").parquet(f"{scratch_dir}/source")
        stream = spark.readStream.schema(events.schema).parquet(f"{scratch_dir}/source")
        query, table = run_sessions(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck", 10)
        query.awaitTermination()
        assert max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]) <= 1000
    found = table.current(spark).selectExpr("key", "unix_seconds(session_end) - unix_seconds(session_start) AS s", "n").collect()
    assert sorted(map(tuple, found)) == [(k, 0, 1) if k % 3 else (k, 5, 2) for k in range(3000)]
