import pytest
from pyspark.sql import functions as F

from tablework.plans import movies as m
from tests.oracle import assert_same_rows

CASES = [
    (m.rating_histogram_job, m.RATING_HISTOGRAM_SQL, True),
    (m.popular_movies_job, m.POPULAR_MOVIES_SQL, True),
    (m.read_movie_titles_job, m.MOVIE_TITLES_SQL, False),
    (m.popular_movies_named_job, m.POPULAR_MOVIES_NAMED_SQL, True),
    (m.top_ten_movies_job, m.TOP_TEN_MOVIES_SQL, True),
    (m.user_rating_history_job, m.USER_RATING_HISTORY_SQL, False),
    (m.fold_total_ratings_job, m.FOLD_TOTAL_RATINGS_SQL, False),
    (m.user_rating_string_job, m.USER_RATING_STRING_SQL, False),
    (m.ratings_by_user_job, m.RATINGS_BY_USER_SQL, False),
    (m.mean_rating_by_movie_job, m.MEAN_RATING_BY_MOVIE_SQL, False),
    (m.rating_summary_job, m.RATING_SUMMARY_SQL, False),
    (m.distinct_rating_rows_job, m.DISTINCT_RATING_ROWS_SQL, False),
    (m.rated_and_reviewed_movies_job, m.RATED_AND_REVIEWED_SQL, False),
    (m.rated_not_reviewed_job, m.RATED_NOT_REVIEWED_SQL, False),
    (m.movie_ratings_and_reviews_job, m.MOVIE_RATINGS_AND_REVIEWS_SQL, False),
    (m.sql_on_files_job, m.SQL_ON_FILES_SQL, False),
    (m.movie_scorecard_job, m.MOVIE_SCORECARD_SQL, False),
    (m.genre_trend_by_year_job, m.GENRE_TREND_BY_YEAR_SQL, False),
    (m.rating_reports_job, m.RATING_REPORTS_SQL, False),
    (m.write_table_modes_job, m.WRITE_TABLE_MODES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql, ordered=ordered)


def test_user_history_keeps_order_with_ties(spark, sf001):
    rows = m.user_rating_history_job(spark, sf001).collect()
    keys = [(r.rated_at, r.movie_id, -1 if r.rating is None else r.rating) for r in rows]
    assert keys == sorted(keys)


def test_fold_adds_start_value_once_on_many_partitions(spark):
    df = spark.range(1, 6).select(F.col("id").cast("double").alias("rating")).repartition(4)
    assert m.fold_total_ratings(df, 10).first().total == 25.0
    empty = df.where("rating > 100")
    assert m.fold_total_ratings(empty, 10).first().total == 10.0


def test_summary_matches_known_answer(spark):
    df = spark.range(1, 11).select(F.col("id").cast("double").alias("rating"))
    r = m.rating_summary(df).first()
    assert r.n == 10 and r.mean == 5.5
    assert abs(r.var_pop - 8.25) < 1e-12
    assert abs(r.var_samp - 9.1666666667) < 1e-9
    one = m.rating_summary(df.limit(1)).first()
    assert one.var_samp is None and one.var_pop == 0.0


def test_write_modes(spark, sf0001, scratch_dir):
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    n = ratings.count()
    folder = f"{scratch_dir}/t"
    assert m.write_with_mode(ratings, folder, "error").count() == n
    assert m.write_with_mode(ratings, folder, "append").count() == 2 * n
    assert m.write_with_mode(ratings, folder, "ignore").count() == 2 * n
    with pytest.raises(Exception):
        m.write_with_mode(ratings, folder, "error")
    assert spark.read.parquet(folder).count() == 2 * n
    assert m.write_with_mode(ratings, folder, "overwrite").count() == n
    with pytest.raises(ValueError):
        m.write_with_mode(ratings, folder, "merge")
