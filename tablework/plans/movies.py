"""Movie-rating reports: histograms, popularity, titles, per-user and per-movie
rollups, summaries, set operations against reviews, SQL over files and save
modes.

All aggregates are plain ``groupBy`` aggregates, so Spark combines them on the
map side before shuffling: the one movie that holds a tenth of all ratings
never lands in one task as raw rows.  Titles are joined after aggregation,
to one row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablework.functions.similarity import register_text_similarity
from tablework.operators.relational import cogroup, sorted_values_with_repeats, top_k
from tablework.session import checkpointed, work_path
from tablework.sources.tables import read_table, table_path
from tablework.sources.text_tables import read_item_titles


# ---------------------------------------------------------------- core logic


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per non-NULL rating value, ordered by rating."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("rating")
    )


def movie_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie id; every row counts."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def popular_movies(ratings: DataFrame) -> DataFrame:
    """Movies by number of rating rows, most rated first, ties by lower id."""
    return movie_counts(ratings).orderBy(F.desc("n"), F.asc("movie_id"))


def movie_titles(movies: DataFrame) -> DataFrame:
    """One title per movie id: the greatest non-NULL title in code point order.

    Titles are kept byte for byte.  Spark compares strings by their UTF-8
    bytes, which is code point order.
    """
    return (
        movies.where(F.col("title").isNotNull())
        .groupBy("movie_id")
        .agg(F.max("title").alias("title"))
    )


def load_titles_text(spark: SparkSession, path: str) -> DataFrame:
    """One title per movie id from the catalogue's raw text.

    The number of lines skipped is ``skipped_lines`` in the metadata of column ``title``.
    """
    seen = Observation("titles")
    titles = checkpointed(movie_titles(read_item_titles(spark, path, seen)))
    return titles.withMetadata("title", {"skipped_lines": seen.get["skipped"]})


def title_search(movies: DataFrame, query: str = "silnt harbour", k: int = 10) -> DataFrame:
    """The ``k`` catalogue titles most similar to a typed one, ties by lower movie_id.

    The similarity is a user-defined function that SQL text calls by name.
    """
    spark = movies.sparkSession
    function = register_text_similarity(spark)
    found = spark.sql(
        f"SELECT movie_id, title, {function}(:query, title) AS similarity FROM {{titles}}",
        args={"query": query}, titles=movie_titles(movies))
    best = top_k(found, [F.desc("similarity"), F.asc("movie_id")], k)
    return best.select("rank", "movie_id", "title", "similarity")


def title_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_search(read_table(spark, base_dir, "movies"))


def popular_movies_named(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating counts per movie id with the title, NULL when the id has none."""
    counts = movie_counts(ratings)
    return (
        counts.join(movie_titles(movies), "movie_id", "left")
        .select("movie_id", "title", "n")
        .orderBy(F.desc("n"), F.asc("movie_id"))
    )


def top_ten_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies with titles, ties by lower id."""
    best = top_k(movie_counts(ratings), [F.desc("n"), F.asc("movie_id")], k)
    # The top-k side has at most k rows, so broadcasting it is bounded.
    return (
        F.broadcast(best)
        .join(movie_titles(movies), "movie_id", "left")
        .select("rank", "movie_id", "title", "n")
        .orderBy("rank")
    )


def user_rating_history(ratings: DataFrame, movies: DataFrame, user_id: int = 7) -> DataFrame:
    """Every rating row of one user, with titles, in time order."""
    mine = ratings.where(F.col("user_id") == F.lit(user_id))
    return (
        mine.join(movie_titles(movies), "movie_id", "left")
        .select("movie_id", "title", "rating", "rated_at")
        .orderBy("rated_at", "movie_id", "rating")
    )


def fold_total_ratings(ratings: DataFrame, zero: float = 10.0) -> DataFrame:
    """``zero`` plus the sum of all non-NULL ratings; the start value is added once."""
    return ratings.agg(
        (F.lit(float(zero)) + F.coalesce(F.sum("rating"), F.lit(0.0))).cast("double").alias("total")
    )


def user_rating_string(ratings: DataFrame) -> DataFrame:
    """Each user's non-NULL ratings, sorted, one decimal each, joined by commas."""
    lists = sorted_values_with_repeats(ratings, "user_id", "rating", "_values")
    text = F.array_join(F.transform("_values", lambda v: F.format_string("%.1f", v)), ",")
    return lists.select("user_id", text.alias("ratings"))


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Every movie id of each user's rows, repeats kept, sorted, with the row count."""
    lists = sorted_values_with_repeats(ratings, "user_id", "movie_id", "movie_ids")
    return lists.select("user_id", "movie_ids", F.size("movie_ids").cast("long").alias("n"))


def mean_rating_by_movie(ratings: DataFrame) -> DataFrame:
    """Fractional mean of each movie's non-NULL ratings and their number."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("mean_rating"), F.count("rating").alias("n"))
    )


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Count, sum, mean, extremes and population and sample variance and deviation."""
    r = F.col("rating")
    return ratings.agg(
        F.count(r).alias("n"),
        F.sum(r).alias("sum"),
        F.avg(r).alias("mean"),
        F.min(r).alias("min"),
        F.max(r).alias("max"),
        F.var_pop(r).alias("var_pop"),
        F.stddev_pop(r).alias("stddev_pop"),
        F.var_samp(r).alias("var_samp"),
        F.stddev_samp(r).alias("stddev_samp"),
    )


def rating_reports(ratings: DataFrame, folder: str) -> DataFrame:
    """Rows and mean rating per movie, per user and in all, from one kept copy of the ratings.

    The kept copy lives in memory only while the reports are written to
    ``folder``; they are read back from there.
    """
    kept = ratings.select("movie_id", "user_id", "rating").persist()
    figures = (F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    try:
        for report, key in (("movie", "movie_id"), ("user", "user_id"), ("all", None)):
            grouped = kept.groupBy(F.col(key).alias("id")).agg(*figures) if key else kept.agg(*figures).withColumn(
                "id", F.lit(None).cast("long"))
            grouped.select(F.lit(report).alias("report"), "id", "n", "mean_rating").write.mode("append").parquet(folder)
    finally:
        kept.unpersist()
    return ratings.sparkSession.read.parquet(folder)


def movie_scorecard(movies: DataFrame, ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every catalogue movie with its title and the figures of its ratings and reviews."""
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    reviewed = reviews.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("label") == 1.0).alias("positive"))
    listed = movies.groupBy("movie_id").agg(F.max("title").alias("title"))
    scored = reviewed.join(rated.join(listed, "movie_id", "right"), "movie_id", "right")
    return scored.select(
        "movie_id", "title", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating",
        F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), (F.col("positive") / F.col("n_reviews")).alias("positive_share"))


def genre_trend_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, rated movies and mean rating of every genre in every calendar year (UTC).

    Ratings are summed per movie and year before they meet the genres.
    """
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86400).cast("int")))
    yearly = ratings.groupBy("movie_id", year.alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("rated"))
    genres = movies.select("movie_id", F.explode("genres").alias("genre")).where("genre IS NOT NULL").distinct()
    return yearly.join(genres, "movie_id").where("year IS NOT NULL").groupBy("genre", "year").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_movies"), (F.sum("total") / F.sum("rated")).alias("mean_rating"))


def rating_reports_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return rating_reports(read_table(spark, base_dir, "ratings"), folder or work_path(spark, "rating-reports"))


def movie_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_scorecard(*[read_table(spark, base_dir, t) for t in ("movies", "ratings", "reviews")])


def genre_trend_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_trend_by_year(read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "movies"))


def distinct_rating_rows(ratings: DataFrame) -> DataFrame:
    """Exact repeated rows removed; NULL ratings compare equal."""
    return ratings.select("user_id", "movie_id", "rating", "rated_at").distinct()


def rated_and_reviewed_movies(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct movie ids found in both ratings and reviews."""
    rated = ratings.select("movie_id").distinct()
    return rated.join(reviews.select("movie_id"), "movie_id", "left_semi")


def rated_not_reviewed(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ratings rows of movies with no review, reported as a count per movie.

    This is the bag ``ratings.movie_id - reviews.movie_id`` with left repeats
    kept; counting first makes the anti join move one row per movie.
    """
    counts = movie_counts(ratings)
    return counts.join(reviews.select("movie_id"), "movie_id", "left_anti").select("movie_id", "n")


def movie_ratings_and_reviews(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """For every movie on either side: its sorted rating values and review ids."""
    return cogroup(ratings, reviews, "movie_id", "rating", "review_id", "ratings", "review_ids")


def movie_genres(movies: DataFrame) -> DataFrame:
    """All genres of each movie id over its catalogue rows (ids may repeat)."""
    return movies.groupBy("movie_id").agg(F.array_distinct(F.flatten(F.collect_list("genres"))).alias("genres"))


def off_topic_visits(ratings: DataFrame, movies: DataFrame, liked: float = 4.0) -> DataFrame:
    """Per user: rating rows ("visits") and how many fall outside the topics the user follows.

    A user follows the genres of the movies they rated ``liked`` or higher; a
    visit is off topic when its movie shares no genre with them.  The followed
    set per user is bounded by the number of genres, so it travels as one
    small array per user.
    """
    genres = movie_genres(movies)
    followed = (
        ratings.where(F.col("rating") >= F.lit(liked))
        .join(genres, "movie_id")
        .select("user_id", F.explode("genres").alias("genre"))
        .groupBy("user_id")
        .agg(F.collect_set("genre").alias("topics"))
    )
    empty = F.array().cast("array<string>")
    visits = ratings.select("user_id", "movie_id").join(genres, "movie_id", "left").join(followed, "user_id", "left")
    off = ~F.arrays_overlap(F.coalesce("genres", empty), F.coalesce("topics", empty))
    return visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.coalesce(off, F.lit(True))).alias("off_topic_visits")
    )


# ------------------------------------------------------------------- files


def count_by_movie_sql_on_file(spark: SparkSession, ratings_path: str) -> DataFrame:
    """Rating rows per movie with SQL that names the Parquet file directly."""
    escaped = ratings_path.replace("`", "``")
    return spark.sql(
        f"SELECT movie_id, count(*) AS n FROM parquet.`{escaped}` GROUP BY movie_id"
    )


SAVE_MODES = ("overwrite", "append", "error", "ignore")


def write_with_mode(df: DataFrame, folder: str, mode: str) -> DataFrame:
    """Write ``df`` as Parquet into ``folder`` with a save mode and read the folder back.

    ``error`` raises without writing when the folder already holds data;
    ``ignore`` then leaves it as it is.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
    df.write.mode(mode).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_titles(titles: DataFrame, folder: str) -> DataFrame:
    """Store the id-to-title table for reuse and return it as read back."""
    titles.write.mode("overwrite").parquet(folder)
    return titles.sparkSession.read.schema(titles.schema).parquet(folder)


# -------------------------------------------------------------------- jobs


def rating_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_histogram(read_table(spark, base_dir, "ratings"))


def popular_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return popular_movies(read_table(spark, base_dir, "ratings"))


def read_movie_titles_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    titles = movie_titles(read_table(spark, base_dir, "movies"))
    return write_titles(titles, out_dir or work_path(spark, "movie-titles"))


def popular_movies_named_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return popular_movies_named(read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "movies"))


def top_ten_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_ten_movies(read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "movies"))


def user_rating_history_job(spark: SparkSession, base_dir: str, user_id: int = 7) -> DataFrame:
    return user_rating_history(
        read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "movies"), user_id
    )


def fold_total_ratings_job(spark: SparkSession, base_dir: str, zero: float = 10.0) -> DataFrame:
    return fold_total_ratings(read_table(spark, base_dir, "ratings"), zero)


def user_rating_string_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_rating_string(read_table(spark, base_dir, "ratings"))


def ratings_by_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings_by_user(read_table(spark, base_dir, "ratings"))


def mean_rating_by_movie_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_rating_by_movie(read_table(spark, base_dir, "ratings"))


def rating_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_summary(read_table(spark, base_dir, "ratings"))


def distinct_rating_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_rating_rows(read_table(spark, base_dir, "ratings"))


def rated_and_reviewed_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rated_and_reviewed_movies(read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "reviews"))


def rated_not_reviewed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rated_not_reviewed(read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "reviews"))


def movie_ratings_and_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_ratings_and_reviews(read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "reviews"))


def off_topic_visits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return off_topic_visits(read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "movies"))


def sql_on_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_by_movie_sql_on_file(spark, table_path(base_dir, "ratings"))


def write_table_modes_job(
    spark: SparkSession, base_dir: str, mode: str = "overwrite", folder: str | None = None
) -> DataFrame:
    return write_with_mode(read_table(spark, base_dir, "ratings"), folder or work_path(spark, "ratings-table"), mode)


# --------------------------------------------------- SQL statements of results
# Each statement states a job's result over tables registered under their own
# names; the tests run them in DuckDB and compare.

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""

POPULAR_MOVIES_SQL = """
SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id ORDER BY n DESC, movie_id
"""

MOVIE_TITLES_SQL = """
SELECT movie_id, max(title) AS title FROM movies WHERE title IS NOT NULL GROUP BY movie_id
"""

POPULAR_MOVIES_NAMED_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
     t AS (SELECT movie_id, max(title) AS title FROM movies WHERE title IS NOT NULL GROUP BY movie_id)
SELECT c.movie_id, t.title, c.n FROM c LEFT JOIN t USING (movie_id) ORDER BY c.n DESC, c.movie_id
"""

TOP_TEN_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
     t AS (SELECT movie_id, max(title) AS title FROM movies WHERE title IS NOT NULL GROUP BY movie_id),
     r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, n FROM c)
SELECT r.rank, r.movie_id, t.title, r.n FROM r LEFT JOIN t USING (movie_id) WHERE r.rank <= 10 ORDER BY r.rank
"""

USER_RATING_HISTORY_SQL = """
WITH t AS (SELECT movie_id, max(title) AS title FROM movies WHERE title IS NOT NULL GROUP BY movie_id)
SELECT r.movie_id, t.title, r.rating, r.rated_at FROM ratings r LEFT JOIN t USING (movie_id)
WHERE r.user_id = 7 ORDER BY r.rated_at, r.movie_id, r.rating
"""

FOLD_TOTAL_RATINGS_SQL = """
SELECT CAST(10.0 + coalesce(sum(rating), 0) AS DOUBLE) AS total FROM ratings
"""

USER_RATING_STRING_SQL = """
SELECT user_id, string_agg(printf('%.1f', rating), ',' ORDER BY rating) AS ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

RATINGS_BY_USER_SQL = """
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS n FROM ratings GROUP BY user_id
"""

MEAN_RATING_BY_MOVIE_SQL = """
SELECT movie_id, avg(rating) AS mean_rating, count(rating) AS n FROM ratings
WHERE rating IS NOT NULL GROUP BY movie_id
"""

RATING_SUMMARY_SQL = """
SELECT count(rating) AS n, sum(rating) AS sum, avg(rating) AS mean, min(rating) AS min, max(rating) AS max,
       var_pop(rating) AS var_pop, stddev_pop(rating) AS stddev_pop,
       var_samp(rating) AS var_samp, stddev_samp(rating) AS stddev_samp
FROM ratings
"""

DISTINCT_RATING_ROWS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
"""

RATED_AND_REVIEWED_SQL = """
SELECT DISTINCT movie_id FROM ratings WHERE movie_id IN (SELECT movie_id FROM reviews)
"""

RATED_NOT_REVIEWED_SQL = """
SELECT movie_id, count(*) AS n FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM reviews) GROUP BY movie_id
"""

MOVIE_RATINGS_AND_REVIEWS_SQL = """
WITH ids AS (SELECT movie_id FROM ratings UNION SELECT movie_id FROM reviews)
SELECT ids.movie_id,
       coalesce((SELECT list(r.rating ORDER BY r.rating) FROM ratings r
                 WHERE r.movie_id = ids.movie_id AND r.rating IS NOT NULL), []::DOUBLE[]) AS ratings,
       coalesce((SELECT list(v.review_id ORDER BY v.review_id) FROM reviews v
                 WHERE v.movie_id = ids.movie_id), []::BIGINT[]) AS review_ids
FROM ids
"""

SQL_ON_FILES_SQL = """
SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id
"""

WRITE_TABLE_MODES_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
"""

OFF_TOPIC_VISITS_SQL = """
WITH g AS (SELECT movie_id, list_distinct(flatten(list(genres))) AS genres FROM movies GROUP BY movie_id),
     f AS (SELECT r.user_id, list_distinct(flatten(list(g.genres))) AS topics
           FROM ratings r JOIN g USING (movie_id) WHERE r.rating >= 4 GROUP BY r.user_id)
SELECT r.user_id, count(*) AS visits,
       count(*) FILTER (WHERE NOT list_has_any(coalesce(g.genres, []::VARCHAR[]), coalesce(f.topics, []::VARCHAR[]))) AS off_topic_visits
FROM ratings r LEFT JOIN g USING (movie_id) LEFT JOIN f ON f.user_id = r.user_id
GROUP BY r.user_id
"""

RATING_REPORTS_SQL = """
SELECT 'movie' AS report, movie_id AS id, count(*) AS n, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id
UNION ALL SELECT 'user', user_id, count(*), avg(rating) FROM ratings GROUP BY user_id
UNION ALL SELECT 'all', NULL, count(*), avg(rating) FROM ratings
"""

MOVIE_SCORECARD_SQL = """
WITH m AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id),
     r AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM ratings GROUP BY movie_id),
     v AS (SELECT movie_id, count(*) AS n, count(*) FILTER (label = 1.0) AS p FROM reviews GROUP BY movie_id)
SELECT m.movie_id, title, coalesce(r.n, 0) AS n_ratings, mean AS mean_rating, coalesce(v.n, 0) AS n_reviews,
       CAST(p AS DOUBLE) / v.n AS positive_share
FROM m LEFT JOIN r ON m.movie_id = r.movie_id LEFT JOIN v ON m.movie_id = v.movie_id
"""

GENRE_TREND_BY_YEAR_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies)
SELECT genre, CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS year, count(*) AS n,
       count(DISTINCT r.movie_id) AS n_movies, avg(rating) AS mean_rating
FROM ratings r JOIN g ON r.movie_id = g.movie_id WHERE genre IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL
"""
