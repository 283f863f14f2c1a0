"""Storage and layout jobs: catalogue rows co-located by URL host, ratings
stored bucketed by user for repeated joins, and titles round-tripped through
a Hadoop key/value sequence file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablework.functions.text import url_host
from tablework.operators.layout import RangeLayout, partition_by, save_bucketed
from tablework.plans.movies import movie_titles
from tablework.session import work_path
from tablework.sources.files import read_long_text_sequence_file, write_long_text_sequence_file
from tablework.sources.tables import read_table


def movies_by_host(movies: DataFrame, partitions: int = 8) -> DataFrame:
    """Catalogue rows with their lower-cased URL host, co-located by host."""
    with_host = movies.select("movie_id", "url", url_host("url").alias("host"))
    return partition_by(with_host, partitions, "host")


def ratings_by_user_buckets(ratings: DataFrame, path: str, buckets: int = 200, table: str | None = None) -> DataFrame:
    """Ratings stored bucketed by ``user_id``; joins on ``user_id`` then skip its shuffle.

    An existing ``table`` of the session's catalogue is replaced; by default a new name is made up.
    """
    table = table or f"tablework_ratings_by_user_{uuid.uuid4().hex[:12]}"
    return save_bucketed(ratings.select("user_id", "movie_id", "rating", "rated_at"), table, "user_id", buckets, path)


def ratings_by_movie_ranges(ratings: DataFrame, path: str, parts: int = 32) -> RangeLayout:
    """Ratings stored by ranges of movie ids, for reports on some movies."""
    layout = RangeLayout(path, "movie_id")
    layout.store(ratings.select("user_id", "movie_id", "rating", "rated_at"), parts, then=["user_id", "rated_at", "rating"])
    return layout


def titles_sequence_roundtrip(movies: DataFrame, path: str) -> DataFrame:
    """Write id-to-title rows as a (LongWritable, Text) sequence file and read them back."""
    write_long_text_sequence_file(movie_titles(movies), "movie_id", "title", path)
    return read_long_text_sequence_file(movies.sparkSession, path, "movie_id", "title")


def partition_movies_by_host_job(spark: SparkSession, base_dir: str, partitions: int = 8) -> DataFrame:
    return movies_by_host(read_table(spark, base_dir, "movies"), partitions)


def ratings_partitioned_by_user_job(spark: SparkSession, base_dir: str, buckets: int = 200,
                                    path: str | None = None) -> DataFrame:
    return ratings_by_user_buckets(read_table(spark, base_dir, "ratings"), path or work_path(spark, "ratings-by-user"), buckets)


def ratings_range_layout_job(spark: SparkSession, base_dir: str, parts: int = 32, path: str | None = None) -> DataFrame:
    """All ratings as stored by ranges of movie ids, with the part that holds them."""
    path = path or work_path(spark, "ratings-by-movie")
    return ratings_by_movie_ranges(read_table(spark, base_dir, "ratings"), path, parts).read(spark)


def sequence_file_roundtrip_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    return titles_sequence_roundtrip(read_table(spark, base_dir, "movies"), path or work_path(spark, "titles-seq"))


PARTITION_MOVIES_BY_HOST_SQL = """
SELECT movie_id, url,
       CASE WHEN url IS NULL THEN NULL
            ELSE nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*@)?([^/?#:]*)', 2)), '') END AS host
FROM movies
"""

RATINGS_PARTITIONED_BY_USER_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
"""

SEQUENCE_FILE_ROUNDTRIP_SQL = """
SELECT movie_id, max(title) AS title FROM movies WHERE title IS NOT NULL GROUP BY movie_id
"""
