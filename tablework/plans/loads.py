"""Restart-safe loading of rating rows into stored tables.

``load_ratings`` validates raw rows, quarantines bad ones with a reason and
appends the good ones without duplicates.  Each load has an id; it writes
its own partition of both tables (an overwrite of that partition, so a rerun
replaces a half-written attempt) and then records itself in a load log.  A
rerun of a recorded load does nothing.  Rows already loaded by earlier loads
are removed with an anti join, so nothing is ever loaded twice.

``upsert_latest`` keeps one current rating per (user, movie).  The table is
partitioned by a hash bucket of the key, and a batch rewrites only the
buckets it touches.  The survivor of a key is the row with the greatest
``rated_at`` (then the greater rating); that choice is a ``max``, so merging is
idempotent and independent of batch order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import checkpointed, work_path
from tablework.sources.schemas import RATINGS
from tablework.sources.tables import read_table

# Declared, so that a load id in a folder's name is never read back as a number or a date.
_LOADED = "user_id bigint, movie_id bigint, rating double, rated_at bigint, load_id string"
_QUARANTINED = _LOADED.replace(", load_id", ", reason string, load_id")
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
VALID_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolve now, so a missing folder raises here
        return df
    except AnalysisException:
        return None


def rating_problem(movie_known: Column) -> Column:
    """The first reason a rating row is bad, or NULL for a good row."""
    return (
        F.when(F.col("rating").isNull(), F.lit("missing_rating"))
        .when(~F.col("rating").isin(VALID_RATINGS), F.lit("bad_rating"))
        .when(~movie_known, F.lit("unknown_movie"))
    )


def classify_ratings(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Raw rows with a ``reason`` column (NULL when the row is good)."""
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    flagged = raw.select(*RATING_COLUMNS).join(known, "movie_id", "left")
    return flagged.select(*RATING_COLUMNS, rating_problem(F.col("_known").isNotNull()).alias("reason"))


def content_id(rows: DataFrame) -> str:
    """An id that equal sets of rating rows share, whatever their order."""
    # hashing skips NULLs, so where they stand is hashed as well
    digest = F.xxhash64(*RATING_COLUMNS, *[F.col(c).isNull() for c in RATING_COLUMNS])
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(digest.cast("decimal(38,0)")), F.lit(0))).first()
    return f"{n}_{int(total) % (1 << 64):016x}"


def _unseen(rows: DataFrame, table: DataFrame | None, load_id: str) -> DataFrame:
    """``rows`` without those that other loads have put into ``table``.

    Only the part of ``table`` from the time span of ``rows`` is read and shuffled.
    """
    if table is None:
        return rows
    span = rows.agg(F.min("rated_at"), F.max("rated_at")).first()
    near = F.col("rated_at").isNull() | F.col("rated_at").between(*span)
    earlier = table.where((F.col("load_id") != F.lit(load_id)) & near).select(*rows.columns)
    return rows.join(earlier, [rows[c].eqNullSafe(earlier[c]) for c in rows.columns], "left_anti")


def load_ratings(
    raw: DataFrame, movies: DataFrame, target: str, load_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load one batch of raw ratings into ``target``; returns (loaded, quarantine) tables.

    Without a ``load_id`` the batch is known by its content, so the same rows
    load nothing again and a table that has grown loads what is new.
    """
    spark = raw.sparkSession
    load_id = load_id or content_id(raw)
    loaded_path, quarantine_path, log_path = f"{target}/loaded", f"{target}/quarantine", f"{target}/load_log"
    log = _read_or_none(spark, log_path, "load_id string, loaded bigint, quarantined bigint")
    if log is None or log.where(F.col("load_id") == F.lit(load_id)).isEmpty():
        classified = checkpointed(classify_ratings(raw, movies))
        good = classified.where(F.col("reason").isNull()).select(*RATING_COLUMNS).distinct()
        good = checkpointed(_unseen(good, _read_or_none(spark, loaded_path, _LOADED), load_id))
        bad = classified.where(F.col("reason").isNotNull())
        bad = checkpointed(_unseen(bad, _read_or_none(spark, quarantine_path, _QUARANTINED), load_id))
        good.write.mode("overwrite").parquet(f"{loaded_path}/load_id={load_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/load_id={load_id}")
        entry = spark.createDataFrame([(load_id, good.count(), bad.count())], "load_id string, loaded bigint, quarantined bigint")
        entry.write.mode("append").parquet(log_path)
    loaded = spark.read.schema(_LOADED).parquet(loaded_path).select(*RATING_COLUMNS)
    quarantine = spark.read.schema(_QUARANTINED).parquet(quarantine_path)
    return loaded, quarantine


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(buckets)).cast("int")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (user, movie): greatest ``rated_at``, then greatest rating."""
    best = F.max(F.struct("rated_at", "rating"))
    return rows.groupBy("user_id", "movie_id").agg(best.alias("_b")).select(
        "user_id", "movie_id", F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at")
    )


def upsert_latest(batch: DataFrame, target: str, batch_id: str, buckets: int = 64) -> DataFrame:
    """Merge one batch into the current-ratings table at ``target`` and return the table.

    Rows with a NULL rating or one outside 1 to 5 are not applied; they go to
    a quarantine partition of this batch with a reason.
    """
    spark = batch.sparkSession
    table_path, quarantine_path = f"{target}/current", f"{target}/quarantine"
    rows = batch.select(*RATING_COLUMNS)
    reason = (
        F.when(F.col("rating").isNull(), F.lit("missing_rating"))
        .when(~F.col("rating").between(1.0, 5.0), F.lit("bad_rating"))
    )
    marked = rows.withColumn("reason", reason)
    marked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    fresh = latest_per_key(marked.where(F.col("reason").isNull())).withColumn("bucket", _bucket(buckets))
    fresh = checkpointed(fresh)
    current = _read_or_none(spark, table_path)
    if current is not None:
        touched = fresh.select("bucket").distinct()
        stored = current.join(touched, "bucket", "left_semi").select(*RATING_COLUMNS, "bucket")
        merged = latest_per_key(stored.drop("bucket").unionByName(fresh.drop("bucket"))).withColumn(
            "bucket", _bucket(buckets)
        )
    else:
        merged = fresh
    # Materialise before writing: the write replaces partitions this plan reads.
    merged = checkpointed(merged)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_path)
    )
    return spark.read.parquet(table_path).select(*RATING_COLUMNS)


def clean_ratings_load_job(spark: SparkSession, base_dir: str, target: str | None = None,
                           load_id: str | None = None) -> DataFrame:
    raw = spark.read.schema(RATINGS).parquet(f"{base_dir.rstrip('/')}/ratings.parquet")
    loaded, _ = load_ratings(raw, read_table(spark, base_dir, "movies"), target or work_path(spark, "ratings-load"), load_id)
    return loaded


def latest_ratings_upsert_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    return upsert_latest(read_table(spark, base_dir, "ratings"), target or work_path(spark, "ratings-current"), "full")


CLEAN_RATINGS_LOAD_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating IN (1, 2, 3, 4, 5) AND movie_id IN (SELECT movie_id FROM movies)
"""

LATEST_RATINGS_UPSERT_SQL = """
SELECT user_id, movie_id, b.r AS rating, b.t AS rated_at FROM (
  SELECT user_id, movie_id, max({'t': rated_at, 'r': rating}) AS b FROM ratings
  WHERE rating BETWEEN 1 AND 5 GROUP BY user_id, movie_id)
"""
