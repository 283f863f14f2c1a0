"""Social-post streams: a de-duplicated landing table and hashtag counts over
sliding event-time windows, with checkpoints so a restart resumes exactly.

De-duplication.  Posts are told apart by ``post_id`` alone: whatever else a
redelivery changes, such as its ``ingested_at``, it adds nothing.  No watermark
ends this: a post may first arrive hours after others and still counts, once.

Window counts.  Every post counts however late, so windows over ``created_at``
never close for good.  Keyed state holds the counts (see ``windows``), and each
micro-batch returns just the stretches of windows that its posts changed.  They
are stored under the batch id, so a replayed batch replaces its own output; a
stretch's current rows are those of the latest batch that changed it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.text import hashtags
from tablework.operators.relational import top_k_per_group
from tablework.session import work_path
from tablework.sources.schemas import POSTS
from tablework.sources.tables import table_path
from tablework.streaming.sessions import run_sessions
from tablework.streaming.windows import STRETCH_ROWS, sliding_counts, state_on_disk


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one stored file (file streams watch directories or globs)."""
    if path.endswith("/") or "[" in path or "*" in path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_posts_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts as a stream with the declared schema, from a folder, glob or single file."""
    reader = spark.readStream.schema(POSTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(single_file_glob(path))


def unique_posts(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies of posts, and no post for being late.

    Without a watermark the state keeps the id of every post seen; for a long
    stream start the query within ``windows.state_on_disk``.
    """
    return stream.dropDuplicates(["post_id"])


def ingest_posts(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Append unique posts to a Parquet table; the checkpoint makes restarts exact."""
    query = (
        unique_posts(stream)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return query


# ----------------------------------------------------------- window counts


def tag_seconds(posts: DataFrame) -> DataFrame:
    """``second`` and ``item`` of every hashtag that occurs in a post, without redelivered copies of posts.

    Texts are cut once and before copies are found, so that only hashtags are shuffled for that.
    """
    second = F.floor(F.unix_micros("created_at") / F.lit(1_000_000)).alias("second")
    tagged = unique_posts(posts.select("post_id", second, hashtags("text").alias("items")))
    return tagged.select("second", F.explode("items").alias("item"))


class WindowTable:
    """Stored windows: what each micro-batch changed, and the rows that hold now.

    Neighbouring windows with the same count of a hashtag are stored as one row.
    """

    _ROWS = f"{STRETCH_ROWS}, batch_id long"

    def __init__(self, folder: str, window: int = 300, slide: int = 1, top: int | None = None):
        self.path, self.window, self.slide, self.top = f"{folder.rstrip('/')}/windows", window, slide, top

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """Every window's hashtags with their counts; with ``top``, that many of the most frequent, ranked."""
        try:
            stored = spark.read.schema(self._ROWS).parquet(self.path)
        except AnalysisException:  # no batch was stored yet
            stored = spark.createDataFrame([], self._ROWS)
        # a rank that is limited to 1 drops older rows before the shuffle already
        newest = F.rank().over(Window.partitionBy("stretch", "share").orderBy(F.desc("batch_id")))
        counts = stored.withColumn("newest", newest).where("newest = 1").select(
            F.explode(F.sequence("first", "last", F.lit(self.slide).cast("long"))).alias("start"), "item", "n").select(
            F.timestamp_seconds("start").alias("window_start"),
            F.timestamp_seconds(F.col("start") + self.window).alias("window_end"), F.col("item").alias("hashtag"), "n")
        if not self.top:
            return counts
        ranked = top_k_per_group(counts, ["window_start"], [F.desc("n"), F.asc("hashtag")], self.top)
        return ranked.select("window_start", "window_end", "rank", "hashtag", "n")


def run_window_counts(stream: DataFrame, folder: str, checkpoint: str, window: int = 300, slide: int = 1,
                      top: int | None = None, trigger: dict | None = None):
    """Start the windowed hashtag counting stream; returns the query and the table it keeps."""
    table = WindowTable(folder, window, slide, top)
    changed = sliding_counts(tag_seconds(stream), window, slide, top)
    with state_on_disk(stream.sparkSession, count_rows=False):  # the state has a row for every post
        query = (
            changed.writeStream.foreachBatch(table)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
    return query, table


# -------------------------------------------------------------------- jobs


def posts_ingest_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or work_path(spark, "posts-ingest")
    stream = read_posts_stream(spark, table_path(base_dir, "posts"))
    ingest_posts(stream, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(POSTS).parquet(f"{folder}/table")


def hashtag_window_counts_stream_job(spark: SparkSession, base_dir: str, folder: str | None = None,
                                     window: int = 300, slide: int = 1) -> DataFrame:
    folder = folder or work_path(spark, "hashtag-windows")
    stream = read_posts_stream(spark, table_path(base_dir, "posts"))
    query, table = run_window_counts(stream, f"{folder}/out", f"{folder}/checkpoint", window, slide)
    query.awaitTermination()
    return table.current(spark)


def trending_hashtags_stream_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or work_path(spark, "trending-hashtags")
    stream = read_posts_stream(spark, table_path(base_dir, "posts"))
    query, table = run_window_counts(stream, f"{folder}/out", f"{folder}/checkpoint", 300, 1, top=10)
    query.awaitTermination()
    return table.current(spark)


def author_sessions_stream_job(spark: SparkSession, base_dir: str, folder: str | None = None, gap_seconds: float = 1800) -> DataFrame:
    """Posting sessions of every author, from the stream of posts."""
    folder = folder or work_path(spark, "author-sessions")
    stream = unique_posts(read_posts_stream(spark, table_path(base_dir, "posts")))
    events = stream.select(F.col("author_id").alias("key"), F.col("created_at").alias("at"))
    query, table = run_sessions(events, f"{folder}/out", f"{folder}/checkpoint", gap_seconds)
    query.awaitTermination()
    return table.current(spark).withColumnsRenamed({"key": "author_id", "n": "n_posts"})


AUTHOR_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT post_id, author_id, created_at FROM posts),
     b AS (SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 30 MINUTE, true) AS begins
           FROM p WINDOW w AS (PARTITION BY author_id ORDER BY created_at)),
     s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY author_id ORDER BY created_at) AS session FROM b)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_posts
FROM s GROUP BY author_id, session
"""

_TAGS = """
WITH p AS (SELECT DISTINCT post_id, created_at, text FROM posts),
     t AS (SELECT CAST(floor(epoch_us(created_at) / 1000000) AS BIGINT) AS s, tok AS hashtag
           FROM (SELECT created_at, unnest(string_split(text, ' ')) AS tok FROM p WHERE text IS NOT NULL)
           WHERE starts_with(tok, '#')),
     w AS (SELECT unnest(range(s - 299, s + 1)) AS start, hashtag FROM t),
     c AS (SELECT start, hashtag, count(*) AS n FROM w GROUP BY start, hashtag)
"""

HASHTAG_WINDOW_COUNTS_SQL = _TAGS + """
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 300) AS window_end, hashtag, n FROM c
"""

TRENDING_HASHTAGS_SQL = _TAGS + """,
     r AS (SELECT start, hashtag, n,
                  CAST(row_number() OVER (PARTITION BY start ORDER BY n DESC, hashtag COLLATE "binary") AS INTEGER) AS rank
           FROM c)
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 300) AS window_end, rank, hashtag, n
FROM r WHERE rank <= 10
"""

POSTS_INGEST_SQL = """
SELECT DISTINCT post_id, author_id, created_at, ingested_at, lang, text FROM posts
"""
