"""Text reports over the lines of books: word counts with two tokenisation
rules, totals, first words, search, block lists, a side count observed in
the same pass, piping through an external command and per-partition setup.

Splitting, lower-casing and counting are native expressions followed by a
partial aggregate, so common words such as "the" are combined on the map
side and never reach one task as raw tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablework.functions.text import contains_ignore_case, split_non_word, split_spaces
from tablework.operators.external import pipe_lines, words_per_line
from tablework.operators.relational import top_k
from tablework.sources.tables import read_table

# Default block list of the word-count report.
DEFAULT_BLOCKED = ["the", "of", "and", "to", "a", "in"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one row per line in a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def word_count_raw(lines: DataFrame) -> DataFrame:
    """Token counts after splitting at single spaces; case and punctuation kept."""
    words = lines.select(F.explode(split_spaces("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_normalized(lines: DataFrame) -> DataFrame:
    """Token counts after splitting at runs of non-word characters, lower-cased."""
    words = lines.select(F.explode(F.transform(split_non_word("line"), F.lower)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_book(lines: DataFrame) -> DataFrame:
    """The counts of ``word_count_normalized`` for each book."""
    words = lines.select("book_id", F.explode(F.transform(split_non_word("line"), F.lower)).alias("word"))
    return words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_sorted(lines: DataFrame) -> DataFrame:
    return word_count_normalized(lines).orderBy(F.asc("n"), F.asc("word"))


def total_words(lines: DataFrame) -> DataFrame:
    """Space-split tokens over all lines; an empty line counts 0."""
    per_line = F.when(F.col("line") == F.lit(""), F.lit(0)).otherwise(F.size(split_spaces("line")))
    return lines.agg(F.coalesce(F.sum(per_line), F.lit(0)).cast("long").alias("words"))


def top_first_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common lower-cased first tokens; the empty token counts."""
    first = F.get(split_spaces("line"), 0)
    counts = (
        lines.select(F.lower(first).alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


def grep_lines(lines: DataFrame, needle: str = "harbor") -> DataFrame:
    """Lines containing ``needle``, both sides lower-cased."""
    return lines.where(contains_ignore_case("line", needle)).select("line_id", "line")


def word_count_excluding(lines: DataFrame, blocked: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Normalised word counts without the blocked words.

    A large block list can be given as a DataFrame with a ``word`` column; it
    is removed with an anti join, which Spark broadcasts only when the list
    is measured to be small.
    """
    spark = lines.sparkSession
    if blocked is None:
        blocked = DEFAULT_BLOCKED
    if isinstance(blocked, DataFrame):
        block_df = blocked.select(F.lower("word").alias("word"))
    else:
        block_df = spark.createDataFrame([(w.lower(),) for w in blocked], "word string")
    return word_count_normalized(lines).join(block_df.distinct(), "word", "left_anti")


def word_count_with_blank_lines(lines: DataFrame, blank: Observation | None = None) -> tuple[DataFrame, Observation]:
    """Raw word counts and, observed on the same pass, the number of empty lines.

    The observation is filled by the first action on the returned DataFrame
    and keeps that value, so later actions do not count again.
    """
    blank = blank or Observation("blank_lines")
    observed = lines.observe(blank, F.count_if(F.col("line") == F.lit("")).alias("blank_lines"))
    return word_count_raw(observed), blank


def word_count_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_raw(read_table(spark, base_dir, "book_lines"))


def word_count_normalized_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_normalized(read_table(spark, base_dir, "book_lines"))


def word_count_by_book_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_by_book(read_table(spark, base_dir, "book_lines"))


def word_count_sorted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_sorted(read_table(spark, base_dir, "book_lines"))


def total_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_words(read_table(spark, base_dir, "book_lines"))


def top_first_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_first_words(read_table(spark, base_dir, "book_lines"))


def grep_book_lines_job(spark: SparkSession, base_dir: str, needle: str = "harbor") -> DataFrame:
    return grep_lines(read_table(spark, base_dir, "book_lines"), needle)


def word_count_excluding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_excluding(read_table(spark, base_dir, "book_lines"))


def word_count_with_blank_line_counter_job(
    spark: SparkSession, base_dir: str, blank: Observation | None = None,
) -> DataFrame:
    """Raw word counts; pass an ``Observation`` to read its ``blank_lines`` after the first action."""
    return word_count_with_blank_lines(read_table(spark, base_dir, "book_lines"), blank)[0]


def pipe_book_lines_job(spark: SparkSession, base_dir: str, command=None) -> DataFrame:
    return pipe_lines(read_table(spark, base_dir, "book_lines"), "line", command)


def partition_setup_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return words_per_line(read_table(spark, base_dir, "book_lines"), with_partition_id=True)


# The statements split lines with DuckDB's regular-expression splitter and
# apply the trailing-token rule with list functions.
_RAW_TOKENS = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_matches(line, '^ +$') THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(line, ' +$', ''), ' ') END
"""

_WORD_TOKENS = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_matches(line, '^[^A-Za-z0-9_]+$') THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END
"""

WORD_COUNT_RAW_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_RAW_TOKENS}) AS word FROM book_lines) GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT lower(unnest({_WORD_TOKENS})) AS word FROM book_lines) GROUP BY word
"""

WORD_COUNT_SORTED_SQL = WORD_COUNT_NORMALIZED_SQL.strip() + '\nORDER BY n, word COLLATE "binary"\n'

TOTAL_WORDS_SQL = f"""
SELECT CAST(coalesce(sum(CASE WHEN line = '' THEN 0 ELSE len({_RAW_TOKENS}) END), 0) AS BIGINT) AS words
FROM book_lines
"""

TOP_FIRST_WORDS_SQL = f"""
WITH f AS (SELECT lower(({_RAW_TOKENS})[1]) AS word FROM book_lines),
     c AS (SELECT word, count(*) AS n FROM f WHERE word IS NOT NULL GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word COLLATE "binary") AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word COLLATE "binary" LIMIT 10
"""

GREP_BOOK_LINES_SQL = """
SELECT line_id, line FROM book_lines WHERE contains(lower(line), 'harbor')
"""

WORD_COUNT_EXCLUDING_SQL = f"""
SELECT word, n FROM ({WORD_COUNT_NORMALIZED_SQL}) WHERE word NOT IN ('the', 'of', 'and', 'to', 'a', 'in')
"""

WORD_COUNT_WITH_BLANK_LINE_COUNTER_SQL = WORD_COUNT_RAW_SQL

PIPE_BOOK_LINES_SQL = """
SELECT line FROM book_lines
"""
