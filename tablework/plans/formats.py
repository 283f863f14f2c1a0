"""Round trips through other file formats and SQL over views shared across
sessions: delimited text, JSON lines with an inferred schema, libsvm label-plus-vector text,
and a global temporary view."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.plans.stats import MEASURES, complete_measures
from tablework.session import work_path
from tablework.sources.files import read_delimited, read_json_lines, read_libsvm
from tablework.sources.tables import read_table


def _escapes(sep: str) -> list[tuple[str, str]]:
    """Characters that can't stand in a field of delimited text, and what is written for them."""
    return [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0"), (sep, "\\s")]


def write_people_text(people: DataFrame, folder: str, sep: str = ",") -> None:
    """Write one headerless line per person: ``friend_id``, ``name``, ``age``, ``num_friends``.

    A backslash starts a two-letter code for characters that would break the
    line; ``\\N`` is NULL and ``\\e`` an empty name.  Every record is one line, so
    large files can be read in splits.
    """
    name = F.col("name")
    for plain, code in _escapes(sep):
        name = F.replace(name, F.lit(plain), F.lit(code))
    fields = [F.col("friend_id"), F.when(name == "", "\\e").otherwise(name), F.col("age"), F.col("num_friends")]
    line = F.concat_ws(sep, *[F.coalesce(f.cast("string"), F.lit("\\N")) for f in fields])
    people.select(line.alias("value")).write.text(folder)


def read_people_text(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Read what ``write_people_text`` wrote; malformed records fail the job."""
    schema = "friend_id bigint, name string, age int, num_friends int"
    rows = read_delimited(spark, folder, schema, sep, null="\\N")
    name = F.replace("name", F.lit("\\e"), F.lit(""))
    for plain, code in reversed(_escapes(sep)):  # the backslash itself comes last
        name = F.replace(name, F.lit(code), F.lit(plain))
    return rows.withColumn("name", name)


def json_roundtrip(people: DataFrame, folder: str) -> DataFrame:
    """Write people as JSON lines and read them back with an inferred schema.

    The JSON writer leaves NULL fields out of a record; on reading, a field
    missing from a record is NULL again, also when no record has it.  Inferred
    integer types are 64-bit.
    """
    people.write.mode("overwrite").json(folder)
    back = read_json_lines(people.sparkSession, folder)
    wide = {"int": "bigint", "float": "double"}
    return back.select(*[
        F.col(c) if c in back.columns else F.lit(None).cast(wide.get(kind, kind)).alias(c) for c, kind in people.dtypes])


def libsvm_roundtrip(samples: DataFrame, folder: str) -> DataFrame:
    """Write complete samples as libsvm text (label, m1..m4) and read them back.

    Reading declares the feature count, so no pass is spent sizing vectors.
    """
    rows = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(complete_measures(samples))
    rows.select("label", "features").write.mode("overwrite").format("libsvm").save(folder)
    back = read_libsvm(samples.sparkSession, folder, num_features=len(MEASURES))
    return back.select("label", vector_to_array("features", "float64").alias("features"))


def teenagers_global_view(spark: SparkSession, people: DataFrame, view: str = "people") -> DataFrame:
    """People aged 13 to 19 from SQL over a global temporary view.

    A global view lives in the ``global_temp`` database and is visible from
    every session of the application, not only the one that made it.
    """
    people.createOrReplaceGlobalTempView(view)
    return spark.newSession().sql(
        f"SELECT friend_id, name, age, num_friends FROM global_temp.{view} WHERE age BETWEEN 13 AND 19"
    )


def people_text_roundtrip_job(
    spark: SparkSession, base_dir: str, folder: str | None = None, sep: str = ",",
) -> DataFrame:
    """Write people as delimited text and read them back as they were."""
    folder = folder or work_path(spark, "people-text")
    write_people_text(read_table(spark, base_dir, "friends"), folder, sep)
    return read_people_text(spark, folder, sep)


def people_json_roundtrip_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return json_roundtrip(read_table(spark, base_dir, "friends"), folder or work_path(spark, "people-json"))


def samples_libsvm_roundtrip_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return libsvm_roundtrip(read_table(spark, base_dir, "samples"), folder or work_path(spark, "samples-libsvm"))


def teenagers_global_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return teenagers_global_view(spark, read_table(spark, base_dir, "friends"))


PEOPLE_JSON_ROUNDTRIP_SQL = """
SELECT friend_id, name, CAST(age AS BIGINT) AS age, CAST(num_friends AS BIGINT) AS num_friends FROM friends
"""

SAMPLES_LIBSVM_ROUNDTRIP_SQL = """
SELECT label, [m1, m2, m3, m4] AS features FROM samples
WHERE m1 IS NOT NULL AND NOT isnan(m1) AND m2 IS NOT NULL AND NOT isnan(m2)
  AND m3 IS NOT NULL AND NOT isnan(m3) AND m4 IS NOT NULL AND NOT isnan(m4)
"""

TEENAGERS_GLOBAL_VIEW_SQL = """
SELECT friend_id, name, age, num_friends FROM friends WHERE age >= 13 AND age <= 19
"""

PEOPLE_TEXT_ROUNDTRIP_SQL = "SELECT friend_id, name, age, num_friends FROM friends"
