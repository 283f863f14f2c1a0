"""People reports over a social site's member table: truncated friend-count
averages, SQL over a registered view, filters, projections and a custom
aggregate callable from SQL.

Friend-count averages are ``sum div count`` integer divisions: the reports
truncate them by definition.  Grouping by name or age is a partial
aggregate, so the one first name held by a tenth of all rows is combined
on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.operators.custom_agg import grouped_mean_sql
from tablework.sources.tables import read_table


def truncated_mean_friends(people: DataFrame, key: str) -> DataFrame:
    """``floor(sum(num_friends) / count)`` per key over rows with both values set."""
    kept = people.where(F.col(key).isNotNull() & F.col("num_friends").isNotNull())
    return (
        kept.groupBy(key)
        .agg(F.expr("sum(num_friends) div count(num_friends)").cast("long").alias("avg_friends"))
        .orderBy(key)
    )


def friends_by_age(people: DataFrame) -> DataFrame:
    return truncated_mean_friends(people, "age")


def friends_by_first_name(people: DataFrame) -> DataFrame:
    """Names grouped exactly as stored; ordered in binary string order."""
    return truncated_mean_friends(people, "name")


def teenagers_sql(spark: SparkSession, people: DataFrame, view: str = "people") -> DataFrame:
    """People aged 13 to 19 inclusive, selected by SQL over a registered view."""
    people.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT friend_id, name, age, num_friends FROM {view} WHERE age BETWEEN 13 AND 19"
    )


def people_under(people: DataFrame, age: int = 21) -> DataFrame:
    """People younger than ``age``; NULL ages are not selected."""
    return people.where(F.col("age") < F.lit(age)).select("friend_id", "name", "age", "num_friends")


def people_count_by_age(people: DataFrame) -> DataFrame:
    """Rows per age; NULL ages form one group."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def people_age_in_ten_years(people: DataFrame) -> DataFrame:
    return people.select("name", (F.col("age") + F.lit(10)).cast("int").alias("age_plus_10"))


def udaf_average_friends(spark: SparkSession, people: DataFrame) -> DataFrame:
    """Fractional mean friend count per age through the SQL-registered custom aggregate."""
    return grouped_mean_sql(spark, people, ["age"], "num_friends", "avg_friends", "avg_friends_udaf")


def typed_records(people: DataFrame, record: str = "name string, age bigint") -> DataFrame:
    """People bound by column name to a declared record; a field without a column fails."""
    declared = StructType.fromDDL(record)
    return people.select(*declared.names).to(declared)


def people_typed_records_job(spark: SparkSession, base_dir: str, record: str = "name string, age bigint") -> DataFrame:
    return typed_records(read_table(spark, base_dir, "friends"), record)


def friends_by_age_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return friends_by_age(read_table(spark, base_dir, "friends"))


def friends_by_first_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return friends_by_first_name(read_table(spark, base_dir, "friends"))


def teenagers_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return teenagers_sql(spark, read_table(spark, base_dir, "friends"))


def people_under_21_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return people_under(read_table(spark, base_dir, "friends"), 21)


def people_count_by_age_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return people_count_by_age(read_table(spark, base_dir, "friends"))


def people_age_in_ten_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return people_age_in_ten_years(read_table(spark, base_dir, "friends"))


def udaf_average_friends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return udaf_average_friends(spark, read_table(spark, base_dir, "friends"))


FRIENDS_BY_AGE_SQL = """
SELECT age, CAST(floor(sum(num_friends) / count(*)) AS BIGINT) AS avg_friends FROM friends
WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age ORDER BY age
"""

FRIENDS_BY_FIRST_NAME_SQL = """
SELECT name, CAST(floor(sum(num_friends) / count(*)) AS BIGINT) AS avg_friends FROM friends
WHERE name IS NOT NULL AND num_friends IS NOT NULL GROUP BY name ORDER BY name COLLATE "binary"
"""

TEENAGERS_SQL = """
SELECT friend_id, name, age, num_friends FROM friends WHERE age >= 13 AND age <= 19
"""

PEOPLE_UNDER_21_SQL = """
SELECT friend_id, name, age, num_friends FROM friends WHERE age < 21
"""

PEOPLE_COUNT_BY_AGE_SQL = """
SELECT age, count(*) AS n FROM friends GROUP BY age
"""

PEOPLE_AGE_IN_TEN_YEARS_SQL = """
SELECT name, CAST(age + 10 AS INTEGER) AS age_plus_10 FROM friends
"""

UDAF_AVERAGE_FRIENDS_SQL = """
SELECT age, CASE WHEN count(num_friends) = 0 THEN 'NaN'::DOUBLE ELSE avg(num_friends) END AS avg_friends
FROM friends GROUP BY age
"""

PEOPLE_TYPED_RECORDS_SQL = """
SELECT name, CAST(age AS BIGINT) AS age FROM friends
"""
