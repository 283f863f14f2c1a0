"""Customer spending: exact totals in money arithmetic, sorted totals, report
lines written as text, and a mean computed by a mergeable custom aggregator.

Amounts are rounded to cents and turned into ``decimal(18,2)`` before
summing, so totals are exact and do not depend on row order or partitioning.
The customer holding 6% of rows is combined on the map side by the partial
aggregate.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType, StructField, StructType

from tablework.operators.aggregators import Aggregator, GreatestBy, aggregate_records
from tablework.operators.custom_agg import grouped_mean
from tablework.session import work_path
from tablework.sources.tables import read_table

MONEY = "decimal(18,2)"


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Total per customer with at least one non-NULL amount, exact to the cent."""
    cents = F.round(F.col("amount"), 2).cast(MONEY)
    return (
        purchases.where(F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(cents).cast(MONEY).alias("total"))
    )


def customer_spend_sorted(purchases: DataFrame) -> DataFrame:
    return customer_spend(purchases).orderBy(F.asc("total"), F.asc("customer_id"))


def spend_report_lines(purchases: DataFrame) -> DataFrame:
    """``'<customer_id> : <total>'`` with exactly two decimals and a leading '-' when negative."""
    totals = customer_spend(purchases)
    return totals.select(
        "customer_id",
        F.concat(F.col("customer_id").cast("string"), F.lit(" : "), F.col("total").cast("string")).alias("line"),
    )


def write_report_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the report lines as a text output folder and return the lines."""
    lines.select("line").write.mode("overwrite").text(folder)
    return lines


def aggregator_average_spend(purchases: DataFrame) -> DataFrame:
    """Mean amount per customer through the partial/merge (sum, count) aggregator.

    Customers with only NULL amounts get NaN.
    """
    return grouped_mean(purchases, ["customer_id"], "amount", "avg_amount")


class MoneyTotal(Aggregator[Decimal | None]):
    """Exact sum of the records' amounts, each rounded to cents half away from zero; NULL without any."""

    result = DecimalType(18, 2)

    def zero(self) -> Decimal | None:
        return None

    def reduce(self, buffer: Decimal | None, record: NamedTuple) -> Decimal | None:
        if record.amount is None:
            return buffer
        return self.merge(buffer, Decimal(repr(record.amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))

    def merge(self, left: Decimal | None, right: Decimal | None) -> Decimal | None:
        return left if right is None else right if left is None else left + right

    def finish(self, buffer: Decimal | None) -> Decimal | None:
        return buffer


def top_items_by_customer(purchases: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` items on which each customer spent most, refunds subtracted; ties by lower item_id.

    Purchases are added up for each customer and item first.  A customer's
    buffer then never holds more than ``k`` items, however many they bought.
    """
    totals = aggregate_records(purchases, ["customer_id", "item_id"], MoneyTotal(), out="total", spread=1)
    item = StructType([StructField("total", MoneyTotal.result), StructField("item_id", LongType())])
    best = aggregate_records(totals, ["customer_id"], GreatestBy(k, "total", "item_id", ArrayType(item)), out="items")
    return best.select("customer_id", F.posexplode("items").alias("at", "item")).select(
        "customer_id", (F.col("at") + 1).alias("rank"), "item.item_id", "item.total")


def top_items_by_customer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_items_by_customer(read_table(spark, base_dir, "purchases"))


def customer_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_spend(read_table(spark, base_dir, "purchases"))


def customer_spend_sorted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_spend_sorted(read_table(spark, base_dir, "purchases"))


def spend_report_lines_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    lines = spend_report_lines(read_table(spark, base_dir, "purchases"))
    return write_report_lines(lines, folder or work_path(spark, "spend-report"))


def aggregator_average_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregator_average_spend(read_table(spark, base_dir, "purchases"))


CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_SPEND_SORTED_SQL = CUSTOMER_SPEND_SQL.strip() + "\nORDER BY total, customer_id\n"

SPEND_REPORT_LINES_SQL = """
SELECT customer_id, CAST(customer_id AS VARCHAR) || ' : ' ||
       CAST(CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS VARCHAR) AS line
FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id
"""

AGGREGATOR_AVERAGE_SPEND_SQL = """
SELECT customer_id, CASE WHEN count(amount) = 0 THEN 'NaN'::DOUBLE ELSE avg(amount) END AS avg_amount
FROM purchases GROUP BY customer_id
"""

TOP_ITEMS_BY_CUSTOMER_SQL = """
WITH t AS (SELECT customer_id, item_id, CAST(sum(CAST(round(amount, 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total
           FROM purchases WHERE amount IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, item_id) AS INTEGER) AS rank FROM t)
SELECT customer_id, rank, item_id, total FROM r WHERE rank <= 3
"""
