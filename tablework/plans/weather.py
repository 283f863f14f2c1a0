"""Weather reports over daily station observations: temperature extremes,
the wettest day, a per-element pivot of valid readings, gaps in the record
and delivery of a report to an external per-row sink.

A reading is valid when its quality flag is NULL and its value is not the
-9999 "missing" marker.  Temperatures are tenths of a degree Celsius.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.relational import argmax_by_key
from tablework.operators.sinks import JsonFolder, Receiver, deliver
from tablework.session import checkpointed, work_path
from tablework.sources.tables import read_table

MISSING_VALUE = -9999
# Element codes reported by the pivot, in column order.
PIVOT_ELEMENTS = ["TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD"]
# Elements whose daily gaps are reported.
GAP_ELEMENTS = ["TMAX", "TMIN", "PRCP"]


def is_valid() -> Column:
    return F.col("qflag").isNull() & (F.col("value") != F.lit(MISSING_VALUE))


def tenths_celsius_to_f(value) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, rounded half away from zero to 2 places."""
    return F.round(value * F.lit(0.1) * F.lit(1.8) + F.lit(32.0), 2)


def temperature_extreme(readings: DataFrame, element: str, lowest: bool, out: str) -> DataFrame:
    usable = readings.where((F.col("element") == F.lit(element)) & is_valid())
    pick = F.min("value") if lowest else F.max("value")
    return usable.groupBy("station").agg(tenths_celsius_to_f(pick).alias(out))


def min_temperature_by_station(readings: DataFrame) -> DataFrame:
    return temperature_extreme(readings, "TMIN", True, "min_temp_f")


def max_temperature_by_station(readings: DataFrame) -> DataFrame:
    return temperature_extreme(readings, "TMAX", False, "max_temp_f")


def wettest_day_by_station(readings: DataFrame) -> DataFrame:
    """Largest valid PRCP per station and its day; the latest day wins a tie."""
    rain = readings.where((F.col("element") == F.lit("PRCP")) & is_valid())
    return argmax_by_key(rain, "station", "value", "day", "amount", "day").select("station", "day", "amount")


def station_element_pivot(readings: DataFrame) -> DataFrame:
    """Valid-reading counts per station, one column per element, 0 when none.

    The element list is given to ``pivot`` so no extra job scans for values.
    """
    counted = readings.withColumn("_valid", is_valid().cast("long"))
    pivoted = counted.groupBy("station").pivot("element", PIVOT_ELEMENTS).agg(F.sum("_valid"))
    return pivoted.select(
        "station", *[F.coalesce(F.col(e), F.lit(0)).cast("long").alias(e) for e in PIVOT_ELEMENTS]
    )


def missing_readings(readings: DataFrame, year: int = 2025) -> DataFrame:
    """(station, day, element) of the year with no valid reading.

    Each station row expands into its calendar with generators (no cross
    join), then an anti join removes the combinations that have a reading.
    """
    days = F.transform(
        F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))),
        lambda d: F.date_format(d, "yyyyMMdd"),
    )
    elements = F.array(*[F.lit(e) for e in GAP_ELEMENTS])
    stations = readings.select("station").distinct()
    grid = stations.select("station", F.explode(days).alias("day")).select(
        "station", "day", F.explode(elements).alias("element")
    )
    present = (
        readings.where(is_valid() & F.col("element").isin(GAP_ELEMENTS))
        .select("station", "day", "element")
        .distinct()
    )
    return grid.join(present, ["station", "day", "element"], "left_anti")


def longest_dry_spells(readings: DataFrame) -> DataFrame:
    """Each station's longest run of calendar days without precipitation, the latest of equal ones.

    A day is dry if all its valid readings are 0; a day without any ends the run.
    """
    rain = readings.where((F.col("element") == F.lit("PRCP")) & is_valid()).groupBy("station", "day").agg(
        F.min("value").alias("least"), F.max("value").alias("most"))
    dry = rain.where("least = 0 AND most = 0").select("station", F.to_date("day", "yyyyMMdd").alias("day"))
    # days in a row are all equally far from their row numbers
    number = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    runs = dry.withColumn("run", F.date_sub("day", number)).groupBy("station", "run").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.max("day").alias("last"), F.min("day").alias("first"))
    best = runs.groupBy("station").agg(F.max(F.struct("days", "last", "first")).alias("best"))
    return best.select(
        "station", F.date_format("best.first", "yyyyMMdd").alias("first_day"),
        F.date_format("best.last", "yyyyMMdd").alias("last_day"), "best.days")


def station_report_sink(readings: DataFrame, receiver: Receiver) -> int:
    """Hand each station's maximum temperature to ``receiver`` from the workers; returns the number of stations."""
    report = checkpointed(max_temperature_by_station(readings))
    deliver(report, receiver)
    return report.count()


def min_temperature_by_station_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return min_temperature_by_station(read_table(spark, base_dir, "readings"))


def max_temperature_by_station_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return max_temperature_by_station(read_table(spark, base_dir, "readings"))


def wettest_day_by_station_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return wettest_day_by_station(read_table(spark, base_dir, "readings"))


def station_element_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_element_pivot(read_table(spark, base_dir, "readings"))


def missing_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_readings(read_table(spark, base_dir, "readings"))


def longest_dry_spells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return longest_dry_spells(read_table(spark, base_dir, "readings"))


def station_report_sink_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Deliver the report to a folder and return what the folder shows.

    The number of rows delivered is ``delivered_rows`` in the metadata of column ``station``.
    """
    receiver = JsonFolder(folder or work_path(spark, "station-report"))
    delivered = station_report_sink(read_table(spark, base_dir, "readings"), receiver)
    return receiver.read(spark, "station string, max_temp_f double").withMetadata("station", {"delivered_rows": delivered})


_VALID = "qflag IS NULL AND value <> -9999"

MIN_TEMPERATURE_SQL = f"""
SELECT station, round(min(value) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE, 2) AS min_temp_f FROM readings
WHERE element = 'TMIN' AND {_VALID} GROUP BY station
"""

MAX_TEMPERATURE_SQL = f"""
SELECT station, round(max(value) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE, 2) AS max_temp_f FROM readings
WHERE element = 'TMAX' AND {_VALID} GROUP BY station
"""

WETTEST_DAY_SQL = f"""
SELECT station, arg_max(day, CAST(value AS BIGINT) * 100000000 + CAST(day AS BIGINT)) AS day, max(value) AS amount FROM readings
WHERE element = 'PRCP' AND {_VALID} GROUP BY station
"""

STATION_ELEMENT_PIVOT_SQL = f"""
SELECT station,
  count(*) FILTER (WHERE element = 'TMAX' AND {_VALID}) AS TMAX,
  count(*) FILTER (WHERE element = 'TMIN' AND {_VALID}) AS TMIN,
  count(*) FILTER (WHERE element = 'TAVG' AND {_VALID}) AS TAVG,
  count(*) FILTER (WHERE element = 'PRCP' AND {_VALID}) AS PRCP,
  count(*) FILTER (WHERE element = 'SNOW' AND {_VALID}) AS SNOW,
  count(*) FILTER (WHERE element = 'SNWD' AND {_VALID}) AS SNWD
FROM readings GROUP BY station
"""

MISSING_READINGS_SQL = f"""
WITH s AS (SELECT DISTINCT station FROM readings),
     d AS (SELECT strftime(x, '%Y%m%d') AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(x)),
     e AS (SELECT unnest(['TMAX', 'TMIN', 'PRCP']) AS element)
SELECT s.station, d.day, e.element FROM s, d, e
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.station = s.station AND r.day = d.day
                  AND r.element = e.element AND r.{_VALID.replace(' AND ', ' AND r.')})
"""

LONGEST_DRY_SPELLS_SQL = f"""
WITH dry AS (SELECT station, CAST(strptime(day, '%Y%m%d') AS DATE) AS day FROM readings
             WHERE element = 'PRCP' AND {_VALID} GROUP BY station, readings.day HAVING min(value) = 0 AND max(value) = 0),
     numbered AS (SELECT station, day, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INTEGER) AS run FROM dry),
     runs AS (SELECT station, min(day) AS a, max(day) AS b, CAST(count(*) AS INTEGER) AS days FROM numbered GROUP BY station, run)
SELECT station, strftime(a, '%Y%m%d') AS first_day, strftime(b, '%Y%m%d') AS last_day, days FROM runs
QUALIFY row_number() OVER (PARTITION BY station ORDER BY days DESC, b DESC) = 1
"""

STATION_REPORT_SINK_SQL = MAX_TEMPERATURE_SQL
