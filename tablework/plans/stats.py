"""Statistics: correlation matrices, a pairwise correlation, chi-square tests
of independence and the contingency table behind them.

Correlation matrices use ``pyspark.ml.stat.Correlation`` (a distributed
aggregation into a 4 x 4 matrix; only the matrix reaches the driver).  The
contingency table is built with aggregates; the category-by-label grid is
generated from the (bounded) set of label values held in a scalar subquery,
so no cross join is planned.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest, Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.nearest import nearest_rows
from tablework.sources.tables import read_table

MEASURES = ["m1", "m2", "m3", "m4"]


def complete_measures(samples: DataFrame, cols=MEASURES) -> DataFrame:
    """Rows whose measurements are all present (neither NULL nor NaN)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return samples.where(cond)


def correlation_matrix(samples: DataFrame, method: str = "pearson", cols=MEASURES) -> DataFrame:
    """``(i, j, r)`` for every ordered pair of measurements (1-based indices)."""
    spark = samples.sparkSession
    vec = VectorAssembler(inputCols=list(cols), outputCol="features").transform(complete_measures(samples, cols))
    matrix = Correlation.corr(vec, "features", method).first()[0].toArray()
    rows = [(i + 1, j + 1, float(matrix[i][j])) for i in range(len(cols)) for j in range(len(cols))]
    return spark.createDataFrame(rows, "i int, j int, r double")


def pearson_pair(points: DataFrame, x: str = "x", y: str = "label") -> DataFrame:
    """Kept rows and population correlation; NULL when a deviation is 0 or no rows."""
    kept = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = kept.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cov"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
    )
    denom = F.col("sx") * F.col("sy")
    r = F.when(denom.isNull() | (denom == F.lit(0.0)), F.lit(None).cast("double")).otherwise(F.col("cov") / denom)
    return stats.select("n", r.alias("r"))


def contingency_table(samples: DataFrame, feature: str = "category", label: str = "label") -> DataFrame:
    """Observed, expected and chi-square contribution for every (value, label) pair, zeros included."""
    kept = samples.where(F.col(feature).isNotNull()).select(feature, label)
    observed = kept.groupBy(feature, label).agg(F.count(F.lit(1)).alias("observed"))
    value_totals = observed.groupBy(feature).agg(F.sum("observed").alias("_vt"))
    label_totals = observed.groupBy(label).agg(F.sum("observed").alias("_lt"))
    all_labels = label_totals.select(F.sort_array(F.collect_list(label))).scalar()
    n = kept.select(F.count(F.lit(1))).scalar()
    grid = value_totals.select(feature, "_vt", F.explode(all_labels).alias(label))
    cells = (
        grid.join(label_totals, label)
        .join(observed, [feature, label], "left")
        .withColumn("observed", F.coalesce("observed", F.lit(0)).cast("long"))
        .withColumn("expected", F.col("_vt").cast("double") * F.col("_lt") / n)
    )
    contribution = (F.col("observed") - F.col("expected")) ** 2 / F.col("expected")
    return cells.select(feature, label, "observed", "expected", contribution.alias("contribution"))


def chi_square_test(samples: DataFrame, features=("category", "outcome"), label: str = "label") -> DataFrame:
    """Pearson chi-square independence test of each feature against the label.

    String features are indexed first (values as stored).  Each feature uses
    its own rows: a NULL feature value drops the row for that feature only.
    """
    spark = samples.sparkSession
    results = []
    for name in features:
        rows = samples.where(F.col(name).isNotNull() & F.col(label).isNotNull()).select(name, label)
        if rows.schema[name].dataType.simpleString() == "string":
            rows = StringIndexer(inputCol=name, outputCol="_v", stringOrderType="alphabetAsc").fit(rows).transform(rows)
        else:
            rows = rows.withColumn("_v", F.col(name).cast("double"))
        vec = VectorAssembler(inputCols=["_v"], outputCol="features").transform(rows)
        test = ChiSquareTest.test(vec, "features", label, flatten=True).first()
        results.append((name, float(test["statistic"]), int(test["degreesOfFreedom"]), float(test["pValue"])))
    return spark.createDataFrame(results, "feature string, statistic double, dof int, p_value double")


def nearest_samples(samples: DataFrame, k: int = 5) -> DataFrame:
    """For every sample with four finite measurements, the ``k`` others nearest to it."""
    found = nearest_rows(samples, "sample_id", MEASURES, k)
    return found.select(F.col("id").alias("sample_id"), "rank", F.col("other").alias("neighbour_id"), "distance")


def nearest_samples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest_samples(read_table(spark, base_dir, "samples"))


def pearson_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation_matrix(read_table(spark, base_dir, "samples"), "pearson")


def spearman_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation_matrix(read_table(spark, base_dir, "samples"), "spearman")


def pearson_pair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pearson_pair(read_table(spark, base_dir, "points"))


def chi_square_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chi_square_test(read_table(spark, base_dir, "samples"))


def contingency_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return contingency_table(read_table(spark, base_dir, "samples"))


_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASURES)
_PAIRS = "SELECT i, j FROM range(1, 5) a(i), range(1, 5) b(j)"


def _matrix_sql(source: str) -> str:
    cases = " ".join(
        f"WHEN p.i = {a} AND p.j = {b} THEN corr(s.m{a}, s.m{b})" for a in range(1, 5) for b in range(1, 5)
    )
    return f"""
WITH s AS ({source}), p AS ({_PAIRS})
SELECT CAST(p.i AS INTEGER) AS i, CAST(p.j AS INTEGER) AS j,
       CASE WHEN p.i = p.j THEN 1.0 ELSE CASE {cases} END END AS r
FROM p, s GROUP BY p.i, p.j
"""


PEARSON_MATRIX_SQL = _matrix_sql(f"SELECT m1, m2, m3, m4 FROM samples WHERE {_COMPLETE}")

SPEARMAN_MATRIX_SQL = _matrix_sql(
    "SELECT "
    + ", ".join(
        f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in MEASURES
    )
    + f" FROM samples WHERE {_COMPLETE}"
)

PEARSON_PAIR_SQL = """
SELECT count(*) AS n,
       CASE WHEN stddev_pop(x) * stddev_pop(label) = 0 THEN NULL
            ELSE covar_pop(x, label) / (stddev_pop(x) * stddev_pop(label)) END AS r
FROM points WHERE x IS NOT NULL AND label IS NOT NULL
"""

CONTINGENCY_TABLE_SQL = """
WITH k AS (SELECT category, label FROM samples WHERE category IS NOT NULL),
     c AS (SELECT category, count(*) AS vt FROM k GROUP BY category),
     l AS (SELECT label, count(*) AS lt FROM k GROUP BY label),
     o AS (SELECT category, label, count(*) AS observed FROM k GROUP BY category, label),
     n AS (SELECT count(*) AS n FROM k)
SELECT c.category, l.label, coalesce(o.observed, 0) AS observed,
       c.vt * l.lt / n.n AS expected,
       power(coalesce(o.observed, 0) - c.vt * l.lt / n.n, 2) / (c.vt * l.lt / n.n) AS contribution
FROM c CROSS JOIN l CROSS JOIN n LEFT JOIN o ON o.category = c.category AND o.label = l.label
"""

NEAREST_SAMPLES_SQL = """
WITH s AS (SELECT sample_id AS id, m1, m2, m3, m4 FROM samples
           WHERE isfinite(m1) AND isfinite(m2) AND isfinite(m3) AND isfinite(m4)),
     d AS (SELECT a.id AS sample_id, b.id AS neighbour_id,
                  round(sqrt((a.m1 - b.m1) ** 2 + (a.m2 - b.m2) ** 2 + (a.m3 - b.m3) ** 2 + (a.m4 - b.m4) ** 2), 6) AS distance
           FROM s a JOIN s b ON a.id <> b.id),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbour_id) AS INTEGER) AS rank FROM d)
SELECT sample_id, rank, neighbour_id, distance FROM r WHERE rank <= 5
"""
