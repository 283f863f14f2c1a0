"""Feature engineering over reviews, samples and points with ``pyspark.ml``
transformers, reported as plain columns (arrays or exploded rows) rather than
vectors.

Text features start from ``tokenize``: lower-case and split at every single
white-space character.  Term statistics (TF-IDF) and the exact median are
computed with native aggregates instead of vectors, so they stay distributed
and exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (
    NGram,
    Bucketizer,
    CountVectorizer,
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    Interaction,
    MinMaxScaler,
    Normalizer,
    OneHotEncoder,
    PCA,
    QuantileDiscretizer,
    SQLTransformer,
    StandardScaler,
    StopWordsRemover,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
    VectorIndexer,
    Word2Vec,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.sampling import positions
from tablework.plans.stats import MEASURES, complete_measures
from tablework.sources.tables import read_table

HASH_BUCKETS = 262_144

_VECTOR_STRUCT = "struct<v:struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"


def vector_entries(col: str | Column) -> Column:
    """Non-zero ``(index, value)`` entries of an ML vector column, as a native array of structs.

    JSON rendering of a vector shows its storage form (sparse: indices and
    values; dense: values only), which is parsed back into arrays without
    leaving the JVM.
    """
    vec = F.col(col) if isinstance(col, str) else col
    parts = F.from_json(F.to_json(F.struct(vec.alias("v"))), _VECTOR_STRUCT)["v"]
    dense_index = F.sequence(F.lit(0), F.size(parts["values"]) - 1)
    indices = F.when(parts["type"] == 1, dense_index).otherwise(parts["indices"])
    pairs = F.arrays_zip(indices.alias("index"), parts["values"].alias("value"))
    return F.filter(pairs, lambda e: e["value"] != 0.0)


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col), "float64")


# ------------------------------------------------------------------- text


def tokenize(reviews: DataFrame) -> DataFrame:
    """``(review_id, tokens)`` for reviews with text; JVM split rule, lower-cased."""
    kept = reviews.where(F.col("text").isNotNull()).select("review_id", "text")
    return Tokenizer(inputCol="text", outputCol="tokens").transform(kept).select("review_id", "tokens")


def remove_stop_words(tokens: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    remover = StopWordsRemover(inputCol="tokens", outputCol="kept", caseSensitive=False)
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return remover.transform(tokens).select("review_id", F.col("kept").alias("tokens"))


def bigrams(tokens: DataFrame) -> DataFrame:
    return NGram(n=2, inputCol="tokens", outputCol="bigrams").transform(tokens).select("review_id", "bigrams")


def hashing_tf(tokens: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """``(review_id, bucket, count)``: MurmurHash3 (seed 42) buckets of each review's terms."""
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(tokens)
    return hashed.select("review_id", F.explode(vector_entries("tf")).alias("e")).select(
        "review_id", F.col("e.index").alias("bucket"), F.col("e.value").alias("count")
    )


def count_vectorize(tokens: DataFrame, vocab_size: int = HASH_BUCKETS) -> DataFrame:
    """``(review_id, term, count)`` over the ``vocab_size`` most frequent terms.

    ``CountVectorizer`` fits the vocabulary (a distributed term count; only
    the chosen terms reach the driver).  The counts themselves are a native
    aggregate joined to the vocabulary, which is broadcast because its size
    is bounded by ``vocab_size``.
    """
    spark = tokens.sparkSession
    model = CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=vocab_size).fit(tokens)
    vocab = spark.createDataFrame([(t,) for t in model.vocabulary], "term string")
    counted = (
        tokens.select("review_id", F.explode("tokens").alias("term"))
        .groupBy("review_id", "term")
        .agg(F.count(F.lit(1)).cast("double").alias("count"))
    )
    return counted.join(F.broadcast(vocab), "term").select("review_id", "term", "count")


def tf_idf(tokens: DataFrame) -> DataFrame:
    """``tf * ln((N + 1) / (df + 1))`` per review and term, N = reviews with tokens."""
    with_tokens = tokens.where(F.size("tokens") > 0)
    n = with_tokens.select(F.count(F.lit(1))).scalar()
    tf = with_tokens.select("review_id", F.explode("tokens").alias("term")).groupBy("review_id", "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((n + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    return tf.join(df, "term").select("review_id", "term", (F.col("tf") * idf).alias("weight"))


def word2vec(tokens: DataFrame, size: int = 3, seed: int = 42, task_reviews: int = 20_000) -> DataFrame:
    """Skip-gram word vectors; a review's vector is the mean of its words' vectors.

    Each training task takes about ``task_reviews`` reviews.  Reviews are dealt
    and ordered by their ids, so the vectors don't depend on how files are laid out.
    """
    partitions = 1 + tokens.count() // task_reviews
    tokens = tokens.repartition(partitions, "review_id").sortWithinPartitions("review_id", "tokens")
    model = Word2Vec(
        vectorSize=size, minCount=0, seed=seed, inputCol="tokens", outputCol="vec", numPartitions=partitions
    ).fit(tokens)
    return model.transform(tokens).select("review_id", as_array("vec").alias("vector"))


# ---------------------------------------------------------------- samples


def binarize(samples: DataFrame, threshold: float = 2.0) -> DataFrame:
    """1.0 where a measurement is strictly above ``threshold``, else 0.0; NaN gives 0.0, NULL stays NULL.

    Written as a native expression: ``Binarizer`` would turn NULL into 0.0,
    and Spark SQL orders NaN above every number.
    """
    def mark(c: str) -> Column:
        v = F.col(c)
        return F.when(v.isNull(), F.lit(None).cast("double")).when(
            ~F.isnan(v) & (v > F.lit(threshold)), F.lit(1.0)
        ).otherwise(F.lit(0.0))

    return samples.select("sample_id", *[mark(c).alias(f"b{i}") for i, c in enumerate(MEASURES, 1)])


def _assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def polynomial_expand(samples: DataFrame) -> DataFrame:
    """All products of m1 and m2 up to degree 3; NaN in either makes every product with it NaN.

    Native products, as ``PolynomialExpansion`` skips zeros and so turns NaN * 0 into 0.
    """
    kept = samples.where(F.col("m1").isNotNull() & F.col("m2").isNotNull())
    x, y = F.col("m1"), F.col("m2")
    terms = [x, x * x, x * x * x, y, y * x, y * x * x, y * y, y * y * x, y * y * y]
    return kept.select("sample_id", F.array(*terms).alias("terms"))


def string_index(samples: DataFrame) -> tuple[DataFrame, object]:
    """Frequency-ordered category indices (ties alphabetical); NULL categories skipped."""
    kept = samples.where(F.col("category").isNotNull())
    model = StringIndexer(
        inputCol="category", outputCol="category_index", stringOrderType="frequencyDesc", handleInvalid="skip"
    ).fit(kept)
    return model.transform(kept).select("sample_id", "category", "category_index"), model


def index_to_string(indexed: DataFrame, labels: Sequence[str]) -> DataFrame:
    back = IndexToString(inputCol="category_index", outputCol="category_restored", labels=list(labels))
    return back.transform(indexed).select("sample_id", "category_index", "category_restored")


def one_hot(indexed: DataFrame) -> DataFrame:
    model = OneHotEncoder(inputCol="category_index", outputCol="onehot", dropLast=True).fit(indexed)
    return model.transform(indexed).select("sample_id", as_array("onehot").alias("vector"))


def vector_index(samples: DataFrame, max_categories: int = 2) -> DataFrame:
    kept = samples.where(F.col("m1").isNotNull() & ~F.isnan("m1"))
    vec = _assemble(kept, ["outcome", "label", "m1"])
    model = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=max_categories).fit(vec)
    return model.transform(vec).select("sample_id", as_array("indexed").alias("indexed"))


def interaction(samples: DataFrame) -> DataFrame:
    kept = samples.where(F.col("m1").isNotNull() & F.col("m2").isNotNull() & F.col("m3").isNotNull() & F.col("m4").isNotNull())
    a = _assemble(kept, ["m1", "m2"], "a")
    b = _assemble(a, ["m3", "m4"], "b")
    out = Interaction(inputCols=["a", "b"], outputCol="ab").transform(b)
    return out.select("sample_id", as_array("ab").alias("products"))


def normalize(samples: DataFrame, p: float = 2.0) -> DataFrame:
    vec = _assemble(complete_measures(samples), MEASURES)
    out = Normalizer(p=p, inputCol="features", outputCol="unit").transform(vec)
    return out.select("sample_id", as_array("unit").alias("unit"))


def standard_scale(samples: DataFrame) -> DataFrame:
    vec = _assemble(complete_measures(samples), MEASURES)
    scaled = StandardScaler(inputCol="features", outputCol="scaled", withStd=True, withMean=False).fit(vec).transform(vec)
    both = StandardScaler(inputCol="features", outputCol="centred", withStd=True, withMean=True).fit(vec).transform(scaled)
    return both.select("sample_id", as_array("scaled").alias("scaled"), as_array("centred").alias("centred"))


def min_max_scale(samples: DataFrame, low: float = -1.0, high: float = 1.0) -> DataFrame:
    vec = _assemble(complete_measures(samples), MEASURES)
    model = MinMaxScaler(inputCol="features", outputCol="scaled", min=low, max=high).fit(vec)
    return model.transform(vec).select("sample_id", as_array("scaled").alias("scaled"))


DEFAULT_SPLITS = [float("-inf"), -0.5, 0.0, 0.5, float("inf")]


def bucketize(points: DataFrame, splits: Sequence[float] = DEFAULT_SPLITS) -> DataFrame:
    """Bucket of ``x`` for ``[split_i, split_i+1)``; NULL ``x`` gives NULL."""
    present = points.where(F.col("x").isNotNull())
    b = Bucketizer(splits=list(splits), inputCol="x", outputCol="bucket", handleInvalid="keep").transform(present)
    missing = points.where(F.col("x").isNull()).select("point_id", F.lit(None).cast("double").alias("bucket"))
    return b.select("point_id", "bucket").unionByName(missing)


def elementwise_product(samples: DataFrame, weights: Sequence[float] = (0.0, 1.0, 2.0, 3.0)) -> DataFrame:
    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & F.col(c).isNotNull()
    vec = _assemble(samples.where(cond), MEASURES)
    out = ElementwiseProduct(scalingVec=Vectors.dense(list(weights)), inputCol="features", outputCol="product").transform(vec)
    return out.select("sample_id", as_array("product").alias("product"))


SQL_STAGE = "SELECT *, m1 + m2 AS m_sum, m1 * m2 AS m_prod FROM __THIS__"


def sql_transform(samples: DataFrame, statement: str = SQL_STAGE) -> DataFrame:
    return SQLTransformer(statement=statement).transform(samples)


def quantile_discretize(points: DataFrame, buckets: int = 3, relative_error: float = 0.001) -> DataFrame:
    """Equal-frequency buckets of ``x`` from approximate quantiles; NULL ``x`` gives NULL."""
    present = points.where(F.col("x").isNotNull())
    model = QuantileDiscretizer(
        numBuckets=buckets, inputCol="x", outputCol="bucket", relativeError=relative_error, handleInvalid="keep"
    ).fit(present)
    missing = points.where(F.col("x").isNull()).select("point_id", F.lit(None).cast("double").alias("bucket"))
    return model.transform(present).select("point_id", "bucket").unionByName(missing)


def column_medians(samples: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Exact median per column: the smallest v with at least half of the values <= v.

    Values of all columns are stacked into one long table and numbered per
    column with range partitions, so no column's values meet in one task.
    """
    stacked = samples.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("double").alias("v")) for c in cols])).alias("s")
    ).select("s.col", "s.v")
    present = stacked.where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = present.groupBy("col").agg(F.count(F.lit(1)).alias("n"))
    numbered = positions(present, [F.col("v")], group=["col"], out="p")
    wanted = numbered.join(counts, "col").where(F.col("p") == F.ceil(F.col("n") / 2) - 1)
    return wanted.select("col", F.col("v").alias("stat"))


def column_means(samples: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    aggs = [F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in cols]
    row = samples.agg(*aggs)
    return row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("stat")) for c in cols])).alias("s")).select("s.*")


def impute(samples: DataFrame, strategy: str = "median", cols: Sequence[str] = MEASURES) -> DataFrame:
    """Replace NULL and NaN in each column by that column's median or mean."""
    if strategy not in ("median", "mean"):
        raise ValueError("strategy must be 'median' or 'mean'")
    stats = column_medians(samples, cols) if strategy == "median" else column_means(samples, cols)
    wide = stats.groupBy().pivot("col", list(cols)).agg(F.first("stat"))
    fill = {c: wide.select(c).scalar() for c in cols}
    return samples.select(
        "sample_id",
        *[F.when(F.col(c).isNull() | F.isnan(c), fill[c]).otherwise(F.col(c)).alias(c) for c in cols],
    )


def pca(samples: DataFrame, k: int = 3) -> DataFrame:
    vec = _assemble(complete_measures(samples), MEASURES)
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(vec)
    return model.transform(vec).select("sample_id", as_array("pc").alias("pc"))


# -------------------------------------------------------------------- jobs


def _reviews(spark, base_dir):
    return tokenize(read_table(spark, base_dir, "reviews"))


def tokenize_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _reviews(spark, base_dir)


def remove_stop_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_stop_words(_reviews(spark, base_dir))


def review_bigrams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bigrams(_reviews(spark, base_dir))


def hashing_tf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashing_tf(_reviews(spark, base_dir))


def count_vectorize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_vectorize(_reviews(spark, base_dir))


def tf_idf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tf_idf(_reviews(spark, base_dir))


def word2vec_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word2vec(_reviews(spark, base_dir))


def binarize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return binarize(read_table(spark, base_dir, "samples"))


def polynomial_expand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return polynomial_expand(read_table(spark, base_dir, "samples"))


def string_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return string_index(read_table(spark, base_dir, "samples"))[0]


def index_to_string_job(spark: SparkSession, base_dir: str) -> DataFrame:
    indexed, model = string_index(read_table(spark, base_dir, "samples"))
    return index_to_string(indexed, model.labels)


def one_hot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_hot(string_index(read_table(spark, base_dir, "samples"))[0])


def vector_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vector_index(read_table(spark, base_dir, "samples"))


def interaction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return interaction(read_table(spark, base_dir, "samples"))


def normalize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize(read_table(spark, base_dir, "samples"))


def standard_scale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return standard_scale(read_table(spark, base_dir, "samples"))


def min_max_scale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return min_max_scale(read_table(spark, base_dir, "samples"))


def bucketize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bucketize(read_table(spark, base_dir, "points"))


def elementwise_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return elementwise_product(read_table(spark, base_dir, "samples"))


def sql_transform_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_transform(read_table(spark, base_dir, "samples"))


def quantile_discretize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantile_discretize(read_table(spark, base_dir, "points"))


def impute_job(spark: SparkSession, base_dir: str, strategy: str = "median") -> DataFrame:
    return impute(read_table(spark, base_dir, "samples"), strategy)


def pca_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pca(read_table(spark, base_dir, "samples"))


_LOWER_TOKENS = r"""
CASE WHEN lower(text) = '' THEN ['']
     WHEN regexp_matches(text, '^\s+$') THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(text), '\s+$', ''), '\s') END
"""

TOKENIZE_REVIEWS_SQL = f"""
SELECT review_id, {_LOWER_TOKENS} AS tokens FROM reviews WHERE text IS NOT NULL
"""

REVIEW_BIGRAMS_SQL = f"""
SELECT review_id, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) AS bigrams
FROM (SELECT review_id, {_LOWER_TOKENS} AS t FROM reviews WHERE text IS NOT NULL)
"""

COUNT_VECTORIZE_SQL = f"""
SELECT review_id, term, CAST(count(*) AS DOUBLE) AS count
FROM (SELECT review_id, unnest({_LOWER_TOKENS}) AS term FROM reviews WHERE text IS NOT NULL)
GROUP BY review_id, term
"""

TF_IDF_SQL = f"""
WITH t AS (SELECT review_id, {_LOWER_TOKENS} AS tokens FROM reviews WHERE text IS NOT NULL),
     n AS (SELECT count(*) AS n FROM t WHERE len(tokens) > 0),
     tf AS (SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest(tokens) AS term FROM t) GROUP BY ALL),
     d AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.review_id, tf.term, tf.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS weight
FROM tf JOIN d USING (term) CROSS JOIN n
"""

_B = "CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 0.0::DOUBLE WHEN {c} > 2.0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END"

BINARIZE_SQL = "SELECT sample_id, " + ", ".join(
    _B.format(c=f"m{i}") + f" AS b{i}" for i in range(1, 5)
) + " FROM samples"

POLYNOMIAL_EXPAND_SQL = """
SELECT sample_id, [m1, m1 * m1, (m1 * m1) * m1, m2, m2 * m1, (m2 * m1) * m1, m2 * m2, (m2 * m2) * m1, (m2 * m2) * m2] AS terms
FROM samples WHERE m1 IS NOT NULL AND m2 IS NOT NULL
"""

_INDEX = """
WITH f AS (SELECT category, count(*) AS c FROM samples WHERE category IS NOT NULL GROUP BY category),
     i AS (SELECT category, CAST(row_number() OVER (ORDER BY c DESC, category COLLATE "binary") - 1 AS DOUBLE) AS category_index,
                  count(*) OVER () AS k FROM f)
"""

STRING_INDEX_SQL = _INDEX + """
SELECT s.sample_id, s.category, i.category_index FROM samples s JOIN i USING (category)
"""

INDEX_TO_STRING_SQL = _INDEX + """
SELECT s.sample_id, i.category_index, s.category AS category_restored FROM samples s JOIN i USING (category)
"""

ONE_HOT_SQL = _INDEX + """
SELECT s.sample_id,
       list_transform(range(0, CAST(i.k - 1 AS BIGINT)), lambda j: CASE WHEN j = i.category_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS vector
FROM samples s JOIN i USING (category)
"""

VECTOR_INDEX_SQL = """
SELECT sample_id, [outcome, label, m1] AS indexed FROM samples WHERE m1 IS NOT NULL AND NOT isnan(m1)
"""

INTERACTION_SQL = """
SELECT sample_id, [m1 * m3, m1 * m4, m2 * m3, m2 * m4] AS products FROM samples
WHERE m1 IS NOT NULL AND m2 IS NOT NULL AND m3 IS NOT NULL AND m4 IS NOT NULL
"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASURES)

NORMALIZE_SQL = f"""
SELECT sample_id, CASE WHEN nrm = 0 THEN [m1, m2, m3, m4] ELSE [m1 / nrm, m2 / nrm, m3 / nrm, m4 / nrm] END AS unit
FROM (SELECT *, sqrt(m1 * m1 + m2 * m2 + m3 * m3 + m4 * m4) AS nrm FROM samples WHERE {_COMPLETE})
"""

STANDARD_SCALE_SQL = f"""
WITH k AS (SELECT * FROM samples WHERE {_COMPLETE}),
     s AS (SELECT {", ".join(f"avg({c}) AS a{c}, stddev_samp({c}) AS s{c}" for c in MEASURES)} FROM k)
SELECT sample_id,
  [{", ".join(f"CASE WHEN s{c} = 0 THEN 0.0 ELSE {c} * (1.0 / s{c}) END" for c in MEASURES)}] AS scaled,
  [{", ".join(f"CASE WHEN s{c} = 0 THEN 0.0 ELSE ({c} - a{c}) * (1.0 / s{c}) END" for c in MEASURES)}] AS centred
FROM k CROSS JOIN s
"""

MIN_MAX_SCALE_SQL = f"""
WITH k AS (SELECT * FROM samples WHERE {_COMPLETE}),
     s AS (SELECT {", ".join(f"min({c}) AS lo{c}, max({c}) AS hi{c}" for c in MEASURES)} FROM k)
SELECT sample_id,
  [{", ".join(f"CASE WHEN hi{c} = lo{c} THEN 0.0 ELSE ({c} - lo{c}) * (2.0 / (hi{c} - lo{c})) - 1.0 END" for c in MEASURES)}] AS scaled
FROM k CROSS JOIN s
"""

BUCKETIZE_SQL = """
SELECT point_id, CAST(CASE WHEN x IS NULL THEN NULL WHEN x < -0.5 THEN 0 WHEN x < 0 THEN 1
                           WHEN x < 0.5 THEN 2 ELSE 3 END AS DOUBLE) AS bucket FROM points
"""

ELEMENTWISE_PRODUCT_SQL = """
SELECT sample_id, [m1 * 0.0, m2 * 1.0, m3 * 2.0, m4 * 3.0] AS product FROM samples
WHERE m1 IS NOT NULL AND m2 IS NOT NULL AND m3 IS NOT NULL AND m4 IS NOT NULL
"""

SQL_TRANSFORM_SQL = """
SELECT *, m1 + m2 AS m_sum, m1 * m2 AS m_prod FROM samples
"""

_MEDIAN = """
(SELECT v FROM (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) AS r, count(*) OVER () AS n
                FROM samples WHERE {c} IS NOT NULL AND NOT isnan({c})) WHERE r = ceil(n / 2.0))
"""

IMPUTE_SQL = "SELECT sample_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {_MEDIAN.format(c=c).strip()} ELSE {c} END AS {c}" for c in MEASURES
) + " FROM samples"
