import math

import pytest
from pyspark.sql import functions as F

from tablework.plans import features as fe
from tablework.plans import stats as st
from tests.oracle import assert_same_rows

CASES = [
    (fe.tokenize_reviews_job, fe.TOKENIZE_REVIEWS_SQL),
    (fe.review_bigrams_job, fe.REVIEW_BIGRAMS_SQL),
    (fe.count_vectorize_job, fe.COUNT_VECTORIZE_SQL),
    (fe.tf_idf_job, fe.TF_IDF_SQL),
    (fe.binarize_job, fe.BINARIZE_SQL),
    (fe.polynomial_expand_job, fe.POLYNOMIAL_EXPAND_SQL),
    (fe.string_index_job, fe.STRING_INDEX_SQL),
    (fe.index_to_string_job, fe.INDEX_TO_STRING_SQL),
    (fe.one_hot_job, fe.ONE_HOT_SQL),
    (fe.vector_index_job, fe.VECTOR_INDEX_SQL),
    (fe.interaction_job, fe.INTERACTION_SQL),
    (fe.normalize_job, fe.NORMALIZE_SQL),
    (fe.standard_scale_job, fe.STANDARD_SCALE_SQL),
    (fe.min_max_scale_job, fe.MIN_MAX_SCALE_SQL),
    (fe.bucketize_job, fe.BUCKETIZE_SQL),
    (fe.elementwise_product_job, fe.ELEMENTWISE_PRODUCT_SQL),
    (fe.sql_transform_job, fe.SQL_TRANSFORM_SQL),
    (fe.impute_job, fe.IMPUTE_SQL),
    (st.pearson_matrix_job, st.PEARSON_MATRIX_SQL),
    (st.spearman_matrix_job, st.SPEARMAN_MATRIX_SQL),
    (st.pearson_pair_job, st.PEARSON_PAIR_SQL),
    (st.contingency_table_job, st.CONTINGENCY_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql, digits=7)


def test_tokenize_known_answers(spark):
    df = spark.createDataFrame([(1, " A  b\t"), (2, ""), (3, "  "), (4, None)], "review_id long, text string")
    got = {r.review_id: r.tokens for r in fe.tokenize(df).collect()}
    assert got == {1: ["", "a", "", "b"], 2: [""], 3: []}


def test_stop_words_and_bigrams(spark):
    df = spark.createDataFrame([(1, "The cat IS on a mat")], "review_id long, text string")
    toks = fe.tokenize(df)
    assert fe.remove_stop_words(toks).first().tokens == ["cat", "mat"]
    assert fe.bigrams(toks).first().bigrams == ["the cat", "cat is", "is on", "on a", "a mat"]


def test_hashing_tf_collisions_add(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"])], "review_id long, tokens array<string>")
    rows = {r["bucket"]: r["count"] for r in fe.hashing_tf(df, 1).collect()}
    assert rows == {0: 3.0}
    rows = fe.hashing_tf(df).collect()
    assert sorted(r["count"] for r in rows) == [1.0, 2.0]
    assert all(0 <= r.bucket < fe.HASH_BUCKETS for r in rows)


def test_tf_idf_known_answer(spark):
    df = spark.createDataFrame([(1, ["x", "y"]), (2, ["y"])], "review_id long, tokens array<string>")
    got = {(r.review_id, r.term): r.weight for r in fe.tf_idf(df).collect()}
    assert abs(got[(1, "x")] - math.log(3 / 2)) < 1e-12 and got[(1, "y")] == 0.0


def test_polynomial_known_answer(spark):
    df = spark.createDataFrame([(1, 2.0, 1.0)], "sample_id long, m1 double, m2 double")
    assert fe.polynomial_expand(df).first().terms == [2, 4, 8, 1, 2, 4, 1, 2, 1]


def test_bucketize_known_answer(spark):
    xs = [-999.9, -0.5, -0.3, 0.0, 0.2, 999.9, None, float("inf")]
    df = spark.createDataFrame(list(enumerate(xs)), "point_id long, x double")
    got = [r.bucket for r in fe.bucketize(df).orderBy("point_id").collect()]
    assert got == [0, 1, 1, 2, 2, 3, None, 3]


def test_median_is_a_data_value(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (2, 2.0), (3, float("nan")), (4, 4.0), (5, 5.0), (6, None)], "sample_id long, m1 double"
    )
    got = {r.sample_id: r.m1 for r in fe.impute(df, "median", ["m1"]).collect()}
    assert got[3] == 2.0 and got[6] == 2.0 and got[4] == 4.0
    got = {r.sample_id: r.m1 for r in fe.impute(df, "mean", ["m1"]).collect()}
    assert got[3] == 3.0


def test_string_index_ties_alphabetical(spark):
    rows = [(i, c) for i, c in enumerate("a b c a a c".split())]
    df = spark.createDataFrame(rows, "sample_id long, category string")
    idx, model = fe.string_index(df)
    got = {r.category: r.category_index for r in idx.collect()}
    assert got == {"a": 0.0, "c": 1.0, "b": 2.0}
    back = fe.index_to_string(idx, model.labels).collect()
    assert all(r.category_restored == rows[r.sample_id][1] for r in back)


def test_quantile_buckets_are_balanced_and_monotone(spark, sf001):
    out = fe.quantile_discretize_job(spark, sf001)
    pts = spark.read.parquet(f"{sf001}/points.parquet")
    joined = out.join(pts, "point_id").where(F.col("x").isNotNull())
    n = joined.count()
    shares = [r.c / n for r in joined.groupBy("bucket").agg(F.count("*").alias("c")).collect()]
    assert len(shares) == 3 and all(abs(s - 1 / 3) <= 0.01 for s in shares)
    order = joined.orderBy("x").select("bucket").collect()
    assert all(a.bucket <= b.bucket for a, b in zip(order, order[1:]))
    assert out.where(F.col("bucket").isNull()).count() == pts.where(F.col("x").isNull()).count()


def test_word2vec_laws(spark, sf0001):
    out = fe.word2vec_reviews_job(spark, sf0001)
    toks = fe.tokenize_reviews_job(spark, sf0001)
    rows = out.join(toks, "review_id").collect()
    assert all(len(r.vector) == 3 and all(math.isfinite(v) for v in r.vector) for r in rows)
    by_tokens = {}
    for r in rows:
        by_tokens.setdefault(tuple(r.tokens), set()).add(tuple(r.vector))
    assert all(len(v) == 1 for v in by_tokens.values())


def test_pca_variance_order(spark, sf001):
    out = fe.pca_job(spark, sf001)
    arr = out.select(*[F.col("pc")[i].alias(f"p{i}") for i in range(3)])
    var = arr.agg(*[F.var_pop(f"p{i}").alias(f"v{i}") for i in range(3)]).first()
    assert var.v0 >= var.v1 >= var.v2


def test_pearson_pair_known_answer(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0), (2, 4.0, 5.0), (3, 6.0, 7.0), (4, 9.0, 0.0)], "point_id long, x double, label double")
    r = st.pearson_pair(df).first()
    assert r.n == 4 and abs(r.r - 0.055641) < 1e-6
    const = spark.createDataFrame([(1, 1.0, 0.0), (2, 1.0, 5.0)], "point_id long, x double, label double")
    assert st.pearson_pair(const).first().r is None


def test_chi_square_known_answer_and_table_agree(spark, sf001):
    rows = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (2.0, 0.0), (2.0, 0.0), (2.0, 1.0)]
    df = spark.createDataFrame([(i, f, l) for i, (f, l) in enumerate(rows)], "sample_id long, outcome double, label double")
    r = st.chi_square_test(df, features=("outcome",)).first()
    assert abs(r.statistic - 0.75) < 1e-12 and r.dof == 2 and abs(r.p_value - 0.687289) < 1e-6
    samples = spark.read.parquet(f"{sf001}/samples.parquet")
    stat = st.contingency_table(samples).agg(F.sum("contribution")).first()[0]
    test = {r.feature: r for r in st.chi_square_test(samples).collect()}
    assert abs(stat - test["category"].statistic) < 1e-9


def test_correlation_constant_feature_gives_nan(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 1.0), (2.0, 1.0, 5.0, 1.0), (3.0, 7.0, 1.0, 1.0)], "m1 double, m2 double, m3 double, m4 double")
    got = {(r.i, r.j): r.r for r in st.correlation_matrix(df).collect()}
    assert got[(4, 4)] == 1.0 and math.isnan(got[(1, 4)])
    assert abs(got[(1, 2)] - got[(2, 1)]) < 1e-15


def test_vector_entries_native_matches_vectors(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import LongType, StructField, StructType

    rows = [(1, Vectors.sparse(5, [1, 3], [2.0, -1.0])), (2, Vectors.dense([0.0, 4.0, 0.0])), (3, Vectors.sparse(3, [], []))]
    df = spark.createDataFrame(rows, StructType([StructField("id", LongType()), StructField("v", VectorUDT())]))
    got = {r.id: [(e["index"], e["value"]) for e in r.e] for r in df.select("id", fe.vector_entries("v").alias("e")).collect()}
    assert got == {1: [(1, 2.0), (3, -1.0)], 2: [(1, 4.0)], 3: []}


def test_hashing_tf_agrees_with_vector_form(spark, sf0001):
    from pyspark.ml.feature import HashingTF

    toks = fe.tokenize_reviews_job(spark, sf0001)
    vecs = {r.review_id: r.tf for r in HashingTF(inputCol="tokens", outputCol="tf", numFeatures=fe.HASH_BUCKETS).transform(toks).collect()}
    got = {}
    for r in fe.hashing_tf(toks).collect():
        got.setdefault(r.review_id, {})[r["bucket"]] = r["count"]
    expected = {k: dict(zip(map(int, v.indices), map(float, v.values))) for k, v in vecs.items() if v.numNonzeros()}
    assert got == expected
