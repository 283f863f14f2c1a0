
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tablework.plans import models as md
from tablework.plans.stats import complete_measures


@pytest.fixture(scope="module")
def samples(spark, sf001):
    return spark.read.parquet(f"{sf001}/samples.parquet")


def _majority(df, col):
    n = df.count()
    return df.groupBy(col).count().agg(F.max("count")).first()[0] / n


def _accuracy(df, a, b):
    return df.where(F.col(a) == F.col(b)).count() / df.count()


def test_text_classifier(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    out = md.text_classifier(reviews)
    assert out.columns == ["review_id", "label", "probability", "prediction"]
    rows = out.collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc >= 0.75
    train, test = md._text_split(reviews)
    assert train.join(test, "review_id").count() == 0
    assert train.count() + test.count() == reviews.where("text IS NOT NULL").count()


def test_text_model_roundtrip(spark, sf0001, scratch_dir):
    reviews = spark.read.parquet(f"{sf0001}/reviews.parquet")
    reloaded, before = md.text_model_roundtrip(reviews, scratch_dir + "/m")
    a = {r.review_id: r for r in reloaded.collect()}
    b = {r.review_id: r for r in before.collect()}
    assert a.keys() == b.keys() and a
    assert all(abs(a[k].probability - b[k].probability) < 1e-12 and a[k].prediction == b[k].prediction for k in a)


def test_choose_regularisation(spark, sf0001, scratch_dir):
    reviews = spark.read.parquet(f"{sf0001}/reviews.parquet")
    rows = md.choose_regularisation(reviews, scratch_dir + "/chosen", candidates=(0.01, 0.3)).collect()
    n = reviews.where("text IS NOT NULL").count()
    assert [(r.regularisation, r.n) for r in rows] == [(0.01, n), (0.3, n)]
    best = max(rows, key=lambda r: (r.accuracy, r.regularisation))
    assert [r.chosen for r in rows] == [r == best for r in rows]
    assert best.accuracy >= _majority(reviews.where("text IS NOT NULL"), "label") - 1.5 / n**0.5
    assert md.PipelineModel.load(scratch_dir + "/chosen").stages[-1].getRegParam() == best.regularisation


def test_linear_regression(spark, sf001):
    points = spark.read.parquet(f"{sf001}/points.parquet")
    out = {r.split: r for r in md.linear_regression_fit(points).collect()}
    test = out["test"]
    kept = points.where("label IS NOT NULL AND x IS NOT NULL")
    assert out["train"].n + test.n == kept.count()
    assert test.r2 > 0
    train, tst = md.hash_split(md._features(kept, ["x"]), "point_id", 0.8, md.SEED)
    sd = tst.agg(F.stddev_pop("label")).first()[0]
    assert test.rmse < sd
    from pyspark.ml.regression import LinearRegression

    model = LinearRegression(maxIter=100, regParam=0.01, elasticNetParam=0.8).fit(train)
    pred = model.transform(tst)
    ev = RegressionEvaluator(metricName="rmse").evaluate(pred)
    assert abs(ev - test.rmse) < 1e-9
    assert abs(RegressionEvaluator(metricName="r2").evaluate(pred) - test.r2) < 1e-9


def test_param_override(samples):
    default, used = md.logistic_with_overrides(samples)
    assert used == {"maxIter": 10, "regParam": 0.01, "threshold": 0.5}
    over, used2 = md.logistic_with_overrides(samples, {"maxIter": 30, "regParam": 0.1, "threshold": 0.55})
    assert used2 == {"maxIter": 30, "regParam": 0.1, "threshold": 0.55}
    rows = over.collect()
    assert all(r.prediction == (1.0 if r.probability > 0.55 else 0.0) for r in rows)
    truth = {r.sample_id: r.outcome for r in complete_measures(samples).collect()}
    acc = sum(truth[r.sample_id] == r.prediction for r in default.collect()) / len(truth)
    base = _majority(complete_measures(samples), "outcome")
    assert acc >= base - 1e-9


def test_elastic_net_and_history(spark, samples):
    terms = {r.term: r.value for r in md.logistic_elastic_net(samples).collect()}
    assert set(terms) == {"m1", "m2", "m3", "m4", "intercept"}
    model, _ = md.elastic_net_model(samples)
    assert abs(terms["intercept"] - model.intercept) < 1e-6
    hist = [r.objective for r in md.logistic_training_history(samples).orderBy("iteration").collect()]
    assert 1 <= len(hist) <= 11 and hist[-1] <= hist[0]


def test_multinomial(samples):
    rows = md.logistic_multinomial(samples).collect()
    assert len(rows) == 15
    assert {r["class"] for r in rows} == {0.0, 1.0, 2.0}


def test_roc_and_f1_match_brute_force(spark, samples):
    scored = md.scored_training_rows(samples).withColumn("score", F.round("score", 2))
    data = [(r.score, r.label) for r in scored.collect()]
    P = sum(1 for _, l in data if l == 1.0)
    N = len(data) - P
    thresholds = sorted({s for s, _ in data}, reverse=True)
    roc = md.roc_curve(scored).collect()
    assert (roc[0].fpr, roc[0].tpr) == (0.0, 0.0) and (roc[-1].fpr, roc[-1].tpr) == (1.0, 1.0)
    got = {r.threshold: (r.fpr, r.tpr) for r in roc[1:-1]}
    assert sorted(got, reverse=True) == thresholds
    best = None
    for t in thresholds:
        tp = sum(1 for s, l in data if s >= t and l == 1.0)
        fp = sum(1 for s, l in data if s >= t and l != 1.0)
        assert got[t] == pytest.approx((fp / N if N else 0.0, tp / P if P else 0.0))
        f1 = 2 * tp / (2 * tp + fp + (P - tp)) if tp else 0.0
        if best is None or f1 > best[1] + 1e-15:
            best = (t, f1)
    out = md.best_f1_threshold(scored).collect()
    assert len(out) == len(data)
    assert out[0].threshold == best[0] and out[0].f1 == pytest.approx(best[1])


def test_trees_and_metrics(spark, samples):
    dt = md.decision_tree_classifier(samples)
    base = _majority(complete_measures(samples), "label")
    acc = _accuracy(dt, "label", "predicted_label")
    assert acc >= max(base, 0.6)
    rf = md.random_forest_classifier(samples)
    assert _accuracy(rf, "label", "predicted_label") >= max(base, 0.6)
    m = md.classification_metrics(dt).first()
    assert m.n == dt.count() and abs(m.accuracy - acc) < 1e-12
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="predicted_label", metricName="f1")
    assert abs(ev.evaluate(dt) - m.weighted_f1) < 1e-9


def test_gbt_mlp_svc_ovr_nb(spark, samples):
    kept = complete_measures(samples)
    gbt = md.gbt_classifier(samples)
    assert _accuracy(gbt, "outcome", "predicted_outcome") >= _majority(kept, "outcome")
    mlp = md.multilayer_perceptron(samples)
    assert _accuracy(mlp, "label", "prediction") >= _majority(kept, "label")
    model, rows = md.linear_svc_model(samples)
    assert _accuracy(model.transform(rows), "label", "prediction") >= _majority(kept, "outcome")
    assert md.linear_svc(samples).count() == 5
    ovr = md.one_vs_rest(samples)
    assert _accuracy(ovr, "label", "prediction") >= _majority(kept, "label")
    nb, dropped = md.naive_bayes(samples)
    assert dropped > 0
    assert _accuracy(nb, "label", "prediction") >= _majority(kept, "label")
