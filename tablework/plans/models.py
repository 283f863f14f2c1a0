"""Model training and evaluation with ``pyspark.ml``: a text classifier and its
save/load round trip, linear and logistic regression, tree ensembles, a
perceptron, a linear SVM, one-vs-rest, naive Bayes and evaluation metrics.

Train/test splits hash the row id, so the parts are disjoint, complete and
the same on every run and partitioning.  Metrics are native aggregates over
the scored rows; ROC and F1 curves use distributed running sums over the
distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, Tokenizer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.running import running_sums
from tablework.operators.sampling import hash_split
from tablework.plans.stats import MEASURES, complete_measures
from tablework.session import checkpointed, work_path
from tablework.sources.tables import read_table

SEED = 42


def _features(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)


def without_summary(spark: SparkSession, model):
    """The fitted model as it is after saving and loading.

    A fresh model carries its training summary and with that the session, which
    can't be sent to executors once the session observes metrics.
    """
    path = work_path(spark, "model")
    model.write().overwrite().save(path)
    return type(model).load(path)


def prob_of_one(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


# ------------------------------------------------------------------- text


def text_pipeline(regularisation: float = 0.01) -> Pipeline:
    """Tokenize, hash terms into 262,144 buckets, then logistic regression.

    The regression penalises the raw term counts (no per-feature
    standardisation): scaling every hashed bucket to unit variance would give
    rare terms the largest weights and lets them drown the common sentiment
    words under the small regularisation.
    """
    return Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=262_144),
            LogisticRegression(maxIter=10, regParam=regularisation, standardization=False),
        ]
    )


def _text_split(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    kept = reviews.where(F.col("text").isNotNull()).select("review_id", "text", "label")
    return hash_split(kept, "review_id", 0.8, SEED)


def _score_text(model: PipelineModel, rows: DataFrame) -> DataFrame:
    p = prob_of_one()
    return model.transform(rows).select(
        "review_id", "label", p.alias("probability"), F.when(p > F.lit(0.5), 1.0).otherwise(0.0).alias("prediction")
    )


def text_classifier(reviews: DataFrame) -> DataFrame:
    train, test = _text_split(reviews)
    return _score_text(without_summary(reviews.sparkSession, text_pipeline().fit(train)), test)


def text_model_roundtrip(reviews: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Save the stages and the fitted model, reload both and score the test rows.

    Returns (scores of the reloaded model, scores of the model before saving).
    """
    train, test = _text_split(reviews)
    pipeline = text_pipeline()
    model = pipeline.fit(train)
    pipeline.write().overwrite().save(f"{folder}/pipeline")
    model.write().overwrite().save(f"{folder}/model")
    Pipeline.load(f"{folder}/pipeline")
    reloaded = PipelineModel.load(f"{folder}/model")
    return _score_text(reloaded, test).drop("label"), _score_text(model, test).drop("label")


def choose_regularisation(
    reviews: DataFrame, folder: str, candidates: Sequence[float] = (0.01, 0.1, 0.3), folds: int = 5,
) -> DataFrame:
    """Cross-validate the text classifier's regularisation and save the best model in ``folder``.

    Every review with text is predicted once per candidate, by a model that was
    trained on the other folds.  Of equally accurate candidates the larger is
    chosen; its model is then trained on all reviews with text.
    """
    spark = reviews.sparkSession
    kept = reviews.where(F.col("text").isNotNull()).select(
        "text", "label", F.pmod(F.coalesce("review_id", F.lit(0)), F.lit(folds)).alias("fold"))
    # splitting and hashing learn nothing from the data, so all models share their result
    *steps, _ = text_pipeline().getStages()
    rows = checkpointed(PipelineModel(steps).transform(kept).select("label", "fold", "features"))
    scored = []
    for value in candidates:
        learner = text_pipeline(value).getStages()[-1]
        for fold in range(folds):
            model = without_summary(spark, learner.fit(rows.where(F.col("fold") != fold)))
            right = F.when(prob_of_one() > 0.5, 1.0).otherwise(0.0) == F.col("label")
            scored.append(model.transform(rows.where(F.col("fold") == fold)).select(
                F.lit(float(value)).alias("regularisation"), right.cast("double").alias("right")))
    found = reduce(DataFrame.unionByName, scored).groupBy("regularisation").agg(F.count("right"), F.avg("right")).collect()
    best = max(found, key=lambda r: (r[2], r[0]))
    text_pipeline(best[0]).fit(kept).write().overwrite().save(folder)
    return spark.createDataFrame(
        [(*r, r == best) for r in sorted(found)], "regularisation double, n bigint, accuracy double, chosen boolean")


# ------------------------------------------------------------- regression


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, RMSE and R² of predictions, as one aggregate."""
    err = F.col(prediction) - F.col(label)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.var_pop(label).alias("var"),
    )
    return stats.select(
        "n", F.sqrt("mse").alias("rmse"), (F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2")
    )


def linear_regression_fit(points: DataFrame) -> DataFrame:
    kept = points.where(F.col("label").isNotNull() & F.col("x").isNotNull())
    train, test = hash_split(_features(kept, ["x"]), "point_id", 0.8, SEED)
    model = LinearRegression(maxIter=100, regParam=0.01, elasticNetParam=0.8).fit(train)
    coef, intercept = float(model.coefficients[0]), float(model.intercept)
    parts = []
    for name, rows in (("train", train), ("test", test)):
        m = regression_metrics(model.transform(rows))
        parts.append(m.select(F.lit(name).alias("split"), "n", "rmse", "r2"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("coefficient", F.lit(coef)).withColumn("intercept", F.lit(intercept))


# --------------------------------------------------------------- logistic


def binary_rows(samples: DataFrame) -> DataFrame:
    return _features(complete_measures(samples)).withColumn("label", F.col("outcome"))


def logistic_with_overrides(samples: DataFrame, overrides: dict | None = None) -> tuple[DataFrame, dict]:
    """Logistic regression of ``outcome`` (10 iterations, reg 0.01) with settings replaced at fit time.

    ``overrides`` maps setting names (maxIter, regParam, threshold, ...) to
    values used for this fit only.  Returns the scored rows and the settings
    the fitted model reports.
    """
    lr = LogisticRegression(maxIter=10, regParam=0.01)
    rows = binary_rows(samples)
    params = {lr.getParam(k): v for k, v in (overrides or {}).items()}
    model = lr.fit(rows, params)
    threshold = model.getThreshold()
    p = prob_of_one()
    scored = without_summary(samples.sparkSession, model).transform(rows).select(
        "sample_id", p.alias("probability"), F.when(p > F.lit(threshold), 1.0).otherwise(0.0).alias("prediction")
    )
    used = {"maxIter": model.getMaxIter(), "regParam": model.getRegParam(), "threshold": threshold}
    return scored, used


def elastic_net_model(samples: DataFrame):
    rows = binary_rows(samples)
    return LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(rows), rows


def logistic_elastic_net(samples: DataFrame) -> DataFrame:
    spark = samples.sparkSession
    model, _ = elastic_net_model(samples)
    rows = [(m, float(c)) for m, c in zip(MEASURES, model.coefficients)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, value double")


def logistic_multinomial(samples: DataFrame) -> DataFrame:
    spark = samples.sparkSession
    rows = _features(complete_measures(samples))
    model = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial").fit(rows)
    matrix = model.coefficientMatrix.toArray()
    out = []
    for k in range(matrix.shape[0]):
        cls = float(k)
        out += [(cls, m, float(matrix[k][j])) for j, m in enumerate(MEASURES)]
        out.append((cls, "intercept", float(model.interceptVector[k])))
    return spark.createDataFrame(out, "class double, term string, value double")


def logistic_training_history(samples: DataFrame) -> DataFrame:
    spark = samples.sparkSession
    model, _ = elastic_net_model(samples)
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


def scored_training_rows(samples: DataFrame) -> DataFrame:
    """``(sample_id, score, label)``: elastic-net probabilities of outcome 1 on its training rows."""
    model, rows = elastic_net_model(samples)
    model = without_summary(samples.sparkSession, model)
    return model.transform(rows).select("sample_id", prob_of_one().alias("score"), F.col("label"))


def threshold_counts(scored: DataFrame) -> DataFrame:
    """Per distinct score, descending: positives and negatives scoring at least that much."""
    per_score = scored.groupBy("score").agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col("label") == 1.0, 0).otherwise(1)).cast("long").alias("neg"),
    )
    return running_sums(per_score, [F.desc("score")], ["pos", "neg"])


def roc_curve(scored: DataFrame) -> DataFrame:
    """FPR and TPR of ``score >= s`` for every distinct score, plus the (0,0) and (1,1) ends."""
    spark = scored.sparkSession
    totals = scored.agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("P"),
        F.sum(F.when(F.col("label") == 1.0, 0).otherwise(1)).alias("N"),
    )
    p_total, n_total = totals.select("P").scalar(), totals.select("N").scalar()
    counts = threshold_counts(scored)
    rate = lambda num, den: F.when(den > 0, num / den).otherwise(F.lit(0.0))
    points = counts.select(
        F.col("score").alias("threshold"),
        rate(F.col("cum_neg"), n_total).alias("fpr"),
        rate(F.col("cum_pos"), p_total).alias("tpr"),
    )
    schema = "threshold double, fpr double, tpr double"
    start = spark.createDataFrame([(float("inf"), 0.0, 0.0)], schema)
    end = spark.createDataFrame([(float("-inf"), 1.0, 1.0)], schema)
    return start.unionByName(points).unionByName(end)


def best_f1_threshold(scored: DataFrame) -> DataFrame:
    """Pick the score threshold with the highest F1 (larger score on ties) and apply it."""
    p_total = scored.select(F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0))).scalar()
    counts = threshold_counts(scored)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    f1 = F.when(tp > 0, F.lit(2.0) * tp / (F.lit(2.0) * tp + fp + (p_total - tp))).otherwise(F.lit(0.0))
    best = counts.select("score", f1.alias("f1")).orderBy(F.desc("f1"), F.desc("score")).limit(1)
    threshold, best_f1 = best.select("score").scalar(), best.select("f1").scalar()
    return scored.select(
        "sample_id",
        F.when(F.col("score") >= threshold, 1.0).otherwise(0.0).alias("prediction"),
        threshold.alias("threshold"),
        best_f1.alias("f1"),
    )


# ------------------------------------------------------------------ trees


def _indexed_split(samples: DataFrame, target: str, max_categories: int, train_fraction: float = 0.7):
    rows = _features(complete_measures(samples))
    label_model = StringIndexer(inputCol=target, outputCol="indexed_label").fit(rows)
    feature_model = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=max_categories).fit(rows)
    train, test = hash_split(rows, "sample_id", train_fraction, SEED)
    restore = IndexToString(inputCol="prediction", outputCol="predicted_raw", labels=label_model.labels)
    return label_model, feature_model, restore, train, test


def _tree_pipeline(samples: DataFrame, classifier, target: str, max_categories: int) -> DataFrame:
    label_model, feature_model, restore, train, test = _indexed_split(samples, target, max_categories)
    model = Pipeline(stages=[label_model, feature_model, classifier, restore]).fit(train)
    return model.transform(test).select("sample_id", target, F.col("predicted_raw").cast("double").alias("predicted"))


def decision_tree_classifier(samples: DataFrame) -> DataFrame:
    clf = DecisionTreeClassifier(labelCol="indexed_label", featuresCol="indexed_features", seed=SEED)
    return _tree_pipeline(samples, clf, "label", 4).withColumnRenamed("predicted", "predicted_label")


def random_forest_classifier(samples: DataFrame) -> DataFrame:
    clf = RandomForestClassifier(labelCol="indexed_label", featuresCol="indexed_features", numTrees=7, seed=SEED)
    return _tree_pipeline(samples, clf, "label", 4).withColumnRenamed("predicted", "predicted_label")


def gbt_classifier(samples: DataFrame) -> DataFrame:
    clf = GBTClassifier(labelCol="indexed_label", featuresCol="indexed_features", maxIter=12, seed=SEED)
    return _tree_pipeline(samples, clf, "outcome", 20).withColumnRenamed("predicted", "predicted_outcome")


def multilayer_perceptron(samples: DataFrame, layers: Sequence[int] = (4, 5, 4, 3)) -> DataFrame:
    rows = _features(complete_measures(samples))
    train, test = hash_split(rows, "sample_id", 0.7, SEED)
    model = MultilayerPerceptronClassifier(layers=list(layers), seed=SEED, maxIter=100).fit(train)
    return model.transform(test).select("sample_id", "label", "prediction")


def linear_svc_model(samples: DataFrame):
    rows = binary_rows(samples)
    return LinearSVC(regParam=0.01, maxIter=20).fit(rows), rows


def linear_svc(samples: DataFrame) -> DataFrame:
    spark = samples.sparkSession
    model, _ = linear_svc_model(samples)
    rows = [(m, float(c)) for m, c in zip(MEASURES, model.coefficients)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, value double")


def one_vs_rest(samples: DataFrame) -> DataFrame:
    rows = _features(complete_measures(samples))
    train, test = hash_split(rows, "sample_id", 0.8, SEED)
    model = without_summary(
        samples.sparkSession, OneVsRest(classifier=LogisticRegression(maxIter=25, tol=1e-8)).fit(train))
    return model.transform(test).select("sample_id", "label", "prediction")


def naive_bayes(samples: DataFrame) -> tuple[DataFrame, int]:
    """Multinomial naive Bayes on rows without NULL, NaN or negative measurements.

    Returns the scored test rows and the number of rows dropped as invalid,
    which is also ``dropped_rows`` in the metadata of column ``prediction``.
    """
    valid = complete_measures(samples)
    for c in MEASURES:
        valid = valid.where(F.col(c) >= 0)
    dropped = samples.count() - valid.count()
    train, test = hash_split(_features(valid), "sample_id", 0.7, SEED)
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    scored = model.transform(test).select("sample_id", "label", "prediction")
    return scored.withMetadata("prediction", {"dropped_rows": dropped}), dropped


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """Rows, accuracy and F1 weighted by class size, from one pass of confusion counts.

    The scored rows are read once into a confusion table (at most classes²
    rows); every metric is computed from that small table.
    """
    confusion = scored.groupBy(F.col(label).alias("a"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("c")
    )
    actual = confusion.groupBy(F.col("a").alias("k")).agg(
        F.sum("c").alias("actual"), F.sum(F.when(F.col("a") == F.col("p"), F.col("c")).otherwise(0)).alias("tp")
    )
    predicted = confusion.groupBy(F.col("p").alias("k")).agg(F.sum("c").alias("predicted"))
    per = actual.join(predicted, "k", "left").fillna(0, ["predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("actual")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    sums = per.agg(
        F.sum("actual").cast("long").alias("n"),
        F.sum("tp").alias("tp"),
        F.sum(F.col("actual") * f1).alias("weighted"),
    )
    return sums.select(
        "n", (F.col("tp") / F.col("n")).alias("accuracy"), (F.col("weighted") / F.col("n")).alias("weighted_f1")
    )


# -------------------------------------------------------------------- jobs


def text_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_classifier(read_table(spark, base_dir, "reviews"))


def text_model_roundtrip_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return text_model_roundtrip(read_table(spark, base_dir, "reviews"), folder or work_path(spark, "text-model"))[0]


def text_model_selection_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return choose_regularisation(read_table(spark, base_dir, "reviews"), folder or work_path(spark, "chosen-text-model"))


def linear_regression_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return linear_regression_fit(read_table(spark, base_dir, "points"))


def logistic_regression_param_override_job(
    spark: SparkSession, base_dir: str, overrides: dict | None = None,
) -> DataFrame:
    return logistic_with_overrides(read_table(spark, base_dir, "samples"), overrides)[0]


def logistic_elastic_net_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return logistic_elastic_net(read_table(spark, base_dir, "samples"))


def logistic_multinomial_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return logistic_multinomial(read_table(spark, base_dir, "samples"))


def logistic_training_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return logistic_training_history(read_table(spark, base_dir, "samples"))


def roc_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roc_curve(scored_training_rows(read_table(spark, base_dir, "samples")))


def best_f1_threshold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_f1_threshold(scored_training_rows(read_table(spark, base_dir, "samples")))


def decision_tree_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return decision_tree_classifier(read_table(spark, base_dir, "samples"))


def random_forest_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return random_forest_classifier(read_table(spark, base_dir, "samples"))


def gbt_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gbt_classifier(read_table(spark, base_dir, "samples"))


def multilayer_perceptron_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return multilayer_perceptron(read_table(spark, base_dir, "samples"))


def linear_svc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return linear_svc(read_table(spark, base_dir, "samples"))


def one_vs_rest_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_vs_rest(read_table(spark, base_dir, "samples"))


def naive_bayes_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return naive_bayes(read_table(spark, base_dir, "samples"))[0]


def classification_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification_metrics(decision_tree_classifier(read_table(spark, base_dir, "samples")))
