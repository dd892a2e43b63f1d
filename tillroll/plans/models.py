"""90-day revenue (CLV) and repurchase models: training, evaluation, scoring, explanation.

Both are Spark ML gradient-boosted tree ensembles on the ordered feature
matrix.  The split is the repeatable stratified split; early stopping uses a
validation part carved from the training rows by a hash of the customer id.
A saved model sits beside a one-row JSON metadata table with its feature
names, target transform or threshold, and test metrics.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions import quantile_bucket
from tillroll.operators import treeshap
from tillroll.operators.ordering import exact_quantiles, with_global_order
from tillroll.plans import evaluate as ev
from tillroll.plans import modeling

VALIDATION_SHARE = 10  # percent of training rows held out for early stopping
ROWS_PER_TASK = 25_000  # fewer cost more in starting tasks than they save


def _validation_row() -> Column:
    """Whether a training row is held out to stop the boosting in time."""
    return F.pmod(F.xxhash64(F.lit(config.SPLIT_SEED), "CustomerID"), F.lit(100)) < VALIDATION_SHARE


def training_frame(matrix: DataFrame, features: DataFrame, split: DataFrame) -> DataFrame:
    """Vectorised inputs with both targets, the split and an early-stopping flag."""
    return (matrix.select("CustomerID", array_to_vector("features").alias("vec"), "features")
            .join(features.select("CustomerID", "target_revenue_90d", "target_purchased_90d"), "CustomerID")
            .join(split.select("CustomerID", "split"), "CustomerID")
            .withColumn("is_validation", _validation_row()))


def _gbt_params(p: dict) -> dict:
    return dict(maxDepth=p["depth"], stepSize=p["learning_rate"],
                subsamplingRate=p["subsample"], featureSubsetStrategy=str(p["colsample"]),
                minInstancesPerNode=p["min_rows_per_leaf"], seed=config.SPLIT_SEED, featuresCol="vec")


def rounds_to_keep(errors: list[float], patience: int) -> tuple[int, bool]:
    """Rounds up to the lowest validation error, and whether ``patience`` rounds without gain followed."""
    best = 0
    for n, error in enumerate(errors):
        if error < errors[best]:
            best = n
        elif n - best >= patience:
            return best + 1, True
    return best + 1, False


def next_rounds(errors: list[float], patience: int, rounds: int) -> int:
    """Length of the run after one that ended with these validation ``errors`` before its patience did.

    All rounds if the curve is still steep: the last ``patience`` rounds gained
    at least half as much each as the average one.  Otherwise the best round is
    near, and three times as many rounds as before are likely to pass it.
    """
    best = min(errors)
    late, gain = min(errors[:-patience]) - best, errors[0] - best
    return rounds if 2 * late * len(errors) >= patience * gain > 0 else min(rounds, 3 * len(errors))


def _after(model, rounds: int):
    """The model as it was after its first ``rounds`` rounds."""
    context = SparkSession.active().sparkContext
    ml, java = context._jvm.org.apache.spark.ml, model._java_obj
    kind = (ml.regression.GBTRegressionModel if isinstance(model, GBTRegressionModel)
            else ml.classification.GBTClassificationModel)
    trees = context._gateway.new_array(ml.regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for n, tree in enumerate(java.trees()[:rounds]):
        trees[n], weights[n] = tree, model.treeWeights[n]
    return model._copyValues(type(model)(kind(java.uid(), trees, weights)))


def _spread(rows: DataFrame) -> DataFrame:
    """The rows in enough partitions to keep all cores busy: each round of boosting reads them once per tree level."""
    wanted = min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    if rows.rdd.getNumPartitions() >= wanted:
        return rows
    return rows.repartition(wanted, "CustomerID").sortWithinPartitions("CustomerID")


def fit_with_patience(estimator, train: DataFrame, rounds: int, patience: int):
    """Boost until ``patience`` rounds bring no gain on the validation rows, and keep the best rounds.

    Spark's own early stopping ends at the first round without gain.  A fit
    can't go on from the trees of another, so the first run is just long enough
    for few customers.  If the gains are still large at its end, the next one has
    all rounds.  The rounds after the best one are cut off.
    """
    train = train.drop("features")
    fitting, validation = _spread(train.where(~F.col("is_validation"))).cache(), train.where("is_validation").cache()
    try:
        if validation.isEmpty():
            return estimator.copy({estimator.maxIter: rounds}).fit(fitting)
        loss = ["squared"] if isinstance(estimator, GBTRegressor) else []
        tried = min(rounds, 3 * patience)
        while True:
            model = estimator.copy({estimator.maxIter: tried}).fit(fitting)
            errors = model.evaluateEachIteration(validation, *loss)
            kept, stopped = rounds_to_keep(errors, patience)
            if stopped or tried == rounds:
                return _after(model, kept)
            tried = next_rounds(errors, patience, rounds)
    finally:
        fitting.unpersist()
        validation.unpersist()


@dataclass
class TrainedModel:
    model: object
    names: list[str]
    metrics: DataFrame
    threshold: float | None = None


def train_clv(frame: DataFrame, names: list[str], params: dict = config.CLV_PARAMS) -> TrainedModel:
    """Regressor on log(1 + revenue); test metrics against the training-median baseline."""
    train = frame.where(F.col("split") == "train").withColumn("label", F.log1p("target_revenue_90d"))
    model = fit_with_patience(GBTRegressor(labelCol="label", **_gbt_params(params)), train,
                              params["rounds"], params["early_stop"])
    test = (model.transform(frame.where(F.col("split") == "test"))
            .select(F.col("target_revenue_90d").alias("actual"),
                    F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted")))
    median = exact_quantiles(frame.where(F.col("split") == "train"), "target_revenue_90d", [0.5]).first()["quantile"]
    base = test.agg(F.avg(F.abs(F.col("actual") - median)).alias("mae"),
                    F.sqrt(F.avg(F.pow(F.col("actual") - median, 2))).alias("rmse")).first()
    m = ev.regression_metrics(test, base["mae"]).first()
    rows = [("mae", m["mae"]), ("rmse", m["rmse"]), ("r2", m["r2"]), ("baseline_mae", base["mae"]),
            ("baseline_rmse", base["rmse"]), ("mae_improvement_pct", m["mae_improvement_pct"])]
    metrics = frame.sparkSession.createDataFrame(rows, "metric string, value double")
    return TrainedModel(model, names, metrics)


def train_churn(frame: DataFrame, names: list[str], params: dict = config.CHURN_PARAMS) -> TrainedModel:
    """Weighted classifier (positives weighted negatives/positives); threshold = best sweep F1."""
    train = frame.where(F.col("split") == "train").withColumn("label", F.col("target_purchased_90d").cast("double"))
    counts = train.agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).first()
    pos_weight = counts["neg"] / counts["pos"] if counts["pos"] else 1.0
    train = train.withColumn("weight", F.when(F.col("label") == 1, F.lit(pos_weight)).otherwise(1.0))
    model = fit_with_patience(GBTClassifier(labelCol="label", weightCol="weight", **_gbt_params(params)), train,
                              params["rounds"], params["early_stop"])
    scored = (model.transform(frame.where(F.col("split") == "test"))
              .select(F.col("target_purchased_90d").alias("label"),
                      vector_to_array("probability")[1].alias("score")))
    sweep = ev.threshold_sweep(scored)
    best = ev.best_f1_threshold(sweep).first()
    threshold = float(best["threshold"])
    cm = ev.confusion_matrix(scored, threshold).first()
    n = cm["tn"] + cm["fp"] + cm["fn"] + cm["tp"]
    rows = [("roc_auc", ev.roc_auc(scored).first()["auc"]),
            ("average_precision", ev.average_precision(scored).first()["ap"]),
            ("accuracy", (cm["tp"] + cm["tn"]) / n if n else None),
            ("f1", float(best["f1"])), ("threshold", threshold)]
    metrics = frame.sparkSession.createDataFrame(rows, "metric string, value double")
    return TrainedModel(model, names, metrics, threshold)


def train_both(frame: DataFrame, names: list[str]) -> tuple[TrainedModel, TrainedModel]:
    """Revenue and repurchase model, trained side by side: a round has too little work for all cores."""
    with ThreadPoolExecutor(2) as pool:
        clv, churn = pool.map(lambda train: train(frame, names), (train_clv, train_churn))
    return clv, churn


def out_of_time_test(then: DataFrame, now: DataFrame, names: list[str]) -> DataFrame:
    """One row: how models that learned from an earlier snapshot do on a later one.

    Both tables have CustomerID, vec and the two targets.  The targets of
    ``then`` must end where the features of ``now`` do, so that nothing later
    reaches the models.
    """
    part = lambda rows, split: rows.select("CustomerID", "vec", "target_revenue_90d", "target_purchased_90d", F.lit(split).alias("split"),
                                           _validation_row().alias("is_validation"))
    frame = part(then, "train").union(part(now, "test"))
    clv, churn = train_both(frame, names)
    revenue, active = ({r["metric"]: r["value"] for r in m.metrics.collect()} for m in (clv, churn))
    scored = clv.model.transform(now).select("CustomerID", F.col("target_revenue_90d").alias("actual"),
                                             F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted"))
    capture = ev.capture_at(ev.lift_curve(scored)).where("pct = 20").select("model_capture").scalar()
    value = lambda v: F.lit(v).cast("double")
    return now.agg(F.count("*").alias("test_customers"), F.avg("target_purchased_90d").alias("active_share")).select(
        F.lit(then.count()).cast("long").alias("train_customers"), "test_customers", "active_share",
        value(revenue["baseline_mae"]).alias("baseline_mae"), value(revenue["mae"]).alias("clv_mae"),
        capture.cast("double").alias("top20_capture"), value(active["roc_auc"]).alias("roc_auc"),
        value(active["average_precision"]).alias("average_precision"))


def save_model(trained: TrainedModel, path: str, kind: str) -> None:
    """Model plus a one-row JSON metadata table written beside it."""
    trained.model.write().overwrite().save(f"{path}/model")
    meta = {"kind": kind, "feature_names": trained.names,
            "target_transform": "log1p" if kind == "clv" else None, "threshold": trained.threshold,
            "metrics": {r["metric"]: r["value"] for r in trained.metrics.collect()}}
    spark = trained.metrics.sparkSession
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    cls = GBTRegressionModel if meta["kind"] == "clv" else GBTClassificationModel
    model = cls.load(f"{path}/model")
    metrics = spark.createDataFrame(list(meta["metrics"].items()), "metric string, value double")
    return TrainedModel(model, meta["feature_names"], metrics, meta["threshold"])


def model_is_readable(spark: SparkSession, path: str) -> bool:
    """Whether a model saved by ``save_model`` can be loaded."""
    try:
        return bool(load_model(spark, path).model.getNumTrees)
    except (PySparkException, Py4JJavaError):
        return False


def clv_predictions(trained: TrainedModel, frame: DataFrame, segments: DataFrame, features: DataFrame) -> DataFrame:
    scored = trained.model.transform(frame).select(
        "CustomerID", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_clv_90d"))
    n = scored.agg(F.count(F.lit(1))).scalar()
    ranked = with_global_order(scored, [F.desc("predicted_clv_90d"), F.asc("CustomerID")], position="clv_rank")
    # Ascending rank is the same total order reversed, so deciles never disagree with ranks on ties.
    ranked = ranked.withColumn("_asc", n + 1 - F.col("clv_rank"))
    return (ranked.join(segments.select("CustomerID", "segment"), "CustomerID")
            .join(features.select("CustomerID", "monetary", F.col("target_revenue_90d").alias("actual_revenue_90d")),
                  "CustomerID")
            .select("CustomerID", "segment", "monetary", "predicted_clv_90d", "actual_revenue_90d", "clv_rank",
                    (11 - quantile_bucket("_asc", n, 10)).cast("int").alias("clv_decile")))


def churn_predictions(trained: TrainedModel, frame: DataFrame, segments: DataFrame, features: DataFrame) -> DataFrame:
    p = vector_to_array("probability")[1]
    scored = trained.model.transform(frame).select("CustomerID", p.alias("p_active"))
    return (scored.join(segments.select("CustomerID", "segment"), "CustomerID")
            .join(features.select("CustomerID", "monetary", "target_purchased_90d"), "CustomerID")
            .select("CustomerID", "segment", "monetary", "p_active", (1 - F.col("p_active")).alias("churn_risk"),
                    (F.col("p_active") >= trained.threshold).cast("int").alias("predicted_active"),
                    F.col("target_purchased_90d").cast("int").alias("actual_active")))


def flatten(trained: TrainedModel, spark: SparkSession, scratch: str, kind: str) -> treeshap.FlatEnsemble:
    """Leaf paths of a trained ensemble; the churn margin is in log-odds (2 x Spark's raw margin)."""
    path = f"{scratch}/flatten-{kind}"
    trained.model.write().overwrite().save(path)
    scale = 2.0 if kind == "churn" else 1.0
    return treeshap.flatten_saved_trees(spark, path, trained.model.treeWeights, scale, len(trained.names))


def tree_contributions(trained: TrainedModel, matrix: DataFrame, spark: SparkSession, scratch: str,
                       kind: str) -> DataFrame:
    """Contribution of every input to every customer's margin, with the margin's ``base_value`` and the ``model``'s kind."""
    ensemble = flatten(trained, spark, scratch, kind)
    return treeshap.contributions(matrix, ensemble, trained.names).select(
        F.lit(kind).alias("model"), "*", F.lit(float(ensemble.base_value)).alias("base_value"))


def default_names() -> list[str]:
    return modeling.default_feature_names()
