"""Model evaluation as set-based queries over (label, score) or (actual, predicted) tables.

Curves and areas are computed on the table of distinct scores with running
sums from the range-partitioned ordering operator, so ties are exact and no
single task sees all rows.  Threshold sweeps aggregate by distinct score
first and then cross a fixed threshold list with that smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import exact_quantiles, with_global_order

SWEEP_THRESHOLDS = tuple(Decimal(t) / 100 for t in range(10, 91, 5))


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def _totals(counts: DataFrame):
    return counts.agg(F.sum("pos")).scalar(), counts.agg(F.sum("neg")).scalar()


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """P(positive scores above negative), ties counting one half; null for an empty class."""
    counts = score_counts(scored, label, score)
    ordered = with_global_order(counts, ["score"], position=None, running={"_neg_cum": "neg"})
    contrib = F.col("pos") * ((F.col("_neg_cum") - F.col("neg")) + 0.5 * F.col("neg"))
    agg = ordered.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                      F.sum(contrib).alias("_u"))
    return agg.select(F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def _descending_cumulative(scored: DataFrame, label: str, score: str) -> DataFrame:
    counts = score_counts(scored, label, score)
    return with_global_order(counts, [F.desc("score")], position=None,
                             running={"tp": "pos", "fp": "neg"})


def average_precision(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    cum = _descending_cumulative(scored, label, score)
    positives = cum.agg(F.sum("pos")).scalar()
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    return cum.agg(F.when(positives > 0, F.sum(F.col("pos") / positives * prec)).alias("ap"))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    cum = _descending_cumulative(scored, label, score)
    positives, negatives = _totals(cum)
    points = cum.select(F.col("score").alias("threshold"),
                        F.try_divide(F.col("fp").cast("double"), negatives).alias("fpr"),
                        F.try_divide(F.col("tp").cast("double"), positives).alias("tpr"))
    start = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(points)


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    cum = _descending_cumulative(scored, label, score)
    positives = cum.agg(F.sum("pos")).scalar()
    return cum.select(F.col("score").alias("threshold"),
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.try_divide(F.col("tp").cast("double"), positives).alias("recall"))


def _confusion_aggs(label: str, score: str, threshold):
    pred = F.col(score) >= threshold
    y = F.col(label) == 1
    return [F.count_if(~pred & ~y).alias("tn"), F.count_if(pred & ~y).alias("fp"),
            F.count_if(~pred & y).alias("fn"), F.count_if(pred & y).alias("tp")]


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, label: str = "label",
                     score: str = "score") -> DataFrame:
    return scored.agg(*_confusion_aggs(label, score, F.lit(threshold))).select(
        F.lit(float(threshold)).alias("threshold"), "tn", "fp", "fn", "tp")


def _ratio0(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_report(scored: DataFrame, threshold: float = 0.5, label: str = "label",
                          score: str = "score") -> DataFrame:
    cm = confusion_matrix(scored, threshold, label, score)
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_1 = _ratio0(2 * tp, 2 * tp + fp + fn)
    f1_0 = _ratio0(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    wide = cm.select(p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
                     p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
                     n.alias("n"), _ratio0(tp + tn, n).alias("acc"))
    return wide.selectExpr(
        "stack(5, "
        "'0', p0, r0, f0, s0, "
        "'1', p1, r1, f1, s1, "
        "'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, "
        "'weighted avg', try_divide(p0 * s0 + p1 * s1, n), try_divide(r0 * s0 + r1 * s1, n), "
        "try_divide(f0 * s0 + f1 * s1, n), n, "
        "'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, n"
        ") AS (label, precision, recall, f1, support)").select(
        "label", F.col("precision").cast("double"), F.col("recall").cast("double"),
        F.col("f1").cast("double"), F.col("support").cast("long"))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[Decimal] = SWEEP_THRESHOLDS,
                    label: str = "label", score: str = "score") -> DataFrame:
    """Confusion counts at each threshold from the distinct-score table x threshold list."""
    counts = score_counts(scored, label, score)
    grid = F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
    crossed = counts.withColumn("threshold", grid)
    pred = F.col("score") >= F.col("threshold")
    agg = crossed.groupBy("threshold").agg(
        F.sum(F.when(pred, F.col("pos"))).alias("_tp"), F.sum(F.when(pred, F.col("neg"))).alias("_fp"),
        F.sum(F.when(~pred, F.col("pos"))).alias("_fn"), F.sum(F.when(~pred, F.col("neg"))).alias("_tn"))
    agg = agg.na.fill(0, ["_tp", "_fp", "_fn", "_tn"])
    tp, fp, fn, tn = F.col("_tp"), F.col("_fp"), F.col("_fn"), F.col("_tn")
    rows = tp + fp + fn + tn
    return agg.select(
        "threshold", (tp + fp).cast("long").alias("predicted_active"),
        _ratio0((tp + fp) * 100, rows).alias("pct_predicted_active"),
        _ratio0(tp, tp + fp).alias("precision_active"), _ratio0(tp, tp + fn).alias("recall_active"),
        _ratio0(tn, tn + fp).alias("recall_churned"), _ratio0(2 * tp, 2 * tp + fp + fn).alias("f1"))


def best_f1_threshold(sweep: DataFrame) -> DataFrame:
    return sweep.orderBy(F.desc("f1"), F.asc("threshold")).limit(1).select("threshold", "f1")


def calibration_curve(scored: DataFrame, bins: int = 10, label: str = "label",
                      score: str = "score") -> DataFrame:
    """Bins by exact score deciles: bin = number of edges strictly below the score."""
    probs = [i / bins for i in range(1, bins)]
    edges = exact_quantiles(scored, score, probs)
    below = [F.when(edges.where(F.col("p") == p).select("quantile").scalar() < F.col(score), 1).otherwise(0)
             for p in probs]
    binned = scored.withColumn("bin", sum(below[1:], below[0]).cast("int"))
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
                                     F.avg(F.col(label).cast("double")).alias("observed_rate"))


def regression_metrics(test: DataFrame, baseline_mae: float | None, actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """MAE, RMSE, R2 and the MAE improvement over a baseline MAE (a number)."""
    a, p = F.col(actual), F.col(predicted)
    baseline_mae = F.lit(baseline_mae).cast("double")
    mean_a = test.agg(F.avg(actual)).scalar()
    agg = test.agg(F.avg(F.abs(a - p)).alias("mae"), F.sqrt(F.avg(F.pow(a - p, 2))).alias("rmse"),
                   F.sum(F.pow(a - p, 2)).alias("_ssr"), F.sum(F.pow(a - mean_a, 2)).alias("_sst"))
    return agg.select(
        "mae", "rmse", F.when(F.col("_sst") > 0, 1 - F.col("_ssr") / F.col("_sst")).alias("r2"),
        F.when(baseline_mae != 0, (baseline_mae - F.col("mae")) * 100 / baseline_mae).alias("mae_improvement_pct"))


def lift_curve(data: DataFrame, actual: str = "actual", predicted: str = "predicted",
               key: str = "CustomerID") -> DataFrame:
    """Cumulative share of actual value in model order (by prediction) and perfect order."""
    n = data.agg(F.count(F.lit(1))).scalar()
    total = data.agg(F.sum(actual)).scalar()
    model = with_global_order(data.select(key, actual, predicted), [F.desc(predicted), F.asc(key)],
                              position="position", running={"_m": actual}).select("position", "_m")
    perfect = with_global_order(data.select(key, actual), [F.desc(actual), F.asc(key)],
                                position="position", running={"_p": actual}).select("position", "_p")
    return model.join(perfect, "position").select(
        "position", (F.col("position") / n).alias("customer_share"),
        F.when(total != 0, F.col("_m") / total).alias("model_capture"),
        F.when(total != 0, F.col("_p") / total).alias("perfect_capture"))


def capture_at(lift: DataFrame, shares: Sequence[float] = (0.10, 0.20, 0.30, 0.50)) -> DataFrame:
    n = lift.agg(F.max("position")).scalar()
    spark = lift.sparkSession
    pts = spark.createDataFrame([(int(round(s * 100)), float(s)) for s in shares], "pct int, share double")
    pts = pts.withColumn("position", F.least(F.floor(n * F.col("share")).cast("long") + 1, n))
    return pts.join(lift, "position").select("pct", "position", "model_capture", "perfect_capture")


def pred_vs_actual(data: DataFrame, actual: str = "actual", predicted: str = "predicted",
                   key: str = "CustomerID") -> DataFrame:
    """log(1 + actual) against log(1 + predicted) per customer (the data behind the scatter)."""
    return data.select(key, F.log1p(actual).alias("actual_log"), F.log1p(predicted).alias("predicted_log"))
