import itertools

from pyspark.sql import functions as F

from tillroll.plans import evaluate as ev
from tillroll.plans import strategy as st

SCORES = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.5), (1, 0.5), (0, 0.1), (0, 0.1), (1, 0.3)]


def _scored(spark, rows=SCORES):
    return spark.createDataFrame(rows, "label int, score double")


def test_auc_counts_ties_as_one_half(spark):
    pos = [s for y, s in SCORES if y == 1]
    neg = [s for y, s in SCORES if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    got = ev.roc_auc(_scored(spark)).first()
    assert (got.positives, got.negatives) == (4, 4) and abs(got.auc - want) < 1e-12


def test_average_precision_over_distinct_thresholds(spark):
    want, prev_r, positives = 0.0, 0.0, 4
    for t in sorted({s for _, s in SCORES}, reverse=True):
        tp = sum(1 for y, s in SCORES if s >= t and y == 1)
        fp = sum(1 for y, s in SCORES if s >= t and y == 0)
        want += (tp / positives - prev_r) * tp / (tp + fp)
        prev_r = tp / positives
    assert abs(ev.average_precision(_scored(spark)).first().ap - want) < 1e-12


def test_empty_class_gives_null_auc(spark):
    assert ev.roc_auc(_scored(spark, [(1, 0.2), (1, 0.4)])).first().auc is None


def test_sweep_best_threshold_and_report(spark):
    sweep = {round(r.threshold, 2): r for r in ev.threshold_sweep(_scored(spark)).collect()}
    assert len(sweep) == 17
    r = sweep[0.5]
    # Scores >= 0.5: 0.9, 0.9, 0.7, 0.5, 0.5 -> 5 predicted, 3 of them positive.
    assert (r.predicted_active, r.precision_active, r.recall_active) == (5, 0.6, 0.75)
    best = ev.best_f1_threshold(ev.threshold_sweep(_scored(spark))).first()
    assert best.f1 == max(x.f1 for x in sweep.values())
    report = {x.label: x for x in ev.classification_report(_scored(spark)).collect()}
    assert report["accuracy"].f1 == 0.625 and report["accuracy"].precision is None and report["1"].support == 4


def test_capture_uses_row_floor_p_n_plus_one(spark):
    data = spark.createDataFrame([(f"c{i}", float(10 - i), float(i)) for i in range(10)],
                                 "CustomerID string, actual double, predicted double")
    lift = ev.lift_curve(data)
    cap = {r.pct: r for r in ev.capture_at(lift).collect()}
    assert cap[20].position == 3
    # Actuals are 10..1 (total 55); the highest predictions carry actuals 1, 2, 3.
    assert abs(cap[20].model_capture - (1 + 2 + 3) / 55.0) < 1e-12
    assert abs(cap[20].perfect_capture - (10 + 9 + 8) / 55.0) < 1e-12


def test_calibration_bins_count_edges_strictly_below(spark):
    data = spark.range(100).select((F.col("id") % 2).alias("label"), (F.col("id") / 100.0).alias("score"))
    bins = ev.calibration_curve(data).collect()
    assert sum(b.rows for b in bins) == 100 and {b.bin for b in bins} <= set(range(10))


def test_quadrant_edges_are_inclusive_and_unknown_quadrant_has_tier_zero(spark):
    scores = spark.createDataFrame([("a", 10.0, 0.5), ("b", 20.0, 0.1), ("c", 0.0, 0.9), ("d", 10.0, 0.2)],
                                   "CustomerID string, predicted_clv double, churn_risk double")
    quads = {r.CustomerID: r.strategy_quadrant for r in st.strategy_quadrants(scores).collect()}
    assert quads["a"] == "2. Urgent Win-back" and quads["d"] == "1. VIP Retention"
    odd = spark.createDataFrame([("x", 1.0, 0.5, "5. Other")],
                                "CustomerID string, predicted_clv double, churn_risk double, strategy_quadrant string")
    r = st.priority_scores(odd).first()
    assert (r.tier, r.intervention_cost, r.priority_norm) == (0, 0.0, None)


def test_win_back_always_ranks_above_vip(spark):
    scores = spark.range(200).select(F.col("id").cast("string").alias("CustomerID"),
                                     ((F.col("id") * 37) % 101).cast("double").alias("predicted_clv"),
                                     (((F.col("id") * 13) % 101) / 100.0).alias("churn_risk"))
    pr = st.priority_scores(st.strategy_quadrants(scores))
    lo_win = pr.where(F.col("tier") == 4).agg(F.min("raw_priority")).first()[0]
    hi_vip = pr.where(F.col("tier") == 3).agg(F.max("raw_priority")).first()[0]
    assert lo_win > hi_vip


def test_histogram_has_fixed_bins_and_counts_every_value(spark):
    from tillroll.plans.eda import histogram
    df = spark.range(101).select(F.col("id").cast("double").alias("v"))
    rows = histogram(df, "v", 10).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["count"] for r in rows) == 101 and rows[-1]["count"] == 11
    flat = histogram(spark.range(3).select(F.lit(2.0).alias("v")), "v", 4).collect()
    assert sum(r["count"] for r in flat) == 3 and min(r.lower for r in flat) == 1.5
