"""Laws of the queries whose values depend on trained models or approximations."""

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_connect
from tillroll import jobs
from tillroll.plans.eda_sql import _INVOICES, VALID_CTE
from tillroll.plans.evaluate import SWEEP_THRESHOLDS
from tillroll.sources.tables import written


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_clv_model_metrics_and_predictions_obey_their_laws(spark, mid_dir):
    m = {r.metric: r.value for r in jobs.clv_model(spark, mid_dir).collect()}
    assert m["mae"] >= 0 and m["rmse"] >= m["mae"] and m["r2"] <= 1
    assert m["baseline_rmse"] >= m["baseline_mae"] >= 0
    preds = jobs.clv_predictions(spark, mid_dir).collect()
    assert all(p.predicted_clv_90d >= 0 for p in preds)
    by_rank = sorted(preds, key=lambda p: p.clv_rank)
    assert [p.clv_rank for p in by_rank] == list(range(1, len(preds) + 1))
    for a, b in zip(by_rank, by_rank[1:]):
        assert a.predicted_clv_90d >= b.predicted_clv_90d and a.clv_decile <= b.clv_decile


def test_stopping_waits_for_its_patience():
    from tillroll.plans.models import rounds_to_keep
    curve = [9, 8, 8.5, 8.4, 7, 7.1, 7.2, 7.3, 6]
    assert rounds_to_keep(curve, 3) == (5, True)
    assert rounds_to_keep(curve, 4) == (9, False)
    assert rounds_to_keep([5.0], 3) == (1, False)


def test_a_fading_curve_gets_a_longer_run_and_a_steep_one_all_rounds():
    from tillroll.plans.models import next_rounds
    fading = [0.9 ** n for n in range(60)]
    assert next_rounds(fading, 20, 300) == 180
    assert next_rounds(fading, 20, 100) == 100
    assert next_rounds([100.0 - n for n in range(60)], 20, 300) == 300
    assert next_rounds([5.0] * 60, 20, 300) == 180


def test_boosting_that_goes_on_gaining_is_repeated_once_and_cut_at_its_best_round(spark, monkeypatch):
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor
    from tillroll.plans import models as mp
    x = F.col("id").cast("double")
    rows = spark.range(400).select(F.col("id").alias("CustomerID"), array_to_vector(F.array(x % 37, x % 11)).alias("vec"),
                                   ((x % 37) * (x % 11)).alias("label"), (F.col("id") % 5 == 0).alias("is_validation"))
    boosting = GBTRegressor(featuresCol="vec", maxDepth=2, stepSize=0.1, seed=1)
    lengths, fit = [], GBTRegressor.fit

    def counted(self, *args):
        lengths.append(self.getMaxIter())
        return fit(self, *args)
    monkeypatch.setattr(GBTRegressor, "fit", counted)
    monkeypatch.setattr(mp, "rounds_to_keep", lambda errors, patience: (len(errors) - (len(errors) == 20), False))
    model = mp.fit_with_patience(boosting, rows, 20, 2)
    assert lengths == [6, 20]
    short = fit(boosting.copy({boosting.maxIter: 19}), rows.where("not is_validation"))
    score = lambda m: [r.prediction for r in m.transform(rows).orderBy("CustomerID").collect()]
    assert model.getNumTrees == 19 and score(model) == score(short)


def test_large_training_tables_are_spread_over_all_cores(spark, monkeypatch):
    from tillroll.plans import models as mp
    monkeypatch.setattr(mp, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 300, 1, 1).withColumnRenamed("id", "CustomerID")
    assert mp._spread(rows).rdd.getNumPartitions() == 3 and mp._spread(rows).count() == 300
    assert mp._spread(rows.limit(50)).rdd.getNumPartitions() == 1


def test_a_saved_model_scores_as_before_and_health_needs_it(spark, mid_dir, tmp_path):
    from tillroll.plans import models as mp
    from tillroll.plans.workspace import Workspace
    ws = Workspace.of(spark, mid_dir)
    trained = ws.clv_model
    assert trained.model.getNumTrees > 4
    loaded = mp.load_model(spark, f"{ws.scratch}/models/clv")
    score = lambda m: sorted((r.CustomerID, r.prediction) for r in m.model.transform(ws.training_frame).collect())
    assert score(loaded) == score(trained) and loaded.names == trained.names
    assert mp.model_is_readable(spark, f"{ws.scratch}/models/clv")
    assert not mp.model_is_readable(spark, str(tmp_path))


def test_churn_model_metrics_threshold_and_predictions(spark, mid_dir):
    m = {r.metric: r.value for r in jobs.churn_model(spark, mid_dir).collect()}
    assert all(0 <= v <= 1 for v in m.values())
    assert any(abs(m["threshold"] - float(t)) < 1e-12 for t in SWEEP_THRESHOLDS)
    preds = jobs.churn_predictions(spark, mid_dir).collect()
    for p in preds:
        assert 0 <= p.p_active <= 1 and abs(p.p_active + p.churn_risk - 1) < 1e-12
        assert p.predicted_active == int(p.p_active >= m["threshold"])


def test_tree_contributions_of_both_models_add_up_to_their_predictions(spark, mid_dir):
    explained = jobs.tree_contributions(spark, mid_dir).groupBy("model", "CustomerID").agg(
        F.sum("contribution").alias("total"), F.min("base_value").alias("base"), F.max("base_value").alias("same"), F.count("*").alias("n"))
    margin = {(r.model, r.CustomerID): r.base + r.total for r in explained.collect() if r.base == r.same}
    revenue = {r.CustomerID: r.predicted_clv_90d for r in jobs.clv_predictions(spark, mid_dir).collect()}
    active = {r.CustomerID: r.p_active for r in jobs.churn_predictions(spark, mid_dir).collect()}
    assert margin.keys() == {("clv", c) for c in revenue} | {("churn", c) for c in active}
    for customer in revenue:
        assert max(math.exp(margin["clv", customer]) - 1, 0) == pytest.approx(revenue[customer], rel=1e-6, abs=1e-9)
        assert 1 / (1 + math.exp(-margin["churn", customer])) == pytest.approx(active[customer], rel=1e-6)


def test_another_session_scores_with_the_saved_models(spark, mid_dir, monkeypatch):
    from tillroll.plans import models as mp, scoring
    from tillroll.plans.workspace import Workspace
    ws = Workspace.of(spark, mid_dir)
    revenue, active = jobs.clv_predictions(spark, mid_dir).collect(), jobs.churn_predictions(spark, mid_dir).collect()
    now = {r.CustomerID: r for r in jobs.current_customer_scores(spark, mid_dir).collect()}
    assert len(now) == ws.customer_sales.select("CustomerID").distinct().count() > len(revenue)

    monkeypatch.setattr(mp, "fit_with_patience", None)  # training would fail from here on
    other = spark.newSession()
    moved = lambda df: other.read.parquet(written(df).inputFiles()[0].rsplit("/", 1)[0])
    features, segments = moved(ws.features), moved(ws.segments)
    scored = {r.CustomerID: r for r in scoring.score_customers(other, f"{ws.scratch}/models", features, segments).collect()}
    assert all(scored[r.CustomerID].predicted_clv_90d == r.predicted_clv_90d for r in revenue)
    assert all((scored[r.CustomerID].p_active, scored[r.CustomerID].predicted_active) == (r.p_active, r.predicted_active) for r in active)
    with pytest.raises(ValueError, match="clv: monetary"):
        scoring.score_customers(other, f"{ws.scratch}/models", features.drop("monetary"), segments)


def test_approximate_distinct_counts_stay_within_bounds(spark, mid_dir):
    con = duck_connect(mid_dir)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(
        f"WITH {VALID_CTE} SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE), "
        "count(DISTINCT CustomerID), count(DISTINCT Invoice) FROM valid GROUP BY 1, 2").fetchall()}
    got = {(r.Country, r.month): (r.customers, r.invoices) for r in jobs.approx_distinct_customers(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        for est, true in zip(got[key], values):
            assert est == true if true < 100 else abs(est - true) <= 0.06 * true


def test_approximate_quantiles_are_actual_values_within_rank_error(spark, mid_dir):
    con = duck_connect(mid_dir)
    values = sorted(r[0] for r in con.execute(f"WITH {_INVOICES} SELECT value FROM inv").fetchall())
    n = len(values)
    for r in jobs.approx_order_value_quantiles(spark, mid_dir).collect():
        lo, hi = bisect.bisect_left(values, r.value), bisect.bisect_right(values, r.value)
        assert hi > lo
        assert lo - 0.001 * n <= r.p * n <= hi + 0.001 * n


def test_seeded_sample_is_repeatable_and_partition_independent(spark, small_dir):
    from tillroll.plans.eda import seeded_sample
    from tillroll.sources.tables import read_table
    lines = read_table(spark, small_dir, "invoice_lines")
    a = [tuple(r) for r in seeded_sample(lines).collect()]
    b = [tuple(r) for r in seeded_sample(lines.repartition(7)).collect()]
    assert a == b and len(a) > 0


def test_both_models_train_at_the_same_time(monkeypatch):
    from threading import Barrier
    from tillroll.plans import models as mp
    both = Barrier(2, timeout=20)
    for name in ("clv", "churn"):
        monkeypatch.setattr(mp, f"train_{name}", lambda frame, names, name=name: both.wait() >= 0 and name)
    assert mp.train_both(None, []) == ("clv", "churn")
