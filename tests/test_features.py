import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans import clean
from tillroll.plans.features import FeatureBuild, repurchase_by_recency
from tests.rows import lines

SNAP = dt.datetime(2024, 3, 31, 12, 0)


def _build(spark, rows, snapshot=SNAP):
    result = clean.clean_transactions(lines(spark, rows))
    return FeatureBuild(result.customer_sales, result.cancellations, F.lit(snapshot).cast("timestamp"))


def test_one_order_customer_falls_back_to_recency(spark):
    fb = _build(spark, [
        ("1", "A", "CUP", 2, "2024-03-01 10:00", 2.0, "7", "UK"),
        ("1", "10002", "MUG", 1, "2024-03-01 10:00", 3.0, "7", "UK"),
    ])
    r = fb.features().first()
    assert r.frequency == 1 and r.is_one_time_customer == 1
    assert r.avg_days_between_orders == r.recency_days == r.max_days_between_orders == 30
    assert r.std_days_between_orders == 0.0 and r.std_order_value == 0.0
    assert r.total_line_items == 2 and r.monetary == 7.0 and r.product_diversity == 1.0


def test_day_gaps_are_whole_24_hour_periods(spark):
    fb = _build(spark, [
        ("1", "A", "CUP", 1, "2024-03-09 23:45", 1.0, "7", "UK"),
        ("2", "A", "CUP", 1, "2024-03-10 00:15", 1.0, "7", "UK"),
    ])
    r = fb.features().first()
    assert r.max_days_between_orders == 0.0 and r.tenure_days == 0


def test_window_edges_are_exclusive_below_and_inclusive_at_the_snapshot(spark):
    fb = _build(spark, [
        ("1", "A", "CUP", 1, "2024-03-31 12:00", 1.0, "7", "UK"),   # exactly at S: feature row, last 30d
        ("2", "A", "CUP", 1, "2024-03-01 12:00", 2.0, "7", "UK"),   # S - 30d: prior window, not last 30d
        ("3", "A", "CUP", 1, "2024-01-31 12:00", 4.0, "7", "UK"),   # S - 60d: outside prior window
        ("4", "A", "CUP", 1, "2024-04-02 12:00", 8.0, "7", "UK"),   # after S: target only
    ])
    r = fb.features().first()
    assert (r.revenue_last_30d, r.orders_last_30d) == (1.0, 1)
    assert (r.revenue_prior_30d, r.orders_prior_30d) == (2.0, 1)
    assert r.revenue_last_60d == 3.0 and r.revenue_last_90d == 7.0
    assert (r.target_revenue_90d, r.target_orders_90d, r.target_purchased_90d) == (8.0, 1, 1)
    assert r.recency_days == 0


def test_customers_seen_only_after_the_snapshot_are_not_rows(spark):
    fb = _build(spark, [
        ("1", "A", "CUP", 1, "2024-03-01 12:00", 1.0, "7", "UK"),
        ("2", "A", "CUP", 1, "2024-04-05 12:00", 1.0, "8", "UK"),
    ])
    assert [r.CustomerID for r in fb.features().collect()] == ["7"]


def test_returns_only_count_cancellations_up_to_the_snapshot_with_an_id(spark):
    fb = _build(spark, [
        ("1", "A", "CUP", 2, "2024-03-01 12:00", 5.0, "7", "UK"),
        ("C9", "A", "CUP", -1, "2024-03-02 12:00", 5.0, "7", "UK"),
        ("C8", "A", "CUP", -1, "2024-04-02 12:00", 5.0, "7", "UK"),
        ("C7", "A", "CUP", -1, "2024-03-02 12:00", 5.0, None, "UK"),
        ("2", "A", "CUP", 1, "2024-03-01 12:00", 5.0, "8", "UK"),
    ])
    got = {r.CustomerID: (r.return_count, r.return_value) for r in fb.features().collect()}
    assert got == {"7": (1, 5.0), "8": (0, 0.0)}


def test_recency_zero_falls_in_no_band(spark):
    df = spark.createDataFrame([(0, 1), (7, 0), (8, 1)], "recency_days int, target_purchased_90d int")
    got = [(r.band, r.customers) for r in repurchase_by_recency(df).orderBy("band_order").collect()]
    assert got == [("(0,7]", 1), ("(7,14]", 1)]


def test_single_customer_features_equal_batch_features(spark, small_dir):
    from tillroll.sources.tables import read_table
    result = clean.clean_transactions(read_table(spark, small_dir, "invoice_lines"))
    cust = result.customer_sales
    batch = FeatureBuild(cust, result.cancellations).features()
    snapshot = cust.agg(F.max("InvoiceDate") - F.make_dt_interval(F.lit(90))).first()[0]
    ordered = [r.CustomerID for r in batch.orderBy("monetary", "CustomerID").collect()]
    n = len(ordered)
    picks = {ordered[i] for i in (0, n // 4, n // 2, 3 * n // 4, n - 1)}
    expected = {r.CustomerID: r for r in batch.where(F.col("CustomerID").isin(*picks)).collect()}
    for cid in picks:
        one = FeatureBuild(cust.where(F.col("CustomerID") == cid),
                           result.cancellations.where(F.col("CustomerID") == cid),
                           F.lit(snapshot).cast("timestamp")).features().first()
        for name, value in expected[cid].asDict().items():
            if name in ("target_revenue_90d", "target_orders_90d", "target_purchased_90d"):
                continue
            got = one[name]
            if isinstance(value, float):
                assert abs(got - value) <= 1e-6 * max(1.0, abs(value)), (cid, name, got, value)
            else:
                assert got == value, (cid, name, got, value)


def test_few_parts_of_the_features_are_joined_at_a_time(spark):
    from tillroll.sources.tables import written
    sold = written(clean.clean_transactions(lines(spark, [("1", "A", "CUP", 2, "2024-03-01 10:00", 2.0, "7", "UK")])).sales)
    features = FeatureBuild(sold, sold.where("Quantity < 0"), F.lit(SNAP).cast("timestamp")).features()
    plan = features._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join ") <= 7 and features.count() == 1


def test_lines_are_exchanged_once_to_sum_orders(spark):
    plan = _build(spark, [("1", "A", "CUP", 2, "2024-03-01 10:00", 2.0, "7", "UK")]).orders._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
