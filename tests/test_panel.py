"""Monthly snapshots against single snapshots, and returns against a plain search."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.rows import lines, ts
from tillroll.operators.asof import latest_at_or_before
from tillroll.plans import clean, panel
from tillroll.plans.features import FeatureBuild
from tillroll.plans.returns import match_returns_to_sales
from tillroll.plans.segment import rfm_segments
from tillroll.sources.tables import read_table, written


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    result = clean.clean_transactions(read_table(spark, small_dir, "invoice_lines"))
    return clean.CleanResult(written(result.sales), written(result.cancellations))


@pytest.fixture(scope="module")
def months(cleaned):
    found = panel.monthly_training_panel(cleaned.customer_sales, cleaned.cancellations).collect()
    assert len({(r.snapshot, r.CustomerID) for r in found}) == len(found)
    return found


def test_each_month_equals_a_single_snapshot(cleaned, months):
    snapshots = sorted({r.snapshot for r in months})
    for snapshot in (snapshots[len(snapshots) // 2], snapshots[-1]):
        single = FeatureBuild(cleaned.customer_sales, cleaned.cancellations, F.lit(snapshot).cast("timestamp")).features()
        expected = {r.CustomerID: r.asDict() for r in single.collect()}
        found = {r.CustomerID: r.asDict() for r in months if r.snapshot == snapshot}
        assert found.keys() == expected.keys()
        for customer, values in expected.items():
            for column, value in values.items():
                if not column.startswith("target"):  # in a single snapshot these end with the data
                    expected_value = value if isinstance(value, str) else pytest.approx(value, rel=1e-9, abs=1e-6)
                    assert found[customer][column] == expected_value, (snapshot, customer, column)


def test_targets_end_after_their_window(spark):
    sold = [("1", "A", "CUP", 1, "2024-01-10 10:00", 1.0, "7", "UK"), ("2", "A", "CUP", 1, "2024-02-01 00:00", 2.0, "7", "UK"),
            ("3", "A", "CUP", 1, "2024-05-01 00:00", 4.0, "7", "UK"), ("4", "A", "CUP", 1, "2024-05-01 00:01", 8.0, "7", "UK"),
            ("5", "A", "CUP", 1, "2024-07-01 00:00", 16.0, "8", "UK")]
    result = clean.clean_transactions(lines(spark, sold))
    found = {r.snapshot: r for r in panel.monthly_training_panel(result.customer_sales, result.cancellations).collect()}
    # An order at the month start itself belongs to the features; 90 days after 1 February is 1 May.
    assert sorted(found) == [dt.datetime(2024, m, 1) for m in (2, 3, 4)]
    first = found[dt.datetime(2024, 2, 1)]
    assert (first.monetary, first.target_revenue_90d, first.target_orders_90d, first.target_purchased_90d) == (3.0, 4.0, 1, 1)
    assert found[dt.datetime(2024, 3, 1)].target_revenue_90d == 12.0


def test_customers_stay_and_shorter_histories_give_no_month(spark, cleaned, months):
    present = {}
    for r in months:
        present.setdefault(r.snapshot, set()).add(r.CustomerID)
    ordered = [present[s] for s in sorted(present)]
    assert all(earlier <= later for earlier, later in zip(ordered, ordered[1:]))
    short = clean.clean_transactions(lines(spark, [("1", "A", "CUP", 1, "2024-01-10 10:00", 1.0, "7", "UK")]))
    assert panel.monthly_training_panel(short.customer_sales, short.cancellations).isEmpty()


def test_migration_follows_the_segments_of_each_month(cleaned):
    by_month = {}
    for r in panel.monthly_segments(cleaned.customer_sales).collect():
        by_month.setdefault(r.snapshot, {})[r.CustomerID] = r.segment
    months = sorted(by_month)
    at = months[len(months) // 2]
    single = FeatureBuild(cleaned.customer_sales, cleaned.cancellations, F.lit(at).cast("timestamp")).rfm()
    assert by_month[at] == {r.CustomerID: r.segment for r in rfm_segments(single).collect()}
    moves = Counter()
    for before, month in zip([None, *months], months):
        moves.update((month.date(), by_month.get(before, {}).get(c, panel.NOT_YET), s) for c, s in by_month[month].items())
    assert {tuple(r)[:3]: r.customers for r in panel.segment_migration(cleaned.customer_sales).collect()} == moves


def test_a_return_undoes_the_latest_earlier_purchase(spark):
    sold = [("1", "A", "CUP", 5, "2024-01-01 10:00", 2.0, "7", "UK"), ("2", "A", "CUP", 1, "2024-02-01 10:00", 2.0, "7", "UK"),
            ("3", "A", "CUP", 1, "2024-02-01 10:00", 2.0, "7", "UK"), ("4", "B", "MUG", 1, "2024-02-01 10:00", 2.0, "8", "UK")]
    back = [("C1", "A", "CUP", -2, "2024-02-01 10:00", 2.0, "7", "UK"), ("C2", "A", "CUP", -1, "2024-02-01 09:59", 2.0, "7", "UK"),
            ("C3", "B", "MUG", -1, "2024-03-01 10:00", 2.0, "7", "UK"), ("C4", "A", "CUP", -1, "2023-12-01 10:00", 2.0, "7", "UK"),
            ("C5", "A", "CUP", -1, "2024-03-01 10:00", 2.0, None, "UK"), ("C1", "A", "CUP", -2, "2024-02-01 10:00", 2.0, "7", "UK")]
    result = clean.clean_transactions(lines(spark, sold + back))
    found = match_returns_to_sales(result.cancellations, result.customer_sales).collect()
    assert sorted((r.Invoice, r.return_value, r.sale_invoice, r.days_to_return) for r in found) == [
        ("C1", 4.0, "3", 0), ("C1", 4.0, "3", 0), ("C2", 2.0, "1", 30), ("C3", 2.0, None, None), ("C4", 2.0, None, None)]


def test_thousands_of_rows_with_one_key_and_null_keys(spark):
    random.seed(2)
    minute = lambda n: ts("2024-01-01 00:00") + dt.timedelta(minutes=n)
    facts = [("k", minute(random.randint(0, 9000)), f"f{i}") for i in range(3000)] + [(None, minute(1), "x"), ("k", None, "y")]
    asked = [("k", minute(random.randint(0, 9000)), i) for i in range(3000)] + [(None, minute(5), -1), ("k", None, -2), ("j", minute(5), -3)]
    found = latest_at_or_before(spark.createDataFrame(asked, "key string, at timestamp, n int"),
                                spark.createDataFrame(facts, "key string, at timestamp, name string"), ["key"], "at", "name").collect()
    usable = [f for f in facts if f[0] and f[1]]
    for r in found:
        fits = max([f[1:] for f in usable if r.at and f[0] == r.key and f[1] <= r.at], default=(None, None))
        assert (r.fact_at, r.fact_name) == fits
    assert len(found) == len(asked)
