"""Exports and invoice lines cleaned together, drift of features, segment lists."""

import pytest

from tests.rows import lines
from tillroll.plans import clean
from tillroll.plans.drift import distribution_gaps

SOLD = [("1", "10001", "CUP", 2, "2024-03-01 10:00", 2.0, "7", "UK"), ("1", "10001", "CUP", 2, "2024-03-01 10:00", 2.0, "7", "UK"),
        ("C2", "10001", "CUP", -2, "2024-03-02 10:00", 2.0, "7", "UK"), ("3", "POST", "POSTAGE", 1, "2024-03-02 10:00", 2.0, "7", "UK")]


def test_gaps_equal_the_largest_distance_of_cumulative_shares(spark):
    then, now = [1.0, 1.0, 2.0, 5.0, None], [2.0, 2.0, 3.0, 0.0000001, 9.0]
    table = lambda values: spark.createDataFrame([(v, 7.0) for v in values], "moved double, same double")
    found = {r.feature: r for r in distribution_gaps(table(then), table(now), ["moved", "same"]).collect()}
    share = lambda values, x: sum(v <= x for v in values if v is not None) / sum(v is not None for v in values)
    assert found["moved"].gap == pytest.approx(max(abs(share(then, x) - share(now, x)) for x in (0.1, 1, 2, 3, 5, 9)))
    assert found["moved"].mean_then == pytest.approx(2.25) and found["moved"].mean_now == pytest.approx(sum(now) / 5)
    assert (found["same"].gap, found["same"].mean_then) == (0.0, 7.0)
