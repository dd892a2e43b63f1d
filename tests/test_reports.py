"""Cross-selling, histograms and shared tables on rows made for the purpose."""

import math
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.rows import lines
from tillroll import jobs
from tillroll.plans import basket, eda

# Ten made-up baskets: TEA and CUP go together, JAM joins them now and then.
BASKETS = ["TEA CUP", "TEA CUP JAM", "TEA CUP", "JAM", "JAM HAT", "HAT", "TEA CUP HAT", "PEN INK", "PEN INK", "PEN HAT"]


@pytest.fixture(scope="module")
def cross_selling(spark):
    """Pair rules and cross-sell table with lift above 1.2; HAT has no description."""
    held = spark.createDataFrame([(str(i), sorted(b.split())) for i, b in enumerate(BASKETS)], "Invoice string, items array<string>")
    itemsets = basket.frequent_itemsets(held, F.lit(len(BASKETS)), min_support=0.1)
    names = spark.createDataFrame([(c, f"A {c}") for c in ("TEA", "CUP", "JAM", "PEN", "INK")], "StockCode string, description string")
    pairs = basket.pair_rules(basket.association_rules(itemsets, min_lift=1.2), top=2)
    return pairs, basket.cross_sell_table(pairs, names, per_product=1), names


def expected_lifts():
    share = lambda *items: sum(set(items) <= set(b.split()) for b in BASKETS) / len(BASKETS)
    products = {p for b in BASKETS for p in b.split()}
    lifts = {(a, b): share(a, b) / share(a) / share(b) for a, b in permutations(products, 2)}
    return {pair: lift for pair, lift in lifts.items() if lift >= 1.2}


def test_pair_rules_have_the_lifts_of_the_baskets(cross_selling):
    found = {(r.antecedent_code, r.consequent_code): r for r in cross_selling[0].collect()}
    lifts = expected_lifts()
    assert len(lifts) == 4 and {pair: r.lift for pair, r in found.items()} == pytest.approx(lifts)
    assert {pair for pair, r in found.items() if r.top15} == {("INK", "PEN"), ("PEN", "INK")}


def test_each_product_recommends_its_best_partner(cross_selling):
    _, table, _ = cross_selling
    best = defaultdict(list)
    for (product, other), lift in expected_lifts().items():
        best[product].append((-lift, other))
    found = {r.product_code: (r.recommendation_code, r.product_description, r.recommendation_description, r["rank"]) for r in table.collect()}
    assert found == {p: (min(o)[1], f"A {p}", f"A {min(o)[1]}", 1) for p, o in best.items()}
    lookup = {r.product_code: [x.code for x in r.recommendations] for r in basket.cross_sell_lookup(table).collect()}
    assert lookup == {p: [min(o)[1]] for p, o in best.items()}


def test_edges_join_both_directions_of_a_rule(cross_selling):
    pairs, _, names = cross_selling
    found = {(r.node_a, r.node_b, r.label_a) for r in basket.rule_edges(pairs, names, label_chars=4).collect()}
    assert found == {("CUP", "TEA", "A CU"), ("INK", "PEN", "A IN")}


def test_target_histograms_count_every_customer(spark):
    values = [0.0, 0.0, 10.0, 79.9, 80.0]
    table = spark.createDataFrame([(v,) for v in values], "target_revenue_90d double")
    found = {(r.scale, r.bin): r for r in eda.target_histograms(table).collect()}
    assert len(found) == 130 and {s: sum(r["count"] for r in found.values() if r.scale == s) for s in ("raw", "log1p")} == {"raw": 5, "log1p": 5}
    assert [found["raw", b]["count"] for b in (1, 11, 80)] == [2, 1, 2]
    assert found["log1p", 50].upper == pytest.approx(math.log(81)) and found["log1p", 1]["count"] == 2


def test_new_lines_reach_the_jobs_of_a_running_session(spark, tmp_path):
    sold = lambda invoice: lines(spark, [(invoice, "10001", "CUP", 1, "2024-03-01 10:00", 2.0, "7", "UK")])
    sold("1").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    assert jobs.clean_transactions(spark, str(tmp_path)).count() == 1
    sold("2").write.mode("append").parquet(f"{tmp_path}/invoice_lines.parquet")
    assert {r.Invoice for r in jobs.clean_transactions(spark, str(tmp_path)).collect()} == {"1", "2"}
