import itertools

from pyspark.sql import functions as F

from tillroll.plans import basket

# Five baskets over products A-D, one of them a singleton.
BASKETS = [["A", "B", "C"], ["A", "B"], ["A", "C", "D"], ["B", "C"], ["D"]]


def _baskets(spark):
    return spark.createDataFrame([(f"i{i}", sorted(b)) for i, b in enumerate(BASKETS)], "Invoice string, items array<string>")


def test_itemsets_match_brute_force_counts(spark):
    n = len(BASKETS)
    its = {tuple(r.items): r for r in basket.frequent_itemsets(_baskets(spark), n, min_support=0.2).collect()}
    for size in (1, 2, 3):
        for combo in itertools.combinations("ABCD", size):
            count = sum(1 for b in BASKETS if set(combo) <= set(b))
            if count / n >= 0.2:
                assert its[combo].invoices == count and abs(its[combo].support - count / n) < 1e-12
            else:
                assert combo not in its


def test_rules_cover_every_split_and_confidence_one_has_null_conviction(spark):
    its = basket.frequent_itemsets(_baskets(spark), len(BASKETS), min_support=0.2)
    rules = basket.association_rules(its, min_lift=0.0).collect()
    triple = [r for r in rules if len(r.antecedents) + len(r.consequents) == 3]
    assert len(triple) == 0 or len(triple) % 6 == 0
    pairs = [r for r in rules if len(r.antecedents) + len(r.consequents) == 2]
    assert len(pairs) == 2 * its.where(F.col("itemset_size") == 2).count()
    desc = _baskets(spark).sparkSession.createDataFrame([("A", "APPLE")], "StockCode string, description string")
    metrics = {(tuple(r.antecedents), tuple(r.consequents)): r for r in
               basket.rule_metrics(basket.association_rules(its, min_lift=0.0), desc).collect()}
    ab = metrics[(("A",), ("B",))]
    assert ab.antecedent_desc == "APPLE" and ab.consequent_desc == "B" and ab.representativity == 1.0
    ones = [r for r in rules if abs(r.confidence - 1.0) < 1e-12]
    for r in ones:
        assert metrics[(tuple(r.antecedents), tuple(r.consequents))].conviction is None


def test_basket_filters_keep_sizes_two_to_cap(spark):
    rows = [("i1", "A"), ("i1", "B"), ("i2", "A"), ("i3", "A"), ("i3", "B"), ("i3", "C")]
    sales = spark.createDataFrame(rows, "Invoice string, StockCode string")
    sizes = {r.Invoice: (r.size, r.kept) for r in basket.basket_sizes(sales).collect()}
    assert sizes["i2"] == (1, False) and sizes["i1"][1] is True


def test_products_always_bought_together_stop_at_three(spark):
    from itertools import combinations
    from tillroll.plans.basket import frequent_itemsets
    together = [f"p{i:02d}" for i in range(25)]
    rows = [(str(i), together + (["q"] if i % 50 == 0 else [])) for i in range(100)] + [("x", ["q", "r"])]
    found = frequent_itemsets(spark.createDataFrame(rows, "Invoice string, items array<string>"), F.lit(101), min_support=0.019).collect()
    by_items = {tuple(r["items"]): r.invoices for r in found}
    expected = {c: 100 for k in (1, 2, 3) for c in combinations(together, k)}
    expected |= {(*c, "q"): 2 for k in (1, 2) for c in combinations(together, k)} | {("q",): 3}
    assert by_items == expected and {len(r["items"]) == r.itemset_size for r in found} == {True}


def test_mining_writes_each_invoice_once_and_otherwise_only_products_and_sets(spark, monkeypatch):
    sales = spark.createDataFrame([(f"i{i}", p) for i in range(60) for p in ("ABC" if i % 2 else "ABCD")] + [("i0", "A")],
                                  "Invoice string, StockCode string")
    tables, written = [], basket.written

    def counted(rows):
        tables.append(written(rows))
        return tables[-1]
    monkeypatch.setattr(basket, "written", counted)
    run = basket.mine(sales)
    assert [t.count() for t in tables] == [60, 3, 3, 3, 1]
    assert {tuple(r["items"]): r.invoices for r in run.itemsets.collect()} == {
        c: 60 for c in [("A",), ("B",), ("C",), ("A", "B"), ("A", "C"), ("B", "C"), ("A", "B", "C")]}
