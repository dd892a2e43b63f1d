import numpy as np
from pyspark.sql import functions as F

from tillroll.functions import quantile_bucket
from tillroll.operators.ordering import exact_quantiles, previous_in_group, with_global_order, with_group_position


def _frame(spark, n=5000):
    return spark.range(n).select(
        (F.col("id") * 7919 % 10007).alias("k"), (F.col("id") % 5).alias("g"),
        ((F.col("id") * 31) % 97).cast("double").alias("v"))


def test_global_order_matches_sorted_positions_and_sums(spark):
    df = _frame(spark)
    out = with_global_order(df, ["v", "k"], running={"cs": "v"}, running_max={"mx": "k"}).orderBy("position").collect()
    expected = sorted(((r.v, r.k) for r in df.collect()))
    total, best = 0.0, -1
    for i, (row, (v, k)) in enumerate(zip(out, expected), start=1):
        total += v
        best = max(best, k)
        assert (row.position, row.v, row.k) == (i, v, k)
        assert abs(row.cs - total) < 1e-6 and row.mx == best


def test_global_order_does_not_depend_on_partitioning(spark):
    df = _frame(spark, 1000)
    results = []
    for parts in (1, 7, 200):
        ranked = with_global_order(df.repartition(parts), [F.desc("v"), "k"])
        results.append(sorted((r.k, r.position) for r in ranked.collect()))
    assert results[0] == results[1] == results[2]


def test_exact_quantiles_match_numpy_linear_rule(spark):
    df = _frame(spark)
    pdf = df.toPandas()
    got = {r.p: r.quantile for r in exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.95]).collect()}
    for p, q in got.items():
        assert abs(q - float(np.quantile(pdf.v, p))) < 1e-9
    grouped = exact_quantiles(df, "v", [0.5], group_by=["g"]).collect()
    for r in grouped:
        assert abs(r.quantile - float(pdf[pdf.g == r.g].v.median())) < 1e-9


def test_exact_quantiles_ignore_nulls_and_handle_single_values(spark):
    df = spark.createDataFrame([(1, None), (1, 3.0), (2, None)], "g int, v double")
    got = {r.g: r.quantile for r in exact_quantiles(df, "v", [0.5], group_by=["g"]).collect()}
    assert got == {1: 3.0}


def test_previous_in_group_is_a_lag_per_group(spark):
    df = _frame(spark, 300)
    prev = previous_in_group(df, ["g"], ["k"], ["k"]).collect()
    pdf = df.toPandas().sort_values(["g", "k"])
    expected = dict(zip(zip(pdf.g, pdf.k), pdf.groupby("g").k.shift(1)))
    for r in prev:
        want = expected[(r.g, r.k)]
        assert (r.prev_k is None and np.isnan(want)) or r.prev_k == want


def test_group_position_counts_from_one_in_each_group(spark):
    df = _frame(spark, 300)
    rows = with_group_position(df, ["g"], ["k"], group_size="n").collect()
    for g in range(5):
        pos = sorted(r.position for r in rows if r.g == g)
        assert pos == list(range(1, len(pos) + 1))
        assert {r.n for r in rows if r.g == g} == {len(pos)}


def test_quantile_bucket_is_qcut_not_ntile(spark):
    # Seven customers with equal values ranked by id: sizes 2,1,1,1,2 (ntile would give 2,2,1,1,1).
    df = spark.range(1, 8).select(F.col("id").alias("rank"))
    buckets = [r.b for r in df.select(quantile_bucket("rank", F.lit(7), 5).alias("b")).orderBy("rank").collect()]
    assert [buckets.count(b) for b in range(1, 6)] == [2, 1, 1, 1, 2]
    one = spark.range(1).select(quantile_bucket(F.lit(1), F.lit(1), 5).alias("b")).first().b
    assert one == 1
