import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tillroll import config
from tillroll.operators import silhouette as silhouette_operator
from tillroll.operators.silhouette import silhouette
from tillroll.plans import segment as seg


def test_every_rfm_triple_gets_the_first_matching_label(spark):
    grid = spark.createDataFrame([(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)],
                                 "r int, f int, m int")
    got = {(x.r, x.f, x.m): x.s for x in grid.select(
        "r", "f", "m", seg.segment_label(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()}
    assert got[(5, 5, 5)] == "Champions" and got[(1, 5, 5)] == "Cannot Lose Them"
    assert got[(3, 3, 3)] == "Loyal Customers" and got[(5, 1, 1)] == "New Customers"
    assert got[(4, 2, 1)] == "Potential Loyalists" and got[(3, 4, 3)] == "Loyal Customers"
    # Loyal (r >= 3) comes before At Risk (r <= 3), so At Risk needs r <= 2 with f, m >= 3.
    assert got[(3, 3, 4)] == "Loyal Customers" and got[(2, 3, 3)] == "At Risk"
    assert got[(2, 2, 2)] == "Hibernating" and got[(1, 2, 1)] == "Lost" and got[(3, 1, 1)] == "Need Attention"
    assert set(got.values()) == set(config.SEGMENT_LABELS)


def test_scores_split_customers_into_quintiles(spark):
    feats = spark.range(1, 101).select(F.format_string("%03d", "id").alias("CustomerID"),
                                       (F.col("id") % 13).alias("recency_days"), (F.col("id") % 7).alias("frequency"),
                                       (F.col("id") * 1.5).alias("monetary"))
    segs = seg.rfm_segments(feats).collect()
    for dim in ("R_score", "F_score", "M_score"):
        counts = [sum(1 for r in segs if r[dim] == s) for s in range(1, 6)]
        assert sum(counts) == 100 and max(counts) - min(counts) <= 1


def _brute_silhouette(points, labels):
    n = len(points)
    out = []
    for i in range(n):
        d = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        own = [j for j in range(n) if labels[j] == labels[i] and j != i]
        a = d[own].mean() if own else 0.0
        others = [d[[j for j in range(n) if labels[j] == c]].mean() for c in set(labels) if c != labels[i]]
        b = min(others) if others else None
        if not own or b is None or max(a, b) == 0:
            out.append(0.0)
        else:
            out.append((b - a) / max(a, b))
    return out


def test_tiled_silhouette_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 3))
    labels = [int(i % 3) for i in range(59)] + [7]  # one singleton cluster
    df = spark.createDataFrame([(f"c{i}", labels[i], *map(float, pts[i])) for i in range(60)],
                               "id string, cluster int, x double, y double, z double")
    got = {r.id: r.s for r in silhouette(df, "id", "cluster", ["x", "y", "z"], tile_size=16).collect()}
    want = _brute_silhouette(pts, labels)
    for i in range(60):
        assert math.isclose(got[f"c{i}"], want[i], abs_tol=1e-9)


def test_silhouette_tells_close_points_far_from_the_centre_apart(spark):
    rows = [(f"p{i}", i % 2, 1e6 + (i // 2) * 1e-3) for i in range(8)] + [("unlabelled", None, 1e6)]
    got = {r.id: r for r in silhouette(spark.createDataFrame(rows, "id string, cluster int, x double"), "id", "cluster", ["x"],
                                       tile_size=3).collect()}
    assert math.isclose(got["p0"].a, 2e-3, rel_tol=1e-6) and math.isclose(got["p0"].b, 1.5e-3, rel_tol=1e-6)
    assert got["unlabelled"].cluster is None and got["unlabelled"].b is None and got["unlabelled"].s == 0


def test_two_tiles_meet_once_for_the_points_of_both():
    tiles = pd.DataFrame({"_tile": [0, 1], "_clusters": [np.array(c, np.int64).tobytes() for c in ([4, 5], [5])],
                          "_points": [np.array(p, float).tobytes() for p in ([0, 1], [3])]})
    found = {(r[1], r[2]): (r[3], np.frombuffer(r[4]).tolist()) for r in silhouette_operator._meet(1)(tiles).itertuples()}
    assert found == {(0, 5): (1, [3, 2]), (1, 4): (1, [3]), (1, 5): (1, [2])}


def test_kmeans_assigns_each_customer_to_its_nearest_centre_and_names_clusters_once(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(120):
        c = i % 4
        rows.append((f"{i:04d}", int(rng.integers(0, 30) + 60 * c), int(rng.integers(1, 5) + 4 * c),
                     float(rng.uniform(10, 100) * (c + 1)), float(rng.uniform(5, 50)), int(rng.integers(0, 300)),
                     int(rng.integers(1, 20))))
    feats = spark.createDataFrame(rows, "CustomerID string, recency_days int, frequency int, monetary double, "
                                        "avg_order_value double, tenure_days int, unique_products int")
    model, cost, vec = seg.fit_kmeans(seg.cluster_inputs(feats), k=4, starts=3)
    centres = np.array(model.clusterCenters())
    for r in model.transform(vec).collect():
        d = ((centres - np.array(r.features)) ** 2).sum(axis=1)
        assert d[r.kmeans_cluster] <= d.min() + 1e-9
    named = seg.kmeans_clusters(feats, starts=3).collect()
    assert sorted({r.cluster_name for r in named}) == sorted(config.CLUSTER_NAMES)
