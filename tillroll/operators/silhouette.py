"""Exact Euclidean silhouette by tiles, without materialising point pairs.

Silhouette needs each point's mean distance to every cluster, which for
Euclidean (not squared) distance has no closed form.  Points are dealt into
tiles of bounded size, one packed row each.  Every two tiles meet once, in one
group of an ``applyInPandas`` call that serves the points of both, and returns
per tile and cluster one packed column of distance sums.  Work is quadratic in
the points; what is moved grows with points x tiles, and a task holds two tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import materialize

TILE_SIZE = 16_384
#: Distances worked out at a time stay in a processor's cache.
BLOCK_ROWS, BLOCK_COLUMNS = 64, 1024
#: Squared distances below this share of the squared norms are taken from differences.
CLOSE = 1e-7
#: Stands for a missing label: such points are measured, but belong to no cluster.
NO_CLUSTER = -2 ** 63


class Distances:
    """Distances between blocks of two sets of points.

    |a|^2 - 2ab + |b|^2 is one matrix product, but loses digits where points are close.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        norms_a, norms_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
        self.a, self.b = a, b
        self.left = np.column_stack((-2 * a, norms_a, np.ones(len(a))))
        self.right = np.column_stack((b, np.ones(len(b)), norms_b))
        self.close = CLOSE * (np.fmax.reduce(norms_a) + np.fmax.reduce(norms_b))

    def between(self, rows: slice, columns: slice) -> np.ndarray:
        squares = self.left[rows] @ self.right[columns].T
        close = np.flatnonzero(squares <= self.close)
        if len(close):
            row, column = np.divmod(close, squares.shape[1])
            squares.reshape(-1)[close] = ((self.a[rows][row] - self.b[columns][column]) ** 2).sum(axis=1)
        return np.sqrt(squares, out=squares)


def _pack(cols: list[str]):
    """One row per tile, its points in the order of their clusters."""
    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_cluster")
        return pd.DataFrame({"_tile": [rows["_tile"].iloc[0]], "_keys": [rows["_key"].to_numpy()],
                             "_clusters": [rows["_cluster"].to_numpy(np.int64).tobytes()],
                             "_points": [rows[cols].to_numpy(np.float64).tobytes()]})
    return packed


def _blocks(clusters: np.ndarray, size: int) -> Iterator[tuple[int, slice]]:
    """Slices of at most ``size`` points of one cluster, with the cluster's place among those of the tile."""
    starts = np.append(np.unique(clusters, return_index=True)[1], len(clusters))
    for place, (start, end) in enumerate(zip(starts[:-1], starts[1:])):
        for at in range(start, end, size):
            yield place, slice(at, min(at + size, end))


def _meet(dimensions: int):
    """Distance sums of each tile's points to the other tile's clusters; a tile also meets itself."""
    def summed(pair: pd.DataFrame) -> pd.DataFrame:
        tiles = pair["_tile"].tolist()
        clusters = [np.frombuffer(c, np.int64) for c in pair["_clusters"]]
        points = [np.frombuffer(p).reshape(-1, dimensions) for p in pair["_points"]]
        labels, members = zip(*(np.unique(c, return_counts=True) for c in clusters))
        sums = [np.zeros((len(labels[-1]), len(points[0]))), np.zeros((len(labels[0]), len(points[-1])))]
        columns, distances = list(_blocks(clusters[-1], BLOCK_COLUMNS)), Distances(points[0], points[-1])
        for of_row, rows in _blocks(clusters[0], BLOCK_ROWS):
            for of_column, others in columns:
                between = distances.between(rows, others)
                sums[0][of_column, rows] += between.sum(axis=1)
                sums[1][of_row, others] += between.sum(axis=0)
        found = [(tile, label, count, total.tobytes()) for tile, other, per_cluster in zip(tiles, (-1, 0), sums)
                 for label, count, total in zip(labels[other], members[other], per_cluster)]
        return pd.DataFrame(found, columns=["_tile", "_cluster", "_members", "_sum"])
    return summed


def _score(tile: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
    """Mean distance within the own cluster and to the nearest other one, for the points of a tile."""
    own = np.frombuffer(tile["_clusters"].iloc[0], np.int64)
    a, b, alone = np.zeros(len(own)), np.full(len(own), np.nan), own == NO_CLUSTER
    for cluster, part in sums[sums["_cluster"] != NO_CLUSTER].groupby("_cluster"):
        members, total = part["_members"].sum(), sum(np.frombuffer(s) for s in part["_sum"])
        inside, outside = own == cluster, (own != cluster) & (own != NO_CLUSTER)
        a[inside] = total[inside] / max(members - 1, 1)
        alone |= inside & (members == 1)
        b[outside] = np.fmin(b[outside], total[outside] / members)
    largest = np.fmax(a, b)
    s = np.where(alone | np.isnan(b) | (largest == 0), 0.0, (b - a) / np.where(largest == 0, 1.0, largest))
    return pd.DataFrame({"_key": tile["_keys"].iloc[0], "_cluster": own, "a": a, "b": b, "s": s})


def silhouette(points: DataFrame, id_col: str, cluster_col: str, feature_cols: Sequence[str],
               tile_size: int = TILE_SIZE) -> DataFrame:
    """Per point: cluster, a, b and s = (b - a) / max(a, b) (0 for singleton clusters)."""
    cols, key = list(feature_cols), points.schema[id_col].dataType.simpleString()
    base = points.select(F.col(id_col).alias("_key"), F.coalesce(F.col(cluster_col).cast("long"), F.lit(NO_CLUSTER)).alias("_cluster"),
                         *[F.col(c).cast("double").alias(c) for c in cols])
    tiles = max(1, math.ceil(base.count() / tile_size))
    packed = materialize(base.withColumn("_tile", F.pmod(F.xxhash64("_key", F.lit(7)), F.lit(tiles))).groupBy("_tile").applyInPandas(
        _pack(cols), f"_tile long, _keys array<{key}>, _clusters binary, _points binary"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))
    # The pairs are few and small, but each takes seconds, so they are dealt by number, not by size.
    tasks = min(tiles * (tiles + 1) // 2, 8 * points.sparkSession.sparkContext.defaultParallelism)
    sums = (packed.select("_tile", "_clusters", "_points", other.alias("_other"))
            .select("_tile", "_clusters", "_points", F.least("_tile", "_other").alias("_low"), F.greatest("_tile", "_other").alias("_high"))
            .repartition(tasks, "_low", "_high").groupBy("_low", "_high")
            .applyInPandas(_meet(len(cols)), "_tile long, _cluster long, _members long, _sum binary"))
    scored = packed.select("_tile", "_keys", "_clusters").groupBy("_tile").cogroup(sums.groupBy("_tile")).applyInPandas(
        _score, f"_key {key}, _cluster long, a double, b double, s double")
    return scored.select(F.col("_key").alias(id_col), F.nullif("_cluster", F.lit(NO_CLUSTER)).cast("int").alias("cluster"), "a", "b", "s")
