"""Connected components of a link table, as joins that stay distributed.

Each round every root hooks onto its smallest linked root, chains of hooks are
shortened by pointer jumping, and only links between different roots go on to
the next round.  Roots at least halve for every pair of rounds, so long chains
need few rounds.  Tables between rounds are checkpointed in the shared folder:
a lost executor costs a reread, not a recomputation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import materialize


def _follow_hooks(hooks: DataFrame) -> DataFrame:
    """Replace each parent by its final ancestor: ``hooks`` is (node, parent) with parent < node."""
    while True:
        up = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        jumped = materialize(hooks.join(up, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent"),
            F.col("grandparent").isNotNull().alias("moved")))
        hooks = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return hooks


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); component = smallest id reachable.

    Self-links are allowed and give a component of one.  An empty table gives an empty one.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    edges = edges.where("a != b")
    while not edges.isEmpty():
        hooks = _follow_hooks(materialize(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))))
        labels = materialize(labels.join(hooks, labels["component"] == hooks["node"], "left")
                             .select("id", F.coalesce("parent", "component").alias("component")))
        root = lambda side: hooks.select(F.col("node").alias(side), F.col("parent").alias(f"{side}_root"))
        moved = (edges.join(root("a"), "a", "left").join(root("b"), "b", "left")
                 .select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
                 .where("a != b"))
        edges = materialize(moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return labels


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of positions a[i] and b[i]; ``parent`` maps each position to its set's smallest one."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := parent[parent], parent):
            parent = up
