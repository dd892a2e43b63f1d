"""Near-duplicate vectors by an inverted multi-index.

Unit vectors are cut into halves, and each half has a codebook of its own; a
pair of codewords is a cell.  A vector visits cells in order of its distance to
them: it walks both sorted codeword lists at once and stops at a distance.
Pairs that meet in a cell are verified by their cosine.

The distance used is a lower bound: no vector of a cell is nearer than the
planes that part its codewords from the visitor's own.  Within ``1 - cosine``
of the limit, this bound finds every pair.  The usual pair lies much nearer, so
where less than full recall is asked for, a sample compared with all vectors may
prove that a shorter distance will do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, join_roots
from tillroll.llm.quality_rules import binomial_tail
from tillroll.operators.ordering import materialize

BLOCK_ROWS = 2048
VECTORS_PER_CELL = 128
STEPS = 1000
#: Vectors without an id are searched under numbers from here on, so any real id is smaller.
NO_ID = 1 << 62


def usable(vector: Column) -> Column:
    """False for vectors that are null, empty, zero or hold a null, NaN or infinite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length one, in double precision; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width + width % 2))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1e-300)


def _codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Codewords by k-means from evenly spread starting points."""
    words = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = _square_distances(points, words).argmin(axis=1)
        count = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        words[count > 0] = sums[count > 0] / count[count > 0, None]
    return words


def _square_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ words.T + (words ** 2).sum(1), 0)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the distance at which a visit of cells ends."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def _bounds(self, half: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Own codeword, and squared distance to the region of each codeword."""
        squares = _square_distances(half, words)
        own = squares.argmin(axis=1)
        apart = np.sqrt(_square_distances(words, words))[own].clip(1e-12)
        beyond = (squares - squares[np.arange(len(half)), own][:, None]) / (2 * apart)
        beyond[np.arange(len(half)), own] = 0
        return own, np.maximum(beyond, 0) ** 2

    def bounds(self, units: np.ndarray):
        """Own cell of each vector, and its squared distances in both halves."""
        middle = self.first.shape[1]
        if units.shape[1] != 2 * middle:
            units = np.pad(units, ((0, 0), (0, max(0, 2 * middle - units.shape[1]))))[:, :2 * middle]
        own_1, far_1 = self._bounds(units[:, :middle], self.first)
        own_2, far_2 = self._bounds(units[:, middle:], self.second)
        return own_1 * len(self.second) + own_2, far_1, far_2

    def visits(self, units: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Own cell of each vector and the cells it visits, nearest codewords first.

        Only cells up to the own one are listed: of two vectors, the one with
        the greater cell visits the other, so a pair meets once.
        """
        own, far_1, far_2 = self.bounds(units)
        order_1, order_2 = far_1.argsort(axis=1, kind="stable"), far_2.argsort(axis=1, kind="stable")
        near_1, near_2 = np.take_along_axis(far_1, order_1, 1), np.take_along_axis(far_2, order_2, 1)
        cells = []
        for row in range(len(units)):
            found = []
            for step in range(np.searchsorted(near_1[row], self.reach, "right")):
                upto = np.searchsorted(near_2[row], self.reach - near_1[row, step], "right")
                found.append(order_1[row, step] * len(self.second) + order_2[row, :upto])
            visited = np.concatenate(found)
            cells.append(visited[visited <= own[row]])
        return own, cells


def proven_step(farthest: np.ndarray, recall: float, error: float) -> int:
    """Least of STEPS distances within which a share ``recall`` provably lies, or STEPS if none is proven.

    ``farthest`` has the step of each draw.  Tests go from the longest distance to shorter
    ones and stop at the first that fails, which needs no correction for their number.
    """
    beyond = len(farthest) - np.cumsum(np.bincount(farthest, minlength=STEPS + 1))
    proven = STEPS
    while proven and binomial_tail(int(beyond[proven - 1]), len(farthest), 1 - recall) <= error:
        proven -= 1
    return proven


def fit_index(vectors: DataFrame, cosine: float, recall: float, sample: int = 20_000, probes: int = 500,
              error: float = 0.05) -> MultiIndex:
    """Codebooks from at most ``sample`` vectors, and a reach that gives the target recall.

    Recall is the share of vectors with partners that meet all of them.  The reach is what the
    cosine allows, where every partner is found, unless probes prove with probability 1 - ``error``
    that a shorter one gives the recall.  Probes are compared with all vectors, ``probes`` at first
    and twice as many each time, until they prove it or the sample ends.  A full recall can't be
    proven by a sample.  The number of cells grows with the table; at full reach nearly
    every cell is visited, and they are as large as a block, so that vectors travel less.
    """
    turn = F.xxhash64("id")
    chosen = vectors.orderBy(turn, "id").limit(sample).select("vector").toPandas()["vector"]
    units = unit_rows(chosen)
    total = vectors.count()
    middle = units.shape[1] // 2
    most = 2 * (1 - cosine) + 1e-9

    def index_of(per_cell: int) -> MultiIndex:
        size = int(np.clip(round((total / per_cell) ** 0.5), 1, max(1, len(units) // 10)))
        return MultiIndex(_codebook(units[:, :middle], size), _codebook(units[:, middle:], size), most)

    if recall < 1:
        index = index_of(VECTORS_PER_CELL)
        ends = [0, min(probes, len(units))]
        while ends[-1] < len(units):
            ends.append(min(2 * ends[-1] + probes, len(units)))
        farthest = np.zeros(0, np.int64)
        for start, end in zip(ends, ends[1:]):
            found = vectors.select("vector").mapInPandas(_farthest(index, units[start:end], cosine), "probe int, step int")
            steps = found.groupBy("probe").agg(F.max("step").alias("step")).toPandas()["step"]
            farthest = np.append(farthest, steps.to_numpy(np.int64))
            step = proven_step(farthest, recall, error / (len(ends) - 1))
            if step < STEPS:
                return MultiIndex(index.first, index.second, most * (step + 1) / STEPS)
    return index_of(BLOCK_ROWS)


def _farthest(index: MultiIndex, asked: np.ndarray, cosine: float):
    """Partition function: the step of STEPS at which each probe has met all its partners among some vectors."""
    own, far_1, far_2 = index.bounds(asked)
    size = len(index.second)

    def farthest(batches):
        for batch in batches:
            others = unit_rows(batch["vector"])
            if others.shape[1] != asked.shape[1]:
                continue
            near = others @ asked.T
            other, probe = np.nonzero((near >= cosine) & (near < 1 - 1e-12))
            cell, back_1, back_2 = index.bounds(others[other])
            # Either of the two may be the one that visits.
            there = far_1[probe, cell // size] + far_2[probe, cell % size]
            pair, home = np.arange(len(probe)), own[probe]
            back = back_1[pair, home // size] + back_2[pair, home % size]
            step = np.ceil(np.maximum(there, back) / index.reach * STEPS).clip(max=STEPS).astype(int)
            yield pd.DataFrame({"probe": probe, "step": step}).groupby("probe", as_index=False).max()
    return farthest


def _verify(cosine: float):
    """Group function: links between a block of a cell's vectors and a block of its visitors."""
    def verified(rows: pd.DataFrame) -> pd.DataFrame:
        units = unit_rows(rows["vector"])
        ids, copies, length = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["vector"].map(len).to_numpy()
        home, guest = np.flatnonzero(rows["home"]), np.flatnonzero(~rows["home"])
        linked = units[guest] @ units[home].T >= cosine
        linked &= length[guest][:, None] == length[home]
        # A vector also visits its own cell, where each pair counts once.
        linked &= (rows["cell"].to_numpy()[guest] != rows["own"].to_numpy()[guest])[:, None] | (
            ids[guest][:, None] > ids[home])
        a, b = np.nonzero(linked)
        links = np.zeros(len(rows), np.int64)
        links[guest] += linked @ copies[home]
        links[home] += copies[guest] @ linked
        # The same vector may be here both as a guest and at home.
        _, same = np.unique(ids, return_inverse=True)
        first = np.full(same.max() + 1, len(rows))
        np.minimum.at(first, same, np.arange(len(rows)))
        root = join_roots(np.arange(len(rows)), first[same][guest[a]], first[same][home[b]])[first[same]]
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some], "root": ids[root[some]]})
    return verified


def link_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 1.0) -> DataFrame:
    """(id, links, root): partners of each vector of a cell, weighted by copies, and a link towards their group.

    ``vectors`` has distinct vectors: id, vector, copies.  A vector has a row per
    cell in which it has partners.  Cells and their visitors are cut into blocks
    of BLOCK_ROWS, and each two blocks meet in one group.
    """
    index = fit_index(vectors, cosine, recall)

    @F.pandas_udf("own int, visited array<int>")
    def placed(batch: pd.Series) -> pd.DataFrame:
        own, visited = index.visits(unit_rows(batch))
        return pd.DataFrame({"own": own, "visited": [v.astype(np.int32) for v in visited]})

    cells = materialize(vectors.withColumn("p", placed("vector")).select("id", "vector", "copies", "p.own", "p.visited"))
    at_home = cells.select("id", "vector", "copies", "own", F.col("own").alias("cell"), F.lit(True).alias("home"))
    guests = cells.select("id", "vector", "copies", "own", F.explode("visited").alias("cell"), F.lit(False).alias("home"))
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    sizes = blocks(cells.select(F.col("own").alias("cell")), "home_blocks").join(
        blocks(cells.select(F.explode("visited").alias("cell")), "guest_blocks"), "cell")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    met = (at_home.join(sizes, "cell").withColumn("home_block", block("home_blocks"))
           .withColumn("guest_block", every("guest_blocks"))
           .unionByName(guests.join(sizes, "cell").withColumn("guest_block", block("guest_blocks"))
                        .withColumn("home_block", every("home_blocks"))))
    return (met.select("id", "vector", "copies", "own", "cell", "home", "home_block", "guest_block")
            .groupBy("cell", "home_block", "guest_block").applyInPandas(_verify(cosine), "id long, links long, root long"))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.9, recall: float = 1.0) -> DataFrame:
    """(id, n_links, component_id, kept) per vector.

    n_links counts other vectors linked directly, component_id is the smallest
    id reachable by links, and the vector with that id is kept.  Vectors that
    ``usable`` refuses link with nothing, and neither do vectors of different
    length.  Equal vectors are merged before the search, so copies cost nothing.
    Vectors without an id link like others; a group in which none has an id has
    no component_id, and all of it is kept.  Ids lie below ``NO_ID``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    distinct = materialize(rows.where(usable(F.col("vector"))).groupBy("vector")
                           .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                           .withColumn("id", F.coalesce("id", F.xxhash64("vector").bitwiseAND(F.lit(NO_ID - 1)).bitwiseOR(F.lit(NO_ID)))))
    if distinct.isEmpty():
        groups = distinct.select("vector", F.col("copies").alias("n_links"), F.col("id").alias("component"))
    else:
        found = materialize(link_vectors(distinct, cosine, recall))
        components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        groups = (distinct.join(links, "id", "left").join(components, "id", "left")
                  .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "id").alias("component")))
    return (rows.join(groups, "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("component") < NO_ID, F.col("component")).when(F.col("component").isNull(), F.col("id")).alias("component_id"))
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
