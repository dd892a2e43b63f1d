"""Document quality by logistic regression over hashed word n-grams.

Texts are cut into words and runs of signs; single tokens and pairs of
neighbours are hashed into a fixed number of slots.  The weights are learned
by follow-the-regularised-leader updates, which keep most of them at zero, and
a score is the sparse dot product of a document's slots with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 20
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
PAIR = np.uint32(0x9E3779B1)
#: Pairs of equal words share one slot, whatever the word.
ECHO = np.uint32(1)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text's n-grams and their weights, scaled to length one; none for an empty text."""
    tokens = TOKEN.findall((text or "").encode("utf-8", "surrogatepass").lower())
    single = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
    pairs = np.where(single[1:] == single[:-1], ECHO, single[:-1] * PAIR ^ single[1:])
    slots, times = np.unique(np.concatenate((single, pairs)) & np.uint32((1 << SLOT_BITS) - 1),
                             return_counts=True)
    times = np.sqrt(times)
    return slots.astype(np.int32), (times / np.sqrt((times ** 2).sum() or 1)).astype(np.float32)


@dataclass(frozen=True)
class Model:
    """Weights per slot and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        slots, values = features(text)
        return _sigmoid(self.intercept + float(values @ self.weights[slots]))


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], updates: int = 30_000, rate: float = 0.5,
          l1: float = 0.02, l2: float = 0.1) -> Model:
    """FTRL-proximal over (slots, values, label), going round the rows until ``updates`` are made.

    Per slot, z holds the gradients adjusted by past weights and n their
    squares; the weight follows from both, and is zero while |z| <= l1.
    """
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    share = np.clip(np.mean([y for *_, y in rows]) if rows else 0.5, 0.01, 0.99)
    intercept, seen = float(np.log(share / (1 - share))), 1.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for slots, values, label in islice(cycle(rows), updates):
        zs, ns = z[slots], n[slots]
        w = weights(zs, ns)
        miss = _sigmoid(intercept + values @ w) - label
        gradient = miss * values
        z[slots] = zs + gradient - (np.sqrt(ns + gradient ** 2) - np.sqrt(ns)) / rate * w
        n[slots] = ns + gradient ** 2
        seen += miss ** 2
        intercept -= 0.1 * miss / np.sqrt(seen)
    return Model(weights(z, n).astype(np.float32), intercept)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample: int = 10_000) -> Model:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id.

    Only the sample's features reach the driver, so its size bounds what is
    sent whatever the corpus holds.  Rows without a label are left out.  With
    no labels at all every score is one half.
    """
    chosen = (labels.where(F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"),
                      F.xxhash64(id_col).alias("turn"))
              .orderBy("turn", "id").limit(sample))

    @F.pandas_udf("slots binary, values binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[part.tobytes() for part in features(t)] for t in texts], columns=["slots", "values"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("turn", "id", "label", hashed("text").alias("f")).select("turn", "id", "label", "f.*").collect())
    return train([(np.frombuffer(r["slots"], np.int32), np.frombuffer(r["values"], np.float32), r["label"])
                  for r in sorted(rows, key=lambda r: (r["turn"], r["id"]))])


def score(text: Column, model: Model) -> Column:
    """Probability of label 1 for a text column; null and empty texts get the intercept's."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")
    return scored(text)
