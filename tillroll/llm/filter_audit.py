"""What each filter of a chain removes, in every order in which the filters could run.

Every document gets a bit mask of the filters it fails.  How many documents a
filter removes at any place of any order follows from the number of documents
with each mask, so the texts are judged once, not once per order.

One filter fails documents that repeat an earlier text.  Counting Bloom
sketches of the text hashes, merged over all tasks, clear the texts that are
certainly unique.  Only the others are exchanged, for the exact smallest id of
each text.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import WORD, word_count, written

HASHES = 4
COUNTERS_PER_TEXT = 8
MAX_COUNTERS = 1 << 29  # 64 MB as bits; a fuller sketch clears fewer texts, and the result stays the same


def standard_filters(text: Column) -> dict[str, Column]:
    """Failure conditions by letter: short, repetitive, many capitals, symbols."""
    n_words = word_count(text)
    distinct = F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(f"({WORD})"))))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {"A": n_words < 200, "B": 100 * distinct < 50 * n_words, "C": 100 * capitals > 2 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def _places(text_hash: Column, counters: int) -> list[Column]:
    """The sketch counters that belong to a text."""
    return [F.xxhash64(text_hash, F.lit(n)).bitwiseAND(counters - 1) for n in range(HASHES)]


def repeat_sketch(hashes: DataFrame) -> tuple[np.ndarray, int]:
    """Bits of the counters that more than one row of ``text_hash`` raised, and the number of counters.

    Tasks count their own rows and the counts are summed, which merges the sketches.
    """
    wanted = COUNTERS_PER_TEXT * max(hashes.count(), 8)
    counters = min(1 << (wanted - 1).bit_length(), MAX_COUNTERS)
    raised = (hashes.select(F.explode(F.array(*_places(F.col("text_hash"), counters))).alias("place"))
              .groupBy("place").count().where("count > 1"))
    packed = (raised.groupBy(F.shiftright("place", 6).alias("word"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))).alias("bits"))
              .toPandas())
    bits = np.zeros(counters // 64, np.int64)
    bits[packed["word"]] = packed["bits"]
    return bits, counters


def maybe_repeated(text_hash: Column, sketch: tuple[np.ndarray, int], spark) -> Column:
    """False only for texts that certainly occur once."""
    bits, counters = spark.sparkContext.broadcast(sketch[0]), sketch[1]

    @F.pandas_udf("boolean")
    def repeated(*places: pd.Series) -> pd.Series:
        found = [bits.value[p.to_numpy() >> 6] >> (p.to_numpy() & 63) & 1 for p in places]
        return pd.Series(np.logical_and.reduce(found))
    return repeated(*_places(text_hash, counters))


def failure_masks(docs: DataFrame, failures: Sequence[Column], id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """(id, part, mask, weight): bit i of the mask is set if the document fails ``failures[i]``, and the next
    bit if a smaller id has the same text.

    Weights add up to one for each document: a repeated text is first counted
    without its last bit and then moved.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))
    marked = written(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                                 mask.alias("mask"), F.xxhash64(text).alias("text_hash")))
    sketch = repeat_sketch(marked.select("text_hash"))
    suspects = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    first = (suspects.where(maybe_repeated(F.col("text_hash"), sketch, spark)).groupBy("text").agg(F.min("id").alias("first_id"))
             .select("first_id", F.xxhash64("text").alias("first_hash")))
    repeats = marked.where(maybe_repeated(F.col("text_hash"), sketch, spark)).join(
        first, (F.col("text_hash") == F.col("first_hash")) & F.col("id").eqNullSafe(F.col("first_id")), "left_anti")
    moved = repeats.select("id", "part", F.explode(F.array(
        F.struct("mask", F.lit(-1).alias("weight")),
        F.struct((F.col("mask") + (1 << len(failures))).alias("mask"), F.lit(1).alias("weight")))).alias("m"))
    return marked.select("id", "part", "mask", F.lit(1).alias("weight")).union(moved.select("id", "part", "m.*"))


def _steps(letters: Sequence[str]) -> list[dict]:
    """Each step of each order: its filter, and the filters up to it as bit masks."""
    out = []
    for order in permutations(range(len(letters))):
        before = 0
        for step, i in enumerate(order, 1):
            out.append({"filter_order": "".join(letters[j] for j in order), "step": step, "filter": 1 << i,
                        "before": before, "through": before | 1 << i})
            before |= 1 << i
    return out


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          part_col: str = "source") -> DataFrame:
    """Effect of every filter at every step of every order, for each part of the documents.

    Columns: part, filter_order, step, kept, removed, redundant (failing, but
    removed earlier), unique_fails (failing this filter only), good_lost and
    toxic_lost (removed here with label quality = 1 or toxic = 1), shapley (the
    filter's removals summed over all orders).

    Null texts and parts count as empty.  Copies are found in the whole table,
    whatever else removes them.  Documents without an id come after all others:
    they repeat a text if a document with an id has it, and have no labels.  Rows
    that share both id and text don't repeat each other.  A label given several
    times for an id counts once.  An empty table gives an empty result.
    """
    failures = standard_filters(F.coalesce(F.col(text_col), F.lit("")))
    letters = [*failures, "E"]
    masks = failure_masks(docs, list(failures.values()), id_col, text_col, part_col)
    labelled = labels.where("quality = 1 or toxic = 1").groupBy(F.col(id_col).alias("labelled_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"))
    n = F.sum("weight")
    counted = masks.groupBy("part", "mask").agg(n.alias("docs"), F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("toxic"))
    lost = masks.join(labelled, F.col("id") == F.col("labelled_id")).groupBy("part", "mask").agg(
        F.lit(0).cast("long").alias("docs"), F.sum(F.col("weight") * F.col("good")).alias("good"),
        F.sum(F.col("weight") * F.col("toxic")).alias("toxic"))

    # Documents that pass all filters of a set, for every set of filters.
    passing = lambda kind: F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(chosen) == 0, F.col(kind)).otherwise(0))
                                     for chosen in range(1 << len(letters))])
    steps = F.from_json(F.lit(json.dumps(_steps(letters))),
                        "array<struct<filter_order: string, step: int, filter: int, before: int, through: int>>")
    each = (counted.union(lost).groupBy("part").agg(*[passing(kind).alias(kind) for kind in ("docs", "good", "toxic")])
            .withColumn("s", F.explode(steps)))
    every = (1 << len(letters)) - 1
    removed = lambda kind, before=F.col("s.before"), through=F.col("s.through"): F.get(kind, before) - F.get(kind, through)
    return each.select(
        "part", "s.filter_order", "s.step", F.get("docs", F.col("s.through")).alias("kept"), removed("docs").alias("removed"),
        (removed("docs", F.lit(0), F.col("s.filter")) - removed("docs")).alias("redundant"),
        removed("docs", F.lit(every) - F.col("s.filter"), F.lit(every)).alias("unique_fails"),
        removed("good").alias("good_lost"), removed("toxic").alias("toxic_lost"),
        F.sum(removed("docs")).over(Window.partitionBy("part", "s.filter")).alias("shapley"))
