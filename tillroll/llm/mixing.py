"""Mixing sources to target weights by weighted fair queueing, in DataFrame operations only.

Each source's documents queue in a shuffled order.  A document's virtual
finish time is the number of source words up to its end divided by the
source's target; a source whose target exceeds its size queues again for
another pass.  Taking documents in order of finish time serves all sources
evenly, and the mix ends when the word budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import word_count
from tillroll.operators.ordering import materialize, with_global_order

SHUFFLE_SEED = 17
WEIGHTS = (1, 2, 3)
MAX_PASSES = 3


def source_targets(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, target, words_before) from rows with a source and a size.

    Sources take ``weights`` in turn, by code point with null last, and share
    the words of all sources.  No target exceeds ``max_passes`` times its
    source's size; what it would have had beyond that is shared again by
    weight.  ``words_before`` counts the words of earlier sources.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = with_global_order(sources, [F.col("source").asc_nulls_last()], position="place",
                              running={"words_through": "source_size"})
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1
    limited = (named.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), turn))
               .withColumn("limit", F.col("source_size") * max_passes)
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    # A source reaches its limit once a unit of weight is worth ``full_at`` words.  With
    # sources in that order, those before the first one that stays below its limit are full.
    ordered = materialize(with_global_order(limited, ["full_at", "place"], position=None,
                                            running={"limit_through": "limit", "weight_through": "weight"}))
    total = ordered.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    unit = ((F.lit(total["words"]) - (F.col("limit_through") - F.col("limit")))
            / (F.lit(total["weight"]) - (F.col("weight_through") - F.col("weight"))))
    worth = (ordered.withColumn("unit", unit).where("unit <= full_at")
             .agg(F.min_by("unit", F.struct("full_at", "place")).alias("unit")).first()["unit"])
    return ordered.select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(worth).cast("double")).alias("target"),
        (F.col("words_through") - F.col("source_size")).alias("words_before"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """(id, source, text_hash, size, source_size, target, takes) per row: how often the mix takes the document.

    Null and empty texts have size 0 and are never taken; a null source is a
    source of its own.  Repeated rows queue as documents of their own.  The
    order depends only on ids and a fixed seed, so reruns agree.  Running sums
    go over range partitions: a source with most of the rows is spread over
    many tasks.  An empty table gives an empty mix.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash"),
        word_count(F.col(text_col)).alias("size")))
    targets = materialize(source_targets(sized, weights, max_passes)).withColumnRenamed("source", "of")
    queued = with_global_order(sized.withColumn("turn", F.xxhash64("id", F.lit(SHUFFLE_SEED))),
                               [F.col("source").asc_nulls_last(), "turn", "id", "size", "text_hash"],
                               position=None, running={"words_through": "size"})
    # Less half the document's own words, so that the cut rounds each source to the nearest document.
    in_source = F.col("words_through") - F.col("words_before") - F.col("size") / 2
    finish = F.array(*[F.try_divide(in_source + F.lit(p) * F.col("source_size"), F.col("target"))
                       for p in range(max_passes)])
    timed = materialize(queued.join(targets, F.col("source").eqNullSafe(F.col("of")))
                        .select("id", "source", "text_hash", "size", "source_size", "target", finish.alias("finish")))
    budget = sized.agg(F.sum("size")).first()[0]
    served = with_global_order(timed.where("size > 0").select("id", "size", F.explode("finish").alias("time")),
                               ["time", "id", "size"], position=None, running={"spent": "size"})
    end = served.where(F.col("spent") > F.lit(budget)).agg(F.min("time")).first()[0]
    takes = F.size(F.filter("finish", lambda t: t < F.lit(float("inf") if end is None else end)))
    return timed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "text_hash", "size", "source_size",
                        "target", F.when(F.col("size") > 0, takes).otherwise(0).cast("long").alias("takes"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with all its columns.

    Rows are told apart by id, source and text.  Rows that are equal in all three
    are numbered and taken one by one, so null and shared ids lose nothing.
    """
    numbered = lambda rows: rows.withColumn("n", F.row_number().over(Window.partitionBy("id", "source", "text_hash").orderBy(F.lit(0))))
    takes = numbered(mix(docs, id_col, text_col, source_col, **options).select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), "text_hash", "takes")).alias("taken")
    rows = numbered(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash"),
                                F.struct(*docs.columns).alias("row"))).alias("kept")
    same = [F.col(f"kept.{c}").eqNullSafe(F.col(f"taken.{c}")) for c in ("id", "source", "text_hash", "n")]
    copies = F.explode(F.array_repeat("row", F.col("takes").cast("int")))
    return rows.join(takes.where("takes > 0"), same).select(copies.alias("row")).select("row.*")
