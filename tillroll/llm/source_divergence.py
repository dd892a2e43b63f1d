"""How far the sources of a language differ in their vocabulary, and by which words.

Every document becomes an exact sparse vector of term counts.  The vectors of a
language and source are summed inside the task that reads them, together with
the number of documents behind each term, so only sums are exchanged.  A term
belongs to its language's vocabulary if enough documents hold it.  The vocabulary
has no size limit and stays a table: it is never gathered or broadcast.

A source gives each vocabulary term a smoothed share of its words, counted in
billionths.  Two shares p and q differ by floor((p - q)^2 / (p + q)).  Sources
are compared in blocks of terms, and only where one of them has the term: all
terms that neither has differ by the same amount.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import written

MIN_DOCS = 10
TOP_TERMS = 10
HELD_TERMS = 400_000
BLOCK_COUNTS = 50_000
SHARE_UNIT = 1_000_000_000

# A-Z become a-z, other ASCII characters than letters become a space, the rest stays.
TERM_BYTES = bytes(b if b > 0x7F or chr(b) in string.ascii_lowercase else ord(chr(b).lower()) if chr(b) in string.ascii_uppercase
                   else 0x20 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters of a text as UTF-8; every character beyond ASCII counts as a letter."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split() if text else []


def _vector_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the term vectors by language and source; a group is handed on in parts once many terms are held."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def sums():
        for (lang, source), summed in counts.items():
            found = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(summed), pa.string()), pa.array([source] * len(summed), pa.string()),
                 pa.array(list(summed), pa.binary()).cast(pa.string()), pa.array(list(summed.values()), pa.int64()),
                 pa.array([found[term] for term in summed], pa.int64())], ["lang", "source", "term", "count", "docs"])

    for batch in batches:
        for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
            vector = terms(text)
            counts[lang, source].update(vector)
            docs[lang, source].update(set(vector))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from sums()
            counts.clear()
            docs.clear()
    yield from sums()


def vocabulary_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, source, term, count, lang_count, leads) for every term that enough documents of its language hold.

    ``docs`` has lang, source and text.  ``leads`` marks one row of each term and language.
    """
    summed = (docs.mapInArrow(_vector_sums, "lang string, source string, term string, count long, docs long")
              .repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    return (summed.withColumn("lang_docs", F.sum("docs").over(term)).withColumn("lang_count", F.sum("count").over(term))
            .withColumn("leads", F.col("source") == F.min("source").over(term))
            .where(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs"))


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in billionths; decimals keep the product exact at any size."""
    part = (count + 2).cast("decimal(20,0)") * F.lit(SHARE_UNIT)
    return F.call_function("div", part, F.greatest(total + 2 * n_terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _difference(p, q):
    return (p - q) * (p - q) // (p + q)


def _block_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences of each two sources, summed over one block of terms.

    Rows without a term hold the share that a source gives the terms it lacks.
    """
    lacking = rows[rows["term"].isna()]
    sources, absent = lacking["source"].to_numpy(), lacking["share"].to_numpy()
    rows = rows[rows["term"].notna()]
    row = pd.Index(sources).get_indexer(rows["source"])
    column, names = pd.factorize(rows["term"])
    share, n = rows["share"].to_numpy(), len(sources)
    added = lambda at, values: np.bincount(at, values, n).astype(np.int64)  # exact: sums stay far below 2^53
    out = []
    for a in range(n):
        mine, has = np.full(len(names), absent[a]), np.zeros(len(names), bool)
        mine[column[row == a]], has[column[row == a]] = share[row == a], True
        both = has[column]
        theirs = added(row, _difference(mine[column], share))
        only_mine = _difference(mine[has][:, None], absent).sum(0) - added(
            row[both], _difference(mine[column[both]], absent[row[both]]))
        neither = len(names) - has.sum() - np.bincount(row[~both], minlength=n)
        out.append(theirs + only_mine + neither * _difference(absent[a], absent))
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    return pd.DataFrame({"lang": lacking["lang"].iloc[0], "source": sources[a], "item": sources[b],
                         "value": np.array(out, np.int64).reshape(n, n)[a, b]})


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, lang_col: str = "lang",
               source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of a language.

    Part ``pair`` ranks the language's other sources by their difference, summed
    over the vocabulary.  Part ``term`` has the ``top`` terms that the source uses
    more than its language does.  Equal values are ranked by item.  Null texts,
    languages and sources count as empty; a source without vocabulary terms is
    compared like any other, and a language without vocabulary has differences
    of 0.  Repeated rows count as documents of their own, other columns are
    ignored, and an empty table gives an empty result.
    """
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = written(vocabulary_counts(named, min_docs))
    words = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"), F.count("*").alias("entries"),
                                                 F.count_if("leads").alias("leading"))
    lang = Window.partitionBy("lang")
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    sources = written(named.select("lang", "source").distinct().join(words, ["lang", "source"], "left").select(
        "lang", "source", known("words").alias("words"), F.sum(known("words")).over(lang).alias("lang_words"),
        F.sum(known("leading")).over(lang).alias("n_terms"),
        F.ceil((F.sum(known("entries")).over(lang) + 1) / BLOCK_COUNTS).cast("int").alias("blocks")))

    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("words"), F.col("n_terms")).alias("share"),
        _share(F.col("lang_count"), F.col("lang_words"), F.col("n_terms")).alias("usual"),
        F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"))
    p, q = F.col("share"), F.col("usual")
    typical = shares.where(p > q).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.call_function("div", (p - q) * (p - q), p + q).alias("value"))

    lacking = sources.select("lang", "source", F.lit(None).cast("string").alias("term"),
                             _share(F.lit(0).cast("long"), F.col("words"), F.col("n_terms")).alias("share"),
                             F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = (shares.drop("usual").unionByName(lacking).groupBy("lang", "block")
             .applyInPandas(_block_pairs, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (typical.withColumn("rank", ranked).where(F.col("rank") <= top)
            .unionByName(pairs.withColumn("rank", ranked)))
