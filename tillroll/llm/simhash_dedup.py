"""Near-duplicate documents by SimHash, compared in bit-sliced form.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it.  Two fingerprints within ``radius`` bits agree entirely in at
least ``bands - radius`` of ``bands`` bit ranges, so every such pair meets in
one bucket per combination of ranges, and none is missed.  Inside buckets the
fingerprints lie as bit planes: one machine word holds one bit of 64
fingerprints, and 64 distances grow at once in carry-save counters.  Words in
which every distance has passed the radius are dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, join_roots
from tillroll.llm.words import lower_words
from tillroll.operators.ordering import materialize

HASH_SEED = 42
BUCKET_ROWS = 2048
PLANES_PER_CHECK = 8
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of the word shingles; 0 for a text without words."""
    found = lower_words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(found) > shingle:
        starts, ends = starts[:1 - shingle], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in
                           zip(starts[at:at + 65536].tolist(), ends[at:at + 65536].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a long; null texts count as empty."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
    return fingerprints(text)


def _bucket_keys(bits: Column, radius: int, bands: int) -> Column:
    """One key per combination of ``bands - radius`` bit ranges, with the bits in them."""
    edges = [round(i * 64 / bands) for i in range(bands + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(bands), bands - radius)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(n).alias("combination"), bits.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def close_pairs(prints: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints of the same bucket that differ in at most ``radius`` bits.

    ``bucket`` is sorted.  Each bucket starts on a new 64-row word, so one pass
    over (row, word) pairs compares all buckets at once.
    """
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    size = np.diff(np.append(first, len(bucket)))
    n_words = (size + 63) // 64
    word_start = np.concatenate(([0], np.cumsum(n_words)))
    of = np.repeat(np.arange(len(first)), size)
    inside = np.arange(len(bucket)) - first[of]
    slot = word_start[of] * 64 + inside
    padded, row_at = np.zeros(word_start[-1] * 64, np.uint64), np.full(word_start[-1] * 64, -1)
    padded[slot], row_at[slot] = prints, np.arange(len(bucket))
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.ascontiguousarray(
        np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]
    empty = np.packbits((row_at < 0).reshape(-1, 64), axis=1, bitorder="little").view(np.uint64)[:, 0]

    # A row meets the word it lies in and the later words of its bucket.
    later = n_words[of] - inside // 64
    row = np.repeat(np.arange(len(bucket)), later)
    word = slot[row] // 64 + np.arange(len(row)) - np.repeat(np.cumsum(later) - later, later)
    own = word == slot[row] // 64
    upto = ALL >> (np.uint64(63) - (slot[row] % 64).astype(np.uint64))
    passed = empty[word] | np.where(own, upto, np.uint64(0))
    width = radius.bit_length()
    # Counters start so that they overflow exactly when the distance passes the radius.
    start = (1 << width) - 1 - radius
    counters = [np.full(len(row), ALL if start >> k & 1 else np.uint64(0)) for k in range(width)]
    for plane in range(64):
        mine = np.uint64(0) - (prints[row] >> np.uint64(plane) & np.uint64(1))
        carry = planes[plane][word] ^ mine
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        passed |= carry
        if plane % PLANES_PER_CHECK == PLANES_PER_CHECK - 1:
            open_ = passed != ALL
            row, word, passed = row[open_], word[open_], passed[open_]
            counters = [c[open_] for c in counters]
    for at in range(0, len(row), 16384):
        hits = np.unpackbits((~passed[at:at + 16384]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        entry, bit = np.nonzero(hits)
        yield row[at + entry], row_at[word[at + entry] * 64 + bit]


def _bucket_links(radius: int):
    """Partition function: sorted buckets in, a spanning set of links per bucket out."""
    keys = ["combination", "bits", "block_a", "block_b"]

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        change = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
        parent = np.arange(len(rows))
        for i, j in close_pairs(rows["fingerprint"].to_numpy().view(np.uint64), np.cumsum(change), radius):
            parent = join_roots(parent, i, j)
        ids = rows["id"].to_numpy()
        moved = np.flatnonzero(parent != np.arange(len(rows)))
        return pd.DataFrame({"a": ids[moved], "b": ids[parent[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)  # may go on in the next batch
            held = rows[last]
            if not last.all():
                yield linked(rows[~last])
        if held is not None:
            yield linked(held)

    return run


def link_fingerprints(prints: DataFrame, radius: int = 3, bands: int = 5) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints within ``radius`` bits.

    ``prints`` has one row per distinct fingerprint: id, fingerprint.  Links span
    each close group instead of listing all of its pairs.  Buckets beyond
    BUCKET_ROWS are cut into blocks, and each two blocks meet in one group.
    """
    keyed = materialize(prints.select("id", "fingerprint",
                                      F.explode(_bucket_keys(F.col("fingerprint"), radius, bands)).alias("k"))
                        .select("id", "fingerprint", "k.*"))
    sizes = keyed.groupBy("combination", "bits").count().where("count > 1")
    blocks = F.ceil(F.col("count") / (BUCKET_ROWS // 2)).cast("int")
    met = (keyed.join(sizes, ["combination", "bits"]).withColumn("blocks", blocks)
           .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("id", "fingerprint", "combination", "bits", F.least("block", "other").alias("block_a"),
                   F.greatest("block", "other").alias("block_b")))
    group = ["combination", "bits", "block_a", "block_b"]
    return (met.repartition(*group).sortWithinPartitions(*group)
            .mapInPandas(_bucket_links(radius), "a long, b long"))


def _groups(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, radius: int = 3,
            bands: int = 5) -> tuple[DataFrame, DataFrame]:
    """(id, fingerprint, row) per document, and (fingerprint, component, first) per fingerprint.

    ``row`` tells documents apart by id and text, and ``first`` is the smallest one of a
    fingerprint; null ids come last.  Fingerprints are linked by themselves, so ids may be null or shared.
    """
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"))
    marked = materialize(docs.select(row.alias("row"), fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("row").alias("first")))
    links = link_fingerprints(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), radius, bands)
    linked = connected_components(links).withColumnRenamed("id", "fingerprint")
    return marked.select("row.id", "fingerprint", "row"), distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, fingerprint, component_id) per document; documents linked directly or through others share
    the smallest id among them.

    Null and empty texts have fingerprint 0 and link like any other.  Equal
    fingerprints are merged first, so thousands of copies cost one comparison.
    Repeated rows give repeated rows.  Other columns are ignored.  Rows that share an
    id are compared like others, and component_id is null where no document has an id.
    """
    marked, prints = _groups(docs, id_col, text_col, **options)
    smallest = prints.groupBy("component").agg(F.min("first.id").alias("component_id"))
    components = prints.join(smallest, "component").select("fingerprint", "component_id")
    return (marked.join(components, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each group stays.

    A document without an id stays if none of its group has one.  Different texts
    that share an id both stay.
    """
    _, prints = _groups(docs, id_col, text_col, **options)
    kept = prints.groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.id").alias("_kept_id"), F.col("first.content").alias("_kept_content"))
    keyed = docs.withColumn("_content", F.xxhash64(text_col))
    same = (F.col("_content") == F.col("_kept_content")) & F.col(id_col).eqNullSafe(F.col("_kept_id"))
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, "_content"]).select(*docs.columns)
