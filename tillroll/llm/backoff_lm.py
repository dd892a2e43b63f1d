"""Katz back-off language model over words, counted and applied as partitioned tables.

A word follows another with its discounted relative frequency if the pair was
seen in training, and otherwise with the word's own probability times the
back-off weight of the context.  Discounts follow Good-Turing;
weights make each context's probabilities sum to one.

The recursion unrolls into sums of table entries: every token adds its word's
log-probability and the log back-off weight it has as a context, and every
known pair adds what it gains over backing off.

Words are 64-bit hashes.  The most frequent ones, whose number is bounded, are
numbered, and every task holds their values: a pair of them is one code of 40
bits, and its value follows from its count alone.  Pairs with a rarer word take
theirs from a table of words.  Codes, counts and keys travel and rest as packed
columns of one row per bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import lower_words, written

END = np.uint64(0x5851F42D4C957F2D)
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Counts above this are taken as they are.
DISCOUNTED = 5
#: Bits of a common word's number, and how many words are numbered at most.
BITS = np.uint64(20)
COMMON_WORDS = 1 << 20
#: Pairs that every scoring task holds.
COMMON_PAIRS = 1_000_000
#: Contexts with a larger share of all tokens have their pairs dealt over all buckets.
HOT_SHARE = 1 / 2_000
#: Tokens that a task counts, and looks up, at a time.  Larger chunks merge more repeated pairs before the exchange.
COUNTED_TOKENS, SCORED_TOKENS = 800_000, 400_000
#: A task holds the keys of a few buckets at once.
TOKENS_PER_BUCKET = 1_000_000
#: Sums per row; the last three carry its id, in halves that a float holds exactly.
SUMS = ("n", "value", "log_count", "known", "high", "low", "has_id")
FREE_EXCHANGES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Lookup(NamedTuple):
    """A trained model: ``words`` (word, count, p, common, weight), pairs packed by bucket with their counts,
    the discount factors of pairs, and the count from which scoring tasks hold a pair."""

    words: DataFrame
    pairs: DataFrame
    factors: np.ndarray
    held_from: int


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's lower-cased words, then one end."""
    found = lower_words(text)
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)), END)


def discounts(times: dict[int, int]) -> np.ndarray:
    """Factor for each count up to DISCOUNTED, from how many types have each count.

    Katz's form of Good-Turing; where a count has no types or the factor
    leaves (0, 1), half a count is taken off instead.
    """
    one, beyond = times.get(1, 0), times.get(DISCOUNTED + 1, 0)
    rest = (DISCOUNTED + 1) * beyond / one if one else 1.0
    factors = np.ones(DISCOUNTED + 1)
    for r in range(1, DISCOUNTED + 1):
        n, above = times.get(r, 0), times.get(r + 1, 0)
        factor = ((r + 1) * above / (r * n) - rest) / (1 - rest) if n and rest < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def _discounted(count: str, factors: np.ndarray) -> Column:
    """Discounted value of a count column."""
    small = F.element_at(F.array(*[F.lit(float(f)) for f in factors[1:]]),
                         F.least(F.col(count), F.lit(DISCOUNTED)).cast("int"))
    return F.col(count) * F.when(F.col(count) <= DISCOUNTED, small).otherwise(1.0)


def _after(count: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Discounted values of counts."""
    return count * np.where(count <= DISCOUNTED, factors[count.clip(max=DISCOUNTED)], 1.0)


def _least_count(types: DataFrame, most: int) -> int:
    """Count that ``most`` rows or fewer reach, from (count, types); steps are logarithmic, so few rows are read."""
    least, rows = 1 << 62, 0
    for r in types.groupBy(F.floor(F.log2("count") * 8).alias("level")).agg(
            F.sum("types").alias("rows"), F.min("count").alias("least")).orderBy(F.desc("level")).collect():
        rows += r["rows"]
        if rows > most:
            break
        least = r["least"]
    return least


def _types_by_count(types: DataFrame) -> dict[int, int]:
    return {r["count"]: r["types"] for r in types.where(F.col("count") <= DISCOUNTED + 1).collect()}


def _stored(rows: DataFrame) -> DataFrame:
    """The rows as a written table, which replaces the files exchanged to make it."""
    conf = rows.sparkSession.conf
    earlier = conf.get(FREE_EXCHANGES, "false")
    conf.set(FREE_EXCHANGES, "true")
    try:
        return written(rows)
    finally:
        conf.set(FREE_EXCHANGES, earlier)


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for a pair of hashes: the first turned by a bit, against the second."""
    return (context << np.uint64(1) | context >> np.uint64(63)) ^ word


def _pair_key() -> Column:
    turned = F.shiftleft("context", 1).bitwiseOR(F.shiftrightunsigned("context", 63))
    return turned.bitwiseXOR(F.col("word"))


def _bucket_count(texts: DataFrame) -> int:
    """Buckets for the keys of these texts, at six bytes a token."""
    return max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * TOKENS_PER_BUCKET)))


def _chunks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Other columns and lengths of some texts, all their tokens, and the place of each token's context.

    The end stands before a text's first word.
    """
    labels, texts, size = [], [], 0

    def chunk():
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        before = np.arange(-1, size - 1)
        before[ends - lengths] = ends - 1
        return np.array(labels, np.int64), lengths, np.concatenate(texts), before

    for batch in batches:
        for label, text in zip(batch.drop(columns="text").to_numpy(np.int64), batch["text"]):
            labels.append(label)
            texts.append(tokens(text))
            size += len(texts[-1])
            if size >= most:
                yield chunk()
                labels, texts, size = [], [], 0
    if texts:
        yield chunk()


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, _, word, _ in _chunks(batches, COUNTED_TOKENS):
        words, count = np.unique(word, return_counts=True)
        yield pd.DataFrame({"word": words.view(np.int64), "count": count})


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there.  Keys are searched in order, which is faster."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.searchsorted(table, keys[order]).clip(max=len(table) - 1)
    return place, table[place] == keys


def _codes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One code for two numbers of common words."""
    return context.astype(np.uint64) << BITS | word.astype(np.uint64)


def _parts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (codes >> BITS).astype(np.int64), (codes & ((np.uint64(1) << BITS) - np.uint64(1))).astype(np.int64)


def _packed(columns: np.ndarray) -> bytes:
    """One column's values after the other's, all first bytes first, so that small, sorted or missing numbers compress well."""
    values = np.ascontiguousarray(columns.T).reshape(-1)
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(parts: Iterable[bytes], dtype: type = np.int64, columns: int = 1) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    found = np.concatenate([np.empty((columns, 0), dtype), *(
        np.frombuffer(part, np.uint8).reshape(size, -1).T.copy().view(dtype).reshape(columns, -1) for part in parts)], axis=1)
    return found[0] if columns == 1 else found.T


def _by_bucket(by: np.ndarray, buckets: int, **columns: np.ndarray) -> pd.DataFrame:
    """Columns cut by bucket of their key and packed, one row per bucket."""
    bucket = ((by >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, start = np.unique(bucket[order], return_index=True)
    return pd.DataFrame({"bucket": found} | {
        name: [_packed(part) for part in np.split(column[order], start)[1:]] for name, column in columns.items()})


def _distinct(keys: np.ndarray, count: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Place of one of each key, in the order of keys, and its (summed) count."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1])))
    times = np.diff(np.append(first, len(keys))) if count is None else np.add.reduceat(count[order], first) if len(first) else count
    return order[first], times


def _pack_pairs(held: Broadcast, buckets: int):
    """Pairs with their counts: one code if both words are common, else two hashes."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, hot = held.value
        for _, _, word, before in _chunks(batches, COUNTED_TOKENS):
            number, short = _find(common, word)
            short &= short[before]
            codes, count = np.unique(_codes(number[before[short]], number[short]), return_counts=True)
            context = codes >> BITS
            yield _by_bucket(np.where(hot[context.astype(np.int64)], codes, context) * SPREAD, buckets,
                             pairs=codes, count=count).assign(short=True)
            pairs = np.stack((word[before[~short]], word[~short]), axis=1)
            keys = pair_keys(pairs[:, 0], pairs[:, 1])
            one, count = _distinct(keys)
            yield _by_bucket(keys[one], buckets, pairs=pairs[one], count=count).assign(short=False)
    return packed


def _sum_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one bucket with their counts, packed again."""
    found = []
    for short, part in rows.groupby("short"):
        pairs, count = _unpacked(part["pairs"], np.uint64, 1 if short else 2), _unpacked(part["count"])
        one, count = _distinct(pairs if short else pair_keys(pairs[:, 0], pairs[:, 1]), count)
        found.append((_packed(pairs[one]), _packed(count), short))
    return pd.DataFrame(found, columns=["pairs", "count", "short"])


def _each(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs and counts of one packed row at a time."""
    for batch in batches:
        for pairs, count in zip(batch["pairs"], batch["count"]):
            yield _unpacked([pairs], np.uint64), _unpacked([count])


def _count_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, count in _each(batches):
        counts, types = np.unique(count, return_counts=True)
        yield pd.DataFrame({"count": counts, "types": types})


def _sum_contexts(held: Broadcast, factors: np.ndarray):
    """Seen and lone probability of what follows each context, over pairs of common words."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, p, _ = held.value
        for codes, count in _each(batches):
            context, word = _parts(codes)
            found, of = np.unique(context, return_inverse=True)
            yield pd.DataFrame({"context": common[found].view(np.int64), "after": np.bincount(of, _after(count, factors), len(found)),
                                "p": np.bincount(of, p[word], len(found))})
    return summed


def _rare_pairs(table: DataFrame, words: DataFrame, held: Broadcast, factors: np.ndarray, *columns: str) -> DataFrame:
    """Pairs with a rarer word: context, word, after, and of p (of the word) and before (of the context) those named.

    Values of common words are at hand; those of rarer words, none of which many pairs share, are joined.
    """
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, p, before = held.value[:3]
        for pairs, count in _each(batches):
            found = dict(zip(("context", "word"), np.split(pairs, 2)))
            (context, has_context), (word, has_word) = (_find(common, keys) for keys in found.values())
            value = lambda column, place, there: np.where(there, column[place], 0.0) if len(column) else np.zeros(len(place))
            yield pd.DataFrame({name: keys.view(np.int64) for name, keys in found.items()} | {
                "after": _after(count, factors), "p": value(p, word, has_word), "before": value(before, context, has_context),
                "no_p": ~has_word, "no_before": ~has_context})

    rows = table.where("not short").mapInPandas(
        listed, "context long, word long, after double, p double, before double, no_p boolean, no_before boolean")
    rare = words.where("not common")
    for column in columns:
        on = {"p": "word", "before": "context"}[column]
        joined = rows.where(f"no_{column}").drop(column).join(rare.select(F.col("word").alias(on), column), on)
        rows = rows.where(f"not no_{column}").unionByName(joined)
    return rows.select("context", "word", "after", *columns)


def _arrays(rows: DataFrame, by: str, *names: str) -> list[np.ndarray]:
    """Columns of a bounded number of rows, in the order of the unsigned key."""
    table = rows.select(by, *names).toArrow()
    keys = table[by].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return [keys[order], *(table[name].to_numpy()[order] for name in names)]


def train(docs: DataFrame, text_col: str = "text") -> tuple[Lookup, dict[str, float]]:
    """Lookup tables and totals of a model of these texts.

    Totals are train_tokens, types and unknown, the log10 probability of an unseen word.
    """
    share_with = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.lit(0).cast("long").alias("id"), F.col(text_col).alias("text"))
    words = _stored(texts.mapInPandas(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")))
    total, types = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    word_types = words.groupBy("count").agg(F.count(F.lit(1)).alias("types"))
    exact = _types_by_count(word_types)
    factors = discounts(exact)
    removed = sum(r * n * (1 - factors[r]) for r, n in exact.items() if r <= DISCOUNTED)
    unknown = max(removed, 1.0) / (total + 1)
    share = (1 - unknown) / ((total - removed) or 1)
    single = words.select("word", "count", (_discounted("count", factors) * share).alias("p"),
                          (F.col("count") >= _least_count(word_types, COMMON_WORDS)).alias("common"))

    common, p, count = _arrays(single.where("common"), "word", "p", "count")
    buckets = _bucket_count(texts)
    pairs = _stored(texts.mapInPandas(_pack_pairs(share_with((common, count > total * HOT_SHARE)), buckets),
                                      "bucket int, pairs binary, count binary, short boolean")
                    .groupBy("bucket").applyInPandas(_sum_pairs, "pairs binary, count binary, short boolean"))
    pair_types = pairs.select("pairs", "count").mapInPandas(_count_types, "count long, types long").groupBy("count").agg(
        F.sum("types").alias("types"))
    pair_factors = discounts(_types_by_count(pair_types))

    held = share_with((common, p, np.zeros(len(p))))
    sums = pairs.where("short").mapInPandas(_sum_contexts(held, pair_factors), "context long, after double, p double").unionByName(
        _rare_pairs(pairs, single, held, pair_factors, "p").drop("word"))
    backoff = sums.groupBy(F.col("context").alias("word")).agg(F.sum("after").alias("after"), F.sum("p").alias("alone"))
    # One event more than was seen leaves every context some weight for backing off.
    weight = F.log10((1 - F.col("after") / (F.col("count") + 1)) / F.greatest(1 - F.col("alone"), F.lit(1e-12)))
    single = _stored(single.join(backoff, "word", "left").select(
        "word", "count", "p", "common", F.coalesce(weight, F.lit(0.0)).alias("weight")))
    return Lookup(single, pairs, pair_factors, _least_count(pair_types, COMMON_PAIRS)), {
        "train_tokens": total, "types": types, "unknown": float(np.log10(unknown))}


def _pair_values(codes: np.ndarray, count: np.ndarray, factors: np.ndarray, p: np.ndarray, before: np.ndarray) -> np.ndarray:
    """What seen pairs of common words gain over backing off."""
    context, word = _parts(codes)
    return np.log10(_after(count, factors)) - before[context] - np.log10(p[word])


def _frequent_pairs(least: int):
    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, count in _each(batches):
            yield pd.DataFrame({"code": codes.view(np.int64), "count": count})[count >= least]
    return frequent


def _place_pairs(least: int, buckets: int):
    """Pairs of common words that scoring tasks do not hold, by bucket of their code."""
    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, count in _each(batches):
            codes, count = codes[count < least], count[count < least]
            yield _by_bucket(codes * SPREAD, buckets, pairs=codes, count=count)
    return placed


def _sums(doc: np.ndarray, value: np.ndarray, log_count: np.ndarray, docs: int) -> list[np.ndarray]:
    """Sums of value, log_count and known words per document."""
    return [np.bincount(doc, column, docs) for column in (value, log_count, log_count > 0)]


def _pack_lookups(held: Broadcast, frequent: Broadcast, unknown: float, buckets: int):
    """What common words and frequent pairs add to each text, and the keys of other words and pairs."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (common, p, before_value, log_count), (frequent_codes, pair_value) = held.value, frequent.value
        word_value = np.log10(p) + before_value - log_count - unknown
        for labels, lengths, word, before in _chunks(batches, SCORED_TOKENS):
            rows, doc = labels[:, 0], np.repeat(np.arange(len(labels)), lengths)
            number, known = _find(common, word)
            short = known & known[before]
            codes = _codes(number[before[short]], number[short])
            place, there = _find(frequent_codes, codes)
            added = _sums(doc[known], word_value[number[known]], log_count[number[known]], len(rows))
            added[0] += np.bincount(doc[short][there], pair_value[place[there]], len(rows))
            yield _by_bucket(rows.view(np.uint64) * SPREAD, buckets, docs=rows,
                             sums=np.column_stack((lengths, *added, labels[:, 1:]))).assign(keys=b"", short=False)
            codes = codes[~there]
            yield _by_bucket(codes * SPREAD, buckets, docs=rows[doc[short][~there]], keys=codes).assign(sums=b"", short=True)
            keys = np.concatenate((word[~known], pair_keys(word[before], word)[~short]))
            yield _by_bucket(keys, buckets, docs=rows[np.concatenate((doc[~known], doc[~short]))], keys=keys).assign(
                sums=b"", short=False)
    return packed


def _look_up(held: Broadcast, factors: np.ndarray, buckets: int):
    """Add the tables' entries for one bucket of keys, and pack the sums by document."""
    def looked_up(rows: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        _, p, before, _ = held.value
        short, whole = rows["short"].to_numpy(bool), table["pairs"].notna().to_numpy()
        codes, count = _unpacked(table["pairs"][whole], np.uint64), _unpacked(table["count"][whole])
        order = np.argsort(codes)
        codes, count = codes[order], count[order]
        place, there = _find(codes, _unpacked(rows["keys"][short], np.uint64))
        place, of_pairs = place[there], _unpacked(rows["docs"][short])[there]
        pair_value = _pair_values(codes[place], count[place], factors, p, before)

        entries = table[~whole].sort_values("key")
        looking = ~short & (rows["keys"].map(len) > 0).to_numpy(bool)
        place, there = _find(entries["key"].to_numpy(np.int64), _unpacked(rows["keys"][looking]))
        place, of_rare = place[there], _unpacked(rows["docs"][looking])[there]
        value, log_count = (entries[c].to_numpy(float)[place] for c in ("value", "log_count"))

        docs, of = np.unique(np.concatenate((of_pairs, of_rare)), return_inverse=True)
        sums = np.zeros((len(docs), len(SUMS)))
        sums[:, 1:4] = np.stack(_sums(of, np.concatenate((pair_value, value)),
                                      np.concatenate((np.zeros(len(of_pairs)), log_count)), len(docs)), axis=1)
        ready, added = _unpack_sums(rows[~short & ~looking])
        docs, sums = np.concatenate((ready, docs)), np.concatenate((added, sums))
        return _by_bucket(docs.view(np.uint64) * SPREAD, buckets, docs=docs, sums=sums)
    return looked_up


def _unpack_sums(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _unpacked(rows["docs"]), _unpacked(rows["sums"], np.float64, len(SUMS))


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per document from the packed sums of all buckets."""
    docs, sums = _unpack_sums(rows)
    ids, of = np.unique(docs, return_inverse=True)
    return pd.DataFrame({name: np.bincount(of, column, len(ids)) for name, column in zip(SUMS, sums.T)})


def score(docs: DataFrame, table: Lookup, totals: dict[str, float], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) per row of ``docs``, also where ids are null or shared.

    Null and empty texts are one end.  ``base_score`` is the text's log10
    probability by add-one word frequencies.
    """
    share_with, doc_id = docs.sparkSession.sparkContext.broadcast, F.coalesce(F.col(id_col).cast("long"), F.lit(0))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.shiftright(doc_id, 32).alias("high"),
                        doc_id.bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"), F.col(id_col).isNotNull().cast("long").alias("has_id"),
                        F.col(text_col).alias("text"))
    buckets = _bucket_count(texts)
    words = table.words.withColumn("log_count", F.log10(F.col("count") + 1)).withColumn("before", F.col("log_count") + F.col("weight"))
    common, p, before, log_count = _arrays(words.where("common"), "word", "p", "before", "log_count")
    codes, count = _arrays(table.pairs.where("short").mapInPandas(_frequent_pairs(table.held_from), "code long, count long"), "code", "count")
    held = share_with((common, p, before, log_count))
    frequent = share_with((codes, _pair_values(codes, count, table.factors, p, before)))

    rare_words = words.where("not common").select(
        F.col("word").alias("key"), (F.log10("p") + F.col("weight") - F.lit(totals["unknown"])).alias("value"), "log_count")
    rare_pairs = _rare_pairs(table.pairs, words, held, table.factors, "p", "before").select(
        _pair_key().alias("key"), (F.log10("after") - F.col("before") - F.log10("p")).alias("value"), F.lit(0.0).alias("log_count"))
    entries = rare_words.unionByName(rare_pairs).withColumn(
        "bucket", F.pmod(F.shiftrightunsigned("key", 32), F.lit(buckets)).cast("int"))
    # No key is null, or pandas would hold all of them as floats.
    placed = table.pairs.where("short").mapInPandas(_place_pairs(table.held_from, buckets), "bucket int, pairs binary, count binary").select(
        "*", F.lit(0).cast("long").alias("key"), F.lit(0.0).alias("value"), F.lit(0.0).alias("log_count"))

    sums = (texts.mapInPandas(_pack_lookups(held, frequent, totals["unknown"], buckets),
                              "bucket int, docs binary, sums binary, keys binary, short boolean").groupBy("bucket")
            .cogroup(placed.unionByName(entries, allowMissingColumns=True).groupBy("bucket"))
            .applyInPandas(_look_up(held, table.factors, buckets), "bucket int, docs binary, sums binary")
            .groupBy("bucket").applyInPandas(_add_up, ", ".join(f"{name} double" for name in SUMS)))
    evenly = float(np.log10(totals["train_tokens"] + totals["types"] + 1))
    own_id = F.shiftleft(F.col("high").cast("long"), 32) + F.col("low").cast("long")
    return sums.select(
        F.when(F.col("has_id") > 0, own_id).alias(id_col), F.col("n").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"), (F.col("log_count") - F.col("n") * evenly).alias("base_score"),
        (F.col("value") + F.col("n") * totals["unknown"]).alias("score"))
