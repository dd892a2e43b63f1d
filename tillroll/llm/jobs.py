"""Training-data jobs over one data folder: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (backoff_lm, embedding_dedup, filter_audit, html_text, mixing, pieces, pii, quality_classifier, quality_rules,
                          simhash_dedup, source_divergence, token_counts, url_filter)
from tillroll.llm.words import id_remainder, small_batches
from tillroll.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def _texts(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    small_batches(spark)
    return read_table(spark, data_dir, name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of close partners and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.near_duplicates(_texts(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of what is written plainly, and all spans.

    n_email to n_phone count plainly written cases; ``spans`` adds disguised ones.
    """
    found = _texts(spark, data_dir).select("doc_id", pii.find(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found.plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in pii.KINDS],
                        _sha256(listed(F.col("found.plain"))).alias("base_sha256"),
                        listed(F.col("found.spans")).alias("spans"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text decoded from them."""
    encoded = pieces.encode_texts(_texts(spark, data_dir), piece_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          _sha256(F.col("decoded")).alias("decoded_sha256"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a back-off model of six sevenths of them; rows without an id are learnt from."""
    docs, held_out = _texts(spark, data_dir), F.coalesce(id_remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    table, totals = backoff_lm.train(docs.where(~held_out))
    return backoff_lm.score(docs, table, totals).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(totals["train_tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    docs = _texts(spark, data_dir)
    cutoffs = quality_rules.learn_cutoffs(docs, read_table(spark, data_dir, "labels"))
    judged = quality_rules.judge(docs, cutoffs)
    return judged.select("row.doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                         "stats.n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    mixed = mixing.mix(_texts(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("takes") * F.col("size")).alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return _texts(spark, data_dir, "pages").select("page_id", html_text.page_text(F.col("html")).alias("text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL, with the rule that decided it, if any."""
    return url_filter.judge(_texts(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document; a quarter of the ids is held out from training."""
    docs, held_out = _texts(spark, data_dir), id_remainder(F.col("doc_id"), 4) == 2
    model = quality_classifier.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, in all 120 orders of the filters."""
    return filter_audit.audit(_texts(spark, data_dir), read_table(spark, data_dir, "labels"))


def source_vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the most typical words of each source."""
    return source_divergence.divergence(_texts(spark, data_dir))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    definition = token_counts.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    counted = _texts(spark, data_dir).select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                                             token_counts.token_count(F.col("text"), definition).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
