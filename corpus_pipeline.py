"""From raw documents to encoded training text: filter, deduplicate, redact, mix, encode."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, pieces, pii, quality_rules, simhash_dedup
from tillroll.llm.jobs import piece_model
from tillroll.llm.words import small_batches
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the labels table sets the rules' cutoffs."""
    small_batches(spark)
    cutoffs = quality_rules.learn_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge(docs, cutoffs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    small_batches(spark)
    return simhash_dedup.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; n_chars follows the new text."""
    small_batches(spark)
    redacted = docs.withColumn("text", pii.redact(F.col("text")))
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares; a document taken twice is there twice."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, starts, ends): SentencePiece ids with the bytes of the text that each covers."""
    small_batches(spark)
    return pieces.encode_texts(docs, piece_model()).select("doc_id", "ids", "starts", "ends")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
