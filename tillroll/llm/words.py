"""What counts as a word: a run of characters other than ASCII white space.

``bytes.split`` and the SQL pattern below cut at the same six characters, so
counts taken in Python and in Spark agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased; other letters stay as they are."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a repeatable fold number."""
    return F.crc32(doc_id.cast("string")) % divisor


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers a thousand at a time: texts are long, and a worker holds a whole batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def written(rows: DataFrame) -> DataFrame:
    """The rows as a new Parquet table in the shared checkpoint folder: smaller than a checkpoint, and read by column."""
    path = f"{ensure_checkpoint_dir(rows.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
