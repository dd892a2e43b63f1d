"""Parquet tables: read with pruning and pushdown, write atomically per job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.session import ensure_checkpoint_dir

# Schema of raw invoice lines (the shop export).
INVOICE_LINE_SCHEMA = T.StructType([
    T.StructField("Invoice", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.TimestampType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
])
INVOICE_COLUMNS = [f.name for f in INVOICE_LINE_SCHEMA.fields]


def table_path(base_dir: str, name: str) -> str:
    base = base_dir.rstrip("/")
    return f"{base}/{name}.parquet" if not name.endswith(".parquet") else f"{base}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan; later selects and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def written(rows: DataFrame) -> DataFrame:
    """The rows as a new Parquet table in the shared checkpoint folder, so that later steps read only the columns they need."""
    path = f"{ensure_checkpoint_dir(rows.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _hadoop_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Changes whenever files are added to a table, removed or replaced: last change, number of files, bytes."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = files.getContentSummary(folder)
    return files.getFileStatus(folder).getModificationTime(), content.getFileCount(), content.getLength()


def table_exists(spark: SparkSession, path: str) -> bool:
    return _hadoop_exists(spark, path)


def read_optional_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table that may be missing; a missing table reads as empty."""
    if _hadoop_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_join(base: str, *parts: str) -> str:
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])


def read_transactions_csv(spark: SparkSession, path: str,
                          timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Typed scan of the shop's CSV export (header 'Customer ID' becomes CustomerID).

    The schema is declared, never inferred: ids stay text, quantities are
    integers, prices doubles and invoice times timestamps.  A trailing '.0'
    on customer ids (exported as floats) is removed.
    """
    from pyspark.sql import functions as F

    header_schema = T.StructType([
        T.StructField("Invoice", T.StringType()), T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()), T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampType()), T.StructField("Price", T.DoubleType()),
        T.StructField("Customer ID", T.StringType()), T.StructField("Country", T.StringType())])
    df = (spark.read.schema(header_schema).option("header", True).option("timestampFormat", timestamp_format)
          .option("multiLine", True).option("escape", '"').csv(path))
    return (df.withColumnRenamed("Customer ID", "CustomerID")
            .withColumn("CustomerID", F.regexp_replace("CustomerID", r"\.0$", ""))
            .select(*INVOICE_COLUMNS))


def verify_roundtrip(spark: SparkSession, path: str, expected: DataFrame) -> None:
    """Fail unless the table at ``path`` reads back with the expected schema and row count."""
    back = spark.read.parquet(path)
    if back.schema != expected.schema or back.count() != expected.count():
        raise ValueError(f"table at {path} does not match what was written")
