"""Current lines of the invoice feed and a restartable, idempotent upsert table.

A feed line is identified by (Invoice, line_no); its current values are those
of the delivery with the latest received_at (ties: smallest Quantity, Price,
then Description with nulls first).  The choice is a ``min`` over a struct, so
merging is associative and commutative: the current table merged with any set
of new deliveries gives the same result as replaying them one by one, and a
key redelivered many times is combined on the map side.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.tables import table_exists

FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("Invoice", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("StockCode", T.StringType()), T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()), T.StructField("InvoiceDate", T.TimestampType()),
    T.StructField("Price", T.DoubleType()), T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType())])

KEY = ["Invoice", "line_no"]
VALUE_COLUMNS = ["StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country"]
CURRENT_COLUMNS = KEY + VALUE_COLUMNS + ["received_at", "first_received_at", "versions"]


def _as_versions(deliveries: DataFrame) -> DataFrame:
    """Deliveries in the shape of current rows (one version each)."""
    return deliveries.select(*KEY, *VALUE_COLUMNS, "received_at",
                             F.col("received_at").alias("first_received_at"), F.lit(1).cast("long").alias("versions"))


def merge_current(rows: DataFrame) -> DataFrame:
    """Collapse rows of the current-row shape to one row per key (latest delivery wins)."""
    pick = F.min(F.struct(
        (-F.unix_micros("received_at")).alias("_r"), F.col("Quantity").alias("_q"), F.col("Price").alias("_p"),
        F.col("Description").alias("_d"), *[F.col(c).alias(f"v_{c}") for c in VALUE_COLUMNS],
        F.col("received_at").alias("v_received_at")))
    agg = rows.groupBy(*KEY).agg(pick.alias("_b"), F.min("first_received_at").alias("first_received_at"),
                                 F.sum("versions").cast("long").alias("versions"))
    return agg.select(*KEY, *[F.col(f"_b.v_{c}").alias(c) for c in VALUE_COLUMNS],
                      F.col("_b.v_received_at").alias("received_at"), "first_received_at", "versions")


def current_schema() -> T.StructType:
    """Schema of the current-lines table."""
    fields = {f.name: f for f in FEED_SCHEMA.fields}
    return T.StructType([fields[c] for c in KEY + VALUE_COLUMNS + ["received_at"]]
                        + [T.StructField("first_received_at", T.TimestampType()),
                           T.StructField("versions", T.LongType())])


def current_lines(deliveries: DataFrame) -> DataFrame:
    return merge_current(_as_versions(deliveries))


class CommitLog:
    """Numbered commit files beside a table; the highest number is the current state.

    Each commit names the table version folder and the state to resume from
    (for example the last applied batch id).  A version folder is written
    completely before its commit file, so a stop between the two leaves the
    previous commit in force.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def latest(self) -> dict | None:
        commits = self._path(f"{self.root}/_commits")
        if not self._fs.exists(commits):
            return None
        numbers = [int(s.getPath().getName().split(".")[0]) for s in self._fs.listStatus(commits)
                   if s.getPath().getName().endswith(".json")]
        if not numbers:
            return None
        text = self.spark.read.text(f"{self.root}/_commits/{max(numbers)}.json").first()[0]
        return json.loads(text)

    def commit(self, state: dict) -> None:
        out = self._fs.create(self._path(f"{self.root}/_commits/{state['number']}.json"), False)
        try:
            out.write(bytearray(json.dumps(state).encode("utf-8")))
        finally:
            out.close()


def upsert_step(spark: SparkSession, root: str, new_rows: DataFrame, state_extra: dict) -> dict:
    """Merge ``new_rows`` (current-row shape) into the table under ``root`` and commit."""
    log = CommitLog(spark, root)
    last = log.latest()
    number = 0 if last is None else last["number"] + 1
    rows = new_rows
    if last is not None:
        rows = spark.read.parquet(last["version"]).select(*CURRENT_COLUMNS).unionByName(new_rows)
    version = f"{root.rstrip('/')}/v{number}"
    merge_current(rows).write.mode("overwrite").parquet(version)
    state = {"number": number, "version": version, **state_extra}
    log.commit(state)
    return state


def feed_upsert(spark: SparkSession, deliveries: DataFrame, root: str,
                batches_per_step: int | None = None) -> DataFrame:
    """Apply feed batches in batch_id order into the current-lines table under ``root``.

    Resumes after the last committed batch id, so a restart or a second run
    applies nothing twice.  ``batches_per_step`` bounds the batches merged per
    commit (all pending ones when None).
    """
    log = CommitLog(spark, root)
    last = log.latest()
    done = -1 if last is None else last["last_batch_id"]
    pending = deliveries.where(F.col("batch_id") > done)
    ids = [r[0] for r in pending.select("batch_id").distinct().orderBy("batch_id").collect()]
    step = batches_per_step or max(len(ids), 1)
    for i in range(0, len(ids), step):
        chunk = ids[i:i + step]
        part = pending.where((F.col("batch_id") >= chunk[0]) & (F.col("batch_id") <= chunk[-1]))
        last = upsert_step(spark, root, _as_versions(part), {"last_batch_id": chunk[-1]})
    if last is None:
        return spark.createDataFrame([], current_lines(deliveries).schema)
    return spark.read.parquet(last["version"])


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    last = CommitLog(spark, root).latest()
    if last is None or not table_exists(spark, last["version"]):
        return None
    return spark.read.parquet(last["version"])


def feed_lateness_report(deliveries: DataFrame) -> DataFrame:
    """Per day of arrival: deliveries, first deliveries, redeliveries, corrections and delays.

    A line is delivered a handful of times, so its deliveries lie in one small window.
    """
    from tillroll.operators.ordering import exact_quantiles

    line = Window.partitionBy(*KEY).orderBy("received_at", "batch_id", "Quantity", "Price", "Description")
    with_prev = deliveries.select("*", *[F.lag(c).over(line).alias(f"prev_{c}") for c in ["received_at"] + VALUE_COLUMNS])
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    first = F.col("prev_received_at").isNull()
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("InvoiceDate")) / F.lit(60_000_000)).cast("long")
    rows = with_prev.select(F.to_date("received_at").alias("day"), first.alias("first"),
                            (~first & same).alias("redelivery"), delay.alias("delay"))
    per = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if("first").alias("first_deliveries"),
        F.count_if("redelivery").alias("redeliveries"),
        F.count_if(~F.col("first") & ~F.col("redelivery")).alias("corrections"),
        F.max(F.when(F.col("first"), F.col("delay"))).alias("max_delay"),
        F.count_if(F.col("first") & (F.col("delay") > 1440)).alias("late_1d"))
    median = exact_quantiles(rows.where("first"), "delay", [0.5], group_by=["day"], out="p50_delay").drop("p")
    return per.join(median, "day", "left").select(
        "day", "deliveries", "first_deliveries", "redeliveries", "corrections", "p50_delay", "max_delay", "late_1d")
