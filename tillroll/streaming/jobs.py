"""Structured Streaming jobs over the invoice feed.

The feed is read with ``readStream``; each micro-batch goes through
``foreachBatch``, which (1) flags late deliveries against the running
lateness bound, (2) merges the applied deliveries into the current-lines
table and (3) refreshes the job's output tables, then records the epoch in a
commit log.  A replayed epoch that is already committed is skipped, and
Spark's checkpoint decides which input a restart still has to read, so a stop
at any point neither loses nor double-counts deliveries.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_global_order
from tillroll.plans.clean import (
    add_derived_columns, admin_description_ok, is_cancellation, normalized_description, positive_values,
    product_code_ok,
)
from tillroll.functions import strip_ws
from tillroll.operators.ordering import materialize
from tillroll.streaming.feed import (
    CURRENT_COLUMNS, FEED_SCHEMA, CommitLog, _as_versions, current_schema, merge_current,
)

LATENESS_DAYS = 7


def lateness_bound(deliveries: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per distinct received_at: the latest InvoiceDate among deliveries received strictly before.

    ``earlier`` sums up what came before these deliveries, see ``arrivals_so_far``.
    """
    seen = deliveries.select("received_at", "InvoiceDate")
    per = (seen if earlier is None else seen.unionByName(earlier)).groupBy("received_at").agg(
        F.max("InvoiceDate").alias("_mx"))
    ordered = with_global_order(per, ["received_at"], position="_p", running_max={"_rm": "_mx"})
    prev = ordered.select((F.col("_p") + 1).alias("_p"), F.col("_rm").alias("_wm"))
    return ordered.join(prev, "_p", "left").select("received_at", "_wm")


def arrivals_so_far(deliveries: DataFrame, earlier: list[list[int]]) -> list[list[int]]:
    """At most two pairs (received_at, latest InvoiceDate), in microseconds: the last arrival time and all before it.

    The two are kept apart because later deliveries may share the last arrival time, and count as received with it.
    """
    received, date = F.unix_micros("received_at"), F.unix_micros("InvoiceDate")
    last = max([deliveries.agg(F.max(received)).first()[0] or 0, *(r for r, _ in earlier)])
    new = deliveries.agg(F.max(F.when(received < last, received)), F.max(F.when(received < last, date)),
                         F.max(F.when(received == last, date))).first()
    pairs = [*earlier, [new[0], new[1]], [last, new[2]]]
    before = [(r, d) for r, d in pairs if r is not None and d is not None and r < last]
    now = [d for r, d in pairs if r == last and d is not None]
    return ([[max(r for r, _ in before), max(d for _, d in before)]] if before else []) + (
        [[last, max(now)]] if now else [])


def flag_late(deliveries: DataFrame, earlier: DataFrame | None = None, days: int = LATENESS_DAYS) -> DataFrame:
    """late = InvoiceDate more than ``days`` before the bound of earlier-received deliveries."""
    bound = lateness_bound(deliveries, earlier)
    late = F.coalesce(F.col("InvoiceDate") < F.col("_wm") - F.make_dt_interval(F.lit(days)), F.lit(False))
    return deliveries.join(bound, "received_at", "left").withColumn("late", late).drop("_wm")


def valid_sale() -> Column:
    return ~is_cancellation() & positive_values()


def daily_revenue_from(current: DataFrame, late_days: DataFrame, applied_days: DataFrame) -> DataFrame:
    """Per InvoiceDate day with applied or late deliveries: revenue and count of valid current lines."""
    valid = current.where(valid_sale())
    rev = valid.groupBy(F.to_date("InvoiceDate").alias("date")).agg(
        F.sum(F.col("Quantity").cast("double") * F.col("Price")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"))
    days = applied_days.select("date").unionByName(late_days.select("date")).distinct()
    return (days.join(rev, "date", "left").join(late_days, "date", "left")
            .select("date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines")))


def daily_revenue_with_lateness(deliveries: DataFrame) -> DataFrame:
    """Whole-feed result of the streaming daily revenue (deliveries in received_at order)."""
    flagged = flag_late(deliveries)
    applied = flagged.where(~F.col("late"))
    late_days = flagged.where("late").groupBy(F.to_date("InvoiceDate").alias("date")).agg(
        F.count(F.lit(1)).alias("late_lines"))
    applied_days = applied.select(F.to_date("InvoiceDate").alias("date")).distinct()
    return daily_revenue_from(merge_current(_as_versions(applied)), late_days, applied_days)


def clean_feed_lines(current: DataFrame, modes: DataFrame) -> DataFrame:
    """Current feed lines through the cleaning rules, with canonical descriptions from ``modes``."""
    sales = (current.where(~is_cancellation() & product_code_ok() & positive_values())
             .withColumn("Description", normalized_description()).withColumn("Country", strip_ws("Country"))
             .where(admin_description_ok()))
    out = (sales.join(modes, "StockCode", "left")
           .withColumn("Description", F.coalesce("_canonical", "Description"))
           .where(F.col("Description").isNotNull()))
    return add_derived_columns(out).select(
        "Invoice", "line_no", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID",
        "Country", "Revenue")


def feed_cancellations(current: DataFrame) -> DataFrame:
    return current.where(is_cancellation())


def customer_totals(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("CustomerID").isNotNull())
    sale = valid_sale()
    return rows.groupBy("CustomerID").agg(
        F.count_distinct(F.when(sale, F.col("Invoice"))).alias("orders"),
        F.coalesce(F.sum(F.when(sale, F.col("Quantity").cast("double") * F.col("Price"))), F.lit(0.0)).alias("revenue"),
        F.count_distinct(F.when(is_cancellation(), F.col("Invoice"))).alias("returns"),
        F.max(F.when(sale, F.col("InvoiceDate"))).alias("last_purchase"))


class FeedStream:
    """Micro-batch processor keeping current lines and the job's output tables under ``root``.

    Current lines are kept in ``buckets`` hash buckets of the invoice number; a
    micro-batch reads and rewrites only the buckets its deliveries touch, and the
    commit names the folder that holds each bucket's latest version.
    """

    def __init__(self, spark: SparkSession, root: str, outputs: dict[str, Callable[..., DataFrame]],
                 track_lateness: bool = False, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.outputs = outputs
        self.track_lateness = track_lateness
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("Invoice"), F.lit(self.buckets)).cast("int")

    def _current(self, manifest: dict) -> DataFrame:
        if not manifest:
            return self.spark.createDataFrame([], current_schema())
        return self.spark.read.parquet(*manifest.values()).select(*CURRENT_COLUMNS)

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = self.spark
        log = CommitLog(spark, self.root)
        last = log.latest()
        if last is not None and last["epoch"] >= epoch:
            return
        number = 0 if last is None else last["number"] + 1
        new = batch.select(*[f.name for f in FEED_SCHEMA.fields])
        arrivals = [] if last is None else last["arrivals"]
        if self.track_lateness:
            earlier = spark.createDataFrame(arrivals, "received long, date long").select(
                F.timestamp_micros("received").alias("received_at"), F.timestamp_micros("date").alias("InvoiceDate"))
            new = flag_late(new, earlier)
        else:
            new = new.withColumn("late", F.lit(False))
        applied = new.where(~F.col("late"))
        folder = f"{self.root}/e{number}"
        manifest = dict(last["manifest"]) if last is not None else {}
        new_rows = materialize(_as_versions(applied).withColumn("bucket", self._bucket()))
        touched = sorted(r[0] for r in new_rows.select("bucket").distinct().collect())
        if touched:
            old_paths = [manifest[str(b)] for b in touched if str(b) in manifest]
            rows = new_rows.drop("bucket")
            if old_paths:
                rows = spark.read.parquet(*old_paths).select(*CURRENT_COLUMNS).unionByName(rows)
            merged = merge_current(rows).withColumn("bucket", self._bucket())
            merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/current")
            for b in touched:
                manifest[str(b)] = f"{folder}/current/bucket={b}"
        tables = {}
        state_tables = {"current": self._current(manifest)}
        if self.track_lateness:
            late = new.where("late").groupBy(F.to_date("InvoiceDate").alias("date")).agg(
                F.count(F.lit(1)).alias("late_lines"))
            days = applied.select(F.to_date("InvoiceDate").alias("date")).distinct()
            if last is not None:
                late = spark.read.parquet(last["tables"]["late"]).unionByName(late).groupBy("date").agg(
                    F.sum("late_lines").alias("late_lines"))
                days = spark.read.parquet(last["tables"]["days"]).unionByName(days).distinct()
            late.write.mode("overwrite").parquet(f"{folder}/late")
            days.write.mode("overwrite").parquet(f"{folder}/days")
            tables.update(late=f"{folder}/late", days=f"{folder}/days")
            state_tables.update(late=spark.read.parquet(tables["late"]), days=spark.read.parquet(tables["days"]))
        for name, build in self.outputs.items():
            build(**state_tables).write.mode("overwrite").parquet(f"{folder}/{name}")
            tables[name] = f"{folder}/{name}"
        log.commit({"number": number, "epoch": epoch, "tables": tables, "manifest": manifest,
                    "arrivals": arrivals_so_far(batch, arrivals) if self.track_lateness else []})

    def run(self, source_path: str, checkpoint: str) -> dict:
        """Process everything available now, then stop (rerun to resume from the checkpoint)."""
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(source_path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.isFile(path):
            # A single landed file: watch its folder, restricted to that file name.
            reader = reader.option("pathGlobFilter", path.getName())
            source_path = path.getParent().toString()
        stream = reader.parquet(source_path)
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        return CommitLog(self.spark, self.root).latest()


def run_stream(spark: SparkSession, source_path: str, root: str, outputs: dict, track_lateness: bool = False) -> dict:
    job = FeedStream(spark, root, outputs, track_lateness)
    return job.run(source_path, f"{root.rstrip('/')}/_checkpoint")


def scratch_root(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
