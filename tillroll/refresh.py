"""Rebuild every table from raw lines to recommendation records, resumable after a stop.

Steps run in order.  Each attempt of a step writes its tables into a folder of
its own, and a journal beside them says when the step began, and when it was
done and with how many rows.  A rerun takes up the first step that isn't done
and reads the tables of the earlier ones; it never deletes or overwrites any.
Landed exports count like the shop's own lines, and model scores drive the
strategy matrix and the records.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import basket as basket_plan
from tillroll.plans import explain as xp
from tillroll.plans import features as feat_plan
from tillroll.plans import modeling
from tillroll.plans import models as model_plan
from tillroll.plans import records as rec_plan
from tillroll.plans import segment as seg_plan
from tillroll.plans import strategy as st
from tillroll.plans.all_sources import clean_all_sources
from tillroll.plans.clean import to_customer_level
from tillroll.plans.lists import write_segment_lists
from tillroll.sources import ingest
from tillroll.sources.tables import read_table, table_exists

STEPS = ("ingest_invoice_text", "clean_all_sources", "customer_features", "rfm_segments", "clv_predictions", "churn_predictions",
         "market_basket_rules", "cross_sell_table", "recommendation_records")


class Refresh:
    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark, self.data_dir, self.out = spark, data_dir, out_dir.rstrip("/")
        self.folder = ""

    # The journal has two short lines per attempt of a step.

    def _note(self, step: str, event: str, rows: int | None = None) -> None:
        line = json.dumps({"at": time.time_ns(), "step": step, "event": event, "folder": self.folder, "rows": rows})
        self.spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(f"{self.out}/journal")

    def journal(self) -> dict[str, dict]:
        """The latest line about each step."""
        if not table_exists(self.spark, f"{self.out}/journal"):
            return {}
        lines = [json.loads(r.value) for r in self.spark.read.text(f"{self.out}/journal").collect()]
        return {line["step"]: line for line in sorted(lines, key=lambda line: line["at"])}

    def path(self, step: str, name: str) -> str:
        """Where the finished step put a table."""
        return f"{self.journal()[step]['folder']}/{name}"

    def read(self, step: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(step, name))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def status(self) -> DataFrame:
        """(step_order, step, status, rows) of all steps: done, failed where the run stopped, or pending."""
        journal, rows = self.journal(), []
        for order, step in enumerate(STEPS, 1):
            event = journal.get(step, {}).get("event")
            rows.append((order, step, {"done": "done", None: "pending"}.get(event, "failed"), journal[step]["rows"] if event else None))
        return self.spark.createDataFrame(rows, "step_order int, step string, status string, rows long")

    def run(self) -> DataFrame:
        """Run the steps that aren't done yet; a step that fails ends the run with its error."""
        for step in STEPS:
            if self.journal().get(step, {}).get("event") != "done":
                self.folder = f"{self.out}/{step}/{uuid.uuid4().hex[:12]}"
                self._note(step, "begun")
                result: Callable[[], DataFrame] = getattr(self, step)
                self._note(step, "done", result().count())
        return self.status()

    # Steps: each writes its tables and returns the main one.

    def ingest_invoice_text(self) -> DataFrame:
        raw = read_table(self.spark, self.data_dir, "raw_invoice_text")
        ingest.write_ingest(raw, self.folder)
        return self.write(ingest.ingest_invoice_text(raw), "ingested")

    def clean_all_sources(self) -> DataFrame:
        raw = read_table(self.spark, self.data_dir, "raw_invoice_text")
        result = clean_all_sources(read_table(self.spark, self.data_dir, "invoice_lines"), raw, self.folder)
        self.write(to_customer_level(result.sales), "customer_sales")
        return result.sales

    def customer_features(self) -> DataFrame:
        sales = self.read("clean_all_sources", "customer_sales")
        snapshot = feat_plan.snapshot_date(sales)
        features = self.write(feat_plan.FeatureBuild(sales, self.read("clean_all_sources", "cancellations"), snapshot).features(),
                              "customer_features")
        meta = feat_plan.snapshot_metadata(features, snapshot, feat_plan.data_max_date(sales))
        meta.select(F.to_json(F.struct("*")).alias("value")).coalesce(1).write.text(f"{self.folder}/metadata")
        return features

    def rfm_segments(self) -> DataFrame:
        features = self.read("customer_features", "customer_features")
        segments = self.write(seg_plan.rfm_segments(features), "rfm_segments")
        self.write(features.join(segments, "CustomerID").join(seg_plan.kmeans_clusters(features), "CustomerID"), "customer_segments")
        write_segment_lists(segments, features, f"{self.folder}/segment_lists")
        return segments

    def _scored(self) -> tuple[DataFrame, DataFrame]:
        return self.read("rfm_segments", "rfm_segments"), self.read("customer_features", "customer_features")

    def clv_predictions(self) -> DataFrame:
        segments, features = self._scored()
        matrix = self.write(modeling.feature_matrix(modeling.model_table(features, segments)), "feature_matrix")
        split = modeling.stratified_split(features)
        frame = self.write(model_plan.training_frame(matrix, features, split), "training_frame")
        trained, churn = model_plan.train_both(frame, modeling.default_feature_names())
        model_plan.save_model(trained, f"{self.folder}/model", "clv")
        model_plan.save_model(churn, f"{self.folder}/churn_model", "churn")
        return self.write(model_plan.clv_predictions(trained, frame, segments, features), "clv_predictions")

    def churn_predictions(self) -> DataFrame:
        segments, features = self._scored()
        trained = model_plan.load_model(self.spark, self.path("clv_predictions", "churn_model"))
        model_plan.save_model(trained, f"{self.folder}/model", "churn")
        matrix = self.read("clv_predictions", "feature_matrix")
        self.write(model_plan.tree_contributions(trained, matrix, self.spark, f"{self.folder}/trees", "churn"), "contributions")
        return self.write(model_plan.churn_predictions(trained, self.read("clv_predictions", "training_frame"), segments, features),
                          "churn_predictions")

    def market_basket_rules(self) -> DataFrame:
        sales = self.read("clean_all_sources", "clean_sales")
        itemsets = self.write(basket_plan.mine(sales).itemsets, "frequent_itemsets")
        rules = basket_plan.association_rules(itemsets)
        descriptions = self.write(basket_plan.product_descriptions(sales), "descriptions")
        return self.write(rules.join(basket_plan.rule_metrics(rules, descriptions), ["antecedents", "consequents"]), "rules")

    def cross_sell_table(self) -> DataFrame:
        pairs = basket_plan.pair_rules(self.read("market_basket_rules", "rules"))
        return self.write(basket_plan.cross_sell_table(pairs, self.read("market_basket_rules", "descriptions")), "cross_sell")

    def recommendation_records(self) -> DataFrame:
        clv, churn = self.read("clv_predictions", "clv_predictions"), self.read("churn_predictions", "churn_predictions")
        scores = clv.select("CustomerID", F.col("predicted_clv_90d").alias("predicted_clv")).join(
            churn.select("CustomerID", "churn_risk"), "CustomerID")
        quadrants = self.write(st.strategy_quadrants(scores), "strategy_quadrants")
        priorities = self.write(st.priority_scores(quadrants), "priority_scores")
        drivers = xp.top_churn_drivers(self.read("churn_predictions", "contributions"), 3)
        top_product = self.write(rec_plan.customer_top_product(self.read("clean_all_sources", "customer_sales")), "customer_top_product")
        records = rec_plan.build_records(self.read("rfm_segments", "customer_segments"), self.read("customer_features", "customer_features"),
                                         quadrants, priorities, drivers, top_product, self.read("cross_sell_table", "cross_sell"))
        rec_plan.write_records(records, self.folder)
        return self.spark.read.parquet(f"{self.folder}/recommendations")


def refresh_all(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run (or resume) the full rebuild; returns one row per step with its status and rows."""
    return Refresh(spark, data_dir, out_dir).run()


def refresh_status(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Status and rows of every step of a rebuild, also while it runs or after it stopped."""
    return Refresh(spark, data_dir, out_dir).status()
