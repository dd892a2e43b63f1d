"""Shared plan pieces for the jobs that read one data folder.

Jobs over the same folder in one session share the lazily built clean tables
and the feature snapshot; the snapshot is checkpointed once (customer grain,
used by most downstream jobs), which also cuts its long lineage.  New files of
invoice lines start all of them afresh.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import materialize
from tillroll.plans import basket as basket_plan
from tillroll.plans import clean as clean_plan
from tillroll.plans import features as feat_plan
from tillroll.plans import modeling
from tillroll.plans import models as model_plan
from tillroll.plans import records as rec_plan
from tillroll.plans import segment as seg_plan
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import INVOICE_COLUMNS, read_table, table_path, table_version, written

_CACHE: dict[tuple[str, str], "Workspace"] = {}


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str, version: tuple = ()):
        self.version = version
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        # Invoice times are shop wall-clock stored as UTC; dates and hours are taken in UTC.
        if spark.conf.get("spark.sql.session.timeZone") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        key = (spark.sparkContext.applicationId, data_dir)
        version = table_version(spark, table_path(data_dir, "invoice_lines"))
        if key not in _CACHE or _CACHE[key].version != version:
            _CACHE[key] = cls(spark, data_dir, version)
        return _CACHE[key]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("invoice_lines")

    @cached_property
    def clean(self) -> clean_plan.CleanResult:
        """Clean sales written once, so that each reader takes only its columns, and works out only the derived
        ones it needs; cancellations stay a lazy prefix filter on the raw scan (pushed down to Parquet)."""
        result = clean_plan.clean_transactions(self.lines)
        sales = clean_plan.add_derived_columns(written(result.sales.select(*INVOICE_COLUMNS)))
        return clean_plan.CleanResult(sales=sales.select(*clean_plan.CLEAN_COLUMNS), cancellations=result.cancellations)

    @property
    def sales(self) -> DataFrame:
        return self.clean.sales

    @property
    def customer_sales(self) -> DataFrame:
        return self.clean.customer_sales

    @cached_property
    def snapshot(self) -> Column:
        """The snapshot time, evaluated once (one timestamp) and used as a literal."""
        value = self.customer_sales.select(F.unix_micros(feat_plan.snapshot_date(self.customer_sales))).first()
        return F.timestamp_micros(F.lit(value[0] if value is not None else None).cast("long"))

    @cached_property
    def latest(self) -> Column:
        """The time of the latest customer sale, evaluated once."""
        value = self.customer_sales.select(F.unix_micros(feat_plan.data_max_date(self.customer_sales))).first()
        return F.timestamp_micros(F.lit(value[0] if value is not None else None).cast("long"))

    @cached_property
    def feature_build(self) -> feat_plan.FeatureBuild:
        return feat_plan.FeatureBuild(self.customer_sales, self.clean.cancellations, self.snapshot)

    @cached_property
    def features(self) -> DataFrame:
        return materialize(self.feature_build.features())

    @cached_property
    def segments(self) -> DataFrame:
        return materialize(seg_plan.rfm_segments(self.features))

    @cached_property
    def segment_profile(self) -> DataFrame:
        return seg_plan.segment_profile(self.segments, self.features)

    @cached_property
    def descriptions(self) -> DataFrame:
        return basket_plan.product_descriptions(self.sales)

    @cached_property
    def basket(self) -> basket_plan.BasketRun:
        run = basket_plan.mine(self.sales)
        run.itemsets = materialize(run.itemsets)
        run.rules = basket_plan.association_rules(run.itemsets)
        return run

    @cached_property
    def pair_rules(self) -> DataFrame:
        return materialize(basket_plan.pair_rules(self.basket.rules))

    @cached_property
    def cross_sell(self) -> DataFrame:
        return materialize(basket_plan.cross_sell_table(self.pair_rules, self.descriptions))

    @cached_property
    def model_table(self) -> DataFrame:
        return modeling.model_table(self.features, self.segments)

    @cached_property
    def matrix(self) -> DataFrame:
        return materialize(modeling.feature_matrix(self.model_table))

    @cached_property
    def split(self) -> DataFrame:
        return materialize(modeling.stratified_split(self.features))

    @cached_property
    def top_product(self) -> DataFrame:
        return materialize(rec_plan.customer_top_product(self.customer_sales))

    @cached_property
    def scratch(self) -> str:
        """Folder for models and written tables of this session, inside the shared checkpoint folder."""
        import uuid
        return f"{ensure_checkpoint_dir(self.spark).rstrip('/')}/tillroll-{uuid.uuid4().hex[:12]}"

    @cached_property
    def training_frame(self) -> DataFrame:
        return materialize(model_plan.training_frame(self.matrix, self.features, self.split))

    @cached_property
    def clv_model(self) -> model_plan.TrainedModel:
        trained = model_plan.train_clv(self.training_frame, modeling.default_feature_names())
        model_plan.save_model(trained, f"{self.scratch}/models/clv", "clv")
        return trained

    @cached_property
    def churn_model(self) -> model_plan.TrainedModel:
        trained = model_plan.train_churn(self.training_frame, modeling.default_feature_names())
        model_plan.save_model(trained, f"{self.scratch}/models/churn", "churn")
        return trained

    @property
    def models(self) -> tuple[model_plan.TrainedModel, model_plan.TrainedModel]:
        """Revenue and repurchase model, trained side by side: a round has too little work for all cores."""
        self.training_frame, self.scratch
        with ThreadPoolExecutor(2) as pool:
            clv, churn = pool.submit(lambda: self.clv_model), pool.submit(lambda: self.churn_model)
            return clv.result(), churn.result()
