"""One job per query: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the Parquet tables (invoice_lines, raw_invoice_text,
invoice_feed, service_requests).  Jobs are lazy: the caller triggers
execution by writing or collecting the result.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config, refresh
from tillroll.plans import all_sources
from tillroll.plans import basket as basket_plan
from tillroll.plans import clean as clean_plan
from tillroll.plans import drift, eda, explain, lists, scoring, strategy
from tillroll.plans import evaluate as ev
from tillroll.plans import features as feat_plan
from tillroll.plans import modeling
from tillroll.plans import models as model_plan
from tillroll.plans import panel
from tillroll.plans import records as rec_plan
from tillroll.plans import returns as return_plan
from tillroll.plans import serving
from tillroll.plans import segment as seg_plan
from tillroll.plans.workspace import Workspace
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources import ingest
from tillroll.sources.tables import table_path, written
from tillroll.streaming import feed as feed_plan
from tillroll.streaming import jobs as stream_plan


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.of(spark, data_dir)


# Cleaning -----------------------------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).sales


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_plan.cleaning_audit(_ws(spark, data_dir).lines)


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return clean_plan.description_variants(ws.lines, ws.sales)


def guest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_plan.guest_summary(_ws(spark, data_dir).sales)


def clean_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales of invoice lines and landed exports together, overlapping exports counted once."""
    ws = _ws(spark, data_dir)
    return all_sources.clean_all_sources(ws.lines, ws.table("raw_invoice_text"), _stream_root(spark, "all-sources")).sales


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned line with the customer's purchase that it undoes."""
    ws = _ws(spark, data_dir)
    return return_plan.match_returns_to_sales(ws.clean.cancellations, ws.customer_sales)


def monthly_training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features and 90-day targets at every month start."""
    ws = _ws(spark, data_dir)
    return panel.monthly_training_panel(ws.customer_sales, ws.clean.cancellations)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each customer feature has moved from the training snapshot to the latest sale."""
    ws = _ws(spark, data_dir)
    return drift.feature_drift(ws.customer_sales, ws.clean.cancellations, ws.snapshot, ws.latest)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers moved from which segment to which, month by month."""
    return panel.segment_migration(_ws(spark, data_dir).customer_sales)


# Profiling ------------------------------------------------------------------

def dataset_overview(spark, data_dir):
    return eda.dataset_overview(_ws(spark, data_dir).lines)


def missing_report(spark, data_dir):
    return eda.missing_report(_ws(spark, data_dir).lines)


def cancellation_summary(spark, data_dir):
    return eda.cancellation_summary(_ws(spark, data_dir).lines)


def describe_numeric(spark, data_dir):
    return eda.describe_numeric(_ws(spark, data_dir).lines)


def suspicious_counts(spark, data_dir):
    return eda.suspicious_counts(_ws(spark, data_dir).lines)


def quantity_outliers_over(spark, data_dir):
    return eda.quantity_outliers_over(_ws(spark, data_dir).lines)


def cohort_retention(spark, data_dir):
    return eda.cohort_retention(_ws(spark, data_dir).lines)


def target_histograms(spark, data_dir):
    return eda.target_histograms(_ws(spark, data_dir).features)


def top_quantity_outliers(spark, data_dir):
    return eda.top_quantity_outliers(_ws(spark, data_dir).lines)


def zero_price_descriptions(spark, data_dir):
    return eda.zero_price_descriptions(_ws(spark, data_dir).lines)


def nonnumeric_code_profile(spark, data_dir):
    return eda.nonnumeric_code_profile(_ws(spark, data_dir).lines)


def prefix_profile(spark, data_dir):
    return eda.prefix_profile(_ws(spark, data_dir).lines)


def seeded_sample(spark, data_dir):
    return eda.seeded_sample(_ws(spark, data_dir).lines)


def daily_revenue(spark, data_dir):
    return eda.daily_revenue(_ws(spark, data_dir).lines)


def rolling_30day_revenue(spark, data_dir):
    return eda.rolling_30day_revenue(_ws(spark, data_dir).lines)


def monthly_revenue(spark, data_dir):
    return eda.monthly_revenue(_ws(spark, data_dir).lines)


def weekday_revenue(spark, data_dir):
    return eda.weekday_revenue(_ws(spark, data_dir).lines)


def hourly_revenue(spark, data_dir):
    return eda.hourly_revenue(_ws(spark, data_dir).lines)


def country_stats(spark, data_dir):
    return eda.country_stats(_ws(spark, data_dir).lines)


def customer_pareto(spark, data_dir):
    return eda.customer_pareto(_ws(spark, data_dir).lines)


def top20_customer_share(spark, data_dir):
    return eda.top20_customer_share(_ws(spark, data_dir).lines)


def order_frequency_bands(spark, data_dir):
    return eda.order_frequency_bands(_ws(spark, data_dir).lines)


def order_value_stats(spark, data_dir):
    return eda.order_value_stats(_ws(spark, data_dir).lines)


def order_value_histogram(spark, data_dir):
    return eda.order_value_histogram(_ws(spark, data_dir).lines)


def top_products(spark, data_dir):
    return eda.top_products(_ws(spark, data_dir).sales)


def new_customers_per_month(spark, data_dir):
    return eda.new_customers_per_month(_ws(spark, data_dir).lines)


# Features -------------------------------------------------------------------

def customer_features(spark, data_dir):
    return _ws(spark, data_dir).features


def customer_rfm_features(spark, data_dir):
    return _ws(spark, data_dir).feature_build.rfm()


def customer_order_features(spark, data_dir):
    return _ws(spark, data_dir).feature_build.order()


def customer_trend_features(spark, data_dir):
    return _ws(spark, data_dir).feature_build.trend()


def customer_geo_return_features(spark, data_dir):
    return _ws(spark, data_dir).feature_build.geo_returns()


def customer_targets(spark, data_dir):
    return _ws(spark, data_dir).feature_build.targets()


def snapshot_metadata(spark, data_dir):
    ws = _ws(spark, data_dir)
    return feat_plan.snapshot_metadata(ws.features, ws.snapshot,
                                       feat_plan.data_max_date(ws.customer_sales))


def temporal_split_summary(spark, data_dir):
    ws = _ws(spark, data_dir)
    return feat_plan.temporal_split_summary(ws.customer_sales, ws.snapshot)


def target_distribution(spark, data_dir):
    return feat_plan.target_distribution(_ws(spark, data_dir).features)


def target_correlations(spark, data_dir):
    return feat_plan.target_correlations(_ws(spark, data_dir).features)


def repurchase_by_recency(spark, data_dir):
    return feat_plan.repurchase_by_recency(_ws(spark, data_dir).features)


# Segmentation ---------------------------------------------------------------

def rfm_segments(spark, data_dir):
    return _ws(spark, data_dir).segments


def segment_profile(spark, data_dir):
    return _ws(spark, data_dir).segment_profile


def segment_rate_bands(spark, data_dir):
    return seg_plan.segment_rate_bands(_ws(spark, data_dir).segment_profile)


def rfm_score_balance(spark, data_dir):
    return seg_plan.rfm_score_balance(_ws(spark, data_dir).segments)


def segment_action_table(spark, data_dir):
    return seg_plan.segment_action_table(_ws(spark, data_dir).segment_profile)


def cluster_inputs(spark, data_dir):
    return seg_plan.cluster_inputs(_ws(spark, data_dir).features)


def kmeans_clusters(spark, data_dir):
    return seg_plan.kmeans_clusters(_ws(spark, data_dir).features)


def cluster_k_sweep(spark, data_dir):
    return seg_plan.cluster_k_sweep(_ws(spark, data_dir).features)


def segments_table(spark, data_dir):
    """Customer features + RFM scores + segment + K-Means cluster and name."""
    ws = _ws(spark, data_dir)
    clusters = seg_plan.kmeans_clusters(ws.features)
    return (ws.features.join(ws.segments, "CustomerID").join(clusters, "CustomerID"))


# Market basket ---------------------------------------------------------------

def basket_sizes(spark, data_dir):
    return basket_plan.basket_sizes(_ws(spark, data_dir).sales)


def market_basket_rules(spark, data_dir):
    return _ws(spark, data_dir).basket.rules


def frequent_itemsets(spark, data_dir):
    return _ws(spark, data_dir).basket.itemsets


def itemset_size_counts(spark, data_dir):
    return basket_plan.itemset_size_counts(_ws(spark, data_dir).basket.itemsets)


def top_single_items(spark, data_dir):
    ws = _ws(spark, data_dir)
    return basket_plan.top_single_items(ws.basket.itemsets, ws.descriptions)


def rule_metrics(spark, data_dir):
    ws = _ws(spark, data_dir)
    return basket_plan.rule_metrics(ws.basket.rules, ws.descriptions)


def lift_bands(spark, data_dir):
    return basket_plan.lift_bands(_ws(spark, data_dir).basket.rules)


def pair_rules(spark, data_dir):
    return _ws(spark, data_dir).pair_rules


def cross_sell_table(spark, data_dir):
    return _ws(spark, data_dir).cross_sell


def rule_edges(spark, data_dir):
    ws = _ws(spark, data_dir)
    return basket_plan.rule_edges(ws.pair_rules, ws.descriptions)


def basket_summary(spark, data_dir):
    ws = _ws(spark, data_dir)
    return basket_plan.basket_summary(ws.basket, ws.pair_rules, ws.cross_sell)


def cross_sell_lookup(spark, data_dir):
    return basket_plan.cross_sell_lookup(_ws(spark, data_dir).cross_sell)


# Model inputs -----------------------------------------------------------------

def feature_matrix(spark, data_dir):
    return _ws(spark, data_dir).matrix


def stratified_split(spark, data_dir):
    return _ws(spark, data_dir).split


def baseline_median_metrics(spark, data_dir):
    ws = _ws(spark, data_dir)
    return modeling.baseline_median_metrics(ws.features, ws.split)


def baseline_majority_metrics(spark, data_dir):
    ws = _ws(spark, data_dir)
    return modeling.baseline_majority_metrics(ws.features, ws.split)


# Record inputs ----------------------------------------------------------------

def customer_top_product(spark, data_dir):
    return _ws(spark, data_dir).top_product


def recommendation_coverage(spark, data_dir):
    ws = _ws(spark, data_dir)
    return rec_plan.recommendation_coverage(ws.top_product, ws.cross_sell)


def answer_cross_sell_requests(spark, data_dir):
    ws = _ws(spark, data_dir)
    return serving.answer_cross_sell_requests(ws.table("service_requests"), ws.cross_sell)


# Ingestion --------------------------------------------------------------------

def ingest_invoice_text(spark, data_dir):
    return ingest.ingest_invoice_text(_ws(spark, data_dir).table("raw_invoice_text"))


def ingest_quarantine_summary(spark, data_dir):
    return ingest.ingest_quarantine_summary(_ws(spark, data_dir).table("raw_invoice_text"))


def duplicate_export_records(spark, data_dir):
    return ingest.duplicate_export_records(_ws(spark, data_dir).table("raw_invoice_text"))


def approx_distinct_customers(spark, data_dir):
    return eda.approx_distinct_customers(_ws(spark, data_dir).lines)


def approx_order_value_quantiles(spark, data_dir):
    return eda.approx_order_value_quantiles(_ws(spark, data_dir).lines)



# Models -----------------------------------------------------------------------

def clv_model(spark, data_dir):
    return _ws(spark, data_dir).clv_model.metrics


def churn_model(spark, data_dir):
    return _ws(spark, data_dir).churn_model.metrics


def clv_predictions(spark, data_dir):
    ws = _ws(spark, data_dir)
    return model_plan.clv_predictions(ws.clv_model, ws.training_frame, ws.segments, ws.features)


def churn_predictions(spark, data_dir):
    ws = _ws(spark, data_dir)
    return model_plan.churn_predictions(ws.churn_model, ws.training_frame, ws.segments, ws.features)


def tree_contributions(spark, data_dir):
    """Per-customer, per-input TreeSHAP contributions of both models: log-revenue and log-odds of staying active."""
    ws = _ws(spark, data_dir)
    explained = [model_plan.tree_contributions(model, ws.matrix, spark, ws.scratch, kind).drop("pos")
                 for kind, model in zip(("clv", "churn"), ws.models)]
    return explained[0].union(explained[1])


def answer_request_log(spark, data_dir):
    """Answers to all logged service requests, from the trained models' scores."""
    ws = _ws(spark, data_dir)
    ws.models  # both at once, unless this session has trained them
    scores = clv_predictions(spark, data_dir).select("CustomerID", F.col("predicted_clv_90d").alias("predicted_clv")).join(
        churn_predictions(spark, data_dir).select("CustomerID", "churn_risk"), "CustomerID")
    quadrants = written(strategy.strategy_quadrants(scores))
    priorities = written(strategy.priority_scores(quadrants))
    contributions = written(model_plan.tree_contributions(ws.churn_model, ws.matrix, spark, ws.scratch, "churn"))
    drivers = lambda n: explain.top_churn_drivers(contributions, n)
    records = written(rec_plan.build_records(ws.segments, ws.features, quadrants, priorities, drivers(config.RECORD_DRIVERS),
                                             ws.top_product, ws.cross_sell))
    return serving.answer_request_log(ws.table("service_requests"), records, ws.segments, quadrants, priorities,
                                      drivers(config.RISK_DRIVERS), ws.cross_sell)


def pred_vs_actual(spark, data_dir):
    """Predicted and actual revenue of the test customers on the log scale."""
    ws = _ws(spark, data_dir)
    test = clv_predictions(spark, data_dir).join(ws.split.where("split = 'test'").select("CustomerID"), "CustomerID")
    return ev.pred_vs_actual(test, "actual_revenue_90d", "predicted_clv_90d")


def out_of_time_test(spark, data_dir):
    """Both models trained 90 days earlier than they could be, and tested on what came after."""
    ws, names = _ws(spark, data_dir), modeling.default_feature_names()
    known = ws.customer_sales.where(F.col("InvoiceDate") <= ws.snapshot)

    def rows(sales, snapshot):
        features = written(feat_plan.FeatureBuild(sales, ws.clean.cancellations, snapshot).features())
        matrix = modeling.feature_matrix(modeling.model_table(features, seg_plan.rfm_segments(features)), names)
        return written(matrix.select("CustomerID", array_to_vector("features").alias("vec")).join(
            features.select("CustomerID", "target_revenue_90d", "target_purchased_90d"), "CustomerID"))
    return model_plan.out_of_time_test(rows(known, ws.snapshot - F.make_dt_interval(F.lit(config.TARGET_WINDOW_DAYS))),
                                       rows(ws.customer_sales, ws.snapshot), names)


def current_customer_scores(spark, data_dir):
    """Scores of everyone who has bought by now, by the saved models."""
    ws = _ws(spark, data_dir)
    ws.models  # trained and saved, unless this session has done so
    features = written(feat_plan.FeatureBuild(ws.customer_sales, ws.clean.cancellations, ws.latest).features())
    return scoring.score_customers(spark, f"{ws.scratch}/models", features, written(seg_plan.rfm_segments(features)))


def segment_lists(spark, data_dir):
    """One CSV list of customers per segment, as read back."""
    ws = _ws(spark, data_dir)
    return lists.write_segment_lists(ws.segments, ws.features, _stream_root(spark, "segment-lists") + "/lists")


# Invoice feed -----------------------------------------------------------------

def _feed(spark, data_dir):
    return _ws(spark, data_dir).table("invoice_feed")


def _stream_root(spark, name):
    return stream_plan.scratch_root(ensure_checkpoint_dir(spark), name)


def feed_upsert(spark, data_dir):
    """Apply all feed batches into a fresh current-lines table and return it."""
    root = _stream_root(spark, "feed-upsert")
    return feed_plan.feed_upsert(spark, _feed(spark, data_dir), root).select(
        "Invoice", "line_no", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID",
        "Country", "received_at", "first_received_at", "versions")


def feed_lateness_report(spark, data_dir):
    return feed_plan.feed_lateness_report(_feed(spark, data_dir))


def streaming_daily_revenue(spark, data_dir):
    root = _stream_root(spark, "daily-revenue")
    state = stream_plan.run_stream(
        spark, table_path(data_dir, "invoice_feed"), root,
        {"daily": lambda current, late, days: stream_plan.daily_revenue_from(current, late, days)},
        track_lateness=True)
    return spark.read.parquet(state["tables"]["daily"])


def streaming_clean_feed(spark, data_dir):
    ws = _ws(spark, data_dir)
    modes = clean_plan.modal_descriptions(clean_plan.pre_canonical_sales(ws.lines))
    root = _stream_root(spark, "clean-feed")
    state = stream_plan.run_stream(
        spark, table_path(data_dir, "invoice_feed"), root,
        {"clean": lambda current: stream_plan.clean_feed_lines(current, modes),
         "cancellations": lambda current: stream_plan.feed_cancellations(current)})
    return spark.read.parquet(state["tables"]["clean"])


def streaming_customer_totals(spark, data_dir):
    root = _stream_root(spark, "customer-totals")
    state = stream_plan.run_stream(
        spark, table_path(data_dir, "invoice_feed"), root,
        {"totals": lambda current: stream_plan.customer_totals(current)})
    return spark.read.parquet(state["tables"]["totals"])



def refresh_all(spark, data_dir):
    """Rebuild every table in the session's folder, or go on where a rebuild stopped; one row per step."""
    return refresh.refresh_all(spark, data_dir, f"{_ws(spark, data_dir).scratch}/refresh")


def refresh_status(spark, data_dir):
    """Status and rows of every step of the session's rebuild, which is finished first."""
    refresh_all(spark, data_dir)
    return refresh.refresh_status(spark, data_dir, f"{_ws(spark, data_dir).scratch}/refresh")
