"""CLV x churn-risk strategy matrix, playbook and contact priority.

Inputs are per-customer scores (predicted 90-day CLV and churn risk) from the
trained models or any other scorer.  Thresholds and min/max scaling are
scalar subqueries; quadrant-level reports aggregate to four rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions import round_half_up
from tillroll.operators.ordering import exact_quantiles, with_global_order


def quadrant_label(high_value: Column, high_risk: Column) -> Column:
    return (F.when(high_value & ~high_risk, config.QUADRANT_VIP)
             .when(high_value & high_risk, config.QUADRANT_WIN_BACK)
             .when(~high_value & ~high_risk, config.QUADRANT_UPSELL)
             .otherwise(config.QUADRANT_LOW))


def strategy_quadrants(scores: DataFrame, clv: str = "predicted_clv", risk: str = "churn_risk") -> DataFrame:
    """Quadrant per customer; CLV threshold = exact median of predicted CLV (inclusive edges)."""
    threshold = exact_quantiles(scores, clv, [0.5]).select("quantile").scalar()
    return scores.select(
        "CustomerID", F.col(clv).alias("predicted_clv"), F.col(risk).alias("churn_risk"),
        threshold.alias("clv_threshold"),
        quadrant_label(F.col(clv) >= threshold, F.col(risk) >= config.CHURN_RISK_THRESHOLD)
        .alias("strategy_quadrant"))


def playbook(spark) -> DataFrame:
    """Four-row action table (a fixed dimension, broadcast in joins)."""
    return spark.createDataFrame(
        [(q, a, t, d, u, float(c), config.QUADRANT_PRIORITY[q])
         for q, (a, t, d, u, c) in config.ACTION_PLAYBOOK.items()],
        "strategy_quadrant string, action_name string, tactic string, discount_pct int, "
        "urgency string, intervention_cost_gbp double, tier int")


def priority_scores(quadrants: DataFrame) -> DataFrame:
    """raw = tier * 10000 + risk * CLV - cost; also min-max scaled to 0..1 (3 places)."""
    book = F.broadcast(playbook(quadrants.sparkSession).select(
        "strategy_quadrant", "tier", "intervention_cost_gbp"))
    scored = (quadrants.join(book, "strategy_quadrant", "left")
              .withColumn("tier", F.coalesce("tier", F.lit(0)))
              .withColumn("intervention_cost", F.coalesce("intervention_cost_gbp", F.lit(0.0)))
              .withColumn("expected_value", F.col("churn_risk") * F.col("predicted_clv") - F.col("intervention_cost"))
              .withColumn("raw_priority", F.col("tier") * 10000 + F.col("expected_value")))
    lo = scored.agg(F.min("raw_priority")).scalar()
    hi = scored.agg(F.max("raw_priority")).scalar()
    norm = F.when(hi != lo, round_half_up((F.col("raw_priority") - lo) / (hi - lo), 3))
    return scored.select("CustomerID", "strategy_quadrant", F.col("tier").cast("int"),
                         "intervention_cost", "expected_value", "raw_priority", norm.alias("priority_norm"))


def quadrant_summary(quadrants: DataFrame) -> DataFrame:
    per = quadrants.groupBy("strategy_quadrant").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("predicted_clv").alias("_clv"),
        F.avg("churn_risk").alias("_risk"), F.sum("predicted_clv").alias("_rev"))
    every = Window.partitionBy()
    return per.select(
        "strategy_quadrant", "customers", round_half_up("_clv", 2).alias("avg_clv"),
        round_half_up("_risk", 2).alias("avg_risk"), round_half_up("_rev", 2).alias("total_expected_revenue"),
        round_half_up(F.col("customers") * 100.0 / F.sum("customers").over(every), 1).alias("pct_customers"),
        round_half_up(F.try_divide(F.col("_rev") * 100.0, F.sum("_rev").over(every)), 1).alias("pct_revenue"))


def strategy_points(quadrants: DataFrame) -> DataFrame:
    sizes = quadrants.groupBy("strategy_quadrant").agg(F.count(F.lit(1)).alias("quadrant_size"))
    return quadrants.join(F.broadcast(sizes), "strategy_quadrant").select(
        "CustomerID", "churn_risk", F.log1p("predicted_clv").alias("log_clv"), "strategy_quadrant",
        "quadrant_size")


def clv_by_segment(segments: DataFrame, quadrants: DataFrame) -> DataFrame:
    return (segments.select("CustomerID", "segment").join(quadrants, "CustomerID")
            .groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                    F.avg("predicted_clv").alias("avg_predicted_clv"),
                                    F.sum("predicted_clv").alias("total_predicted_clv")))


def churn_by_segment(segments: DataFrame, quadrants: DataFrame, features: DataFrame) -> DataFrame:
    joined = (segments.select("CustomerID", "segment").join(quadrants, "CustomerID")
              .join(features.select("CustomerID", "target_purchased_90d"), "CustomerID"))
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_risk").alias("avg_churn_risk"),
        (F.avg((F.col("churn_risk") > 0.5).cast("double")) * 100).alias("pct_flagged"),
        (F.avg((F.col("target_purchased_90d") == 0).cast("double")) * 100).alias("actual_churn_pct"))


def high_risk_high_value(quadrants: DataFrame, features: DataFrame, segments: DataFrame,
                         min_risk: float = 0.7, min_monetary: float = 1000.0) -> DataFrame:
    joined = (quadrants.select("CustomerID", "churn_risk")
              .join(features.select("CustomerID", "monetary"), "CustomerID")
              .where((F.col("churn_risk") > min_risk) & (F.col("monetary") > min_monetary))
              .join(segments.select("CustomerID", "segment"), "CustomerID"))
    return with_global_order(joined, [F.desc("monetary"), F.asc("CustomerID")]).select(
        "CustomerID", "position", "churn_risk", "monetary", "segment")


def intervention_summary(priorities: DataFrame, quadrants: DataFrame) -> DataFrame:
    joined = priorities.join(quadrants.select("CustomerID", "predicted_clv"), "CustomerID")
    per = joined.groupBy("strategy_quadrant").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("predicted_clv").alias("predicted_revenue"),
        F.sum("intervention_cost").alias("total_cost"), F.avg("priority_norm").alias("avg_priority"))
    return per.withColumn("pct_predicted_revenue", F.try_divide(
        F.col("predicted_revenue") * 100.0, F.sum("predicted_revenue").over(Window.partitionBy())))
