"""One ranked, nested recommendation record per customer, and reports on the records.

A record joins the customer's segment, scores, quadrant, playbook action,
main churn drivers, anchor (top-spend) product and the anchor's cross-sell
list.  The playbook (four rows) and the cross-sell lookup (at most five rows
per frequent product) have size bounds, so they are broadcast; that also
keeps a best-selling anchor shared by many customers from skewing the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import config
from tillroll.functions import round_half_up
from tillroll.plans.basket import cross_sell_lookup
from tillroll.plans.explain import driver_lists
from tillroll.plans.strategy import playbook
from tillroll.plans.models import model_is_readable
from tillroll.sources.tables import table_exists

RECORD_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("strategy_quadrant", T.StringType()),
    T.StructField("priority_score", T.DoubleType()),
    T.StructField("metrics", T.StructType([
        T.StructField("historical_revenue_gbp", T.DoubleType()),
        T.StructField("predicted_clv_90d_gbp", T.DoubleType()),
        T.StructField("churn_risk", T.DoubleType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("order_frequency", T.IntegerType())])),
    T.StructField("action", T.StructType([
        T.StructField("name", T.StringType()), T.StructField("tactic", T.StringType()),
        T.StructField("urgency", T.StringType()), T.StructField("recommended_discount_pct", T.IntegerType()),
        T.StructField("intervention_cost_gbp", T.DoubleType())])),
    T.StructField("churn_drivers", T.ArrayType(T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType()),
        T.StructField("shap_impact", T.DoubleType())]))),
    T.StructField("recommended_products", T.ArrayType(T.StructType([
        T.StructField("code", T.StringType()), T.StructField("description", T.StringType()),
        T.StructField("lift", T.DoubleType())]))),
    T.StructField("anchor_product", T.StructType([
        T.StructField("code", T.StringType()), T.StructField("description", T.StringType())])),
])


def customer_top_product(customer_sales: DataFrame) -> DataFrame:
    """Each customer's highest-spend product (ties: smallest code), with spend and units."""
    per = customer_sales.groupBy("CustomerID", "StockCode").agg(
        F.sum("Revenue").alias("spend"), F.sum("Quantity").cast("long").alias("units"),
        F.min("Description").alias("desc"))
    best = per.groupBy("CustomerID").agg(F.min(F.struct(
        (-F.col("spend")).alias("k"), F.col("StockCode"), F.col("desc"), F.col("spend"), F.col("units"))).alias("b"))
    return best.select("CustomerID", F.col("b.StockCode").alias("top_product_code"),
                       F.col("b.desc").alias("top_product_desc"), F.col("b.spend").alias("top_product_spend"),
                       F.col("b.units").alias("top_product_units"))


def recommendation_coverage(top_product: DataFrame, cross_sell: DataFrame) -> DataFrame:
    products = cross_sell.select(F.col("product_code").alias("top_product_code")).distinct()
    flagged = top_product.join(products.withColumn("_has", F.lit(True)), "top_product_code", "left")
    agg = flagged.agg(F.count(F.lit(1)).alias("customers"),
                      F.count_if(F.coalesce("_has", F.lit(False))).alias("covered"))
    return agg.select("customers", "covered",
                      F.when(F.col("customers") > 0, F.col("covered") * 100.0 / F.col("customers"))
                      .alias("covered_pct"))


def build_records(segments: DataFrame, features: DataFrame, quadrants: DataFrame, priorities: DataFrame,
                  drivers: DataFrame, top_product: DataFrame, cross_sell: DataFrame,
                  products_per_record: int = config.RECORD_PRODUCTS) -> DataFrame:
    """Nested records (RECORD_SCHEMA) for every segmented customer."""
    spark = segments.sparkSession
    book = F.broadcast(playbook(spark).drop("tier"))
    lookup = F.broadcast(cross_sell_lookup(cross_sell).select(
        F.col("product_code").alias("top_product_code"),
        F.slice("recommendations", 1, products_per_record).alias("_recs")))
    base = (segments.select("CustomerID", "segment")
            .join(features.select("CustomerID", "monetary", "recency_days", "frequency"), "CustomerID")
            .join(quadrants.select("CustomerID", "predicted_clv", "churn_risk", "strategy_quadrant"), "CustomerID")
            .join(priorities.select("CustomerID", "raw_priority"), "CustomerID")
            .join(driver_lists(drivers), "CustomerID", "left")
            .join(top_product.select("CustomerID", "top_product_code", "top_product_desc"), "CustomerID", "left")
            .join(lookup, "top_product_code", "left")
            .join(book, "strategy_quadrant", "left"))
    empty_drivers = F.array().cast(RECORD_SCHEMA["churn_drivers"].dataType)
    empty_products = F.array().cast(RECORD_SCHEMA["recommended_products"].dataType)
    return base.select(
        F.col("CustomerID").alias("customer_id"), "segment", "strategy_quadrant",
        round_half_up("raw_priority", 3).alias("priority_score"),
        F.struct(round_half_up("monetary", 2).alias("historical_revenue_gbp"),
                 round_half_up("predicted_clv", 2).alias("predicted_clv_90d_gbp"),
                 round_half_up("churn_risk", 3).alias("churn_risk"),
                 F.col("recency_days").cast("int").alias("recency_days"),
                 F.col("frequency").cast("int").alias("order_frequency")).alias("metrics"),
        F.struct(F.coalesce("action_name", F.lit("")).alias("name"), F.coalesce("tactic", F.lit("")).alias("tactic"),
                 F.coalesce("urgency", F.lit("")).alias("urgency"),
                 F.coalesce("discount_pct", F.lit(0)).alias("recommended_discount_pct"),
                 F.coalesce("intervention_cost_gbp", F.lit(0.0)).alias("intervention_cost_gbp")).alias("action"),
        F.coalesce("churn_drivers", empty_drivers).alias("churn_drivers"),
        F.coalesce(F.transform("_recs", lambda r: F.struct(
            r["code"].alias("code"), r["description"].alias("description"),
            round_half_up(r["lift"], 2).alias("lift"))),
            empty_products).alias("recommended_products"),
        F.when(F.col("top_product_code").isNotNull(), F.struct(
            F.col("top_product_code").alias("code"), F.col("top_product_desc").alias("description")))
        .otherwise(F.lit(None).cast(RECORD_SCHEMA["anchor_product"].dataType)).alias("anchor_product"))


def flat_records(records: DataFrame) -> DataFrame:
    return records.select(
        "customer_id", "segment", "strategy_quadrant", "priority_score",
        F.col("metrics.historical_revenue_gbp").alias("historical_revenue_gbp"),
        F.col("metrics.predicted_clv_90d_gbp").alias("predicted_clv_90d_gbp"),
        F.col("metrics.churn_risk").alias("churn_risk"), F.col("metrics.recency_days").alias("recency_days"),
        F.col("metrics.order_frequency").alias("order_frequency"), F.col("action.name").alias("action_name"),
        F.col("action.urgency").alias("urgency"), F.col("action.recommended_discount_pct").alias("discount_pct"),
        F.col("action.intervention_cost_gbp").alias("intervention_cost_gbp"),
        F.transform("churn_drivers", lambda d: d["feature"]).alias("drivers"),
        F.transform("recommended_products", lambda p: p["code"]).alias("recommended_codes"),
        F.col("anchor_product.code").alias("anchor_code"))


def write_records(records: DataFrame, out_dir: str) -> dict[str, str]:
    """Nested table, JSON lines (one record per line, priority descending) and flat table."""
    paths = {"records": f"{out_dir}/recommendations", "jsonl": f"{out_dir}/recommendations_jsonl",
             "flat": f"{out_dir}/recommendations_flat"}
    order = [F.desc("priority_score"), F.asc("customer_id")]
    records.write.mode("overwrite").parquet(paths["records"])
    records.orderBy(*order).select(F.to_json(F.struct(*records.columns)).alias("value")) \
        .write.mode("overwrite").text(paths["jsonl"])
    flat_records(records).orderBy(*order).write.mode("overwrite").parquet(paths["flat"])
    return paths


def top_record(flat: DataFrame) -> DataFrame:
    return flat.orderBy(F.desc("priority_score"), F.asc("customer_id")).limit(1).select(
        "customer_id", "strategy_quadrant", "priority_score")


def priority_table(flat: DataFrame, n: int = 10) -> DataFrame:
    top = flat.orderBy(F.desc("priority_score"), F.asc("customer_id")).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("priority_score"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "customer_id", "segment",
                      "strategy_quadrant", "predicted_clv_90d_gbp", "churn_risk", "action_name", "priority_score")


VALIDATION_CHECKS = ("customer_id_null", "churn_risk_out_of_range", "clv_negative", "quadrant_unknown",
                     "action_missing", "drivers_over_3", "products_over_3", "anchor_without_code_with_products")


def validate_records(flat: DataFrame) -> DataFrame:
    risk = F.col("churn_risk")
    checks = {
        "customer_id_null": F.col("customer_id").isNull(),
        "churn_risk_out_of_range": risk.isNull() | (risk < 0) | (risk > 1),
        "clv_negative": F.col("predicted_clv_90d_gbp") < 0,
        "quadrant_unknown": F.col("strategy_quadrant").isNull() | ~F.col("strategy_quadrant").isin(*config.QUADRANTS),
        "action_missing": F.col("action_name").isNull() | (F.col("action_name") == ""),
        "drivers_over_3": F.size("drivers") > config.RECORD_DRIVERS,
        "products_over_3": F.size("recommended_codes") > config.RECORD_PRODUCTS,
        "anchor_without_code_with_products": (F.size("recommended_codes") > 0) & F.col("anchor_code").isNull(),
    }
    agg = flat.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    return agg.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, violations)").select(
        "check_name", F.col("violations").cast("long"))


def example_report(records: DataFrame) -> DataFrame:
    """One example per quadrant (with product recommendations preferred) as a markdown section.

    The pick is a min over a struct per quadrant, a partial aggregation, so a
    large quadrant never gathers in one task.
    """
    pick = records.groupBy("strategy_quadrant").agg(F.min(F.struct(
        (F.size("recommended_products") == 0).alias("_no_recs"), (-F.col("priority_score")).alias("_p"),
        F.col("customer_id").alias("_id"), *[F.col(c) for c in records.columns if c not in (
            "strategy_quadrant",)])).alias("r"))
    r = "r"
    drivers = F.array_join(F.transform(f"{r}.churn_drivers", lambda d: F.format_string(
        "- %s = %.2f (impact %.3f)", d["feature"], d["value"], d["shap_impact"])), "\n")
    products = F.array_join(F.transform(f"{r}.recommended_products", lambda p: F.format_string(
        "- %s %s (lift %.2f)", p["code"], p["description"], p["lift"])), "\n")
    md = F.concat_ws(
        "\n",
        F.format_string("## %s", F.col("strategy_quadrant")),
        F.format_string("Customer %s, segment %s, priority %.3f", F.col(f"{r}.customer_id"), F.col(f"{r}.segment"),
                        F.col(f"{r}.priority_score")),
        F.format_string("Revenue to date GBP %.2f; predicted 90-day CLV GBP %.2f; churn risk %.3f",
                        F.col(f"{r}.metrics.historical_revenue_gbp"), F.col(f"{r}.metrics.predicted_clv_90d_gbp"),
                        F.col(f"{r}.metrics.churn_risk")),
        F.format_string("Action: %s (%s urgency, %d%% discount): %s", F.col(f"{r}.action.name"),
                        F.col(f"{r}.action.urgency"), F.col(f"{r}.action.recommended_discount_pct"),
                        F.col(f"{r}.action.tactic")),
        F.lit("Churn drivers:"), drivers,
        F.format_string("Anchor product: %s", F.coalesce(F.col(f"{r}.anchor_product.description"), F.lit("none"))),
        F.lit("Recommended products:"), products)
    return pick.select("strategy_quadrant", F.col(f"{r}.customer_id").alias("customer_id"),
                       md.alias("markdown")).orderBy("strategy_quadrant")


def health_status(spark, records_path: str, model_paths: list[str]) -> DataFrame:
    """'ok' when the records table exists and is non-empty; whether every saved model can be loaded."""
    n = 0
    if table_exists(spark, records_path):
        n = spark.read.parquet(records_path).count()
    models = bool(model_paths) and all(model_is_readable(spark, p) for p in model_paths)
    return spark.createDataFrame([("ok" if n > 0 else "unavailable", n, models)],
                                 "status string, n_customers bigint, models_loaded boolean")
