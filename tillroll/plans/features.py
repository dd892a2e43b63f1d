"""Point-in-time customer features and forward-looking targets.

Features use only customer sales up to the snapshot S (default: latest
invoice time minus the 90-day target window); targets use the sales after S.
Distinct counts are taken on pre-aggregated grains (customer x invoice,
customer x product, customer x month, customer x country) so the big line
table is shuffled once per grain with map-side combining, and never expanded
per distinct aggregate.  The per-customer median and the gaps between orders
come from range-partitioned orderings, so a wholesale account holding a large
share of all orders is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions import day_diff
from tillroll.operators.ordering import exact_quantiles, previous_in_group
from tillroll.session import shuffle_partitions
from tillroll.sources.tables import written

RFM_COLUMNS = ["frequency", "monetary", "total_units", "total_line_items", "recency_days",
               "tenure_days", "customer_age_days"]
ORDER_COLUMNS = ["avg_order_value", "median_order_value", "std_order_value", "max_order_value",
                 "avg_basket_size", "avg_distinct_products_per_order"]
CADENCE_COLUMNS = ["avg_days_between_orders", "std_days_between_orders", "max_days_between_orders"]
MIX_COLUMNS = ["unique_products", "product_diversity"]
TREND_COLUMNS = ["revenue_last_30d", "orders_last_30d", "revenue_last_60d", "orders_last_60d",
                 "revenue_last_90d", "orders_last_90d", "revenue_prior_30d", "orders_prior_30d",
                 "revenue_trend_ratio", "months_active"]
GEO_COLUMNS = ["primary_country", "is_uk"]
RETURN_COLUMNS = ["return_count", "return_value", "return_rate"]
FEATURE_COLUMNS = (RFM_COLUMNS + ORDER_COLUMNS + CADENCE_COLUMNS + MIX_COLUMNS + TREND_COLUMNS
                   + GEO_COLUMNS + RETURN_COLUMNS + ["is_one_time_customer"])
CUSTOMER_FEATURE_COLUMNS = ["CustomerID"] + FEATURE_COLUMNS + list(config.TARGET_COLUMNS)
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c != "primary_country"]


def snapshot_date(customer_sales: DataFrame, window_days: int = config.TARGET_WINDOW_DAYS) -> Column:
    """Default snapshot: latest invoice time minus the target window (a scalar subquery)."""
    return customer_sales.agg(
        F.max("InvoiceDate") - F.make_dt_interval(F.lit(window_days))).scalar()


def data_max_date(customer_sales: DataFrame) -> Column:
    return customer_sales.agg(F.max("InvoiceDate")).scalar()


def _days_before(snapshot: Column, days: int) -> Column:
    return snapshot - F.make_dt_interval(F.lit(days))


def feature_rows(customer_sales: DataFrame, snapshot: Column) -> DataFrame:
    return customer_sales.where(F.col("InvoiceDate") <= snapshot)


def order_grain(rows: DataFrame, snapshot: Column) -> DataFrame:
    """One row per (customer, invoice) with value, units, products, date and window parts.

    The lines are exchanged first and once.  Hardly any of them merge before the
    exchange, so a task would only hold sums for each line of its file.
    """
    ts = F.col("InvoiceDate")
    windows = {f"last_{n}d": ts > _days_before(snapshot, n) for n in config.TREND_WINDOWS}
    windows["prior_30d"] = (ts > _days_before(snapshot, 60)) & (ts <= _days_before(snapshot, 30))
    aggs = [F.sum("Revenue").alias("order_value"), F.sum("Quantity").alias("order_units"),
            F.count_distinct("StockCode").alias("order_products"),
            F.min("InvoiceDate").alias("order_date"), F.max("InvoiceDate").alias("order_last"),
            F.count(F.lit(1)).alias("order_lines")]
    for name, cond in windows.items():
        aggs.append(F.sum(F.when(cond, F.col("Revenue"))).alias(f"rev_{name}"))
        aggs.append(F.max(cond).alias(f"in_{name}"))
    lines = rows.select("CustomerID", "Invoice", "StockCode", "Quantity", "InvoiceDate", "Revenue")
    return lines.repartition(shuffle_partitions(rows.sparkSession), "CustomerID", "Invoice").groupBy("CustomerID", "Invoice").agg(*aggs)


def rfm_features(rows: DataFrame, snapshot: Column, orders: DataFrame | None = None) -> DataFrame:
    """Recency, frequency, monetary, tenure, product mix and active months per customer."""
    orders = orders if orders is not None else order_grain(rows, snapshot)
    base = orders.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("order_value").alias("monetary"),
        F.sum("order_units").cast("long").alias("total_units"),
        F.sum("order_lines").cast("long").alias("total_line_items"),
        F.min("order_date").alias("_first"), F.max("order_last").alias("_last"))
    products = (rows.groupBy("CustomerID", "StockCode").agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("unique_products")))
    months = (rows.groupBy("CustomerID", F.trunc(F.to_date("InvoiceDate"), "month").alias("_m"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("months_active")))
    out = base.join(products, "CustomerID").join(months, "CustomerID")
    return out.select(
        "CustomerID", "frequency", "monetary", "total_units", "total_line_items",
        day_diff(snapshot, "_last").alias("recency_days"),
        day_diff("_last", "_first").alias("tenure_days"),
        day_diff(snapshot, "_first").alias("customer_age_days"),
        "unique_products",
        (F.col("unique_products") / F.greatest(F.col("total_line_items"), F.lit(1))).alias("product_diversity"),
        "months_active")


def order_features(orders: DataFrame, recency: DataFrame) -> DataFrame:
    """Order value, basket and cadence statistics; single-order gaps fall back to recency."""
    stats = orders.groupBy("CustomerID").agg(
        F.avg("order_value").alias("avg_order_value"),
        F.stddev_samp("order_value").alias("std_order_value"),
        F.max("order_value").alias("max_order_value"),
        F.avg("order_units").alias("avg_basket_size"),
        F.avg("order_products").alias("avg_distinct_products_per_order"))
    median = exact_quantiles(orders, "order_value", [0.5], group_by=["CustomerID"],
                             out="median_order_value").drop("p")
    gaps = previous_in_group(orders.select("CustomerID", "Invoice", "order_date"),
                             ["CustomerID"], ["order_date", "Invoice"], ["order_date"])
    cadence = (gaps.withColumn("_gap", day_diff("order_date", "prev_order_date"))
               .groupBy("CustomerID").agg(
                   F.avg("_gap").alias("avg_days_between_orders"),
                   F.stddev_samp("_gap").alias("std_days_between_orders"),
                   F.max("_gap").cast("double").alias("max_days_between_orders")))
    out = (stats.join(median, "CustomerID").join(cadence, "CustomerID")
           .join(recency.select("CustomerID", "recency_days"), "CustomerID"))
    rec = F.col("recency_days").cast("double")
    return out.select(
        "CustomerID", "avg_order_value", "median_order_value",
        F.coalesce("std_order_value", F.lit(0.0)).alias("std_order_value"),
        "max_order_value", "avg_basket_size", "avg_distinct_products_per_order",
        F.coalesce("avg_days_between_orders", rec).alias("avg_days_between_orders"),
        F.coalesce("std_days_between_orders", F.lit(0.0)).alias("std_days_between_orders"),
        F.coalesce("max_days_between_orders", rec).alias("max_days_between_orders"))


def trend_features(orders: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Revenue and orders in trailing windows, in one conditional aggregation."""
    aggs = []
    for name in [f"last_{n}d" for n in config.TREND_WINDOWS] + ["prior_30d"]:
        aggs.append(F.coalesce(F.sum(f"rev_{name}"), F.lit(0.0)).alias(f"revenue_{name}"))
        aggs.append(F.count_if(F.coalesce(f"in_{name}", F.lit(False))).alias(f"orders_{name}"))
    out = orders.groupBy("CustomerID").agg(*aggs).withColumn(
        "revenue_trend_ratio",
        F.col("revenue_last_30d") / (F.col("revenue_prior_30d") + config.RATIO_EPSILON))
    if months is not None:
        out = out.join(months.select("CustomerID", "months_active"), "CustomerID")
    return out


def geography_features(rows: DataFrame) -> DataFrame:
    """Most frequent country per customer; ties go to the smallest name."""
    counts = rows.groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("CustomerID").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("Country").alias("c"))).alias("_b"))
    return best.select("CustomerID", F.col("_b.c").alias("primary_country"),
                       (F.col("_b.c") == config.HOME_COUNTRY).cast("int").alias("is_uk"))


def return_features(cancellations: DataFrame, customers: DataFrame, snapshot: Column) -> DataFrame:
    """Cancelled invoices and value up to the snapshot; customers without any get zeros."""
    canc = cancellations.where((F.col("InvoiceDate") <= snapshot) & F.col("CustomerID").isNotNull())
    returns = canc.groupBy("CustomerID").agg(
        F.count_distinct("Invoice").alias("_count"),
        F.sum(F.abs(F.col("Quantity")).cast("double") * F.abs(F.col("Price"))).alias("_value"))
    out = customers.select("CustomerID", "monetary").join(returns, "CustomerID", "left")
    value = F.coalesce("_value", F.lit(0.0))
    return out.select("CustomerID", F.coalesce("_count", F.lit(0)).cast("long").alias("return_count"),
                      value.alias("return_value"),
                      (value / (F.col("monetary") + config.RATIO_EPSILON)).alias("return_rate"))


def targets(customer_sales: DataFrame, customers: DataFrame, snapshot: Column) -> DataFrame:
    """Revenue, orders and repurchase flag after the snapshot for the snapshot's customers."""
    after = customer_sales.where(F.col("InvoiceDate") > snapshot)
    per = after.groupBy("CustomerID", "Invoice").agg(F.sum("Revenue").alias("_v")).groupBy(
        "CustomerID").agg(F.sum("_v").alias("_rev"), F.count(F.lit(1)).alias("_orders"))
    out = customers.select("CustomerID").join(per, "CustomerID", "left")
    orders = F.coalesce("_orders", F.lit(0)).cast("long")
    return out.select("CustomerID", F.coalesce("_rev", F.lit(0.0)).alias("target_revenue_90d"),
                      orders.alias("target_orders_90d"),
                      (orders > 0).cast("int").alias("target_purchased_90d"))


class FeatureBuild:
    """Lazily built pieces of the feature snapshot over one set of clean tables."""

    def __init__(self, customer_sales: DataFrame, cancellations: DataFrame,
                 snapshot: Column | None = None):
        self.customer_sales = customer_sales
        self.cancellations = cancellations
        self.snapshot = snapshot if snapshot is not None else snapshot_date(customer_sales)
        self.rows = feature_rows(customer_sales, self.snapshot)
        self.orders = order_grain(self.rows, self.snapshot)

    def rfm(self) -> DataFrame:
        return rfm_features(self.rows, self.snapshot, self.orders)

    def order(self) -> DataFrame:
        return order_features(self.orders, self.rfm())

    def trend(self) -> DataFrame:
        return trend_features(self.orders)

    def geo_returns(self) -> DataFrame:
        rfm = self.rfm()
        return geography_features(self.rows).join(
            return_features(self.cancellations, rfm, self.snapshot), "CustomerID")

    def targets(self) -> DataFrame:
        return targets(self.customer_sales, self.rfm(), self.snapshot)

    def features(self) -> DataFrame:
        """The full 38-column snapshot: id, 34 features, three targets.

        Orders and the parts that others build on are written, so that they are
        worked out once and no task sorts for all joins at the same time.
        """
        orders = written(self.orders)
        rfm = written(rfm_features(self.rows, self.snapshot, orders))
        out = (rfm.join(written(order_features(orders, rfm)), "CustomerID")
               .join(trend_features(orders), "CustomerID")
               .join(geography_features(self.rows), "CustomerID")
               .join(return_features(self.cancellations, rfm, self.snapshot), "CustomerID")
               .join(targets(self.customer_sales, rfm, self.snapshot), "CustomerID")
               .withColumn("is_one_time_customer", (F.col("frequency") == 1).cast("int")))
        return out.select(*CUSTOMER_FEATURE_COLUMNS)


def snapshot_metadata(features: DataFrame, snapshot: Column, max_date: Column) -> DataFrame:
    fmt = "yyyy-MM-dd'T'HH:mm:ss"
    return features.agg(F.count(F.lit(1)).alias("n_customers")).select(
        F.date_format(snapshot, fmt).alias("snapshot_date"),
        F.date_format(max_date, fmt).alias("data_max_date"),
        F.lit(config.TARGET_WINDOW_DAYS).alias("target_window_days"),
        "n_customers", F.lit(len(FEATURE_COLUMNS)).alias("n_features"),
        F.array(*[F.lit(c) for c in config.TARGET_COLUMNS]).alias("target_columns"),
        F.lit("CustomerID").alias("id_column"))


def temporal_split_summary(customer_sales: DataFrame, snapshot: Column) -> DataFrame:
    before = F.col("InvoiceDate") <= snapshot
    per = customer_sales.groupBy("CustomerID").agg(
        F.count_if(before).alias("_f"), F.count_if(~before).alias("_t"))
    rows = customer_sales.agg(F.max("InvoiceDate").alias("data_max"),
                              F.count_if(before).alias("feature_rows"),
                              F.count_if(~before).alias("target_rows"))
    cust = per.agg(F.count_if(F.col("_f") > 0).alias("feature_customers"),
                   F.count_if(F.col("_t") > 0).alias("target_customers"),
                   F.count_if((F.col("_f") > 0) & (F.col("_t") > 0)).alias("overlap_customers"))
    return rows.select(
        snapshot.alias("snapshot"), "data_max", "feature_rows", "target_rows",
        cust.select("feature_customers").scalar().alias("feature_customers"),
        cust.select("target_customers").scalar().alias("target_customers"),
        cust.select("overlap_customers").scalar().alias("overlap_customers"))


def target_distribution(features: DataFrame) -> DataFrame:
    median = exact_quantiles(features, "target_revenue_90d", [0.5]).select("quantile").scalar()
    agg = features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("target_purchased_90d") == 1).alias("purchased"),
        F.count_if(F.col("target_revenue_90d") == 0).alias("_zero"),
        F.avg("target_revenue_90d").alias("mean_revenue"),
        F.max("target_revenue_90d").alias("max_revenue"))
    n = F.col("customers")
    return agg.select(
        "customers", "purchased", F.try_divide(F.col("purchased") * 100.0, n).alias("purchased_pct"),
        (n - F.col("purchased")).alias("churned"),
        F.try_divide((n - F.col("purchased")) * 100.0, n).alias("churned_pct"),
        F.try_divide(F.col("_zero") * 100.0, n).alias("zero_revenue_pct"),
        "mean_revenue", median.alias("median_revenue"), "max_revenue")


def target_correlations(features: DataFrame, target: str = "target_purchased_90d",
                        k: int = 15) -> DataFrame:
    """Pearson correlation of every numeric feature with the target; top k by |r|."""
    y = F.col(target).cast("double")
    corrs = features.agg(*[F.corr(F.col(c).cast("double"), y).alias(c) for c in NUMERIC_FEATURES])
    stack = ", ".join(f"'{c}', `{c}`" for c in NUMERIC_FEATURES)
    long = corrs.selectExpr(f"stack({len(NUMERIC_FEATURES)}, {stack}) AS (feature, correlation)")
    long = long.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))
    top = long.orderBy(F.desc_nulls_last(F.abs("correlation")), "feature").limit(k)
    w = Window.orderBy(F.desc_nulls_last(F.abs("correlation")), "feature")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "correlation")


RECENCY_BANDS = ((1, "(0,7]", 0, 7), (2, "(7,14]", 7, 14), (3, "(14,30]", 14, 30),
                 (4, "(30,60]", 30, 60), (5, "(60,90]", 60, 90), (6, "(90,180]", 90, 180),
                 (7, "(180,365]", 180, 365), (8, "(365,9999]", 365, 9999))


def repurchase_by_recency(features: DataFrame) -> DataFrame:
    r = F.col("recency_days")
    band = None
    for order, _, lo, hi in RECENCY_BANDS:
        cond = (r > lo) & (r <= hi)
        band = F.when(cond, order) if band is None else band.when(cond, order)
    per = (features.withColumn("band_order", band).where(F.col("band_order").isNotNull())
           .groupBy("band_order").agg(F.count(F.lit(1)).alias("customers"),
                                      F.avg("target_purchased_90d").alias("repurchase_rate")))
    names = features.sparkSession.createDataFrame(
        [(o, b) for o, b, _, _ in RECENCY_BANDS], "band_order int, band string")
    return names.join(per, "band_order").select("band_order", "band", "customers", "repurchase_rate")
