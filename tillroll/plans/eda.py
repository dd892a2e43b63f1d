"""Profiling of raw invoice lines and valid sales.

These jobs describe the raw export (size, nulls, suspicious values, odd
codes) and the shape of valid sales over time, countries, customers and
invoices.  Each is a single aggregation or a bounded post-processing of one;
rankings over customers use the range-partitioned ordering operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import day_diff, round_half_up
from tillroll.operators.ordering import exact_quantiles, with_global_order
from tillroll.plans.clean import (
    admin_description_ok, drop_non_positive, drop_non_product_codes, is_cancellation, normalized_description,
    positive_values, product_code_ok, split_cancellations, valid_sales_filter,
)
from tillroll.sources.tables import INVOICE_COLUMNS, written

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def valid_sales(lines: DataFrame) -> DataFrame:
    """Not cancelled, positive quantity and price; revenue = quantity x price."""
    return (lines.where(valid_sales_filter())
                 .withColumn("revenue", F.col("Quantity").cast("double") * F.col("Price")))


def dataset_overview(lines: DataFrame) -> DataFrame:
    agg = lines.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("InvoiceDate").alias("min_date"), F.max("InvoiceDate").alias("max_date"),
        F.count_distinct("Invoice").alias("n_invoices"),
        F.count_distinct("CustomerID").alias("n_customers"),
        F.count_distinct("StockCode").alias("n_products"),
        F.count_distinct("Country").alias("n_countries"))
    return agg.select(
        "n_rows", F.lit(len(INVOICE_COLUMNS)).alias("n_columns"), "min_date", "max_date",
        day_diff("max_date", "min_date").alias("span_days"),
        "n_invoices", "n_customers", "n_products", "n_countries")


def missing_report(lines: DataFrame) -> DataFrame:
    agg = lines.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in INVOICE_COLUMNS])
    stack = ", ".join(f"'{c}', `{c}`" for c in INVOICE_COLUMNS)
    long = agg.selectExpr("_rows", f"stack({len(INVOICE_COLUMNS)}, {stack}) AS (column_name, null_count)")
    return (long.select("column_name", F.col("null_count").cast("long"),
                        round_half_up(F.try_divide(F.col("null_count") * 100.0, F.col("_rows")), 2)
                        .alias("null_pct"))
                .orderBy(F.desc("null_count"), "column_name"))


def cancellation_summary(lines: DataFrame) -> DataFrame:
    cancel = is_cancellation()
    agg = lines.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(~cancel).alias("r0"), F.count_distinct(F.when(~cancel, F.col("Invoice"))).alias("i0"),
        F.coalesce(F.sum(F.when(~cancel, F.col("Quantity"))), F.lit(0)).alias("q0"),
        F.count_if(cancel).alias("r1"), F.count_distinct(F.when(cancel, F.col("Invoice"))).alias("i1"),
        F.coalesce(F.sum(F.when(cancel, F.col("Quantity"))), F.lit(0)).alias("q1"))
    long = agg.selectExpr("_all", "stack(2, false, r0, i0, q0, true, r1, i1, q1) "
                                  "AS (is_cancellation, rows, invoices, total_quantity)")
    return long.select(
        "is_cancellation", F.col("rows").cast("long"), F.col("invoices").cast("long"),
        F.col("total_quantity").cast("long"),
        round_half_up(F.try_divide(F.col("rows") * 100.0, F.col("_all")), 2).alias("share_pct"))


def describe_columns(df: DataFrame, columns: list[str], name_col: str = "column_name") -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear), max per column."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS ({name_col}, value)")
    stats = long.groupBy(name_col).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = (exact_quantiles(long, "value", [0.25, 0.5, 0.75], group_by=[name_col])
                 .groupBy(name_col).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile")))
    quartiles = quartiles.toDF(name_col, "p25", "p50", "p75")
    return (stats.join(quartiles, name_col, "left")
                 .select(name_col, "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def describe_numeric(lines: DataFrame) -> DataFrame:
    return describe_columns(lines, ["Quantity", "Price"])


def suspicious_counts(lines: DataFrame) -> DataFrame:
    q, p = F.col("Quantity"), F.col("Price")
    return lines.agg(
        F.count_if(q == 0).alias("qty_zero"), F.count_if(q < 0).alias("qty_negative"),
        F.count_if(q > 1000).alias("qty_over_1000"), F.count_if(p == 0).alias("price_zero"),
        F.count_if(p > 100).alias("price_over_100"), F.count_if(p < 0).alias("price_negative"))


def top_quantity_outliers(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n largest quantities (distributed top-k, then numbering of n rows)."""
    order = [F.desc("Quantity"), F.asc("Invoice"), F.asc("StockCode"),
             F.asc_nulls_last("Description"), F.asc("Price"), F.asc_nulls_last("CustomerID")]
    cols = ["Invoice", "StockCode", "Description", "Quantity", "Price", "CustomerID", "Country"]
    top = lines.select(*cols).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *cols)


def zero_price_descriptions(lines: DataFrame, k: int = 20) -> DataFrame:
    counts = lines.where(F.col("Price") == 0).groupBy("Description").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc_nulls_first("Description")).limit(k)


def smallest_distinct(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Per key the k smallest distinct non-null values, ascending, without collecting groups."""
    distinct = df.where(F.col(value).isNotNull()).select(key, value).distinct()
    picked = None
    remaining = distinct
    for i in range(k):
        m = remaining.groupBy(key).agg(F.min(value).alias(f"_v{i}"))
        picked = m if picked is None else picked.join(m, key, "left")
        remaining = remaining.join(m, key).where(F.col(value) > F.col(f"_v{i}")).select(key, value)
    return picked.select(key, F.filter(F.array(*[F.col(f"_v{i}") for i in range(k)]),
                                       lambda x: x.isNotNull()).alias(f"{value}_smallest"))


def nonnumeric_code_profile(lines: DataFrame) -> DataFrame:
    odd = lines.where(~F.col("StockCode").rlike("^[0-9]"))
    stats = odd.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("rows"), F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"), F.min("Quantity").alias("min_quantity"),
        F.max("Quantity").alias("max_quantity"))
    descs = smallest_distinct(odd, "StockCode", "Description", 2)
    return (stats.join(descs, "StockCode", "left")
                 .select("StockCode", "rows",
                         F.coalesce("Description_smallest", F.array().cast("array<string>")).alias("descriptions"),
                         "min_price", "max_price", "min_quantity", "max_quantity"))


def survives_row_filters():
    """Row survives every cleaning filter before canonicalisation."""
    return (~is_cancellation() & product_code_ok() & F.coalesce(positive_values(), F.lit(False))
            & admin_description_ok(normalized_description()))


def prefix_profile(lines: DataFrame, prefix: str = "DCGS") -> DataFrame:
    fam = lines.where(F.col("StockCode").startswith(prefix))
    stats = fam.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("rows"), F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"), F.sum("Quantity").cast("long").alias("total_quantity"),
        F.count_if(survives_row_filters()).alias("clean_rows"))
    # The full sorted list of distinct texts per code is the requested output.
    descs = (fam.where(F.col("Description").isNotNull()).select("StockCode", "Description").distinct()
             .groupBy("StockCode").agg(F.array_sort(F.collect_list("Description")).alias("_d")))
    return (stats.join(descs, "StockCode", "left")
                 .select("StockCode", "rows", "first_date", "last_date",
                         F.coalesce("_d", F.array(F.lit("<all null>"))).alias("descriptions"),
                         "total_quantity", "clean_rows"))


def seeded_sample(lines: DataFrame, prefix: str = "DCGS", n: int = 20, seed: int = 42) -> DataFrame:
    """Repeatable sample of n surviving lines of a code family.

    Rows are ordered by a seeded hash of their content, which, unlike
    ``rand``, does not depend on partitioning; a distributed top-n picks them.
    """
    fam = lines.where(F.col("StockCode").startswith(prefix) & survives_row_filters())
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in INVOICE_COLUMNS])
    return (fam.withColumn("sample_key", key)
               .orderBy("sample_key", *INVOICE_COLUMNS).limit(n))


def daily_revenue(lines: DataFrame) -> DataFrame:
    return (valid_sales(lines).groupBy(F.to_date("InvoiceDate").alias("date"))
            .agg(F.sum("revenue").alias("revenue"), F.count_distinct("Invoice").alias("invoices")))


def rolling_30day_revenue(lines: DataFrame, window_rows: int = 30) -> DataFrame:
    """Trading-day rolling mean: one row per day with sales (a calendar-bounded table)."""
    daily = daily_revenue(lines).select("date", "revenue")
    w = Window.orderBy("date").rowsBetween(-(window_rows - 1), 0)
    return daily.select(
        "date", "revenue",
        F.when(F.count(F.lit(1)).over(w) == window_rows, F.avg("revenue").over(w)).alias("rolling_mean"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    return (valid_sales(lines)
            .groupBy(F.trunc(F.to_date("InvoiceDate"), "month").alias("month"))
            .agg(F.sum("revenue").alias("revenue"), F.count_distinct("Invoice").alias("invoices"),
                 F.count_distinct("CustomerID").alias("customers")))


def weekday_revenue(lines: DataFrame) -> DataFrame:
    spark = lines.sparkSession
    days = spark.createDataFrame([(i + 1, d) for i, d in enumerate(WEEKDAYS)],
                                 "day_index int, weekday string")
    rev = (valid_sales(lines).groupBy((F.weekday("InvoiceDate") + 1).alias("day_index"))
           .agg(F.sum("revenue").alias("revenue")))
    return days.join(rev, "day_index", "left").select("day_index", "weekday", "revenue")


def hourly_revenue(lines: DataFrame) -> DataFrame:
    return (valid_sales(lines).groupBy(F.hour("InvoiceDate").alias("hour"))
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows")))


def country_stats(lines: DataFrame) -> DataFrame:
    sales = valid_sales(lines)
    total = sales.agg(F.sum("revenue")).scalar()
    return (sales.groupBy("Country")
            .agg(F.sum("revenue").alias("revenue"), F.count_distinct("Invoice").alias("orders"),
                 F.count_distinct("CustomerID").alias("customers"))
            .withColumn("revenue_pct", round_half_up(F.try_divide(F.col("revenue") * 100.0, total), 2)))


def customer_revenue(lines: DataFrame) -> DataFrame:
    return (valid_sales(lines).where(F.col("CustomerID").isNotNull())
            .groupBy("CustomerID").agg(F.sum("revenue").alias("revenue")))


def customer_pareto(lines: DataFrame) -> DataFrame:
    per = customer_revenue(lines)
    n = per.agg(F.count(F.lit(1))).scalar()
    total = per.agg(F.sum("revenue")).scalar()
    ordered = with_global_order(per, [F.desc("revenue"), F.asc("CustomerID")],
                                running={"_cum": "revenue"})
    return ordered.select(
        "CustomerID", "position", "revenue",
        ((F.col("position") - 1) / n).alias("customer_share"),
        F.try_divide(F.col("_cum"), total).alias("cumulative_share"))


def top20_customer_share(lines: DataFrame, share: float = 0.2) -> DataFrame:
    """Revenue share of the first floor(share * n) customers in Pareto order."""
    pareto = customer_pareto(lines)
    top_count = pareto.agg(F.floor(F.count(F.lit(1)) * share).cast("long")).scalar()
    agg = pareto.agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("revenue").alias("_total"),
        F.coalesce(F.sum(F.when(F.col("position") <= top_count, F.col("revenue"))),
                   F.lit(0.0)).alias("top_revenue"))
    return agg.select("n_customers", top_count.alias("top_count"), "top_revenue",
                      F.try_divide(F.col("top_revenue") * 100.0, F.col("_total")).alias("share_pct"))


FREQUENCY_BANDS = ((1, "1", 1, 1), (2, "2-5", 2, 5), (3, "6-20", 6, 20), (4, "21+", 21, None))


def order_frequency_bands(lines: DataFrame) -> DataFrame:
    orders = (valid_sales(lines).where(F.col("CustomerID").isNotNull())
              .groupBy("CustomerID").agg(F.count_distinct("Invoice").alias("orders")))
    band = (F.when(F.col("orders") == 1, 1).when(F.col("orders") <= 5, 2)
             .when(F.col("orders") <= 20, 3).otherwise(4))
    counts = orders.groupBy(band.alias("band_order")).agg(F.count(F.lit(1)).alias("customers"))
    total = orders.agg(F.count(F.lit(1))).scalar()
    bands = lines.sparkSession.createDataFrame(
        [(o, b) for o, b, _, _ in FREQUENCY_BANDS], "band_order int, band string")
    return (bands.join(counts, "band_order", "left")
            .select("band_order", "band", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
            .withColumn("pct", F.try_divide(F.col("customers") * 100.0, total)))


def invoice_values(lines: DataFrame) -> DataFrame:
    """Per invoice of valid sales: value, line count and units."""
    return (valid_sales(lines).groupBy("Invoice")
            .agg(F.sum("revenue").alias("value"), F.count(F.lit(1)).alias("lines"),
                 F.sum("Quantity").cast("long").alias("units")))


def order_value_stats(lines: DataFrame) -> DataFrame:
    return describe_columns(invoice_values(lines), ["value", "lines", "units"], name_col="measure")


def order_value_histogram(lines: DataFrame, bins: int = 80) -> DataFrame:
    """Equal-width histogram of log10(max(value, 0.01)); last bin closed on the right."""
    x = invoice_values(lines).select(F.log10(F.greatest(F.col("value"), F.lit(0.01))).alias("x"))
    lo_raw, hi_raw = x.agg(F.min("x")).scalar(), x.agg(F.max("x")).scalar()
    flat = lo_raw == hi_raw
    lo = F.when(flat, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(flat, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("x") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = x.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = lines.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def top_products(clean_sales: DataFrame, top_n: int = 15) -> DataFrame:
    per = (clean_sales.groupBy("StockCode", "Description")
           .agg(F.sum("Quantity").cast("long").alias("units"), F.sum("Revenue").alias("revenue")))
    by_units = with_global_order(per, [F.desc("units"), F.asc("StockCode"), F.asc("Description")],
                                 position="rank_units")
    by_rev = with_global_order(by_units, [F.desc("revenue"), F.asc("StockCode"), F.asc("Description")],
                               position="rank_revenue")
    return by_rev.select("StockCode", "Description", "units", "revenue", "rank_units",
                         "rank_revenue", (F.col("rank_units") <= top_n).alias("in_top15_units"))


def new_customers_per_month(lines: DataFrame) -> DataFrame:
    first = (valid_sales(lines).where(F.col("CustomerID").isNotNull())
             .groupBy("CustomerID").agg(F.min("InvoiceDate").alias("first")))
    return (first.groupBy(F.trunc(F.to_date("first"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def approx_distinct_customers(lines: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct customers and invoices per (country, month) from mergeable HLL sketches.

    lg_k = 12 gives a relative standard error of about 1.6 %; small groups stay
    in the sketch's exact coupon list.  Sketches combine partially on the map
    side, so a country with most of the sales is no hot spot.
    """
    sales = valid_sales(lines)
    return (sales.groupBy("Country", F.trunc(F.to_date("InvoiceDate"), "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_k)).alias("customers"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("Invoice", lg_k)).alias("invoices")))


APPROX_QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_order_value_quantiles(lines: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Invoice-value quantiles whose rank error is within ``rank_error`` * n (Greenwald-Khanna)."""
    accuracy = int(round(2 / rank_error))
    values = invoice_values(lines)
    q = values.agg(F.percentile_approx("value", list(APPROX_QUANTILE_PROBS), accuracy).alias("q"))
    probs = F.array(*[F.lit(p) for p in APPROX_QUANTILE_PROBS])
    return q.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``column`` over [min, max]: ``bins`` rows, last bin closed on the right.

    The range is two scalars; each row computes its bin, so the work is one
    aggregation however large the table is.
    """
    x = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo_raw, hi_raw = x.agg(F.min("x")).scalar(), x.agg(F.max("x")).scalar()
    flat = lo_raw == hi_raw
    lo = F.when(flat, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(flat, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("x") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = x.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def target_histograms(features: DataFrame) -> DataFrame:
    """(scale, bin, lower, upper, count): the 90-day revenue in pounds (80 bins) and as log(1 + y) (50 bins)."""
    raw = histogram(features, "target_revenue_90d", 80)
    log = histogram(features.select(F.log1p("target_revenue_90d").alias("y")), "y", 50)
    return raw.select(F.lit("raw").alias("scale"), "*").union(log.select(F.lit("log1p").alias("scale"), "*"))


def quantity_outliers_over(lines: DataFrame, threshold: int = 5000) -> DataFrame:
    """Every product line sold with a quantity above ``threshold``, as it stands in the raw table."""
    sold = drop_non_positive(drop_non_product_codes(split_cancellations(lines)[0]))
    return sold.where(F.col("Quantity") > threshold).select(
        "Invoice", "StockCode", "Description", "Quantity", "Price", "CustomerID", "Country")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month, and for how much.

    Months in which nobody of a cohort buys have zeros.
    """
    month = F.trunc(F.to_date("InvoiceDate"), "month")
    active = (valid_sales(lines).where(F.col("CustomerID").isNotNull()).groupBy("CustomerID", month.alias("month"))
              .agg(F.sum("revenue").alias("revenue")))
    # One row per month of a customer, so the window over a customer stays small.
    joined = written(active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
                     .groupBy("cohort_month", "month").agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue")))
    last = joined.agg(F.max("month")).scalar()
    since = lambda later: F.months_between(later, "cohort_month").cast("int")
    cohorts = joined.where("month = cohort_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), since(last))).alias("months_since"))
    found = joined.select("cohort_month", since(F.col("month")).alias("months_since"), "customers", "revenue")
    return grid.join(found, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("customers", F.lit(0)).cast("long").alias("active_customers"),
        (F.coalesce("customers", F.lit(0)) / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
