"""Customer features at every month start, from one pass over the sales lines.

A snapshot per month would read all earlier lines again for each month.  Here
the lines are read once and summed by customer and the month start at which
they first count.  Running sums over a customer's months, at most one row per
month, then give the features as of each month start.  Only what can't be
summed is spread over months: order values for medians, and lines by country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions import day_diff, quantile_bucket
from tillroll.operators.ordering import exact_quantiles, previous_in_group, with_group_position
from tillroll.plans.segment import segment_label
from tillroll.sources.tables import written

KEY = ["CustomerID", "snapshot"]

PANEL_COLUMNS = [
    "snapshot", "CustomerID", "frequency", "monetary", "total_units", "total_line_items", "recency_days", "tenure_days",
    "customer_age_days", "unique_products", "product_diversity", "months_active", "avg_order_value", "median_order_value",
    "std_order_value", "max_order_value", "avg_basket_size", "avg_distinct_products_per_order", "avg_days_between_orders",
    "std_days_between_orders", "max_days_between_orders", "revenue_last_30d", "orders_last_30d", "revenue_last_60d",
    "orders_last_60d", "revenue_last_90d", "orders_last_90d", "revenue_prior_30d", "orders_prior_30d", "revenue_trend_ratio",
    "primary_country", "is_uk", "return_count", "return_value", "return_rate", "is_one_time_customer", *config.TARGET_COLUMNS]


def _month() -> Column:
    return F.make_ym_interval(F.lit(0), F.lit(1))


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def month_start_from(time: Column) -> Column:
    """The first month start at or after a time."""
    month = F.date_trunc("month", time)
    return F.when(month == time, month).otherwise(month + _month())


def months_between(first: Column, last: Column) -> Column:
    """One row per month start from ``first`` to ``last``; none if they are the wrong way round."""
    return F.explode(F.when(first <= last, F.sequence(first, last, _month())))


def last_snapshot(customer_sales: DataFrame, days_after: int = 0) -> Column:
    """The last month start that has ``days_after`` days of data behind it."""
    latest = customer_sales.agg(F.unix_micros(F.max("InvoiceDate"))).first()[0]
    end = F.timestamp_micros(F.lit(latest).cast("long")) - _days(days_after)
    return F.date_trunc("month", end)


def order_table(lines: DataFrame) -> DataFrame:
    """(CustomerID, Invoice, value, units, lines, products, date, snapshot) per order; ``snapshot`` is the first that has it.

    ``lines`` counts equal lines in a column ``n``.  An invoice's lines share one time.
    """
    return lines.groupBy("CustomerID", "Invoice").agg(
        F.sum("Revenue").alias("value"), F.sum("Quantity").alias("units"), F.sum("n").alias("lines"),
        F.count_distinct("StockCode").alias("products"), F.min("InvoiceDate").alias("date")).withColumn(
            "snapshot", month_start_from(F.col("date")))


def running(news: DataFrame, sums: list[str], last: Column, least: tuple = (), most: tuple = ()) -> DataFrame:
    """Totals up to each snapshot from what is new at some snapshots, for every snapshot since the customer's first order.

    ``news`` has a customer, a snapshot and the new amounts; ``frequency`` among them counts orders.
    """
    months = news.where("frequency > 0").groupBy("CustomerID").agg(F.min("snapshot").alias("first")).select(
        "CustomerID", months_between(F.col("first"), last).alias("snapshot"))
    each = news.unionByName(months, allowMissingColumns=True).groupBy(*KEY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], *[F.min(c).alias(c) for c in least], *[F.max(c).alias(c) for c in most])
    so_far = Window.partitionBy("CustomerID").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return each.select(*KEY, *[F.sum(c).over(so_far).alias(c) for c in sums], *[F.min(c).over(so_far).alias(c) for c in least],
                       *[F.max(c).over(so_far).alias(c) for c in most]).where((F.col("frequency") > 0) & (F.col("snapshot") <= last))


def _spread(squares: str, total: str, n: str) -> Column:
    """Sample standard deviation from sums of deviations and of their squares; 0 below two values."""
    squared = F.col(squares) - F.col(total) * F.col(total) / F.greatest(F.col(n), F.lit(1))
    return F.when(F.col(n) > 1, F.sqrt(F.greatest(squared, F.lit(0.0)) / (F.greatest(F.col(n), F.lit(2)) - 1))).otherwise(0.0)


def monthly_training_panel(customer_sales: DataFrame, cancellations: DataFrame, window_days: int = config.TARGET_WINDOW_DAYS) -> DataFrame:
    """One row per month start and customer who bought by then: features as of the month start, targets after it.

    Month starts run from the first with a sale behind it to the last with a
    whole target window before the latest sale.
    """
    last = last_snapshot(customer_sales, window_days)
    # The only reading of the lines.
    grain = written(customer_sales.groupBy("CustomerID", "Invoice", "StockCode", "Country", "InvoiceDate").agg(
        F.sum("Revenue").alias("Revenue"), F.sum("Quantity").alias("Quantity"), F.count("*").alias("n")))
    orders = written(previous_in_group(order_table(grain), ["CustomerID"], ["date", "Invoice"], ["date"]).withColumn(
        "gap", day_diff("date", "prev_date")))

    # Deviations from one of the customer's own values keep the sums of squares exact enough.
    base = orders.groupBy("CustomerID").agg(F.min("value").alias("base"))
    off = F.col("value") - F.col("base")
    of_orders = orders.join(base, "CustomerID").groupBy(*KEY).agg(
        F.count("*").alias("frequency"), F.sum("value").alias("monetary"), F.sum("units").alias("total_units"),
        F.sum("lines").alias("total_line_items"), F.sum("products").alias("order_products"), F.sum(off).alias("off"),
        F.sum(off * off).alias("off_squares"), F.count("gap").alias("gaps"), F.sum("gap").alias("gap_days"),
        F.sum(F.col("gap") * F.col("gap")).alias("gap_squares"), F.min("date").alias("first_order"), F.max("date").alias("last_order"),
        F.max("value").alias("max_order_value"), F.max("gap").alias("longest_gap"))
    news = lambda rows, keys, time, name: (rows.groupBy("CustomerID", *keys).agg(month_start_from(F.min(time)).alias("snapshot"))
                                           .groupBy(*KEY).agg(F.count("*").alias(name)))
    returned = cancellations.where(F.col("CustomerID").isNotNull())
    of_returns = returned.groupBy("CustomerID", month_start_from(F.col("InvoiceDate")).alias("snapshot")).agg(
        F.sum(F.abs(F.col("Quantity")).cast("double") * F.abs("Price")).alias("return_value"))
    parts = [news(grain, ["StockCode"], "InvoiceDate", "unique_products"),
             news(orders, [F.date_trunc("month", "date").alias("month")], "date", "months_active"),
             news(returned, ["Invoice"], "InvoiceDate", "return_count"), of_returns]
    changes = of_orders
    for part in parts:
        changes = changes.unionByName(part, allowMissingColumns=True)
    sums = ["frequency", "monetary", "total_units", "total_line_items", "order_products", "off", "off_squares", "gaps", "gap_days",
            "gap_squares", "unique_products", "months_active", "return_count", "return_value"]
    totals = running(changes, sums, last, least=("first_order",), most=("last_order", "max_order_value", "longest_gap"))

    later = orders.select("CustomerID", "value", months_between(F.col("snapshot"), last).alias("snapshot"))
    median = exact_quantiles(later, "value", [0.5], group_by=KEY, out="median_order_value").drop("p")

    # An order lies in the trailing windows of up to four month starts, and in the target windows of as many.
    date, at = F.col("date"), F.col("snapshot")
    trailing = orders.select("CustomerID", "value", "date", months_between(F.col("snapshot"), F.least(
        last, F.date_trunc("month", date + _days(max(config.TREND_WINDOWS))))).alias("snapshot"))
    windows = {f"last_{n}d": date > at - _days(n) for n in config.TREND_WINDOWS} | {
        "prior_30d": (date > at - _days(60)) & (date <= at - _days(30))}
    trend = trailing.groupBy(*KEY).agg(
        *[F.coalesce(F.sum(F.when(within, F.col("value"))), F.lit(0.0)).alias(f"revenue_{name}") for name, within in windows.items()],
        *[F.count_if(within).alias(f"orders_{name}") for name, within in windows.items()])
    ahead = orders.select("CustomerID", "value", "date", months_between(
        month_start_from(date - _days(window_days)), F.least(last, F.date_trunc("month", date))).alias("snapshot")).where(at < date)
    targets = ahead.groupBy(*KEY).agg(F.sum("value").alias("target_revenue_90d"), F.count("*").alias("target_orders_90d"))

    countries = grain.groupBy("CustomerID", "Country", month_start_from(F.col("InvoiceDate")).alias("since")).agg(F.sum("n").alias("n"))
    country = (countries.select("CustomerID", "Country", "n", months_between(F.col("since"), last).alias("snapshot"))
               .groupBy(*KEY, "Country").agg(F.sum("n").alias("n"))
               .groupBy(*KEY).agg(F.min(F.struct((-F.col("n")).alias("n"), "Country"))["Country"].alias("primary_country")))

    joined = (totals.join(median, KEY).join(country, KEY).join(trend, KEY, "left").join(targets, KEY, "left"))
    recency = day_diff("snapshot", "last_order")
    without_gap = lambda value: F.when(F.col("gaps") > 0, value).otherwise(recency.cast("double"))
    zero = lambda c, kind="long": F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    per_order = lambda c: F.col(c) / F.col("frequency")
    made = {
        "total_units": F.col("total_units").cast("long"), "recency_days": recency,
        "tenure_days": day_diff("last_order", "first_order"), "customer_age_days": day_diff("snapshot", "first_order"),
        "product_diversity": F.col("unique_products") / F.greatest("total_line_items", F.lit(1)),
        "avg_order_value": per_order("monetary"), "std_order_value": _spread("off_squares", "off", "frequency"),
        "avg_basket_size": per_order("total_units"), "avg_distinct_products_per_order": per_order("order_products"),
        "avg_days_between_orders": without_gap(F.try_divide("gap_days", "gaps")),
        "std_days_between_orders": _spread("gap_squares", "gap_days", "gaps"),
        "max_days_between_orders": without_gap(F.col("longest_gap").cast("double")),
        "revenue_trend_ratio": F.coalesce("revenue_last_30d", F.lit(0.0)) / (
            F.coalesce("revenue_prior_30d", F.lit(0.0)) + config.RATIO_EPSILON),
        "is_uk": (F.col("primary_country") == config.HOME_COUNTRY).cast("int"),
        "return_rate": F.col("return_value") / (F.col("monetary") + config.RATIO_EPSILON),
        "is_one_time_customer": (F.col("frequency") == 1).cast("int"),
        "target_purchased_90d": F.col("target_orders_90d").isNotNull().cast("int"),
    }
    counted = {"target_revenue_90d": "double", "target_orders_90d": "long"} | {
        f"{kind}_{name}": "double" if kind == "revenue" else "long" for kind in ("revenue", "orders") for name in windows}
    return joined.select(*[made[c].alias(c) if c in made else zero(c, counted[c]) if c in counted else F.col(c) for c in PANEL_COLUMNS])


NOT_YET = "Not yet a customer"


def monthly_segments(customer_sales: DataFrame) -> DataFrame:
    """(snapshot, CustomerID, segment) at every month start up to the latest sale; quintiles are exact within each month."""
    orders = order_table(customer_sales.withColumn("n", F.lit(1)))
    news = orders.groupBy(*KEY).agg(F.count("*").alias("frequency"), F.sum("value").alias("monetary"), F.max("date").alias("last_order"))
    totals = written(running(news, ["frequency", "monetary"], last_snapshot(customer_sales), most=("last_order",)).select(
        *KEY, day_diff("snapshot", "last_order").alias("recency_days"), "frequency", "monetary"))
    scored = None
    for column in ("recency_days", "frequency", "monetary"):
        ranked = with_group_position(totals.select(*KEY, column), ["snapshot"], [column, "CustomerID"], "rank", group_size="n")
        bucket = quantile_bucket("rank", "n", 5)
        score = ranked.select(*KEY, (6 - bucket if column == "recency_days" else bucket).alias(column))
        scored = score if scored is None else scored.join(score, KEY)
    return scored.select(*KEY, segment_label(F.col("recency_days"), F.col("frequency"), F.col("monetary")).alias("segment"))


def segment_migration(customer_sales: DataFrame) -> DataFrame:
    """Customers by month, the segment they were in a month before, and the one they are in."""
    at = written(monthly_segments(customer_sales))
    before = at.select("CustomerID", (F.col("snapshot") + _month()).alias("snapshot"), F.col("segment").alias("from_segment"))
    return (at.join(before, KEY, "left")
            .groupBy(F.to_date("snapshot").alias("month"), F.coalesce("from_segment", F.lit(NOT_YET)).alias("from_segment"),
                     F.col("segment").alias("to_segment")).agg(F.count("*").alias("customers")))
