"""What customers send back: every returned line with the purchase it undoes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import day_diff
from tillroll.operators.asof import latest_at_or_before


def match_returns_to_sales(cancellations: DataFrame, customer_sales: DataFrame) -> DataFrame:
    """One row per returned line of a known customer, with the latest purchase of that product up to then.

    Quantities play no part: several returns may undo one purchase.  The
    purchase is null for products that the customer never bought before.
    """
    returned = cancellations.where(F.col("CustomerID").isNotNull()).select(
        "Invoice", "StockCode", "CustomerID", "InvoiceDate",
        (F.abs(F.col("Quantity").cast("double")) * F.abs("Price")).alias("return_value"))
    matched = latest_at_or_before(returned, customer_sales.select("CustomerID", "StockCode", "InvoiceDate", "Invoice"),
                                  ["CustomerID", "StockCode"], "InvoiceDate", "Invoice")
    return matched.select(*returned.columns, F.col("fact_Invoice").alias("sale_invoice"), F.col("fact_InvoiceDate").alias("sale_date"),
                          day_diff("InvoiceDate", "fact_InvoiceDate").alias("days_to_return"))
