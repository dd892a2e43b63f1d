"""Cancellation split, cleaning filters and canonical product descriptions.

Raw invoice lines carry cancellations, fee and postage codes, warehouse notes
typed into the description field, zero or negative values and several
wordings of one product.  ``clean_transactions`` turns them into sales lines
with one description per product plus calendar and revenue columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions import round_half_up, strip_ws
from tillroll.sources.tables import INVOICE_COLUMNS, written


def is_cancellation(invoice: str | Column = "Invoice") -> Column:
    """Invoice numbers starting with 'C' are cancellations; a null invoice is a sale."""
    c = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(c.startswith("C"), F.lit(False))


def product_code_ok(code: str | Column = "StockCode") -> Column:
    """True for product codes; null codes are kept (three-valued logic made explicit)."""
    c = F.col(code) if isinstance(code, str) else code
    return c.isNull() | ~(c.isin(*config.NON_PRODUCT_CODES) | c.startswith(config.GIFT_CODE_PREFIX))


def positive_values() -> Column:
    return (F.col("Quantity") > 0) & (F.col("Price") > 0)


def admin_description_ok(desc: str | Column = "Description") -> Column:
    """False for warehouse notes; null descriptions stay (they may be repaired)."""
    c = F.col(desc) if isinstance(desc, str) else desc
    return ~F.coalesce(c.isin(*config.ADMIN_DESCRIPTIONS), F.lit(False))


def normalized_description(desc: str | Column = "Description") -> Column:
    c = F.col(desc) if isinstance(desc, str) else desc
    return F.upper(strip_ws(c))


def valid_sales_filter() -> Column:
    """Valid sales for revenue profiling: not cancelled, positive quantity and price."""
    return ~is_cancellation() & positive_values()


def split_cancellations(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    cancel = is_cancellation()
    return lines.where(~cancel), lines.where(cancel)


def drop_non_product_codes(df: DataFrame) -> DataFrame:
    return df.where(product_code_ok())


def drop_non_positive(df: DataFrame) -> DataFrame:
    return df.where(positive_values())


def normalize_text(df: DataFrame) -> DataFrame:
    return (df.withColumn("Description", normalized_description())
              .withColumn("Country", strip_ws("Country")))


def drop_admin_descriptions(df: DataFrame) -> DataFrame:
    return df.where(admin_description_ok())


def _product_sales(lines: DataFrame) -> DataFrame:
    """Sales of products with positive values, texts as typed."""
    sales, _ = split_cancellations(lines)
    return drop_non_positive(drop_non_product_codes(sales))


def pre_canonical_sales(lines: DataFrame) -> DataFrame:
    """Sales after every row filter, before description canonicalisation."""
    return drop_admin_descriptions(normalize_text(_product_sales(lines)))


def sold_descriptions(lines: DataFrame) -> DataFrame:
    """Stock codes and descriptions of ``pre_canonical_sales``, each text as typed once, with its number of lines ``n``.

    Texts repeat on many lines, so they are counted first and normalised after that.
    """
    typed = _product_sales(lines).groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("n"))
    return drop_admin_descriptions(typed.withColumn("Description", normalized_description()))


def modal_descriptions(df: DataFrame, lines: Column | None = None) -> DataFrame:
    """Most frequent non-null description per stock code; ties go to the smallest text.

    Two aggregations: counts per (code, text), combined on the map side, then
    per code the minimum of (-count, text).  A best-selling product with many
    wordings never holds more than one partial row per wording per task.
    ``lines`` is the number of lines that a row stands for, one by default.
    """
    counts = (df.where(F.col("Description").isNotNull())
              .groupBy("StockCode", "Description").agg(F.sum(F.lit(1) if lines is None else lines).alias("_n")))
    best = counts.groupBy("StockCode").agg(
        F.min(F.struct((-F.col("_n")).alias("_k"), F.col("Description").alias("_d"))).alias("_b"))
    return best.select("StockCode", F.col("_b._d").alias("_canonical"))


def canonicalize_descriptions(df: DataFrame, modes: DataFrame) -> DataFrame:
    """Replace each description by its code's modal one; drop rows left without any.

    The code table holds one row per product.  If its size is known and small, it
    is broadcast and the lines stay where they are.
    """
    return (df.join(modes, "StockCode", "inner")
              .withColumn("Description", F.col("_canonical"))
              .drop("_canonical"))


WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def add_derived_columns(df: DataFrame) -> DataFrame:
    ts = F.col("InvoiceDate")
    return (df.withColumn("Revenue", F.col("Quantity").cast("double") * F.col("Price"))
              .withColumn("is_bulk_order", F.col("Quantity") >= config.BULK_ORDER_QUANTITY)
              .withColumn("Year", F.year(ts).cast("smallint"))
              .withColumn("Month", F.month(ts).cast("tinyint"))
              .withColumn("DayOfWeek", F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.dayofweek(ts)))
              .withColumn("Hour", F.hour(ts).cast("tinyint"))
              .withColumn("Date", F.to_date(ts)))


CLEAN_COLUMNS = INVOICE_COLUMNS + ["Revenue", "is_bulk_order", "Year", "Month",
                                   "DayOfWeek", "Hour", "Date"]


@dataclass
class CleanResult:
    sales: DataFrame
    cancellations: DataFrame

    @property
    def customer_sales(self) -> DataFrame:
        return to_customer_level(self.sales)


def clean_transactions(lines: DataFrame, keep: Sequence[str] = ()) -> CleanResult:
    """Ordered cleaning chain: split, code filter, value filter, text, notes, canonical text.

    ``keep`` names further columns that travel with the lines, put first.
    """
    lines = lines.select(*keep, *INVOICE_COLUMNS)
    _, cancellations = split_cancellations(lines)
    modes = written(modal_descriptions(sold_descriptions(lines), F.col("n")))
    sales = add_derived_columns(canonicalize_descriptions(pre_canonical_sales(lines), modes))
    return CleanResult(sales=sales.select(*keep, *CLEAN_COLUMNS), cancellations=cancellations)


def to_customer_level(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("CustomerID").isNotNull())


def invariant_violations(sales: DataFrame) -> DataFrame:
    """One row of violation counts; all zero for a correct clean table."""
    return sales.agg(
        F.count_if(F.col("Quantity") <= 0).alias("quantity_not_positive"),
        F.count_if(F.col("Price") <= 0).alias("price_not_positive"),
        F.count_if(F.col("Description").isNull()).alias("description_null"),
        F.count_if(F.col("Invoice").isNull()).alias("invoice_null"))


def check_invariants(sales: DataFrame) -> None:
    row = invariant_violations(sales).first()
    bad = {k: v for k, v in row.asDict().items() if v}
    if bad:
        raise ValueError(f"clean sales violate invariants: {bad}")


AUDIT_STAGES = (
    "raw", "after_removing_cancellations", "after_dropping_non_product_codes",
    "after_dropping_non_positive", "after_dropping_admin_desc",
    "after_canonicalizing_descriptions",
)


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Rows left after each cleaning stage, from one pass of survival flags."""
    flagged = (lines
               .withColumn("_s2", ~is_cancellation())
               .withColumn("_s3", F.col("_s2") & product_code_ok())
               .withColumn("_s4", F.col("_s3") & F.coalesce(positive_values(), F.lit(False)))
               .withColumn("_desc", normalized_description())
               .withColumn("_s5", F.col("_s4") & admin_description_ok("_desc")))
    stage5 = flagged.where("_s5").select("StockCode", F.col("_desc").alias("Description"))
    has_mode = modal_descriptions(stage5).select("StockCode", F.lit(True).alias("_has_mode"))
    counted = (flagged.join(has_mode, "StockCode", "left")
               .agg(F.count(F.lit(1)).alias("c1"), F.count_if("_s2").alias("c2"),
                    F.count_if("_s3").alias("c3"), F.count_if("_s4").alias("c4"),
                    F.count_if("_s5").alias("c5"),
                    F.count_if(F.col("_s5") & F.coalesce("_has_mode", F.lit(False))).alias("c6")))
    stack = ", ".join(f"{i}, '{name}', c{i}" for i, name in enumerate(AUDIT_STAGES, 1))
    long = counted.selectExpr("c1 AS raw_rows", f"stack({len(AUDIT_STAGES)}, {stack}) AS (stage_order, stage, rows)")
    # Six rows: the stage-to-stage difference is a window over a bounded table.
    w = Window.orderBy("stage_order")
    return long.select(
        F.col("stage_order").cast("int"), "stage", F.col("rows").cast("long"),
        F.coalesce(F.lag("rows").over(w) - F.col("rows"), F.lit(0)).cast("long").alias("dropped"),
        round_half_up(F.try_divide(F.col("rows") * 100.0, F.col("raw_rows")), 2).alias("pct_of_raw"))


def description_variants(lines: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Codes with several descriptions before canonicalisation, and after it."""
    before = (pre_canonical_sales(lines).where(F.col("Description").isNotNull())
              .groupBy("StockCode").agg(F.count_distinct("Description").alias("variants"))
              .where(F.col("variants") > 1))
    top = (before.orderBy(F.desc("variants"), "StockCode").limit(5)
           .select("StockCode", F.lit(True).alias("top5")))
    after = clean_sales.groupBy("StockCode").agg(F.count_distinct("Description").alias("after_variants"))
    return (before.join(F.broadcast(top), "StockCode", "left")
            .join(after, "StockCode", "left")
            .select("StockCode", "variants",
                    F.coalesce("top5", F.lit(False)).alias("top5"),
                    F.coalesce("after_variants", F.lit(0)).cast("long").alias("after_variants")))


def guest_summary(clean_sales: DataFrame) -> DataFrame:
    guest = F.col("CustomerID").isNull()
    agg = clean_sales.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(guest).alias("guest_rows"),
        F.sum("Revenue").alias("revenue"),
        F.coalesce(F.sum(F.when(guest, F.col("Revenue"))), F.lit(0.0)).alias("guest_revenue"))
    return agg.withColumn("guest_revenue_pct",
                          F.try_divide(F.col("guest_revenue") * 100.0, F.col("revenue")))
