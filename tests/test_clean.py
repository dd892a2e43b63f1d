from pyspark.sql import functions as F

from tillroll.plans import clean
from tests.rows import lines


def test_null_invoice_is_a_sale_and_c_prefix_is_a_cancellation(spark):
    df = lines(spark, [
        ("C1", "10001", "MUG", -1, "2024-01-02 10:00", 1.0, "1", "UK"),
        ("1", "10001", "MUG", 1, "2024-01-02 10:00", 1.0, "1", "UK"),
        (None, "10001", "MUG", 1, "2024-01-02 10:00", 1.0, "1", "UK"),
    ])
    sales, canc = clean.split_cancellations(df)
    assert sales.count() == 2 and canc.count() == 1


def test_description_repair_keeps_nulls_until_canonicalised(spark):
    df = lines(spark, [
        ("1", "A1", None, 1, "2024-01-02 10:00", 1.0, "1", "UK"),
        ("2", "A1", "CUP", 1, "2024-01-02 10:00", 1.0, "1", "UK"),
        ("3", "B2", None, 1, "2024-01-02 10:00", 1.0, "1", "UK"),
        ("4", "D3", " damaged ", 1, "2024-01-02 10:00", 1.0, "1", "UK"),
    ])
    out = {r.Invoice: r.Description for r in clean.clean_transactions(df).sales.collect()}
    assert out == {"1": "CUP", "2": "CUP"}


def test_mode_tie_takes_smallest_text_and_whitespace_is_stripped(spark):
    df = lines(spark, [
        ("1", "A1", "B", 1, "2024-01-02 10:00", 1.0, "1", "UK"),
        ("2", "A1", "\tA \n", 1, "2024-01-02 10:00", 1.0, "1", " UK "),
    ])
    rows = clean.clean_transactions(df).sales.collect()
    assert {r.Description for r in rows} == {"A"}
    assert {r.Country for r in rows} == {"UK"}


def test_non_product_codes_values_and_admin_notes_are_removed(spark):
    df = lines(spark, [
        ("1", "POST", "POSTAGE", 1, "2024-01-02 10:00", 5.0, "1", "UK"),
        ("2", "gift_0001_10", "VOUCHER", 1, "2024-01-02 10:00", 5.0, "1", "UK"),
        ("3", "10001", "MUG", 0, "2024-01-02 10:00", 5.0, "1", "UK"),
        ("4", "10001", "MUG", 1, "2024-01-02 10:00", 0.0, "1", "UK"),
        ("5", "10002", "check", 1, "2024-01-02 10:00", 1.0, "1", "UK"),
        ("6", "10001", "MUG", 2000, "2024-01-06 23:30", 1.5, "1", "UK"),
    ])
    sales = clean.clean_transactions(df).sales.collect()
    assert [r.Invoice for r in sales] == ["6"]
    r = sales[0]
    assert r.Revenue == 3000.0 and r.is_bulk_order and r.DayOfWeek == "Saturday" and r.Hour == 23


def test_invariants_and_audit_never_increase(spark, small_dir):
    from tillroll.sources.tables import read_table
    raw = read_table(spark, small_dir, "invoice_lines")
    result = clean.clean_transactions(raw)
    clean.check_invariants(result.sales)
    audit = clean.cleaning_audit(raw).orderBy("stage_order").collect()
    counts = [r.rows for r in audit]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == result.sales.count()
    assert result.sales.where(F.col("Invoice").startswith("C")).count() == 0


def test_typed_texts_are_counted_together_once_normalised(spark):
    df = lines(spark, [(str(n), "A1", text, 1, "2024-01-02 10:00", 1.0, "1", "UK")
                       for n, text in enumerate(["cup", " CUP", "Cup　", "MUG", "MUG", " check ", None])])
    typed = clean.sold_descriptions(df)
    assert sorted((r.Description or "", r.n) for r in typed.collect()) == [("", 1), ("CUP", 1), ("CUP", 1), ("CUP", 1), ("MUG", 2)]
    assert {r.Description for r in clean.clean_transactions(df).sales.collect()} == {"CUP"}


def test_white_space_of_any_kind_is_stripped_at_either_end(spark):
    from tillroll.functions import strip_ws
    texts = ["a", "", " ", "a b", " a", "a\x1f", "éa ", "aé", "~a\n", None]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    assert [r.s for r in df.select("n", strip_ws("t").alias("s")).orderBy("n").collect()] == [t and t.strip() for t in texts]


def test_lines_stay_in_place_when_they_get_their_product_texts(spark):
    n = F.col("id")
    df = spark.range(300_000).select(
        n.cast("string").alias("Invoice"), (n % 50).cast("string").alias("StockCode"), F.lit("CUP").alias("Description"),
        F.lit(1).alias("Quantity"), F.timestamp_seconds(n).alias("InvoiceDate"), F.lit(1.0).alias("Price"),
        F.lit("1").alias("CustomerID"), F.lit("UK").alias("Country"))
    sales = clean.clean_transactions(df).sales
    plan = sales._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
