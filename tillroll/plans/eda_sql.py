"""Reference SQL (DuckDB) for the profiling jobs."""

from tillroll.plans.sql_common import ADMIN_LIST, CLEAN_CTES, LINES_CTE, NON_PRODUCT_LIST, VALID_CTE, half_up, strip_sql

_COLS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country"]

DATASET_OVERVIEW_SQL = f"""WITH {LINES_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_rows, 8 AS n_columns, min(InvoiceDate) AS min_date,
       max(InvoiceDate) AS max_date,
       CAST(floor((epoch_us(max(InvoiceDate)) - epoch_us(min(InvoiceDate))) / 86400000000) AS BIGINT) AS span_days,
       CAST(count(DISTINCT Invoice) AS BIGINT) AS n_invoices, CAST(count(DISTINCT CustomerID) AS BIGINT) AS n_customers,
       CAST(count(DISTINCT StockCode) AS BIGINT) AS n_products, CAST(count(DISTINCT Country) AS BIGINT) AS n_countries
FROM lines"""

MISSING_REPORT_SQL = f"""WITH {LINES_CTE},
n AS (SELECT count(*) AS total, {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _COLS)} FROM lines),
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS null_count, total FROM n" for c in _COLS)})
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, {half_up('null_count * 100.0 / total', 2)} AS null_pct
FROM u ORDER BY null_count DESC, column_name"""

CANCELLATION_SUMMARY_SQL = f"""WITH {LINES_CTE},
k AS (SELECT false AS is_cancellation UNION ALL SELECT true),
g AS (SELECT starts_with(Invoice, 'C') AS is_cancellation, count(*) AS rows,
             count(DISTINCT Invoice) AS invoices, sum(Quantity) AS q FROM lines GROUP BY 1),
t AS (SELECT count(*) AS total FROM lines)
SELECT k.is_cancellation, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(invoices, 0) AS BIGINT) AS invoices,
       CAST(coalesce(q, 0) AS BIGINT) AS total_quantity, {half_up('coalesce(rows, 0) * 100.0 / total', 2)} AS share_pct
FROM k LEFT JOIN g USING (is_cancellation), t"""


def _describe(source: str, cols, name: str) -> str:
    parts = []
    for c in cols:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(f"""SELECT '{c}' AS {name}, CAST(count({x}) AS BIGINT) AS count, avg({x}) AS mean,
       stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS p25,
       quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM {source}""")
    return " UNION ALL ".join(parts)


DESCRIBE_NUMERIC_SQL = f"""WITH {LINES_CTE}
{_describe('lines', ['Quantity', 'Price'], 'column_name')}"""

SUSPICIOUS_COUNTS_SQL = f"""WITH {LINES_CTE}
SELECT CAST(count(*) FILTER (WHERE Quantity = 0) AS BIGINT) AS qty_zero,
       CAST(count(*) FILTER (WHERE Quantity < 0) AS BIGINT) AS qty_negative,
       CAST(count(*) FILTER (WHERE Quantity > 1000) AS BIGINT) AS qty_over_1000,
       CAST(count(*) FILTER (WHERE Price = 0) AS BIGINT) AS price_zero,
       CAST(count(*) FILTER (WHERE Price > 100) AS BIGINT) AS price_over_100,
       CAST(count(*) FILTER (WHERE Price < 0) AS BIGINT) AS price_negative
FROM lines"""

TOP_QUANTITY_OUTLIERS_SQL = f"""WITH {LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY Quantity DESC, Invoice, StockCode, Description NULLS LAST, Price,
                                  CustomerID NULLS LAST) AS INTEGER) AS position,
       Invoice, StockCode, Description, Quantity, Price, CustomerID, Country
FROM lines ORDER BY position LIMIT 10"""

ZERO_PRICE_DESCRIPTIONS_SQL = f"""WITH {LINES_CTE}
SELECT Description, CAST(count(*) AS BIGINT) AS rows FROM lines WHERE Price = 0
GROUP BY Description ORDER BY rows DESC, Description NULLS FIRST LIMIT 20"""

NONNUMERIC_CODE_PROFILE_SQL = f"""WITH {LINES_CTE},
o AS (SELECT * FROM lines WHERE NOT regexp_matches(StockCode, '^[0-9]')),
d AS (SELECT StockCode, list(Description ORDER BY Description) AS ds FROM
      (SELECT DISTINCT StockCode, Description FROM o WHERE Description IS NOT NULL) GROUP BY StockCode)
SELECT o.StockCode, CAST(count(*) AS BIGINT) AS rows,
       coalesce(any_value(d.ds[1:2]), CAST([] AS VARCHAR[])) AS descriptions,
       min(Price) AS min_price, max(Price) AS max_price, min(Quantity) AS min_quantity, max(Quantity) AS max_quantity
FROM o LEFT JOIN d USING (StockCode) GROUP BY o.StockCode"""

PREFIX_PROFILE_SQL = f"""WITH {LINES_CTE},
o AS (SELECT *, NOT starts_with(Invoice, 'C')
                AND (StockCode IS NULL OR NOT (StockCode IN ({NON_PRODUCT_LIST}) OR starts_with(StockCode, 'gift_')))
                AND coalesce(Quantity > 0 AND Price > 0, false)
                AND (Description IS NULL OR upper({strip_sql('Description')}) NOT IN ({ADMIN_LIST})) AS ok
      FROM lines WHERE starts_with(StockCode, 'DCGS')),
d AS (SELECT StockCode, list(Description ORDER BY Description) AS ds FROM
      (SELECT DISTINCT StockCode, Description FROM o WHERE Description IS NOT NULL) GROUP BY StockCode)
SELECT o.StockCode, CAST(count(*) AS BIGINT) AS rows, min(InvoiceDate) AS first_date, max(InvoiceDate) AS last_date,
       coalesce(any_value(d.ds), ['<all null>']) AS descriptions, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS clean_rows
FROM o LEFT JOIN d USING (StockCode) GROUP BY o.StockCode"""

DAILY_REVENUE_SQL = f"""WITH {VALID_CTE}
SELECT CAST(InvoiceDate AS DATE) AS date, sum(revenue) AS revenue, CAST(count(DISTINCT Invoice) AS BIGINT) AS invoices
FROM valid GROUP BY 1"""

ROLLING_30DAY_REVENUE_SQL = f"""WITH {VALID_CTE},
d AS (SELECT CAST(InvoiceDate AS DATE) AS date, sum(revenue) AS revenue FROM valid GROUP BY 1)
SELECT date, revenue,
       CASE WHEN count(*) OVER w = 30 THEN avg(revenue) OVER w END AS rolling_mean
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

MONTHLY_REVENUE_SQL = f"""WITH {VALID_CTE}
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, sum(revenue) AS revenue,
       CAST(count(DISTINCT Invoice) AS BIGINT) AS invoices, CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers
FROM valid GROUP BY 1"""

WEEKDAY_REVENUE_SQL = f"""WITH {VALID_CTE},
d AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                            (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) t(day_index, weekday)),
r AS (SELECT isodow(InvoiceDate) AS day_index, sum(revenue) AS revenue FROM valid GROUP BY 1)
SELECT CAST(d.day_index AS INTEGER) AS day_index, weekday, revenue FROM d LEFT JOIN r USING (day_index)"""

HOURLY_REVENUE_SQL = f"""WITH {VALID_CTE}
SELECT CAST(hour(InvoiceDate) AS INTEGER) AS hour, sum(revenue) AS revenue, CAST(count(*) AS BIGINT) AS rows
FROM valid GROUP BY 1"""

COUNTRY_STATS_SQL = f"""WITH {VALID_CTE}
SELECT Country, sum(revenue) AS revenue, CAST(count(DISTINCT Invoice) AS BIGINT) AS orders,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers,
       {half_up('sum(revenue) * 100.0 / (SELECT sum(revenue) FROM valid)', 2)} AS revenue_pct
FROM valid GROUP BY Country"""

_PARETO = f"""{VALID_CTE},
c AS (SELECT CustomerID, sum(revenue) AS revenue FROM valid WHERE CustomerID IS NOT NULL GROUP BY 1),
p AS (SELECT CustomerID, CAST(row_number() OVER (ORDER BY revenue DESC, CustomerID) AS BIGINT) AS position, revenue,
             sum(revenue) OVER (ORDER BY revenue DESC, CustomerID ROWS UNBOUNDED PRECEDING) AS cum,
             count(*) OVER () AS n, sum(revenue) OVER () AS total FROM c)"""

CUSTOMER_PARETO_SQL = f"""WITH {_PARETO}
SELECT CustomerID, position, revenue, CAST(position - 1 AS DOUBLE) / n AS customer_share, cum / total AS cumulative_share
FROM p"""

TOP20_CUSTOMER_SHARE_SQL = f"""WITH {_PARETO}
SELECT CAST(count(*) AS BIGINT) AS n_customers, CAST(floor(count(*) * 0.2) AS BIGINT) AS top_count,
       coalesce(sum(revenue) FILTER (WHERE position <= floor(n * 0.2)), 0.0) AS top_revenue,
       coalesce(sum(revenue) FILTER (WHERE position <= floor(n * 0.2)), 0.0) * 100.0 / sum(revenue) AS share_pct
FROM p"""

ORDER_FREQUENCY_BANDS_SQL = f"""WITH {VALID_CTE},
o AS (SELECT CustomerID, count(DISTINCT Invoice) AS orders FROM valid WHERE CustomerID IS NOT NULL GROUP BY 1),
b AS (SELECT CASE WHEN orders = 1 THEN 1 WHEN orders <= 5 THEN 2 WHEN orders <= 20 THEN 3 ELSE 4 END AS band_order,
             count(*) AS customers FROM o GROUP BY 1),
d AS (SELECT * FROM (VALUES (1, '1'), (2, '2-5'), (3, '6-20'), (4, '21+')) t(band_order, band))
SELECT CAST(d.band_order AS INTEGER) AS band_order, band, CAST(coalesce(customers, 0) AS BIGINT) AS customers,
       coalesce(customers, 0) * 100.0 / (SELECT count(*) FROM o) AS pct
FROM d LEFT JOIN b USING (band_order)"""

_INVOICES = f"""{VALID_CTE},
inv AS (SELECT Invoice, sum(revenue) AS value, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units
        FROM valid GROUP BY Invoice)"""

ORDER_VALUE_STATS_SQL = f"""WITH {_INVOICES}
{_describe('inv', ['value', 'lines', 'units'], 'measure')}"""

ORDER_VALUE_HISTOGRAM_SQL = f"""WITH {_INVOICES},
x AS (SELECT log10(greatest(value, 0.01)) AS x FROM inv),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM x),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 80)) AS INTEGER) + 1, 80) AS bin, count(*) AS c FROM x, r GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 81))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 80) AS lower, lo + g.bin * ((hi - lo) / 80) AS upper,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM g CROSS JOIN r LEFT JOIN b USING (bin)"""

TOP_PRODUCTS_SQL = f"""WITH {CLEAN_CTES},
p AS (SELECT StockCode, Description, CAST(sum(Quantity) AS BIGINT) AS units, sum(Revenue) AS revenue
      FROM sales GROUP BY StockCode, Description),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY units DESC, StockCode, Description) AS BIGINT) AS rank_units,
             CAST(row_number() OVER (ORDER BY revenue DESC, StockCode, Description) AS BIGINT) AS rank_revenue FROM p)
SELECT StockCode, Description, units, revenue, rank_units, rank_revenue, rank_units <= 15 AS in_top15_units FROM r"""

NEW_CUSTOMERS_PER_MONTH_SQL = f"""WITH {VALID_CTE},
f AS (SELECT CustomerID, min(InvoiceDate) AS first FROM valid WHERE CustomerID IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', first) AS DATE) AS month, CAST(count(*) AS BIGINT) AS new_customers FROM f GROUP BY 1"""


QUANTITY_OUTLIERS_OVER_SQL = f"""
SELECT Invoice, StockCode, Description, Quantity, Price, CustomerID, Country FROM invoice_lines
WHERE NOT starts_with(Invoice, 'C') AND NOT (StockCode IN ({NON_PRODUCT_LIST}) OR starts_with(StockCode, 'gift_'))
  AND Quantity > 5000 AND Price > 0"""

COHORT_RETENTION_SQL = f"""WITH {VALID_CTE},
active AS (
  SELECT CustomerID, date_trunc('month', InvoiceDate) AS m, sum(revenue) AS revenue
  FROM valid WHERE CustomerID IS NOT NULL GROUP BY ALL),
born AS (SELECT CustomerID, min(m) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM born GROUP BY 1),
grid AS (
  SELECT cohort, n, unnest(generate_series(cohort, (SELECT CAST(max(m) AS TIMESTAMP) FROM active), INTERVAL 1 MONTH)) AS m FROM sizes)
SELECT CAST(g.cohort AS DATE), CAST(date_diff('month', g.cohort, g.m) AS INT), CAST(n AS BIGINT), CAST(count(a.CustomerID) AS BIGINT),
       count(a.CustomerID) / n, coalesce(sum(a.revenue), 0.0)
FROM grid g LEFT JOIN born b ON b.cohort = g.cohort LEFT JOIN active a ON a.CustomerID = b.CustomerID AND a.m = g.m
GROUP BY g.cohort, g.m, n"""
