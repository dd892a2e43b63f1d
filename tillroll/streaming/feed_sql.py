"""Reference SQL (DuckDB) for the invoice-feed jobs (whole-feed results)."""

from tillroll.plans.sql_common import CLEAN_CTES, strip_sql
from tillroll.plans.sql_common import ADMIN_LIST, NON_PRODUCT_LIST

FEED_CTE = """f AS (
  SELECT batch_id, timezone('UTC', received_at) AS received_at, Invoice, line_no, StockCode, Description, Quantity,
         timezone('UTC', InvoiceDate) AS InvoiceDate, Price, CustomerID, Country FROM invoice_feed)"""

_LATEST = "ORDER BY received_at DESC, Quantity, Price, Description NULLS FIRST"

CURRENT_CTE = FEED_CTE + f""",
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Invoice, line_no {_LATEST}) AS rn,
           CAST(count(*) OVER (PARTITION BY Invoice, line_no) AS BIGINT) AS versions,
           min(received_at) OVER (PARTITION BY Invoice, line_no) AS first_received_at FROM f) t WHERE rn = 1)"""

FEED_UPSERT_SQL = f"""WITH {CURRENT_CTE}
SELECT Invoice, line_no, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country, received_at,
       first_received_at, versions FROM cur"""

STREAMING_DAILY_REVENUE_SQL = f"""WITH {FEED_CTE},
pr AS (SELECT received_at, max(InvoiceDate) AS mx FROM f GROUP BY 1),
wm AS (SELECT received_at, max(mx) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM pr),
fl AS (SELECT f.*, coalesce(InvoiceDate < w - INTERVAL 7 DAY, false) AS late FROM f JOIN wm USING (received_at)),
ap AS (SELECT * FROM fl WHERE NOT late),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Invoice, line_no {_LATEST}) AS rn FROM ap) t WHERE rn = 1),
rev AS (SELECT CAST(InvoiceDate AS DATE) AS d, sum(CAST(Quantity AS DOUBLE) * Price) AS revenue, count(*) AS lines
        FROM cur WHERE NOT starts_with(Invoice, 'C') AND Quantity > 0 AND Price > 0 GROUP BY 1),
lt AS (SELECT CAST(InvoiceDate AS DATE) AS d, count(*) AS late_lines FROM fl WHERE late GROUP BY 1),
days AS (SELECT DISTINCT CAST(InvoiceDate AS DATE) AS d FROM ap UNION SELECT d FROM lt)
SELECT d AS date, coalesce(revenue, 0.0) AS revenue, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(late_lines, 0) AS BIGINT) AS late_lines
FROM days LEFT JOIN rev USING (d) LEFT JOIN lt USING (d)"""

STREAMING_CLEAN_FEED_SQL = f"""WITH {CLEAN_CTES}, {CURRENT_CTE},
cs AS (SELECT Invoice, line_no, StockCode, upper({strip_sql('Description')}) AS d, Quantity, InvoiceDate, Price, CustomerID,
              {strip_sql('Country')} AS Country FROM cur
       WHERE NOT starts_with(Invoice, 'C')
         AND (StockCode IS NULL OR NOT (StockCode IN ({NON_PRODUCT_LIST}) OR starts_with(StockCode, 'gift_')))
         AND Quantity > 0 AND Price > 0),
cs2 AS (SELECT * FROM cs WHERE d IS NULL OR d NOT IN ({ADMIN_LIST}))
SELECT Invoice, line_no, cs2.StockCode, coalesce(m.canon, d) AS Description, Quantity, InvoiceDate, Price, CustomerID,
       Country, CAST(Quantity AS DOUBLE) * Price AS Revenue
FROM cs2 LEFT JOIN modes m ON m.StockCode = cs2.StockCode WHERE coalesce(m.canon, d) IS NOT NULL"""

STREAMING_CUSTOMER_TOTALS_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT *, NOT starts_with(Invoice, 'C') AND Quantity > 0 AND Price > 0 AS sale FROM cur WHERE CustomerID IS NOT NULL)
SELECT CustomerID, CAST(count(DISTINCT Invoice) FILTER (WHERE sale) AS BIGINT) AS orders,
       coalesce(sum(CAST(Quantity AS DOUBLE) * Price) FILTER (WHERE sale), 0.0) AS revenue,
       CAST(count(DISTINCT Invoice) FILTER (WHERE starts_with(Invoice, 'C')) AS BIGINT) AS returns,
       max(InvoiceDate) FILTER (WHERE sale) AS last_purchase
FROM c GROUP BY CustomerID"""

_VALUES = ["StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country"]

FEED_LATENESS_REPORT_SQL = f"""WITH {FEED_CTE},
o AS (SELECT *, lag(received_at) OVER w AS prev_r, {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _VALUES)}
      FROM f WINDOW w AS (PARTITION BY Invoice, line_no ORDER BY received_at, batch_id, Quantity NULLS FIRST,
                          Price NULLS FIRST, Description NULLS FIRST)),
r AS (SELECT CAST(received_at AS DATE) AS day, prev_r IS NULL AS first,
             prev_r IS NOT NULL AND {" AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in _VALUES)} AS redelivery,
             CAST(floor((epoch_us(received_at) - epoch_us(InvoiceDate)) / 60000000) AS BIGINT) AS delay FROM o)
SELECT day, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(*) FILTER (WHERE first) AS BIGINT) AS first_deliveries,
       CAST(count(*) FILTER (WHERE redelivery) AS BIGINT) AS redeliveries,
       CAST(count(*) FILTER (WHERE NOT first AND NOT redelivery) AS BIGINT) AS corrections,
       quantile_cont(delay, 0.5) FILTER (WHERE first) AS p50_delay, max(delay) FILTER (WHERE first) AS max_delay,
       CAST(count(*) FILTER (WHERE first AND delay > 1440) AS BIGINT) AS late_1d
FROM r GROUP BY day"""
