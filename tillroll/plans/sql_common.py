"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference queries restate each job's result in plain SQL over the same
tables (registered as views under their table names); tests compare the
Spark jobs with them.  Timestamps are read as UTC wall-clock.
"""

from tillroll import config
from tillroll.functions.columns import WHITESPACE_CLASS


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


NON_PRODUCT_LIST = _quoted(config.NON_PRODUCT_CODES)
ADMIN_LIST = _quoted(config.ADMIN_DESCRIPTIONS)

LINES_CTE = """lines AS (
  SELECT Invoice, StockCode, Description, Quantity, timezone('UTC', InvoiceDate) AS InvoiceDate,
         Price, CustomerID, Country
  FROM invoice_lines)"""

VALID_CTE = LINES_CTE + """,
valid AS (
  SELECT *, CAST(Quantity AS DOUBLE) * Price AS revenue FROM lines
  WHERE NOT starts_with(Invoice, 'C') AND Quantity > 0 AND Price > 0)"""

CLEAN_CTES = LINES_CTE + f""",
pre AS (
  SELECT Invoice, StockCode, upper({strip_sql('Description')}) AS Description, Quantity,
         InvoiceDate, Price, CustomerID, {strip_sql('Country')} AS Country
  FROM lines
  WHERE NOT coalesce(starts_with(Invoice, 'C'), false)
    AND (StockCode IS NULL OR NOT (StockCode IN ({NON_PRODUCT_LIST}) OR starts_with(StockCode, 'gift_')))
    AND Quantity > 0 AND Price > 0),
pre2 AS (SELECT * FROM pre WHERE Description IS NULL OR Description NOT IN ({ADMIN_LIST})),
modes AS (
  SELECT StockCode, Description AS canon FROM (
    SELECT StockCode, Description,
           row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, Description) AS rn
    FROM pre2 WHERE Description IS NOT NULL GROUP BY StockCode, Description) t
  WHERE rn = 1),
sales AS (
  SELECT p.Invoice, p.StockCode, m.canon AS Description, p.Quantity, p.InvoiceDate, p.Price,
         p.CustomerID, p.Country, CAST(p.Quantity AS DOUBLE) * p.Price AS Revenue,
         p.Quantity >= {config.BULK_ORDER_QUANTITY} AS is_bulk_order,
         CAST(year(p.InvoiceDate) AS SMALLINT) AS "Year", CAST(month(p.InvoiceDate) AS TINYINT) AS "Month",
         dayname(p.InvoiceDate) AS DayOfWeek, CAST(hour(p.InvoiceDate) AS TINYINT) AS "Hour",
         CAST(p.InvoiceDate AS DATE) AS "Date"
  FROM pre2 p JOIN modes m ON p.StockCode = m.StockCode),
csales AS (SELECT * FROM sales WHERE CustomerID IS NOT NULL),
cancels AS (SELECT * FROM lines WHERE starts_with(Invoice, 'C'))"""


def half_up(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,9)), {places}) AS DOUBLE)"
