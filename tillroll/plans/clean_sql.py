"""Reference SQL (DuckDB) for the cleaning jobs."""

from tillroll.plans.sql_common import ADMIN_LIST, CLEAN_CTES, LINES_CTE, NON_PRODUCT_LIST, half_up, strip_sql

CLEAN_TRANSACTIONS_SQL = f"""WITH {CLEAN_CTES}
SELECT * FROM sales"""

CLEANING_AUDIT_SQL = f"""WITH {LINES_CTE},
f AS (
  SELECT StockCode,
         NOT starts_with(Invoice, 'C') AS s2,
         NOT starts_with(Invoice, 'C')
           AND (StockCode IS NULL OR NOT (StockCode IN ({NON_PRODUCT_LIST}) OR starts_with(StockCode, 'gift_'))) AS s3,
         upper({strip_sql('Description')}) AS d, Quantity > 0 AND Price > 0 AS pos
  FROM lines),
g AS (SELECT *, s3 AND coalesce(pos, false) AS s4,
             s3 AND coalesce(pos, false) AND (d IS NULL OR d NOT IN ({ADMIN_LIST})) AS s5 FROM f),
hm AS (SELECT DISTINCT StockCode FROM g WHERE s5 AND d IS NOT NULL),
c AS (
  SELECT count(*) AS c1, count(*) FILTER (WHERE s2) AS c2, count(*) FILTER (WHERE s3) AS c3,
         count(*) FILTER (WHERE s4) AS c4, count(*) FILTER (WHERE s5) AS c5,
         count(*) FILTER (WHERE s5 AND hm.StockCode IS NOT NULL) AS c6
  FROM g LEFT JOIN hm USING (StockCode)),
s AS (
  SELECT 1 AS stage_order, 'raw' AS stage, c1 AS rows, c1 AS raw FROM c UNION ALL
  SELECT 2, 'after_removing_cancellations', c2, c1 FROM c UNION ALL
  SELECT 3, 'after_dropping_non_product_codes', c3, c1 FROM c UNION ALL
  SELECT 4, 'after_dropping_non_positive', c4, c1 FROM c UNION ALL
  SELECT 5, 'after_dropping_admin_desc', c5, c1 FROM c UNION ALL
  SELECT 6, 'after_canonicalizing_descriptions', c6, c1 FROM c)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(rows AS BIGINT) AS rows,
       CAST(coalesce(lag(rows) OVER (ORDER BY stage_order) - rows, 0) AS BIGINT) AS dropped,
       {half_up('rows * 100.0 / raw', 2)} AS pct_of_raw
FROM s"""

DESCRIPTION_VARIANTS_SQL = f"""WITH {CLEAN_CTES},
v AS (SELECT StockCode, count(DISTINCT Description) AS variants FROM pre2
      WHERE Description IS NOT NULL GROUP BY StockCode HAVING count(DISTINCT Description) > 1),
r AS (SELECT *, row_number() OVER (ORDER BY variants DESC, StockCode) AS rn FROM v),
a AS (SELECT StockCode, count(DISTINCT Description) AS av FROM sales GROUP BY StockCode)
SELECT r.StockCode, CAST(variants AS BIGINT) AS variants, rn <= 5 AS top5,
       CAST(coalesce(av, 0) AS BIGINT) AS after_variants
FROM r LEFT JOIN a USING (StockCode)"""

GUEST_SUMMARY_SQL = f"""WITH {CLEAN_CTES}
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS guest_rows,
       sum(Revenue) AS revenue, coalesce(sum(Revenue) FILTER (WHERE CustomerID IS NULL), 0.0) AS guest_revenue,
       coalesce(sum(Revenue) FILTER (WHERE CustomerID IS NULL), 0.0) * 100.0 / sum(Revenue) AS guest_revenue_pct
FROM sales"""
