"""Reference SQL (DuckDB) for returns."""

from tillroll.plans.sql_common import CLEAN_CTES

MATCH_RETURNS_TO_SALES_SQL = f"""
WITH {CLEAN_CTES},
returned AS (SELECT *, row_number() OVER () AS n FROM cancels WHERE CustomerID IS NOT NULL),
fitting AS (
  SELECT r.n, s.Invoice AS sale_invoice, s.InvoiceDate AS sale_date,
         row_number() OVER (PARTITION BY r.n ORDER BY s.InvoiceDate DESC, s.Invoice DESC) AS place
  FROM returned r JOIN csales s
    ON s.CustomerID = r.CustomerID AND s.StockCode = r.StockCode AND s.InvoiceDate <= r.InvoiceDate)
SELECT r.Invoice, r.StockCode, r.CustomerID, r.InvoiceDate, abs(CAST(r.Quantity AS DOUBLE)) * abs(r.Price) AS return_value,
       f.sale_invoice, f.sale_date,
       CAST(floor((epoch_us(r.InvoiceDate) - epoch_us(f.sale_date)) / 86400000000) AS BIGINT) AS days_to_return
FROM returned r LEFT JOIN fitting f ON f.n = r.n AND f.place = 1"""
