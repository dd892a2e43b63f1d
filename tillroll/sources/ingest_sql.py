"""Reference SQL (DuckDB) for ingestion of landed export records."""

from tillroll.plans.sql_common import strip_sql

_F = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country"]
_HEADER = " AND ".join(f"coalesce({f} = '{f}', false)" for f in _F)


def _nz(col: str) -> str:
    return f"nullif({strip_sql(col)}, '')"


TYPED_CTE = f"""body AS (SELECT * FROM raw_invoice_text WHERE NOT ({_HEADER})),
t0 AS (SELECT record_id, source_file, {_nz('Invoice')} AS inv, {_nz('StockCode')} AS code, Description,
              {_nz('Quantity')} AS qt, {_nz('InvoiceDate')} AS tt, {_nz('Price')} AS pt,
              nullif(regexp_replace({strip_sql('CustomerID')}, '\\.0$', ''), '') AS cust, Country FROM body),
t1 AS (SELECT *, CASE WHEN regexp_full_match(qt, '-?[0-9]+') THEN TRY_CAST(qt AS INTEGER) END AS q,
              coalesce(try_strptime(tt, '%Y-%m-%d %H:%M:%S'), try_strptime(tt, '%Y-%m-%d %H:%M'),
                       try_strptime(tt, '%m/%d/%Y %H:%M')) AS ts,
              CASE WHEN regexp_full_match(pt, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(pt AS DOUBLE) END AS p FROM t0),
t2 AS (SELECT *, CASE WHEN inv IS NULL THEN 'invoice' WHEN code IS NULL THEN 'stockcode' WHEN q IS NULL THEN 'quantity'
                      WHEN ts IS NULL THEN 'invoicedate' WHEN p IS NULL THEN 'price' END AS reason FROM t1)"""

INGEST_INVOICE_TEXT_SQL = f"""WITH {TYPED_CTE}
SELECT record_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN inv END AS Invoice, CASE WHEN reason IS NULL THEN code END AS StockCode,
       Description, CASE WHEN reason IS NULL THEN q END AS Quantity, CASE WHEN reason IS NULL THEN ts END AS InvoiceDate,
       CASE WHEN reason IS NULL THEN p END AS Price, CASE WHEN reason IS NULL THEN cust END AS CustomerID, Country
FROM t2"""

INGEST_QUARANTINE_SUMMARY_SQL = f"""WITH {TYPED_CTE},
u AS (SELECT source_file, coalesce(reason, 'ok') AS reason FROM t2 UNION ALL
      SELECT source_file, 'header' FROM raw_invoice_text WHERE {_HEADER})
SELECT source_file, reason, CAST(count(*) AS BIGINT) AS records FROM u GROUP BY 1, 2"""

DUPLICATE_EXPORT_RECORDS_SQL = f"""WITH body AS (SELECT * FROM raw_invoice_text WHERE NOT ({_HEADER}))
SELECT {", ".join(_F)}, CAST(count(*) AS BIGINT) AS copies, list(DISTINCT source_file ORDER BY source_file) AS files,
       min(record_id) AS first_record_id
FROM body GROUP BY {", ".join(_F)} HAVING count(*) > 1"""
