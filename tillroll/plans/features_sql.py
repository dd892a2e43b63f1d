"""Reference SQL (DuckDB) for the feature snapshot and its reports."""

from tillroll.plans.sql_common import CLEAN_CTES

_DAYS = "86400000000"


def _days(later: str, earlier: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / {_DAYS}) AS BIGINT)"


def _win(n: int) -> str:
    return f"InvoiceDate > S - INTERVAL {n} DAY"


_PRIOR = "InvoiceDate > S - INTERVAL 60 DAY AND InvoiceDate <= S - INTERVAL 30 DAY"

FEATURE_CTES = CLEAN_CTES + f""",
snap AS (SELECT max(InvoiceDate) - INTERVAL 90 DAY AS S, max(InvoiceDate) AS M FROM csales),
fr AS (SELECT c.*, S FROM csales c, snap WHERE InvoiceDate <= S),
rfm AS (
  SELECT CustomerID, CAST(count(DISTINCT Invoice) AS BIGINT) AS frequency, sum(Revenue) AS monetary,
         CAST(sum(Quantity) AS BIGINT) AS total_units, CAST(count(*) AS BIGINT) AS total_line_items,
         {_days('any_value(S)', 'max(InvoiceDate)')} AS recency_days,
         {_days('max(InvoiceDate)', 'min(InvoiceDate)')} AS tenure_days,
         {_days('any_value(S)', 'min(InvoiceDate)')} AS customer_age_days,
         CAST(count(DISTINCT StockCode) AS BIGINT) AS unique_products,
         count(DISTINCT StockCode) / greatest(count(*), 1) AS product_diversity,
         CAST(count(DISTINCT date_trunc('month', InvoiceDate)) AS BIGINT) AS months_active
  FROM fr GROUP BY CustomerID),
orders AS (
  SELECT CustomerID, Invoice, sum(Revenue) AS v, sum(Quantity) AS u, count(DISTINCT StockCode) AS p,
         min(InvoiceDate) AS d FROM fr GROUP BY CustomerID, Invoice),
ordf AS (
  SELECT CustomerID, avg(v) AS avg_order_value, quantile_cont(v, 0.5) AS median_order_value,
         stddev_samp(v) AS std_v, max(v) AS max_order_value, avg(u) AS avg_basket_size,
         avg(p) AS avg_distinct_products_per_order FROM orders GROUP BY CustomerID),
gaps AS (
  SELECT CustomerID, {_days('d', 'lag(d) OVER (PARTITION BY CustomerID ORDER BY d, Invoice)')} AS g FROM orders),
cad AS (SELECT CustomerID, avg(g) AS ag, stddev_samp(g) AS sg, CAST(max(g) AS DOUBLE) AS mg FROM gaps GROUP BY CustomerID),
trend AS (
  SELECT CustomerID,
         coalesce(sum(Revenue) FILTER (WHERE {_win(30)}), 0.0) AS revenue_last_30d,
         CAST(count(DISTINCT Invoice) FILTER (WHERE {_win(30)}) AS BIGINT) AS orders_last_30d,
         coalesce(sum(Revenue) FILTER (WHERE {_win(60)}), 0.0) AS revenue_last_60d,
         CAST(count(DISTINCT Invoice) FILTER (WHERE {_win(60)}) AS BIGINT) AS orders_last_60d,
         coalesce(sum(Revenue) FILTER (WHERE {_win(90)}), 0.0) AS revenue_last_90d,
         CAST(count(DISTINCT Invoice) FILTER (WHERE {_win(90)}) AS BIGINT) AS orders_last_90d,
         coalesce(sum(Revenue) FILTER (WHERE {_PRIOR}), 0.0) AS revenue_prior_30d,
         CAST(count(DISTINCT Invoice) FILTER (WHERE {_PRIOR}) AS BIGINT) AS orders_prior_30d
  FROM fr GROUP BY CustomerID),
geo AS (
  SELECT CustomerID, Country AS primary_country FROM (
    SELECT CustomerID, Country, row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, Country) AS rn
    FROM fr GROUP BY CustomerID, Country) t WHERE rn = 1),
ret AS (
  SELECT CustomerID, count(DISTINCT Invoice) AS rc, sum(CAST(abs(Quantity) AS DOUBLE) * abs(Price)) AS rv
  FROM cancels, snap WHERE InvoiceDate <= S AND CustomerID IS NOT NULL GROUP BY CustomerID),
tgt AS (
  SELECT CustomerID, sum(Revenue) AS tr, count(DISTINCT Invoice) AS tn
  FROM csales, snap WHERE InvoiceDate > S GROUP BY CustomerID),
feat AS (
  SELECT r.CustomerID, frequency, monetary, total_units, total_line_items, recency_days, tenure_days,
         customer_age_days, avg_order_value, median_order_value, coalesce(std_v, 0.0) AS std_order_value,
         max_order_value, avg_basket_size, avg_distinct_products_per_order,
         coalesce(ag, CAST(recency_days AS DOUBLE)) AS avg_days_between_orders,
         coalesce(sg, 0.0) AS std_days_between_orders,
         coalesce(mg, CAST(recency_days AS DOUBLE)) AS max_days_between_orders,
         unique_products, product_diversity, revenue_last_30d, orders_last_30d, revenue_last_60d,
         orders_last_60d, revenue_last_90d, orders_last_90d, revenue_prior_30d, orders_prior_30d,
         revenue_last_30d / (revenue_prior_30d + 0.01) AS revenue_trend_ratio, months_active,
         primary_country, CAST(primary_country = 'United Kingdom' AS INTEGER) AS is_uk,
         CAST(coalesce(rc, 0) AS BIGINT) AS return_count, coalesce(rv, 0.0) AS return_value,
         coalesce(rv, 0.0) / (monetary + 0.01) AS return_rate,
         CAST(frequency = 1 AS INTEGER) AS is_one_time_customer,
         coalesce(tr, 0.0) AS target_revenue_90d, CAST(coalesce(tn, 0) AS BIGINT) AS target_orders_90d,
         CAST(coalesce(tn, 0) > 0 AS INTEGER) AS target_purchased_90d
  FROM rfm r JOIN ordf USING (CustomerID) JOIN cad USING (CustomerID) JOIN trend USING (CustomerID)
       JOIN geo USING (CustomerID) LEFT JOIN ret USING (CustomerID) LEFT JOIN tgt USING (CustomerID))"""

CUSTOMER_FEATURES_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM feat"

CUSTOMER_RFM_FEATURES_SQL = f"""WITH {FEATURE_CTES}
SELECT CustomerID, frequency, monetary, total_units, total_line_items, recency_days, tenure_days,
       customer_age_days, unique_products, product_diversity, months_active FROM feat"""

CUSTOMER_ORDER_FEATURES_SQL = f"""WITH {FEATURE_CTES}
SELECT CustomerID, avg_order_value, median_order_value, std_order_value, max_order_value, avg_basket_size,
       avg_distinct_products_per_order, avg_days_between_orders, std_days_between_orders,
       max_days_between_orders FROM feat"""

CUSTOMER_TREND_FEATURES_SQL = f"""WITH {FEATURE_CTES}
SELECT CustomerID, revenue_last_30d, orders_last_30d, revenue_last_60d, orders_last_60d, revenue_last_90d,
       orders_last_90d, revenue_prior_30d, orders_prior_30d, revenue_trend_ratio FROM feat"""

CUSTOMER_GEO_RETURN_FEATURES_SQL = f"""WITH {FEATURE_CTES}
SELECT CustomerID, primary_country, is_uk, return_count, return_value, return_rate FROM feat"""

CUSTOMER_TARGETS_SQL = f"""WITH {FEATURE_CTES}
SELECT CustomerID, target_revenue_90d, target_orders_90d, target_purchased_90d FROM feat"""

SNAPSHOT_METADATA_SQL = f"""WITH {FEATURE_CTES}
SELECT strftime(S, '%Y-%m-%dT%H:%M:%S') AS snapshot_date, strftime(M, '%Y-%m-%dT%H:%M:%S') AS data_max_date,
       90 AS target_window_days, (SELECT CAST(count(*) AS BIGINT) FROM feat) AS n_customers, 34 AS n_features,
       ['target_revenue_90d', 'target_orders_90d', 'target_purchased_90d'] AS target_columns,
       'CustomerID' AS id_column
FROM snap"""

TEMPORAL_SPLIT_SUMMARY_SQL = f"""WITH {FEATURE_CTES},
f AS (SELECT DISTINCT CustomerID FROM csales, snap WHERE InvoiceDate <= S),
t AS (SELECT DISTINCT CustomerID FROM csales, snap WHERE InvoiceDate > S)
SELECT S AS snapshot, M AS data_max,
       (SELECT CAST(count(*) AS BIGINT) FROM csales, snap WHERE InvoiceDate <= S) AS feature_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM csales, snap WHERE InvoiceDate > S) AS target_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM f) AS feature_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM t) AS target_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM f JOIN t USING (CustomerID)) AS overlap_customers
FROM snap"""

TARGET_DISTRIBUTION_SQL = f"""WITH {FEATURE_CTES}
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE target_purchased_90d = 1) AS BIGINT) AS purchased,
       count(*) FILTER (WHERE target_purchased_90d = 1) * 100.0 / count(*) AS purchased_pct,
       CAST(count(*) - count(*) FILTER (WHERE target_purchased_90d = 1) AS BIGINT) AS churned,
       (count(*) - count(*) FILTER (WHERE target_purchased_90d = 1)) * 100.0 / count(*) AS churned_pct,
       count(*) FILTER (WHERE target_revenue_90d = 0) * 100.0 / count(*) AS zero_revenue_pct,
       avg(target_revenue_90d) AS mean_revenue, quantile_cont(target_revenue_90d, 0.5) AS median_revenue,
       max(target_revenue_90d) AS max_revenue
FROM feat"""

_NUMERIC = ["frequency", "monetary", "total_units", "total_line_items", "recency_days", "tenure_days",
            "customer_age_days", "avg_order_value", "median_order_value", "std_order_value",
            "max_order_value", "avg_basket_size", "avg_distinct_products_per_order",
            "avg_days_between_orders", "std_days_between_orders", "max_days_between_orders",
            "unique_products", "product_diversity", "revenue_last_30d", "orders_last_30d",
            "revenue_last_60d", "orders_last_60d", "revenue_last_90d", "orders_last_90d",
            "revenue_prior_30d", "orders_prior_30d", "revenue_trend_ratio", "months_active", "is_uk",
            "return_count", "return_value", "return_rate", "is_one_time_customer"]

TARGET_CORRELATIONS_SQL = f"""WITH {FEATURE_CTES},
c AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, corr(CAST({c} AS DOUBLE), CAST(target_purchased_90d AS DOUBLE)) AS r FROM feat"
    for c in _NUMERIC)}),
c2 AS (SELECT feature, CASE WHEN isnan(r) THEN NULL ELSE r END AS correlation FROM c)
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER) AS rank,
       feature, correlation
FROM c2 ORDER BY rank LIMIT 15"""

REPURCHASE_BY_RECENCY_SQL = f"""WITH {FEATURE_CTES},
b AS (SELECT * FROM (VALUES (1, '(0,7]', 0, 7), (2, '(7,14]', 7, 14), (3, '(14,30]', 14, 30),
        (4, '(30,60]', 30, 60), (5, '(60,90]', 60, 90), (6, '(90,180]', 90, 180), (7, '(180,365]', 180, 365),
        (8, '(365,9999]', 365, 9999)) t(band_order, band, lo, hi))
SELECT CAST(band_order AS INTEGER) AS band_order, band, CAST(count(*) AS BIGINT) AS customers,
       avg(target_purchased_90d) AS repurchase_rate
FROM feat JOIN b ON recency_days > lo AND recency_days <= hi GROUP BY band_order, band"""
