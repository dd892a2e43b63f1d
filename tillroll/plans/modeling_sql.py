"""Reference SQL (DuckDB) for model inputs and record inputs."""

from tillroll import config
from tillroll.plans.basket_sql import BASKET_CTES
from tillroll.plans.modeling import default_feature_names
from tillroll.plans.segment_sql import SEGMENT_CTES


def _matrix_values() -> str:
    parts = []
    for name in default_feature_names():
        if name.startswith("segment_"):
            label = name[len("segment_"):].replace("'", "''")
            parts.append(f"CASE WHEN segment = '{label}' THEN 1.0 ELSE 0.0 END")
        else:
            parts.append(f"CAST({name} AS DOUBLE)")
    return ", ".join(parts)


_NAMES = ", ".join("'" + n.replace("'", "''") + "'" for n in default_feature_names())

FEATURE_MATRIX_SQL = f"""WITH {SEGMENT_CTES}
SELECT CustomerID, [{_matrix_values()}] AS features, [{_NAMES}] AS feature_names
FROM feat JOIN seg USING (CustomerID)"""

SPLIT_CTES = SEGMENT_CTES + f""",
fl AS (SELECT CustomerID, target_revenue_90d > 0 AS flag, md5(CustomerID) AS h FROM feat),
sp AS (SELECT CustomerID, flag,
              CASE WHEN row_number() OVER (PARTITION BY flag ORDER BY h, CustomerID)
                        <= round(CAST(count(*) OVER (PARTITION BY flag) AS DECIMAL(38,6)) * {config.TEST_FRACTION})
                   THEN 'test' ELSE 'train' END AS split FROM fl),
tr AS (SELECT f.*, split FROM feat f JOIN sp USING (CustomerID))"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTES}\nSELECT CustomerID, flag, split FROM sp"

BASELINE_MEDIAN_METRICS_SQL = f"""WITH {SPLIT_CTES},
m AS (SELECT quantile_cont(target_revenue_90d, 0.5) AS m FROM tr WHERE split = 'train')
SELECT m AS median, avg(abs(target_revenue_90d - m)) AS mae, sqrt(avg(pow(target_revenue_90d - m, 2))) AS rmse,
       CAST(count(*) AS BIGINT) AS n_test
FROM tr, m WHERE split = 'test' GROUP BY m"""

BASELINE_MAJORITY_METRICS_SQL = f"""WITH {SPLIT_CTES},
m AS (SELECT CASE WHEN count(*) FILTER (WHERE target_purchased_90d = 1) > count(*) FILTER (WHERE target_purchased_90d = 0)
                  THEN 1 ELSE 0 END AS maj FROM tr WHERE split = 'train'),
c AS (SELECT maj, count(*) AS n, count(*) FILTER (WHERE target_purchased_90d = maj) AS hit,
             count(*) FILTER (WHERE maj = 1 AND target_purchased_90d = 1) AS tp,
             count(*) FILTER (WHERE maj = 1 AND target_purchased_90d = 0) AS fp,
             count(*) FILTER (WHERE maj = 0 AND target_purchased_90d = 1) AS fn
      FROM tr, m WHERE split = 'test' GROUP BY maj)
SELECT CAST(maj AS INTEGER) AS majority, hit * 1.0 / n AS accuracy,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       0.5 AS roc_auc, CAST(n AS BIGINT) AS n_test
FROM c"""

TOP_PRODUCT_CTES = """top AS (
  SELECT CustomerID, StockCode AS top_product_code, d AS top_product_desc, spend AS top_product_spend,
         CAST(units AS BIGINT) AS top_product_units FROM (
    SELECT CustomerID, StockCode, min(Description) AS d, sum(Revenue) AS spend, sum(Quantity) AS units,
           row_number() OVER (PARTITION BY CustomerID ORDER BY sum(Revenue) DESC, StockCode) AS rn
    FROM csales GROUP BY CustomerID, StockCode) t WHERE rn = 1)"""

CUSTOMER_TOP_PRODUCT_SQL = f"""WITH {BASKET_CTES}, {TOP_PRODUCT_CTES}
SELECT * FROM top"""

RECOMMENDATION_COVERAGE_SQL = f"""WITH {BASKET_CTES}, {TOP_PRODUCT_CTES}
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE top_product_code IN (SELECT product_code FROM xs)) AS BIGINT) AS covered,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE top_product_code IN (SELECT product_code FROM xs)) * 100.0
            / count(*) END AS covered_pct
FROM top"""
