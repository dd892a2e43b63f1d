"""Reference SQL (DuckDB) for RFM scoring and segment reports."""

from tillroll import config
from tillroll.plans.features_sql import FEATURE_CTES
from tillroll.plans.sql_common import half_up


def _bucket(rank: str) -> str:
    return f"CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ({rank} - 1) * 5 // (n - 1) + CASE WHEN ({rank} - 1) * 5 % (n - 1) > 0 THEN 1 ELSE 0 END) END"


SEGMENT_CTES = FEATURE_CTES + f""",
nn AS (SELECT count(*) AS n FROM feat),
rk AS (SELECT CustomerID, row_number() OVER (ORDER BY recency_days, CustomerID) AS rr,
              row_number() OVER (ORDER BY frequency, CustomerID) AS fr_,
              row_number() OVER (ORDER BY monetary, CustomerID) AS mr FROM feat),
sc AS (SELECT CustomerID, CAST(6 - {_bucket('rr')} AS INTEGER) AS R_score, CAST({_bucket('fr_')} AS INTEGER) AS F_score,
              CAST({_bucket('mr')} AS INTEGER) AS M_score FROM rk, nn),
seg AS (
  SELECT CustomerID, R_score, F_score, M_score,
         CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR) AS RFM_score,
         CASE WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'Champions'
              WHEN R_score <= 2 AND F_score >= 4 AND M_score >= 4 THEN 'Cannot Lose Them'
              WHEN R_score >= 3 AND F_score >= 3 AND M_score >= 3 THEN 'Loyal Customers'
              WHEN R_score >= 4 AND F_score = 1 THEN 'New Customers'
              WHEN R_score >= 4 AND F_score = 2 THEN 'Potential Loyalists'
              WHEN R_score <= 3 AND F_score >= 3 AND M_score >= 3 THEN 'At Risk'
              WHEN R_score <= 2 AND F_score <= 2 AND M_score <= 2 THEN CASE WHEN R_score = 2 THEN 'Hibernating' ELSE 'Lost' END
              ELSE 'Need Attention' END AS segment
  FROM sc),
prof AS (
  SELECT segment, count(*) AS customers, sum(monetary) AS rev, avg(recency_days) AS rec, avg(frequency) AS fq,
         avg(monetary) AS mon, avg(avg_order_value) AS aov, avg(target_purchased_90d) AS rate,
         avg(target_revenue_90d) AS fut
  FROM seg JOIN feat USING (CustomerID) GROUP BY segment),
profile AS (
  SELECT segment, CAST(row_number() OVER (ORDER BY rev DESC, segment) AS INTEGER) AS rank,
         CAST(customers AS BIGINT) AS customers,
         {half_up('customers * 100.0 / sum(customers) OVER ()', 1)} AS pct_of_customers,
         {half_up('rev', 2)} AS total_revenue, {half_up('rev * 100.0 / sum(rev) OVER ()', 1)} AS pct_of_revenue,
         {half_up('rec', 2)} AS avg_recency, {half_up('fq', 2)} AS avg_frequency, {half_up('mon', 2)} AS avg_monetary,
         {half_up('aov', 2)} AS avg_aov, {half_up('rate', 2)} AS repurchase_rate,
         {half_up('fut', 2)} AS avg_future_90d_revenue
  FROM prof)"""

RFM_SEGMENTS_SQL = f"WITH {SEGMENT_CTES}\nSELECT * FROM seg"

SEGMENT_PROFILE_SQL = f"WITH {SEGMENT_CTES}\nSELECT * FROM profile"

SEGMENT_RATE_BANDS_SQL = f"""WITH {SEGMENT_CTES}
SELECT segment, repurchase_rate,
       CASE WHEN repurchase_rate < 0.3 THEN 'low' WHEN repurchase_rate < 0.6 THEN 'medium' ELSE 'high' END AS band
FROM profile"""

RFM_SCORE_BALANCE_SQL = f"""WITH {SEGMENT_CTES},
g AS (SELECT d AS dimension, s AS score FROM (VALUES ('R'), ('F'), ('M')) a(d), range(1, 6) b(s)),
l AS (SELECT 'R' AS dimension, R_score AS score FROM seg UNION ALL SELECT 'F', F_score FROM seg
      UNION ALL SELECT 'M', M_score FROM seg),
c AS (SELECT dimension, score, count(*) AS customers FROM l GROUP BY 1, 2)
SELECT g.dimension, CAST(g.score AS INTEGER) AS score, CAST(coalesce(customers, 0) AS BIGINT) AS customers
FROM g LEFT JOIN c ON g.dimension = c.dimension AND g.score = c.score"""

_ACTIONS = " UNION ALL ".join(
    "SELECT '{}' AS segment, '{}' AS strategy, '{}' AS tactics".format(
        s, a.replace("'", "''"), t.replace("'", "''"))
    for s, (a, t) in config.SEGMENT_ACTIONS.items())

SEGMENT_ACTION_TABLE_SQL = f"""WITH {SEGMENT_CTES},
a AS ({_ACTIONS})
SELECT a.segment, CAST(coalesce(customers, 0) AS BIGINT) AS customers, coalesce(pct_of_revenue, 0.0) AS pct_of_revenue,
       CASE WHEN customers IS NULL THEN 'n/a'
            ELSE CAST(CAST(round(CAST(repurchase_rate AS DECIMAL(20,10)) * 100, 0) AS BIGINT) AS VARCHAR) || '%' END
         AS repurchase_pct,
       strategy, tactics
FROM a LEFT JOIN profile USING (segment) ORDER BY pct_of_revenue DESC, segment"""

CLUSTER_INPUTS_SQL = f"""WITH {FEATURE_CTES},
raw AS (SELECT CustomerID, CAST(recency_days AS DOUBLE) AS recency_days, ln(1 + frequency) AS frequency,
               ln(1 + monetary) AS monetary, ln(1 + avg_order_value) AS avg_order_value,
               CAST(tenure_days AS DOUBLE) AS tenure_days, ln(1 + unique_products) AS unique_products FROM feat),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
                         for c in ("recency_days", "frequency", "monetary", "avg_order_value", "tenure_days", "unique_products"))} FROM raw)
SELECT CustomerID, {", ".join(f"({c} - m_{c}) / s_{c} AS z_{c}"
                              for c in ("recency_days", "frequency", "monetary", "avg_order_value", "tenure_days", "unique_products"))}
FROM raw, st"""
