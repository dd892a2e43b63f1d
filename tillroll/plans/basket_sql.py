"""Reference SQL (DuckDB) for market-basket mining (level-wise counting by self-joins)."""

from tillroll.plans.sql_common import CLEAN_CTES

BASKET_CTES = CLEAN_CTES + """,
bi AS (SELECT DISTINCT Invoice, StockCode AS item FROM sales),
sz AS (SELECT Invoice, count(*) AS size FROM bi GROUP BY Invoice),
capt AS (SELECT CAST(floor(quantile_cont(size, 0.95)) AS BIGINT) AS cap FROM sz),
kept AS (SELECT Invoice FROM sz, capt WHERE size >= 2 AND size <= cap),
kp AS (SELECT bi.* FROM bi JOIN kept USING (Invoice)),
nk AS (SELECT count(*) AS nk FROM kept),
prod AS (SELECT item FROM kp, nk GROUP BY item, nk HAVING count(*) > greatest(floor(nk * 0.01), 50)),
b AS (SELECT kp.* FROM kp JOIN prod USING (item)),
nbk AS (SELECT count(DISTINCT Invoice) AS n FROM b),
c1 AS (SELECT item, count(*) AS c FROM b GROUP BY item),
f1 AS (SELECT item FROM c1, nbk WHERE c / n >= 0.02),
bf AS (SELECT b.* FROM b JOIN f1 USING (item)),
c2 AS (SELECT x.item AS i1, y.item AS i2, count(*) AS c FROM bf x JOIN bf y ON x.Invoice = y.Invoice AND x.item < y.item
       GROUP BY 1, 2),
f2 AS (SELECT i1, i2 FROM c2, nbk WHERE c / n >= 0.02),
c3 AS (SELECT x.item AS i1, y.item AS i2, z.item AS i3, count(*) AS c
       FROM bf x JOIN bf y ON x.Invoice = y.Invoice AND x.item < y.item
            JOIN bf z ON x.Invoice = z.Invoice AND y.item < z.item
       GROUP BY 1, 2, 3),
its AS (
  SELECT items, CAST(len(items) AS INTEGER) AS itemset_size, CAST(c AS BIGINT) AS invoices, c / n AS support FROM (
    SELECT [item] AS items, c FROM c1 UNION ALL
    SELECT [i1, i2], c FROM c2 UNION ALL
    SELECT [i1, i2, i3], c FROM c3) t, nbk
  WHERE c / n >= 0.02),
splits AS (
  SELECT items, [items[1]] AS a, [items[2]] AS q FROM its WHERE itemset_size = 2 UNION ALL
  SELECT items, [items[2]], [items[1]] FROM its WHERE itemset_size = 2 UNION ALL
  SELECT items, [items[1]], [items[2], items[3]] FROM its WHERE itemset_size = 3 UNION ALL
  SELECT items, [items[2]], [items[1], items[3]] FROM its WHERE itemset_size = 3 UNION ALL
  SELECT items, [items[3]], [items[1], items[2]] FROM its WHERE itemset_size = 3 UNION ALL
  SELECT items, [items[1], items[2]], [items[3]] FROM its WHERE itemset_size = 3 UNION ALL
  SELECT items, [items[1], items[3]], [items[2]] FROM its WHERE itemset_size = 3 UNION ALL
  SELECT items, [items[2], items[3]], [items[1]] FROM its WHERE itemset_size = 3),
rules AS (
  SELECT sp.a AS antecedents, sp.q AS consequents, ia.support AS antecedent_support,
         iq.support AS consequent_support, s.support AS support, s.support / ia.support AS confidence,
         s.support / ia.support / iq.support AS lift
  FROM splits sp JOIN its s ON s.items = sp.items JOIN its ia ON ia.items = sp.a JOIN its iq ON iq.items = sp.q
  WHERE s.support / ia.support / iq.support >= 1.5),
descr AS (SELECT StockCode, min(Description) AS description FROM sales GROUP BY StockCode),
pairs AS (
  SELECT antecedents[1] AS antecedent_code, consequents[1] AS consequent_code, support, confidence, lift,
         CAST(row_number() OVER (ORDER BY lift DESC, antecedents[1], consequents[1]) AS BIGINT) AS lift_rank
  FROM rules WHERE len(antecedents) = 1 AND len(consequents) = 1),
xs AS (
  SELECT antecedent_code AS product_code, consequent_code AS recommendation_code,
         coalesce(dp.description, antecedent_code) AS product_description,
         coalesce(dr.description, consequent_code) AS recommendation_description, support, confidence, lift,
         CAST(row_number() OVER (PARTITION BY antecedent_code ORDER BY lift DESC, consequent_code) AS INTEGER) AS rank
  FROM pairs LEFT JOIN descr dp ON dp.StockCode = antecedent_code LEFT JOIN descr dr ON dr.StockCode = consequent_code
  QUALIFY rank <= 5)"""

BASKET_SIZES_SQL = f"""WITH {BASKET_CTES}
SELECT Invoice, CAST(size AS BIGINT) AS size, cap, size >= 2 AND size <= cap AS kept FROM sz, capt"""

FREQUENT_ITEMSETS_SQL = f"WITH {BASKET_CTES}\nSELECT * FROM its"

ITEMSET_SIZE_COUNTS_SQL = f"""WITH {BASKET_CTES}
SELECT itemset_size, CAST(count(*) AS BIGINT) AS itemsets FROM its GROUP BY 1"""

TOP_SINGLE_ITEMS_SQL = f"""WITH {BASKET_CTES}
SELECT CAST(row_number() OVER (ORDER BY support DESC, items[1]) AS INTEGER) AS rank, items[1] AS StockCode,
       description, invoices, support
FROM its LEFT JOIN descr ON descr.StockCode = items[1] WHERE itemset_size = 1 ORDER BY rank LIMIT 10"""

MARKET_BASKET_RULES_SQL = f"WITH {BASKET_CTES}\nSELECT * FROM rules"


def _desc(col: str) -> str:
    return (f"(SELECT string_agg(coalesce(d.description, u.code), ' + ' ORDER BY u.pos) "
            f"FROM (SELECT unnest({col}) AS code, generate_subscripts({col}, 1) AS pos) u "
            f"LEFT JOIN descr d ON d.StockCode = u.code)")


RULE_METRICS_SQL = f"""WITH {BASKET_CTES}
SELECT antecedents, consequents,
       support - antecedent_support * consequent_support AS leverage,
       CASE WHEN confidence <> 1 THEN (1 - consequent_support) / (1 - confidence) END AS conviction,
       (support - antecedent_support * consequent_support)
         / greatest(support * (1 - antecedent_support), antecedent_support * (consequent_support - support)) AS zhangs_metric,
       support / (antecedent_support + consequent_support - support) AS jaccard,
       CASE WHEN consequent_support = 1 THEN 0.0 ELSE (confidence - consequent_support) / (1 - consequent_support) END AS certainty,
       (support / antecedent_support + support / consequent_support) / 2 AS kulczynski,
       1.0 AS representativity,
       CAST(len(antecedents) AS INTEGER) AS antecedent_len, CAST(len(consequents) AS INTEGER) AS consequent_len,
       array_to_string(antecedents, ', ') AS antecedents_str, array_to_string(consequents, ', ') AS consequents_str,
       {_desc('antecedents')} AS antecedent_desc, {_desc('consequents')} AS consequent_desc
FROM rules"""

LIFT_BANDS_SQL = f"""WITH {BASKET_CTES}
SELECT CAST(count(*) AS BIGINT) AS rules, CAST(count(*) FILTER (WHERE lift > 2) AS BIGINT) AS over_2,
       CAST(count(*) FILTER (WHERE lift > 5) AS BIGINT) AS over_5,
       CAST(count(*) FILTER (WHERE lift > 10) AS BIGINT) AS over_10
FROM rules"""

PAIR_RULES_SQL = f"""WITH {BASKET_CTES}
SELECT antecedent_code, consequent_code, support, confidence, lift, lift_rank, lift_rank <= 15 AS top15 FROM pairs"""

CROSS_SELL_TABLE_SQL = f"WITH {BASKET_CTES}\nSELECT * FROM xs"

RULE_EDGES_SQL = f"""WITH {BASKET_CTES},
e AS (SELECT least(antecedent_code, consequent_code) AS node_a, greatest(antecedent_code, consequent_code) AS node_b,
             max(lift) AS weight FROM pairs WHERE lift_rank <= 50 GROUP BY 1, 2)
SELECT node_a, node_b, weight, substr(coalesce(da.description, node_a), 1, 30) AS label_a,
       substr(coalesce(db.description, node_b), 1, 30) AS label_b
FROM e LEFT JOIN descr da ON da.StockCode = node_a LEFT JOIN descr db ON db.StockCode = node_b"""

BASKET_SUMMARY_SQL = f"""WITH {BASKET_CTES}
SELECT CAST(n AS BIGINT) AS invoices, (SELECT CAST(count(*) AS BIGINT) FROM prod) AS products,
       (SELECT CAST(count(*) AS BIGINT) FROM its) AS itemsets, (SELECT CAST(count(*) AS BIGINT) FROM rules) AS rules,
       (SELECT CAST(count(*) AS BIGINT) FROM pairs) AS pair_rules,
       (SELECT CAST(count(DISTINCT product_code) AS BIGINT) FROM xs) AS products_with_rules
FROM nbk"""

CROSS_SELL_LOOKUP_SQL = f"""WITH {BASKET_CTES}
SELECT product_code, list({{'code': recommendation_code, 'description': recommendation_description, 'lift': lift}}
                          ORDER BY lift DESC, recommendation_code) AS recommendations
FROM xs GROUP BY product_code"""

ANSWER_CROSS_SELL_REQUESTS_SQL = f"""WITH {BASKET_CTES},
rq AS (SELECT DISTINCT ON (request_id) request_id, product_code, coalesce(n, 5) AS n
       FROM service_requests WHERE endpoint = 'cross_sell' ORDER BY request_id)
SELECT request_id, 'ok' AS status, rank, recommendation_code, recommendation_description, lift
FROM rq JOIN xs ON xs.product_code = rq.product_code WHERE n BETWEEN 1 AND 20 AND rank <= n
UNION ALL
SELECT request_id, 'not_found', NULL, NULL, NULL, NULL FROM rq
WHERE n BETWEEN 1 AND 20 AND (product_code IS NULL OR product_code NOT IN (SELECT product_code FROM xs))
UNION ALL
SELECT request_id, 'invalid', NULL, NULL, NULL, NULL FROM rq WHERE NOT (n BETWEEN 1 AND 20)"""
