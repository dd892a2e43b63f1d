from tillroll.plans import records as rec
from tillroll.plans import strategy as st


def _inputs(spark):
    segments = spark.createDataFrame([("1", "Champions"), ("2", "Lost")], "CustomerID string, segment string")
    features = spark.createDataFrame([("1", 100.0, 3, 5), ("2", 50.0, 90, 1)],
                                     "CustomerID string, monetary double, recency_days long, frequency long")
    scores = spark.createDataFrame([("1", 400.0, 0.2), ("2", 10.0, 0.9)],
                                   "CustomerID string, predicted_clv double, churn_risk double")
    quads = st.strategy_quadrants(scores)
    prios = st.priority_scores(quads)
    drivers = spark.createDataFrame([("1", 1, "monetary", 100.0, -0.5)],
                                    "CustomerID string, rank int, feature string, value double, shap_impact double")
    top = spark.createDataFrame([("1", "A", "APPLE", 50.0, 3)], "CustomerID string, top_product_code string, "
                                "top_product_desc string, top_product_spend double, top_product_units long")
    xs = spark.createDataFrame([("A", "B", "APPLE", "BANANA", 0.1, 0.5, 2.345, 1)],
                               "product_code string, recommendation_code string, product_description string, "
                               "recommendation_description string, support double, confidence double, lift double, rank int")
    return segments, features, quads, prios, drivers, top, xs


def test_record_without_anchor_has_empty_products_and_null_anchor(spark):
    records = rec.build_records(*_inputs(spark))
    got = {r.customer_id: r for r in records.collect()}
    assert got["2"].anchor_product is None and got["2"].recommended_products == [] and got["2"].churn_drivers == []
    assert got["1"].recommended_products[0].lift == 2.35 and got["1"].anchor_product.code == "A"
    assert got["1"].action.name == "Reward & retain"
    violations = {r.check_name: r.violations for r in rec.validate_records(rec.flat_records(records)).collect()}
    assert set(violations.values()) == {0}
