"""Scores of today's customers from saved models, without training."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import modeling
from tillroll.plans.models import TrainedModel, load_model
from tillroll.plans.strategy import strategy_quadrants
from tillroll.sources.tables import written


def predictions(clv: TrainedModel, churn: TrainedModel, table: DataFrame) -> DataFrame:
    """(CustomerID, predicted_clv_90d, p_active) of the customers of a model table."""
    inputs = lambda model: modeling.feature_matrix(table, model.names).select("CustomerID", array_to_vector("features").alias("vec"))
    revenue = clv.model.transform(inputs(clv)).select(
        "CustomerID", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_clv_90d"))
    active = churn.model.transform(inputs(churn)).select("CustomerID", vector_to_array("probability")[1].alias("p_active"))
    return revenue.join(active, "CustomerID")


def input_report(clv: TrainedModel, churn: TrainedModel, table: DataFrame) -> DataFrame:
    """(model, kind, column_name): inputs that the data lack, which count as 0, and columns that a model doesn't know."""
    report = lambda name, model: modeling.feature_mismatch(table, model.names).select(F.lit(name).alias("model"), "*")
    return report("clv", clv).union(report("churn", churn))


def score_customers(spark: SparkSession, model_dir: str, features: DataFrame, segments: DataFrame) -> DataFrame:
    """Predicted revenue, churn risk and strategy quadrant of every customer, by the models saved under ``model_dir``.

    Fails if the data lack one of the models' inputs.
    """
    clv, churn = load_model(spark, f"{model_dir}/clv"), load_model(spark, f"{model_dir}/churn")
    table = modeling.model_table(features, segments)
    missing = [f"{r.model}: {r.column_name}" for r in input_report(clv, churn, table).where("kind = 'missing_in_data'").collect()]
    if missing:
        raise ValueError(f"model inputs missing in the data: {missing}")
    scored = written(predictions(clv, churn, table).withColumn("churn_risk", 1 - F.col("p_active")))
    quadrants = strategy_quadrants(scored, clv="predicted_clv_90d").select("CustomerID", "strategy_quadrant")
    return scored.join(quadrants, "CustomerID").join(table.select("CustomerID", "segment", "recency_days", "monetary"), "CustomerID").select(
        "CustomerID", "segment", "recency_days", "monetary", "predicted_clv_90d", "p_active", "churn_risk",
        (F.col("p_active") >= churn.threshold).cast("int").alias("predicted_active"), "strategy_quadrant")
