"""How far the customers' features have moved since the models were trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import round_half_up
from tillroll.operators.ordering import with_global_order
from tillroll.plans.features import NUMERIC_FEATURES, FeatureBuild


def distribution_gaps(then: DataFrame, now: DataFrame, columns: list[str], places: int = 6) -> DataFrame:
    """(feature, mean_then, mean_now, gap): the largest distance between a column's two cumulative distributions.

    All columns go through one order of (column, value), on counts of distinct
    values, so neither a column nor a table has to fit into one task.  Values are
    rounded half-up to ``places`` first; nulls are left out.
    """
    listed = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])).alias("f")
    long = then.select(listed, F.lit(1).alias("then"), F.lit(0).alias("now")).union(
        now.select(listed, F.lit(0).alias("then"), F.lit(1).alias("now"))).where("f.value IS NOT NULL")
    counts = long.groupBy("f.feature", round_half_up("f.value", places).alias("value")).agg(
        F.sum("then").alias("then"), F.sum("now").alias("now"), F.sum(F.col("f.value") * F.col("then")).alias("sum_then"),
        F.sum(F.col("f.value") * F.col("now")).alias("sum_now"))
    ordered = with_global_order(counts, ["feature", "value"], position=None, running={"upto_then": "then", "upto_now": "now"})
    totals = ordered.groupBy(F.col("feature").alias("of")).agg(
        F.sum("then").alias("n_then"), F.sum("now").alias("n_now"), F.sum("sum_then").alias("sum_then"), F.sum("sum_now").alias("sum_now"),
        F.min(F.col("upto_then") - F.col("then")).alias("before_then"), F.min(F.col("upto_now") - F.col("now")).alias("before_now"))
    share = lambda side: F.coalesce(F.try_divide(F.col(f"upto_{side}") - F.col(f"before_{side}"), F.col(f"n_{side}")), F.lit(0.0))
    mean = lambda side: F.max(F.try_divide(f"sum_{side}", f"n_{side}")).alias(f"mean_{side}")
    return (ordered.drop("sum_then", "sum_now").join(totals, F.col("feature") == F.col("of")).groupBy("feature")
            .agg(mean("then"), mean("now"), F.max(F.abs(share("then") - share("now"))).alias("gap")))


def feature_drift(customer_sales: DataFrame, cancellations: DataFrame, trained_at: Column, today: Column) -> DataFrame:
    """Drift of every numeric feature between the customers at the training snapshot and today's."""
    at = lambda snapshot: FeatureBuild(customer_sales, cancellations, snapshot).features().select(*NUMERIC_FEATURES)
    return distribution_gaps(at(trained_at), at(today), NUMERIC_FEATURES)
