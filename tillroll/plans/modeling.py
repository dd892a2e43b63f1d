"""Model inputs: the ordered feature matrix, a repeatable stratified split and baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import config
from tillroll.operators.ordering import exact_quantiles, with_group_position
from tillroll.plans.features import CUSTOMER_FEATURE_COLUMNS

SEGMENT_SCORE_COLUMNS = ["R_score", "F_score", "M_score", "RFM_score", "segment"]


def segment_dummy_names() -> list[str]:
    return [f"segment_{s}" for s in sorted(config.SEGMENT_LABELS)]


def default_feature_names() -> list[str]:
    table_order = CUSTOMER_FEATURE_COLUMNS + SEGMENT_SCORE_COLUMNS
    kept = [c for c in table_order if c not in config.EXCLUDE_FROM_FEATURES and c != "segment"]
    return kept + segment_dummy_names()


def model_table(features: DataFrame, segments: DataFrame) -> DataFrame:
    return features.join(segments.select("CustomerID", *SEGMENT_SCORE_COLUMNS), "CustomerID")


def feature_matrix(table: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """CustomerID, an ordered array<double> of model inputs, and the names of that order.

    Segment labels become 0/1 columns over the fixed label list; booleans
    become 0/1; a name missing from the table is 0 and extra columns are
    dropped, so a stored training order always lines up.
    """
    names = list(names) if names is not None else default_feature_names()
    available = set(table.columns)
    values = []
    for name in names:
        if name.startswith("segment_") and "segment" in available and name not in available:
            values.append(F.when(F.col("segment") == name[len("segment_"):], 1.0).otherwise(0.0))
        elif name in available:
            values.append(F.col(name).cast("double"))
        else:
            values.append(F.lit(0.0))
    return table.select("CustomerID", F.array(*values).alias("features"),
                        F.array(*[F.lit(n) for n in names]).alias("feature_names"))


def matrix_columns(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Spread the feature array into one double column per name."""
    return matrix.select("CustomerID", *[F.col("features")[i].alias(n) for i, n in enumerate(names)])


def stratified_split(features: DataFrame, test_fraction: float = config.TEST_FRACTION) -> DataFrame:
    """Repeatable split: per class of (target revenue > 0), the first share by md5(id) is test."""
    flagged = features.select("CustomerID", (F.col("target_revenue_90d") > 0).alias("flag"))
    pos = with_group_position(flagged.withColumn("_h", F.md5("CustomerID")), ["flag"],
                              ["_h", "CustomerID"], position="_pos", group_size="_n")
    n_test = F.round(F.col("_n").cast("decimal(38,6)") * F.lit(test_fraction).cast("decimal(10,6)"), 0)
    return pos.select("CustomerID", "flag",
                      F.when(F.col("_pos") <= n_test, "test").otherwise("train").alias("split"))


def baseline_median_metrics(features: DataFrame, split: DataFrame) -> DataFrame:
    data = features.select("CustomerID", F.col("target_revenue_90d").alias("y")).join(split, "CustomerID")
    median = exact_quantiles(data.where(F.col("split") == "train"), "y", [0.5]).select("quantile").scalar()
    test = data.where(F.col("split") == "test")
    return test.agg(F.avg(F.abs(F.col("y") - median)).alias("mae"),
                    F.sqrt(F.avg(F.pow(F.col("y") - median, 2))).alias("rmse"),
                    F.count(F.lit(1)).alias("n_test")).select(
        median.alias("median"), "mae", "rmse", "n_test")


def baseline_majority_metrics(features: DataFrame, split: DataFrame) -> DataFrame:
    data = (features.select("CustomerID", F.col("target_purchased_90d").alias("y"))
            .join(split, "CustomerID"))
    train = data.where(F.col("split") == "train")
    majority = train.agg(F.when(F.count_if(F.col("y") == 1) > F.count_if(F.col("y") == 0), 1)
                         .otherwise(0)).scalar()
    test = data.where(F.col("split") == "test")
    pred = majority
    tp = F.count_if((pred == 1) & (F.col("y") == 1))
    fp = F.count_if((pred == 1) & (F.col("y") == 0))
    fn = F.count_if((pred == 0) & (F.col("y") == 1))
    agg = test.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("y") == pred).alias("_hit"),
                   tp.alias("_tp"), fp.alias("_fp"), fn.alias("_fn"))
    den = 2 * F.col("_tp") + F.col("_fp") + F.col("_fn")
    return agg.select(majority.cast("int").alias("majority"),
                      F.try_divide(F.col("_hit").cast("double"), F.col("n_test")).alias("accuracy"),
                      F.when(den == 0, 0.0).otherwise(2.0 * F.col("_tp") / den).alias("f1"),
                      F.lit(0.5).alias("roc_auc"), "n_test")


def feature_mismatch(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Model inputs missing from the data (filled with 0) and data columns the model ignores."""
    available = set(table.columns)
    if "segment" in available:
        available |= set(segment_dummy_names())
    missing_in_data = [n for n in names if n not in available]
    drop = set(config.EXCLUDE_FROM_FEATURES) | {"segment"}
    missing_in_model = sorted(c for c in table.columns if c not in names and c not in drop)
    rows = [("missing_in_data", c) for c in missing_in_data] + [("missing_in_model", c) for c in missing_in_model]
    return table.sparkSession.createDataFrame(rows, "kind string, column_name string")
