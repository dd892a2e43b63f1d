"""RFM scoring, named segments, segment reports and behavioural clusters.

Quintile scores come from global ranks (range-partitioned ordering with the
customer id as tie-break) and integer bucket arithmetic, so they are exact and
independent of partitioning.  Clustering uses Spark ML K-Means on
standardised features, best of several seeded starts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions import quantile_bucket, round_half_up
from tillroll.operators.ordering import materialize, with_global_order
from tillroll.operators.silhouette import silhouette


def _score(features: DataFrame, column: str, n: Column, out: str, invert: bool) -> DataFrame:
    ranked = with_global_order(features.select("CustomerID", column),
                               [F.asc(column), F.asc("CustomerID")], position="_rank")
    b = quantile_bucket("_rank", n, 5)
    return ranked.select("CustomerID", ((6 - b) if invert else b).cast("int").alias(out))


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """First matching rule of the nine-segment RFM scheme."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
             .when((r <= 2) & (f >= 4) & (m >= 4), "Cannot Lose Them")
             .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
             .when((r >= 4) & (f == 1), "New Customers")
             .when((r >= 4) & (f == 2), "Potential Loyalists")
             .when((r <= 3) & (f >= 3) & (m >= 3), "At Risk")
             .when((r <= 2) & (f <= 2) & (m <= 2), F.when(r == 2, "Hibernating").otherwise("Lost"))
             .otherwise("Need Attention"))


def rfm_segments(features: DataFrame) -> DataFrame:
    n = features.agg(F.count(F.lit(1))).scalar()
    r = _score(features, "recency_days", n, "R_score", invert=True)
    f = _score(features, "frequency", n, "F_score", invert=False)
    m = _score(features, "monetary", n, "M_score", invert=False)
    scores = r.join(f, "CustomerID").join(m, "CustomerID")
    return scores.select(
        "CustomerID", "R_score", "F_score", "M_score",
        F.concat(F.col("R_score").cast("string"), F.col("F_score").cast("string"),
                 F.col("M_score").cast("string")).alias("RFM_score"),
        segment_label(F.col("R_score"), F.col("F_score"), F.col("M_score")).alias("segment"))


def segment_profile(segments: DataFrame, features: DataFrame) -> DataFrame:
    joined = segments.select("CustomerID", "segment").join(features, "CustomerID")
    per = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("_rev"),
        F.avg("recency_days").alias("_rec"), F.avg("frequency").alias("_freq"),
        F.avg("monetary").alias("_mon"), F.avg("avg_order_value").alias("_aov"),
        F.avg("target_purchased_90d").alias("_rate"), F.avg("target_revenue_90d").alias("_fut"))
    # At most nine rows: the totals and the ranking are windows over a bounded table.
    everything = Window.partitionBy()
    rank = Window.orderBy(F.desc("_rev"), F.asc("segment"))
    return per.select(
        "segment", F.row_number().over(rank).cast("int").alias("rank"), "customers",
        round_half_up(F.col("customers") * 100.0 / F.sum("customers").over(everything), 1).alias("pct_of_customers"),
        round_half_up("_rev", 2).alias("total_revenue"),
        round_half_up(F.try_divide(F.col("_rev") * 100.0, F.sum("_rev").over(everything)), 1).alias("pct_of_revenue"),
        round_half_up("_rec", 2).alias("avg_recency"), round_half_up("_freq", 2).alias("avg_frequency"),
        round_half_up("_mon", 2).alias("avg_monetary"), round_half_up("_aov", 2).alias("avg_aov"),
        round_half_up("_rate", 2).alias("repurchase_rate"),
        round_half_up("_fut", 2).alias("avg_future_90d_revenue"))


def segment_rate_bands(profile: DataFrame) -> DataFrame:
    rate = F.col("repurchase_rate")
    return profile.select("segment", "repurchase_rate",
                          F.when(rate < 0.3, "low").when(rate < 0.6, "medium").otherwise("high").alias("band"))


def rfm_score_balance(segments: DataFrame) -> DataFrame:
    long = segments.selectExpr("stack(3, 'R', R_score, 'F', F_score, 'M', M_score) AS (dimension, score)")
    counts = long.groupBy("dimension", "score").agg(F.count(F.lit(1)).alias("customers"))
    grid = segments.sparkSession.createDataFrame(
        [(d, s) for d in ("R", "F", "M") for s in range(1, 6)], "dimension string, score int")
    return (grid.join(counts, ["dimension", "score"], "left")
            .select("dimension", "score", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


def segment_action_table(profile: DataFrame) -> DataFrame:
    spark = profile.sparkSession
    actions = spark.createDataFrame(
        [(seg, s, t) for seg, (s, t) in config.SEGMENT_ACTIONS.items()],
        "segment string, strategy string, tactics string")
    pct = F.coalesce("pct_of_revenue", F.lit(0.0))
    rate = F.round(F.col("repurchase_rate").cast("decimal(20,10)") * 100, 0).cast("long").cast("string")
    return (actions.join(profile, "segment", "left")
            .select("segment", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    pct.alias("pct_of_revenue"),
                    F.when(F.col("customers").isNull(), "n/a").otherwise(F.concat(rate, F.lit("%")))
                    .alias("repurchase_pct"), "strategy", "tactics")
            .orderBy(F.desc("pct_of_revenue"), "segment"))


CLUSTER_LOG_FEATURES = ("frequency", "monetary", "avg_order_value", "unique_products")
CLUSTER_FEATURE_ORDER = ("recency_days", "frequency", "monetary", "avg_order_value",
                         "tenure_days", "unique_products")
Z_COLUMNS = [f"z_{c}" for c in CLUSTER_FEATURE_ORDER]


def cluster_inputs(features: DataFrame) -> DataFrame:
    """Population z-scores of recency, tenure and log1p of the four volume features."""
    raw = features.select(
        "CustomerID",
        *[(F.log1p(F.col(c)) if c in CLUSTER_LOG_FEATURES else F.col(c).cast("double")).alias(c)
          for c in CLUSTER_FEATURE_ORDER])
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in CLUSTER_FEATURE_ORDER],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in CLUSTER_FEATURE_ORDER])
    cols = []
    for c in CLUSTER_FEATURE_ORDER:
        mean = stats.select(f"m_{c}").scalar()
        sd = stats.select(f"s_{c}").scalar()
        cols.append(((F.col(c) - mean) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)).alias(f"z_{c}"))
    return raw.select("CustomerID", *cols)


def _vectors(inputs: DataFrame) -> DataFrame:
    vec = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(inputs)
    return materialize(vec.select("CustomerID", "features", *Z_COLUMNS))


def _fit_many(vec: DataFrame, settings: list[tuple[int, int]], max_iter: int, parallelism: int):
    """Fit one K-Means per (k, seed) concurrently; each fit is its own distributed job."""
    def fit(setting):
        k, seed = setting
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                       predictionCol="kmeans_cluster").fit(vec)
        return k, seed, model, model.summary.trainingCost

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(settings)))) as pool:
        return list(pool.map(fit, settings))


def _best_per_k(fits) -> dict:
    best = {}
    for k, seed, model, cost in fits:
        if k not in best or (cost, seed) < (best[k][1], best[k][2]):
            best[k] = (model, cost, seed)
    return best


def fit_kmeans(inputs: DataFrame, k: int = 4, starts: int = 10, seed: int = 42,
               max_iter: int = 100, parallelism: int = 10):
    """Best of ``starts`` seeded K-Means fits by within-cluster sum of squares."""
    vec = _vectors(inputs)
    fits = _fit_many(vec, [(k, seed + i) for i in range(starts)], max_iter, parallelism)
    model, cost, _ = _best_per_k(fits)[k]
    return model, cost, vec


def name_clusters(profile: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """engagement = -rank(recency) + rank(frequency) + rank(monetary), average ranks on ties.

    The profile has one row per cluster (at most k), so plain windows suffice.
    """
    def avg_rank(c: str) -> Column:
        w = Window.orderBy(c)
        ties = Window.partitionBy(c)
        return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    ranked = profile.withColumn("engagement", -avg_rank("avg_recency") + avg_rank("avg_frequency")
                                + avg_rank("avg_monetary"))
    order = Window.orderBy(F.desc("engagement"), F.asc(cluster_col))
    names = F.array(*[F.lit(nm) for nm in config.CLUSTER_NAMES])
    pos = F.row_number().over(order)
    return ranked.withColumn("cluster_name", F.when(pos <= len(config.CLUSTER_NAMES),
                                                    F.element_at(names, pos.cast("int"))))


def cluster_profile(features: DataFrame, clusters: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    joined = clusters.select("CustomerID", F.col(cluster_col).cast("int").alias("cluster")).join(
        features, "CustomerID")
    per = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_up(F.avg("recency_days"), 2).alias("avg_recency"),
        round_half_up(F.avg("frequency"), 2).alias("avg_frequency"),
        round_half_up(F.avg("monetary"), 2).alias("avg_monetary"),
        round_half_up(F.avg("avg_order_value"), 2).alias("avg_aov"),
        round_half_up(F.avg("tenure_days"), 2).alias("avg_tenure_days"),
        round_half_up(F.avg("target_purchased_90d"), 2).alias("repurchase_rate"))
    return name_clusters(per).select(
        "cluster", "customers", "avg_recency", "avg_frequency", "avg_monetary", "avg_aov",
        "avg_tenure_days", "repurchase_rate", "engagement", "cluster_name")


def kmeans_clusters(features: DataFrame, k: int = 4, starts: int = 10, seed: int = 42) -> DataFrame:
    """K-Means on the standardised inputs, clusters named by engagement."""
    model, _, vec = fit_kmeans(cluster_inputs(features), k=k, starts=starts, seed=seed)
    assigned = model.transform(vec).select("CustomerID", F.col("kmeans_cluster").cast("int"))
    per = (assigned.join(features, "CustomerID").groupBy("kmeans_cluster")
           .agg(F.avg("recency_days").alias("avg_recency"), F.avg("frequency").alias("avg_frequency"),
                F.avg("monetary").alias("avg_monetary")))
    names = name_clusters(per, cluster_col="kmeans_cluster").select("kmeans_cluster", "cluster_name")
    return assigned.join(F.broadcast(names), "kmeans_cluster").select(
        "CustomerID", "kmeans_cluster", "cluster_name")


def cluster_k_sweep(features: DataFrame, ks=range(2, 10), starts: int = 10, seed: int = 42,
                    sample_size: int = 2000, max_iter: int = 100, parallelism: int = 16) -> DataFrame:
    """Inertia over all customers and silhouette over a seeded sample, per K."""
    inputs = cluster_inputs(features)
    vec = _vectors(inputs)
    fits = _fit_many(vec, [(k, seed + i) for k in ks for i in range(starts)], max_iter, parallelism)
    best = _best_per_k(fits)
    sample_key = F.xxhash64(F.lit(seed), F.col("CustomerID"))
    sample = materialize(vec.withColumn("_k", sample_key).orderBy("_k", "CustomerID").limit(sample_size).drop("_k"))
    rows = []
    for k in ks:
        model, cost, _ = best[k]
        labelled = model.transform(sample).select("CustomerID", "kmeans_cluster", *Z_COLUMNS)
        sil = silhouette(labelled, "CustomerID", "kmeans_cluster", Z_COLUMNS).agg(F.avg("s")).first()[0]
        rows.append((int(k), float(cost), float(sil) if sil is not None else None))
    return features.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double")


def silhouette_scores(inputs: DataFrame, labels: DataFrame, label_col: str = "cluster") -> DataFrame:
    labelled = inputs.join(labels.select("CustomerID", label_col), "CustomerID")
    return silhouette(labelled, "CustomerID", label_col, Z_COLUMNS)


def segment_cluster_crosstab(segments: DataFrame, cluster_names: DataFrame) -> DataFrame:
    """Customers per segment and cluster name; one column per name in tier order."""
    names = list(config.CLUSTER_NAMES)
    out_cols = [n.lower().replace("-", "_").replace(" ", "_") for n in names]
    joined = segments.select("CustomerID", "segment").join(cluster_names, "CustomerID")
    wide = joined.groupBy("segment").pivot("cluster_name", names).agg(F.count(F.lit(1)))
    wide = wide.select("segment", *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("long").alias(o)
                                    for n, o in zip(names, out_cols)])
    total = sum((F.col(o) for o in out_cols), F.lit(0)).cast("long")
    wide = wide.withColumn("total", total)
    # One row per segment (at most nine): ordering them is a bounded window.
    return wide.select("segment", F.row_number().over(Window.orderBy(F.desc("total"), "segment"))
                       .cast("int").alias("row_order"), *out_cols, "total")
