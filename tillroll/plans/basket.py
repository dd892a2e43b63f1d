"""Market-basket mining: frequent product sets and association rules.

Baskets are clean invoices with 2..cap distinct products (cap = floor of the
95th percentile of basket sizes) restricted to products bought in enough
kept invoices.  Frequent itemsets are grown product by product inside baskets,
whose size the cap bounds, from sets that are frequent themselves.  Rules are
every split of an itemset into antecedent and consequent, joined back to the
itemset supports.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.operators.ordering import materialize, with_global_order
from tillroll.sources.tables import written


def basket_sizes(sales: DataFrame, item: str = "StockCode",
                 quantile: float = config.BASKET_SIZE_QUANTILE) -> DataFrame:
    sizes = (sales.select("Invoice", item).distinct()
             .groupBy("Invoice").agg(F.count(F.lit(1)).alias("size")))
    return _with_cap(sizes, quantile)


def _with_cap(sizes: DataFrame, quantile: float) -> DataFrame:
    """Add the largest basket ``size`` that counts, and whether each basket is kept."""
    # Exact percentile; its state is one count per distinct basket size, a small bounded map.
    cap = F.floor(sizes.agg(F.percentile("size", quantile)).scalar()).cast("long")
    return sizes.select("*", cap.alias("cap"), ((F.col("size") >= 2) & (F.col("size") <= cap)).alias("kept"))


def product_descriptions(sales: DataFrame) -> DataFrame:
    """One description per product (constant per code after canonicalisation)."""
    return sales.groupBy("StockCode").agg(F.min("Description").alias("description"))


@dataclass
class BasketRun:
    baskets: DataFrame          # Invoice, items (distinct kept products)
    n_invoices: object          # scalar Column: N
    products: DataFrame         # kept products
    itemsets: DataFrame         # items, itemset_size, invoices, support
    rules: DataFrame            # antecedents, consequents, supports, confidence, lift


def prepare_baskets(sales: DataFrame, item: str = "StockCode",
                    min_share: float = config.MIN_PRODUCT_SHARE,
                    min_invoices: int = config.MIN_PRODUCT_INVOICES):
    """Kept invoices and products; baskets as arrays of at most ``cap`` items."""
    # The sales lines are exchanged once; sizes, counts and baskets all come from this table.
    invoices = written(sales.groupBy("Invoice").agg(F.collect_set(item).alias("items")))
    kept = _with_cap(invoices.withColumn("size", F.size("items").cast("long")), config.BASKET_SIZE_QUANTILE).where("kept")
    n_kept = kept.agg(F.count(F.lit(1))).scalar()
    floor_count = F.greatest(F.floor(n_kept * min_share).cast("long"), F.lit(min_invoices))
    pairs = kept.select("Invoice", F.explode("items").alias("item"))
    products = written(pairs.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > floor_count).select("item"))
    baskets = materialize(pairs.join(products, "item", "left_semi")
                          .groupBy("Invoice").agg(F.array_sort(F.collect_list("item")).alias("items")))
    n = baskets.agg(F.count(F.lit(1))).scalar()
    return baskets, n, products


def frequent_itemsets(baskets: DataFrame, n, min_support: float = config.MIN_SUPPORT,
                      max_size: int = config.MAX_ITEMSET_SIZE) -> DataFrame:
    """Product sets of 1..max_size items with support = invoices / N >= min_support.

    A basket's sets that differ only in their last product share a row: ``head``
    and all products that may follow it.  Two frequent sets of a row make a set
    of the next size, so baskets are never exchanged, only counts of sets.
    Products that always sell together cost no more than their sets of ``max_size``.
    """
    held = baskets.select(F.array().cast("array<string>").alias("head"), F.col("items").alias("tails"))
    found = []
    for size in range(1, max_size + 1):
        if size > 1:
            longer = held.select("head", "tails", F.posexplode("tails").alias("at", "item"))
            held = longer.where(F.col("at") < F.size("tails") - 1).select(
                F.array_append("head", F.col("item")).alias("head"), F.slice("tails", F.col("at") + 2, F.size("tails")).alias("tails"))
        frequent = written(held.select("head", F.explode("tails").alias("last"))
                           .groupBy("head", "last").agg(F.count("*").alias("invoices"))
                           .withColumn("support", F.col("invoices") / n).where(F.col("support") >= min_support))
        found.append(frequent.select(F.array_append("head", F.col("last")).alias("items"), F.lit(size).alias("itemset_size"),
                                     "invoices", "support"))
        # Support and basket size bound the number of frequent sets, whatever the number of baskets.
        kept = F.broadcast(frequent.groupBy("head").agg(F.collect_list("last").alias("kept")))
        held = held.join(kept, "head").select("head", F.array_intersect("tails", "kept").alias("tails"))
    return reduce(DataFrame.union, found)


def association_rules(itemsets: DataFrame, min_lift: float = config.MIN_LIFT) -> DataFrame:
    """Every antecedent/consequent split of itemsets of size >= 2, kept when lift >= min_lift."""
    multi = itemsets.where(F.col("itemset_size") >= 2)
    masks = multi.withColumn("_mask", F.explode(F.sequence(
        F.lit(1), F.expr("shiftleft(1, itemset_size) - 2"))))
    splits = masks.select(
        F.expr("filter(items, (x, i) -> (shiftright(_mask, i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> (shiftright(_mask, i) & 1) = 0)").alias("consequents"),
        F.col("support"))
    sup = itemsets.select("items", "support")
    rules = (splits.join(sup.select(F.col("items").alias("antecedents"),
                                    F.col("support").alias("antecedent_support")), "antecedents")
             .join(sup.select(F.col("items").alias("consequents"),
                              F.col("support").alias("consequent_support")), "consequents"))
    rules = (rules.withColumn("confidence", F.col("support") / F.col("antecedent_support"))
             .withColumn("lift", F.col("confidence") / F.col("consequent_support"))
             .where(F.col("lift") >= min_lift))
    return rules.select("antecedents", "consequents", "antecedent_support", "consequent_support",
                        "support", "confidence", "lift")


def mine(sales: DataFrame, item: str = "StockCode", min_support: float = config.MIN_SUPPORT,
         min_lift: float = config.MIN_LIFT, max_size: int = config.MAX_ITEMSET_SIZE) -> BasketRun:
    baskets, n, products = prepare_baskets(sales, item)
    itemsets = frequent_itemsets(baskets, n, min_support, max_size)
    return BasketRun(baskets, n, products, itemsets, association_rules(itemsets, min_lift))


def describe_sets(sets: DataFrame, descriptions: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct code sets of ``col`` with their descriptions joined by ' + ' (code when none)."""
    distinct = sets.select(F.col(col).alias("_set")).distinct()
    parts = (distinct.select("_set", F.posexplode("_set").alias("_pos", "StockCode"))
             .join(descriptions, "StockCode", "left"))
    return parts.groupBy("_set").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("description", "StockCode").alias("d")))),
        lambda x: x["d"]), " + ").alias(out)).withColumnRenamed("_set", col)


def rule_metrics(rules: DataFrame, descriptions: DataFrame) -> DataFrame:
    a, c, s, conf = (F.col("antecedent_support"), F.col("consequent_support"), F.col("support"),
                     F.col("confidence"))
    ante = describe_sets(rules, descriptions, "antecedents", "antecedent_desc")
    cons = describe_sets(rules, descriptions, "consequents", "consequent_desc")
    rules = rules.join(ante, "antecedents").join(cons, "consequents")
    return rules.select(
        "antecedents", "consequents",
        (s - a * c).alias("leverage"),
        F.when(conf != 1, (1 - c) / (1 - conf)).alias("conviction"),
        ((s - a * c) / F.greatest(s * (1 - a), a * (c - s))).alias("zhangs_metric"),
        (s / (a + c - s)).alias("jaccard"),
        F.when(c == 1, F.lit(0.0)).otherwise((conf - c) / (1 - c)).alias("certainty"),
        ((s / a + s / c) / 2).alias("kulczynski"),
        F.lit(1.0).alias("representativity"),
        F.size("antecedents").cast("int").alias("antecedent_len"),
        F.size("consequents").cast("int").alias("consequent_len"),
        F.array_join("antecedents", ", ").alias("antecedents_str"),
        F.array_join("consequents", ", ").alias("consequents_str"),
        "antecedent_desc", "consequent_desc")


def itemset_size_counts(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("itemset_size").agg(F.count(F.lit(1)).alias("itemsets"))


def top_single_items(itemsets: DataFrame, descriptions: DataFrame, k: int = 10) -> DataFrame:
    singles = itemsets.where(F.col("itemset_size") == 1).select(
        F.col("items")[0].alias("StockCode"), "invoices", "support")
    top = singles.orderBy(F.desc("support"), "StockCode").limit(k)
    w = Window.orderBy(F.desc("support"), "StockCode")
    return (top.join(descriptions, "StockCode", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "StockCode", "description",
                    "invoices", "support"))


def lift_bands(rules: DataFrame) -> DataFrame:
    lift = F.col("lift")
    return rules.agg(F.count(F.lit(1)).alias("rules"), F.count_if(lift > 2).alias("over_2"),
                     F.count_if(lift > 5).alias("over_5"), F.count_if(lift > 10).alias("over_10"))


def pair_rules(rules: DataFrame, top: int = 15) -> DataFrame:
    pairs = rules.where((F.size("antecedents") == 1) & (F.size("consequents") == 1)).select(
        F.col("antecedents")[0].alias("antecedent_code"), F.col("consequents")[0].alias("consequent_code"),
        "support", "confidence", "lift")
    ranked = with_global_order(pairs, [F.desc("lift"), F.asc("antecedent_code"), F.asc("consequent_code")],
                               position="lift_rank")
    return ranked.withColumn("top15", F.col("lift_rank") <= top)


def cross_sell_table(pairs: DataFrame, descriptions: DataFrame,
                     per_product: int = config.CROSS_SELL_PER_PRODUCT) -> DataFrame:
    """Up to ``per_product`` consequents per product by lift.

    A product's rule list is bounded by the number of frequent products, so
    the per-product window stays small.
    """
    w = Window.partitionBy("antecedent_code").orderBy(F.desc("lift"), F.asc("consequent_code"))
    top = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= per_product)
    pd_ = descriptions.select(F.col("StockCode").alias("antecedent_code"), F.col("description").alias("_pd"))
    rd_ = descriptions.select(F.col("StockCode").alias("consequent_code"), F.col("description").alias("_rd"))
    return (top.join(pd_, "antecedent_code", "left").join(rd_, "consequent_code", "left").select(
        F.col("antecedent_code").alias("product_code"), F.col("consequent_code").alias("recommendation_code"),
        F.coalesce("_pd", "antecedent_code").alias("product_description"),
        F.coalesce("_rd", "consequent_code").alias("recommendation_description"),
        "support", "confidence", "lift", "rank"))


def rule_edges(pairs: DataFrame, descriptions: DataFrame, top: int = 50, label_chars: int = 30) -> DataFrame:
    strongest = pairs.where(F.col("lift_rank") <= top)
    edges = strongest.select(F.least("antecedent_code", "consequent_code").alias("node_a"),
                             F.greatest("antecedent_code", "consequent_code").alias("node_b"), "lift")
    per = edges.groupBy("node_a", "node_b").agg(F.max("lift").alias("weight"))
    da = descriptions.select(F.col("StockCode").alias("node_a"), F.col("description").alias("_da"))
    db = descriptions.select(F.col("StockCode").alias("node_b"), F.col("description").alias("_db"))
    return (per.join(da, "node_a", "left").join(db, "node_b", "left").select(
        "node_a", "node_b", "weight",
        F.substring(F.coalesce("_da", "node_a"), 1, label_chars).alias("label_a"),
        F.substring(F.coalesce("_db", "node_b"), 1, label_chars).alias("label_b")))


def basket_summary(run: BasketRun, pairs: DataFrame, cross_sell: DataFrame) -> DataFrame:
    spark = run.baskets.sparkSession
    return spark.range(1).select(
        run.n_invoices.cast("long").alias("invoices"),
        run.products.agg(F.count(F.lit(1))).scalar().alias("products"),
        run.itemsets.agg(F.count(F.lit(1))).scalar().alias("itemsets"),
        run.rules.agg(F.count(F.lit(1))).scalar().alias("rules"),
        pairs.agg(F.count(F.lit(1))).scalar().alias("pair_rules"),
        cross_sell.agg(F.count_distinct("product_code")).scalar().alias("products_with_rules"))


def cross_sell_lookup(cross_sell: DataFrame) -> DataFrame:
    """Per product the ordered recommendation list (at most the per-product limit)."""
    return cross_sell.groupBy("product_code").agg(F.transform(
        F.array_sort(F.collect_list(F.struct((-F.col("lift")).alias("k"), F.col("recommendation_code").alias("c"),
                                             F.col("recommendation_description").alias("d"), "lift"))),
        lambda s: F.struct(s["c"].alias("code"), s["d"].alias("description"), s["lift"].alias("lift")))
        .alias("recommendations"))
