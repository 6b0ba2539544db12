"""Item-set mining jobs: the three report runs, rules, pair statistics and
per-period mining."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_quarter
from tillroll.functions.text import STATUS_PREFIX, clean_method, frozenset_style, joined_style, qualified_leaf
from tillroll.functions.thresholds import meets_support
from tillroll.operators.baskets import (
    is_refund,
    leaf_baskets,
    multilevel_baskets,
    parent_baskets,
    payment_baskets,
    status_baskets,
)
from tillroll.operators.itemsets import (
    closed_itemsets as closed,
    frequent_itemsets as mine,
    itemset_counts,
)
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.lines import leaf_categories
from tillroll.operators.recommend import best_rules, recommendation_quality, single_rules
from tillroll.operators.rules import association_rules, rule_metrics
from tillroll.operators.shortlist import shortlist_rules
from tillroll.operators.surprise import surprising_rules
from tillroll.plans.common import orders_of, tables
from tillroll.session import stored

CATEGORY_MIN_SUPPORT = "0.02"
PAYMENT_MIN_SUPPORT = "0.01"
REFUND_MIN_SUPPORT = "0.005"
LEAF_MIN_SUPPORT = "0.01"
SHORTLIST_MIN_SUPPORT = "0.001"
SHORTLIST_MINIMUMS = {"confidence": "0.2", "lift": "1.2"}


def _leaf_baskets(spark: SparkSession, data_dir: str, order_columns=()) -> DataFrame:
    return leaf_baskets(orders_of(tables(spark, data_dir), list(order_columns)), keep=list(order_columns))


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: str | float = LEAF_MIN_SUPPORT) -> DataFrame:
    """All frequent sets of bare leaf names, any length, exact threshold."""
    return mine(_leaf_baskets(spark, data_dir), min_support).select("items", "size", "freq", "support")


def category_itemsets_report(spark: SparkSession, data_dir: str, min_support: str | float = CATEGORY_MIN_SUPPORT) -> DataFrame:
    """Frequent sets of parent and parent-qualified leaf tokens, joined style."""
    b = multilevel_baskets(orders_of(tables(spark, data_dir)))
    return mine(b, min_support).select(joined_style("items").alias("itemsets"), "freq", "support")


def payment_category_itemsets_report(
    spark: SparkSession, data_dir: str, min_support: str | float = PAYMENT_MIN_SUPPORT
) -> DataFrame:
    """Frequent sets of leaf names plus a payment-method token, frozenset style."""
    b = payment_baskets(orders_of(tables(spark, data_dir), ["payment_method"]))
    return mine(b, min_support).select(frozenset_style("items").alias("itemsets"), "freq", "support")


def refund_sets(spark: SparkSession, data_dir: str, min_support: str | float = REFUND_MIN_SUPPORT) -> DataFrame:
    """Frequent sets (arrays) of the refund run: leaves plus status token, refunds only."""
    t = tables(spark, data_dir)
    b = status_baskets(orders_of(t, ["payment_status"], orders_filter=is_refund("payment_status")))
    return mine(b, min_support)


def refund_itemsets_report(spark: SparkSession, data_dir: str, min_support: str | float = REFUND_MIN_SUPPORT) -> DataFrame:
    """Frequent sets over leaves plus refund-status token among refunded orders, frozenset style."""
    return refund_sets(spark, data_dir, min_support).select(
        frozenset_style("items").alias("itemsets"), "freq", "support"
    )


def parent_category_itemsets(spark: SparkSession, data_dir: str, min_support: str | float = CATEGORY_MIN_SUPPORT) -> DataFrame:
    """Frequent sets of parent category names, joined style."""
    b = parent_baskets(orders_of(tables(spark, data_dir)))
    return mine(b, min_support).select(joined_style("items").alias("itemsets"), "freq", "support")


def association_rules_all(spark: SparkSession, data_dir: str, min_support: str | float = LEAF_MIN_SUPPORT) -> DataFrame:
    """Every rule from the frequent leaf sets, with all twelve measures, unfiltered."""
    sets = mine(_leaf_baskets(spark, data_dir), min_support)
    return rule_metrics(association_rules(sets))


def refund_predictive_rules(spark: SparkSession, data_dir: str, min_support: str | float = REFUND_MIN_SUPPORT) -> DataFrame:
    """Rules 'leaf set -> one refund status' from the refund run, unfiltered."""
    sets = refund_sets(spark, data_dir, min_support).select("items", "support")
    tagged = sets.select(
        "items",
        "support",
        F.filter("items", lambda x: x.startswith(STATUS_PREFIX)).alias("statuses"),
        F.filter("items", lambda x: ~x.startswith(STATUS_PREFIX)).alias("ante"),
    ).where((F.size("statuses") == 1) & (F.size("ante") >= 1))
    lookup = broadcast_if_bounded(sets)
    a = lookup.select(F.col("items").alias("ante"), F.col("support").alias("a"))
    c = lookup.select(F.col("items")[0].alias("consequent"), F.col("support").alias("c")).where(
        F.size(lookup["items"]) == 1
    )
    rules = tagged.withColumn("consequent", F.col("statuses")[0]).join(a, "ante").join(c, "consequent")
    conf = F.col("support") / F.col("a")
    return rules.select(
        joined_style("ante").alias("antecedents"),
        "consequent",
        "support",
        conf.alias("confidence"),
        (conf / F.col("c")).alias("lift"),
        (F.col("support") - F.col("a") * F.col("c")).alias("leverage"),
    )


def _singles_and_pairs(baskets: DataFrame, group_cols=()) -> tuple[DataFrame, DataFrame]:
    """Counts of every single leaf and every leaf pair, from one exploded
    aggregation (one shuffle of partial counts); returns (singles, pairs).
    """
    g = list(group_cols)
    counts = stored(itemset_counts(baskets, (1, 2), g), "set-counts")
    singles = counts.where(F.col("size") == 1).select(*g, F.col("items")[0].alias("item"), "freq")
    pairs = counts.where(F.col("size") == 2).select(
        *g, F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "freq"
    )
    return singles, pairs


def leaf_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact co-occurrence count, support and lift of every leaf pair seen together."""
    b = stored(_leaf_baskets(spark, data_dir).select("items"), "leaf-baskets")
    n = b.count()
    singles, pairs = _singles_and_pairs(b)
    singles = broadcast_if_bounded(singles.select("item", (F.col("freq") / F.lit(n)).alias("s")))
    sa = singles.select(F.col("item").alias("item_a"), F.col("s").alias("support_a"))
    sb = singles.select(F.col("item").alias("item_b"), F.col("s").alias("support_b"))
    support = F.col("freq") / F.lit(n)
    return pairs.join(sa, "item_a").join(sb, "item_b").select(
        F.col("item_a").alias("leaf_a"),
        F.col("item_b").alias("leaf_b"),
        "freq",
        support.alias("support"),
        (support / (F.col("support_a") * F.col("support_b"))).alias("lift"),
    )


def payment_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift between each trimmed payment method and each leaf over all leaf baskets."""
    b = _leaf_baskets(spark, data_dir, ["payment_method"]).select("items", clean_method("payment_method").alias("method"))
    b = stored(b, "leaf-baskets")
    n = b.count()
    leaf_freq = b.select(F.explode("items").alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("leaf_freq"))
    method_freq = b.where(F.col("method").isNotNull()).groupBy("method").agg(F.count(F.lit(1)).alias("method_freq"))
    joint = (
        b.where(F.col("method").isNotNull())
        .select("method", F.explode("items").alias("leaf"))
        .groupBy("method", "leaf")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    support = F.col("freq") / F.lit(n)
    return (
        joint.join(F.broadcast(method_freq), "method")
        .join(F.broadcast(leaf_freq), "leaf")
        .select(
            F.col("method").alias("payment_method"),
            "leaf",
            "freq",
            support.alias("support"),
            (support / ((F.col("method_freq") / F.lit(n)) * (F.col("leaf_freq") / F.lit(n)))).alias("lift"),
        )
    )


def top_itemsets_per_size(spark: SparkSession, data_dir: str, k: int = 10, sizes=(1, 2, 3)) -> DataFrame:
    """The k most frequent leaf sets of each size, no threshold."""
    b = stored(_leaf_baskets(spark, data_dir).select("items"), "leaf-baskets")
    n = b.count()
    counts = itemset_counts(b, sizes).select("size", joined_style("items").alias("itemsets"), "freq")
    w = Window.partitionBy("size").orderBy(F.desc("freq"), F.asc("itemsets"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("size").cast("int").alias("size"),
        F.col("rank").cast("int").alias("rank"),
        "itemsets",
        "freq",
        (F.col("freq") / F.lit(n)).alias("support"),
    )


def quarterly_itemsets(spark: SparkSession, data_dir: str, min_support: str | float = CATEGORY_MIN_SUPPORT) -> DataFrame:
    """Frequent leaf sets mined separately within each calendar quarter."""
    b = _leaf_baskets(spark, data_dir, ["order_ts"]).where(F.col("order_ts").isNotNull())
    b = b.select(year_quarter("order_ts").alias("year_quarter"), "items")
    sets = mine(b, min_support, group_cols=["year_quarter"])
    return sets.select("year_quarter", joined_style("items").alias("itemsets"), "freq", "support")


def yearly_pair_rule_drift(spark: SparkSession, data_dir: str, min_support: str | float = LEAF_MIN_SUPPORT) -> DataFrame:
    """Single-leaf rules A -> C per calendar year for pairs frequent in that year."""
    b = (
        _leaf_baskets(spark, data_dir, ["order_ts"])
        .where(F.col("order_ts").isNotNull())
        .select(F.year("order_ts").cast("int").alias("year"), "items")
    )
    b = stored(b, "yearly-baskets")
    totals = broadcast_if_bounded(b.groupBy("year").agg(F.count(F.lit(1)).alias("n")))
    singles, pairs = _singles_and_pairs(b, ["year"])
    singles = broadcast_if_bounded(singles)
    frequent = pairs.join(totals, "year").where(meets_support("freq", F.col("n"), min_support))
    both = frequent.select(
        "year", "n", "freq", F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent")
    ).unionByName(frequent.select("year", "n", "freq", F.col("item_b").alias("antecedent"), F.col("item_a").alias("consequent")))
    fa = singles.select("year", F.col("item").alias("antecedent"), F.col("freq").alias("fa"))
    fc = singles.select("year", F.col("item").alias("consequent"), F.col("freq").alias("fc"))
    conf = F.col("freq") / F.col("fa")
    return both.join(fa, ["year", "antecedent"]).join(fc, ["year", "consequent"]).select(
        "year",
        "antecedent",
        "consequent",
        (F.col("freq") / F.col("n")).alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("fc") / F.col("n"))).alias("lift"),
    )


def basket_recommendations(spark: SparkSession, data_dir: str, min_support: str | float = LEAF_MIN_SUPPORT) -> DataFrame:
    """For each leaf basket, the missing leaf most strongly implied by a rule
    whose antecedent the basket holds (confidence, then lift, then names)."""
    baskets = stored(_leaf_baskets(spark, data_dir).select("order_id", "items", F.lit("all").alias("rules_of")), "leaf-baskets")
    sets = mine(baskets, min_support)
    rules = single_rules(sets.withColumn("rules_of", F.lit("all")), "rules_of")
    best = stored(best_rules(baskets.select("rules_of", "items").distinct(), rules, "rules_of"), "best-rules")
    n = sets.select("n_baskets").first()
    confidence = F.col("freq") / F.col("antecedent_freq")
    return baskets.join(broadcast_if_bounded(best), ["rules_of", "items"]).select(
        "order_id",
        "recommended",
        "antecedents",
        confidence.alias("confidence"),
        (confidence / (F.col("consequent_freq") / F.lit(n["n_baskets"] if n else 1))).alias("lift"),
    )


def basket_recommendation_quality(spark: SparkSession, data_dir: str, min_support: str | float = LEAF_MIN_SUPPORT) -> DataFrame:
    """How often a leaf hidden from its basket is the one recommended, by least
    confidence, with rules learned from other orders."""
    baskets = stored(_leaf_baskets(spark, data_dir).select("order_id", "items"), "leaf-baskets")
    return recommendation_quality(baskets, min_support)


def cross_sell_rule_shortlist(
    spark: SparkSession, data_dir: str, minimums: Mapping[str, float | str] | None = None, min_support: str | float = SHORTLIST_MIN_SUPPORT
) -> DataFrame:
    """The few leaf rules worth acting on: least values for any of the twelve
    measures, and no rule that a simpler one covers."""
    return shortlist_rules(mine(_leaf_baskets(spark, data_dir), min_support), SHORTLIST_MINIMUMS if minimums is None else minimums)


def surprising_category_rules(spark: SparkSession, data_dir: str, min_support: str | float = LEAF_MIN_SUPPORT) -> DataFrame:
    """Rules between leaves that differ clearly from what their parent categories
    already suggest."""
    t = tables(spark, data_dir)
    token = qualified_leaf("parent", "leaf")
    parents = leaf_categories(t.category_tree).where(token.isNotNull()).groupBy(token.alias("token")).agg(F.min("parent").alias("parent"))
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("cats", lambda c: qualified_leaf(c["parent"], c["leaf"])))))
    baskets = stored(orders_of(t).select(items.alias("items")), "leaf-token-baskets")
    return surprising_rules(baskets, mine(baskets, min_support), parents)


def closed_itemsets(spark: SparkSession, data_dir: str, min_support: str | float = CATEGORY_MIN_SUPPORT) -> DataFrame:
    """The category item sets without redundancy: only sets that lose baskets
    with any further token."""
    sets = mine(multilevel_baskets(orders_of(tables(spark, data_dir))), min_support)
    return closed(sets.select("items", "size", "freq", "support"))


def mine_stored_baskets(spark: SparkSession, baskets_path: str, min_support: str | float = CATEGORY_MIN_SUPPORT) -> DataFrame:
    """Frequent sets of a basket table written earlier (``order_id, items``),
    joined style; the orders are not read again."""
    b = spark.read.parquet(baskets_path).select("items")
    return mine(b, min_support).select(joined_style("items").alias("itemsets"), "freq", "support")
