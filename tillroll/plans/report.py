"""The full analysis run: ten result files in one output folder.

Layout of the output folder::

    category_frequent_itemsets.csv
    payment_and_category_frequent_itemsets.csv
    refund_analysis_frequent_itemsets.csv
    category_association_rules.csv
    payment_and_category_association_rules.csv
    refund_analysis_association_rules.csv
    seasonal/monthly_trend.csv
    seasonal/quarterly_stats.csv
    seasonal/weekly_density.csv
    category/top_categories.json

Inputs are read once with declared schemas. The counted lines feed all
category work and the three mining runs share their baskets' lines, so the
lines are persisted; the three calendar series are derived from one pass over
the de-duplicated headers. Each result file is a folder with one part file
(Spark's overwrite replaces the previous run's output).
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import LEVEL_SEPARATOR, frozenset_style, joined_style, qualified_leaf
from tillroll.operators.baskets import is_refund, multilevel_baskets, payment_baskets, status_baskets
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.lines import distinct_orders, order_categories, product_categories
from tillroll.operators.rules import RULE_EXPORT_HEADER, association_rules, drop_ancestor_rules, filter_rules, rule_metrics
from tillroll.operators.seasonal import category_counts, mean_pct_change_growth, orders_per_period, top_k
from tillroll.functions.calendar import is_valid_order_ts, year_quarter
from tillroll.session import scratch_path
from tillroll.sources.tables import Tables
from tillroll.sources.writers import read_csv_back, write_csv, write_json_array

# Default thresholds of the three mining runs and of their rule filters.
CATEGORY_MIN_SUPPORT = "0.02"
PAYMENT_MIN_SUPPORT = "0.01"
REFUND_MIN_SUPPORT = "0.005"
CATEGORY_MIN_CONFIDENCE = 0.5
PAYMENT_MIN_CONFIDENCE = 0.6
REFUND_MIN_CONFIDENCE = 0.6

OUTPUTS = [
    "category_frequent_itemsets.csv",
    "payment_and_category_frequent_itemsets.csv",
    "refund_analysis_frequent_itemsets.csv",
    "category_association_rules.csv",
    "payment_and_category_association_rules.csv",
    "refund_analysis_association_rules.csv",
    "seasonal/monthly_trend.csv",
    "seasonal/quarterly_stats.csv",
    "seasonal/weekly_density.csv",
    "category/top_categories.json",
]


def ancestor_token_pairs(products: DataFrame, category_tree: DataFrame) -> DataFrame:
    """``token, ancestor`` pairs ('P_L', 'P') of the multi-level run."""
    dims = product_categories(products, category_tree).select("leaf", "parent").distinct()
    return dims.select(qualified_leaf("parent", "leaf", LEVEL_SEPARATOR).alias("token"), F.col("parent").alias("ancestor"))


def rules_for_export(rules: DataFrame) -> DataFrame:
    """Rule table with sides in frozenset style and the exported header names."""
    out = rules.select(
        frozenset_style("antecedents").alias("antecedents"),
        frozenset_style("consequents").alias("consequents"),
        *[c for c in rules.columns if c not in ("antecedents", "consequents")],
    )
    return out.toDF(*[RULE_EXPORT_HEADER.get(c, c) for c in out.columns])


def category_rules(sets: DataFrame, ancestor_pairs: DataFrame, min_confidence: float = CATEGORY_MIN_CONFIDENCE) -> DataFrame:
    rules = rule_metrics(association_rules(sets))
    return drop_ancestor_rules(filter_rules(rules, min_confidence=min_confidence), ancestor_pairs)


def tagged_rules(sets: DataFrame, min_confidence: float) -> DataFrame:
    return filter_rules(rule_metrics(association_rules(sets)), min_confidence=min_confidence)


def _run_sets(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    t = Tables(spark, data_dir)
    if run == "category":
        orders = order_categories(t.order_lines, t.shop_orders, t.products, t.category_tree)
        return frequent_itemsets(multilevel_baskets(orders), CATEGORY_MIN_SUPPORT)
    if run == "payment":
        orders = order_categories(t.order_lines, t.shop_orders, t.products, t.category_tree, ["payment_method"])
        return frequent_itemsets(payment_baskets(orders), PAYMENT_MIN_SUPPORT)
    orders = order_categories(
        t.order_lines, t.shop_orders, t.products, t.category_tree, ["payment_status"], orders_filter=is_refund("payment_status")
    )
    return frequent_itemsets(status_baskets(orders), REFUND_MIN_SUPPORT)


def category_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of the multi-level run at confidence 0.5 or more, without rules
    that only restate the taxonomy (a leaf token with its own parent)."""
    t = Tables(spark, data_dir)
    sets = _run_sets(spark, data_dir, "category").select("items", "support")
    return category_rules(sets, ancestor_token_pairs(t.products, t.category_tree))


def payment_category_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of the payment run at confidence 0.6 or more."""
    return tagged_rules(_run_sets(spark, data_dir, "payment").select("items", "support"), PAYMENT_MIN_CONFIDENCE)


def refund_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of the refund run at confidence 0.6 or more."""
    return tagged_rules(_run_sets(spark, data_dir, "refund").select("items", "support"), REFUND_MIN_CONFIDENCE)


def run_report(spark: SparkSession, data_dir: str, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Write the ten result files under ``out_dir`` and return ``output, rows``
    (data rows per file, read back from the written files).

    The shared inputs (per-order category summary, de-duplicated headers) are
    materialised once; the independent outputs are then submitted from
    ``parallel_jobs`` driver threads so their small stages share the cluster
    instead of running one after another.
    """
    t = Tables(spark, data_dir, check_columns=True)
    orders_cats = order_categories(
        t.order_lines, t.shop_orders, t.products, t.category_tree, ["order_ts", "payment_method", "payment_status"]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    orders = distinct_orders(t.shop_orders, ["order_ts"]).persist(StorageLevel.MEMORY_AND_DISK)
    orders_cats.count()
    orders.count()
    pairs = ancestor_token_pairs(t.products, t.category_tree)

    def p(name: str) -> str:
        return os.path.join(out_dir, name)

    def category_run() -> None:
        sets = frequent_itemsets(multilevel_baskets(orders_cats), CATEGORY_MIN_SUPPORT).select("items", "freq", "support")
        write_csv(sets.select(joined_style("items").alias("itemsets"), "support"), p(OUTPUTS[0]), ["itemsets"])
        write_csv(rules_for_export(category_rules(sets, pairs)), p(OUTPUTS[3]))

    def payment_run() -> None:
        sets = frequent_itemsets(payment_baskets(orders_cats), PAYMENT_MIN_SUPPORT).select("items", "freq", "support")
        write_csv(sets.select(frozenset_style("items").alias("itemsets"), "support"), p(OUTPUTS[1]), ["itemsets"])
        write_csv(rules_for_export(tagged_rules(sets, PAYMENT_MIN_CONFIDENCE)), p(OUTPUTS[4]))

    def refund_run() -> None:
        refunds = orders_cats.where(is_refund("payment_status"))
        sets = frequent_itemsets(status_baskets(refunds), REFUND_MIN_SUPPORT).select("items", "freq", "support")
        write_csv(sets.select(frozenset_style("items").alias("itemsets"), "support"), p(OUTPUTS[2]), ["itemsets"])
        write_csv(rules_for_export(tagged_rules(sets, REFUND_MIN_CONFIDENCE)), p(OUTPUTS[5]))

    def calendar_run() -> None:
        write_csv(orders_per_period(orders, "month"), p(OUTPUTS[6]), ["year_month"])
        write_csv(orders_per_period(orders, "quarter"), p(OUTPUTS[7]), ["year_quarter"])
        write_csv(orders_per_period(orders, "weekday"), p(OUTPUTS[8]), ["day_of_week"])

    def growth_run() -> None:
        dated = orders_cats.where(is_valid_order_ts("order_ts"))
        counts = category_counts(dated.select("order_id", "cats", year_quarter("order_ts").alias("year_quarter")).distinct(), "year_quarter")
        growth = mean_pct_change_growth(counts, "leaf", "year_quarter").select(
            F.col("leaf").alias("categories"), "growth_rate"
        )
        write_json_array(
            top_k(growth, "growth_rate", "categories", 5), p(OUTPUTS[9]), ["categories", "growth_rate"], "rank", {"growth_rate": 10}
        )

    runs = [category_run, payment_run, refund_run, calendar_run, growth_run]
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for f in [pool.submit(r) for r in runs]:
            f.result()
    orders_cats.unpersist()
    orders.unpersist()
    return report_row_counts(spark, out_dir)


def report_row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``output, rows``: data rows of each written result (headers not counted)."""
    rows = []
    for name in OUTPUTS:
        path = os.path.join(out_dir, name)
        if name.endswith(".json"):
            df = spark.read.text(path).select(F.explode(F.from_json("value", "array<string>")).alias("o"))
        else:
            df = read_csv_back(spark, path)
        rows.append(df.agg(F.lit(name).alias("output"), F.count(F.lit(1)).cast("long").alias("rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def full_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis into a fresh folder under the checkpoint root."""
    return run_report(spark, data_dir, scratch_path(spark, "report"))
