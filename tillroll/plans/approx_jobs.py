"""Approximate monitoring jobs: sampled supports, sketches and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_month, year_quarter
from tillroll.operators.baskets import leaf_baskets
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.lines import dated_lines, order_categories, order_leaf_rows, product_categories
from tillroll.operators.sketches import (
    approx_quantiles,
    distinct_sketches,
    hoeffding_sample_size,
    in_sample,
    sample_rate,
    sampled_support,
    sketch_estimates,
)
from tillroll.plans.common import lines_of, orders_of, tables
from tillroll.session import stored


def approx_leaf_support(
    spark: SparkSession, data_dir: str, epsilon: float = 0.001, delta: float = 0.01, seed: int = 17
) -> DataFrame:
    """Share of baskets holding each leaf, estimated from a hash sample of
    baskets sized so each estimate is within ``epsilon`` with probability
    ``1 - delta``; the basket count itself is exact.

    The exact count needs only the distinct order ids of counted lines (no
    category sets); baskets are then built for the sampled orders alone,
    with lines and headers filtered by the same ``order_id`` hash before the
    join, so the expensive part scales with the sample, not the data.
    """
    t = tables(spark, data_dir)
    dims = broadcast_if_bounded(product_categories(t.products, t.category_tree).select("product_id"))
    line_orders = (
        t.order_lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
        .join(dims, "product_id", "left_semi")
        .select("order_id")
        .distinct()
    )
    n = line_orders.join(t.shop_orders.select("order_id").distinct(), "order_id", "left_semi").count()
    rate = sample_rate(hoeffding_sample_size(epsilon, delta), n)
    keep = in_sample("order_id", rate, seed)
    sampled = order_categories(
        t.order_lines.where(keep), t.shop_orders.where(keep), t.products, t.category_tree
    )
    s = sampled_support(leaf_baskets(sampled).select("order_id", "items"), 1.0)
    return s.select(
        F.col("token").alias("leaf"),
        (F.col("freq_sample") / F.col("n_sample")).alias("support_est"),
        F.lit(n).cast("long").alias("n_baskets"),
    )


def leaf_month_sketches(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch of order ids per (leaf, month), from 2000 on; the
    lines are not de-duplicated per order first, the sketch absorbs repeats."""
    lines = dated_lines(order_leaf_rows(orders_of(tables(spark, data_dir), ["order_ts"])))
    return distinct_sketches(lines.withColumn("year_month", year_month("order_ts")), ["leaf", "year_month"], "order_id", lg_config_k)


def approx_orders_per_leaf_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders per leaf and month from mergeable sketches."""
    return sketch_estimates(leaf_month_sketches(spark, data_dir), ["leaf", "year_month"], "orders_est")


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of leaf-basket size per quarter."""
    b = leaf_baskets(orders_of(tables(spark, data_dir), ["order_ts"]), keep=["order_ts"]).where(
        F.col("order_ts").isNotNull()
    )
    b = b.select(year_quarter("order_ts").alias("year_quarter"), "size")
    q = approx_quantiles(b, ["year_quarter"], "size", [0.5, 0.9, 0.99])
    return q.select(
        "year_quarter",
        F.col("n").cast("long").alias("baskets"),
        F.col("q_0").cast("int").alias("p50"),
        F.col("q_1").cast("int").alias("p90"),
        F.col("q_2").cast("int").alias("p99"),
    )


def sampled_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.02,
    epsilon: float = 0.005,
    delta: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """Frequent leaf sets mined from a hash sample of baskets.

    The sample is large enough that every leaf set's support is estimated
    within ``epsilon`` simultaneously with probability ``1 - delta`` (a union
    bound over all 2^L sets of the L leaves present). Mining the sample at
    ``min_support`` then lists every set with support at least
    ``min_support + epsilon`` and none below ``min_support - epsilon``.
    """
    b = stored(leaf_baskets(orders_of(tables(spark, data_dir))).select("order_id", "items"), "leaf-baskets")
    n = b.count()
    n_leaves = b.select(F.explode("items")).distinct().count()
    required = hoeffding_sample_size(epsilon, delta, log_estimates=n_leaves * math.log(2.0))
    rate = sample_rate(required, n)
    sample = b.where(in_sample("order_id", rate, seed))
    sets = frequent_itemsets(sample, str(min_support))
    return sets.select("items", F.col("support").alias("support_est"), F.lit(sample.count() / max(n, 1)).alias("sample_fraction"))


def heavy_hitter_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of counted lines, with their line counts.

    One pass over the lines builds the summary: a line counter per product,
    combined inside each task and merged. The total number of lines is the
    sum of that small table, so the lines are not read again, and only
    products above the share survive.
    """
    lines = lines_of(tables(spark, data_dir)).select("product_id", "leaf")
    counts = stored(lines.groupBy("product_id", "leaf").agg(F.count(F.lit(1)).alias("lines_est")), "product-lines")
    total = counts.agg(F.sum("lines_est")).first()[0] or 0
    return counts.where(F.col("lines_est") >= F.lit(share * total)).select("product_id", "leaf", "lines_est")
