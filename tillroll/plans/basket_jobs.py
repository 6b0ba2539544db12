"""Jobs that build the shared line and basket tables and simple basket statistics.

Each job takes a session and the folder holding the shop tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import frozenset_style, joined_style
from tillroll.operators.baskets import (
    is_refund,
    leaf_baskets as build_leaf_baskets,
    multilevel_baskets as build_multilevel_baskets,
    multilevel_items,
    payment_baskets as build_payment_baskets,
    status_baskets,
)
from tillroll.operators.joins import spread_by
from tillroll.operators.lines import counted_lines
from tillroll.plans.common import lines_of, orders_of, tables
from tillroll.session import stored


def order_items_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per counted line with its leaf and parent category names."""
    return lines_of(tables(spark, data_dir)).select("order_id", "line_no", "product_id", "leaf", "parent")


def category_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leaf: distinct orders, counted lines and units over the whole history.

    Lines are shuffled once, by ``order_id``. Copies are dropped, headers joined and
    lines folded per (order, leaf) inside that partition; then they are folded
    per leaf with a map-side partial aggregate.
    """
    t = tables(spark, data_dir)
    lines = counted_lines(spread_by(t.order_lines, "order_id"), t.shop_orders, t.products, t.category_tree)
    per_order = lines.groupBy("order_id", "leaf").agg(
        F.min("parent").alias("parent"), F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    return per_order.groupBy("leaf").agg(
        F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
    )


def leaf_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per order: distinct bare leaf names, sorted, with its size."""
    return build_leaf_baskets(orders_of(tables(spark, data_dir))).select(
        "order_id", "items", F.col("size").cast("int").alias("size")
    )


def multilevel_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per order of parent and parent-qualified leaf tokens."""
    return build_multilevel_baskets(orders_of(tables(spark, data_dir)))


def payment_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf baskets plus the order's payment-method token."""
    return build_payment_baskets(orders_of(tables(spark, data_dir), ["payment_method"]))


def refund_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf baskets of refunded / partly refunded orders plus their status token."""
    t = tables(spark, data_dir)
    return status_baskets(orders_of(t, ["payment_status"], orders_filter=is_refund("payment_status")))


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of multi-level baskets holding each token, with its level."""
    orders = stored(orders_of(tables(spark, data_dir)), "order-categories")
    n = orders.count()
    tokens = orders.select(
        F.inline(
            F.transform(
                multilevel_items(),
                lambda t: F.struct(t.alias("token"), F.when(F.array_contains(F.transform("cats", lambda c: c["parent"]), t), 1).otherwise(2).alias("level")),
            )
        )
    )
    return tokens.groupBy("token", "level").agg(F.count(F.lit(1)).alias("freq")).select(
        "token", F.col("level").cast("int").alias("level"), "freq", (F.col("freq") / F.lit(n)).alias("support")
    )


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many leaf baskets hold 1, 2, 3, ... distinct leaves, and their share."""
    b = build_leaf_baskets(orders_of(tables(spark, data_dir)))
    sizes = stored(b.groupBy(F.col("size").cast("int").alias("size")).agg(F.count(F.lit(1)).alias("baskets")), "basket-sizes")
    n = sizes.agg(F.sum("baskets")).first()[0] or 0
    return sizes.select("size", "baskets", (F.col("baskets") / F.lit(n)).alias("share"))


def basket_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf basket rendered in the joined and the frozenset text styles."""
    b = build_leaf_baskets(orders_of(tables(spark, data_dir)))
    return b.select("order_id", joined_style("items").alias("joined"), frozenset_style("items").alias("frozenset"))


def multilevel_baskets_to(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the multi-level basket table as Parquet for reuse by the mining
    jobs (see :func:`tillroll.plans.mining_jobs.mine_stored_baskets`) and
    return it as read back. Rerunning replaces the table."""
    multilevel_baskets(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def basket_text_export_to(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the text export as one CSV (header, UTF-8, quotes only where a
    field needs them) and return it as read back."""
    from tillroll.sources.writers import read_csv_back, write_csv

    write_csv(basket_text_export(spark, data_dir), out_path, ["order_id"])
    return read_csv_back(spark, out_path, "order_id bigint, joined string, frozenset string")
