"""Products bought together: similarity of every two products by their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.fractions import quotient_order, whole
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.session import stored

#: Products of one order that are paired in one go; larger orders are divided.
MAX_TOGETHER = 100


def product_pairs(orders: DataFrame, max_together: int = MAX_TOGETHER) -> DataFrame:
    """``product_a, product_b`` (a < b) for every two products of an order.

    ``orders`` has ``products``, a sorted array of distinct ids. An order of many
    products is cut into slices, and every two slices become a row that any task
    can take, so no task has to form all pairs of a huge order.
    """
    many = F.size("products") > max_together
    slices = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("products") - 1) / max_together).cast("int")),
        lambda i: F.slice("products", i * max_together + 1, F.lit(max_together)),
    )
    cut = orders.where(many).select(F.posexplode(slices).alias("at", "a"), slices.alias("slices"))
    cut = cut.select("a", F.explode(F.expr("slice(slices, at + 1, size(slices))")).alias("b")).repartition(F.xxhash64("a", "b"))
    rows = orders.where(~many).select(F.col("products").alias("a"), F.col("products").alias("b")).unionByName(cut)
    return rows.select(F.explode("a").alias("product_a"), "b").select("product_a", F.explode(F.expr("filter(b, x -> x > product_a)")).alias("product_b"))


def bought_together(lines: DataFrame, top: int = 10, min_orders: int = 3, max_together: int = MAX_TOGETHER) -> DataFrame:
    """The ``top`` companions of every product.

    ``lines`` has ``order_id, product_id``; repeated lines count once. Similarity
    is the cosine of the two products' orders: orders with both over the root of
    the product of each one's orders. Only pairs found in ``min_orders`` orders
    or more take part. Returns ``product_id, rank, companion_id, common_orders,
    similarity``; equal similarities, compared as fractions, are ranked by the
    smaller ``companion_id``.

    Pairs are counted map-side before they move, so a product found in a third of
    all orders arrives as one row per companion and task.
    """
    orders = lines.where("product_id is not null").groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    orders = stored(orders.select("products"), "order-products")
    pairs = product_pairs(orders, max_together).groupBy("product_a", "product_b").agg(F.count("*").alias("common_orders"))
    pairs = stored(pairs.where(F.col("common_orders") >= min_orders), "product-pairs")
    sold = orders.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))
    sold = broadcast_if_bounded(stored(sold, "product-orders"))

    ways = [pairs.select(F.col(f"product_{a}").alias("product_id"), F.col(f"product_{b}").alias("companion_id"), "common_orders") for a, b in ("ab", "ba")]
    both = ways[0].unionByName(ways[1]).join(sold, "product_id")
    both = both.join(sold.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders")), "companion_id")
    # The product's own orders are the same for all its companions.
    closeness = quotient_order(whole("common_orders") * whole("common_orders"), F.col("companion_orders"))
    best = Window.partitionBy("product_id").orderBy(F.desc("closeness"), "companion_id")
    ranked = both.withColumn("closeness", closeness).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    size = F.col("orders").cast("double") * F.col("companion_orders").cast("double")
    return ranked.select("product_id", "rank", "companion_id", "common_orders", (F.col("common_orders") / F.sqrt(size)).alias("similarity"))
