"""What each order's payment was spent on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.lines import product_categories


def payment_shares(orders: DataFrame, order_lines: DataFrame, products: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Split every order's ``pay_amount`` over the leaves of its lines.

    ``orders`` has one row per ``order_id``. Its distinct lines with a positive
    quantity share the payment in proportion to quantity times unit price.
    Returns the columns of ``orders`` with ``leaf`` and ``share``, one row per order and
    leaf; the shares of an order add up to its payment. Lines outside the category
    tree fall under leaf NULL, as does the whole payment of an order without such
    lines or whose lines are worth nothing together.

    Lines are summed per order and leaf inside each task first, so that only the
    taxonomy bounds what is gathered for an order.
    """
    leaves = broadcast_if_bounded(product_categories(products, category_tree).select("product_id", "leaf"))
    lines = order_lines.where("quantity > 0").select("order_id", "line_no", "product_id", "quantity", "unit_price").dropDuplicates(["order_id", "line_no"])
    worth = lines.join(leaves, "product_id", "left").groupBy("order_id", "leaf").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("worth"))
    per_order = worth.groupBy("order_id").agg(F.collect_list(F.struct("leaf", "worth")).alias("parts"), F.sum("worth").alias("total"))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("leaf"), F.lit(1.0).alias("worth")))
    divisible = F.col("total") != 0
    split = orders.join(per_order, "order_id", "left").select(
        *orders.columns,
        F.when(divisible, F.col("total")).otherwise(1.0).alias("total"),
        F.explode(F.when(divisible, F.col("parts")).otherwise(whole)).alias("part"),
    )
    return split.select(*orders.columns, "part.leaf", (F.col("pay_amount") * F.col("part.worth") / F.col("total")).alias("share"))
