"""Order headers, counted order lines and per-order category summaries.

A line *counts* when it is a distinct (order_id, line_no) row, its order is in
``shop_orders``, its product is in ``products``, that product's category is a
leaf (level 2) of ``category_tree``, and its quantity is positive.

Two shapes feed the analyses:

* :func:`order_categories` — one row per order with a counted line, holding
  the distinct (leaf, parent) pairs of its lines. Lines are mapped to
  categories against the broadcast catalog and folded per order inside each
  task before the shuffle, so repeated lines and even a huge group of copies
  collapse there. The categories of an order are gathered as bits, eight bytes
  for every 64 categories of the tree; only very large trees need sets of names.
  Only then is the result joined to the order headers, one row per order on
  each side. Every basket and per-category order count starts here, and the
  line table crosses the network once, already reduced.
* :func:`counted_lines` — the distinct lines themselves, for jobs that count
  lines or units. Copies are removed by a partial aggregation before the
  shuffle, then the lines meet the headers in a join on ``order_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import is_valid_order_ts
from tillroll.operators.joins import broadcast_if_bounded, spread_by


def explode_order_items(orders: DataFrame, items_col: str = "items", id_col: str = "order_id") -> DataFrame:
    """Line table from orders that carry their items as an array of structs
    (e.g. ``items array<struct<product_id bigint, quantity int>>``): one row
    per item with ``line_no`` = 1-based position. Orders without items give
    no rows."""
    return orders.select(id_col, F.posexplode(items_col).alias("pos", "item")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("line_no"), "item.*"
    )


def leaf_categories(category_tree: DataFrame) -> DataFrame:
    """Leaf categories with their parent: ``leaf_id, leaf, parent_id, parent``.

    A leaf whose parent is missing from the tree keeps a NULL parent name.
    """
    leaves = category_tree.where(F.col("level") == 2).select(
        F.col("category_id").alias("leaf_id"), F.col("category_name").alias("leaf"), "parent_id"
    )
    parents = category_tree.select(F.col("category_id").alias("parent_id"), F.col("category_name").alias("parent"))
    return leaves.join(F.broadcast(parents), "parent_id", "left")


def product_categories(products: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Products mapped to a leaf: ``product_id, leaf_id, leaf, parent_id, parent``.

    Products without a category, or pointing at an id that is not a leaf of
    the tree, are left out. The tree is tiny and broadcast.
    """
    return products.select("product_id", "category_id").join(
        F.broadcast(leaf_categories(category_tree)), F.col("category_id") == F.col("leaf_id")
    ).drop("category_id")


def distinct_orders(shop_orders: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per order_id with ``columns``; repeated rows are exact copies.

    De-duplication hashes all columns, map-side first, so copies of one order never
    pile up in a single task; the result is hash-partitioned on ``order_id``.
    """
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    return shop_orders.select(*cols).distinct()


def distinct_lines(order_lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct (order_id, line_no) rows with a product and a positive quantity
    (copies folded map-side before the shuffle), with further ``columns``."""
    return (
        order_lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
        .select("order_id", "line_no", "product_id", "quantity", *columns)
        .dropDuplicates(["order_id", "line_no"])
    )


CATEGORY_PAIR = "struct<leaf: string, parent: string>"
#: Leaf categories up to which those of an order are gathered as bits.
MOST_BITS = 512


def _known_categories(category_tree: DataFrame, most: int) -> list | None:
    """All (leaf, parent) pairs of the tree in order, or None if there are more than ``most``."""
    pairs = leaf_categories(category_tree).select("leaf", "parent").distinct().limit(most + 1)
    found = pairs.agg(F.array_sort(F.collect_set(F.struct("leaf", "parent"))).alias("cats")).first()["cats"]
    return found if len(found) <= most else None


def _categories_by_order(lines: DataFrame, dims: DataFrame, known: list | None) -> tuple[DataFrame, Column]:
    """One row per order of ``lines``, and the expression that gives its ``cats``."""
    if not known:
        cats = F.array_sort(F.collect_set(F.struct("leaf", "parent")))
        return lines.join(broadcast_if_bounded(dims), "product_id").groupBy("order_id").agg(cats.alias("cats")), F.col("cats")
    listed = F.array(*(F.struct(F.lit(c["leaf"]).alias("leaf"), F.lit(c["parent"]).alias("parent")) for c in known)).cast(f"array<{CATEGORY_PAIR}>")
    at = F.array_position(listed, F.struct("leaf", "parent").cast(CATEGORY_PAIR)) - 1
    dims = broadcast_if_bounded(dims.select("product_id", at.cast("int").alias("at")))
    starts = range(0, len(known), 64)
    bits = [F.expr(f"bit_or(if(at div 64 = {start // 64}, shiftleft(1L, at % 64), 0L))").alias(f"bits{start}") for start in starts]

    def held(start: int) -> Column:
        return F.filter(F.slice(listed, start + 1, 64), lambda _, i: F.getbit(f"bits{start}", i) == 1)

    return lines.join(dims, "product_id").groupBy("order_id").agg(*bits), F.concat(*map(held, starts))


def order_categories(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    products: DataFrame,
    category_tree: DataFrame,
    order_columns: Sequence[str] = (),
    orders_filter=None,
    selective: bool = False,
) -> DataFrame:
    """``order_id, cats`` (+ ``order_columns``): one row per order with a
    counted line; ``cats`` is the sorted array of distinct
    ``struct(leaf, parent)`` of its counted lines.

    ``orders_filter`` (a Column over order columns) restricts the orders
    before the join and is pushed to the header scan. With it, or if
    ``selective`` says that ``shop_orders`` holds a small part of all orders, the
    lines of other orders are dropped before anything is aggregated.
    """
    orders = shop_orders if orders_filter is None else shop_orders.where(orders_filter)
    rows = order_lines.count()
    headers = distinct_orders(spread_by(orders, "order_id", rows=rows), order_columns)
    dims = product_categories(products, category_tree).select("product_id", "leaf", "parent")
    lines = order_lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull()).select("order_id", "product_id")
    if selective or orders_filter is not None:
        lines = lines.join(broadcast_if_bounded(orders.select("order_id").distinct()), "order_id", "left_semi")
    per_order, cats = _categories_by_order(lines, dims, _known_categories(category_tree, MOST_BITS))
    return spread_by(per_order, "order_id", rows=rows).join(headers, "order_id").select(
        "order_id", cats.alias("cats"), *[c for c in order_columns if c != "order_id"]
    )


def order_leaf_rows(order_cats: DataFrame) -> DataFrame:
    """One row per (order, distinct leaf) of an :func:`order_categories` table:
    ``order_id, leaf, parent`` plus the order columns. Stays partitioned on
    ``order_id``."""
    others = [c for c in order_cats.columns if c not in ("order_id", "cats")]
    return order_cats.select("order_id", F.inline("cats"), *others)


def counted_lines(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    products: DataFrame,
    category_tree: DataFrame,
    order_columns: Sequence[str] = (),
    orders_filter=None,
    line_columns: Sequence[str] = (),
) -> DataFrame:
    """Counted lines: ``order_id, line_no, product_id, quantity, leaf, parent``
    plus the requested ``order_columns`` of the order header and
    ``line_columns`` of the line.

    ``orders_filter`` (a Column over order columns) restricts the orders before
    the join, e.g. to refunded orders; it is pushed to the header scan.
    """
    orders = shop_orders
    if orders_filter is not None:
        orders = orders.where(orders_filter)
    headers = distinct_orders(orders, order_columns)
    dims = broadcast_if_bounded(product_categories(products, category_tree).select("product_id", "leaf", "parent"))
    lines = distinct_lines(order_lines, line_columns).join(dims, "product_id")
    return lines.join(headers, "order_id").select(
        "order_id", "line_no", "product_id", "quantity", "leaf", "parent", *line_columns, *[c for c in order_columns if c != "order_id"]
    )


def dated_lines(lines: DataFrame, ts_col: str = "order_ts") -> DataFrame:
    """Counted lines of orders with a real order time (present, from 2000 on)."""
    return lines.where(is_valid_order_ts(ts_col))
