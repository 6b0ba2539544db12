"""Baskets: the set of distinct tokens of one order.

Baskets are narrow expressions over the per-order category summary
(:func:`tillroll.operators.lines.order_categories`), whose sets are bounded by
the taxonomy however many lines an order has. Every order with a counted
line is a basket, even when all its tokens are missing (e.g. a leaf whose
parent is absent from the tree): it then holds no token but still counts
among the baskets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import PAYMENT_PREFIX, STATUS_PREFIX, clean_method, prefixed_token, qualified_leaf

# The two statuses of the refund analysis: refunded and partly refunded.
REFUND_STATUSES = ("已退款", "部分退款")


def build_baskets(rows: DataFrame, token: Column | str, id_col: str = "order_id", keep: Sequence[str] = ()) -> DataFrame:
    """Collapse any line-shaped table to ``id_col, items`` (+ ``keep``, constant
    per basket): the sorted distinct non-NULL tokens of each id.

    ``collect_set`` combines map-side, so repeated rows and copies fold
    inside each task before the shuffle."""
    tok = F.col(token) if isinstance(token, str) else token
    aggs = [F.array_sort(F.collect_set(tok)).alias("items")] + [F.first(c).alias(c) for c in keep]
    return rows.groupBy(id_col).agg(*aggs)


def _sorted_set(arr) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


def leaf_items(cats: Column | str = "cats") -> Column:
    """Distinct bare leaf names, sorted by code point."""
    return _sorted_set(F.transform(cats, lambda c: c["leaf"]))


def parent_items(cats: Column | str = "cats") -> Column:
    """Distinct parent names (a missing parent adds nothing)."""
    return _sorted_set(F.transform(cats, lambda c: c["parent"]))


def multilevel_items(cats: Column | str = "cats") -> Column:
    """Parent tokens and 'parent_leaf' tokens; a leaf named like its parent
    still gives two tokens ('P' and 'P_P'); a missing parent gives none."""
    return _sorted_set(F.flatten(F.transform(cats, lambda c: F.array(c["parent"], qualified_leaf(c["parent"], c["leaf"])))))


def leaf_baskets(order_cats: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``order_id, items, size`` of distinct bare leaf names (+ ``keep``)."""
    return order_cats.select("order_id", leaf_items().alias("items"), *keep).withColumn("size", F.size("items"))


def parent_baskets(order_cats: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``order_id, items`` of distinct parent names. An order whose leaves all
    lack a parent is an empty basket; it still counts among the baskets."""
    return order_cats.select("order_id", parent_items().alias("items"), *keep)


def multilevel_baskets(order_cats: DataFrame) -> DataFrame:
    """``order_id, items``: parent tokens and parent-qualified leaf tokens."""
    return order_cats.select("order_id", multilevel_items().alias("items"))


def add_attribute_token(baskets: DataFrame, attr: Column | str, prefix: str) -> DataFrame:
    """Add ``prefix + attr`` to each basket; a NULL attribute adds nothing."""
    a = F.col(attr) if isinstance(attr, str) else attr
    tok = F.array_compact(F.array(prefixed_token(prefix, a)))
    return baskets.withColumn("items", F.array_sort(F.array_union(F.col("items"), tok)))


def payment_baskets(order_cats: DataFrame) -> DataFrame:
    """Leaf baskets plus one '支付方式_<method>' token (method trimmed; blank adds none).

    ``order_cats`` must carry ``payment_method``.
    """
    b = leaf_baskets(order_cats, keep=["payment_method"])
    return add_attribute_token(b, clean_method("payment_method"), PAYMENT_PREFIX).select("order_id", "items")


def status_baskets(order_cats: DataFrame, status_col: str = "payment_status") -> DataFrame:
    """Leaf baskets plus one 'STATUS_<status>' token."""
    b = leaf_baskets(order_cats, keep=[status_col])
    return add_attribute_token(b, status_col, STATUS_PREFIX).select("order_id", "items")


def is_refund(status: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isin(*REFUND_STATUSES)
