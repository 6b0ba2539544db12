"""Shared inputs of the jobs over one data folder: counted lines and the
per-order category summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import is_valid_order_ts
from tillroll.operators.lines import counted_lines, order_categories
from tillroll.operators.seasonal import PERIODS, category_counts
from tillroll.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def lines_of(t: Tables, order_columns: Sequence[str] = (), orders_filter: Column | None = None) -> DataFrame:
    """Distinct counted lines of the folder, carrying ``order_columns`` of the header."""
    return counted_lines(t.order_lines, t.shop_orders, t.products, t.category_tree, order_columns, orders_filter)


def orders_of(t: Tables, order_columns: Sequence[str] = (), orders_filter: Column | None = None) -> DataFrame:
    """Per-order category summary (``order_id, cats`` + ``order_columns``)."""
    return order_categories(t.order_lines, t.shop_orders, t.products, t.category_tree, order_columns, orders_filter)


def period_counts(t: Tables, period: str, level: str = "leaf", since_2000: bool = True) -> DataFrame:
    """Orders per category of ``level`` and calendar ``period``; orders without a
    time are left out, and those from before 2000 unless ``since_2000`` is false."""
    label, of = PERIODS[period]
    dated = t.shop_orders.where(is_valid_order_ts("order_ts") if since_2000 else F.col("order_ts").isNotNull())
    labelled = dated.select("order_id", of("order_ts").alias(label))
    return category_counts(order_categories(t.order_lines, labelled, t.products, t.category_tree, [label]), label, level)
