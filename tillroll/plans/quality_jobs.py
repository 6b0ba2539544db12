"""Ingestion and data-quality jobs over the raw exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from tillroll.functions.calendar import year_month
from tillroll.operators.quality import (
    clean_lines,
    clean_orders,
    data_quality_counts,
    quarantined_lines,
    quarantined_orders,
    validated_lines,
    validated_orders,
)
from tillroll.operators.taxonomy import ancestor_closure, validate_tree
from tillroll.session import scratch_path, stored
from tillroll.sources.tables import Tables, read_table


def _strict(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir, check_columns=True)


def ingest_orders_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate order headers and write ``orders`` (partitioned by order month)
    and ``orders_quarantine`` under ``out_dir``; returns the clean table as
    read back. Rerunning over the same input rewrites the same tables."""
    v = stored(validated_orders(read_table(spark, data_dir, "shop_orders", check_columns=True)), "validated-orders")
    clean = clean_orders(v).withColumn("order_month", year_month("order_ts"))
    # Rows of a month come together, a large month in several files.
    clean.hint("rebalance", "order_month").write.mode("overwrite").partitionBy("order_month").parquet(os.path.join(out_dir, "orders"))
    quarantined_orders(v).write.mode("overwrite").parquet(os.path.join(out_dir, "orders_quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "orders")).drop("order_month")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated order headers with a trimmed payment method,
    written to a fresh folder under the checkpoint root and read back."""
    return ingest_orders_to(spark, data_dir, scratch_path(spark, "ingest-orders"))


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order headers, with the first failing rule and the copy count."""
    return quarantined_orders(validated_orders(_strict(spark, data_dir).shop_orders))


def ingest_order_lines_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate order lines against accepted orders and known products; write
    ``order_lines`` and ``order_lines_quarantine`` under ``out_dir``."""
    t = _strict(spark, data_dir)
    v = validated_lines(t.order_lines, validated_orders(t.shop_orders), t.products)
    v = stored(v, "validated-lines")
    clean_lines(v).write.mode("overwrite").parquet(os.path.join(out_dir, "order_lines"))
    quarantined_lines(v).write.mode("overwrite").parquet(os.path.join(out_dir, "order_lines_quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "order_lines"))


def ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated order lines of accepted orders and known products."""
    return ingest_order_lines_to(spark, data_dir, scratch_path(spark, "ingest-lines"))


def quarantine_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order lines with the first failing rule."""
    t = _strict(spark, data_dir)
    return quarantined_lines(validated_lines(t.order_lines, validated_orders(t.shop_orders), t.products))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing each named check of the four raw tables."""
    t = _strict(spark, data_dir)
    return data_quality_counts(t.shop_orders, t.order_lines, t.status_updates, t.products, t.category_tree)


def validate_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural violations of the category tree and product links."""
    t = _strict(spark, data_dir)
    return validate_tree(t.category_tree, t.products)


def taxonomy_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category with each of its ancestors and the distance."""
    return ancestor_closure(_strict(spark, data_dir).category_tree)
