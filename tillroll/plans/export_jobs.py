"""Deliveries to systems outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_month
from tillroll.operators.lines import counted_lines
from tillroll.plans.common import tables
from tillroll.session import scratch_path
from tillroll.sources.delimited import ROWS_PER_FILE, read_csv_by, write_csv_by


def order_lines_csv_export_to(spark: SparkSession, data_dir: str, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write every counted order line with its categories, quantity and price to
    ``path``, a folder of CSV files for each month, and return the manifest.

    Lines of orders without a time go to the month ``unknown``. The manifest is
    counted from the files as written: ``year_month, lines, orders, units,
    amount``. A rerun replaces the export.
    """
    t = tables(spark, data_dir)
    lines = counted_lines(t.order_lines, t.shop_orders, t.products, t.category_tree, ["order_ts"], line_columns=["unit_price"])
    month = F.coalesce(year_month("order_ts"), F.lit("unknown")).alias("year_month")
    rows = lines.select("order_id", "line_no", "product_id", "leaf", "parent", "quantity", "unit_price", month)
    write_csv_by(rows, path, "year_month", rows_per_file)
    return read_csv_by(spark, path, rows.schema).groupBy("year_month").agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"),
    )


def order_lines_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all categorised order lines as CSV by month; returns the manifest."""
    return order_lines_csv_export_to(spark, data_dir, scratch_path(spark, "order-lines-csv"))
