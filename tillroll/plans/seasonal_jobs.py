"""Calendar reports: order series, per-category period counts and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of_week, year_month, year_quarter
from tillroll.functions.text import clean_method
from tillroll.operators.baskets import REFUND_STATUSES
from tillroll.operators.lines import distinct_orders, order_leaf_rows
from tillroll.operators.seasonal import (
    compound_growth,
    mean_pct_change_growth,
    orders_per_period,
    seasonal_index,
    top_k,
)
from tillroll.plans.common import orders_of, period_counts, tables
from tillroll.session import stored

REFUNDED, PARTLY_REFUNDED = REFUND_STATUSES


def _orders(spark: SparkSession, data_dir: str, columns=("order_ts",)) -> DataFrame:
    return distinct_orders(tables(spark, data_dir).shop_orders, list(columns))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per calendar month of order_ts, ascending."""
    return orders_per_period(_orders(spark, data_dir), "month")


def quarterly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per calendar quarter, ascending."""
    return orders_per_period(_orders(spark, data_dir), "quarter")


def weekly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per English weekday name, alphabetical (Friday first)."""
    return orders_per_period(_orders(spark, data_dir), "weekday")


def order_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, quarter and weekday labels of every order with a time."""
    o = _orders(spark, data_dir).where(F.col("order_ts").isNotNull())
    t = F.col("order_ts")
    return o.select(
        "order_id",
        F.to_date(t).alias("order_date"),
        year_month(t).alias("year_month"),
        year_quarter(t).alias("year_quarter"),
        day_of_week(t).alias("day_of_week"),
    )


def category_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per leaf and month (orders from 2000 on)."""
    return period_counts(tables(spark, data_dir), "month")


def category_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each leaf's orders lie above or below its yearly average in each
    month of the year."""
    return seasonal_index(stored(category_month_counts(spark, data_dir), "month-counts"))


def category_quarter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per leaf and quarter (orders from 2000 on)."""
    return period_counts(tables(spark, data_dir), "quarter")


def category_growth_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quarter-over-quarter growth of orders for every leaf."""
    counts = period_counts(tables(spark, data_dir), "quarter")
    g = mean_pct_change_growth(counts, "leaf", "year_quarter")
    return g.select(F.col("leaf").alias("categories"), "growth_rate", F.col("periods").alias("quarters"))


def category_growth_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound monthly growth of orders for every leaf, first to last month."""
    counts = period_counts(tables(spark, data_dir), "month")
    return compound_growth(counts, "leaf").withColumnRenamed("leaf", "categories")


def top_growth_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k leaves with the highest mean quarter-over-quarter growth, ranked."""
    counts = period_counts(tables(spark, data_dir), "quarter")
    g = mean_pct_change_growth(counts, "leaf", "year_quarter").select(
        F.col("leaf").alias("categories"), "growth_rate"
    )
    return top_k(g, "growth_rate", "categories", k)


def top_growth_parents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k parents with the highest mean quarter-over-quarter growth, ranked."""
    counts = period_counts(tables(spark, data_dir), "quarter", "parent").where(F.col("parent").isNotNull())
    g = mean_pct_change_growth(counts, "parent", "year_quarter").select(
        F.col("parent").alias("categories"), "growth_rate"
    )
    return top_k(g, "growth_rate", "categories", k)


def parent_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per parent category and month (every dated order)."""
    return period_counts(tables(spark, data_dir), "month", "parent", since_2000=False).where(F.col("parent").isNotNull())


def payment_method_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month and trimmed payment method, with the method's share of the month."""
    o = _orders(spark, data_dir, ["order_ts", "payment_method"]).where(F.col("order_ts").isNotNull())
    counts = o.groupBy(year_month("order_ts").alias("year_month"), clean_method("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("year_month"))
    return counts.select("year_month", "payment_method", "orders", (F.col("orders") / month_total).alias("share"))


def refund_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each leaf's orders that are refunded or partly refunded (stored status)."""
    per_order = order_leaf_rows(orders_of(tables(spark, data_dir), ["payment_status"]))
    agg = per_order.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("payment_status") == REFUNDED).alias("refunded"),
        F.count_if(F.col("payment_status") == PARTLY_REFUNDED).alias("partly_refunded"),
    )
    return agg.withColumn("refund_rate", (F.col("refunded") + F.col("partly_refunded")) / F.col("orders"))


def refund_rate_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders per trimmed payment method that are refunded or partly refunded."""
    o = _orders(spark, data_dir, ["payment_method", "payment_status"])
    agg = o.groupBy(clean_method("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("payment_status") == REFUNDED).alias("refunded"),
        F.count_if(F.col("payment_status") == PARTLY_REFUNDED).alias("partly_refunded"),
    )
    return agg.withColumn("refund_rate", (F.col("refunded") + F.col("partly_refunded")) / F.col("orders"))


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Per order month: orders, orders landing more than a day late, and the worst delay."""
    o = _orders(spark, data_dir, ["order_ts", "ingested_at"]).where(F.col("order_ts").isNotNull())
    delay = F.expr("timestampdiff(MICROSECOND, order_ts, ingested_at)")
    d = o.select(year_month("order_ts").alias("year_month"), delay.alias("delay_us"))
    agg = d.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delay_us") > F.lit(late_after_hours * 3_600_000_000)).alias("late"),
        F.max("delay_us").alias("max_delay_us"),
    )
    return agg.select(
        "year_month",
        "orders",
        "late",
        (F.col("late") / F.col("orders")).alias("late_share"),
        (F.col("max_delay_us") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )
