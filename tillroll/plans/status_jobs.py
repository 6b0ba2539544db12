"""Order status jobs: current status after the change feed, its history, and
the refund mining run on current statuses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import is_valid_order_ts, year_month, year_quarter
from tillroll.functions.text import frozenset_style
from tillroll.operators.baskets import REFUND_STATUSES, is_refund, status_baskets
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.lines import distinct_orders, order_categories
from tillroll.operators.revenue import payment_shares
from tillroll.operators.status import current_status, distinct_events, status_history
from tillroll.plans.common import tables
from tillroll.plans.mining_jobs import REFUND_MIN_SUPPORT
from tillroll.session import scratch_path

PAID, PARTLY_REFUNDED = "已支付", REFUND_STATUSES[1]


def current_status_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    orders = distinct_orders(t.shop_orders, ["payment_status"])
    return current_status(orders, distinct_events(t.status_updates, orders))


def current_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's status after applying every change event in effect-time order.

    Computed whole here; :func:`tillroll.streaming.incremental.refresh_current_status`
    keeps the same table by merging newly arrived events by order_id, and
    :func:`tillroll.streaming.jobs.streaming_status_upsert_to` does so per
    micro-batch of a stream."""
    return current_status_of(spark, data_dir)


def order_status_history_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the whole status history and write it under ``out_dir``; returns
    it as read back. For a history kept current as events arrive, where a
    late event rewrites only the intervals of its order, see
    :func:`tillroll.streaming.incremental.refresh_status_history`."""
    t = tables(spark, data_dir)
    orders = distinct_orders(t.shop_orders)
    hist = status_history(distinct_events(t.status_updates, orders))
    path = os.path.join(out_dir, "order_status_history")
    hist.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every status event per order."""
    return order_status_history_to(spark, data_dir, scratch_path(spark, "status-history"))


def refund_itemsets_current_status(spark: SparkSession, data_dir: str, min_support: str = REFUND_MIN_SUPPORT) -> DataFrame:
    """Refund itemsets on each order's current status (status feed applied)."""
    t = tables(spark, data_dir)
    status = current_status_of(spark, data_dir).where(is_refund("status")).select(
        "order_id", F.col("status").alias("payment_status")
    )
    orders = order_categories(t.order_lines, status, t.products, t.category_tree, ["payment_status"])
    sets = frequent_itemsets(status_baskets(orders), min_support)
    return sets.select(frozenset_style("items").alias("itemsets"), "freq", "support")


def refund_maturity_curve(spark: SparkSession, data_dir: str, ages: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Share of each quarter's orders refunded within so many days.

    Only orders that the change feed has followed for that long count, so young
    quarters compare fairly with old ones. An order's first refund decides; later
    changes do not undo it.
    """
    t = tables(spark, data_dir)
    feed_end = t.status_updates.agg(F.max("changed_at").cast("string")).first()[0]
    refunds = t.status_updates.where(is_refund("status")).groupBy("order_id").agg(F.min("changed_at").alias("refunded_at"))
    orders = distinct_orders(t.shop_orders, ["order_ts"]).where(is_valid_order_ts("order_ts"))
    aged = orders.join(refunds, "order_id", "left").withColumn("age_days", F.explode(F.array(*map(F.lit, ages))))
    due = F.col("order_ts") + F.make_dt_interval(F.col("age_days"))
    observed = aged.withColumn("due", due).where(F.col("due") <= F.lit(feed_end).cast("timestamp_ntz"))
    counts = observed.groupBy(year_quarter("order_ts").alias("year_quarter"), "age_days").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("refunded_at") <= F.col("due"), 1)).alias("refunded")
    )
    return counts.withColumn("refund_rate", F.col("refunded") / F.col("orders"))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money taken per leaf category and month of order.

    Counts orders that are paid by their current status as ``revenue``, and partly
    refunded ones, before the refund, as ``partly_refunded``.
    """
    t = tables(spark, data_dir)
    orders = distinct_orders(t.shop_orders.where(is_valid_order_ts("order_ts")), ["order_ts", "pay_amount", "payment_status"])
    now = current_status(orders, distinct_events(t.status_updates)).where(F.col("status").isin(PAID, PARTLY_REFUNDED))
    taken = orders.join(now.select("order_id", "status"), "order_id").select("order_id", year_month("order_ts").alias("year_month"), "pay_amount", "status")
    shares = payment_shares(taken, t.order_lines, t.products, t.category_tree)
    sums = [F.sum(F.when(F.col("status") == status, F.col("share")).otherwise(0.0)).alias(name) for status, name in ((PAID, "revenue"), (PARTLY_REFUNDED, "partly_refunded"))]
    return shares.groupBy("leaf", "year_month").agg(*sums)
