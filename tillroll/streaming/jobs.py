"""Streaming jobs: the calendar and category counts, status upserts and the
late-arrival split, kept current while the exports land.

Every job takes streaming inputs, keeps its state in the query checkpoint
(exactly-once across micro-batches and restarts) and writes its result to a
versioned sink table, so a reader never sees a half-written batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import is_valid_order_ts, year_month, year_quarter
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.lines import product_categories
from tillroll.operators.status import current_status
from tillroll.session import scratch_path
from tillroll.sources.tables import Tables
from tillroll.streaming.sources import run_available, stream_table, use_rocksdb_state
from tillroll.streaming.tables import KeyedTable, SnapshotTable

STATUS_SCHEMA = "order_id bigint, status string, status_changed_at timestamp_ntz, updates_applied int"


def monthly_trend_stream(orders: DataFrame) -> DataFrame:
    """Running distinct-order counts per month of a stream of order headers.

    Copies of an order are dropped by order_id across all micro-batches; an
    order counts in the month of its order_ts however late it lands.
    """
    return (
        orders.where(F.col("order_ts").isNotNull())
        .dropDuplicates(["order_id"])
        .groupBy(year_month("order_ts").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def run_snapshot_stream(agg: DataFrame, state_dir: str) -> SnapshotTable:
    """Run a streaming aggregation to the end of its input, writing the whole
    (small) aggregate as a new sink version after each micro-batch."""
    sink = SnapshotTable(agg.sparkSession, os.path.join(state_dir, "sink"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(lambda df, batch_id: sink.write(df, batch_id))
    run_available(writer, os.path.join(state_dir, "checkpoint"))
    return sink


def streaming_monthly_trend_to(
    spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int | None = None, source_path: str | None = None
) -> DataFrame:
    """Run the monthly-count stream over the headers (``source_path`` may name
    a folder of landed files instead of the table) and return the sink."""
    use_rocksdb_state(spark)
    orders = stream_table(spark, data_dir, "shop_orders", max_files_per_trigger, path=source_path)
    return run_snapshot_stream(monthly_trend_stream(orders), state_dir).read("year_month string, count bigint")


def leaf_order_count_stream(lines: DataFrame, t: Tables) -> DataFrame:
    """Running distinct orders per leaf from a stream of order lines joined to
    the catalog and the (static) order headers."""
    dims = broadcast_if_bounded(product_categories(t.products, t.category_tree).select("product_id", "leaf"))
    known = t.shop_orders.select("order_id").distinct()
    counted = (
        lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
        .join(dims, "product_id")
        .join(known, "order_id", "left_semi")
        .select("order_id", "leaf")
    )
    return counted.dropDuplicates(["order_id", "leaf"]).groupBy("leaf").agg(F.count(F.lit(1)).alias("orders"))


def streaming_leaf_order_counts_to(
    spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int | None = None, source_path: str | None = None
) -> DataFrame:
    """Run the leaf-count stream over the lines and return the sink."""
    use_rocksdb_state(spark)
    t = Tables(spark, data_dir)
    lines = stream_table(spark, data_dir, "order_lines", max_files_per_trigger, path=source_path)
    return run_snapshot_stream(leaf_order_count_stream(lines, t), state_dir).read("leaf string, orders bigint")


def late_order_streams(orders: DataFrame, late_after_hours: int = 48) -> tuple[DataFrame, DataFrame]:
    """(per-day on-time/late counts, late order rows) of a header stream.

    The late decision uses only the row itself (``ingested_at - order_ts``),
    so micro-batch boundaries cannot change it; copies are dropped by
    order_id across batches.
    """
    delay_us = F.expr("timestampdiff(MICROSECOND, order_ts, ingested_at)")
    flagged = (
        orders.where(F.col("order_ts").isNotNull())
        .dropDuplicates(["order_id"])
        .withColumn("is_late", delay_us > F.lit(late_after_hours * 3_600_000_000))
    )
    counts = flagged.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.count_if(~F.col("is_late")).alias("on_time"), F.count_if(F.col("is_late")).alias("late")
    )
    late_rows = flagged.where(F.col("is_late")).drop("is_late")
    return counts, late_rows


def streaming_late_orders_to(
    spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int | None = None, source_path: str | None = None
) -> DataFrame:
    """Per-day on-time and late counts; late headers go to a side table
    (``late_orders`` under ``state_dir``, an exactly-once file sink)."""
    use_rocksdb_state(spark)
    counts, _ = late_order_streams(stream_table(spark, data_dir, "shop_orders", max_files_per_trigger, path=source_path))
    sink = run_snapshot_stream(counts, os.path.join(state_dir, "counts"))
    _, late_rows = late_order_streams(stream_table(spark, data_dir, "shop_orders", max_files_per_trigger, path=source_path))
    side = late_rows.writeStream.format("parquet").option("path", os.path.join(state_dir, "late_orders"))
    run_available(side, os.path.join(state_dir, "late_checkpoint"))
    return sink.read("order_date date, on_time bigint, late bigint")


def status_summary_stream(events: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Per order with events: the winning event so far and the distinct event count."""
    ev = (
        events.select("update_id", "order_id", "status", "changed_at")
        .join(known_orders, "order_id", "left_semi")
        .dropDuplicates(["update_id"])
    )
    return ev.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "update_id", "status")).alias("winner"),
        F.count(F.lit(1)).cast("int").alias("updates_applied"),
    )


def streaming_status_upsert_to(
    spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int | None = None, source_path: str | None = None
) -> DataFrame:
    """Merge the status feed into a per-order status table as events arrive.

    The table starts as every order with its stored status; each micro-batch
    merges the orders whose winning event changed. The winner is a maximum,
    so late, out-of-order and redelivered events cannot overwrite a later one.
    """
    use_rocksdb_state(spark)
    t = Tables(spark, data_dir)
    orders = t.shop_orders.select("order_id", "payment_status").dropDuplicates(["order_id"])
    target = KeyedTable(spark, os.path.join(state_dir, "target"), "order_id")
    if target.is_empty():
        empty = t.status_updates.select("update_id", "order_id", "status", "changed_at").limit(0)
        target.merge(current_status(orders, empty), 0)
    events = stream_table(spark, data_dir, "status_updates", max_files_per_trigger, path=source_path)
    summaries = status_summary_stream(events, orders.select("order_id"))

    def merge_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select(
            "order_id",
            F.col("winner.status").alias("status"),
            F.col("winner.changed_at").alias("status_changed_at"),
            "updates_applied",
        )
        target.merge(rows, batch_id + 1)

    run_available(summaries.writeStream.outputMode("update").foreachBatch(merge_batch), os.path.join(state_dir, "checkpoint"))
    return target.read(STATUS_SCHEMA).select("order_id", "status", "status_changed_at", "updates_applied")


def streaming_category_quarter_counts_to(
    spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int | None = None, source_path: str | None = None
) -> DataFrame:
    """Orders per leaf and quarter maintained from the line stream.

    Each micro-batch maps its lines to leaves and adds the (order, leaf) pairs
    still waiting for their header. Pairs whose header is now known are
    looked up in the set of counted pairs (a keyed table), new ones add to their (leaf, quarter) count,
    and all are merged into the counted set, so a pair counts once however
    often it arrives. Pairs without a header are held for the next batch, and looked at
    once more when the input is exhausted, so a header that lands after its lines
    counts without new lines.
    State is read as of before the batch, so a replayed batch gives the same
    result.
    """
    t = Tables(spark, data_dir)
    dims = broadcast_if_bounded(product_categories(t.products, t.category_tree).select("product_id", "leaf"))
    lines = stream_table(spark, data_dir, "order_lines", max_files_per_trigger, path=source_path)
    pairs_stream = (
        lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
        .join(dims, "product_id")
        .select("order_id", "leaf")
    )
    pending = SnapshotTable(spark, os.path.join(state_dir, "pending"))
    counted = KeyedTable(spark, os.path.join(state_dir, "counted"), "pair_key")
    sink = SnapshotTable(spark, os.path.join(state_dir, "sink"))
    pair_schema = "order_id bigint, leaf string"
    count_schema = "leaf string, year_quarter string, orders bigint"

    def process(batch: DataFrame, version: int) -> None:
        todo = batch.unionByName(pending.read(pair_schema, before=version)).distinct().persist()
        headers = t.shop_orders.select("order_id", "order_ts").dropDuplicates(["order_id"])
        known = todo.join(headers, "order_id")
        dated = (
            known.where(is_valid_order_ts("order_ts"))
            .select(
                F.concat_ws("|", F.col("order_id").cast("string"), "leaf").alias("pair_key"),
                "leaf",
                year_quarter("order_ts").alias("year_quarter"),
            )
            .persist()
        )
        seen = counted.lookup(dated, before=version)
        new = dated if seen is None else dated.join(seen.select("pair_key"), "pair_key", "left_anti")
        delta = new.groupBy("leaf", "year_quarter").agg(F.count(F.lit(1)).alias("orders"))
        totals = (
            sink.read(count_schema, before=version)
            .unionByName(delta)
            .groupBy("leaf", "year_quarter")
            .agg(F.sum("orders").cast("long").alias("orders"))
        )
        sink.write(totals, version)
        counted.merge(dated, version)
        pending.write(todo.join(headers.select("order_id"), "order_id", "left_anti"), version)
        dated.unpersist()
        todo.unpersist()

    # Batches have even versions; the odd one after the last is the closing look
    # at waiting pairs, which the next batch builds on or the next run repeats.
    writer = pairs_stream.writeStream.foreachBatch(lambda batch, batch_id: process(batch, 2 * batch_id))
    run_available(writer, os.path.join(state_dir, "checkpoint"))
    last = pending.latest_version()
    if last is not None:
        process(spark.createDataFrame([], pair_schema), last | 1)
    return sink.read(count_schema)


# Entry points over a data folder: each run keeps its state in a fresh folder
# under the checkpoint root and consumes the whole input.


def streaming_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct-order counts kept by a stream over the order headers."""
    return streaming_monthly_trend_to(spark, data_dir, scratch_path(spark, "stream-monthly"))


def streaming_leaf_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per leaf kept by a stream over the order lines."""
    return streaming_leaf_order_counts_to(spark, data_dir, scratch_path(spark, "stream-leaf"))


def streaming_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order status merged from the streamed change feed."""
    return streaming_status_upsert_to(spark, data_dir, scratch_path(spark, "stream-status"))


def streaming_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and late orders per order day, late rows routed to a side table."""
    return streaming_late_orders_to(spark, data_dir, scratch_path(spark, "stream-late"))


def streaming_category_quarter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per leaf and quarter kept by a stream over the order lines."""
    return streaming_category_quarter_counts_to(spark, data_dir, scratch_path(spark, "stream-quarters"))
