"""Incremental loads: each run takes the rows landed since the previous one.

Progress is recorded durably in the state folder after the run's results are
written; every write of a run goes to a folder named by the run's number and
reads use only state older than the run, so a run that died half-way is
simply run again with the same outcome, and a run with nothing new changes
nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import year_month
from tillroll.functions.text import clean_method
from tillroll.operators.baskets import leaf_baskets
from tillroll.operators.itemsets import pair_counts
from tillroll.operators.lines import order_categories
from tillroll.operators.quality import ORDER_COLUMNS, first_failure, order_checks
from tillroll.session import scratch_path
from tillroll.sources.tables import SHOP_ORDERS, Tables
from tillroll.streaming.sources import run_available, stream_table, use_rocksdb_state
from tillroll.streaming.tables import KeyedTable, SnapshotTable, _fs

PROGRESS_SCHEMA = "run int, landed_upto timestamp_ntz"


class Progress:
    """The landing time reached by the last completed run."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.table = SnapshotTable(spark, os.path.join(state_dir, "progress"))

    def last(self) -> tuple[int, object]:
        rows = self.table.read(PROGRESS_SCHEMA).collect()
        if not rows:
            return 0, None
        return int(rows[0]["run"]), rows[0]["landed_upto"]

    def record(self, spark: SparkSession, run: int, landed_upto) -> None:
        self.table.write(spark.createDataFrame([(run, landed_upto)], PROGRESS_SCHEMA).coalesce(1), run)


def landed_between(df: DataFrame, after, upto) -> DataFrame:
    """Rows with ``after < ingested_at <= upto`` (open ends when None)."""
    out = df
    if after is not None:
        out = out.where(F.col("ingested_at") > F.lit(after))
    if upto is not None:
        out = out.where(F.col("ingested_at") <= F.lit(upto))
    return out


# Orders loaded in increments as a stream.


def incremental_orders_load_to(
    spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int | None = None, source_path: str | None = None
) -> DataFrame:
    """Load order headers as they land, validated like the full ingest.

    The header stream is de-duplicated on ``order_id`` across every
    micro-batch and restart (stream state in the checkpoint), so a copy that
    lands in a later increment adds nothing. Each micro-batch writes its
    accepted rows to ``orders/batch=<id>`` and its rejected ones, with the
    reason, to ``quarantine/batch=<id>``; a replayed batch overwrites its own
    folders. Returns the loaded table.
    """
    use_rocksdb_state(spark)
    stream = stream_table(spark, data_dir, "shop_orders", max_files_per_trigger, path=source_path)
    firsts = stream.dropDuplicates(["order_id"]).withColumn("reason", first_failure(order_checks()))
    out_root = os.path.join(state_dir, "orders")
    q_root = os.path.join(state_dir, "quarantine")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        accepted = df.where(F.col("reason").isNull()).select(
            *[clean_method("payment_method").alias(c) if c == "payment_method" else F.col(c) for c in ORDER_COLUMNS]
        )
        accepted.write.mode("overwrite").parquet(os.path.join(out_root, f"batch={batch_id}"))
        df.where(F.col("reason").isNotNull()).select("order_id", "reason").write.mode("overwrite").parquet(
            os.path.join(q_root, f"batch={batch_id}")
        )
        df.unpersist()

    run_available(firsts.writeStream.foreachBatch(write_batch), os.path.join(state_dir, "checkpoint"))
    return read_loaded_orders(spark, state_dir)


def read_loaded_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """The orders loaded so far (every completed micro-batch folder)."""
    root = os.path.join(state_dir, "orders")
    schema = T.StructType(SHOP_ORDERS.fields + [T.StructField("batch", T.LongType())])
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return spark.createDataFrame([], SHOP_ORDERS)
    return spark.read.schema(schema).parquet(root).select(*ORDER_COLUMNS)


# Leaf-pair counts maintained by landing-time batches.

PAIR_SCHEMA = "leaf_a string, leaf_b string, freq bigint"
TOTAL_SCHEMA = "n_baskets bigint"


def refresh_pair_counts(spark: SparkSession, data_dir: str, state_dir: str, upto=None) -> DataFrame:
    """Add the baskets of orders landed since the last run (up to ``upto``) to
    the stored leaf-pair counts; returns the counts after the run.

    Orders already counted (a copy landing later) are skipped by a lookup in
    the keyed set of counted orders, reading only the buckets of this run's
    orders. A basket uses all lines of its order.
    """
    t = Tables(spark, data_dir)
    progress = Progress(spark, state_dir)
    last_run, after = progress.last()
    run = last_run + 1
    seen = KeyedTable(spark, os.path.join(state_dir, "seen_orders"), "order_id")
    pairs = SnapshotTable(spark, os.path.join(state_dir, "pairs"))
    totals = SnapshotTable(spark, os.path.join(state_dir, "totals"))

    landed = landed_between(t.shop_orders, after, upto).select("order_id", "ingested_at").persist()
    reached = landed.agg(F.max("ingested_at")).first()[0]
    if reached is None:
        landed.unpersist()
        return current_pair_counts(spark, state_dir)
    ids = landed.select("order_id").distinct()
    known = seen.lookup(ids, before=run)
    new_ids = ids if known is None else ids.join(known.select("order_id"), "order_id", "left_anti")
    new_ids = new_ids.persist()
    orders = order_categories(t.order_lines, new_ids, t.products, t.category_tree, selective=True)
    baskets = leaf_baskets(orders).select("items").persist()
    delta_pairs = pair_counts(baskets).select(F.col("item_a").alias("leaf_a"), F.col("item_b").alias("leaf_b"), "freq")
    n_new = baskets.count()
    new_pairs = (
        pairs.read(PAIR_SCHEMA, before=run)
        .unionByName(delta_pairs)
        .groupBy("leaf_a", "leaf_b")
        .agg(F.sum("freq").cast("long").alias("freq"))
    )
    old_total = totals.read(TOTAL_SCHEMA, before=run).first()
    n_total = (int(old_total["n_baskets"]) if old_total else 0) + n_new
    pairs.write(new_pairs, run)
    totals.write(spark.createDataFrame([(n_total,)], TOTAL_SCHEMA).coalesce(1), run)
    seen.merge(new_ids.withColumn("run", F.lit(run)), run)
    progress.record(spark, run, reached)
    for df in (landed, new_ids, baskets):
        df.unpersist()
    return current_pair_counts(spark, state_dir)


def current_pair_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    pairs = SnapshotTable(spark, os.path.join(state_dir, "pairs")).read(PAIR_SCHEMA)
    total = SnapshotTable(spark, os.path.join(state_dir, "totals")).read(TOTAL_SCHEMA).first()
    n = int(total["n_baskets"]) if total else 0
    return pairs.select("leaf_a", "leaf_b", "freq", F.lit(n).cast("long").alias("n_baskets"))


# Monthly counts refreshed by rewriting only the months new rows touch.

COUNTS_SCHEMA = "year_month string, count bigint"


def refresh_monthly_counts(spark: SparkSession, data_dir: str, state_dir: str, upto=None) -> DataFrame:
    """Fold orders landed since the last run into the month-partitioned counts.

    New orders (not seen in an earlier run) are stored under
    ``seen/run=<n>/year_month=<m>``; then only the months touched by the
    landed rows are recounted from the stored orders (partition pruning reads
    just those months) and overwritten in ``counts`` with dynamic partition
    overwrite. The landing time reached is recorded last. A run with no new
    rows writes nothing. Returns the counts table.
    """
    t = Tables(spark, data_dir)
    progress = Progress(spark, state_dir)
    last_run, after = progress.last()
    run = last_run + 1
    seen_root = os.path.join(state_dir, "seen")
    counts_root = os.path.join(state_dir, "counts")

    landed = (
        landed_between(t.shop_orders, after, upto)
        .where(F.col("order_ts").isNotNull())
        .select("order_id", year_month("order_ts").alias("year_month"), "ingested_at")
        .persist()
    )
    reached = landed.agg(F.max("ingested_at")).first()[0]
    if reached is None:
        landed.unpersist()
        return read_monthly_counts(spark, state_dir)
    months = [r["year_month"] for r in landed.select("year_month").distinct().collect()]
    previous = _seen_before(spark, seen_root, run, months)
    fresh = landed.select("order_id", "year_month").distinct()
    if previous is not None:
        fresh = fresh.join(previous.select("order_id"), "order_id", "left_anti")
    fresh.write.mode("overwrite").partitionBy("year_month").parquet(os.path.join(seen_root, f"run={run}"))
    stored = _seen_before(spark, seen_root, run + 1, months)
    recount = stored.groupBy("year_month").agg(F.count_distinct("order_id").alias("count"))
    (
        recount.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year_month")
        .parquet(counts_root)
    )
    progress.record(spark, run, reached)
    landed.unpersist()
    return read_monthly_counts(spark, state_dir)


def _seen_before(spark: SparkSession, seen_root: str, run: int, months: list[str]) -> DataFrame | None:
    """Stored orders of earlier runs (``< run``) in the given months."""
    fs, p = _fs(spark, seen_root)
    if not fs.exists(p):
        return None
    runs = [
        st.getPath().getName()
        for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith("run=") and int(st.getPath().getName()[4:]) < run
    ]
    if not runs:
        return None
    schema = "order_id bigint, run int, year_month string"
    df = spark.read.schema(schema).option("basePath", seen_root).parquet(*[os.path.join(seen_root, r) for r in runs])
    return df.where(F.col("year_month").isin(months)).select("order_id", "year_month")


def read_monthly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    root = os.path.join(state_dir, "counts")
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema("count bigint, year_month string").parquet(root).select("year_month", "count")


# Entry points over a data folder.


def incremental_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers loaded as a restartable stream into a fresh state folder."""
    return incremental_orders_load_to(spark, data_dir, scratch_path(spark, "incremental-orders"))


def incremental_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-pair counts built by a run over everything landed, then a no-op rerun."""
    state = scratch_path(spark, "incremental-pairs")
    refresh_pair_counts(spark, data_dir, state)
    return refresh_pair_counts(spark, data_dir, state)


def backfill_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month counts refreshed by a run over everything landed, then a no-op rerun."""
    state = scratch_path(spark, "backfill-monthly")
    refresh_monthly_counts(spark, data_dir, state)
    return refresh_monthly_counts(spark, data_dir, state)


# Status history maintained from events as they arrive.

EVENT_SCHEMA = "order_id bigint, update_id bigint, status string, changed_at timestamp_ntz"
HISTORY_SCHEMA = (
    "order_id bigint, update_id bigint, seq int, status string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current boolean"
)


def refresh_status_history(spark: SparkSession, data_dir: str, state_dir: str, upto=None) -> DataFrame:
    """Fold status events that arrived since the last run (by ``received_at``,
    up to ``upto``) into the stored history.

    Only orders touched by the new events are recomputed: their stored events
    (a keyed table holding every event of an order under its ``order_id``)
    are read back from the touched buckets, joined with the new ones, and
    their intervals rebuilt; a late event thus rewrites exactly the intervals
    it splits. Redelivered events change nothing. Returns the history.
    """
    from tillroll.operators.status import status_history

    t = Tables(spark, data_dir)
    progress = Progress(spark, state_dir)
    last_run, after = progress.last()
    run = last_run + 1
    events_table = KeyedTable(spark, os.path.join(state_dir, "events"), "order_id")
    history = KeyedTable(spark, os.path.join(state_dir, "history"), "order_id")

    arrived = t.status_updates
    if after is not None:
        arrived = arrived.where(F.col("received_at") > F.lit(after))
    if upto is not None:
        arrived = arrived.where(F.col("received_at") <= F.lit(upto))
    arrived = arrived.join(t.shop_orders.select("order_id").distinct(), "order_id", "left_semi").persist()
    reached = arrived.agg(F.max("received_at")).first()[0]
    if reached is None:
        arrived.unpersist()
        return history.read(HISTORY_SCHEMA)
    new_events = arrived.select("order_id", "update_id", "status", "changed_at")
    touched = new_events.select("order_id").distinct()
    stored = events_table.lookup(touched, before=run)
    all_events = new_events if stored is None else new_events.unionByName(stored.select(*new_events.columns))
    all_events = all_events.dropDuplicates(["update_id"]).persist()
    events_table.merge(all_events, run)
    history.merge(status_history(all_events), run)
    progress.record(spark, run, reached)
    all_events.unpersist()
    arrived.unpersist()
    return history.read(HISTORY_SCHEMA)


# Current order status merged from events as they arrive.

STATUS_SCHEMA = "order_id bigint, status string, status_changed_at timestamp_ntz, updates_applied int"


def refresh_current_status(spark: SparkSession, data_dir: str, state_dir: str, upto=None, replay: bool = False) -> DataFrame:
    """Merge status events that arrived since the last run (by ``received_at``,
    up to ``upto``) into the current-status table by ``order_id``.

    The first run seeds the table with every order at its stored status.
    Each run then recomputes only the orders its events touch, from their
    stored events plus the new ones (de-duplicated on ``update_id``), so a
    redelivered or out-of-order event cannot move an order backwards. With
    ``replay`` the events of the last run are applied again, which leaves
    the table unchanged. Returns the table.
    """
    from tillroll.operators.status import current_status

    t = Tables(spark, data_dir)
    progress = Progress(spark, state_dir)
    last_run, after = progress.last()
    if replay and last_run > 0:
        previous = SnapshotTable(spark, os.path.join(state_dir, "progress")).read(PROGRESS_SCHEMA, before=last_run).collect()
        after = previous[0]["landed_upto"] if previous else None
        upto = progress.last()[1]
    run = last_run + 1
    orders = t.shop_orders.select("order_id", "payment_status").dropDuplicates(["order_id"])
    events_table = KeyedTable(spark, os.path.join(state_dir, "events"), "order_id")
    target = KeyedTable(spark, os.path.join(state_dir, "status"), "order_id")
    if target.is_empty():
        no_events = spark.createDataFrame([], EVENT_SCHEMA)
        target.merge(current_status(orders, no_events), 0)

    arrived = t.status_updates
    if after is not None:
        arrived = arrived.where(F.col("received_at") > F.lit(after))
    if upto is not None:
        arrived = arrived.where(F.col("received_at") <= F.lit(upto))
    arrived = arrived.join(orders.select("order_id"), "order_id", "left_semi").persist()
    reached = arrived.agg(F.max("received_at")).first()[0]
    if reached is None:
        arrived.unpersist()
        return target.read(STATUS_SCHEMA)
    new_events = arrived.select("order_id", "update_id", "status", "changed_at")
    touched = new_events.select("order_id").distinct()
    stored = events_table.lookup(touched, before=run)
    all_events = new_events if stored is None else new_events.unionByName(stored.select(*new_events.columns))
    all_events = all_events.dropDuplicates(["update_id"]).persist()
    events_table.merge(all_events, run)
    touched_orders = orders.join(touched, "order_id", "left_semi")
    target.merge(current_status(touched_orders, all_events), run)
    progress.record(spark, run, max(reached, progress.last()[1] or reached))
    all_events.unpersist()
    arrived.unpersist()
    return target.read(STATUS_SCHEMA)
