"""Frequent leaf sets kept exact while orders land in batches.

Besides the frequent sets, the table holds those somewhat below the threshold. A
set that first shows in a later batch has an unknown number of earlier baskets, but
no more than sets that were never kept can have. Earlier baskets are read again only
when a set could have reached the threshold with those. Each run writes its tables
under its own number and reads those of earlier runs, so a stopped run is repeated
with the same outcome.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.thresholds import exact_fraction, min_count
from tillroll.operators.baskets import leaf_baskets
from tillroll.operators.itemsets import frequent_itemsets, sets_in_baskets
from tillroll.operators.lines import order_categories
from tillroll.session import scratch_path, stored
from tillroll.sources.tables import Tables
from tillroll.streaming.incremental import Progress, landed_between
from tillroll.streaming.tables import KeyedTable, SnapshotTable

_SETS = "items array<string>, freq long, unknown long"
_STATE = "n_baskets long, never_kept long"


def _with_count(baskets: DataFrame, need: int, n: int) -> DataFrame:
    """Sets held by at least ``need`` of ``n`` baskets."""
    if need > n:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq long")
    return frequent_itemsets(baskets, Fraction(need, n)).select("items", "freq")


def _count_sets(sets: DataFrame, alike: DataFrame) -> DataFrame:
    """``items, found``: baskets of ``alike`` (``items, n``) holding each of ``sets``."""
    starts = F.transform(F.sequence(F.lit(1), F.size("items")), lambda k: F.slice("items", F.lit(1), k))
    held = sets_in_baskets(alike.select("n", "items"), sets.select(F.explode(starts).alias("items")), id_col="n")
    counts = held.groupBy(F.col("set").alias("items")).agg(F.sum("n").alias("found"))
    return sets.select("items").join(counts, "items", "left").select("items", F.coalesce("found", F.lit(0)).alias("found"))


class ItemsetTable:
    """Frequent sets of the baskets added so far, in the folder ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, min_support: str | float = "0.01"):
        self.spark, self.root = spark, state_dir
        self.support = exact_fraction(min_support)
        self.sets = SnapshotTable(spark, os.path.join(state_dir, "sets"))
        self.state = SnapshotTable(spark, os.path.join(state_dir, "state"))

    def _baskets(self, upto: int) -> DataFrame:
        """Distinct baskets of the runs 1 to ``upto``."""
        schema = "items array<string>, n long"
        paths = [os.path.join(self.root, "baskets", f"version={run}") for run in range(1, upto + 1)]
        return self.spark.read.schema(schema).parquet(*paths).groupBy("items").agg(F.sum("n").alias("n"))

    def add(self, baskets: DataFrame, run: int) -> int:
        """Add the ``items`` of ``baskets`` as run number ``run`` (1, 2, ...).

        Returns how many sets had to be counted in earlier baskets.
        """
        alike = baskets.groupBy("items").agg(F.count("*").alias("n"))
        alike.write.mode("overwrite").parquet(os.path.join(self.root, "baskets", f"version={run}"))
        alike = self.spark.read.schema("items array<string>, n long").parquet(os.path.join(self.root, "baskets", f"version={run}"))
        new = alike.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        before = self.state.read(_STATE, before=run).first()
        total, never_kept = (before.n_baskets if before else 0) + new, before.never_kept if before else 0
        need = max(min_count(total, self.support), 1)

        # Half the threshold among the new baskets is worth keeping. Sets below
        # it are forgotten, which adds that much to what such a set can have.
        worth = max(2, min_count(new, self.support / 2))
        if never_kept + worth - 1 >= need:
            return self._mine_again(run, total)
        single = alike.select("items", F.explode(F.sequence(F.lit(1), F.col("n")))).select("items")
        fresh = _with_count(single, worth, new)
        kept = stored(self.sets.read(_SETS, before=run), "kept-sets")
        counted = kept.join(_count_sets(kept, alike), "items").select("items", (F.col("freq") + F.col("found")).alias("freq"), "unknown")
        fresh = fresh.join(kept, "items", "left_anti").select("items", "freq", F.lit(never_kept).cast("long").alias("unknown"))
        now = stored(counted.unionByName(fresh), "sets-now")

        never_kept += worth - 1
        doubtful = (F.col("unknown") > 0) & (F.col("freq") + F.col("unknown") >= need)
        reached = stored(now.where(doubtful), "sets-reached")
        n_reached = reached.count()
        settled = now.where(~doubtful & (F.col("freq") + F.col("unknown") > never_kept))
        if n_reached:
            exact = _count_sets(reached, self._baskets(run))
            settled = settled.unionByName(exact.select("items", F.col("found").alias("freq"), F.lit(0).cast("long").alias("unknown")))
        self._write(settled, run, total, never_kept)
        return n_reached

    def _mine_again(self, run: int, total: int) -> int:
        """Start over from all baskets, while these are few or once many small
        batches have used up the room below the threshold."""
        worth = max(min_count(total, self.support / 2), 1)
        single = self._baskets(run).select("items", F.explode(F.sequence(F.lit(1), F.col("n")))).select("items")
        sets = _with_count(single, worth, total).select("items", "freq", F.lit(0).cast("long").alias("unknown"))
        self._write(sets, run, total, worth - 1)
        return sets.count()

    def _write(self, sets: DataFrame, run: int, total: int, never_kept: int) -> None:
        self.sets.write(sets, run)
        self.state.write(self.spark.createDataFrame([(total, never_kept)], _STATE).coalesce(1), run)

    def read(self, upto: int | None = None) -> DataFrame:
        """``items, size, freq, support`` of the frequent sets after run ``upto`` (the last)."""
        before = None if upto is None else upto + 1
        state = self.state.read(_STATE, before=before).first()
        n = state.n_baskets if state else 0
        frequent = self.sets.read(_SETS, before=before).where(F.col("freq") >= max(min_count(n, self.support), 1))
        return frequent.select("items", F.size("items").alias("size"), "freq", (F.col("freq") / F.lit(max(n, 1))).alias("support"))


def refresh_itemsets(spark: SparkSession, data_dir: str, state_dir: str, upto=None, min_support: str | float = "0.01") -> DataFrame:
    """Add the orders landed since the last run, up to ``upto``, and return the
    frequent leaf sets of all orders so far. An order that lands again adds nothing."""
    t, progress, table = Tables(spark, data_dir), Progress(spark, state_dir), ItemsetTable(spark, state_dir, min_support)
    last, after = progress.last()
    landed = landed_between(t.shop_orders, after, upto)
    reached = landed.agg(F.max("ingested_at")).first()[0]
    if reached is None:
        return table.read(last)
    run, seen = last + 1, KeyedTable(spark, os.path.join(state_dir, "seen_orders"), "order_id")
    ids = landed.select("order_id").distinct()
    known = seen.lookup(ids, before=run)
    ids = stored(ids if known is None else ids.join(known, "order_id", "left_anti"), "new-orders")
    table.add(leaf_baskets(order_categories(t.order_lines, ids, t.products, t.category_tree, selective=True)), run)
    seen.merge(ids, run)
    progress.record(spark, run, reached)
    return table.read(run)


def incremental_itemsets(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Frequent leaf sets built up from ``batches`` ranges of landing time."""
    state = scratch_path(spark, "incremental-itemsets")
    ends = Tables(spark, data_dir).shop_orders.agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")).first()
    for i in range(1, batches):
        if ends.first:
            refresh_itemsets(spark, data_dir, state, ends.first + (ends.last - ends.first) * i / batches)
    return refresh_itemsets(spark, data_dir, state)
