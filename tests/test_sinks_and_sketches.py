"""Versioned sinks replay safely; sketches of separate ranges merge exactly
as one sketch of the whole."""

import os

from pyspark.sql import functions as F

from tillroll.functions.calendar import year_month
from tillroll.operators.lines import dated_lines, order_leaf_rows
from tillroll.operators.sketches import distinct_sketches, merge_sketches, sketch_estimates
from tillroll.plans.common import orders_of, tables
from tillroll.streaming.tables import KeyedTable, SnapshotTable


def test_keyed_table_merge_and_replay(spark, workdir):
    t = KeyedTable(spark, os.path.join(workdir, "k"), "id")
    first = spark.createDataFrame([(i, f"v{i}") for i in range(20)], "id long, v string")
    t.merge(first, 0)
    upd = spark.createDataFrame([(3, "new"), (25, "added")], "id long, v string")
    t.merge(upd, 1)
    after = {r["id"]: r["v"] for r in t.read().collect()}
    # Replaying version 1 (as after a crash) gives the same table.
    t.merge(upd, 1)
    again = {r["id"]: r["v"] for r in t.read().collect()}
    assert after == again
    assert after[3] == "new" and after[25] == "added" and after[4] == "v4" and len(after) == 21
    assert sorted(r["id"] for r in t.lookup(spark.createDataFrame([(3,), (99,)], "id long")).collect()) == [3]


def test_snapshot_reads_before_a_version(spark, workdir):
    s = SnapshotTable(spark, os.path.join(workdir, "s"))
    assert s.read("x int").count() == 0
    s.write(spark.createDataFrame([(1,)], "x int"), 0)
    s.write(spark.createDataFrame([(2,), (3,)], "x int"), 1)
    assert s.read().count() == 2
    assert [r["x"] for r in s.read(before=1).collect()] == [1]


def test_sketches_of_two_ranges_merge(spark, sf01):
    rows = dated_lines(order_leaf_rows(orders_of(tables(spark, sf01), ["order_ts"]))).withColumn(
        "year_month", year_month("order_ts")
    )
    keys = ["leaf"]
    early = distinct_sketches(rows.where(F.col("year_month") < "2022-07"), keys, "order_id")
    late = distinct_sketches(rows.where(F.col("year_month") >= "2022-07"), keys, "order_id")
    whole = sketch_estimates(distinct_sketches(rows, keys, "order_id"), keys, "n")
    merged = sketch_estimates(merge_sketches(early, late, keys=keys), keys, "n")
    # A merged sketch holds the same registers, but its estimate comes from
    # the union estimator rather than the running one, so values may differ
    # slightly; both stay close to each other and to the exact count.
    w = {r["leaf"]: r["n"] for r in whole.collect()}
    assert set(w) == {r["leaf"] for r in merged.collect()}
    for r in merged.collect():
        assert abs(r["n"] - w[r["leaf"]]) <= 0.02 * w[r["leaf"]]
    exact = {r["leaf"]: r["n"] for r in rows.groupBy("leaf").agg(F.count_distinct("order_id").alias("n")).collect()}
    for r in merged.collect():
        assert abs(r["n"] - exact[r["leaf"]]) <= 0.05 * exact[r["leaf"]]
