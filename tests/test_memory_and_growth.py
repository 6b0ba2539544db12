"""What one task holds, and how much work is done, on tables with many rows."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillroll.operators import itemsets, joins, lines as lines_module
from tillroll.operators.models import alike_examples
from tillroll.plans import basket_jobs, quality_jobs
from tillroll.plans.common import orders_of, tables
from tillroll.streaming.tables import KeyedTable


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are on tables too large to broadcast."""
    key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _dealt_by_number(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM")


def test_orders_stay_in_all_partitions(spark, sf001, no_broadcast):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for columns in ([], ["order_ts"]):
        assert orders_of(tables(spark, sf001), columns).rdd.getNumPartitions() == parts


def test_more_lines_mean_more_partitions(spark, sf001, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 100, raising=False)
    rows = tables(spark, sf001).order_lines.count()
    for columns in ([], ["order_ts"]):
        assert orders_of(tables(spark, sf001), columns).rdd.getNumPartitions() == -(-rows // 100)


def test_categories_of_trees_of_any_size(spark, monkeypatch):
    # A made-up tree of 130 leaves; some share a name, those of parent 9 have none.
    leaves = [(100 + i, f"leaf {i % 128}", i % 10, 2) for i in range(130)]
    tree = spark.createDataFrame([(i, f"parent {i}", None, 1) for i in range(9)] + leaves, "category_id long, category_name string, parent_id long, level int")
    products = spark.createDataFrame([(i, 100 + i) for i in range(130)], "product_id long, category_id long")
    lines = spark.range(400).selectExpr("id % 40 as order_id", "cast(id as int) as line_no", "id * 7 % 130 as product_id", "1 as quantity")
    orders = spark.range(39).withColumnRenamed("id", "order_id")
    expected = {}
    for i in range(400):
        _, leaf, parent, _ = leaves[i * 7 % 130]
        expected.setdefault(i % 40, set()).add((leaf, None if parent == 9 else f"parent {parent}"))
    expected.pop(39)
    for most in (512, 129):
        monkeypatch.setattr(lines_module, "MOST_BITS", most, raising=False)
        found = {r["order_id"]: [tuple(c) for c in r["cats"]] for r in lines_module.order_categories(lines, orders, products, tree).collect()}
        assert found == {order: sorted(cats, key=lambda c: (c[0], c[1] or "")) for order, cats in expected.items()}


def test_lines_are_dealt_out_by_order(spark, sf001):
    assert _dealt_by_number(basket_jobs.category_order_counts(spark, sf001)) == 1


def test_quality_checks_deal_out_each_large_table(spark, sf001):
    assert _dealt_by_number(quality_jobs.data_quality_summary(spark, sf001)) == 3


def test_keyed_table_is_read_in_all_partitions(spark, workdir):
    table = KeyedTable(spark, os.path.join(workdir, "keyed"), "id")
    table.merge(spark.range(100).select("id", F.lit("old").alias("v")), 0)
    table.merge(spark.range(10).select("id", F.lit("new").alias("v")).union(spark.sql("select null, 'no key'")), 1)
    rows = table.read()
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r["id"]: r["v"] for r in rows.collect()} == {i: "new" if i < 10 else "old" for i in range(100)}


def test_equal_baskets_are_mined_together(spark, monkeypatch):
    # Made-up baskets: a few kinds, some of them far more often than others.
    kinds = [(["a", "b", "c"], 3_001), (["a", "b"], 2_000), (["c"], 4_500), (["b", "d"], 95), (["a", "d"], 4), ([], 400)]
    baskets = spark.createDataFrame(kinds, "items array<string>, n int").select("items", F.explode(F.sequence(F.lit(1), "n"))).select("items")
    mined = []

    def spy(**settings):
        growth = fp_growth(**settings)
        return SimpleNamespace(fit=lambda rows: mined.append(rows.count()) or growth.fit(rows))

    fp_growth = itemsets.FPGrowth
    monkeypatch.setattr(itemsets, "FPGrowth", spy)
    for min_support, least in [("0.0099", 99), ("0.00991", 100), ("0.3", 3_000), ("0.5001", 5_001), ("0.0004", 4)]:
        found = {(tuple(r["items"]), r["freq"], r["n_baskets"]) for r in itemsets.frequent_itemsets(baskets, min_support).collect()}
        counted = itemsets.itemset_counts(baskets, (1, 2, 3)).where(F.col("freq") >= least).collect()
        assert found == {(tuple(r["items"]), r["freq"], 10_000) for r in counted}, min_support
    assert max(mined) <= 12 * len(kinds)


def test_equal_baskets_are_in_the_trees_of_one_task(spark, monkeypatch):
    baskets = spark.range(6_000).select(F.array(F.concat(F.lit("item "), F.col("id") % 20)).alias("items"))
    places = []

    def spy(**settings):
        growth = fp_growth(**settings)
        return SimpleNamespace(fit=lambda rows: places.append(rows.select("items", F.spark_partition_id()).distinct().count()) or growth.fit(rows))

    fp_growth = itemsets.FPGrowth
    monkeypatch.setattr(itemsets, "FPGrowth", spy)
    assert itemsets.frequent_itemsets(baskets, "0.01").count() == 20
    assert places == [20]


def test_equal_examples_are_learned_from_once(spark):
    same = spark.range(3_000).select(
        F.col("id").alias("order_id"), F.array(F.lit("leaf")).alias("items"), F.array(F.lit("parent")).alias("parents"),
        F.lit("card").alias("method"), F.lit("web").alias("channel"), (F.col("id") % 2).cast("double").alias("label"),
    )
    rows = alike_examples(same, folds=3, seed=11).collect()
    assert len(rows) == 6 and {r["fold"] for r in rows} == {0, 1, 2}
    assert sum(r["weight"] for r in rows) == 3_000
