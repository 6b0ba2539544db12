"""Other input shapes, and results that stay exact when one key dominates."""

import os

import pytest
from compare import duck, rows_of_spark, rows_of_sql
from fixture import write_fixture
from pyspark.sql import functions as F

from tillroll.operators.baskets import build_baskets
from tillroll.operators.lines import explode_order_items
from tillroll.plans import basket_jobs, basket_sql, mining_jobs, mining_sql, seasonal_jobs, seasonal_sql
from tillroll.sources.tables import SCHEMAS, MissingColumnError, read_orders_with, read_table


def test_nested_orders_and_generic_baskets(spark):
    # Made-up orders carrying their items inline.
    orders = spark.createDataFrame(
        [(1, [(10, 1), (11, 2), (10, 1)]), (2, []), (3, [(12, 1)])],
        "order_id bigint, items array<struct<product_id: bigint, quantity: int>>",
    )
    lines = explode_order_items(orders)
    assert [tuple(r) for r in lines.orderBy("order_id", "line_no").collect()] == [
        (1, 1, 10, 1),
        (1, 2, 11, 2),
        (1, 3, 10, 1),
        (3, 1, 12, 1),
    ]
    b = {r["order_id"]: r["items"] for r in build_baskets(lines, F.col("product_id").cast("string")).collect()}
    assert b == {1: ["10", "11"], 3: ["12"]}


def test_orders_with_other_column_names(spark, workdir):
    src = spark.createDataFrame([(7, "2020-01-02 03:04:05", "cash")], "id long, placed string, pay string")
    path = os.path.join(workdir, "orders_json")
    src.write.json(path)
    o = read_orders_with(spark, path, "json", {"order_id": "id", "order_ts": "placed", "payment_method": "pay"})
    assert o.schema == SCHEMAS["shop_orders"]
    r = o.first()
    assert r["order_id"] == 7 and r["payment_method"] == "cash" and r["order_ts"].year == 2020


def test_csv_orders_with_header_and_missing_id(spark, workdir):
    # Made-up export with its own column names and order.
    src = spark.createDataFrame([("cash, or card", 7), (None, 8)], "pay string, id long")
    path = os.path.join(workdir, "orders_csv")
    src.write.csv(path, header=True)
    o = read_orders_with(spark, path, "csv", {"order_id": "id", "payment_method": "pay"})
    assert {(r.order_id, r.payment_method) for r in o.collect()} == {(7, "cash, or card"), (8, None)}
    with pytest.raises(MissingColumnError):
        read_orders_with(spark, path, "csv", {"order_id": "number"})


def _hot_shop(spark, folder, sf001):
    """The small tables plus a burst of skew: one order copied many times and
    one product on a large share of all lines."""
    for name in ("category_tree", "products", "status_updates"):
        read_table(spark, sf001, name).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    orders = read_table(spark, sf001, "shop_orders")
    hot = orders.orderBy("order_id").limit(1)
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("_k")).drop("_k")
    orders.unionByName(copies).write.mode("overwrite").parquet(os.path.join(folder, "shop_orders.parquet"))
    lines = read_table(spark, sf001, "order_lines")
    hot_product = lines.groupBy("product_id").count().orderBy(F.desc("count")).first()["product_id"]
    hot_id = hot.first()["order_id"]
    extra = spark.range(1, 4001).select(
        F.lit(hot_id).cast("long").alias("order_id"),
        (F.col("id") + 100).cast("int").alias("line_no"),
        F.lit(hot_product).cast("long").alias("product_id"),
        F.lit(1).alias("quantity"),
        F.lit(1.0).alias("unit_price"),
    )
    lines.unionByName(extra).write.mode("overwrite").parquet(os.path.join(folder, "order_lines.parquet"))
    return folder


def test_hot_keys_stay_exact(spark, sf001, workdir):
    shop = _hot_shop(spark, os.path.join(workdir, "hot"), sf001)
    con = duck(shop)
    for fn, sql in [
        (basket_jobs.leaf_baskets, basket_sql.LEAF_BASKETS_SQL),
        (basket_jobs.category_order_counts, basket_sql.CATEGORY_ORDER_COUNTS_SQL),
        (mining_jobs.frequent_itemsets, mining_sql.FREQUENT_LEAF_SETS_SQL),
        (seasonal_jobs.monthly_trend, seasonal_sql.MONTHLY_TREND_SQL),
        (seasonal_jobs.category_quarter_counts, seasonal_sql.CATEGORY_QUARTER_COUNTS_SQL),
    ]:
        assert rows_of_spark(fn(spark, shop)) == rows_of_sql(con, sql), fn.__name__


def test_fixture_written_with_declared_schemas(spark, workdir):
    shop = write_fixture(spark, os.path.join(workdir, "shop"))
    for name, schema in SCHEMAS.items():
        assert read_table(spark, shop, name).schema == schema


def test_missing_column_fails(spark, sf001, workdir):
    import pytest

    from tillroll.plans import quality_jobs
    from tillroll.sources.tables import MissingColumnError

    folder = os.path.join(workdir, "broken")
    for name in ("category_tree", "products", "order_lines", "status_updates"):
        read_table(spark, sf001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    read_table(spark, sf001, "shop_orders").drop("payment_status").write.parquet(os.path.join(folder, "shop_orders.parquet"))
    with pytest.raises(MissingColumnError):
        quality_jobs.quarantine_orders(spark, folder)
