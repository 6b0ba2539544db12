"""Validation of raw exports: clean tables, quarantines with reasons, and
per-check failure counts.

Each raw table is read once; every check is a column expression, so the
validation of a row never leaves its task, and the reason of a rejected row
is the first failing check in a fixed order. Lookups of other tables (known
orders, known products) are joins: on ``order_id`` with both sides
partitioned on it, or against the small catalog after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import EARLIEST_VALID_TS
from tillroll.functions.text import clean_method
from tillroll.operators.joins import broadcast_if_bounded, spread_by

# The five statuses an order header may carry: paid, pending, cancelled,
# refunded, partly refunded.
KNOWN_STATUSES = ("已支付", "待支付", "已取消", "已退款", "部分退款")

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_ts",
    "payment_method",
    "payment_status",
    "channel",
    "pay_amount",
    "remark",
    "ingested_at",
]
LINE_COLUMNS = ["order_id", "line_no", "product_id", "quantity", "unit_price"]


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition holds, else NULL."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def order_checks() -> list[tuple[str, Column]]:
    ts = F.col("order_ts")
    return [
        ("missing_order_ts", ts.isNull()),
        ("order_ts_before_2000", ts < F.lit(EARLIEST_VALID_TS).cast("timestamp_ntz")),
        ("unknown_status", F.col("payment_status").isNull() | ~F.col("payment_status").isin(*KNOWN_STATUSES)),
    ]


def validated_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order_id with every column, ``reason`` (NULL when it
    passes) and ``copies`` (raw rows of that order_id)."""
    # Rows of one order are exact copies: grouped by all columns, they are
    # counted inside each task before anything is shuffled.
    per_order = shop_orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_order.withColumn("reason", first_failure(order_checks()))


def clean_orders(validated: DataFrame) -> DataFrame:
    """Accepted orders with the payment method trimmed (blank becomes NULL)."""
    return validated.where(F.col("reason").isNull()).select(
        *[clean_method("payment_method").alias(c) if c == "payment_method" else F.col(c) for c in ORDER_COLUMNS]
    )


def quarantined_orders(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("order_id", "reason", F.col("copies").cast("long"))


def validated_lines(order_lines: DataFrame, validated_orders_df: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, line_no) lines with ``reason`` (NULL when passing).

    Reasons, first failing wins: unknown_order, rejected_order,
    missing_product, unknown_product, bad_quantity.
    """
    lines = order_lines.select(*LINE_COLUMNS).dropDuplicates(["order_id", "line_no"])
    orders = validated_orders_df.select("order_id", F.col("reason").isNull().alias("_accepted"))
    known = broadcast_if_bounded(products.select("product_id", F.lit(True).alias("_known")).distinct())
    joined = lines.join(orders, "order_id", "left").join(known, "product_id", "left")
    checks = [
        ("unknown_order", F.col("_accepted").isNull()),
        ("rejected_order", ~F.col("_accepted")),
        ("missing_product", F.col("product_id").isNull()),
        ("unknown_product", F.col("_known").isNull()),
        ("bad_quantity", F.col("quantity") <= 0),
    ]
    return joined.select(*LINE_COLUMNS, first_failure(checks).alias("reason"))


def clean_lines(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(*LINE_COLUMNS)


def quarantined_lines(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("order_id", "line_no", "reason")


def _checks_to_rows(table: str, agg_row_df: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot one row of per-check counts into ``table_name, check_name, failing, rows_total``."""
    stacked = agg_row_df.select(
        "rows_total",
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("failing")) for n in names])).alias("c"),
    )
    return stacked.select(F.lit(table).alias("table_name"), "c.check_name", "c.failing", F.col("rows_total").cast("long"))


def data_quality_counts(
    shop_orders: DataFrame,
    order_lines: DataFrame,
    status_updates: DataFrame,
    products: DataFrame,
    category_tree: DataFrame,
) -> DataFrame:
    """Raw rows failing each named check, per table, copies included.

    ``duplicate_copy`` counts rows beyond the first of each group of copies;
    copies are identified by the key that the export guarantees identical
    rows for (order_id; order_id and line_no; update_id). Each table is shuffled by
    ``order_id`` first, for the join with the known orders and the count of copies.
    """
    order_ids = shop_orders.select("order_id").distinct().withColumn("_known_order", F.lit(True))
    pm = F.col("payment_method")
    o = spread_by(shop_orders, "order_id").agg(
        F.count(F.lit(1)).alias("rows_total"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("duplicate_copy"),
        F.count_if(F.col("order_ts").isNull()).alias("missing_order_ts"),
        F.count_if(F.col("order_ts") < F.lit(EARLIEST_VALID_TS).cast("timestamp_ntz")).alias("order_ts_before_2000"),
        F.count_if(pm.isNull() | (F.trim(pm) == "")).alias("missing_payment_method"),
        F.count_if(pm.isNotNull() & (F.trim(pm) != pm)).alias("padded_payment_method"),
        F.count_if(F.col("payment_status").isNull()).alias("missing_status"),
    )
    known_products = broadcast_if_bounded(products.select("product_id").distinct().withColumn("_known_product", F.lit(True)))
    lines = spread_by(order_lines, "order_id").join(order_ids, "order_id", "left").join(known_products, "product_id", "left")
    # Copies are counted where their order is; only sums leave the task.
    per_line = lines.groupBy("order_id", "line_no").agg(
        F.count(F.lit(1)).alias("rows_total"),
        (F.count(F.lit(1)) - 1).alias("duplicate_copy"),
        F.count_if(F.col("_known_order").isNull()).alias("unknown_order"),
        F.count_if(F.col("product_id").isNull()).alias("missing_product"),
        F.count_if(F.col("product_id").isNotNull() & F.col("_known_product").isNull()).alias("unknown_product"),
        F.count_if(F.col("quantity") <= 0).alias("bad_quantity"),
    )
    ln = per_line.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per_line.columns if c not in ("order_id", "line_no")])
    upd = spread_by(status_updates, "order_id").join(order_ids, "order_id", "left")
    late = F.col("received_at") > F.col("changed_at") + F.expr("INTERVAL 1 DAY")
    up = upd.agg(
        F.count(F.lit(1)).alias("rows_total"),
        (F.count(F.lit(1)) - F.count_distinct("update_id")).alias("duplicate_copy"),
        F.count_if(F.col("_known_order").isNull()).alias("unknown_order"),
        F.count_if(late).alias("late_arrival"),
    )
    tree_ids = F.broadcast(category_tree.select("category_id").distinct().withColumn("_known_cat", F.lit(True)))
    pr = products.join(tree_ids, "category_id", "left").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("category_id").isNull()).alias("missing_category"),
        F.count_if(F.col("category_id").isNotNull() & F.col("_known_cat").isNull()).alias("unknown_category"),
    )
    return (
        _checks_to_rows(
            "shop_orders",
            o,
            [
                "duplicate_copy",
                "missing_order_ts",
                "order_ts_before_2000",
                "missing_payment_method",
                "padded_payment_method",
                "missing_status",
            ],
        )
        .unionByName(
            _checks_to_rows("order_lines", ln, ["duplicate_copy", "unknown_order", "missing_product", "unknown_product", "bad_quantity"])
        )
        .unionByName(_checks_to_rows("status_updates", up, ["duplicate_copy", "unknown_order", "late_arrival"]))
        .unionByName(_checks_to_rows("products", pr, ["missing_category", "unknown_category"]))
    )
