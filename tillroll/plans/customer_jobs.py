"""What customers buy together and in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import is_valid_order_ts
from tillroll.operators.baskets import leaf_items
from tillroll.operators.companions import bought_together
from tillroll.operators.lines import distinct_orders
from tillroll.operators.loyalty import cohort_retention, return_chances
from tillroll.operators.sequences import frequent_sequences
from tillroll.plans.common import lines_of, orders_of, tables

SEQUENCE_MIN_SUPPORT = "0.05"


def also_bought_products(spark: SparkSession, data_dir: str, top: int = 10, min_orders: int = 3) -> DataFrame:
    """The ten products most typically bought in the same order, for every product."""
    return bought_together(lines_of(tables(spark, data_dir)).select("order_id", "product_id"), top, min_orders)


def frequent_purchase_sequences(spark: SparkSession, data_dir: str, min_support: str | float = SEQUENCE_MIN_SUPPORT) -> DataFrame:
    """What customers buy first and come back for: sequences of leaf sets over
    successive orders."""
    orders = orders_of(tables(spark, data_dir), ["customer_id", "order_ts"], F.col("customer_id").isNotNull() & is_valid_order_ts("order_ts"))
    return frequent_sequences(orders.select("customer_id", F.col("order_ts").alias("at"), leaf_items().alias("items")), min_support)


def _dated_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    known = F.col("customer_id").isNotNull() & is_valid_order_ts("order_ts")
    return distinct_orders(tables(spark, data_dir).shop_orders.where(known), ["customer_id", "order_ts"])


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers won in each quarter order again in later quarters."""
    return cohort_retention(_dated_customer_orders(spark, data_dir))


def customer_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of ordering again within 90 days, now and 90 days ago,
    where the outcome is known and shows how good the forecast is."""
    return return_chances(_dated_customer_orders(spark, data_dir), days=90)
