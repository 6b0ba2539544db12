"""Declared schemas of the shop's raw exports and readers for them.

Every job reads its inputs through :func:`read_table`, so the schema is fixed
by the code rather than inferred, a renamed or missing column fails at plan
time, and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.delimited import MissingColumnError, read_csv

CATEGORY_TREE = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("level", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("pay_amount", T.DoubleType()),
        T.StructField("remark", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

STATUS_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("refund_amount", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "category_tree": CATEGORY_TREE,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "status_updates": STATUS_UPDATES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str = "parquet",
    check_columns: bool = True,
) -> DataFrame:
    """Read table ``name`` with its declared schema.

    With ``check_columns`` the file footer is compared against the schema
    first (a metadata-only read), so a missing column raises
    :class:`MissingColumnError` instead of silently reading as NULL.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    if check_columns:
        found = set(spark.read.format(fmt).load(path).schema.fieldNames())
        missing = [f.name for f in schema.fields if f.name not in found]
        if missing:
            raise MissingColumnError(f"{name} at {path} lacks columns {missing}")
    return spark.read.schema(schema).format(fmt).load(path)


def read_orders_with(
    spark: SparkSession,
    path: str,
    fmt: str,
    columns: dict[str, str],
    options: dict[str, str] | None = None,
    required: tuple[str, ...] = ("order_id",),
) -> DataFrame:
    """Load an orders export whose column names differ from ours.

    ``columns`` maps our column name to the name in the export; the result has
    exactly the ``shop_orders`` schema, with absent optional columns as NULL.
    A missing ``required`` column raises :class:`MissingColumnError`.
    ``options`` are Spark's reader options. CSV files are read by
    :func:`~tillroll.sources.delimited.read_csv`, which keeps every value as it is.
    """
    if fmt == "csv":
        return read_csv(spark, path, SHOP_ORDERS, columns, required, options)
    raw = spark.read.format(fmt).options(**(options or {})).load(path)
    missing = [c for c in required if columns.get(c, c) not in raw.columns]
    if missing:
        raise MissingColumnError(f"orders at {path} lack columns {missing}")
    cols = []
    for field in SHOP_ORDERS.fields:
        src = columns.get(field.name, field.name)
        if src in raw.columns:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


class Tables:
    """Lazy handles on the five shop tables of one data folder.

    Each property builds a fresh scan; Spark reuses identical scans inside
    one plan, so asking twice costs nothing extra.
    """

    def __init__(self, spark: SparkSession, data_dir: str, check_columns: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.check_columns = check_columns

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, check_columns=self.check_columns)

    @property
    def category_tree(self) -> DataFrame:
        return self._read("category_tree")

    @property
    def products(self) -> DataFrame:
        return self._read("products")

    @property
    def shop_orders(self) -> DataFrame:
        return self._read("shop_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self._read("order_lines")

    @property
    def status_updates(self) -> DataFrame:
        return self._read("status_updates")
