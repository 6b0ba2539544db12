"""Result writers: CSV and JSON-array exports, and table writes.

Results written here are reports (bounded by the category taxonomy or the
calendar), so each is written as one ordered part file inside a folder named
like the file (``monthly_trend.csv/part-...csv``). Spark's overwrite mode
replaces a previous run's folder; no file is moved or deleted by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None, header: Sequence[str] | None = None) -> None:
    """UTF-8 CSV with a header line, LF line ends, quotes only where needed.

    An empty result still gets its header. ``header`` renames the columns in
    the written file (e.g. spaces in rule measure names).
    """
    out = df
    if header is not None:
        out = out.toDF(*header)
    out = out.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv_back(spark, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def json_array_text(df: DataFrame, fields: Sequence[str], order_col: str, decimals: dict[str, int] | None = None) -> DataFrame:
    """One-row DataFrame holding ``df`` as one JSON array of objects, ordered by ``order_col``.

    The rows are gathered into a single value, so this is for top-k style
    results only.
    """
    decimals = decimals or {}
    vals = [F.round(F.col(f), decimals[f]).alias(f) if f in decimals else F.col(f) for f in fields]
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"), F.struct(*vals).alias("v"))))
    return df.agg(F.to_json(F.transform(ordered, lambda x: x["v"])).alias("value"))


def write_json_array(df: DataFrame, path: str, fields: Sequence[str], order_col: str, decimals: dict[str, int] | None = None) -> None:
    """Write ``df`` as a single JSON array (one line) in ``order_col`` order."""
    json_array_text(df, fields, order_col, decimals).repartition(1).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Parquet table write; with ``partition_by`` and dynamic partition
    overwrite only the partitions present in ``df`` are replaced."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
