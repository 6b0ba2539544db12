"""Bounded samples of labelled rows, drawn by hash so that reruns agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each ``label`` value, all rows of rarer ones.

    The counts that set each share cover all rows; there is one per class.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("_in_class"))
    place = (F.xxhash64(F.col(key)).bitwiseAND(F.lit(0xFFFFFFFF)) / F.lit(float(1 << 32))).alias("_place")
    drawn = rows.select("*", place).join(F.broadcast(counts), label)
    return drawn.where(F.col("_place") * F.col("_in_class") < per_class).drop("_place", "_in_class")
