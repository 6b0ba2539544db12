"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a scan of it.

    What follows then starts from files that survive a lost executor, and
    several readers share one computation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_texts(docs: DataFrame, keeps: Callable[[str | None], bool]) -> DataFrame:
    """Rows of ``docs`` whose whole ``text`` passes ``keeps``, all columns as
    they are. Only texts go to Python, and only the verdicts come back."""

    def kept(texts: pa.Array) -> pa.Array:
        return pa.array([bool(keeps(text.as_py())) for text in texts], pa.bool_())

    return docs.where(F.arrow_udf(kept, "boolean")("text"))
