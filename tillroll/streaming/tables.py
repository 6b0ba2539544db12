"""Sink tables for micro-batch and incremental jobs, on plain Parquet.

Without a transactional table format, a sink must never be half-written when
a job dies, and replaying a micro-batch must not change the outcome. Both
tables here write each batch into its own version folder (overwritten if the
batch is replayed) and switch readers to it only once it is complete:

* :class:`SnapshotTable` holds a small result rewritten whole per batch
  (counts per month, per category);
* :class:`KeyedTable` holds rows by key (e.g. by order): each batch adds a folder
  with all rows of the keys it touches, and reading takes every key's latest.

Old versions are left in place for readers still using them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import spread_by


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def completed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions ``version=<n>`` under ``root`` whose write finished (``_SUCCESS``)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name.removeprefix("version=")))
    return sorted(out)


class SnapshotTable:
    """A small table replaced as a whole by each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"version={version}"))

    def latest_version(self, before: int | None = None) -> int | None:
        v = completed_versions(self.spark, self.root)
        if before is not None:
            v = [x for x in v if x < before]
        return v[-1] if v else None

    def read(self, schema: str | None = None, before: int | None = None) -> DataFrame:
        """The latest complete version (older than ``before`` when given)."""
        v = self.latest_version(before)
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"no completed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(os.path.join(self.root, f"version={v}"))


class KeyedTable:
    """The rows of each key: those of the latest batch that wrote any for it."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root
        self.key = key

    def is_empty(self) -> bool:
        return not completed_versions(self.spark, self.root)

    def read(self, schema: str | None = None, before: int | None = None) -> DataFrame:
        """Current rows (as of the batches older than ``before`` when given)."""
        versions = [v for v in completed_versions(self.spark, self.root) if before is None or v < before]
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"no completed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.option("basePath", self.root).parquet(*[os.path.join(self.root, f"version={v}") for v in versions])
        # Files of very different sizes are read by few tasks: rows are dealt out by
        # key before anything is kept in memory per key.
        rows = spread_by(rows.where(F.col(self.key).isNotNull()), self.key)
        latest = F.max("version").over(Window.partitionBy(self.key))
        return rows.withColumn("_latest", latest).where("version = _latest").drop("version", "_latest")

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame | None:
        """Stored rows whose key is in ``keys``; None if nothing is stored."""
        if not any(before is None or v < before for v in completed_versions(self.spark, self.root)):
            return None
        return self.read(before=before).join(keys.select(self.key).distinct(), self.key, "left_semi")

    def merge(self, updates: DataFrame, version: int) -> None:
        """Replace or insert the rows of ``updates`` by key, as ``version``.

        Replaying the same version with the same updates gives the same table.
        """
        updates.write.mode("overwrite").parquet(os.path.join(self.root, f"version={version}"))
