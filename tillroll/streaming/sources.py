"""Streaming reads of the shop tables and a runner for catch-up runs.

A table folder (or a single Parquet file, matched by an exact glob) is read as
a file stream with the declared schema. Files are taken oldest first; rows of
a file in stored order, which for these exports is landing order. Progress
(which files were consumed) lives in the query's checkpoint folder, so a
stopped run resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sources.tables import SCHEMAS, table_path
from tillroll.streaming.tables import _fs

# Keyed state of exact de-duplication grows with the number of keys seen;
# RocksDB keeps it on local disk with checkpointed changelogs instead of heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_glob(spark: SparkSession, path: str) -> str:
    """A folder as is; a single file as a glob matching exactly that file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return path
    return path[:-1] + f"[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Streaming DataFrame over table ``name`` of ``data_dir`` (or ``path``)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(spark, path or table_path(data_dir, name)))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the
    source allows, then stop. Rerunning with the same checkpoint resumes."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
