"""Join helpers that decide broadcasting from a measured size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped whole to every executor. A product
# dimension row is a few dozen bytes, so this caps a broadcast near 100 MB.
BROADCAST_MAX_ROWS = 2_000_000

# Rows that one part of a spread table stands for, at most about. One task sorts
# and joins a part, so this bounds its memory however large the table is.
ROWS_PER_PART = 1_500_000

# Row counts of file-backed dimensions already measured in this process,
# keyed by the plan and the exact input files (path, length, modification
# time), so a changed input is counted again.
_measured: dict[tuple, int] = {}


def _fingerprint(df: DataFrame) -> tuple | None:
    try:
        files = sorted(df.inputFiles())
    except Exception:
        return None
    if not files:
        return None
    sc = df.sparkSession.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    stats = []
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        stats.append((f, st.getLen(), st.getModificationTime()))
    return (df.semanticHash(), tuple(stats))


def measured_rows(df: DataFrame) -> int:
    """Row count of ``df``, reused while its plan and input files are unchanged."""
    key = _fingerprint(df)
    if key is not None and key in _measured:
        return _measured[key]
    n = df.count()
    if key is not None:
        _measured[key] = n
    return n


def spread_by(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """``df`` partitioned on ``keys`` into as many parts as
    ``spark.sql.shuffle.partitions`` says, or more if ``rows``, the size of the
    table or of a larger one joined to it, asks for them.

    Adaptive execution merges shuffled parts until there is about one per core,
    and a task that joins or aggregates such a part per key needs memory for all
    of it. Parts dealt out by number stay as they are, also those of other tables
    that are joined to them on ``keys``.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, math.ceil(rows / ROWS_PER_PART)), *keys)


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting ``df`` and finding it small.

    Above the bound the plain DataFrame is returned, and the join runs as a
    shuffle join (adaptive execution splits a hot key's partition).
    """
    return F.broadcast(df) if measured_rows(df) <= max_rows else df
