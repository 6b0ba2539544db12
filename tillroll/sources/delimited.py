"""CSV exchange that loses nothing: text keeps its spaces, quotes, backslashes and
line breaks, and a missing value stays apart from an empty one.

A missing value is an empty field; an empty text is a quoted one (``""``). A quote
inside a quoted field is doubled. Lines end with a line feed.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.joins import broadcast_if_bounded
from tillroll.session import stored

FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: An empty field is written for a missing value and a quoted one for an empty
#: text. The reader tells them apart only if missing ones get a name of their own.
WRITE = FORMAT | {"nullValue": "", "emptyValue": '""'}
READ = FORMAT | {"nullValue": "\0missing\0", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
#: Files whose first lines are read at the same time.
_HEADERS_AT_ONCE = 32
#: Rows of one exported file.
ROWS_PER_FILE = 1_000_000


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def _first_line(spark: SparkSession, file: str, separator: str) -> tuple[str, tuple[str, ...]]:
    """Plain path of ``file`` and the names in its header; only its first block is read."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return path.toString(), tuple(next(csv.reader([line.removeprefix("\ufeff")], delimiter=separator), ()))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    columns: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV files with a header line each as a table of ``schema``.

    ``columns`` maps a column of ``schema`` to its name in the files; others have
    the same name. Columns are matched by each file's own header, so files may
    order them differently and have more. A column that a file lacks is NULL,
    unless it is ``required``: then :class:`MissingColumnError` names the file.
    A value that does not fit its type stops the load instead of becoming NULL,
    and so does a row of too few or too many fields. Empty files are skipped.

    ``options`` are Spark's reader options, for files in another dialect. A value
    may span lines, so each file is read by one task; large exports should come
    as several files.
    """
    names = {f.name: (columns or {}).get(f.name, f.name) for f in schema.fields}
    chosen = READ | dict(options or {})
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda f: _first_line(spark, f, chosen.get("sep", ",")), files))
    alike = defaultdict(list)
    for file, header in headers:
        if header:
            alike[header].append(file)
    out = spark.createDataFrame([], schema)
    for header, own in alike.items():
        lacking = [c for c in required if names[c] not in header]
        if lacking:
            raise MissingColumnError(f"{own[0]} lacks columns {lacking}")
        repeated = [n for n in names.values() if header.count(n) > 1]
        if repeated:
            raise ValueError(f"{own[0]} has several columns named {repeated}")
        raw = spark.read.options(**chosen).schema(", ".join(f"c{i} string" for i in range(len(header)))).csv(own)
        out = out.unionByName(raw.select(*(_typed(header, names[f.name], f) for f in schema.fields)))
    return out


def _typed(header: tuple[str, ...], name: str, field: T.StructField):
    if name not in header:
        return F.lit(None).cast(field.dataType).alias(field.name)
    text = F.col(f"c{header.index(name)}")
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    value = text.try_cast(field.dataType)
    wrong = F.raise_error(F.concat(F.lit(f"{name} is no {field.dataType.simpleString()}: "), text))
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(wrong.cast(field.dataType)).alias(field.name)


def write_csv_by(df: DataFrame, path: str, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV with one folder ``<folder>=<value>`` for each value of
    the column ``folder``, replacing what an earlier export left at ``path``.

    Files have a header and about ``rows_per_file`` rows at most; a large folder
    gets several, written by different tasks. Fields are quoted only where needed.
    """
    rows = stored(df, "export")
    sizes = rows.groupBy(folder).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    dealt = rows.join(broadcast_if_bounded(stored(sizes, "export-sizes")), folder)
    dealt = dealt.withColumn("_file", F.pmod(F.xxhash64(*df.columns), "_files")).repartition(folder, "_file")
    text = dealt.select(*(F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields))
    options = WRITE | {"maxRecordsPerFile": rows_per_file, "partitionOverwriteMode": "static"}
    text.write.mode("overwrite").options(**options).partitionBy(folder).csv(path)


def read_csv_by(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What :func:`write_csv_by` wrote; ``schema`` includes the folder's column."""
    return spark.read.options(**READ).schema(schema).csv(path)
