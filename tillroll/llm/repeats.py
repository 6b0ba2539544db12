"""Removal of long strings that occur more than once, within or across texts.

A string of ``length`` bytes is repeated if it also starts anywhere else. To
find all of them without sorting every suffix of the corpus:

1. Each text is scanned for anchors: in every window, the sub-string with the
   smallest hash. Two copies of a string choose the same anchor, so only
   anchors that occur twice can lie in repeated strings; all others end here.
2. The surroundings of such anchors are short strings, aligned at the anchor.
   Where all copies agree, hashes tell. For the others the Burrows-Wheeler
   transform of the collection is built column by column: each round puts one
   symbol of every string in front and updates the order of the strings and
   the common prefixes of neighbours. A neighbour with ``length`` bytes in
   common is a repeat.
3. The repeated ranges go back to their texts, which lose them.

The collection is written to and read from files in sequence; a task holds one
column of the transform at a time and a bounded number of strings. Groups with
more strings are divided by the bytes that their windows share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: Strings around one anchor that a task takes at once.
GROUP_ROWS = 20_000
#: Bytes of a text that are hashed at once.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_PAD = 256  # no byte: equal to nothing, itself included


def _anchor_size(length: int) -> int:
    """Bytes of an anchor in strings of ``length`` bytes: half of them, or less
    where a window would otherwise have under 200 places for its anchor, since
    fewer places mean more anchors to store and compare."""
    return min(length // 2, max(64, length - 200))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values for bytes; powers of an odd base and of its inverse."""
    values = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
    n = CHUNK + (1 << 13)
    powers = [np.full(n, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64))]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return values, *powers


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def anchors(data: bytes, length: int) -> dict[str, np.ndarray]:
    """Anchors of a text: ``core`` hashes the anchor, ``around`` the bytes from
    ``first`` to ``end`` that windows holding it can reach; ``at`` is its place.
    """
    size = _anchor_size(length)
    reach = length - size
    found: list[tuple[np.ndarray, ...]] = []
    step = CHUNK - 4 * length
    values, up, down = _tables()
    for lo in range(0, max(0, len(data) - length + 1), step):
        base = max(0, lo - reach)
        part = np.frombuffer(data, np.uint8, min(len(data), lo + step + 2 * length) - base, base)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        grams = _mix((sums[size:] - sums[:-size]) * down[: len(part) - size + 1])
        # Smallest hash of each window, the first among equals: minima from
        # both ends of blocks as long as the window.
        width = reach + 1
        keys = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        keys = keys[lo - base :]
        blocks = np.append(keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = min(step, len(keys) - reach)
        least = np.minimum(back[:windows], ahead[reach : reach + windows])
        at = np.unique(least & np.uint64(2**32 - 1)).astype(np.int64)
        first, end = np.maximum(at - reach, 0), np.minimum(at + length, len(part))
        around = _mix((sums[end] - sums[first]) * down[first]) ^ _mix((at - first).astype(np.uint64) << np.uint64(20) | (end - at).astype(np.uint64))
        found.append((grams[at].view(np.int64), around.view(np.int64), at + base, first + base, end + base))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 5
    _, once = np.unique(columns[2], return_index=True)
    return dict(zip(("core", "around", "at", "first", "end"), (c[once] for c in columns)))


def repeated_columns(strings: np.ndarray, length: int) -> np.ndarray:
    """For aligned strings (rows), whether the ``length`` symbols from each
    column on also stand there in another row.

    Goes from the last column to the first. ``order`` lists the rows by what
    follows a column, ``common`` how far each agrees with the one before it.
    """
    rows, columns = strings.shape
    by_column = np.ascontiguousarray(strings.T)
    order, common = np.arange(rows), np.zeros(rows, np.int32)
    repeated = np.zeros((max(0, columns - length + 1), rows), bool)
    for column in range(columns - 1, -1, -1):
        symbols = by_column[column][order]  # this column of the transform
        place = np.argsort(symbols, kind="stable")
        symbols = symbols[place]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != _PAD)) + 1
        longer = np.zeros(rows, np.int32)
        if len(same):
            # Rows that were apart agree as far as all between them did.
            bounds = np.column_stack([place[same - 1] + 1, place[same] + 1]).ravel()
            longer[same] = np.minimum.reduceat(np.append(common, 0), bounds)[::2] + 1
        order, common = order[place], longer
        if column < len(repeated):
            enough = common >= length
            enough[:-1] |= enough[1:]
            repeated[column, order] = enough
    return repeated.T


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found = anchors(text.as_py().encode("utf-8", "surrogatepass"), length)
                n = len(found["at"])
                parts.append((np.full(n, doc), np.full(n, mark), *found.values()))
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "mark", "core", "around", "at", "first", "end"])

    return run


def _cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each wanted anchor of each text."""
    names = ["core", "around", "lead", "string"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for batch in batches:
        rows: list[tuple] = []
        for text, wanted in zip(*batch.columns):
            data = text.as_py().encode("utf-8", "surrogatepass")
            rows += [(w["core"], w["around"], w["at"] - w["first"], data[w["first"] : w["end"]]) for w in wanted.as_py()]
            if len(rows) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _resolve(length: int):
    """Ranges of repeated windows, by their start's distance from the anchor.
    Rows come ordered by ``low, high, key``; a group is never divided."""
    reach = length - _anchor_size(length)

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        strings = np.full((len(rows), reach + length), _PAD, np.uint16)
        for row, (_, _, _, _, _, lead, string) in zip(strings, rows):
            row[reach - lead : reach - lead + len(string)] = np.frombuffer(string, np.uint8)
        out = []
        low, high = rows[0][0] + reach, rows[0][1] + reach
        for (_, _, _, core, around, _, _), flags in zip(rows, repeated_columns(strings, length)):
            turns = np.flatnonzero(np.diff(np.concatenate([[0], flags[low : high + 1], [0]]))) + low - reach
            if len(turns):
                out.append((core, around, turns[::2].tolist(), (turns[1::2] - 1).tolist()))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["core", "around", "starts", "stops"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        group: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and row[:3] != group[0][:3]:
                    if held and (held[0][:2] != group[0][:2] or len(held) + len(group) > GROUP_ROWS // 4):
                        yield solve(held)
                        held = []
                    held += group
                    group = []
                group.append(row)
        if held and held[0][:2] != group[0][:2]:
            yield solve(held)
            held = []
        if held or group:
            yield solve(held + group)

    return run


def _share(length: int, low: Column, high: Column) -> Column:
    """Hash of the bytes that all windows starting from ``low`` to ``high``
    (counted from the anchor) contain."""
    return F.xxhash64(low, high, F.substring("string", F.col("lead") + high + 1, low - high + length))


def _ranges(strings: DataFrame, length: int, group_rows: int) -> DataFrame:
    """``core, around, starts, stops`` of every string with repeated windows."""
    reach = length - _anchor_size(length)
    open_ = strings.select(F.lit(-reach).alias("low"), F.lit(0).alias("high"), F.col("core").alias("key"), "core", "around", "lead", "string")
    done = None
    while True:
        hot = open_.groupBy("low", "high", "key").agg(F.count("*").alias("n")).where(F.col("n") > group_rows).drop("n")
        names = ["low", "high", "key"]
        if hot.isEmpty():
            break
        hot = stored(hot, "hot-groups")
        small = open_.join(hot, names, "left_anti")
        large = open_.join(hot, names, "left_semi")
        # One window left: the key is the window, and it is repeated.
        same = large.where("low = high").select("core", "around", F.array("low").alias("starts"), F.array("low").alias("stops"))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high")))
        parts = large.where("low < high").withColumn("half", F.explode(halves))
        parts = parts.select(F.col("half.low").alias("low"), F.col("half.high").alias("high"), "core", "around", "lead", "string")
        first = F.greatest(F.col("low"), -F.col("lead"))
        last = F.least(F.col("high"), F.octet_length("string") - F.col("lead") - length)
        parts = parts.where(first <= last).withColumn("key", _share(length, F.col("low"), F.col("high")))
        ready = small.repartition(*names).sortWithinPartitions(*names)
        found = ready.mapInArrow(_resolve(length), "core long, around long, starts array<int>, stops array<int>").unionByName(same)
        done = found if done is None else done.unionByName(found)
        open_ = stored(parts.select(open_.columns), "divided-groups")
    ready = open_.repartition(*names).sortWithinPartitions(*names)
    last = ready.mapInArrow(_resolve(length), "core long, around long, starts array<int>, stops array<int>")
    return last if done is None else done.unionByName(last)


def _remove(with_kept: bool, carry: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text, ranges in zip(*batch.columns[:3]):
                data, spans = text.as_py().encode("utf-8", "surrogatepass"), []
                for r in sorted((r["a"], r["b"]) for r in ranges.as_py() or ()):
                    if spans and r[0] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], r[1])
                    else:
                        spans.append([*r])
                cuts = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                row = doc_id.as_py(), len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()
                out.append((*row, kept.decode("utf-8", "ignore")) if with_kept else row)
            kinds = [pa.int64()] * 4 + [pa.string()] * (1 + with_kept)
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_kept
            columns = zip(*out) if out else [[]] * len(kinds)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*arrays, *batch.columns[3:]], [*names, *carry])

    return run


def remove_repeats(
    docs: DataFrame, length: int = 400, with_kept: bool = False, carry: Sequence[str] = (), group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Remove from every text each byte that a repeated string covers.

    Takes ``doc_id, text``; a text is its bytes in UTF-8. A string of
    ``length`` bytes counts as repeated if it starts at another place too, in
    the same text (overlaps count) or another; all are judged on the input.
    Returns per row ``doc_id, n_bytes, n_removed, n_spans`` (removed runs),
    ``kept_sha256`` (of the remaining bytes) and, with ``with_kept``, the
    remaining text ``kept`` without characters that a cut divides. Columns named in ``carry`` come along.

    Null texts are empty and lose nothing; of repeated rows all copies go;
    other columns are ignored. Results do not depend on ``group_rows``, the
    strings around one anchor that a task may hold.
    """
    if not 16 <= length <= 1500:
        raise ValueError("length must be from 16 to 1500 bytes")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.xxhash64(text).alias("mark"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    places = "doc long, mark long, core long, around long, at long, first long, end long"
    found = stored(rows.select("doc", "mark", "text").mapInArrow(_find_anchors(length), places), "anchors")

    # Anchors that occur twice, and whether their surroundings differ.
    cores = found.groupBy("core").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("mixed"))
    # Stored first, so that the join reads both sides from a shuffle and a very
    # common anchor can be divided among tasks.
    cores = stored(cores.where("n > 1").drop("n"), "repeated-cores")
    twice = stored(found.join(cores, "core"), "repeated-anchors")
    spans = twice.groupBy("core", "around", "mixed").agg(F.count("*").alias("n"), F.min(F.struct("doc", "mark", "at", "first", "end")).alias("one"))
    spans = stored(spans, "surroundings")

    wanted = spans.where("mixed").groupBy(F.col("one.doc").alias("doc"), F.col("one.mark").alias("mark"))
    wanted = wanted.agg(F.collect_list(F.struct("core", "around", "one.at", "one.first", "one.end")).alias("wanted"))
    cut = rows.join(wanted, ["doc", "mark"]).select("text", "wanted").mapInArrow(_cut_strings, "core long, around long, lead int, string binary")
    ranges = _ranges(stored(cut, "collection"), length, group_rows)

    # Surroundings that occur twice are repeated whole; others where the transform says so.
    single = ranges.join(spans.where("n = 1").select("core", "around"), ["core", "around"], "left_semi")
    single = single.select("core", "around", F.explode(F.arrays_zip("starts", "stops")).alias("r"))
    single = twice.join(single, ["core", "around"]).select("doc", "mark", (F.col("at") + F.col("r.starts")).alias("a"), (F.col("at") + F.col("r.stops") + length).alias("b"))
    whole = twice.join(spans.where("n > 1").select("core", "around"), ["core", "around"], "left_semi")
    whole = whole.where(F.col("end") - F.col("first") >= length).select("doc", "mark", F.col("first").alias("a"), F.col("end").alias("b"))
    per_text = single.unionByName(whole).groupBy("doc", "mark").agg(F.collect_set(F.struct("a", "b")).alias("ranges"))

    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_kept
    result += "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    joined = rows.join(per_text, ["doc", "mark"], "left").select("doc_id", "text", "ranges", *(F.col("carried")[c].alias(f"carried_{i}") for i, c in enumerate(carry)))
    return joined.mapInArrow(_remove(with_kept, list(carry)), result)
