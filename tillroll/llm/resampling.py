"""Importance resampling of documents towards a target collection.

Runs of words are hashed into buckets, whose frequencies in the documents and in
the target give each bucket a gain. A document's weight adds up the gains of its
features; Gumbel noise derived from its id turns the largest scores into a sample
without replacement. How many are drawn is known beforehand, so the documents are
not sorted: quickselect finds the last key drawn. Each round picks a few random
keys as pivots, counts exactly what lies above, on and below each, and goes on
between the two that enclose the place looked for. Only what is drawn is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: A-Z become a-z; control characters and ASCII punctuation become spaces.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Keys that one round of the selection compares with.
PIVOTS = 16
#: Different features a task remembers the bucket of.
MAX_REMEMBERED = 500_000


class _Buckets(dict):
    """Bucket of each feature, worked out when it is first asked for."""

    def __init__(self, buckets: int) -> None:
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket


def _features(words: list[bytes], longest: int) -> Iterable[bytes]:
    yield from words
    for n in range(2, longest + 1):
        yield from map(b" ".join, zip(*(words[i:] for i in range(n))))


def _texts(rows: DataFrame, *others: str) -> DataFrame:
    return rows.select(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"), *(F.col(c).cast("long") for c in others))


def bucket_counts(rows: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Features of all texts by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = _Buckets(buckets), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(map(of.__getitem__, _features(text.translate(WORDS).split(), longest)))
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(total.keys(), pa.int32()), "n": pa.array(total.values(), pa.int64())})

    counts = np.zeros(buckets, np.int64)
    for row in _texts(rows).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of the two smoothed frequencies, rounded down."""
    total = [int(c.sum()) + len(c) for c in (corpus, target)]
    return [math.floor(1000 * math.log((t + 1) * total[0] / ((s + 1) * total[1]))) for s, t in zip(corpus.tolist(), target.tolist())]


def noise(hashed: int) -> int:
    """Thousandths of a Gumbel variable from 32 random bits, rounded down."""
    return math.floor(-1000 * math.log(-math.log((hashed + 0.5) / 4294967296)))


def _weigh(docs: DataFrame, gain: list[int], longest: int, seed: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(gain)  # one number for each bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _Buckets(len(sent.value))
        for batch in batches:
            rows = []
            for text, doc_id, hashed in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.translate(WORDS).split()
                found = [sent.value[of[f]] for f in _features(words, longest)]
                rows.append((doc_id, len(words), len(found), sum(found), sum(found) + noise(hashed)))
            names = ["doc_id", "n_words", "n_features", "weight", "score"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], names)

    doc_id = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id), 256), 1, 8), 16, 10)
    rows = _texts(docs.withColumn("_hashed", hashed), "doc_id", "_hashed")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def kth_key(rows: DataFrame, keys: list[str], k: int) -> tuple[int, ...] | None:
    """The ``k``-th smallest key of ``rows`` in ascending order of the whole
    number columns ``keys`` (from 1; none if there are fewer rows)."""
    key = F.struct(*keys)
    literal: Callable[[tuple], Column] = lambda values: F.struct(*(F.lit(v).cast("long").alias(c) for v, c in zip(values, keys)))
    low = high = None
    while True:
        inside = rows
        inside = inside if low is None else inside.where(key > literal(low))
        inside = inside if high is None else inside.where(key < literal(high))
        pivots = sorted({tuple(r) for r in inside.select(*keys).orderBy(F.rand()).limit(PIVOTS).collect()})
        if not pivots:
            return None
        counts = rows.agg(*(F.count(F.when(test, 1)) for p in pivots for test in (key < literal(p), key == literal(p)))).first()
        for pivot, below, equal in zip(pivots, counts[::2], counts[1::2]):
            if below < k <= below + equal:
                return pivot
            if below >= k:
                high = pivot
                break
            low = pivot


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number ``rows`` from 1 in the order of ``keys``. Each range of keys is
    sorted by itself and then moved by the size of those before it."""
    place = F.monotonically_increasing_id()
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = stored(ranges.select("*", F.shiftright(place, 33).alias("_range"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")), "drawn")
    sizes = ranges.groupBy("_range").count()  # one row per partition
    before = (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before")
    return ranges.join(sizes.select("_range", before), "_range").select(*rows.columns, (F.col("_before") + F.col("_at") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw documents so that their features resemble those of ``target``.

    Both tables have ``text``, ``docs`` also ``doc_id``. Features are all runs of
    1 to ``longest`` words. Of the documents with at least ``min_words`` words,
    ``percent`` in a hundred are drawn, rounded down, by the largest score; ties
    go to the smaller ``doc_id``. Returns every row with ``doc_id, n_features,
    weight, score, rank``; ``rank`` is null where it is not drawn.

    Null and wordless texts have weight 0. Of repeated rows each can be drawn; a
    null ``doc_id`` comes before all others of its score. Without a target text
    all features count alike but for their frequency. An empty table gives an
    empty one; other columns are ignored.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = stored(_weigh(docs, gain, longest, seed), "importance")
    # Ascending whole numbers: the largest score first, then the smallest id, null before all.
    keyed = scored.select("*", (-F.col("score")).alias("_score"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_id"))
    order, result = ["_score", "_id"], ["doc_id", "n_features", "weight", "score", "rank"]
    fit = keyed.where(F.col("n_words") >= min_words)
    drawn = fit.count() * percent // 100
    last = kth_key(fit, order, drawn) if drawn else None
    if last is None:
        return keyed.withColumn("rank", F.lit(None).cast("long")).select(result)
    wins = (F.col("n_words") >= min_words) & (F.struct(*order) <= F.struct(*(F.lit(v).cast("long").alias(c) for v, c in zip(last, order))))
    ranked = _ranked(keyed.where(wins), order)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))  # repeated rows may share the last key
    return ranked.select(result).unionByName(keyed.where(~wins).withColumn("rank", F.lit(None).cast("long")).select(result))
