"""Near-duplicate documents by SimHash, compared exactly in tiles.

Every distinct fingerprint goes to a tile by its population counts (bits set
in each of its four 16-bit quarters). Two fingerprints that differ in at most
``radius`` bits have counts that differ by at most ``radius`` in sum, so only
tiles that near are compared, with exclusive-or and bit counts in numpy; all
other tile pairs are skipped without loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import stored

#: Fingerprints of one tile; larger ones are divided.
TILE_ROWS = 8_000
#: Pairs compared by one numpy operation.
BLOCK_PAIRS = 2_000_000
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A
    text with fewer words is one shingle; one without any has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    starts = np.arange(0, n, 255)
    for bit in range(8):  # a byte lane sums up to 255 hashes without carrying over
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[bit::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, bits`` of every row; ``bits`` holds the 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair ``a[i], b[i]``; ``parent`` stays compressed."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


class _Tile:
    """The members of one tile, and what they were found to be near to."""

    def __init__(self, radius: int):
        self.radius, self.bits, self.nodes = radius, np.empty(0, np.uint64), np.empty(0, np.int64)
        self.parent = np.empty(0, np.int64)

    def add(self, bits: np.ndarray, nodes: np.ndarray) -> None:
        self.bits, self.nodes = np.append(self.bits, bits), np.append(self.nodes, nodes)
        self.parent = np.arange(len(self.bits))

    def near(self, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = max(1, BLOCK_PAIRS // max(1, len(self.bits)))
        for at in range(0, len(bits), step):
            close = np.bitwise_count(bits[at : at + step, None] ^ self.bits[None, :]) <= self.radius
            i, j = np.nonzero(close)
            yield i + at, j

    def meet_self(self) -> None:
        for i, j in self.near(self.bits):
            _unite(self.parent, i, j)

    def meet(self, bits: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links of visitors to one member each; the members are united."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for i, j in self.near(bits):
            guests, first = np.unique(i, return_index=True)
            _unite(self.parent, j, j[first][np.searchsorted(guests, i)])
            found.append((nodes[guests], self.nodes[j[first]]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def inner(self) -> tuple[np.ndarray, np.ndarray]:
        apart = self.parent != np.arange(len(self.parent))
        return self.nodes[apart], self.nodes[self.parent[apart]]


def _compare(radius: int):
    """Reads rows ordered by tile, members before visitors; gives links that
    join the same sets as all close pairs would, a few per fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda pair: pa.RecordBatch.from_arrays([pa.array(x) for x in pair], ["a", "b"])
        tile, key, alone = _Tile(radius), None, True
        for batch in batches:
            keys, visits, bits, nodes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            bits = bits.view(np.uint64)
            edges = np.flatnonzero((np.diff(keys) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
            for lo, hi in zip([0, *edges], [*edges, len(keys)]):
                if lo == hi:
                    continue
                if keys[lo] != key:
                    if alone:
                        tile.meet_self()
                    yield out(tile.inner())
                    tile, key, alone = _Tile(radius), keys[lo], True
                if not visits[lo]:
                    tile.add(bits[lo:hi], nodes[lo:hi])
                    continue
                if alone:
                    tile.meet_self()
                    alone = False
                yield out(tile.meet(bits[lo:hi], nodes[lo:hi]))
        if alone:
            tile.meet_self()
        yield out(tile.inner())

    return run


def _quarters(bits: str) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(bits, 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect exactly the sets which pairs of ``nodes``
    (``node, bits``, distinct bits) within ``radius`` bits connect."""
    code = lambda parts: sum((p.cast("long") * 17**i for i, p in enumerate(parts)), F.lit(0).cast("long"))
    placed = nodes.select("node", "bits", F.array(*_quarters("bits")).alias("counts"))
    tile = lambda counts: code([counts[i] for i in range(4)])
    # At most 17^4 tiles exist, whatever the number of fingerprints.
    sizes = placed.groupBy(tile(F.col("counts")).alias("tile")).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    near = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d > (0, 0, 0, 0)]
    offsets = F.array(*(F.array(*map(F.lit, d)) for d in [(0, 0, 0, 0), *near]))
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    reached = (
        placed.select("node", "bits", "counts", F.explode(offsets).alias("d"))
        .select("node", "bits", F.zip_with("counts", "d", lambda x, y: x + y).alias("at"), F.expr("forall(d, x -> x = 0)").alias("home"))
        .where(F.forall("at", lambda x: x.between(0, 16)))
        .select("node", "bits", "home", tile(F.col("at")).alias("tile"))
        .join(F.broadcast(sizes), "tile")
        .select("node", "bits", "home", "tile", part.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .where("not home or part >= own")
        .select(
            (F.col("tile") * (1 << 24) + F.col("part")).alias("key"),
            F.expr("not (home and part = own)").alias("visits"),
            "bits",
            "node",
        )
    )
    return reached.repartition("key").sortWithinPartitions("key", "visits").mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """Groups of documents whose fingerprints are linked by small distances.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` reachable over links of at most ``radius`` differing bits.
    Equal fingerprints are compared once, so copies cost nothing. Null and
    blank texts have fingerprint zero and are linked like any other; repeated
    rows come back repeated; an empty table gives an empty one.
    """
    marked = stored(fingerprints(docs, words, seed), "fingerprints")
    nodes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(near_links(nodes, radius), "a", "b")
    grouped = nodes.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(grouped, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
