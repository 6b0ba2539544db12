"""Near-duplicate embeddings within a label, by a robust-pruned flat graph.

Equal vectors are one node. A label's nodes form a region, or several
overlapping ones where they are many, and each region is searched by one task
(see :mod:`tillroll.llm.flatgraph`). Found pairs are verified in double
precision. A sample of queries is compared with all vectors to audit recall;
if too few of their links were found, the search is repeated with a wider walk
and at last by comparing all pairs of each region.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.flatgraph import FlatGraph
from tillroll.llm.tables import stored

#: Vectors of a region, which one task holds.
REGION_ROWS = 20_000
#: Queries of the audit.
AUDIT_ROWS = 200


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _visited(unit: np.ndarray, pivots: np.ndarray, least: float) -> np.ndarray:
    """Which pivots' regions each vector visits (a matrix of booleans).

    A vector belongs to its nearest pivot ``p``, so it is on p's side of the
    plane between ``p`` and any other pivot ``q``. Whatever links with it is at
    most ``sqrt(2 - 2 * least)`` away, hence no farther than that beyond the
    plane, and visits ``p`` too.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * least))
    near = unit @ pivots.T
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T)) * reach + 1e-6
    return np.stack([(near - near[:, p : p + 1] <= apart[p]).all(axis=1) for p in range(len(pivots))], axis=1)


def _regions(nodes: DataFrame, rows: int, least: float) -> DataFrame:
    """``region, node, vector``: both ends of every link share a region.

    Regions with over ``rows`` nodes are divided around sampled pivots. Where
    that would not at least halve the comparisons, as in one dense group, the
    nodes are dealt into blocks instead and each two blocks make a region.
    """

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for region, n, node, vector, drawn in zip(*(c.to_pylist() for c in batch.columns)):
                if region not in plans:
                    sample = _unit(np.array(drawn, float))
                    pivots, probes = sample[::2], sample[1::2]
                    share = _visited(probes, pivots, least).mean(axis=0) if len(probes) else np.ones(1)
                    plans[region] = pivots if (share * share).sum() < 0.5 else None
                if (pivots := plans[region]) is not None:
                    parts = np.flatnonzero(_visited(_unit(np.array([vector], float)), pivots, least)[0])
                else:
                    blocks = -(-2 * n // rows)
                    own = zlib.crc32(str(node).encode()) % blocks
                    parts = [min(own, b) * blocks + max(own, b) for b in range(blocks)]
                out += [(region, int(part), node, vector, pivots is None) for part in parts]
            columns = zip(*out) if out else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["region", "part", "node", "vector", "final"])

    plans: dict[int, np.ndarray | None] = {}
    current = nodes.select(F.xxhash64("label", F.size("vector")).alias("region"), "node", "vector")
    ready, turn = None, 0
    while True:
        sizes = current.groupBy("region").agg(F.count("*").alias("n")).where(F.col("n") > rows)
        if sizes.isEmpty():
            return current if ready is None else ready.unionByName(current)
        sizes, turn = stored(sizes, "large-regions"), turn + 1
        small = current.join(sizes, "region", "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        large = current.join(sizes, "region")
        drawn = F.pmod(F.xxhash64("node", F.lit(turn)), F.col("n")) < 128
        samples = large.where(drawn).groupBy("region").agg(F.slice(F.sort_array(F.collect_list("vector")), 1, 256).alias("drawn"))
        # A region without a sample, which is most unlikely, goes into blocks.
        parts = large.join(samples, "region", "left").select("region", "n", "node", "vector", F.coalesce("drawn", F.array("vector")).alias("drawn"))
        parts = parts.mapInArrow(divide, "region long, part long, node long, vector array<double>, final boolean")
        parts = stored(parts.select(F.xxhash64("region", "part", F.lit(turn)).alias("region"), "node", "vector", "final"), "regions")
        ready = ready.unionByName(parts.where("final").drop("final"))
        current = parts.where("not final").drop("final")


def _all_pairs(unit: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs with a similarity of ``least`` or more, by comparing blocks."""
    for lo in range(0, len(unit), 512):
        i, j = np.nonzero(unit[lo : lo + 512] @ unit.T >= least)
        yield i + lo, j


def _search(least: float, beam: int | None):
    """Reads nodes ordered by region; gives the verified links ``a < b``.
    Without a ``beam`` all pairs of a region are compared."""

    def links(nodes: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(nodes) < 2:
            return
        unit = _unit(vectors)
        for i, j in FlatGraph(unit).within(least - 1e-5, beam) if beam else _all_pairs(unit, least - 1e-5):
            i, j = i[i != j], j[i != j]
            for k in range(0, len(i), 1 << 17):
                a, b = i[k : k + (1 << 17)], j[k : k + (1 << 17)]
                true = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
                a, b = nodes[a[true]], nodes[b[true]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, held = None, []
        for batch in batches:
            regions, nodes, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            cuts = [0, *(np.flatnonzero(np.diff(regions)) + 1), len(regions)]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo == hi:
                    continue
                if regions[lo] != region:
                    if held:
                        yield from links(*(np.concatenate(x) for x in zip(*held)))
                    region, held = regions[lo], []
                held.append((nodes[lo:hi], _matrix(vectors[lo:hi])))
        if held:
            yield from links(*(np.concatenate(x) for x in zip(*held)))

    return run


def audit_recall(nodes: DataFrame, links: DataFrame, least: float, queries: int = AUDIT_ROWS) -> float:
    """Share of the true links of about ``queries`` sampled nodes that are in
    ``links``, found by comparing those queries with all ``nodes``."""
    n = max(1, nodes.count())
    sample = nodes.where(F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(n)) < queries).toPandas()
    by_kind = {}
    for (label, size), rows in sample.groupby([sample["label"], sample["vector"].map(len)]):
        by_kind[label, size] = rows["node"].to_numpy(), _unit(np.array(rows["vector"].tolist(), float))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for label, node, vector in zip(*(c.to_pylist() for c in batch.columns)):
                if known := by_kind.get((label, len(vector))):
                    close = known[1] @ _unit(np.array([vector], float))[0] >= least + 1e-12  # not a matter of rounding
                    out += [(min(node, q), max(node, q)) for q in known[0][close].tolist() if q != node]
            a, b = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    true = nodes.select("label", "node", "vector").mapInArrow(compare, "a long, b long").distinct()
    got = true.join(links.withColumn("hit", F.lit(1)), ["a", "b"], "left").agg(F.count("*"), F.count("hit")).first()
    return got[1] / got[0] if got[0] else 1.0


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.98, min_recall: float = 0.98, beam: int = 32, region_rows: int = REGION_ROWS
) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Takes ``vec_id, embedding, label`` and returns a row per vector: ``vec_id``,
    ``n_links`` (other vectors linked directly, copies included),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (whether that
    is the vector itself). Vectors that are null, empty, zero or hold a null or
    non-finite component, and those without a label, link with nothing, nor do
    vectors of different length. Repeated rows are copies of each other.

    If the audit finds fewer than ``min_recall`` of the true links, the walk is
    widened fourfold and the search repeated, twice at most; then all pairs of
    each region are compared. Should links still be missing, it raises an error.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.expr(
        "label is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    sound = F.coalesce(sound, F.lit(False))
    nodes = rows.where(sound).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes, "distinct-vectors")
    regions = stored(_regions(nodes, region_rows, least), "search-regions")
    for width in (beam, 4 * beam, 16 * beam, None):
        found = regions.repartition("region").sortWithinPartitions("region").mapInArrow(_search(least, width), "a long, b long")
        links = stored(found.distinct(), "vector-links")
        recall = audit_recall(nodes, links, least)
        if recall >= min_recall:
            break
    else:
        raise RuntimeError(f"only {recall:.3f} of the audited links were found, {min_recall} are needed")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    weight = nodes.select(F.col("node").alias("b"), "copies")
    linked = both.join(weight, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    facts = nodes.join(linked, "node", "left").join(connected_components(links, "a", "b"), "node", "left")
    facts = facts.select(
        "label",
        "vector",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    joined = rows.where(sound).join(facts, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
