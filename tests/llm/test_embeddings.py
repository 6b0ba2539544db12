"""Links of vectors against all pairs."""

import numpy as np
import pytest

from tillroll.llm.embeddings import _regions, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def plain(rows, least):
    linked = {i: set() for i, *_ in rows}
    sound = [(i, np.array(v, np.float32).astype(float), label) for i, v, label, _ in rows if label is not None and v and None not in v]
    sound = [(i, v, label) for i, v, label in sound if np.isfinite(v).all() and v.any()]
    for i, v, x in sound:
        for j, w, y in sound:
            if i < j and x == y and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= least:
                linked[i].add(j)
                linked[j].add(i)
    component = {}
    for start in sorted(linked):
        stack = [start]
        while stack:
            n = stack.pop()
            if n not in component:
                component[n] = start
                stack += linked[n]
    return {i: (len(linked[i]), component[i], component[i] == i) for i in linked}


@pytest.mark.parametrize("region_rows", [20_000, 150])
def test_links_match_all_pairs(spark, region_rows):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(150, 24))
    vectors = [centres[i % 150] + rng.normal(size=24) * rng.choice([0.02, 0.1, 0.25]) for i in range(900)]
    vectors[300:330] = [vectors[300]] * 30
    rows = [(i, [float(np.float32(x)) for x in v], i % 150 % 2, "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 1, "clash") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "clash")]
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), region_rows=region_rows).collect()}
    want = plain(rows, 0.98)
    assert got.keys() == want.keys()
    wrong = sum(got[i] != want[i] for i in want)
    assert wrong == 0


def test_links_share_a_region(spark):
    rng = np.random.default_rng(5)
    dense = rng.normal(size=64) + rng.normal(size=(500, 64)) * 0.14  # one group of differing near copies
    centres = rng.normal(size=(40, 64))
    spread = np.concatenate([c + rng.normal(size=(15, 64)) * 0.14 for c in centres])
    for vectors in (dense, spread):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        nodes = spark.createDataFrame([(1, i, v.tolist()) for i, v in enumerate(vectors)], "label int, node long, vector array<double>")
        regions = {}
        for r in _regions(nodes, 120, 0.98).select("region", "node").collect():
            regions.setdefault(r.node, set()).add(r.region)
        links = np.argwhere(np.triu(unit @ unit.T >= 0.98, 1))
        assert len(links) > 500 and all(regions[a] & regions[b] for a, b in links.tolist())


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
