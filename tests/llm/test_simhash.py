"""Fingerprints and groups against a plain all-pairs version."""

import random

import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.simhash import fingerprint, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {}
    for start in sorted(nodes):
        if start in label:
            continue
        stack = [start]
        while stack:
            n = stack.pop()
            if n not in label:
                label[n] = start
                stack += [m for m in nodes if m not in label and linked(n, m)]
    return label


def test_fingerprint():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "Ünï x  Y\x0bz Q", "a b c " * 300]
    texts += [" ".join(rng.choices("abcdefg", k=rng.randint(1, 600))) for _ in range(30)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_spark_hash_agrees(spark):
    text = "the cat sat on the long mat for ever"
    assert spark.sql(f"select xxhash64('{text}')").first()[0] % 2**64 == xxhash.xxh64_intdigest(text.encode(), 42)


def test_groups_match_all_pairs(documents):
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, "x"), (3, "x")]
    for i in range(4, 400):
        if i % 3 == 0 and i > 30:
            words = rows[rng.randrange(4, i - 4)][1].split(" ")
            words[rng.randrange(len(words))] = rng.choice("xyz")
            rows.append((i, " ".join(words)))
        else:
            rows.append((i, " ".join(rng.choices("abcdefghij", k=rng.randint(1, 120)))))
    bits = {i: plain_fingerprint(t) for i, t in rows}
    want = smallest_reachable(bits, lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    got = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(int(r.fingerprint, 16) == bits[i] for i, r in got.items())
    assert len(set(want.values())) < 390
    assert near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5), (3, None), (250, 120)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()))
    assert got == {i: 7 for i in [7, *range(100, 161), *range(200, 300)]}
