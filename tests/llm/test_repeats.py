"""Removed bytes against a plain count of every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    word = lambda n: " ".join("".join(rng.choices("abcdé", k=4)) for _ in range(n))
    passages = [word(n) for n in (9, 11, 12, 14, 25, 60)]
    out = [None, "", "short", "a" * 200, "ab" * 90, "a" * 64]
    for _ in range(120):
        parts = [word(rng.randint(0, 20)) + rng.choice(passages) for _ in range(rng.randint(1, 5))]
        out.append("".join(parts) + word(5))
    for i in range(40):  # copies with one letter changed
        t = out[10 + i]
        at = rng.randrange(len(t))
        out.append(t[:at] + "X" + t[at + 1 :])
    return out + out[20:24]


@pytest.mark.parametrize("group_rows", [20_000, 7])
def test_removed_bytes(documents, texts, group_rows):
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(documents(enumerate(texts)), 64, group_rows=group_rows).collect()}
    assert got == dict(enumerate(plain(texts, 64)))


def test_removed_bytes_with_short_anchors(documents, texts):
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(documents(enumerate(texts)), 250, group_rows=7).collect()}
    assert got == dict(enumerate(plain(texts, 250)))
    assert any(row[1] for row in got.values())


def test_repeated_rows_and_empty_table(documents):
    rows = [(1, "x y z " * 40)] * 2 + [(2, "only once here " + "".join(map(str, range(90))))]
    got = sorted(tuple(r)[:3] for r in repeats.remove_repeats(documents(rows), 64).collect())
    assert got[:2] == [(1, 240, 240)] * 2 and got[2][2] == 0
    assert repeats.remove_repeats(documents([])).count() == 0


def test_long_text_in_chunks(monkeypatch):
    data = random.Random(3).randbytes(60_000)
    want = repeats.anchors(data, 64)
    monkeypatch.setattr(repeats, "CHUNK", 5_000)
    got = repeats.anchors(data, 64)
    assert all(np.array_equal(want[k], got[k]) for k in ("at", "first", "end"))
