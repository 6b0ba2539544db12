"""Interpolated language-model scores against plain counting."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.llm import interpolation

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lower), None]


@pytest.fixture(scope="module")
def corpus():
    """Made-up sentences in which each word mostly follows a certain other."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(1500):
        at, text = rng.randrange(60), []
        for _ in range(rng.randint(0, 40)):
            at = (at * 7 + 3) % 60 if rng.random() < 0.7 else rng.randrange(60)
            text.append(words[at].upper() if rng.random() < 0.1 else words[at])
        if rng.random() < 0.2:
            text.append(f"rare{i}")
        rows.append((i, rng.choice([" ", "\n", "\x0b "]).join(text)))
    odd = [None, "", " \t\n", "Élan É x y", "one\x1ftwo", rows[3][1], "w1 " * 30_000]
    return rows + list(enumerate(odd, 2000)) + [rows[4]] * 2


def plain_scores(rows, teaches, weights):
    """``(n_tokens, n_known, train_tokens, base_score, score)`` by document."""
    word, pair = Counter(), Counter()
    for i, text in rows:
        if teaches(i):
            own = tokens(text)
            word.update(own)
            pair.update(zip([None, *own], own))
    n, kinds = sum(word.values()), len(word)
    out = {}
    for i, text in rows:
        own, base, score = tokens(text), 0.0, 0.0
        for v, w in zip([None, *own], own):
            base += math.log10((word[w] + 0.1) / (n + 0.1 * (kinds + 1)))
            a, b, c = weights[word[v].bit_length()]
            score += math.log10(a * pair[v, w] / max(word[v], 1) + b * word[w] / max(n, 1) + c / (kinds + 1))
        out[i] = (len(own), sum(word[w] > 0 for w in own), n, base, score)
    return out


@pytest.mark.parametrize("small", [False, True])
def test_scores_match_plain_counting(documents, corpus, monkeypatch, small):
    if small:  # many blocks and ranges
        monkeypatch.setattr(interpolation, "BLOCK_TOKENS", 700)
        monkeypatch.setattr(interpolation, "RANGE_GRAMS", 900)
    learned = []
    learn = interpolation.learn_weights
    monkeypatch.setattr(interpolation, "learn_weights", lambda cells: learned.append(learn(cells)) or learned[-1])
    got = interpolation.score_documents(documents(corpus), F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(corpus)
    want = plain_scores(corpus, lambda i: i % 5 != 0, learned[0])
    for r in got:
        assert tuple(r)[1:4] == want[r.doc_id][:3]
        assert tuple(r)[4:] == pytest.approx(want[r.doc_id][3:], rel=1e-9)
    held = [r for r in got if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_chances_of_texts_of_one_word_stay_below_one(documents, corpus):
    words = sorted({w for _, text in corpus for w in tokens(text) if w}) + ["unknown"]
    probes = [(10_000 + i, w) for i, w in enumerate(words)]
    scores = interpolation.score_documents(documents(corpus + probes), F.col("doc_id") < 10_000)
    assert 0 < sum(10**r.score for r in scores.collect() if r.doc_id >= 10_000) < 1


def test_weights_follow_the_held_out_texts():
    """Made-up cells: common contexts predict the word, rare ones do not."""
    cells = pd.DataFrame(
        {"bucket": [1, 1, 9, 9], "pair": [np.nan, 20.0, 20.0, np.nan], "word": [12.0, 12.0, 12.0, 12.0], "count": [900, 100, 900, 100]}
    )
    weights = interpolation.learn_weights(cells)
    assert np.allclose(weights.sum(axis=1), 1) and (weights[:, 2] > 0).all()
    assert weights[9, 0] > 0.7 > 0.3 > weights[1, 0] and weights[0, 0] == 0


def test_nothing_to_learn_from(documents):
    assert interpolation.score_documents(documents([]), F.lit(True)).count() == 0
    row = interpolation.score_documents(documents([(1, "a b")]), F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score < 0 == row.base_score
    one = interpolation.score_documents(documents([(None, "a"), (7, None)]), F.lit(True)).collect()
    assert {r.doc_id for r in one} == {None, 7} and all(math.isfinite(r.score) for r in one)


def test_clashing_columns(documents):
    docs = documents([(1, "a b")]).selectExpr("*", "1 as block", "2 as part", "3 as score", "4 as tokens")
    assert interpolation.score_documents(docs, F.lit(True)).first().n_tokens == 3
