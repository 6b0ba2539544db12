"""The source audit and importance resampling against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tillroll.llm import divergence, resampling

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = "text string, lang string, source string, term string, share long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_audit(rows, min_docs, top):
    groups, langs, found_in = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(lower(text))
        groups[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        found_in[lang or ""].update(set(terms))
    kept = {lang: {t for t, n in found_in[lang].items() if n >= min_docs} for lang in langs}

    def shares(lang, counts):
        total = sum(counts[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept[lang]}

    out = set()
    for (lang, source), counts in groups.items():
        own, whole = shares(lang, counts), shares(lang, langs[lang])
        others = {s: shares(lang, c) for (l, s), c in groups.items() if l == lang and s != source}
        pairs = [(-sum(abs(own[t] - q[t]) for t in own), s.encode()) for s, q in others.items()]
        terms = [(whole[t] - own[t], t.encode()) for t in own if counts[t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_audit_matches_plain_version(spark, monkeypatch, small):
    if small:  # several blocks of terms; the tasks run in other processes and keep their limit
        monkeypatch.setattr(divergence, "MAX_CELLS", 60)
    rng = random.Random(8)
    words = ["Tea", "é", "Émile", "zürich", "o'clock", "x9y", "the", "THE", "\U0001f600", "日本", "ab", "ac", "\x7fdel", "w"]
    rows = []
    for _ in range(800):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["a", "a", "a", "b", "ç", None])
        text = rng.choice(" -\n1").join(rng.choices(words[: 9 if source == "b" else 14], k=rng.randint(0, 12)))
        rows.append((rng.choice([text, text, text, None]), lang, source))
    rows += [("12 34", "en", "no terms"), ("lonely " * 5000, "xx", "only")] + [rows[0]] * 30
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], COLUMNS).repartition(5)
    got = [tuple(r) for r in divergence.audit_sources(docs, min_docs=30, top=4).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows, 30, 4)
    assert {r[4] for r in got if r[0] == "xx"} == set()


def test_audit_without_kept_terms(spark):
    docs = spark.createDataFrame([("a", "en", "s", "", 0), ("b", "en", "t", "", 0)], COLUMNS)
    assert {tuple(r) for r in divergence.audit_sources(docs).collect()} == {("en", "s", "pair", "t", 0, 1), ("en", "t", "pair", "s", 0, 1)}
    assert divergence.audit_sources(docs.limit(0)).collect() == []


def test_share_is_exact_for_huge_counts(spark):
    uses, total, terms = 7 * 10**15 + 3, 9 * 10**15 + 1, 1234
    row = spark.range(1).selectExpr(f"{uses} as u", f"{total} as n", f"{terms}L as v")
    got = row.select(divergence._share(row.u, row.n, row.v)).first()[0]
    assert got == 1 + 10**9 * (uses + 5) // (total + 5 * terms)


def plain_resample(docs, target, percent, min_words, longest, buckets, seed):
    def features(text):
        words = WORD.findall(lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    scored = []
    for doc_id, text in docs:
        n, own = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in own)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= min_words])
    fit = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(fit[: len(fit) * percent // 100], 1)}
    return {(*r[:4], ranks.get(r[0])) for r in scored}


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 37), (1, 100)])
def test_resampling_matches_plain_version(documents, longest, percent):
    rng = random.Random(longest)
    words = ["Tea", "é", "ÉCOLE", "x-9", "the", "THE", "a_b", "日本", "of", "to"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(400)] + [(400, None), (401, ""), (402, "tea " * 40_000)]
    target = ["the tea of", "école 9", None]
    given = documents(docs).selectExpr("*", "1 as score", "2 as rank", "3 as n_words")
    got = resampling.resample(given, documents(enumerate(target)), percent, 5, longest, 50, 7).collect()
    assert len(got) == len(docs) and {tuple(r) for r in got} == plain_resample(docs, target, percent, 5, longest, 50, 7)


def test_repeated_rows_fill_the_sample_exactly(documents):
    docs = documents([(7, "one two three")] * 9 + [(None, "one two three")])
    ranks = sorted(r["rank"] for r in resampling.resample(docs, docs, 50, 1).collect() if r["rank"])
    assert ranks == [1, 2, 3, 4, 5]


def test_nothing_to_draw(documents):
    none = documents([])
    assert resampling.resample(none, none).collect() == []
    assert [r["rank"] for r in resampling.resample(documents([(1, "short")]), none).collect()] == [None]


def test_selection_finds_every_place(spark):
    keys = [(i % 7, -(i % 5)) for i in range(60)]
    rows = spark.createDataFrame(keys, "a long, b long")
    assert [resampling.kth_key(rows, ["a", "b"], k) for k in (1, 23, 60, 61)] == [*(sorted(keys)[k - 1] for k in (1, 23, 60)), None]
