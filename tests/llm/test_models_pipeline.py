"""Held-out accuracy of the models on made-up texts; the pipeline end to end."""

from collections import Counter
import math
import random

import pytest

import corpus_pipeline
from tillroll.llm import jobs, language, toxicity

LANGUAGES = {"aa": ["lorka", "minte", "soral", "vint"], "bb": ["zwikt", "grobz", "chtul", "krew"], "cc": ["éloui", "auxé", "réou", "çai"]}
N = 3000
INSULTS = ["blarg", "snorfel", "gnark"]  # made up for the test


def write(rng, lang, n, toxic=False):
    stems = LANGUAGES[lang]
    words = [rng.choice(stems) + rng.choice("abcdefghij") + rng.choice("abcdefghij") for _ in range(n)]
    if toxic:
        words[rng.randrange(n)] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(12)
    docs, labels = [], []
    for i in range(N):
        lang, toxic = rng.choice(list(LANGUAGES)), i % 4 == 0
        text = write(rng, lang, rng.randint(20, 200), toxic)
        docs.append((i, text, lang if i % 9 else None, "made-up", len(text)))
        if i % 3:
            labels.append((i, 1, int(toxic) if i % 50 else None))
    odd = [(N, None), (N + 1, ""), (N + 2, "123 -- !"), (N + 3, docs[1][1]), (N + 4, docs[2][1] + " x"), (N + 5, docs[5][1] * 3)]
    docs += [(i, t, None, None, None) for i, t in odd]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {d[0]: d for d in docs}


def test_languages(spark, corpus):
    folder, docs = corpus
    rows = jobs.document_languages(spark, folder).collect()
    assert len(rows) == len(docs)
    judged = [r.lang_pred == docs[r.doc_id][2] for r in rows if r.held_out and docs[r.doc_id][2]]
    assert len(judged) > 100 and sum(judged) / len(judged) > 0.98
    assert {r.lang_pred for r in rows if r.doc_id in (N, N + 1, N + 2)} == {language.UNDETERMINED}
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity(spark, corpus):
    folder, _ = corpus
    rows = [r for r in jobs.toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id < N]
    right = sum(r.predicted == (r.doc_id % 4 == 0) for r in rows)
    assert len(rows) > 150 and right / len(rows) > 0.97


def evidence(spark, model, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.evidence for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]


def kneser_ney(texts):
    """Log-likelihood ratio of ``w`` after ``v``, from plain sets of contexts."""
    d, seen = toxicity.DISCOUNT, [set(), set()]
    for words, toxic in texts:
        padded = ["", "", *words]
        seen[toxic].update(zip(padded, padded[1:], padded[2:]))
    count = [Counter((v, w) for _, v, w in s) for s in seen]
    kinds = [Counter(w for _, w in c) for c in count]
    held = [Counter(w for _, _, w in s) for s in seen]
    after = [Counter() for _ in count]
    taken = Counter()
    for c, total in zip(count, after):
        for (v, _), n in c.items():
            total[v] += n
            taken[v] += min(n, d)
    pairs = [sum(k.values()) for k in kinds]

    def ratio(v, w):
        shared, known = (kinds[0][w] + kinds[1][w]) / sum(pairs), lambda x: max(h[x] for h in held) > d
        word = [max(k[w] - d, 0) / n + sum(min(x, d) for x in k.values()) / n * shared for k, n in zip(kinds, pairs)]
        if not known(w):
            return 0.0
        if not known(v) or max(c[v, w] for c in count) <= d:
            return math.log(word[1] / word[0])
        left = taken[v] / (after[0][v] + after[1][v])
        both = [max(c[v, w] - d, 0) / max(a[v], 1) + left * p for c, a, p in zip(count, after, word)]
        return math.log(both[1] / both[0])

    return ratio


def test_toxicity_equals_plain_kneser_ney(spark):
    rng = random.Random(3)
    names = [f"w{i}" for i in range(60)]
    weights = [[1 / (1 + (i * step) % 60) for i in range(60)] for step in (1, 7)]
    texts = [(rng.choices(names, weights[i % 2], k=40), i % 2) for i in range(400)]
    rows = spark.createDataFrame([(i, " ".join(words), toxic) for i, (words, toxic) in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(rows, curve_rows_per_class=0)
    ratio = kneser_ney(texts)
    pairs = [(v, w) for v in names[::3] for w in names[::2]]
    # A passage of two words: the first one alone, then the pair.
    found = evidence(spark, model, *(f"{v} {w}" for v, w in pairs))
    plain = [(ratio("", v) + ratio(v, w)) / 2 for v, w in pairs]
    off = [abs(a - b) for a, b in zip(found, plain)]
    # Up to 60 contexts are counted in bitmaps of 64 bits.
    assert sum(off) / len(off) < 0.05 and max(off) < 0.4
    assert max(plain) - min(plain) > 2


def test_toxicity_model_in_several_passes(spark):
    rows = spark.range(2000).selectExpr("id as doc_id", "concat('a', id % 20, ' b', id % 30, ' c', id % 7, if(id % 2 = 1, ' grim', ' mild')) as text", "id % 2 as toxic")
    whole, parts = toxicity.fit_toxicity_model(rows), toxicity.fit_toxicity_model(rows, entries_per_pass=9)
    texts = ["a1 b2 c3 grim", "a1 b2 c3 mild", "", None, "a1 " * 5000]
    assert whole.passes == 1 and parts.passes > 2
    assert evidence(spark, parts, *texts) == pytest.approx(evidence(spark, whole, *texts), abs=1e-5)


def test_rare_word_of_many_texts_counts(spark):
    # Made up for the test: 20 of 40,000 toxic lines, all alike at the start, hold the insult.
    line = "concat('this is how the message begins w', id % 997, if(toxic = 1 and id % 2000 = 7, ' blarg', ' fine'), ' x', id % 991, ' y', id % 983)"
    rows = spark.range(40_000).selectExpr("id", "explode(array(0, 1)) as toxic").selectExpr("id * 2 + toxic as doc_id", f"{line} as text", "toxic")
    insult, fine = evidence(spark, toxicity.fit_toxicity_model(rows), "w5 blarg x7", "w5 fine x7")
    assert insult > fine + 0.5


def test_toxic_phrase_of_ordinary_words(spark):
    # Made up for the test: both words are common in both classes, their sequence is not.
    line = "concat('a', id % 97, if(toxic = 1 and id % 50 = 0, ' green soup b', if(id % 2 = 0, ' green b', ' c')), id % 89, if(id % 3 = 0, ' d', ' old soup e'), id % 83)"
    rows = spark.range(3000).selectExpr("id", "explode(array(0, 1)) as toxic").selectExpr("id * 2 + toxic as doc_id", f"{line} as text", "toxic")
    phrase, *others = evidence(spark, toxicity.fit_toxicity_model(rows), "a5 green soup a7", "a5 green b7", "a5 old soup a7")
    assert phrase > max(others) + 0.5
    assert toxicity.WINDOW > 1


def test_models_without_rows(documents):
    none = documents([])
    nothing = language.fit_language_model(none.select("doc_id", "text", "lang"))
    assert language.identify_languages(documents([(1, "abc")]), nothing).first().lang_pred == language.UNDETERMINED
    one_sided = documents([(1, "abc def"), (2, None)]).selectExpr("doc_id", "text", "1 as toxic")
    assert toxicity.score_toxicity(documents([(1, "abc")]), toxicity.fit_toxicity_model(one_sided)).first().score == 0.5


def test_pipeline(spark, corpus):
    folder, docs = corpus
    before = table = jobs.table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, folder)
        assert table.columns == before.columns
        kept[name] = {r.doc_id: r for r in table.collect()}
    assert {N, N + 1, N + 2}.isdisjoint(kept["known_language"]) and len(kept["known_language"]) > 0.98 * N
    clean = {i for i in kept["known_language"] if i % 4 and i < N}
    assert len(clean - set(kept["not_toxic"])) < 0.03 * len(clean)
    assert sum(i % 4 == 0 for i in kept["not_toxic"]) < 0.03 * N
    assert N + 3 not in kept["one_of_each"] and 1 in kept["one_of_each"]
    assert all(r.n_chars == len(r.text) for r in kept["without_repeats"].values())
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(kept["without_repeats"])


def test_repeated_passage_of_over_50_words_is_cut(spark, documents):
    passage = " ".join(f"word{i}" for i in range(10, 62)) + "\n"
    own = {i: f"{i} opens " + " ".join(f"own{i}x{n}" for n in range(30)) + "\n" for i in (1, 2, 3)}
    assert len(passage.split()) > 50 and len(passage) < 400
    docs = documents([(1, own[1] + passage), (2, passage + own[2]), (3, own[3])])
    kept = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert {i: t.strip() for i, t in kept.items()} == {i: t.strip() for i, t in own.items()}


def test_different_texts_without_or_with_one_id_stay(spark, documents):
    texts = {"a": " ".join(f"red{i}" for i in range(40)), "b": " ".join(f"blue{i}" for i in range(40)), "c": " ".join(f"gold{i}" for i in range(40))}
    docs = documents([(None, texts["a"]), (None, texts["b"]), (7, texts["c"]), (7, texts["a"]), (7, texts["a"]), (3, texts["c"])])
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, texts["b"]), (7, texts["a"]), (3, texts["c"])} and len(kept) == 3


def test_texts_do_not_come_back_from_python(spark):
    from tillroll.llm.tables import keep_texts

    docs = spark.createDataFrame([(1, "keep"), (2, None), (3, "drop"), (1, "keep")], "doc_id long, text string")
    kept = keep_texts(docs, lambda text: text != "drop")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 2]
    assert "MapInArrow" not in kept._jdf.queryExecution().executedPlan().toString()
