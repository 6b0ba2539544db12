"""Rule short lists, recommendation quality, closed sets and seasonal indexes
against brute force and reference SQL."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import prod

import pytest
from compare import diff, duck, rows_of_spark, rows_of_sql

from tillroll.operators.itemsets import closed_itemsets, frequent_itemsets
from tillroll.operators.recommend import recommendation_quality
from tillroll.operators.rules import RULE_MEASURES
from tillroll.operators.shortlist import shortlist_rules
from tillroll.operators.surprise import surprising_rules
from tillroll.plans import mining_jobs, mining_sql, seasonal_jobs, seasonal_sql


def made_up_baskets(seed, n=600):
    """Baskets in which some members tend to go together, with repeats."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        items = set(rng.choices("abcdef", [9, 7, 5, 3, 2, 1], k=rng.randint(1, 4)))
        if "b" in items and rng.random() < 0.7:
            items.add("c")
        if {"a", "c"} <= items:
            items.add("d")
        out.append(frozenset(items))
    return out


def table(spark, baskets):
    return spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(baskets)], "order_id long, items array<string>")


def counts(baskets):
    return Counter(frozenset(s) for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))


def all_rules(freq, need):
    listed = [s for s, n in freq.items() if n >= need]
    return {(frozenset(a), s - frozenset(a)) for s in listed for k in range(1, len(s)) for a in combinations(s, k)}


def measures(freq, n, a, c):
    fa, fc, s = Fraction(freq[a], n), Fraction(freq[c], n), Fraction(freq[a | c], n)
    sure, above = s / fa, s - fa * fc
    balance = max(s * (1 - fa), fa * (fc - s))
    values = [fa, fc, s, sure, sure / fc, Fraction(1), above]
    values += [float("inf") if sure == 1 else (1 - fc) / (1 - sure), above / balance if balance else 0]
    return dict(zip(RULE_MEASURES, [*values, s / (fa + fc - s), (sure - fc) / (1 - fc) if fc != 1 else 0, (s / fa + s / fc) / 2]))


@pytest.mark.parametrize("case", [{"confidence": "0.2", "lift": "1.2"}, {}, *({m: None} for m in RULE_MEASURES)], ids=str)
def test_shortlist_matches_all_rule_pairs(spark, case):
    baskets = made_up_baskets(1)
    freq, n = counts(baskets), len(baskets)
    rules = {r: measures(freq, n, *r) for r in all_rules(freq, n * 0.01)}
    # Without a value, the minimum is a value that some rule has exactly.
    case = {m: v or str(sorted(x[m] for x in rules.values())[len(rules) // 2]) for m, v in case.items()}
    case = {m: v if v != "inf" else "5" for m, v in case.items()}
    good = {r for r, x in rules.items() if all(x[m] >= Fraction(v) for m, v in case.items())}
    want = {(a, c) for a, c in good if not any(c == c2 and a2 < a and x["confidence"] >= rules[a, c]["confidence"] for (a2, c2), x in rules.items())}
    got = shortlist_rules(frequent_itemsets(table(spark, baskets), "0.01"), case).collect()
    assert {(frozenset(r.antecedents), frozenset(r.consequents)) for r in got} == want and len(got) == len(want) > 0
    for r in got[:20]:
        x = rules[frozenset(r.antecedents), frozenset(r.consequents)]
        assert [r[m] for m in RULE_MEASURES] == pytest.approx([float(x[m]) for m in RULE_MEASURES])


def test_shortlist_edge_cases(spark):
    with pytest.raises(ValueError, match="sureness"):
        shortlist_rules(frequent_itemsets(table(spark, [{"a"}]), 0.1), {"sureness": 1})
    assert shortlist_rules(frequent_itemsets(table(spark, []), 0.1), {"lift": 1}).collect() == []


def plain_quality(baskets, percents):
    fold_rules = []
    for fold in range(5):
        rest = [b for i, b in enumerate(baskets) if i % 5 != fold]
        freq = counts(rest)
        rules = [(a, min(c)) for a, c in all_rules(freq, Fraction(len(rest), 100)) if len(c) == 1]
        fold_rules.append(sorted((-Fraction(freq[a | {c}], freq[a]), freq[frozenset(c)], c, sorted(a)) for a, c in rules))
    trials, rows = 0, {p: [0, 0] for p in percents}
    for i, basket in enumerate(baskets):
        for hidden in basket if len(basket) > 1 else ():
            trials += 1
            seen = basket - {hidden}
            best = next((r for r in fold_rules[i % 5] if set(r[3]) <= seen and r[2] not in seen), None)
            for p in percents:
                if best and -best[0] >= Fraction(p, 100):
                    rows[p][0] += 1
                    rows[p][1] += best[2] == hidden
    return {(p, trials, r, h, h / trials if trials else None, h / r if r else None) for p, (r, h) in rows.items()}


@pytest.mark.parametrize("baskets", [made_up_baskets(2, 300), [frozenset("a")] * 7, []], ids=["many", "single", "none"])
def test_quality_matches_plain_trials(spark, baskets):
    percents = (0, 25, 50, 100)
    got = recommendation_quality(table(spark, baskets), "0.01", percents)
    assert {tuple(r) for r in got.collect()} == plain_quality(baskets, percents)


def test_closed_sets_restore_all_sets(spark):
    sets = frequent_itemsets(table(spark, made_up_baskets(3)), "0.02")
    full = {frozenset(r["items"]): r.freq for r in sets.collect()}
    closed = {frozenset(r["items"]): r.freq for r in closed_itemsets(sets).collect()}
    assert closed == {s: n for s, n in full.items() if not any(s < t and n == m for t, m in full.items())} and len(closed) < len(full)
    assert full == {s: max(n for t, n in closed.items() if s <= t) for s in full}


def test_closed_itemsets_of_the_shop(spark, odd):
    report = {tuple(r) for r in mining_jobs.category_itemsets_report(spark, odd).select("itemsets", "freq").collect()}
    closed = mining_jobs.closed_itemsets(spark, odd).collect()
    assert {(", ".join(r["items"]), r.freq) for r in closed} < report and all(r.size == len(r["items"]) for r in closed)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_seasonal_index_matches_reference_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    want = rows_of_sql(duck(data), seasonal_sql.CATEGORY_SEASONAL_INDEX_SQL)
    got = rows_of_spark(seasonal_jobs.category_seasonal_index(spark, data))
    assert got == want and got, diff(got, want)


def test_shop_jobs_run(spark, odd):
    quality = mining_jobs.basket_recommendation_quality(spark, odd).collect()
    assert [r.recommended for r in quality] == sorted((r.recommended for r in quality), reverse=True) and quality[0].hits
    rules = mining_jobs.cross_sell_rule_shortlist(spark, odd)
    assert rules.count() and rules.where("confidence < 0.1999 or lift < 1.1999").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recommendations_match_reference_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    want = rows_of_sql(duck(data), mining_sql.BASKET_RECOMMENDATIONS_SQL)
    got = rows_of_spark(mining_jobs.basket_recommendations(spark, data))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("parents", [dict(zip("abcdef", "XXXYYY")), dict(zip("abcdef", "XYZXYZ")), dict.fromkeys("abcdef", "X")], ids=["two", "three", "one"])
def test_surprise_matches_brute_force(spark, parents):
    baskets = made_up_baskets(4) + [frozenset()] * 9
    freq, n = counts(baskets), len(baskets)
    family = lambda s: sorted(parents[i] for i in s)
    weight = lambda s: prod(freq[frozenset(i)] for i in s)
    want = {}
    for s in (s for s, m in freq.items() if len(s) > 1 and m >= n / 100):
        alike = [frozenset(t) for t in combinations("abcdef", len(s)) if family(t) == family(s)]
        expected = Fraction(sum(freq[t] for t in alike) * weight(s), sum(weight(t) for t in alike))
        surprise = freq[s] / expected
        if surprise >= Fraction(5, 4) or surprise <= Fraction(4, 5):
            for a in (frozenset(a) for k in range(1, len(s)) for a in combinations(s, k)):
                want[a, s - a] = (freq[s] / n, float(expected / n), float(surprise), freq[s] / freq[a])
    df = table(spark, baskets)
    tree = spark.createDataFrame(list(parents.items()), "token string, parent string")
    got = surprising_rules(df, frequent_itemsets(df, "0.01"), tree).collect()
    assert {(frozenset(r.antecedents), frozenset(r.consequents)) for r in got} == set(want) and len(got) == len(want) > 0
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[frozenset(r.antecedents), frozenset(r.consequents)])


def test_surprising_rules_of_the_shop(spark, odd):
    rules = mining_jobs.surprising_category_rules(spark, odd)
    assert rules.count() and rules.where("surprise > 0.8001 and surprise < 1.2499").count() == 0
