"""Properties against brute force on random small baskets."""

import itertools
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.arrays import combinations, high_masks, low_masks, subset_by_mask
from tillroll.functions.thresholds import min_count
from tillroll.operators.itemsets import frequent_itemsets, itemset_counts, sets_in_baskets
from tillroll.operators.rules import association_rules, rule_metrics

# Token alphabet with names that could trip a parser: separators, quotes,
# a backslash and non-ASCII text.
ALPHABET = ["a", "b", "c_d", "c", "'q", "x\\y", "猫粮", "Z"]
baskets_strategy = st.lists(st.sets(st.sampled_from(ALPHABET), max_size=6).map(sorted), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_force(baskets, min_support):
    n = len(baskets)
    need = min_count(n, min_support)
    out = {}
    for k in range(1, len(ALPHABET) + 1):
        found = False
        for combo in itertools.combinations(sorted(ALPHABET), k):
            f = sum(1 for b in baskets if set(combo) <= set(b))
            if f >= need and f > 0:
                out[combo] = f
                found = True
        if not found:
            break
    return out


def _df(spark, baskets):
    return spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "order_id long, items array<string>")


@SETTINGS
@given(baskets=baskets_strategy, support=st.sampled_from(["0.1", "0.2", "0.25", "0.34", "0.5"]))
def test_frequent_sets_match_brute_force(spark, baskets, support):
    got = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(_df(spark, baskets), support).collect()}
    assert got == brute_force(baskets, support)
    for items in got:
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sub in got and got[sub] >= got[items]


@SETTINGS
@given(baskets=baskets_strategy)
def test_small_set_counts_match_brute_force(spark, baskets):
    got = {tuple(r["items"]): r["freq"] for r in itemset_counts(_df(spark, baskets), (1, 2, 3)).collect()}
    want = {}
    for b in baskets:
        for k in (1, 2, 3):
            for c in itertools.combinations(sorted(b), k):
                want[c] = want.get(c, 0) + 1
    assert got == want


def test_combinations_and_masks(spark):
    arr = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame([(arr,), ([],), (["x"],)], "items array<string>")
    for k in (1, 2, 3, 5, 6):
        rows = df.select(combinations("items", k).alias("c")).collect()
        assert [list(x) for x in rows[0]["c"]] == [list(c) for c in itertools.combinations(arr, k)]
        assert rows[1]["c"] == []
    df = df.where(F.size("items") > 0).select("items", F.explode(high_masks("items")).alias("h"))
    subsets = df.select("items", F.explode(low_masks("items", "h")).alias("m")).select(subset_by_mask("items", "m").alias("s"))
    got = sorted(tuple(r["s"]) for r in subsets.collect())
    want = sorted(c for k in range(1, 5) for c in itertools.combinations(arr, k))
    assert got == want


def test_rule_count_and_consistency(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c"], ["c"]]
    sets = frequent_itemsets(_df(spark, baskets), "0.3")
    rules = rule_metrics(association_rules(sets.select("items", "support"))).collect()
    sizes = [len(r) for r in sets.select("items").rdd.map(lambda r: r[0]).collect()]
    assert len(rules) == sum(2**k - 2 for k in sizes)
    n = len(baskets)
    for r in rules:
        a = sum(1 for b in baskets if set(r["antecedents"]) <= set(b)) / n
        s = sum(1 for b in baskets if set(r["antecedents"]) | set(r["consequents"]) <= set(b)) / n
        assert abs(r["confidence"] - s / a) < 1e-12
        assert not set(r["antecedents"]) & set(r["consequents"])


def test_sets_in_baskets_is_containment(spark):
    baskets = [["a", "b", "c"], ["b"], ["a", "c"]]
    sets = frequent_itemsets(_df(spark, baskets), "0.3")
    got = {(r["order_id"], tuple(r["set"])) for r in sets_in_baskets(_df(spark, baskets), sets.select("items")).collect()}
    listed = {tuple(r["items"]) for r in sets.collect()}
    want = {(i, s) for i, b in enumerate(baskets) for s in listed if set(s) <= set(b)}
    assert got == want


def test_min_count_is_exact():
    assert min_count(100, "0.07") == 7
    assert min_count(7, "0.25") == 2
    assert min_count(0, "0.5") == 0
    assert Fraction(min_count(3, "0.34")) == 2


@SETTINGS
@given(
    baskets=st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.sets(st.sampled_from(ALPHABET), max_size=6).map(sorted)), max_size=30),
    support=st.sampled_from(["0.2", "0.25", "0.5"]),
)
def test_grouped_sets_match_brute_force(spark, baskets, support):
    df = spark.createDataFrame([(grp, b) for grp, b in baskets], "grp string, items array<string>")
    got = {}
    for r in frequent_itemsets(df, support, group_cols=["grp"]).collect():
        got[(r["grp"], tuple(r["items"]))] = r["freq"]
    want = {}
    for grp in {g for g, _ in baskets}:
        for items, f in brute_force([b for g, b in baskets if g == grp], support).items():
            want[(grp, items)] = f
    assert got == want


@SETTINGS
@given(baskets=baskets_strategy, support=st.sampled_from(["0.1", "0.25", "0.5"]))
def test_length_limit_keeps_the_short_sets(spark, baskets, support):
    short = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(_df(spark, baskets), support, max_len=2).collect()}
    assert short == {k: n for k, n in brute_force(baskets, support).items() if len(k) <= 2}
