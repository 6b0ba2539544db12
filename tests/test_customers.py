"""Companion products and purchase sequences against brute force."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from compare import diff, duck, rows_of_spark, rows_of_sql

from tillroll.operators.companions import bought_together
from tillroll.operators.sequences import frequent_sequences
from tillroll.plans import customer_jobs, customer_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_also_bought_matches_reference_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    want = rows_of_sql(duck(data), customer_sql.ALSO_BOUGHT_PRODUCTS_SQL)
    got = rows_of_spark(customer_jobs.also_bought_products(spark, data))
    assert got == want and got, diff(got, want)


def plain_companions(orders, top, min_orders):
    sold, common = Counter(), Counter()
    for products in orders.values():
        sold.update(products)
        common.update(p for a, b in combinations(sorted(products), 2) for p in ((a, b), (b, a)))
    ranked = defaultdict(list)
    for (a, b), n in common.items():
        if n >= min_orders:
            ranked[a].append((-Fraction(n * n, sold[b]), b, n))
    return {(a, i, b, n, math.sqrt(n * n / (sold[a] * sold[b]))) for a, rows in ranked.items() for i, (_, b, n) in enumerate(sorted(rows)[:top], 1)}


def test_hot_product_and_huge_order(spark):
    # Made-up orders: product 0 is in a third of them, one order holds everything.
    rng = random.Random(3)
    orders = {i: set(rng.sample(range(1, 60), rng.randint(1, 6))) | ({0} if i % 3 == 0 else set()) for i in range(900)}
    orders[900] = set(range(60))
    lines = [(o, p) for o, products in orders.items() for p in products] * 2 + [(1, None)]
    got = bought_together(spark.createDataFrame(lines, "order_id long, product_id long"), top=5, min_orders=3, max_together=7).collect()
    want = plain_companions(orders, 5, 3)
    assert {tuple(r)[:4] for r in got} == {r[:4] for r in want} and len(got) == len(want)
    assert sorted(r.similarity for r in got) == pytest.approx(sorted(r[4] for r in want))


def has(history, sequence):
    at = 0
    for wanted in sequence:
        while at < len(history) and not wanted <= history[at]:
            at += 1
        at += 1
    return at <= len(history)


def plain_sequences(histories, need):
    """Grow sequences by one item at a time, in the last set or in a new one."""
    items, found, level = sorted(set().union(*(s for h in histories for s in h))), {}, [()]
    while level:
        grown = {(*s, frozenset([i])) for s in level for i in items} | {(*s[:-1], s[-1] | {i}) for s in level if s for i in items if i > max(s[-1])}
        level = []
        for s in grown:
            n = sum(has(h, s) for h in histories)
            if n >= need:
                found[s] = n
                level.append(s)
    return found


@pytest.mark.parametrize("long_history", [1000, 12])
def test_sequences_match_brute_force(spark, long_history):
    rng = random.Random(6)
    start, rows, histories = dt.datetime(2021, 1, 1), [], []
    for customer in range(60):
        times = {}
        for _ in range(40 if customer < 5 else rng.randint(1, 8)):
            at = rng.randint(0, 60 if customer < 5 else 8)
            order = rng.sample("abcd", rng.randint(1, 3))
            times.setdefault(at, set()).update(order)
            rows += [(customer, start + dt.timedelta(days=at), order)] * rng.randint(1, 2)
        histories.append([times[t] for t in sorted(times)])
    rows += [(None, start, ["a"]), (3, None, ["a"]), (3, start, [])]
    got = frequent_sequences(spark.createDataFrame(rows, "customer_id long, at timestamp_ntz, items array<string>"), "0.3", long_history).collect()
    want = plain_sequences(histories, 18)
    assert {tuple(map(frozenset, r.sequence)): r.customers for r in got} == want and len(got) == len(want)
    assert all(list(s) == sorted(s) for r in got for s in r.sequence) and max(r.steps for r in got) > 2
    assert all(r.steps == len(r.sequence) and r.support == r.customers / 60 for r in got)


def test_no_sequence_is_cut_at_ten_items(spark):
    # Made up: two customers buy the same twelve things one after the other.
    rows = [(c, dt.datetime(2021, 1, d), [f"i{d:02}"]) for c in (1, 2) for d in range(1, 13)]
    got = frequent_sequences(spark.createDataFrame(rows, "customer_id long, at timestamp_ntz, items array<string>"), 1)
    assert got.count() == 2**12 - 1 and got.agg({"steps": "max"}).first()[0] == 12


def test_without_customers(spark):
    rows = spark.createDataFrame([], "customer_id long, at timestamp_ntz, items array<string>")
    assert frequent_sequences(rows, "0.05").collect() == []


def test_too_many_long_histories_raise(spark):
    rows = [(c, dt.datetime(2021, 1, d), ["a"]) for c in (1, 2) for d in (1, 2, 3)]
    with pytest.raises(ValueError, match="long_history"):
        frequent_sequences(spark.createDataFrame(rows, "customer_id long, at timestamp_ntz, items array<string>"), "0.5", long_history=2)


def test_purchase_sequences_of_the_shop(spark, sf001):
    """Laws of the whole job: closed under leaving out, supports within range."""
    rows = {tuple(map(frozenset, r.sequence)): r for r in customer_jobs.frequent_purchase_sequences(spark, sf001).collect()}
    assert rows and all(0.05 <= r.support <= 1 for r in rows.values())
    for s, r in rows.items():
        for i, step in enumerate(s):
            for item in step:
                less = (*s[:i], *([step - {item}] if len(step) > 1 else []), *s[i + 1 :])
                assert not less or rows[less].customers >= r.customers
