"""Frequent sets built up in batches equal those of all baskets at every step."""

import random

import pytest

from tillroll.operators.itemsets import frequent_itemsets
from tillroll.plans import mining_jobs
from tillroll.streaming.itemsets import ItemsetTable, incremental_itemsets, refresh_itemsets


def sets(df):
    rows = df.select("items", "freq").collect()
    assert len({tuple(r["items"]) for r in rows}) == len(rows)
    return {(tuple(r["items"]), r.freq) for r in rows}


def made_up_baskets(rng, n, late):
    """Members f and g hardly occur at first and are common later."""
    weights = [8, 6, 4, 2, 1, *((6, 5) if late else (0.05, 0.05))]
    return [(sorted(set(rng.choices("abcdefg", weights, k=rng.randint(1, 4)))),) for _ in range(n)]


@pytest.mark.parametrize("sizes", [(400, 150, 300), (3, 900, 1, 60, 0, 400)])
def test_every_batch_leaves_exact_sets(spark, workdir, sizes):
    rng, rows, counted_again = random.Random(len(sizes)), [], []
    table = ItemsetTable(spark, workdir, "0.04")
    for run, n in enumerate(sizes, 1):
        batch = made_up_baskets(rng, n, late=run > 1)
        rows += batch
        df = spark.createDataFrame(batch, "items array<string>")
        counted_again.append(table.add(df, run))
        assert table.add(df, run) == counted_again[-1]  # repeated after a stop
        want = frequent_itemsets(spark.createDataFrame(rows, "items array<string>"), "0.04")
        assert sets(table.read()) == sets(want)
    assert len(counted_again) == len(sizes)


def test_batches_of_orders_equal_one_run(spark, sf001, workdir):
    want = sets(mining_jobs.frequent_itemsets(spark, sf001))
    assert sets(incremental_itemsets(spark, sf001)) == want
    assert sets(refresh_itemsets(spark, sf001, workdir)) == want
    assert sets(refresh_itemsets(spark, sf001, workdir)) == want  # nothing new landed
