"""Rule filters and taxonomies with several ancestors; no job leaves a cached
table behind; error bounds hold for very many leaves."""

import math
import os

import pytest

from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.rules import RULE_MEASURES, association_rules, drop_ancestor_rules, filter_rules, rule_metrics
from tillroll.operators.sketches import hoeffding_sample_size
from tillroll.plans import basket_jobs, mining_jobs
from tillroll.sources.tables import read_table
from tillroll.streaming import jobs


@pytest.fixture(scope="module")
def rules(spark):
    baskets = [["p", "q", "l"], ["p", "l"], ["p", "q"], ["q", "x"], ["x", "l", "p", "q"], ["x"]]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    return rule_metrics(association_rules(frequent_itemsets(df, "0.1").select("items", "support")))


def test_token_with_two_ancestors(spark, rules):
    pairs = spark.createDataFrame([("l", "p"), ("l", "q"), ("x", None)], "token string, ancestor string")
    sides = lambda df: {(tuple(r["antecedents"]), tuple(r["consequents"])) for r in df.collect()}
    want = {(a, c) for a, c in sides(rules) if not ("l" in a + c and {"p", "q"} & {*a, *c})}
    assert sides(drop_ancestor_rules(rules, pairs)) == want
    assert len(want) < rules.count()


@pytest.mark.parametrize("measure", RULE_MEASURES)
def test_minimum_on_every_measure(rules, measure):
    values = sorted(r[measure] for r in rules.collect())
    least = values[len(values) // 2]
    assert filter_rules(rules, minimums={measure: least}).count() == sum(v >= least for v in values)


def test_token_filters(rules):
    kept = filter_rules(rules, antecedent_has=["p"], consequent_has=["x", "l"]).collect()
    assert kept and all("p" in r["antecedents"] and {"x", "l"} & {*r["consequents"]} for r in kept)
    with pytest.raises(ValueError):
        filter_rules(rules, minimums={"price": 1})


def test_sample_size_for_many_leaves():
    n = hoeffding_sample_size(0.01, 0.01, log_estimates=5000 * math.log(2))
    assert n >= 5000 * math.log(2) / (2 * 0.01**2)


def test_jobs_release_their_caches(spark, sf001):
    held = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    run = lambda: [
        job(spark, sf001).count()
        for job in (mining_jobs.leaf_pair_cooccurrence, mining_jobs.frequent_itemsets, mining_jobs.top_itemsets_per_size, basket_jobs.item_support)
    ]
    run()
    before = held()
    run()
    assert held() <= before


def test_header_that_lands_after_its_lines(spark, sf001, workdir):
    """Headers grow between two runs; no new lines arrive."""
    orders = read_table(spark, sf001, "shop_orders")
    folders = [os.path.join(workdir, x) for x in ("early", "late")]
    for name in ("order_lines", "products", "category_tree"):
        for folder in folders:
            read_table(spark, sf001, name).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    orders.where("order_id % 3 <> 0").write.parquet(os.path.join(folders[0], "shop_orders.parquet"))
    orders.write.parquet(os.path.join(folders[1], "shop_orders.parquet"))
    lines, state = os.path.join(folders[0], "order_lines.parquet"), os.path.join(workdir, "state")
    run = lambda folder: jobs.streaming_category_quarter_counts_to(spark, folder, state, source_path=lines)
    first = run(folders[0]).groupBy().sum("orders").first()[0]
    rows = lambda df: sorted(tuple(r[c] for c in ("leaf", "year_quarter", "orders")) for r in df.collect())
    from tillroll.plans.seasonal_jobs import category_quarter_counts

    assert rows(run(folders[1])) == rows(category_quarter_counts(spark, sf001))
    assert first < run(folders[1]).groupBy().sum("orders").first()[0]
