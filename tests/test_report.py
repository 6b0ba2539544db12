"""The full run's files: layout, headers, quoting, JSON and row counts."""

import json
import os

from fixture import write_fixture

from tillroll.plans import mining_jobs, seasonal_jobs
from tillroll.plans.report import OUTPUTS, category_rules_report, payment_category_rules_report, refund_rules_report, run_report
from tillroll.sources.writers import read_csv_back, write_csv


def _part(folder, suffix):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-") and f.endswith(suffix)][0]


def test_report_on_fixture(spark, workdir):
    shop = write_fixture(spark, os.path.join(workdir, "shop"))
    out = os.path.join(workdir, "out")
    counts = {r["output"]: r["rows"] for r in run_report(spark, shop, out).collect()}
    assert sorted(counts) == sorted(OUTPUTS)
    assert counts["seasonal/monthly_trend.csv"] == 5
    assert counts["seasonal/weekly_density.csv"] == 5
    with open(_part(os.path.join(out, "seasonal/monthly_trend.csv"), ".csv"), encoding="utf-8") as f:
        lines = f.read().split("\n")
    assert lines[0] == "year_month,count" and lines[1] == "2020-01,2"
    with open(_part(os.path.join(out, "seasonal/weekly_density.csv"), ".csv"), encoding="utf-8") as f:
        assert f.read().split("\n")[1].startswith("Friday,")
    rules_file = _part(os.path.join(out, "payment_and_category_association_rules.csv"), ".csv")
    with open(rules_file, encoding="utf-8") as f:
        header = f.readline().strip()
    assert header.startswith("antecedents,consequents,antecedent support,consequent support,support,confidence")
    with open(_part(os.path.join(out, "category/top_categories.json"), ".txt"), encoding="utf-8") as f:
        top = json.loads(f.read())
    assert [set(x) for x in top] == [{"categories", "growth_rate"}] * len(top)
    rates = [x["growth_rate"] for x in top]
    assert rates == sorted(rates, reverse=True)
    # A rerun replaces the previous files.
    again = {r["output"]: r["rows"] for r in run_report(spark, shop, out).collect()}
    assert again == counts


def test_report_counts_match_queries(spark, sf001, workdir):
    out = os.path.join(workdir, "out")
    counts = {r["output"]: r["rows"] for r in run_report(spark, sf001, out).collect()}
    assert counts["category_frequent_itemsets.csv"] == mining_jobs.category_itemsets_report(spark, sf001).count()
    assert counts["payment_and_category_frequent_itemsets.csv"] == mining_jobs.payment_category_itemsets_report(spark, sf001).count()
    assert counts["refund_analysis_frequent_itemsets.csv"] == mining_jobs.refund_itemsets_report(spark, sf001).count()
    assert counts["category_association_rules.csv"] == category_rules_report(spark, sf001).count()
    assert counts["payment_and_category_association_rules.csv"] == payment_category_rules_report(spark, sf001).count()
    assert counts["refund_analysis_association_rules.csv"] == refund_rules_report(spark, sf001).count()
    assert counts["seasonal/quarterly_stats.csv"] == seasonal_jobs.quarterly_stats(spark, sf001).count()
    assert counts["category/top_categories.json"] == seasonal_jobs.top_growth_categories(spark, sf001).count()


def test_csv_quotes_only_where_needed_and_keeps_header_when_empty(spark, workdir):
    df = spark.createDataFrame([("a, b", 0.5), ("plain", 0.25), ('say "hi"', 1.0)], "itemsets string, support double")
    path = os.path.join(workdir, "x.csv")
    write_csv(df, path, ["itemsets"])
    with open(_part(path, ".csv"), encoding="utf-8") as f:
        text = f.read()
    assert text.split("\n")[:4] == ["itemsets,support", '"a, b",0.5', "plain,0.25", '"say ""hi""",1.0']
    back = read_csv_back(spark, path, "itemsets string, support double").collect()
    assert [r["itemsets"] for r in back] == ["a, b", "plain", 'say "hi"']
    empty = os.path.join(workdir, "empty.csv")
    write_csv(df.limit(0), empty)
    with open(_part(empty, ".csv"), encoding="utf-8") as f:
        assert f.read().strip() == "itemsets,support"


def test_stored_baskets_and_text_export(spark, sf001, workdir):
    from tillroll.plans import basket_jobs

    path = os.path.join(workdir, "baskets")
    stored = basket_jobs.multilevel_baskets_to(spark, sf001, path)
    assert stored.count() == basket_jobs.multilevel_baskets(spark, sf001).count()
    from_store = {r["itemsets"]: r["freq"] for r in mining_jobs.mine_stored_baskets(spark, path).collect()}
    direct = {r["itemsets"]: r["freq"] for r in mining_jobs.category_itemsets_report(spark, sf001).collect()}
    assert from_store == direct
    text = basket_jobs.basket_text_export_to(spark, sf001, os.path.join(workdir, "text.csv"))
    want = sorted(tuple(r) for r in basket_jobs.basket_text_export(spark, sf001).collect())
    assert sorted(tuple(r) for r in text.collect()) == want


def test_category_rules_drop_taxonomy_restatements(spark, sf01):
    from tillroll.plans.report import CATEGORY_MIN_CONFIDENCE, ancestor_token_pairs
    from tillroll.sources.tables import Tables

    t = Tables(spark, sf01)
    parent_of = {r["token"]: r["ancestor"] for r in ancestor_token_pairs(t.products, t.category_tree).collect()}
    rules = category_rules_report(spark, sf01).collect()
    assert rules
    for r in rules:
        assert r["confidence"] >= CATEGORY_MIN_CONFIDENCE
        tokens = set(r["antecedents"]) | set(r["consequents"])
        assert not any(parent_of.get(tok) in tokens for tok in tokens), (r["antecedents"], r["consequents"])
