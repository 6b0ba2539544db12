"""Approximate summaries meet their stated error bounds; learned models beat
their baselines."""

import math

import pytest
from pyspark.sql import functions as F

from tillroll.plans import approx_jobs, basket_jobs, mining_jobs, model_jobs, seasonal_jobs


def test_leaf_support_within_bound(spark, sf01):
    exact = {r["token"]: r["freq"] for r in basket_jobs.leaf_baskets(spark, sf01).select(F.explode("items").alias("token")).groupBy("token").count().withColumnRenamed("count", "freq").collect()}
    n = basket_jobs.leaf_baskets(spark, sf01).count()
    for eps in (0.001, 0.03):
        got = approx_jobs.approx_leaf_support(spark, sf01, epsilon=eps).collect()
        assert {r["n_baskets"] for r in got} == {n}
        for r in got:
            assert abs(r["support_est"] - exact[r["leaf"]] / n) <= eps
        assert {k for k, f in exact.items() if f / n >= 0.001} <= {r["leaf"] for r in got}


def test_distinct_sketch_error(spark, sf01):
    exact = {(r["leaf"], r["year_month"]): r["orders"] for r in seasonal_jobs.category_month_counts(spark, sf01).collect()}
    est = {(r["leaf"], r["year_month"]): r["orders_est"] for r in approx_jobs.approx_orders_per_leaf_month(spark, sf01).collect()}
    assert set(est) == set(exact)
    rel = [abs(est[k] - v) / v for k, v in exact.items()]
    assert max(rel) <= 0.15 and sum(x <= 0.05 for x in rel) >= 0.95 * len(rel)


def test_quantile_ranks(spark, sf01):
    b = basket_jobs.leaf_baskets(spark, sf01)
    from tillroll.functions.calendar import year_quarter
    from tillroll.operators.baskets import leaf_baskets
    from tillroll.plans.common import orders_of, tables

    sized = leaf_baskets(orders_of(tables(spark, sf01), ["order_ts"]), keep=["order_ts"]).where(F.col("order_ts").isNotNull())
    sizes = {}
    for r in sized.select(year_quarter("order_ts").alias("q"), "size").collect():
        sizes.setdefault(r["q"], []).append(r["size"])
    for r in approx_jobs.approx_basket_size_quantiles(spark, sf01).collect():
        xs = sorted(sizes[r["year_quarter"]])
        n = len(xs)
        assert r["baskets"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n
    assert b.count() >= sum(len(v) for v in sizes.values())


def test_sampled_itemsets_guarantee(spark, sf01):
    exact = {tuple(r["items"]): r["support"] for r in mining_jobs.frequent_itemsets(spark, sf01, "0.01").collect()}
    eps = 0.02
    got = approx_jobs.sampled_frequent_itemsets(spark, sf01, min_support=0.04, epsilon=eps).collect()
    listed = {tuple(r["items"]): r["support_est"] for r in got}
    frac = {r["sample_fraction"] for r in got}
    assert len(frac) == 1 and 0 < frac.pop() <= 1
    for items, s in exact.items():
        if s >= 0.04 + eps:
            assert items in listed
    for items, est in listed.items():
        assert items in exact and exact[items] >= 0.04 - eps and abs(est - exact[items]) <= eps


def test_heavy_hitters(spark, sf01):
    from tillroll.plans.common import lines_of, tables

    lines = lines_of(tables(spark, sf01))
    total = lines.count()
    exact = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r for r in approx_jobs.heavy_hitter_products(spark, sf01).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total for p in got)
    assert all(abs(r["lines_est"] - exact[p]) <= 0.001 * total for p, r in got.items())
    assert "数据线" in {r["leaf"] for r in got.values()}


def test_forecast_beats_naive(spark, sf01):
    fc = model_jobs.category_demand_forecast(spark, sf01).collect()
    assert all(math.isfinite(r["forecast"]) and r["lower"] <= r["forecast"] <= r["upper"] and r["forecast"] >= 0 for r in fc)
    per_leaf = {}
    for r in fc:
        per_leaf.setdefault(r["leaf"], []).append(r["year_quarter"])
    assert all(sorted(q) == ["2025Q1", "2025Q2", "2025Q3", "2025Q4"] for q in per_leaf.values())
    bt = model_jobs.category_demand_backtest(spark, sf01).first()
    assert bt["model_mape"] < bt["naive_mape"]


def test_refund_model_auc(spark, sf1, workdir):
    # The holdout must be large enough for the area to be measured: at the
    # smallest scales it holds only a few hundred refunds.
    scored, auc = model_jobs.refund_risk_model_to(spark, sf1, workdir)
    rows = scored.collect()
    assert auc >= 0.55
    assert all(0.0 <= r["refund_probability"] <= 1.0 for r in rows)
    share = sum(r["in_holdout"] for r in rows) / len(rows)
    assert share == pytest.approx(0.2, abs=0.03)


def test_forecast_beats_naive_on_thin_data(spark, sf001):
    # A handful of orders per category and quarter: the pooled shape carries it.
    bt = model_jobs.category_demand_backtest(spark, sf001).first()
    assert bt["model_mape"] < bt["naive_mape"]
