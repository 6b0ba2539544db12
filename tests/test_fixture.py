"""Known answers on the hand-made shop."""

import math

import pytest
from fixture import PARTLY, REFUNDED, write_fixture

from tillroll.plans import basket_jobs, mining_jobs, quality_jobs, seasonal_jobs, status_jobs


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("shop")))


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value] for r in df.collect()}


def test_leaf_baskets_drop_bad_lines(spark, shop):
    got = {r["order_id"]: r["items"] for r in basket_jobs.leaf_baskets(spark, shop).collect()}
    assert got == {
        1: ["hat", "phone"],
        2: ["earphones", "phone"],
        3: ["hat", "phone", "snack"],
        4: ["hat", "snack"],
        5: ["hat", "phone"],
        6: ["toy"],
        7: ["earphones", "hat"],
    }


def test_frequent_leaf_sets(spark, shop):
    got = {tuple(r["items"]): r["freq"] for r in mining_jobs.frequent_itemsets(spark, shop, "0.25").collect()}
    assert got == {
        ("hat",): 5,
        ("phone",): 4,
        ("earphones",): 2,
        ("snack",): 2,
        ("hat", "phone"): 3,
        ("hat", "snack"): 2,
    }


def test_threshold_is_exact(spark, shop):
    # 2 of 7 baskets is exactly 2/7; a threshold of 2/7 written as a decimal
    # just above it must drop them, one just below must keep them.
    keep = mining_jobs.frequent_itemsets(spark, shop, "0.2857")
    drop = mining_jobs.frequent_itemsets(spark, shop, "0.2858")
    assert ("snack",) in {tuple(r["items"]) for r in keep.collect()}
    assert ("snack",) not in {tuple(r["items"]) for r in drop.collect()}


def test_rules_measures(spark, shop):
    rules = mining_jobs.association_rules_all(spark, shop, "0.25").collect()
    by = {(tuple(r["antecedents"]), tuple(r["consequents"])): r for r in rules}
    assert len(rules) == 4
    r = by[(("phone",), ("hat",))]
    assert r["confidence"] == pytest.approx(0.75)
    assert r["lift"] == pytest.approx(0.75 / (5 / 7))
    assert r["leverage"] == pytest.approx(3 / 7 - (4 / 7) * (5 / 7))
    assert r["jaccard"] == pytest.approx((3 / 7) / (4 / 7 + 5 / 7 - 3 / 7))
    assert r["kulczynski"] == pytest.approx((0.75 + 3 / 5) / 2)
    assert r["representativity"] == 1.0
    s = by[(("snack",), ("hat",))]
    assert s["confidence"] == 1.0 and math.isinf(s["conviction"]) and s["conviction"] > 0
    a, c, sup = 2 / 7, 5 / 7, 2 / 7
    assert s["zhangs_metric"] == pytest.approx((sup - a * c) / max(sup * (1 - a), a * (c - sup)))
    assert s["certainty"] == pytest.approx((1 - c) / (1 - c))


def test_refund_run_filters_before_counting(spark, shop):
    got = {r["itemsets"]: r["freq"] for r in mining_jobs.refund_itemsets_report(spark, shop, "0.3").collect()}
    assert got[f"frozenset({{'STATUS_{REFUNDED}'}})"] == 2
    assert got[f"frozenset({{'STATUS_{PARTLY}'}})"] == 1
    supports = {r["itemsets"]: r["support"] for r in mining_jobs.refund_itemsets_report(spark, shop, "0.3").collect()}
    assert supports[f"frozenset({{'STATUS_{REFUNDED}'}})"] + supports[f"frozenset({{'STATUS_{PARTLY}'}})"] == pytest.approx(1)


def test_payment_tokens_merge_padded_spellings(spark, shop):
    got = {r["order_id"]: r["items"] for r in basket_jobs.payment_baskets(spark, shop).collect()}
    assert got[4] == ["hat", "snack", "支付方式_card"]
    assert got[2] == ["earphones", "phone", "支付方式_card"]


def test_multilevel_tokens_keep_leaf_named_like_parent(spark, shop):
    got = {r["order_id"]: r["items"] for r in basket_jobs.multilevel_baskets(spark, shop).collect()}
    assert got[6] == ["toy", "toy_toy"]
    levels = {r["token"]: r["level"] for r in basket_jobs.item_support(spark, shop).collect()}
    assert levels["toy"] == 1 and levels["toy_toy"] == 2


def test_calendar_series(spark, shop):
    assert as_dict(seasonal_jobs.monthly_trend(spark, shop), "year_month", "count") == {
        "2020-01": 2,
        "2020-02": 1,
        "2020-03": 1,
        "2020-04": 2,
        "2020-06": 2,
    }
    assert as_dict(seasonal_jobs.quarterly_stats(spark, shop), "year_quarter", "count") == {"2020Q1": 4, "2020Q2": 4}
    weekly = seasonal_jobs.weekly_density(spark, shop).collect()
    assert [(r["day_of_week"], r["count"]) for r in weekly] == [
        ("Friday", 1),
        ("Saturday", 1),
        ("Sunday", 1),
        ("Tuesday", 3),
        ("Wednesday", 2),
    ]


def test_growth_rates(spark, shop):
    q = as_dict(seasonal_jobs.category_quarter_counts(spark, shop), ("leaf", "year_quarter"), "orders")
    assert q[("hat", "2020Q1")] == 3 and q[("hat", "2020Q2")] == 2
    g = as_dict(seasonal_jobs.category_growth_all(spark, shop), "categories", "growth_rate")
    assert g["hat"] == pytest.approx((2 / 3 - 1) / 2)
    assert g["toy"] == 0.0
    top = seasonal_jobs.top_growth_categories(spark, shop).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert top[0]["growth_rate"] >= top[-1]["growth_rate"]


def test_current_status_and_history(spark, shop):
    cur = {r["order_id"]: r for r in status_jobs.current_order_status(spark, shop).collect()}
    assert cur[1]["status"] == REFUNDED and cur[1]["updates_applied"] == 2
    assert cur[4]["status"] == "已支付" and cur[4]["updates_applied"] == 2
    assert cur[2]["status"] == REFUNDED and cur[2]["status_changed_at"] is None
    assert 77 not in cur
    hist = status_jobs.order_status_history(spark, shop).collect()
    h4 = sorted((r for r in hist if r["order_id"] == 4), key=lambda r: r["seq"])
    assert [r["update_id"] for r in h4] == [1003, 1004]
    assert h4[0]["valid_to"] == h4[0]["valid_from"] and h4[1]["is_current"]


def test_quarantine_reasons(spark, shop):
    q = as_dict(quality_jobs.quarantine_orders(spark, shop), "order_id", "reason")
    assert q == {10: "missing_order_ts"}
    ql = as_dict(quality_jobs.quarantine_order_lines(spark, shop), ("order_id", "line_no"), "reason")
    assert ql == {
        (4, 3): "bad_quantity",
        (5, 3): "missing_product",
        (6, 2): "unknown_product",
        (99, 1): "unknown_order",
    }
    dq = as_dict(quality_jobs.data_quality_summary(spark, shop), ("table_name", "check_name"), "failing")
    assert dq[("shop_orders", "duplicate_copy")] == 1
    assert dq[("shop_orders", "padded_payment_method")] == 1
    assert dq[("shop_orders", "missing_payment_method")] == 1
    assert dq[("order_lines", "duplicate_copy")] == 1
    assert dq[("status_updates", "duplicate_copy")] == 1
    assert dq[("status_updates", "unknown_order")] == 1
    assert dq[("products", "missing_category")] == 1 and dq[("products", "unknown_category")] == 1


def test_tree_checks(spark, shop):
    got = {(r["entity"], r["id"], r["problem"]) for r in quality_jobs.validate_category_tree(spark, shop).collect()}
    assert got == {("product", 7, "no_category"), ("product", 8, "unknown_category")}
    closure = quality_jobs.taxonomy_ancestor_closure(spark, shop).collect()
    assert len(closure) == 4 + 2 * 5
