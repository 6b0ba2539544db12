"""Every job against its reference SQL, run in an embedded SQL engine over the
same tables: the small scale, the folder with odd rows (nulls, copies,
repeated keys) and, for a subset, the larger scale."""

import pytest
from compare import diff, duck, rows_of_spark, rows_of_sql

from tillroll.plans import (
    basket_jobs,
    basket_sql,
    customer_jobs,
    customer_sql,
    mining_jobs,
    mining_sql,
    quality_jobs,
    quality_sql,
    seasonal_jobs,
    seasonal_sql,
    status_jobs,
    status_sql,
)
from tillroll.streaming import incremental, streaming_sql
from tillroll.streaming import jobs as streaming_jobs

CASES = [
    (basket_jobs.order_items_flat, basket_sql.ORDER_ITEMS_FLAT_SQL),
    (basket_jobs.category_order_counts, basket_sql.CATEGORY_ORDER_COUNTS_SQL),
    (basket_jobs.leaf_baskets, basket_sql.LEAF_BASKETS_SQL),
    (basket_jobs.multilevel_baskets, basket_sql.MULTILEVEL_BASKETS_SQL),
    (basket_jobs.payment_baskets, basket_sql.PAYMENT_BASKETS_SQL),
    (basket_jobs.refund_baskets, basket_sql.REFUND_BASKETS_SQL),
    (basket_jobs.item_support, basket_sql.ITEM_SUPPORT_SQL),
    (basket_jobs.basket_size_distribution, basket_sql.BASKET_SIZE_DISTRIBUTION_SQL),
    (basket_jobs.basket_text_export, basket_sql.BASKET_TEXT_EXPORT_SQL),
    (mining_jobs.frequent_itemsets, mining_sql.FREQUENT_LEAF_SETS_SQL),
    (mining_jobs.category_itemsets_report, mining_sql.CATEGORY_ITEMSETS_REPORT_SQL),
    (mining_jobs.payment_category_itemsets_report, mining_sql.PAYMENT_CATEGORY_ITEMSETS_REPORT_SQL),
    (mining_jobs.refund_itemsets_report, mining_sql.REFUND_ITEMSETS_REPORT_SQL),
    (mining_jobs.parent_category_itemsets, mining_sql.PARENT_CATEGORY_ITEMSETS_SQL),
    (mining_jobs.association_rules_all, mining_sql.ASSOCIATION_RULES_ALL_SQL),
    (mining_jobs.refund_predictive_rules, mining_sql.REFUND_PREDICTIVE_RULES_SQL),
    (mining_jobs.leaf_pair_cooccurrence, mining_sql.LEAF_PAIR_COOCCURRENCE_SQL),
    (mining_jobs.payment_category_lift, mining_sql.PAYMENT_CATEGORY_LIFT_SQL),
    (mining_jobs.top_itemsets_per_size, mining_sql.TOP_ITEMSETS_PER_SIZE_SQL),
    (mining_jobs.yearly_pair_rule_drift, mining_sql.YEARLY_PAIR_RULE_DRIFT_SQL),
    (mining_jobs.quarterly_itemsets, mining_sql.QUARTERLY_ITEMSETS_SQL),
    (mining_jobs.basket_recommendations, mining_sql.BASKET_RECOMMENDATIONS_SQL),
    (seasonal_jobs.monthly_trend, seasonal_sql.MONTHLY_TREND_SQL),
    (seasonal_jobs.quarterly_stats, seasonal_sql.QUARTERLY_STATS_SQL),
    (seasonal_jobs.weekly_density, seasonal_sql.WEEKLY_DENSITY_SQL),
    (seasonal_jobs.order_calendar_keys, seasonal_sql.ORDER_CALENDAR_KEYS_SQL),
    (seasonal_jobs.category_month_counts, seasonal_sql.CATEGORY_MONTH_COUNTS_SQL),
    (seasonal_jobs.category_quarter_counts, seasonal_sql.CATEGORY_QUARTER_COUNTS_SQL),
    (seasonal_jobs.category_growth_all, seasonal_sql.CATEGORY_GROWTH_ALL_SQL),
    (seasonal_jobs.category_growth_compound, seasonal_sql.CATEGORY_GROWTH_COMPOUND_SQL),
    (seasonal_jobs.top_growth_categories, seasonal_sql.TOP_GROWTH_CATEGORIES_SQL),
    (seasonal_jobs.top_growth_parents, seasonal_sql.TOP_GROWTH_PARENTS_SQL),
    (seasonal_jobs.parent_monthly_trend, seasonal_sql.PARENT_MONTHLY_TREND_SQL),
    (seasonal_jobs.payment_method_monthly, seasonal_sql.PAYMENT_METHOD_MONTHLY_SQL),
    (seasonal_jobs.refund_rate_by_category, seasonal_sql.REFUND_RATE_BY_CATEGORY_SQL),
    (seasonal_jobs.refund_rate_by_payment_method, seasonal_sql.REFUND_RATE_BY_PAYMENT_METHOD_SQL),
    (seasonal_jobs.late_arrival_report, seasonal_sql.LATE_ARRIVAL_REPORT_SQL),
    (quality_jobs.ingest_orders, quality_sql.INGEST_ORDERS_SQL),
    (quality_jobs.quarantine_orders, quality_sql.QUARANTINE_ORDERS_SQL),
    (quality_jobs.ingest_order_lines, quality_sql.INGEST_ORDER_LINES_SQL),
    (quality_jobs.quarantine_order_lines, quality_sql.QUARANTINE_ORDER_LINES_SQL),
    (quality_jobs.data_quality_summary, quality_sql.DATA_QUALITY_SUMMARY_SQL),
    (quality_jobs.validate_category_tree, quality_sql.VALIDATE_CATEGORY_TREE_SQL),
    (quality_jobs.taxonomy_ancestor_closure, quality_sql.TAXONOMY_ANCESTOR_CLOSURE_SQL),
    (status_jobs.current_order_status, status_sql.CURRENT_ORDER_STATUS_SQL),
    (status_jobs.category_revenue, status_sql.CATEGORY_REVENUE_SQL),
    (customer_jobs.customer_cohort_retention, customer_sql.CUSTOMER_COHORT_RETENTION_SQL),
    (status_jobs.refund_maturity_curve, status_sql.REFUND_MATURITY_CURVE_SQL),
    (status_jobs.order_status_history, status_sql.ORDER_STATUS_HISTORY_SQL),
    (status_jobs.refund_itemsets_current_status, status_sql.REFUND_ITEMSETS_CURRENT_STATUS_SQL),
    (streaming_jobs.streaming_monthly_trend, streaming_sql.MONTHLY_TREND_SQL),
    (streaming_jobs.streaming_leaf_order_counts, streaming_sql.LEAF_ORDER_COUNTS_SQL),
    (streaming_jobs.streaming_status_upsert, streaming_sql.CURRENT_ORDER_STATUS_SQL),
    (streaming_jobs.streaming_late_orders, streaming_sql.LATE_ORDERS_PER_DAY_SQL),
    (streaming_jobs.streaming_category_quarter_counts, streaming_sql.CATEGORY_QUARTER_COUNTS_SQL),
    (incremental.incremental_orders_load, streaming_sql.INGEST_ORDERS_SQL),
    (incremental.incremental_pair_counts, streaming_sql.PAIR_COUNTS_WITH_TOTAL_SQL),
    (incremental.backfill_monthly_partitions, streaming_sql.MONTHLY_TREND_SQL),
]

IDS = [fn.__name__ for fn, _ in CASES]


def _check(spark, data_dir, fn, sql):
    expected = rows_of_sql(duck(data_dir), sql)
    got = rows_of_spark(fn(spark, data_dir))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_small_scale(spark, sf001, fn, sql):
    _check(spark, sf001, fn, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, fn, sql):
    _check(spark, odd, fn, sql)


LARGER = [
    (mining_jobs.frequent_itemsets, mining_sql.FREQUENT_LEAF_SETS_SQL),
    (mining_jobs.association_rules_all, mining_sql.ASSOCIATION_RULES_ALL_SQL),
    (seasonal_jobs.category_growth_all, seasonal_sql.CATEGORY_GROWTH_ALL_SQL),
    (quality_jobs.data_quality_summary, quality_sql.DATA_QUALITY_SUMMARY_SQL),
    (status_jobs.current_order_status, status_sql.CURRENT_ORDER_STATUS_SQL),
]


@pytest.mark.parametrize("fn,sql", LARGER, ids=[f.__name__ for f, _ in LARGER])
def test_larger_scale(spark, sf01, fn, sql):
    _check(spark, sf01, fn, sql)
