"""Reference SQL of the line and basket jobs (see ``basket_jobs``)."""

from tillroll.plans.sql_common import (
    COUNTED_LINES_CTE,
    LEAF_BASKETS_CTE,
    clean_method_sql,
    frozenset_sql,
    joined_sql,
)

ORDER_ITEMS_FLAT_SQL = f"""
WITH {COUNTED_LINES_CTE}
SELECT order_id, line_no, product_id, leaf, parent FROM counted"""

CATEGORY_ORDER_COUNTS_SQL = f"""
WITH {COUNTED_LINES_CTE}
SELECT leaf, parent, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS units
FROM counted GROUP BY leaf, parent"""

LEAF_BASKETS_SQL = f"""
WITH {LEAF_BASKETS_CTE}
SELECT order_id, items, CAST(len(items) AS INTEGER) AS size FROM leaf_b"""

MULTILEVEL_BASKETS_SQL = f"""
WITH {COUNTED_LINES_CTE}
SELECT order_id, list_sort(list_distinct(list(parent) || list(parent || '_' || leaf))) AS items
FROM counted GROUP BY order_id"""

PAYMENT_BASKETS_SQL = f"""
WITH {COUNTED_LINES_CTE}
SELECT order_id,
       list_sort(list_distinct(list(leaf) || list('支付方式_' || {clean_method_sql("payment_method")}))) AS items
FROM counted GROUP BY order_id"""

REFUND_BASKETS_SQL = f"""
WITH {COUNTED_LINES_CTE}
SELECT order_id, list_sort(list_distinct(list(leaf) || list('STATUS_' || payment_status))) AS items
FROM counted WHERE payment_status IN ('已退款', '部分退款') GROUP BY order_id"""

ITEM_SUPPORT_SQL = f"""
WITH {COUNTED_LINES_CTE},
tok AS (
    SELECT DISTINCT order_id, parent AS token, 1 AS level FROM counted WHERE parent IS NOT NULL
    UNION SELECT DISTINCT order_id, parent || '_' || leaf, 2 FROM counted WHERE parent IS NOT NULL
),
nb AS (SELECT count(DISTINCT order_id) AS n FROM counted)
SELECT token, CAST(level AS INTEGER) AS level, count(*) AS freq, count(*) / (SELECT n FROM nb) AS support
FROM tok GROUP BY token, level"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {LEAF_BASKETS_CTE}
SELECT CAST(len(items) AS INTEGER) AS size, count(*) AS baskets,
       count(*) / sum(count(*)) OVER () AS share
FROM leaf_b GROUP BY 1"""

BASKET_TEXT_EXPORT_SQL = f"""
WITH {LEAF_BASKETS_CTE}
SELECT order_id, {joined_sql("items")} AS joined, {frozenset_sql("items")} AS frozenset FROM leaf_b"""

SQL = {
    "order_items_flat": ORDER_ITEMS_FLAT_SQL,
    "category_order_counts": CATEGORY_ORDER_COUNTS_SQL,
    "leaf_baskets": LEAF_BASKETS_SQL,
    "multilevel_baskets": MULTILEVEL_BASKETS_SQL,
    "payment_baskets": PAYMENT_BASKETS_SQL,
    "refund_baskets": REFUND_BASKETS_SQL,
    "item_support": ITEM_SUPPORT_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "basket_text_export": BASKET_TEXT_EXPORT_SQL,
}
