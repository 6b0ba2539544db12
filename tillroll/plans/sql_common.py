"""Shared SQL building blocks of the reference queries.

The reference queries state each job's result in plain SQL over the raw
tables (registered as views under their own names), independently of the
Spark plans; the tests run them in an embedded SQL engine and compare.
"""

from __future__ import annotations

from fractions import Fraction

# Counted lines: distinct (order_id, line_no) rows of known orders and known
# products whose category is a leaf, with positive quantity.
COUNTED_LINES_CTE = """
leaf_dim AS (
    SELECT c.category_id AS leaf_id, c.category_name AS leaf, p.category_name AS parent
    FROM category_tree c LEFT JOIN category_tree p ON p.category_id = c.parent_id
    WHERE c.level = 2
),
order_dim AS (
    SELECT DISTINCT order_id, order_ts, payment_method, payment_status, channel, ingested_at FROM shop_orders
),
raw_lines AS (
    SELECT DISTINCT order_id, line_no, product_id, quantity
    FROM order_lines WHERE quantity > 0 AND product_id IS NOT NULL
),
counted AS (
    SELECT l.order_id, l.line_no, l.product_id, l.quantity, d.leaf, d.parent,
           o.order_ts, o.payment_method, o.payment_status
    FROM raw_lines l
    JOIN products p ON p.product_id = l.product_id
    JOIN leaf_dim d ON d.leaf_id = p.category_id
    JOIN order_dim o ON o.order_id = l.order_id
)"""

LEAF_BASKETS_CTE = COUNTED_LINES_CTE + """,
leaf_b AS (
    SELECT order_id, list_sort(list_distinct(list(leaf))) AS items FROM counted GROUP BY order_id
)"""

DISTINCT_ORDERS_CTE = """
ord AS (SELECT DISTINCT order_id, order_ts, payment_method, payment_status, ingested_at FROM shop_orders)"""


def clean_method_sql(col: str) -> str:
    return f"nullif(trim({col}, ' '), '')"


def joined_sql(items: str) -> str:
    return f"array_to_string(list_sort({items}), ', ')"


def frozenset_sql(items: str) -> str:
    member = "'''' || replace(replace(x, '\\', '\\\\'), '''', '\\''') || ''''"
    return f"'frozenset({{' || array_to_string(list_transform(list_sort({items}), lambda x: {member}), ', ') || '}})'"


def frequent_sets_sql(ctes: str, baskets: str, min_support: str) -> str:
    """SQL listing ``items, size, freq, support`` of every set held by at
    least ``min_support`` of the baskets in relation ``baskets(items)``.

    Sets grow one larger member at a time and are kept while frequent, which
    enumerates each frequent set once; counts come from a containment test
    against every basket.
    """
    f = Fraction(min_support)
    return f"""
WITH RECURSIVE {ctes},
bk AS (SELECT items FROM {baskets}),
nb AS (SELECT count(*) AS n FROM bk),
singles AS (
    SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM bk) GROUP BY item
    HAVING count(*) * {f.denominator} >= (SELECT n FROM nb) * {f.numerator}
),
sets(items, last_item, freq) AS (
    SELECT [item], item, freq FROM singles
    UNION ALL
    SELECT s.items || [x.item], x.item,
           (SELECT count(*) FROM bk WHERE list_has_all(bk.items, s.items || [x.item]))
    FROM sets s JOIN singles x ON x.item > s.last_item
    WHERE (SELECT count(*) FROM bk WHERE list_has_all(bk.items, s.items || [x.item])) * {f.denominator}
          >= (SELECT n FROM nb) * {f.numerator}
)
SELECT items, CAST(len(items) AS INTEGER) AS size, freq, freq / (SELECT n FROM nb) AS support FROM sets"""
