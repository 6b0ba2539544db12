"""Reference SQL of the order-status jobs."""

from tillroll.plans.sql_common import COUNTED_LINES_CTE, frequent_sets_sql, frozenset_sql

_EVENTS = """
ev AS (
    SELECT DISTINCT s.update_id, s.order_id, s.status, s.changed_at FROM status_updates s
    WHERE s.order_id IN (SELECT order_id FROM shop_orders)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) AS r,
           count(*) OVER (PARTITION BY order_id) AS n
    FROM ev
),
cur AS (
    SELECT o.order_id, coalesce(r.status, o.payment_status) AS status, r.changed_at AS status_changed_at,
           CAST(coalesce(r.n, 0) AS INTEGER) AS updates_applied
    FROM (SELECT DISTINCT order_id, payment_status FROM shop_orders) o
    LEFT JOIN ranked r ON r.order_id = o.order_id AND r.r = 1
)"""

CURRENT_ORDER_STATUS_SQL = f"""
WITH {_EVENTS}
SELECT * FROM cur"""

ORDER_STATUS_HISTORY_SQL = """
WITH ev AS (
    SELECT DISTINCT s.update_id, s.order_id, s.status, s.changed_at FROM status_updates s
    WHERE s.order_id IN (SELECT order_id FROM shop_orders)
)
SELECT order_id, update_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS INTEGER) AS seq,
       status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS valid_to,
       lead(update_id) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) IS NULL AS is_current
FROM ev"""

_CURRENT_REFUND_CTE = _EVENTS + "," + COUNTED_LINES_CTE + """,
cur_b AS (
    SELECT c.order_id, list_sort(list_distinct(list(c.leaf) || list('STATUS_' || s.status))) AS items
    FROM counted c JOIN cur s ON s.order_id = c.order_id
    WHERE s.status IN ('已退款', '部分退款') GROUP BY c.order_id
)"""

REFUND_ITEMSETS_CURRENT_STATUS_SQL = f"""
SELECT {frozenset_sql("items")} AS itemsets, freq, support
FROM ({frequent_sets_sql(_CURRENT_REFUND_CTE, "cur_b", "0.005")})"""

REFUND_MATURITY_CURVE_SQL = """
WITH aged AS (
    SELECT DISTINCT order_id, order_ts, age_days, order_ts + to_days(age_days) AS due
    FROM shop_orders, (VALUES (7), (30), (90)) a(age_days)
    WHERE order_ts >= TIMESTAMP '2000-01-01'
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM status_updates s
        WHERE s.order_id = aged.order_id AND s.status IN ('已退款', '部分退款') AND s.changed_at <= aged.due
    ) AS refunded
    FROM aged WHERE due <= (SELECT max(changed_at) FROM status_updates)
)
SELECT year(order_ts) || 'Q' || quarter(order_ts) AS year_quarter, age_days, count(*) AS orders,
       count(*) FILTER (refunded) AS refunded, count(*) FILTER (refunded) / count(*) AS refund_rate
FROM judged GROUP BY ALL"""

CATEGORY_REVENUE_SQL = f"""
WITH {_EVENTS},
taken AS (
    SELECT DISTINCT o.order_id, strftime(o.order_ts, '%Y-%m') AS year_month, o.pay_amount, c.status
    FROM shop_orders o JOIN cur c USING (order_id)
    WHERE o.order_ts >= TIMESTAMP '2000-01-01' AND c.status IN ('已支付', '部分退款')
),
line AS (
    SELECT DISTINCT l.order_id, l.line_no, leaf.category_name AS leaf, l.quantity * l.unit_price AS worth
    FROM order_lines l LEFT JOIN products p USING (product_id)
    LEFT JOIN category_tree leaf ON leaf.category_id = p.category_id AND leaf.level = 2
    WHERE l.quantity > 0
),
total AS (SELECT order_id, sum(worth) AS total FROM line GROUP BY order_id HAVING sum(worth) <> 0),
share AS (
    SELECT leaf, year_month, status, pay_amount * worth / total AS share
    FROM taken JOIN total USING (order_id) JOIN line USING (order_id)
    UNION ALL
    SELECT NULL, year_month, status, pay_amount FROM taken WHERE order_id NOT IN (SELECT order_id FROM total)
)
SELECT leaf, year_month, coalesce(sum(share) FILTER (status = '已支付'), 0) AS revenue,
       coalesce(sum(share) FILTER (status = '部分退款'), 0) AS partly_refunded
FROM share GROUP BY leaf, year_month"""

SQL = {
    "category_revenue": CATEGORY_REVENUE_SQL,
    "refund_maturity_curve": REFUND_MATURITY_CURVE_SQL,
    "current_order_status": CURRENT_ORDER_STATUS_SQL,
    "order_status_history": ORDER_STATUS_HISTORY_SQL,
    "refund_itemsets_current_status": REFUND_ITEMSETS_CURRENT_STATUS_SQL,
}
