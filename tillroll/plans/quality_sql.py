"""Reference SQL of the ingestion, validation and taxonomy jobs."""

from tillroll.plans.sql_common import clean_method_sql

_VALIDATED_ORDERS = """
vo AS (
    SELECT order_id, any_value(customer_id) AS customer_id, any_value(order_ts) AS order_ts,
           any_value(payment_method) AS payment_method, any_value(payment_status) AS payment_status,
           any_value(channel) AS channel, any_value(pay_amount) AS pay_amount, any_value(remark) AS remark,
           any_value(ingested_at) AS ingested_at, count(*) AS copies
    FROM shop_orders GROUP BY order_id
),
vr AS (
    SELECT *, CASE WHEN order_ts IS NULL THEN 'missing_order_ts'
                   WHEN order_ts < TIMESTAMP '2000-01-01 00:00:00' THEN 'order_ts_before_2000'
                   WHEN payment_status IS NULL OR payment_status NOT IN ('已支付', '待支付', '已取消', '已退款', '部分退款')
                        THEN 'unknown_status' END AS reason
    FROM vo
)"""

INGEST_ORDERS_SQL = f"""
WITH {_VALIDATED_ORDERS}
SELECT order_id, customer_id, order_ts, {clean_method_sql("payment_method")} AS payment_method, payment_status,
       channel, pay_amount, remark, ingested_at
FROM vr WHERE reason IS NULL"""

QUARANTINE_ORDERS_SQL = f"""
WITH {_VALIDATED_ORDERS}
SELECT order_id, reason, copies FROM vr WHERE reason IS NOT NULL"""

_VALIDATED_LINES = _VALIDATED_ORDERS + """,
ln AS (SELECT DISTINCT order_id, line_no, product_id, quantity, unit_price FROM order_lines),
vl AS (
    SELECT ln.*, CASE WHEN vr.order_id IS NULL THEN 'unknown_order'
                      WHEN vr.reason IS NOT NULL THEN 'rejected_order'
                      WHEN ln.product_id IS NULL THEN 'missing_product'
                      WHEN p.product_id IS NULL THEN 'unknown_product'
                      WHEN ln.quantity <= 0 THEN 'bad_quantity' END AS reason
    FROM ln LEFT JOIN vr ON vr.order_id = ln.order_id
    LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = ln.product_id
)"""

INGEST_ORDER_LINES_SQL = f"""
WITH {_VALIDATED_LINES}
SELECT order_id, line_no, product_id, quantity, unit_price FROM vl WHERE reason IS NULL"""

QUARANTINE_ORDER_LINES_SQL = f"""
WITH {_VALIDATED_LINES}
SELECT order_id, line_no, reason FROM vl WHERE reason IS NOT NULL"""

DATA_QUALITY_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
o AS (
    SELECT count(*) AS n, count(*) - count(DISTINCT order_id) AS dup,
           count(*) FILTER (WHERE order_ts IS NULL) AS missing_ts,
           count(*) FILTER (WHERE order_ts < TIMESTAMP '2000-01-01 00:00:00') AS early,
           count(*) FILTER (WHERE payment_method IS NULL OR trim(payment_method, ' ') = '') AS missing_pm,
           count(*) FILTER (WHERE trim(payment_method, ' ') <> payment_method) AS padded,
           count(*) FILTER (WHERE payment_status IS NULL) AS missing_status
    FROM shop_orders
),
l AS (
    SELECT count(*) AS n, count(*) - count(DISTINCT (l.order_id, l.line_no)) AS dup,
           count(*) FILTER (WHERE ids.order_id IS NULL) AS unknown_order,
           count(*) FILTER (WHERE l.product_id IS NULL) AS missing_product,
           count(*) FILTER (WHERE l.product_id IS NOT NULL AND p.product_id IS NULL) AS unknown_product,
           count(*) FILTER (WHERE l.quantity <= 0) AS bad_quantity
    FROM order_lines l LEFT JOIN ids ON ids.order_id = l.order_id
    LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = l.product_id
),
u AS (
    SELECT count(*) AS n, count(*) - count(DISTINCT update_id) AS dup,
           count(*) FILTER (WHERE ids.order_id IS NULL) AS unknown_order,
           count(*) FILTER (WHERE received_at > changed_at + INTERVAL 1 DAY) AS late
    FROM status_updates s LEFT JOIN ids ON ids.order_id = s.order_id
),
p AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE p.category_id IS NULL) AS missing_cat,
           count(*) FILTER (WHERE p.category_id IS NOT NULL AND t.category_id IS NULL) AS unknown_cat
    FROM products p LEFT JOIN (SELECT DISTINCT category_id FROM category_tree) t ON t.category_id = p.category_id
)
SELECT 'shop_orders' AS table_name, 'duplicate_copy' AS check_name, dup AS failing, n AS rows_total FROM o
UNION ALL SELECT 'shop_orders', 'missing_order_ts', missing_ts, n FROM o
UNION ALL SELECT 'shop_orders', 'order_ts_before_2000', early, n FROM o
UNION ALL SELECT 'shop_orders', 'missing_payment_method', missing_pm, n FROM o
UNION ALL SELECT 'shop_orders', 'padded_payment_method', padded, n FROM o
UNION ALL SELECT 'shop_orders', 'missing_status', missing_status, n FROM o
UNION ALL SELECT 'order_lines', 'duplicate_copy', dup, n FROM l
UNION ALL SELECT 'order_lines', 'unknown_order', unknown_order, n FROM l
UNION ALL SELECT 'order_lines', 'missing_product', missing_product, n FROM l
UNION ALL SELECT 'order_lines', 'unknown_product', unknown_product, n FROM l
UNION ALL SELECT 'order_lines', 'bad_quantity', bad_quantity, n FROM l
UNION ALL SELECT 'status_updates', 'duplicate_copy', dup, n FROM u
UNION ALL SELECT 'status_updates', 'unknown_order', unknown_order, n FROM u
UNION ALL SELECT 'status_updates', 'late_arrival', late, n FROM u
UNION ALL SELECT 'products', 'missing_category', missing_cat, n FROM p
UNION ALL SELECT 'products', 'unknown_category', unknown_cat, n FROM p"""

VALIDATE_CATEGORY_TREE_SQL = """
WITH t AS (
    SELECT c.category_id, c.level, c.parent_id, par.level AS parent_level,
           count(*) OVER (PARTITION BY c.level, c.category_name) AS same_name
    FROM category_tree c LEFT JOIN category_tree par ON par.category_id = c.parent_id
),
cat AS (
    SELECT 'category' AS entity, category_id AS id, 'bad_level' AS problem FROM t WHERE level IS NULL OR level NOT IN (1, 2)
    UNION SELECT 'category', category_id, 'parent_on_root' FROM t WHERE level = 1 AND parent_id IS NOT NULL
    UNION SELECT 'category', category_id, 'missing_parent' FROM t WHERE level = 2 AND parent_level IS NULL
    UNION SELECT 'category', category_id, 'parent_not_root' FROM t WHERE level = 2 AND parent_level <> 1
    UNION SELECT 'category', category_id, 'duplicate_name' FROM t WHERE same_name > 1
),
pr AS (
    SELECT p.product_id, p.category_id, c.level FROM products p
    LEFT JOIN category_tree c ON c.category_id = p.category_id
)
SELECT * FROM cat
UNION SELECT 'product', product_id, 'no_category' FROM pr WHERE category_id IS NULL
UNION SELECT 'product', product_id, 'unknown_category' FROM pr WHERE category_id IS NOT NULL AND level IS NULL
UNION SELECT 'product', product_id, 'not_leaf' FROM pr WHERE level = 1"""

TAXONOMY_ANCESTOR_CLOSURE_SQL = """
WITH RECURSIVE walk(category_id, ancestor_id, distance, path) AS (
    SELECT category_id, category_id, 0, [category_id] FROM category_tree
    UNION ALL
    SELECT w.category_id, c.parent_id, w.distance + 1, w.path || [c.parent_id]
    FROM walk w JOIN category_tree c ON c.category_id = w.ancestor_id
    WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
      AND c.parent_id IN (SELECT category_id FROM category_tree)
)
SELECT w.category_id, w.ancestor_id, CAST(w.distance AS INTEGER) AS distance, a.category_name AS ancestor_name
FROM walk w JOIN category_tree a ON a.category_id = w.ancestor_id"""

SQL = {
    "ingest_orders": INGEST_ORDERS_SQL,
    "quarantine_orders": QUARANTINE_ORDERS_SQL,
    "ingest_order_lines": INGEST_ORDER_LINES_SQL,
    "quarantine_order_lines": QUARANTINE_ORDER_LINES_SQL,
    "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
    "validate_category_tree": VALIDATE_CATEGORY_TREE_SQL,
    "taxonomy_ancestor_closure": TAXONOMY_ANCESTOR_CLOSURE_SQL,
}
