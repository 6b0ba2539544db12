"""Reference SQL of the customer jobs."""

from tillroll.plans.sql_common import COUNTED_LINES_CTE

ALSO_BOUGHT_PRODUCTS_SQL = f"""
WITH {COUNTED_LINES_CTE},
op AS (SELECT DISTINCT order_id, product_id FROM counted),
sold AS (SELECT product_id, count(*)::HUGEINT AS n FROM op GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS common_orders
    FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 3
),
-- c*c/n is compared as whole part, then 18 digits after the point.
keyed AS (
    SELECT p.*, s.n AS own, c.n AS other, common_orders::HUGEINT * common_orders AS sq
    FROM pairs p JOIN sold s USING (product_id) JOIN sold c ON c.product_id = p.companion_id
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY sq // other DESC, (sq % other) * 1000000000000000000 // other DESC, companion_id
    ) AS rank FROM keyed
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, common_orders, common_orders / sqrt(own * other) AS similarity
FROM ranked WHERE rank <= 10"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (
    SELECT DISTINCT customer_id, year(order_ts) * 4 + quarter(order_ts) - 1 AS q
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_ts >= TIMESTAMP '2000-01-01'
),
won AS (SELECT customer_id, min(q) AS c FROM o GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS customers FROM won GROUP BY c),
grid AS (SELECT c, customers, unnest(range(c, (SELECT max(q) FROM o) + 1)) AS q FROM sizes)
SELECT (c // 4) || 'Q' || (c % 4 + 1) AS cohort, CAST(g.q - c AS INTEGER) AS quarters_since, customers,
       count(o.customer_id) AS active, count(o.customer_id) / customers AS retention
FROM grid g LEFT JOIN (SELECT won.c, o.* FROM o JOIN won USING (customer_id)) o USING (c, q)
GROUP BY c, g.q, customers"""

SQL = {"also_bought_products": ALSO_BOUGHT_PRODUCTS_SQL, "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL}
