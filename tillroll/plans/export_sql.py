"""Reference SQL of the export jobs."""

from tillroll.plans.sql_common import COUNTED_LINES_CTE

ORDER_LINES_CSV_EXPORT_SQL = f"""
WITH {COUNTED_LINES_CTE},
priced AS (SELECT DISTINCT order_id, line_no, unit_price FROM order_lines WHERE quantity > 0 AND product_id IS NOT NULL)
SELECT coalesce(strftime(order_ts, '%Y-%m'), 'unknown') AS year_month, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unit_price) AS amount
FROM counted JOIN priced USING (order_id, line_no) GROUP BY 1"""

SQL = {"order_lines_csv_export": ORDER_LINES_CSV_EXPORT_SQL}
