"""Reference SQL of the calendar reports (see ``seasonal_jobs``)."""

from tillroll.plans.sql_common import COUNTED_LINES_CTE, DISTINCT_ORDERS_CTE, clean_method_sql

MONTHLY_TREND_SQL = f"""
WITH {DISTINCT_ORDERS_CTE}
SELECT strftime(order_ts, '%Y-%m') AS year_month, count(*) AS count
FROM ord WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

QUARTERLY_STATS_SQL = f"""
WITH {DISTINCT_ORDERS_CTE}
SELECT strftime(order_ts, '%Y') || 'Q' || quarter(order_ts) AS year_quarter, count(*) AS count
FROM ord WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

WEEKLY_DENSITY_SQL = f"""
WITH {DISTINCT_ORDERS_CTE}
SELECT dayname(order_ts) AS day_of_week, count(*) AS count
FROM ord WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

ORDER_CALENDAR_KEYS_SQL = f"""
WITH {DISTINCT_ORDERS_CTE}
SELECT order_id, CAST(order_ts AS DATE) AS order_date, strftime(order_ts, '%Y-%m') AS year_month,
       strftime(order_ts, '%Y') || 'Q' || quarter(order_ts) AS year_quarter, dayname(order_ts) AS day_of_week
FROM ord WHERE order_ts IS NOT NULL"""

_DATED = "order_ts IS NOT NULL AND order_ts >= TIMESTAMP '2000-01-01 00:00:00'"

CATEGORY_MONTH_COUNTS_SQL = f"""
WITH {COUNTED_LINES_CTE}
SELECT leaf, strftime(order_ts, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders
FROM counted WHERE {_DATED} GROUP BY 1, 2"""

CATEGORY_SEASONAL_INDEX_SQL = f"""
WITH c AS (
    SELECT leaf, CAST(year_month[1:4] AS INTEGER) AS y, CAST(year_month[6:7] AS INTEGER) AS m, orders FROM ({CATEGORY_MONTH_COUNTS_SQL})
),
full_years AS (SELECT y FROM c GROUP BY y HAVING count(DISTINCT m) = 12),
totals AS (SELECT leaf, y, sum(orders) AS n FROM c JOIN full_years USING (y) GROUP BY leaf, y),
grid AS (SELECT * FROM totals, range(1, 13) t(m))
SELECT leaf, CAST(m AS INTEGER) AS month_of_year, avg(coalesce(orders, 0) / (n / 12)) AS seasonal_index, CAST(count(*) AS INTEGER) AS years
FROM grid LEFT JOIN c USING (leaf, y, m) GROUP BY leaf, m"""

CATEGORY_QUARTER_COUNTS_SQL = f"""
WITH {COUNTED_LINES_CTE}
SELECT leaf, strftime(order_ts, '%Y') || 'Q' || quarter(order_ts) AS year_quarter, count(DISTINCT order_id) AS orders
FROM counted WHERE {_DATED} GROUP BY 1, 2"""

_QUARTER_GROWTH = """
q AS (
    SELECT {cat} AS cat, strftime(order_ts, '%Y') || 'Q' || quarter(order_ts) AS yq, count(DISTINCT order_id) AS x
    FROM counted WHERE order_ts IS NOT NULL AND order_ts >= TIMESTAMP '2000-01-01 00:00:00' GROUP BY 1, 2
),
steps AS (
    SELECT cat, coalesce(x / lag(x) OVER (PARTITION BY cat ORDER BY yq) - 1, 0.0) AS step FROM q
),
growth AS (SELECT cat, sum(step) / count(*) AS growth_rate, count(*) AS n FROM steps GROUP BY cat)"""

CATEGORY_GROWTH_ALL_SQL = f"""
WITH {COUNTED_LINES_CTE}, {_QUARTER_GROWTH.format(cat="leaf")}
SELECT cat AS categories, growth_rate, CAST(n AS INTEGER) AS quarters FROM growth"""

TOP_GROWTH_CATEGORIES_SQL = f"""
WITH {COUNTED_LINES_CTE}, {_QUARTER_GROWTH.format(cat="leaf")}
SELECT CAST(row_number() OVER (ORDER BY growth_rate DESC, cat) AS INTEGER) AS rank, cat AS categories, growth_rate
FROM growth ORDER BY growth_rate DESC, cat LIMIT 5"""

TOP_GROWTH_PARENTS_SQL = f"""
WITH {COUNTED_LINES_CTE}, {_QUARTER_GROWTH.format(cat="parent")}
SELECT CAST(row_number() OVER (ORDER BY growth_rate DESC, cat) AS INTEGER) AS rank, cat AS categories, growth_rate
FROM growth WHERE cat IS NOT NULL ORDER BY growth_rate DESC, cat LIMIT 5"""

CATEGORY_GROWTH_COMPOUND_SQL = f"""
WITH {COUNTED_LINES_CTE},
m AS (
    SELECT leaf, strftime(order_ts, '%Y-%m') AS ym, count(DISTINCT order_id) AS x
    FROM counted WHERE {_DATED} GROUP BY 1, 2
),
ends AS (
    SELECT leaf, min(ym) AS first_month, max(ym) AS last_month,
           arg_min(x, ym) AS first_x, arg_max(x, ym) AS last_x FROM m GROUP BY leaf
),
spans AS (
    SELECT *, (CAST(substr(last_month, 1, 4) AS INTEGER) * 12 + CAST(substr(last_month, 6, 2) AS INTEGER))
            - (CAST(substr(first_month, 1, 4) AS INTEGER) * 12 + CAST(substr(first_month, 6, 2) AS INTEGER)) AS n
    FROM ends
)
SELECT leaf AS categories,
       CASE WHEN n = 0 THEN 0.0 ELSE pow(last_x / first_x, 1.0 / n) - 1 END AS growth_rate,
       first_month, last_month
FROM spans"""

PARENT_MONTHLY_TREND_SQL = f"""
WITH {COUNTED_LINES_CTE}
SELECT parent, strftime(order_ts, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders
FROM counted WHERE order_ts IS NOT NULL AND parent IS NOT NULL GROUP BY 1, 2"""

PAYMENT_METHOD_MONTHLY_SQL = f"""
WITH {DISTINCT_ORDERS_CTE},
c AS (
    SELECT strftime(order_ts, '%Y-%m') AS year_month, {clean_method_sql("payment_method")} AS payment_method,
           count(*) AS orders
    FROM ord WHERE order_ts IS NOT NULL GROUP BY 1, 2
)
SELECT year_month, payment_method, orders, orders / sum(orders) OVER (PARTITION BY year_month) AS share FROM c"""

REFUND_RATE_BY_CATEGORY_SQL = f"""
WITH {COUNTED_LINES_CTE},
po AS (SELECT DISTINCT order_id, leaf, payment_status FROM counted)
SELECT leaf, count(*) AS orders,
       count(*) FILTER (WHERE payment_status = '已退款') AS refunded,
       count(*) FILTER (WHERE payment_status = '部分退款') AS partly_refunded,
       (count(*) FILTER (WHERE payment_status = '已退款') + count(*) FILTER (WHERE payment_status = '部分退款'))
           / count(*) AS refund_rate
FROM po GROUP BY leaf"""

REFUND_RATE_BY_PAYMENT_METHOD_SQL = f"""
WITH {DISTINCT_ORDERS_CTE}
SELECT {clean_method_sql("payment_method")} AS payment_method, count(*) AS orders,
       count(*) FILTER (WHERE payment_status = '已退款') AS refunded,
       count(*) FILTER (WHERE payment_status = '部分退款') AS partly_refunded,
       (count(*) FILTER (WHERE payment_status = '已退款') + count(*) FILTER (WHERE payment_status = '部分退款'))
           / count(*) AS refund_rate
FROM ord GROUP BY 1"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {DISTINCT_ORDERS_CTE},
d AS (
    SELECT strftime(order_ts, '%Y-%m') AS year_month, epoch_us(ingested_at) - epoch_us(order_ts) AS delay_us
    FROM ord WHERE order_ts IS NOT NULL
)
SELECT year_month, count(*) AS orders, count(*) FILTER (WHERE delay_us > 86400000000) AS late,
       count(*) FILTER (WHERE delay_us > 86400000000) / count(*) AS late_share,
       max(delay_us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1"""

SQL = {
    "monthly_trend": MONTHLY_TREND_SQL,
    "quarterly_stats": QUARTERLY_STATS_SQL,
    "weekly_density": WEEKLY_DENSITY_SQL,
    "order_calendar_keys": ORDER_CALENDAR_KEYS_SQL,
    "category_month_counts": CATEGORY_MONTH_COUNTS_SQL,
    "category_seasonal_index": CATEGORY_SEASONAL_INDEX_SQL,
    "category_quarter_counts": CATEGORY_QUARTER_COUNTS_SQL,
    "category_growth_all": CATEGORY_GROWTH_ALL_SQL,
    "category_growth_compound": CATEGORY_GROWTH_COMPOUND_SQL,
    "top_growth_categories": TOP_GROWTH_CATEGORIES_SQL,
    "top_growth_parents": TOP_GROWTH_PARENTS_SQL,
    "parent_monthly_trend": PARENT_MONTHLY_TREND_SQL,
    "payment_method_monthly": PAYMENT_METHOD_MONTHLY_SQL,
    "refund_rate_by_category": REFUND_RATE_BY_CATEGORY_SQL,
    "refund_rate_by_payment_method": REFUND_RATE_BY_PAYMENT_METHOD_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
}
