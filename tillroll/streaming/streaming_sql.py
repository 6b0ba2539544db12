"""Reference SQL of the streaming and incremental jobs: once their input is
consumed they must equal these batch results."""

from tillroll.plans.basket_sql import CATEGORY_ORDER_COUNTS_SQL
from tillroll.plans.mining_sql import LEAF_PAIR_COOCCURRENCE_SQL
from tillroll.plans.quality_sql import INGEST_ORDERS_SQL
from tillroll.plans.seasonal_sql import CATEGORY_QUARTER_COUNTS_SQL, MONTHLY_TREND_SQL
from tillroll.plans.sql_common import LEAF_BASKETS_CTE
from tillroll.plans.status_sql import CURRENT_ORDER_STATUS_SQL

LEAF_ORDER_COUNTS_SQL = f"SELECT leaf, orders FROM ({CATEGORY_ORDER_COUNTS_SQL})"

LATE_ORDERS_PER_DAY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_ts, ingested_at FROM shop_orders WHERE order_ts IS NOT NULL)
SELECT CAST(order_ts AS DATE) AS order_date,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(order_ts) <= 172800000000) AS on_time,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(order_ts) > 172800000000) AS late
FROM o GROUP BY 1"""

PAIR_COUNTS_WITH_TOTAL_SQL = f"""
WITH {LEAF_BASKETS_CTE}
SELECT p.leaf_a, p.leaf_b, p.freq, (SELECT count(*) FROM leaf_b) AS n_baskets
FROM ({LEAF_PAIR_COOCCURRENCE_SQL}) p"""

SQL = {
    "streaming_monthly_trend": MONTHLY_TREND_SQL,
    "streaming_leaf_order_counts": LEAF_ORDER_COUNTS_SQL,
    "streaming_status_upsert": CURRENT_ORDER_STATUS_SQL,
    "streaming_late_orders": LATE_ORDERS_PER_DAY_SQL,
    "streaming_category_quarter_counts": CATEGORY_QUARTER_COUNTS_SQL,
    "incremental_orders_load": INGEST_ORDERS_SQL,
    "incremental_pair_counts": PAIR_COUNTS_WITH_TOTAL_SQL,
    "backfill_monthly_partitions": MONTHLY_TREND_SQL,
}
