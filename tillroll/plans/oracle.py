"""All reference SQL by query name."""

from tillroll.plans import basket_sql, customer_sql, export_sql, mining_sql, quality_sql, seasonal_sql, status_sql
from tillroll.streaming import streaming_sql


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for mod in (basket_sql, customer_sql, export_sql, mining_sql, seasonal_sql, quality_sql, status_sql, streaming_sql):
        out.update(mod.SQL)
    return out
