"""Calendar series, per-category period counts, growth rates and top-k.

Order-level series count distinct orders: headers are de-duplicated on
``order_id`` (one shuffle), then each series is a partial-then-final
aggregation over a handful of labels. Category series count distinct orders per
(category, period) over counted lines that are already partitioned on
``order_id``, so the distinct step needs no further shuffle and only the small
per-label partial counts cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    day_of_week,
    month_index,
    quarter_index,
    year_month,
    year_quarter,
)

PERIODS = {
    "month": ("year_month", year_month),
    "quarter": ("year_quarter", year_quarter),
    "weekday": ("day_of_week", day_of_week),
}


def calendar_keys(orders: DataFrame, ts_col: str = "order_ts") -> DataFrame:
    """Add ``order_date, year_month, year_quarter, day_of_week`` from a wall-clock time."""
    t = F.col(ts_col)
    return orders.select(
        "*",
        F.to_date(t).alias("order_date"),
        year_month(t).alias("year_month"),
        year_quarter(t).alias("year_quarter"),
        day_of_week(t).alias("day_of_week"),
    )


def orders_per_period(orders: DataFrame, period: str, ts_col: str = "order_ts") -> DataFrame:
    """``<label>, count`` of distinct orders per period; NULL times left out.

    ``orders`` must already hold one row per order.
    """
    label, fn = PERIODS[period]
    return (
        orders.where(F.col(ts_col).isNotNull())
        .groupBy(fn(ts_col).alias(label))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(label)
    )


def category_period_counts(lines: DataFrame, period: str, category_col: str = "leaf", ts_col: str = "order_ts") -> DataFrame:
    """``<category>, <label>, orders``: distinct orders per category and period.

    ``lines`` are counted lines with ``order_ts``, partitioned on ``order_id``.
    """
    label, fn = PERIODS[period]
    per_order = lines.select("order_id", category_col, fn(ts_col).alias(label)).distinct()
    return per_order.groupBy(category_col, label).agg(F.count(F.lit(1)).alias("orders"))


def category_counts(order_cats: DataFrame, label_col: str, level: str = "leaf") -> DataFrame:
    """``<level>, <label_col>, orders``: orders per category and value of ``label_col``.

    ``order_cats`` has ``cats`` and ``label_col``, one row for each order and label,
    as :func:`tillroll.operators.lines.order_categories` gives them. A category
    counts once per row, so no order is compared with another.
    """
    names = F.array_distinct(F.transform("cats", lambda c: c[level]))
    return order_cats.select(F.explode(names).alias(level), label_col).groupBy(level, label_col).agg(F.count(F.lit(1)).alias("orders"))


def mean_pct_change_growth(counts: DataFrame, category_col: str, period_col: str, count_col: str = "orders") -> DataFrame:
    """Mean period-over-period growth per category.

    Over the category's periods with orders, in time order q1..qn:
    ``sum_{t>=2}(x_t / x_{t-1} - 1) / n``. The first period adds 0 but counts
    in n; gaps are skipped, not filled; one period gives 0. Returns
    ``<category>, growth_rate, periods``. The input is one row per
    (category, period), so the window works on aggregated rows only.
    """
    w = Window.partitionBy(category_col).orderBy(period_col)
    prev = F.lag(count_col).over(w)
    step = counts.select(
        category_col,
        F.when(prev.isNull(), F.lit(0.0)).otherwise(F.col(count_col) / prev - 1).alias("step"),
    )
    return step.groupBy(category_col).agg(
        (F.sum("step") / F.count(F.lit(1))).alias("growth_rate"), F.count(F.lit(1)).cast("int").alias("periods")
    )


def compound_growth(month_counts: DataFrame, category_col: str, month_col: str = "year_month", count_col: str = "orders") -> DataFrame:
    """Compound monthly growth ``(last/first)^(1/n) - 1`` between a category's
    first and last month with orders; n = calendar months between them, 0 when
    they coincide (rate 0). Returns ``<category>, growth_rate, first_month,
    last_month``."""
    idx = month_index(month_col)
    agg = month_counts.groupBy(category_col).agg(
        F.min_by(F.col(count_col), idx).alias("first"),
        F.max_by(F.col(count_col), idx).alias("last"),
        F.min(F.col(month_col)).alias("first_month"),
        F.max(F.col(month_col)).alias("last_month"),
    )
    n = month_index("last_month") - month_index("first_month")
    return agg.select(
        category_col,
        F.when(n == 0, F.lit(0.0))
        .otherwise(F.pow(F.col("last") / F.col("first"), 1.0 / F.when(n == 0, 1).otherwise(n)) - 1)
        .alias("growth_rate"),
        "first_month",
        "last_month",
    )


def top_k(df: DataFrame, score_col: str, name_col: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest score, ties to the smaller name; adds
    ``rank`` 1..k. Planned as a take-ordered (no global sort)."""
    best = df.orderBy(F.desc(score_col), F.asc(name_col)).limit(k)
    w = Window.orderBy(F.desc(score_col), F.asc(name_col))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def quarter_sort_key(col: str = "year_quarter"):
    return quarter_index(col)


def seasonal_index(month_counts: DataFrame) -> DataFrame:
    """How each leaf's orders spread over the months of a year (1: an average month).

    ``month_counts`` has ``leaf, year_month, orders``, as
    :func:`category_period_counts` gives them; a month without a row counts 0.
    Only calendar years with an order in each of their twelve months are used.
    Returns ``leaf, month_of_year, seasonal_index, years``, twelve rows a leaf:
    the mean over the leaf's ``years`` of the month's share of the year, times 12.
    """
    year, month = F.substring("year_month", 1, 4).cast("int"), F.substring("year_month", 6, 2).cast("int")
    counts = month_counts.select("leaf", year.alias("year"), month.alias("month_of_year"), "orders")
    complete = counts.groupBy("year").agg(F.count_distinct("month_of_year").alias("months")).where("months = 12").select("year")
    counts = counts.join(complete, "year")
    totals = counts.groupBy("leaf", "year").agg(F.sum("orders").alias("in_year"))
    shares = counts.join(totals, ["leaf", "year"]).groupBy("leaf", "month_of_year").agg(F.sum(12 * F.col("orders") / F.col("in_year")).alias("shares"))
    grid = totals.groupBy("leaf").agg(F.count("*").cast("int").alias("years")).select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
    index = F.coalesce("shares", F.lit(0.0)) / F.col("years")
    return grid.join(shares, ["leaf", "month_of_year"], "left").select("leaf", "month_of_year", index.alias("seasonal_index"), "years")
