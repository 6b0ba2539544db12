"""Which customers come back: retention by cohort and the chance of a return.

All measures of a customer come from one pass over the orders, aggregated inside
each task first, so a customer with very many orders is one row when data moves.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import quarter_index, quarter_label, year_quarter
from tillroll.session import stored

#: What a customer's chance of returning is learned from, all on a log scale.
FEATURES = ("orders_before", "recent_orders", "year_orders", "days_since_last", "days_since_first", "lateness")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """``cohort, quarters_since, customers, active, retention`` of ``orders``
    (``customer_id, order_ts``, neither null).

    A customer belongs to the quarter of their first order. Every cohort has a row for
    each quarter up to the last with an order, also when nobody was active in it.
    Repeated rows change nothing; no orders give no rows.
    """
    last = orders.agg(F.max("order_ts").alias("at")).select(quarter_index(year_quarter("at"))).first()[0]
    quarters = orders.select("customer_id", quarter_index(year_quarter("order_ts")).alias("q")).groupBy("customer_id").agg(F.collect_set("q").alias("qs"))
    active = quarters.select(F.array_min("qs").alias("first"), F.explode("qs").alias("q")).groupBy("first", "q").count()
    cohorts = active.groupBy("first").agg(F.map_from_entries(F.collect_list(F.struct("q", "count"))).alias("active"))
    grid = cohorts.select("first", "active", F.explode(F.sequence("first", F.lit(last).cast("int"))).alias("q"))
    customers, returned = F.col("active")[F.col("first")], F.coalesce(F.col("active")[F.col("q")], F.lit(0))
    return grid.select(
        quarter_label("first").alias("cohort"),
        (F.col("q") - F.col("first")).cast("int").alias("quarters_since"),
        customers.alias("customers"),
        returned.alias("active"),
        (returned / customers).alias("retention"),
    )


def customers_at(orders: DataFrame, times: list[datetime], days: int) -> DataFrame:
    """What is known of each customer at each of ``times``, and what came next.

    ``as_of, customer_id``, the :data:`FEATURES` and ``next_orders`` (orders in the
    ``days`` after it), for customers with an order by then.
    """
    ts = F.col("order_ts")

    def between(after: Column | None, until: Column) -> Column:
        return (ts <= until) if after is None else (ts > after) & (ts <= until)

    measures, rows = [], []
    for i, time in enumerate(times):
        at = F.lit(str(time)).cast("timestamp_ntz")
        past = between(None, at)
        counted = {
            "orders_before": past,
            "recent_orders": between(at - F.make_dt_interval(F.lit(days)), at),
            "year_orders": between(at - F.make_dt_interval(F.lit(365)), at),
            "next_orders": between(at, at + F.make_dt_interval(F.lit(days))),
        }
        measures += [F.count_if(condition).alias(f"{name}_{i}") for name, condition in counted.items()]
        measures += [F.max(F.when(past, ts)).alias(f"last_{i}"), F.min(F.when(past, ts)).alias(f"first_{i}")]
        age = {name: F.timestamp_diff("SECOND", F.col(f"{name}_{i}"), at) / 86400.0 for name in ("last", "first")}
        rows.append(
            F.struct(
                at.alias("as_of"),
                *(F.col(f"{name}_{i}").alias(name) for name in counted),
                age["last"].alias("days_since_last"),
                age["first"].alias("days_since_first"),
            )
        )
    known = orders.groupBy("customer_id").agg(*measures).select("customer_id", F.inline(F.array(*rows))).where("orders_before > 0")
    usual_gap = F.col("days_since_first") / F.col("orders_before") + 1
    return known.withColumn("lateness", F.col("days_since_last") / usual_gap)


def return_chances(orders: DataFrame, days: int = 90, periods: int = 4, max_training_rows: int = 1_000_000) -> DataFrame:
    """Each customer's chance of ordering again within ``days``, now and ``days`` ago.

    ``orders`` holds each order once (``customer_id, order_ts``, neither null); now is
    the time of the last one. Returns ``as_of, customer_id, orders_before, returned,
    return_probability``; ``returned`` is null for now.

    A logistic regression learns for each ``as_of`` from the ``periods`` periods before
    it, whose outcome was known by then, on about ``max_training_rows`` rows at most.
    Without any such row every chance is 0.5.
    """
    now = orders.agg(F.max("order_ts")).first()[0]
    times = [(now or datetime(2000, 1, 1)) - timedelta(days=days * i) for i in range(periods + 2)]
    known = stored(customers_at(orders, times, days), "customers-at")
    vectors = VectorAssembler(inputCols=[f"log_{f}" for f in FEATURES], outputCol="features")
    rows = vectors.transform(known.select("*", *(F.log1p(f).alias(f"log_{f}") for f in FEATURES), (F.col("next_orders") > 0).alias("came_back")))
    scored = []
    for i in (1, 0):
        here = rows.where(F.col("as_of") == F.lit(str(times[i])).cast("timestamp_ntz"))
        before = rows.where(F.col("as_of").isin(*(F.lit(str(t)).cast("timestamp_ntz") for t in times[i + 1 : i + 1 + periods])))
        n = before.count()
        chance = F.lit(0.5)
        if n:
            share = min(1.0, max_training_rows / n)
            drawn = before.where(F.pmod(F.xxhash64("customer_id", "as_of"), F.lit(1 << 20)) < share * (1 << 20))
            model = LogisticRegression(labelCol="label", regParam=1e-3).fit(drawn.select("features", F.col("came_back").cast("double").alias("label")))
            here, chance = model.transform(here), vector_to_array("probability")[1]
        returned = F.col("came_back") if i else F.lit(None).cast("boolean")
        scored.append(here.select("as_of", "customer_id", "orders_before", returned.alias("returned"), chance.alias("return_probability")))
    return scored[0].unionAll(scored[1])
