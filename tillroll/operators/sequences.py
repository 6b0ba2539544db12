"""Frequent sequences of sets over each customer's successive orders.

Spark ML's PrefixSpan mines the histories. It takes a history as one row, which
suits shoppers but not an account with a great share of all orders. Customers with
very long histories are therefore left out of the mining, whose threshold is
lowered by their number, and each sequence found is then looked for in their
orders step by step, with those orders spread over all tasks.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.thresholds import min_count
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.session import stored

#: Order times from which on a history is not gathered in one row.
LONG_HISTORY = 10_000
_SEQUENCES = "sequence array<array<string>>, steps int, customers long, support double"


def _mined(steps: DataFrame, need: int) -> DataFrame:
    """``sequence, customers`` of all sequences that ``need`` customers have."""
    ordered = F.array_sort(F.collect_list(F.struct("at", "items")))
    histories = stored(steps.groupBy("customer_id").agg(F.transform(ordered, lambda s: s["items"]).alias("sequence")), "histories")
    n = histories.count()
    if need > n:
        return steps.sparkSession.createDataFrame([], "sequence array<array<string>>, customers long")
    # No length limit; half a customer below the count keeps rounding out of it.
    span = PrefixSpan(minSupport=(need - 0.5) / n, maxPatternLength=2**31 - 1)
    found = span.findFrequentSequentialPatterns(histories.select("sequence"))
    return stored(found.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("sequence"), F.col("freq").cast("long").alias("customers")), "sequences")


def _found_in(steps: DataFrame, sequences: DataFrame) -> DataFrame:
    """``sequence, customers``: how many customers of ``steps`` have each one.

    The earliest place where a sequence can end follows from that of the same
    sequence without its last set; every level is one pass over ``steps``.
    """
    ends = steps.select("customer_id").distinct().select("customer_id", F.expr("cast(array() as array<array<string>>)").alias("sequence"), F.lit(None).cast("timestamp_ntz").alias("at"))
    longest = sequences.agg(F.max(F.size("sequence"))).first()[0] or 0
    found = []
    for k in range(1, longest + 1):
        longer = sequences.where(F.size("sequence") == k).select(F.slice("sequence", 1, k - 1).alias("start"), F.col("sequence").alias("longer"), F.element_at("sequence", k).alias("step"))
        sought = longer.join(ends.withColumnRenamed("sequence", "start"), "start").select("customer_id", F.col("at").alias("after"), F.col("longer").alias("sequence"), "step")
        sought = broadcast_if_bounded(stored(sought, "sought-sequences"))
        later = (F.col("after").isNull() | (F.col("at") > F.col("after"))) & (F.size(F.array_except("step", "items")) == 0)
        ends = stored(steps.join(sought, "customer_id").where(later).groupBy("customer_id", "sequence").agg(F.min("at").alias("at")), "found-sequences")
        found.append(ends.groupBy("sequence").agg(F.count("*").alias("customers")))
    out = steps.sparkSession.createDataFrame([], "sequence array<array<string>>, customers long")
    for level in found:
        out = out.unionByName(level)
    return out


def frequent_sequences(orders: DataFrame, min_support: float | str, long_history: int = LONG_HISTORY) -> DataFrame:
    """Sequences of sets that at least ``min_support`` of the customers have.

    ``orders`` has ``customer_id, at`` (a time without zone) and ``items``, the
    order's set; orders of one time form one set. A customer has a sequence when
    its sets are subsets of sets at later and later times. Returns ``sequence``
    (each set sorted), ``steps``, ``customers`` and ``support``, of any length.

    Rows without customer, time or items are ignored. Customers with more than
    ``long_history`` times must be fewer than the customers a sequence needs.
    """
    items = orders.where("customer_id is not null and at is not null").select("customer_id", "at", F.explode("items").alias("item"))
    steps = stored(items.groupBy("customer_id", "at").agg(F.array_sort(F.collect_set("item")).alias("items")), "order-times")
    places = steps.groupBy("customer_id").agg((F.count("*") > long_history).alias("long"))
    sizes = places.agg(F.count("*").alias("all"), F.count_if("long").alias("long")).first()
    if not sizes.all:
        return steps.sparkSession.createDataFrame([], _SEQUENCES)
    need = max(min_count(sizes.all, min_support), 1)
    if not sizes.long:
        total = _mined(steps, need)
    elif sizes.long >= need:
        raise ValueError(f"{sizes.long} customers have more than {long_history} order times, but {need} suffice for a sequence; raise long_history")
    else:
        long = broadcast_if_bounded(places.where("long").select("customer_id"))
        mined = _mined(steps.join(long, "customer_id", "left_anti"), need - sizes.long)
        more = _found_in(steps.join(long, "customer_id", "left_semi"), mined.select("sequence"))
        total = mined.unionByName(more).groupBy("sequence").agg(F.sum("customers").alias("customers")).where(F.col("customers") >= need)
    return total.select("sequence", F.size("sequence").alias("steps"), "customers", (F.col("customers") / F.lit(sizes.all)).alias("support"))
