"""Order status from the change feed: current status and validity history.

Events are de-duplicated on ``update_id`` (redeliveries are exact copies).
The winning event of an order is the one with the latest ``changed_at``, ties
going to the larger ``update_id``; arrival time plays no part. Because the
winner is a maximum over a set, applying events in any order, or twice, gives
the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ["update_id", "order_id", "status", "changed_at"]


def distinct_events(status_updates: DataFrame, known_orders: DataFrame | None = None) -> DataFrame:
    """Events once each, optionally only for orders in ``known_orders(order_id)``."""
    ev = status_updates.select(*EVENT_COLUMNS).distinct()
    if known_orders is not None:
        ev = ev.join(known_orders.select("order_id").distinct(), "order_id", "left_semi")
    return ev


def status_summary(events: DataFrame) -> DataFrame:
    """Per order: the winning event and the number of distinct events.

    Returns ``order_id, winner (struct changed_at, update_id, status),
    updates_applied``. Mergeable: the summary of a union is the max of the
    winners and, for disjoint event sets, the sum of the counts.
    """
    return events.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "update_id", "status")).alias("winner"),
        F.count(F.lit(1)).cast("int").alias("updates_applied"),
    )


def current_status(orders: DataFrame, events: DataFrame) -> DataFrame:
    """``order_id, status, status_changed_at, updates_applied`` for every order.

    ``orders`` holds one row per order with ``payment_status``; orders with no
    event keep their stored status, a NULL time and 0 updates.
    """
    s = status_summary(events)
    return orders.select("order_id", "payment_status").join(s, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("winner.status"), F.col("payment_status")).alias("status"),
        F.col("winner.changed_at").alias("status_changed_at"),
        F.coalesce(F.col("updates_applied"), F.lit(0)).cast("int").alias("updates_applied"),
    )


def status_history(events: DataFrame) -> DataFrame:
    """Validity intervals of each event within its order.

    Ordered by ``changed_at`` then ``update_id``: ``valid_to`` is the next
    event's ``valid_from`` (NULL for the last), ``seq`` is the 1-based
    position and ``is_current`` marks the last event.
    """
    w = Window.partitionBy("order_id").orderBy("changed_at", "update_id")
    nxt = F.lead("changed_at").over(w)
    return events.select(
        "order_id",
        "update_id",
        F.row_number().over(w).cast("int").alias("seq"),
        "status",
        F.col("changed_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("update_id").over(w).isNull().alias("is_current"),
    )
