"""Connected components of a link table, by alternating stars.

Each round points the neighbours of every node at the smallest node near it
(first the larger neighbours, then the smaller ones), so chains shrink by a
factor and components end as stars around their smallest member. Links stay in
tables throughout. A node with very many links is only ever a key of a
pre-aggregated minimum and of a join that Spark may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at its minimum."""
    both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if larger:
        around = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = both
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    if larger:
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that has a link to another.

    ``component`` is the smallest node reachable. Null ends and links of a node
    to itself are ignored; repeated links count once; no links, no rows.
    """
    current = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    current = stored(current.where("a <> b").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        current = stored(_hook(_hook(current, larger=True), larger=False), "links")
