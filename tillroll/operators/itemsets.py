"""Frequent item sets, single-item support and exhaustive small-set counts.

Sets of any length come from Spark ML's parallel FP-growth (Li et al., 2008).
Conditional transactions are grouped by item partition and merged into FP-trees
map-side, so a token held by a third of all baskets collapses to one tree node
per task before the shuffle. Groups such as calendar quarters are mined one fit
each. Sets up to a given length are counted directly.

Thresholds are exact: ``freq * q >= p * N`` for ``min_support = p/q``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.ml.fpm import FPGrowth

from tillroll.functions.arrays import combinations
from tillroll.functions.thresholds import meets_support, min_count
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.session import stored

# Groups mined at the same time.
PARALLEL_GROUPS = 4
# Baskets whose trees one task builds, once every core has a task.
BASKETS_PER_TASK = 500_000
# Rows mined for each different basket, about; with fewer, more sets are found
# that the exact count then drops.
ROWS_PER_KIND = 10


def basket_totals(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Baskets per group: ``group_cols..., n_baskets``."""
    return baskets.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_baskets"))


def _with_totals(df: DataFrame, totals: DataFrame, group_cols: Sequence[str], n: int | None) -> DataFrame:
    if not group_cols:
        return df.withColumn("n_baskets", F.lit(n).cast("long"))
    # One row per group (quarters, years, ...): counted, then broadcast.
    return df.join(broadcast_if_bounded(totals), list(group_cols))


def item_support(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count and share of baskets holding each token, no threshold.

    Returns ``group_cols..., token, freq, support``. Repeats inside a basket
    cannot occur (baskets are sets), so each basket counts once per token.
    """
    g = list(group_cols)
    counts = baskets.select(*g, F.explode("items").alias("token")).groupBy(*g, "token").agg(
        F.count(F.lit(1)).alias("freq")
    )
    totals = basket_totals(baskets, g)
    n = None if g else int(totals.first()["n_baskets"])
    out = _with_totals(counts, totals, g, n)
    return out.select(*g, "token", "freq", (F.col("freq") / F.col("n_baskets")).alias("support"))


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float | str,
    group_cols: Sequence[str] = (),
    max_len: int | None = None,
    items_col: str = "items",
) -> DataFrame:
    """Every token set held by at least ``min_support`` of the baskets of its group.

    ``baskets`` needs ``items`` (array of distinct strings; order does not
    matter) and the ``group_cols``, whose values must be few (each group is a
    fit of its own). Returns ``group_cols..., items, size, freq, support,
    n_baskets`` with ``items`` sorted by code point. No length limit unless
    ``max_len`` is given. An empty input gives an empty result.
    """
    if max_len is not None:
        return _short_itemsets(baskets, min_support, group_cols, max_len, items_col)
    if not group_cols:
        return _fpgrowth_itemsets(baskets, min_support, items_col)
    g = list(group_cols)
    b = stored(baskets.select(*g, F.col(items_col).alias("items")), "grouped-baskets")
    groups = b.select(*g).distinct().collect()

    def mine(group) -> DataFrame:
        own = b
        for name in g:
            own = own.where(F.col(name).eqNullSafe(F.lit(group[name]).cast(b.schema[name].dataType)))
        sets = _fpgrowth_itemsets(own, min_support)
        return sets.select(*[F.lit(group[name]).cast(b.schema[name].dataType).alias(name) for name in g], *sets.columns)

    with ThreadPoolExecutor(PARALLEL_GROUPS) as pool:
        mined = list(pool.map(mine, groups))
    out = b.sparkSession.createDataFrame([], _result_schema(b, g))
    for sets in mined:
        out = out.unionByName(sets)
    return out


def _short_itemsets(baskets: DataFrame, min_support: float | str, g: Sequence[str], max_len: int, items_col: str) -> DataFrame:
    b = stored(baskets.select(*g, F.col(items_col).alias("items")), "baskets")
    totals = basket_totals(b, g)
    counts = itemset_counts(b, range(1, max_len + 1), g)
    joined = counts.join(totals, list(g)) if g else counts.crossJoin(F.broadcast(totals))  # one row
    return joined.where(meets_support("freq", F.col("n_baskets"), min_support)).select(
        *g, "items", "size", "freq", (F.col("freq") / F.col("n_baskets")).alias("support"), "n_baskets"
    )


def _fpgrowth_itemsets(
    baskets: DataFrame, min_support: float | str, items_col: str = "items", rows_per_kind: int = ROWS_PER_KIND
) -> DataFrame:
    """Parallel FP-growth (Li et al., 2008) with an exact threshold.

    FP-growth keeps a set when ``freq >= ceil(minSupport * N)``; the exact
    smallest count is computed in integers and passed as ``(count - 0.5) / N``
    so no rounding of ``min_support * N`` can move the cut.

    Many orders hold the same few tokens. Where there are more than
    ``rows_per_kind`` baskets for each different one, FP-growth gets one row for
    every ``share`` equal baskets, rounded up. No frequent set can fall below the
    threshold that way, and the sets found are then counted exactly over the
    different baskets and their numbers.
    """
    spark = baskets.sparkSession
    items = F.array_sort(F.array_distinct(F.col(items_col))).alias("items")
    kinds = stored(baskets.select(items).groupBy("items").agg(F.count(F.lit(1)).alias("n")), "basket-kinds")
    sizes = kinds.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    n = sizes["n"]
    if not n:
        return spark.createDataFrame([], _result_schema(baskets, []))
    need = max(min_count(n, min_support), 1)
    share = max(1, n // (rows_per_kind * sizes["kinds"]))
    copies = F.ceil(F.col("n") / share).cast("long")
    mined = kinds.agg(F.sum(copies)).first()[0]
    cores = spark.sparkContext.defaultParallelism
    # Few large tasks: each writes its own copy of the common branches of the trees.
    # Equal baskets are multiplied after they are dealt out, so that a basket is in
    # the trees of one task only.
    dealt = kinds.select("items", copies.alias("copies")).repartition(max(cores, math.ceil(mined / BASKETS_PER_TASK)))
    rows = dealt.select("items", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("items")
    model = FPGrowth(itemsCol="items", minSupport=(-(-need // share) - 0.5) / mined, numPartitions=cores).fit(rows)
    # Mined once and written: rules and reports read the sets several times.
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))
    sets = stored(sets, "itemsets")
    if share > 1:
        held = sets_in_baskets(kinds, sets, id_col="n").groupBy(F.col("set").alias("items")).agg(F.sum("n").alias("freq"))
        sets = stored(held.where(F.col("freq") >= need), "itemsets")
    return sets.select(
        "items",
        F.size("items").alias("size"),
        "freq",
        (F.col("freq") / F.lit(n)).alias("support"),
        F.lit(n).cast("long").alias("n_baskets"),
    )


def _result_schema(baskets: DataFrame, g: Sequence[str]) -> T.StructType:
    fields = [baskets.schema[c] for c in g]
    fields += [
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("size", T.IntegerType()),
        T.StructField("freq", T.LongType()),
        T.StructField("support", T.DoubleType()),
        T.StructField("n_baskets", T.LongType()),
    ]
    return T.StructType(fields)


def itemset_counts(baskets: DataFrame, sizes: Sequence[int] = (1, 2, 3), group_cols: Sequence[str] = ()) -> DataFrame:
    """Exhaustive counts of every set of the given sizes held by some basket.

    Returns ``group_cols..., items, size, freq``. Each basket emits its own
    k-subsets (built on the JVM by higher-order functions) and the counts are
    combined map-side before the shuffle.
    """
    g = list(group_cols)
    subsets = F.flatten(F.array(*[combinations(F.array_sort(F.array_distinct("items")), k) for k in sizes]))
    return (
        baskets.select(*g, F.explode(subsets).alias("items"))
        .groupBy(*g, "items")
        .agg(F.count(F.lit(1)).alias("freq"))
        .select(*g, "items", F.size("items").alias("size"), "freq")
    )


def pair_counts(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``group_cols..., item_a, item_b, freq`` for every pair held together
    (item_a < item_b by code point)."""
    g = list(group_cols)
    return (
        itemset_counts(baskets, (2,), g)
        .select(*g, F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "freq")
    )


def sets_in_baskets(baskets: DataFrame, sets: DataFrame, id_col: str = "order_id") -> DataFrame:
    """``id_col, items, set`` for every listed set contained in a basket.

    ``sets`` (column ``items``, sorted arrays) must be closed under taking
    prefixes, which holds for any frequent-set table. Containment is found
    level by level: a basket's contained sets of size k are its contained
    sets of size k-1 extended by a later basket member, kept when listed.
    The listed sets are counted and broadcast when small, so no basket is
    ever paired with every set.
    """
    listed = sets.select(F.col("items").alias("set"), F.size("items").alias("k")).distinct()
    listed = stored(listed, "listed-sets")
    max_k = listed.agg(F.max("k")).first()[0] or 0
    b = baskets.select(id_col, F.array_sort(F.array_distinct("items")).alias("items"))
    level = b.select(id_col, "items", F.explode(combinations("items", 1)).alias("set")).join(
        broadcast_if_bounded(listed.where(F.col("k") == 1).select("set")), "set", "left_semi"
    )
    found = [level]
    for k in range(2, max_k + 1):
        level = level.select(
            id_col,
            "items",
            F.explode(
                F.transform(
                    F.filter("items", lambda x: x > F.element_at(F.col("set"), -1)),
                    lambda x: F.concat(F.col("set"), F.array(x)),
                )
            ).alias("set"),
        ).join(broadcast_if_bounded(listed.where(F.col("k") == k).select("set")), "set", "left_semi")
        found.append(level)
    out = found[0]
    for lv in found[1:]:
        out = out.unionByName(lv)
    return out.select(id_col, "items", "set")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """The sets of ``itemsets`` that lose baskets with any further member.

    ``itemsets`` (``items`` sorted, ``freq``) must hold every subset and every
    superset of equal ``freq`` of a listed set, as any frequent-set table does.
    All other sets and their counts follow from the result: a set is listed if
    some closed one contains it, with the largest ``freq`` among those.

    One more member is enough to look for: a larger set of equal count has one
    of that size below it. So each set rules out its subsets of one member less.
    """
    larger = itemsets.where(F.size("items") > 1).select("freq", "items", F.explode("items").alias("left_out"))
    covered = larger.select("freq", F.array_remove("items", F.col("left_out")).alias("items")).distinct()
    return itemsets.join(covered, ["items", "freq"], "left_anti").select(itemsets.columns)
