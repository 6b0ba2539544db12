"""Recommendations for baskets from association rules, and how often they are right.

Many orders share one basket, so rules are matched with distinct baskets only. All
comparisons use counts and are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fractions import at_least, quotient_order
from tillroll.functions.thresholds import meets_support, min_count
from tillroll.operators.itemsets import frequent_itemsets, sets_in_baskets
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.rules import association_rules
from tillroll.session import stored


def single_rules(itemsets: DataFrame, group: str) -> DataFrame:
    """Rules with one consequent from the frequent sets (``items, freq``) of each
    ``group``: ``group, antecedents, recommended`` and the baskets holding the
    antecedents, the consequent and both."""
    rules = association_rules(itemsets.select(group, "items", F.col("freq").alias("support")), [group]).where(F.size("consequents") == 1)
    return rules.select(
        group,
        "antecedents",
        F.col("consequents")[0].alias("recommended"),
        F.col("antecedent_support").alias("antecedent_freq"),
        F.col("consequent_support").alias("consequent_freq"),
        F.col("support").alias("freq"),
    )


def best_rules(baskets: DataFrame, rules: DataFrame, group: str) -> DataFrame:
    """The rule that recommends something to each basket.

    ``baskets`` has distinct rows of ``group`` and ``items``; :func:`single_rules`
    gives the rules. Of those whose antecedents the basket holds and whose
    consequent it lacks, the surest wins, then the one of highest lift, the
    smaller name and the smaller antecedents. Baskets without any are left out.
    """
    rules = stored(rules, "single-rules")
    held = sets_in_baskets(baskets, rules.select(F.col("antecedents").alias("items")), id_col=group)
    fitting = held.join(broadcast_if_bounded(rules.withColumnRenamed("antecedents", "set")), [group, "set"]).where(~F.array_contains("items", F.col("recommended")))
    # The least doubt is the most confidence; at equal confidence the rarer consequent has more lift.
    doubt = quotient_order(F.col("antecedent_freq") - F.col("freq"), F.col("antecedent_freq"))
    rank = F.struct(doubt.alias("doubt"), "consequent_freq", "recommended", F.col("set").alias("antecedents"), "freq", "antecedent_freq")
    return fitting.groupBy(group, "items").agg(F.min(rank).alias("best")).select(group, "items", "best.*").drop("doubt")


def recommendation_quality(baskets: DataFrame, min_support: float | str, percents: Sequence[int] = (0, 10, 20, 30, 40), folds: int = 5) -> DataFrame:
    """Hide each member of each basket once and see whether it is recommended.

    ``baskets`` has ``order_id, items``. A basket's fold is ``order_id`` modulo
    ``folds``; its rules come from the baskets of all other folds. Returns a row
    for each least confidence of ``percents``: ``min_confidence_pct, trials,
    recommended, hits, hit_rate, precision`` (NULL where nothing was tried or
    recommended).

    Sets are mined once over all baskets and counted once by fold; what the other
    folds hold is the difference.
    """
    fold = F.pmod("order_id", F.lit(folds)).cast("int").alias("fold")
    alike = stored(baskets.groupBy(fold, "items").agg(F.count("*").alias("n")), "distinct-baskets")
    sizes = {r.fold: r.n for r in alike.groupBy("fold").agg(F.sum("n").alias("n")).collect()}
    total = sum(sizes.values())
    others = {f: total - sizes.get(f, 0) for f in range(folds)}

    # Frequent among the other folds means at least as many baskets among all.
    need = min((min_count(n, min_support) for n in others.values() if n), default=1)
    sets = frequent_itemsets(baskets, Fraction(max(need, 1), max(total, need, 1))).select("items", F.col("freq").alias("in_all"))
    held = sets_in_baskets(alike.select(F.struct("fold", "n").alias("id"), "items"), sets, id_col="id")
    own = held.groupBy(F.col("id.fold").alias("fold"), F.col("set").alias("items")).agg(F.sum("id.n").alias("in_fold"))
    by_fold = sets.select("*", F.explode(F.array(*(F.struct(F.lit(f).alias("fold"), F.lit(n).cast("long").alias("baskets")) for f, n in others.items()))).alias("f")).select("items", "in_all", "f.*")
    freq = F.col("in_all") - F.coalesce("in_fold", F.lit(0))
    by_fold = by_fold.join(own, ["fold", "items"], "left").select("fold", "items", "baskets", freq.alias("freq"))
    frequent = stored(by_fold.where((F.col("freq") > 0) & meets_support("freq", F.col("baskets"), min_support)), "fold-itemsets")

    trials = alike.where(F.size("items") > 1).select("fold", "n", "items", F.explode("items").alias("hidden"))
    trials = stored(trials.select("fold", "n", "hidden", F.array_remove("items", F.col("hidden")).alias("items")), "trials")
    best = best_rules(trials.select("fold", "items").distinct(), single_rules(frequent, "fold"), "fold")
    tried = trials.join(best, ["fold", "items"], "left")
    # The surest rule is the same at every threshold that it reaches.
    sure = [F.col("recommended").isNotNull() & at_least(F.col("freq"), F.col("antecedent_freq"), Fraction(p, 100)) for p in percents]
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    sums = tried.agg(
        count(F.lit(True)).alias("trials"),
        F.array(*(F.struct(F.lit(p).alias("min_confidence_pct"), count(s).alias("recommended"), count(s & (F.col("recommended") == F.col("hidden"))).alias("hits")) for p, s in zip(percents, sure))).alias("rows"),
    )
    share = lambda of: F.try_divide("hits", of)
    rows = sums.select("trials", F.inline("rows"))
    return rows.select("min_confidence_pct", "trials", "recommended", "hits", share("trials").alias("hit_rate"), share("recommended").alias("precision"))
