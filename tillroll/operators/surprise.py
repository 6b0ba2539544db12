"""Which leaf sets are bought together more or less often than their parent
categories already suggest.

A set's family are all sets with as many leaves under each parent. The baskets that
hold any of them are shared out by the leaves' own frequencies; what falls to a set
is what its parents lead one to expect. Products of frequencies outgrow every column
type, so they are compared as Python integers, once for each frequent set.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction
from math import comb, prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.rules import association_rules
from tillroll.session import stored


def _sums_of_products(values: list[int], longest: int) -> list[int]:
    """For each k up to ``longest`` the sum over all choices of k ``values`` of
    their product."""
    sums = [1] + [0] * longest
    for v in values:
        for k in range(longest, 0, -1):
            sums[k] += v * sums[k - 1]
    return sums


def _family_baskets(baskets: DataFrame, families: DataFrame) -> DataFrame:
    """``family, in_family``: how often baskets hold a set of each family.

    ``baskets`` and ``families`` have a sorted array of parents, one for each
    leaf. Baskets alike in it are counted together.
    """
    wanted = [Counter(r.family) for r in families.distinct().toLocalIterator()]  # as many as there are frequent sets at most

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = defaultdict(int)
        for chunk in chunks:
            for parents, n in zip(chunk["parents"], chunk["n"]):
                have = Counter(parents)
                for i, family in enumerate(wanted):
                    total[i] += n * prod(comb(have[p], k) for p, k in family.items())
        yield pd.DataFrame([(sorted(wanted[i].elements()), str(n)) for i, n in total.items() if n], columns=["family", "held"])

    alike = baskets.groupBy("parents").agg(F.count("*").alias("n"))
    held = alike.mapInPandas(run, "family array<string>, held string")
    return held.groupBy("family").agg(F.sum(F.col("held").cast("decimal(38,0)")).alias("in_family"))


def surprising_rules(baskets: DataFrame, itemsets: DataFrame, parents: DataFrame, high: str | float = "1.25", low: str | float = "0.8") -> DataFrame:
    """Rules of the sets that differ clearly from what their parents suggest.

    ``baskets`` has ``items``, ``itemsets`` the frequent sets of these baskets and
    ``parents`` the ``parent`` of every ``token``. Surprise is a set's baskets over
    those expected; sets with at least ``high`` or at most ``low`` give one row for
    each split: ``antecedents, consequents, support, expected_support, surprise,
    confidence``. A tree of one level gives every set of a size the same family.
    """
    parent_of = {r.token: r.parent for r in parents.select("token", "parent").toLocalIterator()}  # the taxonomy
    alone = {r.token: r.n for r in baskets.select(F.explode("items").alias("token")).groupBy("token").agg(F.count("*").alias("n")).toLocalIterator()}
    under = defaultdict(list)
    for token, n in alone.items():
        under[parent_of[token]].append(n)

    known = F.create_map(*(F.lit(x) for pair in parent_of.items() for x in pair)) if parent_of else F.create_map(F.lit(""), F.lit(""))
    parents_of = lambda items: F.array_sort(F.transform(items, lambda t: F.element_at(known, t)))
    sets = itemsets.where(F.size("items") > 1).select("items", "freq", "n_baskets", parents_of("items").alias("family"))
    sets = stored(sets, "sets-of-families")
    held = broadcast_if_bounded(stored(_family_baskets(baskets.select(parents_of("items").alias("parents")), sets.select("family")), "families"))
    bounds = Fraction(str(high)), Fraction(str(low))

    def judge(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            rows = []
            for items, freq, n, family, in_family in chunk.itertuples(index=False):
                counts = Counter(family)
                weights = prod(_sums_of_products(under[p], k)[k] for p, k in counts.items())
                expected = Fraction(int(in_family) * prod(alone[t] for t in items), weights)
                surprise = freq / expected
                if surprise >= bounds[0] or surprise <= bounds[1]:
                    rows.append((items, freq / n, float(expected / n), float(surprise)))
            yield pd.DataFrame(rows, columns=["items", "support", "expected_support", "surprise"])

    judged = sets.join(held, "family").select("items", "freq", "n_baskets", "family", "in_family")
    found = stored(judged.mapInPandas(judge, "items array<string>, support double, expected_support double, surprise double"), "surprising-sets")
    rules = association_rules(itemsets.select("items", F.col("freq").alias("support")))
    rules = rules.select("antecedents", "consequents", (F.col("support") / F.col("antecedent_support")).alias("confidence"), F.array_sort(F.concat("antecedents", "consequents")).alias("items"))
    return rules.join(broadcast_if_bounded(found), "items").select("antecedents", "consequents", "support", "expected_support", "surprise", "confidence")
