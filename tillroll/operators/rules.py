"""Association rules derived from frequent item sets, and their measures.

Every listed set S with k >= 2 members is split into each non-empty antecedent
A and consequent C = S - A (2^k - 2 rules), enumerated on the JVM from the bit
masks 1 .. 2^k - 2. The supports of A and C are looked up by equi-joins on the
sorted member arrays against the item-set table itself; the orders are never
scanned again. The item-set table is bounded by the mining threshold, so it is
broadcast after a count.

Measures for A -> C with a = supp(A), c = supp(C), s = supp(S):
confidence s/a; lift confidence/c; representativity 1.0 (baskets here have no
unknown state); leverage s - a*c; conviction (1 - c)/(1 - confidence), +inf at
confidence 1; Zhang's metric leverage / max(s(1-a), a(c-s)), 0 when that is 0;
Jaccard s/(a + c - s); certainty (confidence - c)/(1 - c), 0 when c is 1;
Kulczynski (s/a + s/c)/2. ANSI arithmetic stays on, so every division by a
value that can be zero is guarded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.arrays import high_masks, low_masks, subset_by_mask
from tillroll.operators.joins import broadcast_if_bounded

RULE_MEASURES = [
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "representativity",
    "leverage",
    "conviction",
    "zhangs_metric",
    "jaccard",
    "certainty",
    "kulczynski",
]

# Column headers of the exported rule table.
RULE_EXPORT_HEADER = {
    "antecedent_support": "antecedent support",
    "consequent_support": "consequent support",
}


def association_rules(itemsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Split every set of two or more members into all antecedent/consequent pairs.

    ``itemsets`` needs ``items`` (sorted array) and ``support`` and must list
    every subset of a listed set (true of any frequent-set table). Returns
    ``group_cols..., antecedents, consequents, antecedent_support,
    consequent_support, support``.
    """
    g = list(group_cols)
    # The high and the low half of a set's members are enumerated one after the
    # other, so no row ever holds an array of all its 2^k splits.
    sets = itemsets.where(F.size("items") >= 2).select(*g, "items", "support", F.explode(high_masks("items")).alias("high"))
    sets = sets.select(*g, "items", "support", F.explode(low_masks("items", "high")).alias("mask"))
    splits = sets.select(
        *g,
        subset_by_mask("items", "mask").alias("antecedents"),
        "items",
        "support",
    ).select(*g, "antecedents", F.array_except("items", "antecedents").alias("consequents"), "support")
    lookup = broadcast_if_bounded(itemsets.select(*g, "items", F.col("support").alias("_s")))
    ante = lookup.select(*g, F.col("items").alias("antecedents"), F.col("_s").alias("antecedent_support"))
    cons = lookup.select(*g, F.col("items").alias("consequents"), F.col("_s").alias("consequent_support"))
    return (
        splits.join(ante, [*g, "antecedents"])
        .join(cons, [*g, "consequents"])
        .select(*g, "antecedents", "consequents", "antecedent_support", "consequent_support", "support")
    )


def rule_metrics(rules: DataFrame) -> DataFrame:
    """Add the measures to ``antecedent_support, consequent_support, support``."""
    a = F.col("antecedent_support")
    c = F.col("consequent_support")
    s = F.col("support")
    conf = s / a
    lev = s - a * c
    zhang_den = F.greatest(s * (1 - a), a * (c - s))
    out = rules.withColumn("confidence", conf)
    conf = F.col("confidence")
    return out.select(
        *[x for x in rules.columns if x not in RULE_MEASURES],
        a.alias("antecedent_support"),
        c.alias("consequent_support"),
        s.alias("support"),
        conf.alias("confidence"),
        (conf / c).alias("lift"),
        F.lit(1.0).alias("representativity"),
        lev.alias("leverage"),
        F.when(conf >= 1, F.lit(float("inf"))).otherwise((1 - c) / (1 - conf)).alias("conviction"),
        F.when(zhang_den == 0, F.lit(0.0)).otherwise(lev / F.when(zhang_den == 0, 1).otherwise(zhang_den)).alias(
            "zhangs_metric"
        ),
        (s / (a + c - s)).alias("jaccard"),
        F.when(c >= 1, F.lit(0.0)).otherwise((conf - c) / F.when(c >= 1, 0.5).otherwise(1 - c)).alias("certainty"),
        ((s / a + s / c) / 2).alias("kulczynski"),
    )


def filter_rules(
    rules: DataFrame,
    min_confidence: float | None = None,
    min_lift: float | None = None,
    antecedent_has: Sequence[str] | None = None,
    consequent_has: Sequence[str] | None = None,
    minimums: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep rules meeting metric minimums and, optionally, naming given tokens.

    ``minimums`` sets the least value of any measure by its name, e.g.
    ``{"leverage": 0.001}``; an unknown name raises.
    """
    least = {"confidence": min_confidence, "lift": min_lift} | dict(minimums or {})
    if unknown := set(least) - set(RULE_MEASURES):
        raise ValueError(f"not rule measures: {sorted(unknown)}")
    out = rules
    for measure, value in least.items():
        if value is not None:
            out = out.where(F.col(measure) >= value)
    if antecedent_has:
        out = out.where(F.arrays_overlap("antecedents", F.array(*[F.lit(t) for t in antecedent_has])))
    if consequent_has:
        out = out.where(F.arrays_overlap("consequents", F.array(*[F.lit(t) for t in consequent_has])))
    return out


def drop_ancestor_rules(rules: DataFrame, ancestor_pairs: DataFrame) -> DataFrame:
    """Remove rules whose sides together hold a token and one of its ancestors.

    ``ancestor_pairs`` has ``token, ancestor`` (e.g. 'P_L', 'P'), any number
    for a token: such a rule only restates the taxonomy (its confidence towards
    the parent is 1). Each rule's tokens are looked up by a join.
    """
    sides = ["antecedents", "consequents"]
    both = F.array_union(*sides)
    tokens = rules.select(*sides, both.alias("_both"), F.explode(both).alias("token"))
    pairs = ancestor_pairs.select("token", "ancestor").distinct()
    restating = tokens.join(pairs, "token").where(F.expr("array_contains(_both, ancestor)")).select(*sides).distinct()
    return rules.join(restating, sides, "left_anti").select(rules.columns)
