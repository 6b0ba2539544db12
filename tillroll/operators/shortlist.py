"""A short list of rules: exact minimums on any measure, and no rule that a simpler
one already covers.

Everything is decided on the counts behind the measures, as fractions, so a value
equal to its minimum passes whatever its rounding.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.arrays import high_masks, low_masks, subset_by_mask
from tillroll.functions.fractions import at_least, whole
from tillroll.operators.rules import RULE_MEASURES, association_rules, rule_metrics
from tillroll.session import stored


def _measure_fractions(n: int) -> dict[str, tuple[Column, Column]]:
    """Numerator and denominator of each measure from the baskets holding the
    antecedents, the consequents and both, of ``n``. Denominators are positive;
    only that of an infinite conviction is 0."""
    a, c, s, n = whole("antecedent_freq"), whole("consequent_freq"), whole("freq"), whole(n)
    one, above = whole(1), s * n - a * c  # more baskets with both than chance gives, times n
    balance = F.greatest(s * (n - a), a * (c - s))

    def or_zero(numerator: Column, denominator: Column) -> tuple[Column, Column]:
        return F.when(denominator == 0, whole(0)).otherwise(numerator), F.when(denominator == 0, one).otherwise(denominator)

    return {
        "antecedent_support": (a, n),
        "consequent_support": (c, n),
        "support": (s, n),
        "confidence": (s, a),
        "lift": (s * n, a * c),
        "representativity": (one, one),
        "leverage": (above, n * n),
        "conviction": (F.when(a == s, one).otherwise((n - c) * a), n * (a - s)),
        "zhangs_metric": or_zero(above, balance),
        "jaccard": (s, a + c - s),
        "certainty": or_zero(above, a * (n - c)),
        "kulczynski": (s * (a + c), 2 * a * c),
    }


def shortlist_rules(itemsets: DataFrame, minimums: Mapping[str, float | str]) -> DataFrame:
    """Rules that meet all ``minimums`` and that no simpler rule covers.

    ``itemsets`` is a table of frequent sets (``items, freq, n_baskets``);
    ``minimums`` gives the least value of any of the twelve measures by its name.
    A rule is covered when fewer of its antecedents imply the same consequents
    with a confidence at least as high, whether or not that rule meets the
    minimums. Returns ``antecedents, consequents`` and the measures.

    The rules that meet the minimums look their simpler ones up by a join, so the
    work grows with those rules and not with all pairs of rules.
    """
    if unknown := set(minimums) - set(RULE_MEASURES):
        raise ValueError(f"not rule measures: {sorted(unknown)}")
    first = itemsets.select("n_baskets").first()
    n = first["n_baskets"] if first else 1
    counted = association_rules(itemsets.select("items", F.col("freq").alias("support")))
    names = {"antecedent_support": "antecedent_freq", "consequent_support": "consequent_freq", "support": "freq"}
    rules = stored(counted.withColumnsRenamed(names), "rules")

    fractions, good = _measure_fractions(n), rules
    for measure, least in minimums.items():
        good = good.where(at_least(*fractions[measure], least))
    key = ["antecedents", "consequents"]
    masks = good.where(F.size("antecedents") > 1).select("*", F.explode(high_masks("antecedents")).alias("high"))
    masks = masks.select("*", F.explode(low_masks("antecedents", "high")).alias("mask"))
    fewer = masks.select(*key, "freq", "antecedent_freq", subset_by_mask("antecedents", "mask").alias("fewer"))
    simpler = rules.select(F.col("antecedents").alias("fewer"), "consequents", F.col("freq").alias("other_freq"), F.col("antecedent_freq").alias("other_antecedent"))
    as_sure = whole("other_freq") * whole("antecedent_freq") >= whole("freq") * whole("other_antecedent")
    covered = fewer.join(simpler, ["fewer", "consequents"]).where(as_sure).select(*key).distinct()
    kept = good.join(covered, key, "left_anti")
    return rule_metrics(kept.select(*key, *((F.col(count) / n).alias(name) for name, count in names.items())))
