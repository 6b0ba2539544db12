"""Approximate summaries: basket samples with stated error, mergeable
distinct-count and quantile sketches.

* Supports from a sample: a deterministic hash of ``order_id`` picks each
  basket with probability ``r``; by Hoeffding's inequality a sample of
  ``n >= ln(2m / delta) / (2 eps^2)`` baskets estimates each of ``m`` supports
  within ``eps`` with probability ``1 - delta``. ``r`` follows from that ``n``
  and the exact basket count, so on a small input the sample is everything and
  the estimate exact, while on a large one the work after sampling stays
  bounded by ``n``.
* Distinct orders per key: HyperLogLog sketches (``hll_sketch_agg``), which
  merge across tasks and across separately computed ranges with
  ``hll_union_agg``, so no per-key set of orders is ever held.
* Quantiles: ``percentile_approx`` keeps a mergeable summary whose rank error
  is ``1 / accuracy``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Resolution of the hash that decides sample membership.
_HASH_BUCKETS = 1 << 30


def hoeffding_sample_size(epsilon: float, delta: float, log_estimates: float = 0.0) -> int:
    """Sample size that puts ``exp(log_estimates)`` proportions within ``epsilon``
    each, all together with probability at least ``1 - delta``."""
    return math.ceil((math.log(2.0 / delta) + log_estimates) / (2.0 * epsilon * epsilon))


def sample_rate(required: int, population: int, margin: float = 1.1) -> float:
    """Bernoulli rate whose expected sample is ``margin * required``; 1 when the
    population is not larger than that."""
    if population <= 0:
        return 1.0
    return min(1.0, margin * required / population)


def in_sample(key: Column | str, rate: float, seed: int = 17) -> Column:
    """Deterministic Bernoulli membership from a hash of ``key``; the same key
    is always in or out, so all rows of one order go together."""
    k = F.col(key) if isinstance(key, str) else key
    if rate >= 1.0:
        return F.lit(True)
    threshold = int(rate * _HASH_BUCKETS)
    return F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(_HASH_BUCKETS)) < F.lit(threshold)


def sampled_support(baskets: DataFrame, rate: float, id_col: str = "order_id", seed: int = 17) -> DataFrame:
    """``token, freq_sample, n_sample``: token counts over the sampled baskets."""
    s = baskets.where(in_sample(id_col, rate, seed)).select("items")
    n_s = s.count()
    counts = s.select(F.explode("items").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("freq_sample"))
    return counts.withColumn("n_sample", F.lit(n_s).cast("long"))


def distinct_sketches(df: DataFrame, keys: Sequence[str], id_col: str, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of ``id_col`` per key combination (column ``sketch``)."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(id_col), lg_config_k).alias("sketch"))


def merge_sketches(*tables: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union sketch tables of several ranges into one, without rescanning rows."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def sketch_estimates(sketches: DataFrame, keys: Sequence[str], name: str = "estimate") -> DataFrame:
    return sketches.select(*keys, F.hll_sketch_estimate("sketch").cast("long").alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``keys..., n, q_0, q_1, ...`` with approximate quantiles of ``value``
    (rank error at most ``1/accuracy`` of the group size)."""
    pct = F.percentile_approx(F.col(value), list(qs), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(qs))])
