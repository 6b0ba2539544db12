"""Exact support thresholds.

``freq >= min_support * N`` is evaluated in integers: the threshold is read as
an exact decimal fraction p/q and the test becomes ``freq * q >= p * N``. A
floating-point product such as ``0.07 * 100`` would otherwise exceed 7 and drop
an item found in exactly 7 of 100 baskets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_fraction(min_support: float | str | Fraction) -> Fraction:
    """The decimal written for ``min_support`` as an exact fraction."""
    if isinstance(min_support, Fraction):
        f = min_support
    else:
        f = Fraction(str(min_support))
    if f < 0 or f > 1:
        raise ValueError(f"min_support must lie in [0, 1], got {min_support}")
    return f


def meets_support(freq: Column | str, n: Column | int, min_support: float | str | Fraction) -> Column:
    """``freq >= min_support * n`` compared exactly."""
    f = exact_fraction(min_support)
    fq = F.col(freq) if isinstance(freq, str) else freq
    nn = F.lit(n) if isinstance(n, int) else n
    return fq.cast("long") * F.lit(f.denominator) >= nn.cast("long") * F.lit(f.numerator)


def min_count(n: int, min_support: float | str | Fraction) -> int:
    """Smallest integer count meeting the threshold among ``n`` baskets."""
    f = exact_fraction(min_support)
    return -((-f.numerator * n) // f.denominator)
