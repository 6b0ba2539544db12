"""Exact comparison of quotients of whole numbers.

Two shares that are equal as fractions can differ in the last digit once divided
as doubles, and large ones that differ can round to the same double.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits after the decimal point that one part of a sort key holds.
_DIGITS = 18


def whole(value: Column | str | int) -> Column:
    """``value`` as a whole number of up to 38 digits."""
    col = F.col(value) if isinstance(value, str) else F.lit(value) if isinstance(value, int) else value
    return col.cast("decimal(38,0)")


def quotient_order(numerator: Column, denominator: Column) -> Column:
    """A value that sorts like ``numerator / denominator``, both from 0 on.

    It holds 36 digits after the point, which tell any two quotients apart whose
    denominators stay below 10**18.
    """
    n, d = whole(numerator), whole(denominator)
    parts = [F.call_function("div", n, d)]
    for _ in range(2):
        n = whole(n % d) * F.lit(10**_DIGITS).cast("decimal(19,0)")
        parts.append(F.call_function("div", n, d))
    return F.struct(*(p.alias(f"part{i}") for i, p in enumerate(parts)))


def at_least(numerator: Column, denominator: Column, least: float | str | Fraction) -> Column:
    """``numerator / denominator >= least`` for a positive denominator. A
    denominator of 0 stands for an infinite value if the numerator is positive."""
    f = least if isinstance(least, Fraction) else Fraction(str(least))
    return whole(numerator) * whole(f.denominator) >= whole(denominator) * whole(f.numerator)
