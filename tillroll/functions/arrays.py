"""Array expressions for item sets: k-combinations and bitmask subsets.

They run as higher-order functions on the JVM, one basket at a time, so a
basket's subsets never leave its row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def combinations(items: Column | str, k: int) -> Column:
    """All k-element sub-arrays of ``items``, keeping element order.

    For a sorted array the results are sorted too. Yields an empty array when
    the input has fewer than ``k`` elements.
    """
    arr = _c(items)
    if k < 1:
        raise ValueError("k must be at least 1")
    if k == 1:
        return F.transform(arr, lambda x: F.array(x))
    n = F.size(arr)

    def starting_at(i: Column) -> Column:
        rest = F.slice(arr, i + 1, n - i)
        return F.transform(combinations(rest, k - 1), lambda c: F.concat(F.array(F.element_at(arr, i)), c))

    return F.when(
        n >= k, F.flatten(F.transform(F.sequence(F.lit(1), n - k + 1), starting_at))
    ).otherwise(F.filter(F.array(arr), lambda x: F.lit(False)))


def subset_by_mask(items: str, mask: str) -> Column:
    """Members of column ``items`` whose 0-based position has its bit set in
    column ``mask``."""
    return F.expr(f"filter(`{items}`, (x, i) -> (shiftright(`{mask}`, i) & 1) = 1)")


def high_masks(items: str) -> Column:
    """Choices of members from the upper half of the positions of the array in
    column ``items``, as bit masks over all positions."""
    half = f"cast(size(`{items}`) div 2 as int)"
    return F.expr(f"transform(sequence(0L, shiftleft(1L, size(`{items}`) - {half}) - 1L), m -> shiftleft(m, {half}))")


def low_masks(items: str, high: str) -> Column:
    """Masks that complete one of :func:`high_masks` to every non-empty proper
    subset of the array in column ``items``."""
    low = f"sequence(0L, shiftleft(1L, cast(size(`{items}`) div 2 as int)) - 1L)"
    whole = f"shiftleft(1L, size(`{items}`)) - 1L"
    return F.expr(f"filter(transform({low}, m -> m | `{high}`), m -> m > 0 and m < {whole})")
