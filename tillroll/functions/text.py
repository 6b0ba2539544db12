"""Text expressions: payment-method normalisation, basket tokens and the two
export styles of an item set."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token prefixes used by the tagged mining runs.
PAYMENT_PREFIX = "支付方式_"
STATUS_PREFIX = "STATUS_"
# Separator between a parent name and a leaf name in multi-level tokens.
LEVEL_SEPARATOR = "_"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_method(method: Column | str) -> Column:
    """Payment method with leading/trailing spaces removed; blank becomes NULL."""
    return F.nullif(F.trim(_c(method)), F.lit(""))


def prefixed_token(prefix: str, value: Column | str) -> Column:
    """``prefix + value``, NULL when the value is NULL."""
    return F.concat(F.lit(prefix), _c(value))


def qualified_leaf(parent: Column | str, leaf: Column | str, sep: str = LEVEL_SEPARATOR) -> Column:
    """Parent-qualified leaf token, e.g. 'P_L'. Never split it back on ``sep``."""
    return F.concat(_c(parent), F.lit(sep), _c(leaf))


def joined_style(items: Column | str) -> Column:
    """Members sorted by code point and joined by ', '."""
    return F.array_join(F.array_sort(_c(items)), ", ")


def frozenset_style(items: Column | str) -> Column:
    """"frozenset({'a', 'b'})" text; quotes and backslashes inside a member are
    preceded by a backslash."""
    quoted = F.transform(
        F.array_sort(_c(items)),
        lambda x: F.concat(F.lit("'"), F.regexp_replace(x, r"([\\'])", r"\\$1"), F.lit("'")),
    )
    return F.concat(F.lit("frozenset({"), F.array_join(quoted, ", "), F.lit("})"))


def format_itemsets(df, cols: list[str], style: str = "joined"):
    """Render array columns ``cols`` of ``df`` as text in ``style``
    ('joined' or 'frozenset'), keeping the column names."""
    render = {"joined": joined_style, "frozenset": frozenset_style}[style]
    return df.select(*[render(c).alias(c) if c in cols else F.col(c) for c in df.columns])
