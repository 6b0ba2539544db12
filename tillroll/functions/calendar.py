"""Calendar labels of a wall-clock timestamp.

Order times are ``TIMESTAMP_NTZ`` (shop wall-clock, no zone), so the labels are
formatted directly, with no time-zone shift. All are built-in expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Orders stamped before this instant carry a client default, not a real time.
EARLIEST_VALID_TS = "2000-01-01 00:00:00"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' of the timestamp, e.g. '2021-07'."""
    return F.date_format(_c(ts), "yyyy-MM")


def year_quarter(ts: Column | str) -> Column:
    """Four-digit year, 'Q' and calendar quarter 1..4, e.g. '2021Q3'."""
    t = _c(ts)
    return F.concat(F.date_format(t, "yyyy"), F.lit("Q"), F.quarter(t).cast("string"))


def day_of_week(ts: Column | str) -> Column:
    """Full English weekday name, 'Monday' .. 'Sunday'."""
    return F.date_format(_c(ts), "EEEE")


def calendar_year(ts: Column | str) -> Column:
    return F.year(_c(ts))


def is_valid_order_ts(ts: Column | str) -> Column:
    """True for a present timestamp on or after 2000-01-01 (not a client default)."""
    t = _c(ts)
    return t.isNotNull() & (t >= F.lit(EARLIEST_VALID_TS).cast("timestamp_ntz"))


def quarter_index(year_quarter_label: Column | str) -> Column:
    """Consecutive integer for a 'yyyyQn' label: year * 4 + quarter - 1."""
    q = _c(year_quarter_label)
    return F.substring(q, 1, 4).cast("int") * 4 + F.substring(q, 6, 1).cast("int") - 1


def quarter_label(index: Column | str) -> Column:
    """Inverse of :func:`quarter_index`."""
    i = _c(index)
    return F.format_string("%04dQ%d", F.floor(i / 4).cast("int"), (i % 4 + 1).cast("int"))


def month_index(year_month_label: Column | str) -> Column:
    """Consecutive integer for a 'yyyy-MM' label: year * 12 + month - 1."""
    m = _c(year_month_label)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1
