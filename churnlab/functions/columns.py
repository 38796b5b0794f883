"""Small column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when it is false or unknown."""
    return F.when(cond, 1).otherwise(0)


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when the divisor is positive, else NULL."""
    num, den = col(num), col(den)
    return F.when(den > 0, num / den)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL for a zero or NULL divisor (never raises)."""
    return F.try_divide(col(num), col(den))


def rate(cond: Column) -> Column:
    """Share of rows where ``cond`` is true, as an aggregate."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col(ts), F.current_timezone()))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_quarter(ts: Column | str) -> Column:
    """First day of the UTC calendar quarter of a timestamp."""
    return F.trunc(utc_date(ts), "quarter")


def map_labels(c: Column | str, mapping: Mapping, keep_unmapped: bool = False) -> Column:
    """Replace codes by labels; unknown codes give NULL or stay as they are."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*items), col(c))
    return F.coalesce(looked_up, col(c).cast("string")) if keep_unmapped else looked_up


def as_text(c: Column | str) -> Column:
    """A value as text; integers in plain decimal."""
    return col(c).cast("string")
