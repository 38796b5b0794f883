"""Presentation formats: thousands separators, fixed decimals and percent signs.

Values are rounded half away from zero with ``round`` before formatting,
so the printed digits do not depend on the formatter's own tie rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlab.functions.columns import col


def thousands(c: Column | str) -> Column:
    """An integer with ',' thousands separators, e.g. 12,345."""
    return F.format_number(col(c).cast("bigint"), 0)


def money(c: Column | str, places: int = 2) -> Column:
    """Money with ',' separators and fixed decimals, e.g. 1,234,567.80."""
    return F.format_number(F.round(col(c), places), places)


def percent(c: Column | str, places: int = 2) -> Column:
    """A percentage with fixed decimals and ' %', e.g. '20.37 %'."""
    return F.concat(F.format_number(F.round(col(c), places), places), F.lit(" %"))
