"""Column expressions that put numbers into labelled bands.

All bands are plain ``CASE WHEN`` chains, so they run inside whole-stage
code generation. ``cut`` handles both closed sides; the presets follow the
project's own edges, which do not always match their labels (age 18 has no
age group, age 25 lands in ``18_24``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlab import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut(x: Column | str, bins: Sequence[tuple], right: bool = True,
        include_lowest: bool = False) -> Column:
    """Label ``x`` by the first interval that holds it, else NULL.

    ``bins`` is a list of ``(lower, upper, label)``; an upper of None means
    no upper edge. With ``right=True`` intervals are ``(lower, upper]``,
    otherwise ``[lower, upper)``. ``include_lowest`` closes the first
    interval's lower edge when ``right=True``.
    """
    x = _col(x)
    expr = None
    for i, (lo, hi, label) in enumerate(bins):
        if right:
            low_ok = x >= lo if (include_lowest and i == 0) else x > lo
            cond = low_ok if hi is None else low_ok & (x <= hi)
        else:
            cond = x >= lo if hi is None else (x >= lo) & (x < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_bucket(age: Column | str = "Age") -> Column:
    """Young below 30, Adult from 30 to 50, else Senior (NULL too)."""
    age = _col(age)
    return (F.when(age < 30, "Young")
            .when(age.between(30, 50), "Adult")
            .otherwise("Senior"))


def tenure_bucket(tenure: Column | str = "Tenure") -> Column:
    """New customer up to 3 years, Mid tenure 4 to 7, else Long term (NULL too)."""
    tenure = _col(tenure)
    return (F.when(tenure <= 3, "New customer")
            .when(tenure.between(4, 7), "Mid tenure")
            .otherwise("Long term"))


def age_group(age: Column | str = "Age") -> Column:
    return cut(age, presets.AGE_GROUPS, right=True)


def tenure_group(tenure: Column | str = "Tenure") -> Column:
    return cut(tenure, presets.TENURE_GROUPS, right=False)


def credit_band(score: Column | str = "CreditScore") -> Column:
    return cut(score, presets.CREDIT_BANDS, right=True)


def age_band(age: Column | str = "Age") -> Column:
    return cut(age, presets.AGE_BANDS, right=True)


def has_balance(balance: Column | str = "Balance") -> Column:
    """1 when the balance is positive, else 0."""
    return F.when(_col(balance) > 0, 1).otherwise(0)


def product_band(n: Column | str = "NumOfProducts") -> Column:
    """1, 2, or 3 and more products; anything else is NULL."""
    n = _col(n)
    return (F.when(n == 1, "1_Product")
            .when(n == 2, "2_Products")
            .when(n >= 3, "3_MoreProducts"))


def edge_bin(x: Column | str, edges: Column) -> Column:
    """Zero-based bin of ``x`` among ascending ``edges``.

    The bin is the number of edges strictly below ``x``, minus one, and never
    below zero, so the lowest edge falls in bin 0 and each bin is
    right-closed. NULL ``x`` gives NULL.
    """
    x = _col(x)
    below = F.size(F.filter(edges, lambda e: e < x))
    return F.when(x.isNotNull(), F.greatest(below - 1, F.lit(0)).cast("int"))


def equal_width_edges(lo: Column, hi: Column, n: int) -> Column:
    """``n + 1`` equal-width edges from ``lo`` to ``hi``."""
    return F.array(*[lo + (hi - lo) * F.lit(k / n) for k in range(n + 1)])


def label_of(index: Column, labels: Sequence[str]) -> Column:
    """The label at a zero-based index, NULL outside the list or for a NULL index."""
    expr = None
    for i, s in enumerate(labels):
        expr = F.when(index == i, F.lit(s)) if expr is None else expr.when(index == i, F.lit(s))
    return expr if expr is not None else F.lit(None).cast("string")
