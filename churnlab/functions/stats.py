"""Statistical distributions as Spark column expressions.

``norm_ppf`` is the inverse of the standard normal CDF by Wichura's
algorithm AS 241 (PPND16, about 16 digits). The coefficients below are the
published ones, in the paper's order.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# AS 241 central region, |p - 0.5| <= 0.425: numerator a0..a7, denominator b1..b7.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
# Intermediate tail, r = sqrt(-log(min(p, 1-p))) <= 5: c0..c7 and d1..d7.
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
# Far tail, r > 5: e0..e7 and f1..f7.
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coef: list[float], x: Column) -> Column:
    """coef[0] + coef[1] x + ... by Horner's rule."""
    acc = F.lit(coef[-1])
    for c in reversed(coef[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def with_norm_ppf(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add ``out``, the standard normal quantile of column ``p`` in (0, 1).

    Intermediate terms are separate columns so that each is evaluated once.
    """
    q = F.col(p) - 0.5
    d = (df.withColumn("__ppf_q", q)
         .withColumn("__ppf_rm", F.lit(0.180625) - F.col("__ppf_q") * F.col("__ppf_q"))
         .withColumn("__ppf_r", F.sqrt(-F.log(F.least(F.col(p), 1.0 - F.col(p)))))
         .withColumn("__ppf_c", F.col("__ppf_r") - 1.6)
         .withColumn("__ppf_f", F.col("__ppf_r") - 5.0))
    central = F.col("__ppf_q") * _poly(_A, F.col("__ppf_rm")) / _poly(_B, F.col("__ppf_rm"))
    inter = _poly(_C, F.col("__ppf_c")) / _poly(_D, F.col("__ppf_c"))
    far = _poly(_E, F.col("__ppf_f")) / _poly(_F, F.col("__ppf_f"))
    tail = F.when(F.col("__ppf_r") <= 5.0, inter).otherwise(far)
    value = F.when(F.abs(F.col("__ppf_q")) <= 0.425, central).otherwise(
        F.when(F.col("__ppf_q") < 0, -tail).otherwise(tail))
    return d.withColumn(out, value).drop("__ppf_q", "__ppf_rm", "__ppf_r", "__ppf_c", "__ppf_f")


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1), as one expression (for small inputs)."""
    q = p - 0.5
    r_mid = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_mid) / _poly(_B, r_mid)
    r = F.sqrt(-F.log(F.least(p, 1.0 - p)))
    inter = _poly(_C, r - 1.6) / _poly(_D, r - 1.6)
    far = _poly(_E, r - 5.0) / _poly(_F, r - 5.0)
    tail = F.when(r <= 5.0, inter).otherwise(far)
    return F.when(F.abs(q) <= 0.425, central).otherwise(F.when(q < 0, -tail).otherwise(tail))


def norm_sf(z: Column) -> Column:
    """Upper tail of the standard normal, 1 - Phi(z).

    A vectorised Python helper, meant for a few summary values (one per
    tested column), since Spark has no error function. It is defined inside
    this function so that it ships to the workers by value.
    """
    def upper_tail(v: pd.Series) -> pd.Series:
        return v.map(lambda x: None if x is None or x != x else 0.5 * math.erfc(x / math.sqrt(2.0)))

    return pandas_udf(upper_tail, "double")(z)


def with_dagostino_k2(df: DataFrame, n: str, g1: str, g2: str, k2: str = "k2",
                      p: str = "p_value") -> DataFrame:
    """Add D'Agostino-Pearson K^2 and its p-value from n, skewness g1 and excess kurtosis g2.

    Uses the skewness and kurtosis transforms of D'Agostino, Belanger and
    D'Agostino (1990); the p-value is the chi-square(2) tail exp(-K^2/2).
    Each intermediate term is its own column.
    """
    c = F.col
    steps = [
        ("__n", c(n).cast("double")),
        # Skewness transform.
        ("__y", c(g1) * F.sqrt((c("__n") + 1) * (c("__n") + 3) / (6.0 * (c("__n") - 2)))),
        ("__beta2", 3.0 * (c("__n") * c("__n") + 27 * c("__n") - 70) * (c("__n") + 1) * (c("__n") + 3)
         / ((c("__n") - 2) * (c("__n") + 5) * (c("__n") + 7) * (c("__n") + 9))),
        ("__w2", -1.0 + F.sqrt(2.0 * (c("__beta2") - 1.0))),
        ("__delta", 1.0 / F.sqrt(0.5 * F.log(c("__w2")))),
        ("__ya", c("__y") / F.sqrt(2.0 / (c("__w2") - 1.0))),
        ("__zs", c("__delta") * F.log(c("__ya") + F.sqrt(c("__ya") * c("__ya") + 1.0))),
        # Kurtosis transform (b2 is the non-excess kurtosis).
        ("__x", (c(g2) + 3.0 - 3.0 * (c("__n") - 1) / (c("__n") + 1))
         / F.sqrt(24.0 * c("__n") * (c("__n") - 2) * (c("__n") - 3)
                  / ((c("__n") + 1) * (c("__n") + 1) * (c("__n") + 3) * (c("__n") + 5)))),
        ("__sb1", 6.0 * (c("__n") * c("__n") - 5 * c("__n") + 2) / ((c("__n") + 7) * (c("__n") + 9))
         * F.sqrt(6.0 * (c("__n") + 3) * (c("__n") + 5) / (c("__n") * (c("__n") - 2) * (c("__n") - 3)))),
        ("__a", 6.0 + 8.0 / c("__sb1") * (2.0 / c("__sb1") + F.sqrt(1.0 + 4.0 / (c("__sb1") * c("__sb1"))))),
        ("__den", 1.0 + c("__x") * F.sqrt(2.0 / (c("__a") - 4.0))),
        ("__t2", F.signum(c("__den")) * F.pow((1.0 - 2.0 / c("__a")) / F.abs(c("__den")), 1.0 / 3.0)),
        ("__zk", (1.0 - 2.0 / (9.0 * c("__a")) - c("__t2")) / F.sqrt(2.0 / (9.0 * c("__a")))),
        (k2, c("__zs") * c("__zs") + c("__zk") * c("__zk")),
        (p, F.exp(-c(k2) / 2.0)),
    ]
    for name, expr in steps:
        df = df.withColumn(name, expr)
    return df.drop(*[name for name, _ in steps if name not in (k2, p)])


def chi_square_sf(x: Column, freedom: Column) -> Column:
    """Upper tail of the chi-square distribution with whole degrees of freedom.

    A vectorised Python helper for a few summary values, like ``norm_sf``. Two
    more degrees of freedom add one term, starting from those for one or two.
    """
    def tail(value: float, k: int) -> float | None:
        if value is None or value != value:
            return None
        y = value / 2
        if y <= 0:
            return 1.0
        half = 0.5 if k % 2 else 1.0
        total = math.erfc(math.sqrt(y)) if k % 2 else math.exp(-y)
        while half < k / 2:
            total += math.exp(half * math.log(y) - y - math.lgamma(half + 1))
            half += 1
        return min(total, 1.0)

    def upper_tail(v: pd.Series, k: pd.Series) -> pd.Series:
        return pd.Series([tail(a, int(b)) if b == b else None for a, b in zip(v, k)], dtype="float64")

    return pandas_udf(upper_tail, "double")(x, freedom)
