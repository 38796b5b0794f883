"""Normality tests of the continuous customer columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab import presets
from churnlab.operators import normality
from churnlab.sources.tables import customer_records


def dagostino_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """D'Agostino-Pearson omnibus test of each continuous column."""
    return normality.dagostino_test(customer_records(spark, data_dir), presets.CONTINUOUS_COLUMNS)


def _dagostino_sql(c: str) -> str:
    return f"""
SELECT '{c}' AS "column", n, CASE WHEN m2 > 0 THEN g1 END AS skewness, CASE WHEN m2 > 0 THEN g2 END AS kurtosis,
       CASE WHEN n >= 8 AND m2 > 0 THEN zs * zs + zk * zk END AS k2,
       CASE WHEN n >= 8 AND m2 > 0 THEN EXP(-(zs * zs + zk * zk) / 2) END AS p_value
FROM (
  SELECT *, (t1 - SIGN(den) * POW((1 - 2 / a) / ABS(den), 1.0 / 3)) / SQRT(2 / (9 * a)) AS zk,
         dl * LN(y / al + SQRT((y / al) * (y / al) + 1)) AS zs
  FROM (
    SELECT *, 1 - 2 / (9 * a) AS t1, 1 + x * SQRT(2 / (a - 4)) AS den
    FROM (
      SELECT *, 6 + 8 / sb1 * (2 / sb1 + SQRT(1 + 4 / (sb1 * sb1))) AS a,
             1 / SQRT(0.5 * LN(w2)) AS dl, SQRT(2 / (w2 - 1)) AS al
      FROM (
        SELECT *, -1 + SQRT(2 * (beta2 - 1)) AS w2,
               6.0 * (nd * nd - 5 * nd + 2) / ((nd + 7) * (nd + 9))
                 * SQRT(6.0 * (nd + 3) * (nd + 5) / (nd * (nd - 2) * (nd - 3))) AS sb1,
               (g2 + 3 - 3.0 * (nd - 1) / (nd + 1))
                 / SQRT(24.0 * nd * (nd - 2) * (nd - 3) / ((nd + 1) * (nd + 1) * (nd + 3) * (nd + 5))) AS x
        FROM (
          SELECT *, g1 * SQRT((nd + 1) * (nd + 3) / (6.0 * (nd - 2))) AS y,
                 3.0 * (nd * nd + 27 * nd - 70) * (nd + 1) * (nd + 3)
                   / ((nd - 2) * (nd + 5) * (nd + 7) * (nd + 9)) AS beta2
          FROM (
            SELECT n, n::DOUBLE AS nd, m2, CASE WHEN m2 > 0 THEN m3 / POW(m2, 1.5) END AS g1,
                   CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS g2
            FROM (
              SELECT COUNT(x)::BIGINT AS n, AVG(POW(x - mu, 2)) AS m2, AVG(POW(x - mu, 3)) AS m3,
                     AVG(POW(x - mu, 4)) AS m4
              FROM (SELECT "{c}"::DOUBLE AS x, AVG("{c}"::DOUBLE) OVER () AS mu FROM customer_records
                    WHERE "{c}" IS NOT NULL)
            )
          )
        )
      )
    )
  )
)"""


DAGOSTINO_NORMALITY_SQL = "\nUNION ALL\n".join(_dagostino_sql(c) for c in presets.CONTINUOUS_COLUMNS)


def shapiro_wilk_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk W and p-value of each continuous column over all its values."""
    return normality.shapiro_test(customer_records(spark, data_dir), presets.CONTINUOUS_COLUMNS)


def normality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tests per continuous column and whether normality holds at alpha 0.05."""
    return normality.normality_report(customer_records(spark, data_dir), presets.CONTINUOUS_COLUMNS)
