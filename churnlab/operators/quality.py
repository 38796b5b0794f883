"""Data-quality checks.

Rules describe bad rows: ``("Age", "<= 0")`` counts rows where ``Age <= 0``
is true. A NULL never breaks a value or date rule. All checks of a gate are
evaluated in one aggregate, a single scan, and the report is a small table
of ``(dataset, check, column, rule, violations, passed)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab import presets


def rule_predicate(column: str, rule: str) -> Column:
    """The predicate ``<column> <rule>``, e.g. ``Age <= 0``."""
    return F.expr(f"`{column}` {rule}")


def _report(df: DataFrame, dataset: str, checks: list[tuple[str, str, str, Column, str]]) -> DataFrame:
    """Evaluate all checks in one aggregate.

    ``checks`` holds ``(check, column, rule, violation_count, pass_kind)``;
    pass_kind ``zero`` passes when there are no violations, ``positive``
    when the count is above zero, ``always`` always passes.
    """
    aggs = [expr.alias(f"v{i}") for i, (_, _, _, expr, _) in enumerate(checks)]
    row = df.agg(*aggs)
    structs = []
    for i, (check, column, rule, _, kind) in enumerate(checks):
        v = F.col(f"v{i}").cast("bigint")
        passed = {"zero": v == 0, "positive": v > 0, "always": F.lit(True)}[kind]
        structs.append(F.struct(
            F.lit(dataset).alias("dataset"), F.lit(check).alias("check"),
            F.lit(column).alias("column"), F.lit(rule).alias("rule"),
            v.alias("violations"), passed.alias("passed")))
    return row.select(F.inline(F.array(*structs)))


def volumetry(df: DataFrame) -> DataFrame:
    """One row: number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL count per required column."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("nulls"),
                 (F.col(c) == 0).alias("passed")) for c in cols])))


def check_numeric_rules(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows matching each violation predicate, one row per rule."""
    row = df.agg(*[F.count_if(rule_predicate(c, r)).alias(f"v{i}") for i, (c, r) in enumerate(rules)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"),
                 F.col(f"v{i}").cast("bigint").alias("violations"),
                 (F.col(f"v{i}") == 0).alias("passed")) for i, (c, r) in enumerate(rules)])))


def check_date_order(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows whose end column is strictly before its start column."""
    row = df.agg(*[F.count_if(F.col(e) < F.col(s)).alias(f"v{i}") for i, (e, s) in enumerate(rules)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(e).alias("end_column"), F.lit(s).alias("start_column"),
                 F.col(f"v{i}").cast("bigint").alias("violations"),
                 (F.col(f"v{i}") == 0).alias("passed")) for i, (e, s) in enumerate(rules)])))


class QualityError(ValueError):
    """Raised by a quality gate that is told to fail on the first failed rule."""


def quality_gate(df: DataFrame, dataset: str,
                 not_null: Sequence[str] = (),
                 numeric: Sequence[tuple[str, str]] = (),
                 dates: Sequence[tuple[str, str]] = (),
                 fail_on_error: bool = False) -> DataFrame:
    """Volumetry, not-null, numeric and date checks in one scan.

    With ``fail_on_error`` the report is evaluated and the first failed
    rule, in the order not-null, numeric, date, raises ``QualityError``.
    An empty table gives zero violations and no error.
    """
    checks: list[tuple[str, str, str, Column, str]] = [
        ("volumetry", "rows", "count", F.count(F.lit(1)), "positive"),
        ("volumetry", "columns", "count", F.lit(len(df.columns)), "always"),
    ]
    checks += [("not_null", c, "not null", F.count_if(F.col(c).isNull()), "zero") for c in not_null]
    checks += [("numeric", c, r, F.count_if(rule_predicate(c, r)), "zero") for c, r in numeric]
    checks += [("date", e, f"{e} < {s}", F.count_if(F.col(e) < F.col(s)), "zero") for e, s in dates]
    report = _report(df, dataset, checks)
    if fail_on_error:
        report = report.cache()
        failed = [r for r in report.where(~F.col("passed") & (F.col("check") != "volumetry")).collect()]
        order = {"not_null": 0, "numeric": 1, "date": 2}
        if failed:
            first = min(failed, key=lambda r: order[r["check"]])
            raise QualityError(
                f"{dataset}: {first['check']} check failed on {first['column']} "
                f"({first['rule']}): {first['violations']} violations")
    return report


def failed_rules(not_null: Sequence[str] = presets.NOT_NULL_COLUMNS,
                 numeric: Sequence[tuple[str, str]] = presets.NUMERIC_RULES) -> Column:
    """Array of the rule names a row breaks, in rule order; empty when valid."""
    named = [(f"{c} is null", F.col(c).isNull()) for c in not_null]
    named += [(f"{c} {r}", rule_predicate(c, r)) for c, r in numeric]
    empty = F.array().cast("array<string>")
    # Concatenated one-element arrays compile into generated code, unlike a lambda filter.
    return F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in named])


def any_rule_broken(numeric: Sequence[tuple[str, str]] = presets.NUMERIC_RULES) -> Column:
    """True when a row breaks at least one numeric rule (NULL never breaks one)."""
    cond = None
    for c, r in numeric:
        p = F.coalesce(rule_predicate(c, r), F.lit(False))
        cond = p if cond is None else cond | p
    return cond


def quality_by_file(df: DataFrame, file_col: str = "source_file",
                    load_col: str = "loaded_at") -> DataFrame:
    """Quality counts per delivered file.

    Whole rows are first grouped to count repeats (one shuffle keyed by the
    full row, well spread), then folded per file.
    """
    cols = df.columns
    rows = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
            .select(F.col(file_col), F.col(load_col), F.col("__n"),
                    F.col("CustomerId").isNull().alias("__null_id"),
                    F.col("Surname").isNull().alias("__null_surname"),
                    any_rule_broken().alias("__bad")))
    return rows.groupBy(file_col).agg(
        F.sum("__n").alias("rows"),
        F.sum(F.when(F.col("__null_id"), F.col("__n")).otherwise(0)).alias("null_ids"),
        F.sum(F.when(F.col("__null_surname"), F.col("__n")).otherwise(0)).alias("null_surnames"),
        F.sum(F.when(F.col("__bad"), F.col("__n")).otherwise(0)).alias("value_violations"),
        F.sum(F.col("__n") - 1).alias("repeated_rows"),
        F.max(load_col).alias("loaded_at"),
    )
