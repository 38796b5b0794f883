"""One spelling per value, no padding and no impossible numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trimmed(c: Column | str) -> Column:
    """Text without the white space around it, of any kind that Unicode knows; NULL if nothing is left."""
    text = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(text != "", text)


def one_spelling(text: Column, spellings: Mapping[str, Sequence[str]]) -> Column:
    """The name whose spellings include the text, whatever its case and accents; other texts stay."""
    plain = F.collate(text, "UNICODE_CI_AI")
    known = F.lit(None).cast("string")
    for name, variants in reversed(spellings.items()):
        known = F.when(plain.isin(*variants), F.lit(name)).otherwise(known)
    return F.coalesce(known, text)


def clean_records(records: DataFrame, key: Sequence[str], texts: Mapping[str, Mapping[str, Sequence[str]]],
                  rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Clean values, keep one of the copies that share ``key``, and say what was mended.

    ``texts`` maps text columns to the spellings of their values; ``rules`` name
    what a bad number looks like, which becomes NULL. ``fixes`` lists the columns
    whose value changed. Cleaning clean rows changes nothing.
    """
    clean = {c: one_spelling(trimmed(c), spellings) if spellings else trimmed(c) for c, spellings in texts.items()}
    clean |= {c: F.when(F.expr(f"`{c}` {bad}"), None).otherwise(F.col(c)) for c, bad in rules}
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(clean[c]), F.lit(c)) for c in records.columns if c in clean]))
    return (records.dropDuplicates(list(key))
            .select(*[clean.get(c, F.col(c)).alias(c) for c in records.columns], changed.alias("fixes")))
