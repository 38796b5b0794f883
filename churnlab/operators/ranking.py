"""Global ranks and running sums without funnelling a group into one task.

A window ordered over a whole group runs in a single task. Here rows are
range-partitioned over (group, order value) and written once with the number
of their range, so every later step sees the same ranges. Each range is
summed or ranked by its own window, and what the group's earlier ranges hold
(one row per group and range) is added as an offset. A large group spreads
over many ranges and small groups share one, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import BROADCAST_ROW_LIMIT, stored

RANGE = "__range"
# Rows of a range, about, in a table too large for the session's number of shuffle partitions.
ROWS_PER_RANGE = 1_000_000
# Copies of one row that a single task writes when a split falls among them.
COPIES_PER_TASK = 1_000_000


def _in_ranges(df: DataFrame, by: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``df`` partitioned by ranges of (``by``, ``order``), more of them the more rows there are."""
    needed = math.ceil(df.count() / ROWS_PER_RANGE)
    number = [needed] if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return df.repartitionByRange(*number, *by, *order)


def order_ranges(df: DataFrame, by: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``df`` stored with ``__range``, the place of the row's range in the order of (``by``, ``order``).

    Rows equal in all these columns share a range.
    """
    return stored(_in_ranges(df, by, order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def _earlier_ranges(ranged: DataFrame, by: Sequence[str], totals: Mapping[str, Column], *own: Column) -> DataFrame:
    """For each group and range: the sum of each total over the group's earlier ranges, and ``own`` aggregates."""
    before = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.groupBy(*by, RANGE).agg(*[e.alias(n) for n, e in totals.items()], *own)
            .withColumns({n: F.coalesce(F.sum(n).over(before), F.lit(0)) for n in totals}))


def _with_ranges(ranged: DataFrame, by: Sequence[str], ranges: DataFrame, few: bool = False) -> DataFrame:
    """Add to each row what ``ranges`` holds for its group and range; ``few`` ranges go to every task."""
    keys = {k: f"__key_{k}" for k in [*by, RANGE]}
    ranges = ranges.withColumnsRenamed(keys)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(renamed)) for k, renamed in keys.items()])
    return ranged.join(F.broadcast(ranges) if few else ranges, same).drop(*keys.values())


def running_sums(df: DataFrame, by: Sequence[str], order: str, sums: Sequence[str],
                 descending: bool = False) -> DataFrame:
    """Add ``cum_<s>``: the sum of ``s`` over rows of the same ``by`` group
    whose ``order`` value is at or before this row's (ties included).

    ``descending`` sums from the largest ``order`` value down. A table that
    already went through ``order_ranges`` with the same columns keeps its ranges.
    """
    direction = F.desc(order) if descending else F.asc(order)
    ranged = df if RANGE in df.columns else order_ranges(df, by, [direction])
    within = (Window.partitionBy(*by, RANGE).orderBy(direction)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = _with_ranges(ranged, by, _earlier_ranges(ranged, by, {f"__before_{s}": F.sum(s) for s in sums}))
    out = out.withColumns({f"cum_{s}": F.col(f"__before_{s}") + F.sum(s).over(within) for s in sums})
    return out.drop(*[f"__before_{s}" for s in sums], *([] if RANGE in df.columns else [RANGE]))


def _cutoff(hashes: DataFrame, share: float) -> tuple[int | None, int]:
    """The hash at which the first ``share`` of rows ends, and how many of its rows still belong to them.

    Found 16 bits at a time from counts per prefix (at most 65,536 rows each).
    The hash is None if all rows belong to them.
    """
    wanted, prefix = None, None
    for shift in (48, 32, 16, 0):
        counts = hashes.groupBy(F.shiftright("h", shift).alias("prefix")).count().collect()
        if wanted is None:
            wanted = math.ceil(share * sum(r["count"] for r in counts))
        for prefix, count in sorted(counts):
            if count > wanted:
                break
            wanted -= count
        else:
            return None, 0
        hashes = hashes.where(F.shiftright("h", shift) == prefix)
    return prefix, wanted


def seeded_split(df: DataFrame, test_size: float, seed: int) -> DataFrame:
    """Add ``split``: 'test' for exactly ceil(test_size * n) rows, else 'train'.

    Rows are ordered by a hash of the seed and their values and the first
    ones form the test set, so the result depends only on the seed and the
    data. If the cut falls among copies of one row, they are counted and
    written out again, so many for each side.
    """
    cols = df.columns
    # With the sign bit flipped, signed comparison orders hashes as unsigned numbers.
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseXOR(F.lit(-(1 << 63)))
    cut, copies = _cutoff(stored(df.select(h.alias("h")), "hashes"), test_size)
    if cut is None:
        return df.withColumn("split", F.lit("test"))
    whole = df.withColumn("split", F.when(h < cut, "test").otherwise("train"))
    if copies == 0:
        return whole
    before = Window.orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    at_cut = df.where(h == cut).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    tested = F.least(F.greatest(copies - F.coalesce(F.sum("__n").over(before), F.lit(0)), F.lit(0)), F.col("__n"))
    parts = (at_cut.withColumn("__test", tested)
             .select(*cols, F.inline(F.array(
                 F.struct(F.lit("test").alias("split"), F.col("__test").alias("__rows")),
                 F.struct(F.lit("train").alias("split"), (F.col("__n") - F.col("__test")).alias("__rows")))))
             .where("__rows > 0")
             .withColumn("__part", F.explode(F.sequence(F.lit(0), F.floor((F.col("__rows") - 1) / COPIES_PER_TASK))))
             .repartition("split", "__part"))
    size = F.least(F.lit(COPIES_PER_TASK), F.col("__rows") - F.col("__part") * COPIES_PER_TASK)
    again = parts.withColumn("__copy", F.explode(F.sequence(F.lit(1), size))).select(*cols, "split")
    return whole.where(h != cut).unionByName(again)


def row_numbers(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], out: str) -> DataFrame:
    """Add ``out``: the row's number, from 1, within its ``by`` group in the given order.

    Rows are counted as they are written in order, so they are shuffled only once.
    """
    ranged = stored(_in_ranges(df, by, order).sortWithinPartitions(*by, *order)
                    .withColumns({RANGE: F.spark_partition_id(), "__at": F.monotonically_increasing_id()}), "ranges")
    ranges = _earlier_ranges(ranged, by, {"__before": F.count(F.lit(1))}, F.min("__at").alias("__first"))
    few = ranges.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    numbered = _with_ranges(ranged, by, ranges, few)
    number = F.col("__before") + F.col("__at") - F.col("__first") + 1
    return numbered.withColumn(out, number).drop("__before", "__first", "__at", RANGE)


def with_neighbour(ranged: DataFrame, by: Sequence[str], order: str, value: str, out: str, step: int) -> DataFrame:
    """Add ``out``: ``value`` of the row before (``step`` -1) or after (1) this one in its ``by`` group.

    ``ranged`` comes from ``order_ranges``; ``order`` is unique within a group. At the
    edge of a range, the value is that of the nearest row in the neighbouring range.
    """
    within = Window.partitionBy(*by, RANGE).orderBy(order)
    nearest = (F.max_by if step < 0 else F.min_by)(F.struct(F.col(value).alias("v")), order)
    edges = (ranged.groupBy(*by, RANGE).agg(nearest.alias("__edge"))
             .withColumn("__edge", F.lag("__edge", -step).over(Window.partitionBy(*by).orderBy(RANGE))))
    near = F.lag(F.struct(F.col(value).alias("v")), -step).over(within)
    return (ranged.withColumn("__near", near).join(edges, [*by, RANGE], "left")
            .withColumn(out, F.coalesce("__near", "__edge")["v"]).drop("__near", "__edge"))


def stratified_folds(df: DataFrame, target: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` (0..k-1) so that fold sizes differ by at most one within each class.

    Rows are ranked within their class by a seeded hash; the rank modulo k
    is the fold. Copies of a row share a hash and are spread by a second,
    random key, which is stored with the ranges. A missing class is a class.
    """
    keyed = df.withColumns({"__h": F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), "__tie": F.rand(seed)})
    numbered = row_numbers(keyed, [target], ["__h", "__tie"], "__number")
    return numbered.withColumn("fold", ((F.col("__number") - 1) % k).cast("int")).drop("__h", "__tie", "__number")
