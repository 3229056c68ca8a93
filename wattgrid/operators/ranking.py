"""Exact ranks and medians without collecting a group into one task.

``global_positions`` numbers rows in a total order.  The rows are
range-partitioned and sorted (so a hot key is spread over many partitions)
and stored once with an id that holds the partition and the row's place in
it; the counts and the rows are then read from the same stored table, so both
always speak of the same partitions.  A partition's offset is the sum of the
counts before it.  Only the per-partition counts (one row per partition) are
windowed together.  This gives exact ranks inside skewed groups, e.g. for
exact medians.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.session import materialize

# monotonically_increasing_id keeps the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def _stored_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted and stored, with ``_part`` and ``_place`` (from 0) of each row."""
    stored = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    return stored.withColumns({
        "_part": F.shiftright("_id", _PLACE_BITS),
        "_place": F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)),
    }).drop("_id")


def _offsets(ordered: DataFrame, amount: Column) -> DataFrame:
    """Per partition the sum of ``amount`` over all partitions before it."""
    sums = ordered.groupBy("_part").agg(amount.alias("_w"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("_part", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_off"))


def global_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` (ties broken arbitrarily)."""
    ordered = _stored_in_order(df, order)
    offsets = _offsets(ordered, F.count(F.lit(1)))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.col("_place") + 1).cast("bigint"))
            .drop("_part", "_off", "_place"))


def weighted_positions(df: DataFrame, order: list[Column], weight: str, name: str = "end") -> DataFrame:
    """Adds ``name``: the running sum of ``weight`` over all rows in ``order``, inclusive.

    The same scheme as ``global_positions`` with a weight per row (for
    example the count of a distinct value): stored sorted rows, per partition
    sums, offsets from the one-row-per-partition table.
    """
    ordered = _stored_in_order(df, order)
    offsets = _offsets(ordered, F.sum(weight))
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ordered.withColumn("_in", F.sum(weight).over(within)).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint")).drop(
        "_part", "_off", "_in", "_place")


def _rounded(v: Column, digits: int) -> Column:
    """``v`` rounded to its first binary ``digits``; larger values are never rounded below smaller ones."""
    # The low digits of v are lost in the larger product (a double has 53), so only the high ones are left.
    product = v * F.lit(float(2 ** (53 - digits) + 1))
    # Values near the end of the range, whose product would overflow, share one cell.
    return F.when(F.abs(v) < 1e290, product - (product - v)).otherwise(F.signum(v) * 1e291)


def exact_medians(df: DataFrame, group: list[str], value: str, name: str = "median",
                  accuracy: int = 10_000, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    No step gathers a group in one task, so a group holding a third of all
    rows is spread over every task, and no step sorts all rows:

    1. one aggregation, combined map-side, counts each group's values in cells
       of rounded values, about 1/sqrt(``accuracy``) of the value wide; running
       counts over the cells show which of them hold the middle ranks;
    2. one aggregation, combined map-side: per group and distinct value
       inside these cells its count (repeated values collapse to one row);
    3. a range-partitioned sort of those distinct values with running
       counts gives each value its ranks, and the middle ranks are picked.

    The table of each group's middle cells is broadcast when it has at most
    ``broadcast_rows`` rows (counted first), joined by a shuffle otherwise.
    Cells that miss the middle ranks fail the job loudly instead of
    returning a wrong median.
    """
    keyed = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    cell = _rounded(F.col("_v"), accuracy.bit_length() // 2)
    of_group = Window.partitionBy(*group)
    counts = keyed.groupBy(*group, cell.alias("_cell")).agg(F.count(F.lit(1)).alias("_c")).withColumns({
        "_n": F.sum("_c").over(of_group), "_to": F.sum("_c").over(of_group.orderBy("_cell"))})
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.ceil((F.col("_n") + 1) / 2)
    middle = materialize(counts.groupBy(*group).agg(
        F.max("_n").alias("_n"),
        F.min(F.when(F.col("_to") >= k1, F.col("_cell"))).alias("_lo"),
        F.min(F.when(F.col("_to") >= k2, F.col("_cell"))).alias("_hi"),
        F.coalesce(F.max(F.when(F.col("_to") < k1, F.col("_to"))), F.lit(0)).alias("_below")))
    if middle.count() <= broadcast_rows:
        middle = F.broadcast(middle)
    inside = join_null_safe(keyed, middle, group).where(cell.between(F.col("_lo"), F.col("_hi")))
    distinct = inside.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Null group keys sort first and equal each other, so a group's values stay contiguous.
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col("_v").asc()]
    ends = weighted_positions(distinct, order, "_c", "_end")
    starts = ends.groupBy(*group).agg(F.min(F.col("_end") - F.col("_c")).alias("_g0"))
    ranked = join_null_safe(join_null_safe(ends, starts, group), middle, group)
    last = F.col("_below") + F.col("_end") - F.col("_g0")
    first = last - F.col("_c") + 1
    picked = ranked.groupBy(*group).agg(
        F.max(F.when((first <= k1) & (k1 <= last), F.col("_v"))).alias("_v1"),
        F.max(F.when((first <= k2) & (k2 <= last), F.col("_v"))).alias("_v2"))
    ok = F.col("_v1").isNotNull() & F.col("_v2").isNotNull()
    median = (F.col("_v1") + F.col("_v2")) / 2
    return picked.select(*group, F.when(ok, median).otherwise(
        F.raise_error(F.lit("median cells missed the middle ranks")).cast("double")).alias(name))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the key columns appear once (from the left)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
