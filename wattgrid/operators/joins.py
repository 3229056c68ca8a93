"""Full outer equi-joins with spreadsheet-style semantics.

The hourly grid is specified as a fold of full outer joins in which null keys
match each other, repeated keys multiply rows and the key columns take the
non-null side.  Spark's plain full join does not match null keys, so the
condition is null-safe (``<=>``), which Spark still plans as a sort-merge join
on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outer_join_many(frames: Sequence[DataFrame], keys: Sequence[str], suffixes=("_x", "_y")) -> DataFrame:
    """Fold frames left to right with a null-safe full outer join on keys.

    Clashing non-key names get the suffixes, as a spreadsheet merge does.
    """
    if not frames:
        raise ValueError("outer_join_many needs at least one frame")
    keys = list(keys)
    result = frames[0]
    for right in frames[1:]:
        left_cols = [c for c in result.columns if c not in keys]
        right_cols = [c for c in right.columns if c not in keys]
        clash = set(left_cols) & set(right_cols)
        lhs, rhs = result.alias("l"), right.alias("r")
        cond = reduce(lambda a, b: a & b, [F.col(f"l.`{k}`").eqNullSafe(F.col(f"r.`{k}`")) for k in keys])
        out = [F.coalesce(F.col(f"l.`{k}`"), F.col(f"r.`{k}`")).alias(k) for k in keys]
        out += [F.col(f"l.`{c}`").alias(c + suffixes[0] if c in clash else c) for c in left_cols]
        out += [F.col(f"r.`{c}`").alias(c + suffixes[1] if c in clash else c) for c in right_cols]
        result = lhs.join(rhs, cond, "full").select(*out)
    return result


def semi_join_keys(df: DataFrame, keys: DataFrame, on: str | list[str], max_broadcast_rows: int = 100_000,
                   max_listed_rows: int = 1_000) -> DataFrame:
    """Rows of ``df`` whose ``on`` values appear in ``keys`` (a left semi join).

    Up to ``max_listed_rows`` values of one column (for example the months a
    batch touches) become a filter.  Unlike a join, it keeps partitions without
    these values from being read, and ``keys`` is computed only once.  More
    keys are counted, and broadcast only when there are at most
    ``max_broadcast_rows``; a larger key table is joined by a shuffle instead.
    """
    if isinstance(on, str):
        most = min(max_listed_rows, max_broadcast_rows)
        values = [row[0] for row in keys.select(on).limit(most + 1).collect()]
        if len(values) <= most:
            return df.where(F.col(on).isin(values))
    small = keys.count() <= max_broadcast_rows
    return df.join(F.broadcast(keys) if small else keys, on, "left_semi")


def combinations(frames: list[DataFrame], parts: int = 64) -> DataFrame | None:
    """Every combination of one row from each frame; frames without rows are left out, None if all are.

    The rows of one side are dealt to ``parts`` tasks by their values and those
    of the next go to each of them, so the work is spread however many rows
    there are.
    """
    result = None
    for frame in frames:
        if frame.isEmpty():
            continue
        if result is None:
            result = frame
            continue
        dealt = result.withColumn("_part", F.pmod(F.xxhash64(*result.columns), F.lit(parts)).cast("int"))
        everywhere = frame.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        result = dealt.join(everywhere, "_part").drop("_part")
    return result
