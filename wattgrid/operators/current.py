"""Current values: per key, the record of the latest fetch.

A staged record can arrive again in a later fetch with a revised value, and a
record can be staged twice as an identical copy.  The current value of a key is
the row with the latest ``fetched_at``, ties going to the larger ``payload_id``
and then the larger ``record_pos``.  This is an ordinary aggregation
(``max_by`` over that ordering), so it combines map-side and needs one shuffle
on the key; no window sort and no per-key collection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FETCH_ORDER = ("fetched_at", "payload_id", "record_pos")
# Records of one payload move together in blocks of this many (a power of two).
_BLOCK_BITS = 12


def fetch_order() -> Column:
    return F.struct(*[F.col(c) for c in FETCH_ORDER])


def distinct_records(rows: DataFrame) -> DataFrame:
    """One copy of each record, told by ``payload_id`` and ``record_pos``.

    Rows move once, before they are compared, and neighbours in a report stay
    together.  So they are sorted once, nearly in order already, and a saved
    table compresses as well as the reports did.  A payload of any size is
    spread over many tasks, since only a block of its records moves together.
    """
    blocks = rows.withColumn("_block", F.shiftright("record_pos", _BLOCK_BITS)).repartition("payload_id", "_block")
    return blocks.dropDuplicates(["payload_id", "_block", "record_pos"]).drop("_block")


def by_series_and_day(rows: DataFrame, series: Sequence[str]) -> DataFrame:
    """Rows dealt out by their series and ``_day``, the day text of the interval end, ready to be grouped by interval.

    Few intervals come twice, so little is gained by combining rows before
    they move.  A day's rows arrive nearly in order, which makes sorting them
    cheap, and the results compress well.
    """
    return rows.withColumn("_day", F.substring("INTERVAL_END_GMT", 1, 10)).repartition(*series, "_day")


def latest_records(
    df: DataFrame,
    keys: Sequence[str | Column],
    columns: Sequence[str],
    count_versions: bool = False,
) -> DataFrame:
    """One row per key with ``columns`` taken from the latest fetch of that key.

    With ``count_versions``, adds ``versions``: the number of distinct
    (payload_id, record_pos) records seen for the key.  Identical copies share
    their identity, so they count once.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else None for k in keys]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in columns]), fetch_order()).alias("_latest")]
    if count_versions:
        # Hash-partition on the key first so the distinct count needs no second shuffle.
        df = df.repartition(*key_cols)
        aggs.append(F.count_distinct(F.col("payload_id"), F.col("record_pos")).alias("versions"))
    grouped = df.groupBy(*key_cols).agg(*aggs)
    names = [n for n in key_names if n is not None]
    out = [F.col(n) for n in grouped.columns if n not in ("_latest", "versions")]
    out += [F.col(f"_latest.`{c}`").alias(c) for c in columns if c not in names]
    if count_versions:
        out.append(F.col("versions"))
    return grouped.select(*out)
