"""Instants, UTC wall clocks and US Pacific local time, independent of the session zone.

Report times are texts such as ``2023-11-05T05:05:00-00:00``.  They are parsed
with their offset into an instant, then kept as a zone-free UTC wall-clock
reading (``timestamp_ntz``).  All arithmetic goes through epoch microseconds so
that nothing depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, 'T', time to the second, then 'Z' or a +HH:MM / -HH:MM offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
PACIFIC_ZONE = "America/Los_Angeles"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _offset_minutes(c: Column) -> Column:
    # After the 19 characters of date and time: 'Z', or a sign, HH, ':' and MM.
    sign = F.when(F.substring(c, 20, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    hours, minutes = F.substring(c, 21, 2).cast("int"), F.substring(c, 24, 2).cast("int")
    return F.when(F.length(c) == 20, F.lit(0)).otherwise(sign * (hours * 60 + minutes))


def _utc_wall(c: Column) -> Column:
    """UTC wall time (timestamp_ntz) of an offset date-time text; null when absent or invalid.

    The strict pattern admits only ``YYYY-MM-DDTHH:MM:SS`` plus ``Z`` or an
    offset.  The date and time go through Spark's zone-free timestamp cast,
    which rejects impossible dates and times; offsets are valid up to 18:00
    with minutes below 60 (the range of a zone offset).  A zero offset, the
    usual case, needs no arithmetic; any other is subtracted.  The session
    zone never enters.
    """
    minutes = F.substring(c, 24, 2).cast("int")
    offset = _offset_minutes(c)
    zero = F.substring(c, 20, 6).isin("Z", "+00:00", "-00:00")
    valid = c.rlike(INSTANT_PATTERN)
    wall = F.substring(c, 1, 19).try_cast("timestamp_ntz")
    return (F.when(valid & zero, wall)
            .when(valid & (minutes < 60) & (F.abs(offset) <= 18 * 60), F.timestamp_add("MINUTE", -offset, wall)))


def instant_micros(c) -> Column:
    """Epoch microseconds of an offset date-time text; null when absent or invalid."""
    return ntz_micros(_utc_wall(_col(c)))


def instants_once(**texts) -> Column:
    """Epoch microseconds of several date-time texts, for use in ``select``: one column per name.

    Each text is parsed once per row.  Columns made by ``instant_micros`` are
    parsed again for every filter and column that reads them.
    """
    return F.inline(F.array(F.struct(*[instant_micros(c).alias(name) for name, c in texts.items()])))


def instant_ok(c) -> Column:
    """True when the text is null or a valid offset date-time."""
    c = _col(c)
    return c.isNull() | instant_micros(c).isNotNull()


def ntz_from_micros(m) -> Column:
    """UTC wall-clock reading (timestamp_ntz) of epoch microseconds."""
    return F.timestamp_add("MICROSECOND", _col(m), _epoch_ntz())


def ntz_micros(c) -> Column:
    """Epoch microseconds of a UTC wall-clock timestamp_ntz."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(c))


def parse_instant(c, strict: bool = False, what: str = "INTERVAL_END_GMT") -> Column:
    """Offset date-time text to its UTC wall time; null stays null.

    Invalid text gives null, or fails the job when ``strict``.
    """
    c = _col(c)
    value = _utc_wall(c)
    if not strict:
        return value
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'"))).cast("timestamp_ntz")
    )


def floor_hour(c) -> Column:
    """Round a UTC wall time down to the hour; an exact hour stays itself."""
    m = ntz_micros(c)
    return ntz_from_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def ceil_hour(c) -> Column:
    """Round a UTC wall time up to the hour; an exact hour stays itself."""
    m = ntz_micros(c)
    return ntz_from_micros(m + F.pmod(-m, F.lit(MICROS_PER_HOUR)))


def to_pacific(c) -> Column:
    """US Pacific wall-clock reading of a UTC wall time, with daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(PACIFIC_ZONE), _col(c))


def pacific_offset_hours(c) -> Column:
    """-8 in Pacific standard time, -7 in daylight time."""
    return F.timestamp_diff("HOUR", _col(c), to_pacific(c)).cast("int")


def format_window_start(d) -> Column:
    """A request window's first day as YYYYMMDDT00:00-0000."""
    return F.date_format(_col(d), "yyyyMMdd'T00:00-0000'")


def format_window_end(d) -> Column:
    """A request window's last day as YYYYMMDDT23:59-0000."""
    return F.date_format(_col(d), "yyyyMMdd'T23:59-0000'")
