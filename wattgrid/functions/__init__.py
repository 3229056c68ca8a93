"""Column expressions for the report fields: numbers, instants and clocks.

Every function here returns a built-in Spark ``Column``; nothing leaves the JVM.
"""

from wattgrid.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    PACIFIC_ZONE,
    ceil_hour,
    floor_hour,
    format_window_end,
    format_window_start,
    instant_micros,
    instant_ok,
    instants_once,
    ntz_from_micros,
    ntz_micros,
    parse_instant,
    pacific_offset_hours,
    to_pacific,
)
from wattgrid.functions.values import (
    MISSING_TOKENS,
    is_missing_token,
    is_numeric_text,
    number_status,
    parse_number,
    parse_number_lenient,
)
