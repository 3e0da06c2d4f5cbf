"""Column expressions: parsers and derived values built from Spark built-ins."""

from flightlake.functions.derive import calendar_columns, cutoff_timestamp, delay_label, scheduled_duration
from flightlake.functions.parse import (
    delay_outcome,
    flag,
    flight_date,
    hhmm_minutes,
    minutes_label,
    minutes_to_hhmm,
    nonnegative_number,
    normalize_code,
    parse_number,
    strip_whitespace,
    trimmed_or_null,
)

__all__ = [
    "calendar_columns",
    "cutoff_timestamp",
    "delay_label",
    "delay_outcome",
    "flag",
    "flight_date",
    "hhmm_minutes",
    "minutes_label",
    "minutes_to_hhmm",
    "nonnegative_number",
    "normalize_code",
    "parse_number",
    "scheduled_duration",
    "strip_whitespace",
    "trimmed_or_null",
]
