"""Derived flight values: duration, label, cutoff and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlake.schema import DELAY_THRESHOLD_MINUTES, PREDICTION_LEAD_MINUTES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scheduled_duration(dep_minute, arr_minute, explicit) -> Column:
    """The explicit duration when above 0; otherwise arrival minus departure,
    plus 1440 when that is 0 or below; NULL when a time is missing."""
    dep, arr, exp = _col(dep_minute), _col(arr_minute), _col(explicit)
    diff = (arr - dep).cast("double")
    return (
        F.when(exp > 0, exp)
        .when(dep.isNotNull() & arr.isNotNull(), F.when(diff <= 0, diff + 1440).otherwise(diff))
        .cast("double")
    )


def delay_label(delay, cancelled, diverted, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """1 when the arrival delay reaches the threshold, 0 below it, NULL when the
    flight was cancelled or diverted or the delay is unknown."""
    d = _col(delay)
    completed = (_col(cancelled) == 0) & (_col(diverted) == 0)
    return F.when(completed & d.isNotNull(), (d >= threshold).cast("int")).cast("int")


def cutoff_timestamp(date, dep_minute, lead_minutes: int = PREDICTION_LEAD_MINUTES) -> Column:
    """Midnight of the flight date plus the departure minute minus the lead time,
    as a zone-free timestamp (may fall on the previous day)."""
    midnight = _col(date).cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", _col(dep_minute) - F.lit(lead_minutes), midnight)


def calendar_columns(date="flight_date", dep_minute="sched_dep_minute", origin="origin", destination="destination") -> dict:
    """Route, departure hour, month, weekday (Monday = 1) and weekend flag; numbers are doubles."""
    d = _col(date)
    dow = (F.weekday(d) + 1).cast("double")
    return {
        "route": F.concat(_col(origin), F.lit("-"), _col(destination)),
        "dep_hour": F.floor(_col(dep_minute) / 60).cast("double"),
        "month": F.month(d).cast("double"),
        "day_of_week": dow,
        "is_weekend": F.when(dow >= 6, 1.0).otherwise(0.0),
    }
