"""Line validation: typed values and the first failing reason of every raw line.

Raw fields are parsed once in a first projection and combined (duration,
delay, reason) in a second, so no parser runs twice per line.  The raw columns
stay untouched next to a ``_line`` struct of typed values and a
``quarantine_reason``, so one tagged plan feeds both the quarantine sink (raw
text plus reason) and the curated table (typed values) without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake import functions as fx
from flightlake.schema import (
    LINE_VALUE_COLUMNS,
    REASON_CARRIER,
    REASON_DATE,
    REASON_DELAY_INVALID,
    REASON_DELAY_MISSING,
    REASON_DEPARTURE,
    REASON_DESTINATION,
    REASON_ORIGIN,
    REQUIRED_COLUMNS,
)
from flightlake.session import compile_large_steps
from flightlake.sources.raw import check_source, header_mapping

LINE = "_line"
REASON = "quarantine_reason"


def canonical_sources(columns: list[str]) -> dict[str, str]:
    """Canonical name -> the raw column that feeds it (see header_mapping)."""
    return {canonical: source for _, source, canonical in header_mapping(columns) if canonical}


def date_part_text(columns: list[str]) -> Column | None:
    """ISO text built from separate year, month and day columns, if a source has all three."""
    found = {c.strip().lower(): c for c in reversed(columns)}
    if not {"year", "month", "day_of_month"} <= set(found):
        return None
    year, month, day = (F.trim(F.col(f"`{found[p]}`").cast("string")) for p in ("year", "month", "day_of_month"))
    two = lambda part: F.when(F.length(part) == 1, F.concat(F.lit("0"), part)).otherwise(part)
    return F.concat(year, F.lit("-"), two(month), F.lit("-"), two(day))


def _text(sources: dict[str, str], name: str) -> Column:
    src = sources.get(name)
    return F.col(f"`{src}`").cast("string") if src else F.lit(None).cast("string")


def parsed_line_columns(sources: dict[str, str], date_text: Column | None = None) -> dict[str, Column]:
    """First stage: each raw field parsed once (codes, date, minutes, numbers, flags).

    ``date_text`` stands in for a source without a date column.
    """
    delay_text = _text(sources, "arrival_delay_minutes")
    return {
        "flight_date": fx.flight_date(_text(sources, "flight_date") if date_text is None else date_text),
        "carrier": fx.normalize_code(_text(sources, "carrier")),
        "origin": fx.normalize_code(_text(sources, "origin")),
        "destination": fx.normalize_code(_text(sources, "destination")),
        "sched_dep_minute": fx.hhmm_minutes(_text(sources, "scheduled_departure")),
        "sched_arr_minute": fx.hhmm_minutes(_text(sources, "scheduled_arrival")),
        "_explicit": fx.parse_number(_text(sources, "scheduled_duration_minutes")),
        "_delay": fx.parse_number(delay_text),
        "_delay_outcome": fx.delay_outcome(delay_text),
        "cancelled": fx.flag(_text(sources, "cancelled")),
        "diverted": fx.flag(_text(sources, "diverted")),
        "distance": fx.nonnegative_number(_text(sources, "distance")),
        "flight_number": fx.trimmed_or_null(_text(sources, "flight_number")),
    }


def typed_line_columns(parsed: Column) -> dict[str, Column]:
    """Second stage: typed canonical values from the parsed fields."""
    return {
        "flight_date": parsed["flight_date"],
        "carrier": parsed["carrier"],
        "origin": parsed["origin"],
        "destination": parsed["destination"],
        "sched_dep_minute": parsed["sched_dep_minute"],
        "sched_arr_minute": parsed["sched_arr_minute"],
        "sched_duration_minutes": fx.scheduled_duration(parsed["sched_dep_minute"], parsed["sched_arr_minute"], parsed["_explicit"]),
        "arrival_delay_minutes": F.when(parsed["_delay_outcome"] == "number", parsed["_delay"]),
        "cancelled": parsed["cancelled"],
        "diverted": parsed["diverted"],
        "distance": parsed["distance"],
        "flight_number": parsed["flight_number"],
        "_delay_outcome": parsed["_delay_outcome"],
    }


def reason_expression(line: Column, require_target: bool = False) -> Column:
    """The first failing rule of a typed line, or NULL when it passes."""
    reason = (
        F.when(line["flight_date"].isNull(), F.lit(REASON_DATE))
        .when(line["carrier"].isNull(), F.lit(REASON_CARRIER))
        .when(line["origin"].isNull(), F.lit(REASON_ORIGIN))
        .when(line["destination"].isNull(), F.lit(REASON_DESTINATION))
        .when(line["sched_dep_minute"].isNull(), F.lit(REASON_DEPARTURE))
        .when(line["_delay_outcome"] == "invalid", F.lit(REASON_DELAY_INVALID))
    )
    if require_target:
        completed = (line["cancelled"] == 0) & (line["diverted"] == 0)
        reason = reason.when(completed & (line["_delay_outcome"] == "missing"), F.lit(REASON_DELAY_MISSING))
    return reason


def tag_lines(raw: DataFrame, require_target: bool = False) -> DataFrame:
    """Every raw column, plus the ``_line`` struct of typed values and the reason.

    A source without a date column may give the date as year, month and day of
    month.  Fails, naming them, when required columns are missing.
    """
    compile_large_steps(raw.sparkSession)
    sources = canonical_sources(raw.columns)
    date_text = None if "flight_date" in sources else date_part_text(raw.columns)
    check_source("flight", [*sources, *(["flight_date"] if date_text is not None else [])], REQUIRED_COLUMNS)
    parsed = F.struct(*[expr.alias(name) for name, expr in parsed_line_columns(sources, date_text).items()])
    stage = raw.select("*", parsed.alias("_parsed"))
    line = F.struct(*[expr.alias(name) for name, expr in typed_line_columns(F.col("_parsed")).items()])
    tagged = stage.select(*[F.col(f"`{c}`") for c in raw.columns], line.alias(LINE))
    return tagged.withColumn(REASON, reason_expression(F.col(LINE), require_target))


def line_values(tagged: DataFrame, passthrough: list[str] | None = None) -> DataFrame:
    """Typed values per line with the reason: passthrough columns, then the values."""
    cols = [F.col(c) for c in (passthrough or [])]
    cols += [F.col(f"{LINE}.{c}").alias(c) for c in LINE_VALUE_COLUMNS]
    return tagged.select(*cols, F.col(REASON))


def accepted_lines(tagged: DataFrame, passthrough: list[str] | None = None) -> DataFrame:
    """Typed values of the lines that pass validation."""
    return line_values(tagged.filter(F.col(REASON).isNull()), passthrough).drop(REASON)


def quarantined_lines(tagged: DataFrame) -> DataFrame:
    """Rejected lines exactly as read, with their reason; no scratch columns."""
    raw_cols = [c for c in tagged.columns if c not in (LINE, REASON)]
    return tagged.filter(F.col(REASON).isNotNull()).select(*[F.col(f"`{c}`") for c in raw_cols], F.col(REASON))
