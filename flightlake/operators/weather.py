"""Typing and cleaning raw airport weather reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake import functions as fx
from flightlake.schema import WEATHER_COLUMNS, WEATHER_MEASURES, WEATHER_SCHEMA
from flightlake.sources.raw import check_source

# year-month-day with dashes, then a space or 'T', then hour:minute[:second].
_TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?$"
_DASH_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def observation_date(c) -> Column:
    """Trimmed dash-separated year-month-day text as a date; anything else NULL."""
    t = fx.strip_whitespace(c)
    return F.when(t.rlike(_DASH_DATE), F.try_to_date(t, "yyyy-M-d"))


def observation_timestamp(c) -> Column:
    """Trimmed 'date[ T]H:M[:S]' text as a zone-free timestamp; otherwise NULL."""
    t = fx.strip_whitespace(c)
    ok = t.rlike(_TIMESTAMP_PATTERN)
    day = F.try_to_date(F.regexp_extract(t, _TIMESTAMP_PATTERN, 1), "yyyy-M-d")
    h = F.regexp_extract(t, _TIMESTAMP_PATTERN, 2).try_cast("int")
    m = F.regexp_extract(t, _TIMESTAMP_PATTERN, 3).try_cast("int")
    s = F.coalesce(F.regexp_extract(t, _TIMESTAMP_PATTERN, 5).try_cast("int"), F.lit(0))
    valid = ok & day.isNotNull() & (h <= 23) & (m <= 59) & (s <= 59)
    seconds = h * 3600 + m * 60 + s
    return F.when(valid, F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz")))


def parse_reports(raw: DataFrame) -> DataFrame:
    """Every report with typed airport, date, timestamp and measures (none dropped)."""
    check_source("weather", raw.columns, WEATHER_COLUMNS)
    passthrough = [c for c in ("report_id", "provider", "received_at") if c in raw.columns]
    cols = {
        "report_id": F.col("report_id").cast("long") if "report_id" in raw.columns else F.lit(None).cast("long"),
        "airport": fx.normalize_code("airport"),
        "observation_date": observation_date("observation_date"),
        "observation_timestamp": observation_timestamp("observation_timestamp"),
    }
    for m in WEATHER_MEASURES:
        cols[m] = fx.parse_number(F.col(m).cast("string"))
    cols["provider"] = F.col("provider").cast("string") if "provider" in passthrough else F.lit(None).cast("string")
    cols["received_at"] = (
        F.col("received_at").cast("timestamp_ntz") if "received_at" in passthrough else F.lit(None).cast("timestamp_ntz")
    )
    typed = raw.select(*[v.alias(k) for k, v in cols.items()])
    return typed.withColumns(
        {"year": F.year("observation_date").cast("int"), "month": F.month("observation_date").cast("int")}
    )


def clean_weather(raw: DataFrame) -> DataFrame:
    """Weather table: reports whose airport and date both parse, in the declared schema."""
    typed = parse_reports(raw)
    kept = typed.filter(F.col("airport").isNotNull() & F.col("observation_date").isNotNull())
    return kept.select(*WEATHER_SCHEMA.fieldNames())


def report_quality(raw: DataFrame) -> DataFrame:
    """Per parsed airport (NULL airports form one group): reports, distinct
    report ids, unparsed timestamps, date mismatches and rows missing a measure."""
    typed = parse_reports(raw)
    missing_any = F.lit(False)
    for m in WEATHER_MEASURES:
        missing_any = missing_any | F.col(m).isNull()
    ts_date = F.to_date(F.col("observation_timestamp"))
    return typed.groupBy("airport").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("report_id").alias("distinct_reports"),
        F.count_if(F.col("observation_timestamp").isNull()).alias("unparsed_timestamps"),
        F.count_if(
            F.col("observation_date").isNotNull()
            & F.col("observation_timestamp").isNotNull()
            & (F.col("observation_date") != ts_date)
        ).alias("date_mismatches"),
        F.count_if(missing_any).alias("rows_missing_measure"),
    )
