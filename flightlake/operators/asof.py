"""Backward as-of join of flights to the weather known at their prediction cutoff.

A flight takes the latest observation of its origin on its own flight date
stamped at or before its cutoff.  Spark has no as-of join, and a plain
(airport, date) equi-join multiplies every flight by that day's reports, so
the plan instead turns each airport-day's observations into disjoint validity
intervals ``[ts, next_ts)`` and cuts them into hour buckets of the cutoff range.
A flight's bucket is ``sched_dep_minute div 60`` (its cutoff lies exactly
``sched_dep_minute`` minutes after flight_date minus the lead time), so the
join is an equi-join on (airport, date, hour) plus an interval test: at most
one observation matches, the fan-out is bounded by 24 buckets per airport-day,
and a hub airport's flights spread over 24 x dates join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import cutoff_timestamp
from flightlake.schema import PREDICTION_LEAD_MINUTES, WEATHER_MEASURES

_HOUR_US = 3_600_000_000


def best_observations(weather: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One observation per (airport, date, timestamp): among equal timestamps
    the smallest temperature, then wind, precipitation, visibility, NULLs last.
    ``carry`` columns have the smallest value among reports with these measures."""
    carry = carry or []
    obs = weather.filter(
        F.col("airport").isNotNull() & F.col("observation_date").isNotNull() & F.col("observation_timestamp").isNotNull()
    )
    fields = []
    for i, m in enumerate([*WEATHER_MEASURES, *carry]):
        fields += [F.col(m).isNull().alias(f"_n{i}"), F.col(m).alias(m)]
    picked = obs.groupBy("airport", "observation_date", "observation_timestamp").agg(F.min(F.struct(*fields)).alias("_m"))
    return picked.select("airport", "observation_date", "observation_timestamp", *[F.col(f"_m.{m}").alias(m) for m in [*WEATHER_MEASURES, *carry]])


def observation_intervals(weather: DataFrame, lead_minutes: int = PREDICTION_LEAD_MINUTES, carry: list[str] | None = None) -> DataFrame:
    """Validity intervals of observations, exploded into the hour buckets of the
    cutoff range [date - lead, date - lead + 24h) that each interval overlaps."""
    best = best_observations(weather, carry)
    w = Window.partitionBy("airport", "observation_date").orderBy("observation_timestamp")
    nxt = F.lead("observation_timestamp").over(w)
    with_next = best.withColumn("_next", nxt)
    base = F.timestamp_add("MINUTE", F.lit(-lead_minutes), F.col("observation_date").cast("timestamp_ntz"))
    start_us = F.timestamp_diff("MICROSECOND", base, F.col("observation_timestamp"))
    end_us = F.timestamp_diff("MICROSECOND", base, F.col("_next"))
    first = F.greatest(F.floor(start_us / _HOUR_US), F.lit(0)).cast("int")
    last = F.when(F.col("_next").isNull(), F.lit(23)).otherwise(
        F.least(F.floor((end_us - 1) / _HOUR_US), F.lit(23))
    ).cast("int")
    bounded = with_next.withColumns({"_first": first, "_last": last}).filter(F.col("_first") <= F.col("_last"))
    return bounded.select(
        "airport",
        "observation_date",
        "observation_timestamp",
        "_next",
        *WEATHER_MEASURES,
        *(carry or []),
        F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("_bucket"),
    )


def weather_asof(
    flights: DataFrame,
    weather: DataFrame,
    airport: str = "origin",
    date: str = "flight_date",
    dep_minute: str = "sched_dep_minute",
    lead_minutes: int = PREDICTION_LEAD_MINUTES,
    carry: list[str] | None = None,
) -> DataFrame:
    """Flights plus ``cutoff_ts``, ``weather_observation_ts`` and the four
    ``weather_`` measures of the chosen observation (all NULL when none
    qualifies), and its ``carry`` columns with the same prefix.  Every flight
    row is kept exactly once."""
    intervals = observation_intervals(weather, lead_minutes, carry).select(
        F.col("airport").alias("_airport"),
        F.col("observation_date").alias("_date"),
        F.col("_bucket"),
        F.col("observation_timestamp").alias("weather_observation_ts"),
        F.col("_next"),
        *[F.col(m).alias("weather_" + m) for m in [*WEATHER_MEASURES, *(carry or [])]],
    )
    left = flights.withColumns(
        {
            "cutoff_ts": cutoff_timestamp(date, dep_minute, lead_minutes),
            "_fb": F.floor(F.col(dep_minute) / 60).cast("int"),
        }
    )
    cond = (
        (F.col(airport) == F.col("_airport"))
        & (F.col(date) == F.col("_date"))
        & (F.col("_fb") == F.col("_bucket"))
        & (F.col("weather_observation_ts") <= F.col("cutoff_ts"))
        & (F.col("_next").isNull() | (F.col("cutoff_ts") < F.col("_next")))
    )
    return left.join(intervals, cond, "left").drop("_airport", "_date", "_bucket", "_next", "_fb")


def known_observations(weather: DataFrame) -> DataFrame:
    """Weather as it became known: per airport and date, the newest observation delivered by each moment.

    ``observation_timestamp`` is the moment from which an observation was both
    made and delivered, ``observed_at`` its own time; the measures are those of
    the newest observation known by then.  ``weather_asof`` over these rows, with
    ``carry=["observed_at"]``, takes only reports that had arrived by the cutoff.
    A window holds one airport's reports of one date.
    """
    usable = weather.where("airport IS NOT NULL AND observation_date IS NOT NULL AND observation_timestamp IS NOT NULL AND received_at IS NOT NULL")
    rows = usable.withColumn("_known", F.greatest("observation_timestamp", "received_at"))
    measures = [field for m in WEATHER_MEASURES for field in (F.col(m).isNull().alias(f"_no_{m}"), F.col(m))]
    age = F.timestamp_diff("MICROSECOND", F.col("observation_timestamp"), F.timestamp_add("DAY", F.lit(1), F.col("observation_date").cast("timestamp_ntz")))
    # Reports that became known at one moment are peers, so they all get the same observation.
    until = Window.partitionBy("airport", "observation_date").orderBy("_known").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.min(F.struct(age.alias("_age"), *measures, F.col("observation_timestamp").alias("observed_at"))).over(until)
    return rows.select("airport", "observation_date", F.col("_known").alias("observation_timestamp"), newest.alias("_n")).select(
        "airport", "observation_date", "observation_timestamp", *[F.col(f"_n.{c}").alias(c) for c in (*WEATHER_MEASURES, "observed_at")]
    )
