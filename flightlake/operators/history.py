"""Point-in-time delay history per carrier, route, origin and destination.

Plan: outcomes are pre-aggregated per grouping key and date with map-side
partial aggregation.  Running sums then run over that small per-day table (a
window partition holds one key's dates, never its flights, so a hub airport
cannot skew it), and the history is joined back to flights on (key, date).  Only strictly earlier dates
contribute, so later flights never change earlier values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.schema import HISTORY_GROUPS
from flightlake.session import new_run_dir

KEY_TYPES = {"carrier": "carrier", "route": "route", "origin": "origin", "destination": "destination"}


def _outcome_aggregates() -> list[Column]:
    delayed = F.col("is_delayed") == 1
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count("is_delayed").alias("labelled"),
        F.count_if(delayed).alias("delayed"),
        F.coalesce(F.sum(F.when(delayed, F.col("arrival_delay_minutes"))), F.lit(0.0)).alias("delayed_minutes_sum"),
        F.count(F.when(delayed, F.col("arrival_delay_minutes"))).alias("delayed_minutes_count"),
    ]


def group_daily_totals(flights: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """Per key of one grouping and flight_date: flights, labelled, delayed, and
    the sum and count of arrival delay over delayed flights only.

    A plain grouped aggregate with map-side partial aggregation; it reads only
    the key, date and outcome columns.
    """
    k2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
    agg = flights.groupBy(F.col(keys[0]).alias("k1"), k2.alias("k2"), "flight_date").agg(*_outcome_aggregates())
    return agg.select(F.lit(name).alias("key_type"), "k1", "k2", "flight_date", "flights", "labelled", "delayed",
                      "delayed_minutes_sum", "delayed_minutes_count")


def daily_totals(flights: DataFrame) -> DataFrame:
    """Daily totals of all four groupings in one table."""
    parts = [group_daily_totals(flights, n, k) for n, k, _ in HISTORY_GROUPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_outcomes(flights: DataFrame) -> DataFrame:
    """Daily outcomes with a printable key ('ORIGIN-DEST' for routes)."""
    daily = daily_totals(flights)
    key = F.when(F.col("k2").isNull(), F.col("k1")).otherwise(F.concat(F.col("k1"), F.lit("-"), F.col("k2")))
    return daily.select(
        "key_type",
        key.alias("key"),
        "flight_date",
        "flights",
        "labelled",
        "delayed",
        "delayed_minutes_sum",
        "delayed_minutes_count",
    )


def _stats(labelled: Column, delayed: Column, minutes_sum: Column, minutes_count: Column) -> list[Column]:
    return [
        F.coalesce(labelled, F.lit(0)).cast("long").alias("h_flights"),
        F.try_divide(delayed.cast("double"), labelled.cast("double")).alias("h_rate"),
        F.try_divide(minutes_sum, minutes_count.cast("double")).alias("h_avg"),
    ]


def earlier_history(daily: DataFrame) -> DataFrame:
    """History per (key, date) from strictly earlier dates of the same key."""
    w = Window.partitionBy("key_type", "k1", "k2").orderBy("flight_date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "key_type",
        "k1",
        "k2",
        "flight_date",
        *_stats(
            F.sum("labelled").over(w),
            F.sum("delayed").over(w),
            F.sum("delayed_minutes_sum").over(w),
            F.sum("delayed_minutes_count").over(w),
        ),
    )


def history_asof(daily: DataFrame, probes: DataFrame) -> DataFrame:
    """History for arbitrary (key, date) probes from strictly earlier dates.

    Probes are distinct (key_type, k1, k2, flight_date) rows, e.g. scoring
    requests on dates with no flights.  Probes and daily rows are unioned and
    ordered by date with the probe first, so a running sum at a probe covers
    exactly the earlier dates.  Window partitions hold one key's distinct dates.
    """
    data = daily.select("key_type", "k1", "k2", "flight_date", F.lit(1).alias("_kind"),
                        "labelled", "delayed", "delayed_minutes_sum", "delayed_minutes_count")
    asks = probes.select("key_type", "k1", "k2", "flight_date", F.lit(0).alias("_kind"),
                         F.lit(None).cast("long").alias("labelled"), F.lit(None).cast("long").alias("delayed"),
                         F.lit(None).cast("double").alias("delayed_minutes_sum"),
                         F.lit(None).cast("long").alias("delayed_minutes_count"))
    w = Window.partitionBy("key_type", "k1", "k2").orderBy("flight_date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    both = data.unionByName(asks)
    out = both.select(
        "key_type", "k1", "k2", "flight_date", "_kind",
        *_stats(F.sum("labelled").over(w), F.sum("delayed").over(w),
                F.sum("delayed_minutes_sum").over(w), F.sum("delayed_minutes_count").over(w)),
    )
    return out.filter(F.col("_kind") == 0).drop("_kind")


def attach_history(flights: DataFrame, history_by_group: dict, groups=HISTORY_GROUPS) -> DataFrame:
    """Left-join each grouping's per-(key, date) history to flights.

    A flight whose key or date is NULL gets 0 flights and NULL rates.  The
    history tables are small next to the flights (keys x dates) and are
    broadcast when their size allows, shuffle-joined otherwise; the join keys include the date, so a hub airport spreads over
    all its dates.
    """
    out = flights
    for name, keys, prefix in groups:
        h = history_by_group[name]
        k2 = keys[1] if len(keys) > 1 else None
        sel = [F.col("k1").alias("_k1"), F.col("flight_date").alias("_d")]
        if k2:
            sel.append(F.col("k2").alias("_k2"))
        sel += [
            F.col("h_flights").alias(prefix + "flights"),
            F.col("h_rate").alias(prefix + "delay_rate"),
            F.col("h_avg").alias(prefix + "avg_delay"),
        ]
        h = h.select(*sel)
        cond = (F.col(keys[0]) == F.col("_k1")) & (F.col("flight_date") == F.col("_d"))
        if k2:
            cond = cond & (F.col(k2) == F.col("_k2"))
        out = out.join(h, cond, "left").drop("_k1", "_k2", "_d")
        out = out.withColumn(prefix + "flights", F.coalesce(F.col(prefix + "flights"), F.lit(0).cast("long")))
    return out


def stored_history(spark: SparkSession, history_by_group: dict) -> dict:
    """The history of each grouping, written to a run folder and read back.

    A table of known size is broadcast where it is under the session's limit
    before any flight has been shuffled for the join.
    """
    path = new_run_dir(spark, "history")
    tables = [h.withColumns({"key_type": F.lit(name), "k2": F.col("k2").cast("string")}) for name, h in history_by_group.items()]
    whole = reduce(DataFrame.unionByName, tables)
    whole.write.partitionBy("key_type").parquet(path)
    stored = spark.read.schema(whole.schema).parquet(path)
    return {name: stored.filter(F.col("key_type") == name) for name in history_by_group}


def history_features(flights: DataFrame, groups=HISTORY_GROUPS) -> DataFrame:
    """Flights with the hist_ columns of the given groupings."""
    history = {name: earlier_history(group_daily_totals(flights, name, keys)) for name, keys, _ in groups}
    return attach_history(flights, stored_history(flights.sparkSession, history), groups)


def probe_history(targets: DataFrame, outcome_flights: DataFrame, groups=HISTORY_GROUPS) -> DataFrame:
    """Targets (e.g. scoring requests) with history from outcome flights on
    strictly earlier dates; targets add no history themselves."""
    history = {}
    for name, keys, _ in groups:
        daily = group_daily_totals(outcome_flights, name, keys)
        k2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        probes = targets.select(F.lit(name).alias("key_type"), F.col(keys[0]).alias("k1"), k2.alias("k2"), "flight_date")
        probes = probes.filter(F.col("k1").isNotNull() & F.col("flight_date").isNotNull())
        if len(keys) > 1:
            probes = probes.filter(F.col("k2").isNotNull())
        history[name] = history_asof(daily, probes.distinct())
    return attach_history(targets, stored_history(targets.sparkSession, history), groups)


def running_totals(daily: DataFrame) -> DataFrame:
    """Totals per key up to and including each date the key has flights."""
    w = Window.partitionBy("key_type", "k1", "k2").orderBy("flight_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "key_type", "k1", "k2", "flight_date",
        F.sum("labelled").over(w).alias("labelled"),
        F.sum("delayed").over(w).alias("delayed"),
        F.sum("delayed_minutes_sum").over(w).alias("delayed_minutes_sum"),
    )
