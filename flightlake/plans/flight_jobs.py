"""Flight ingest and flight-table jobs, each reading the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
must write (the lake, the quarantine, CSV exports) write under a fresh run
folder in the session's shared work folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake import functions as fx
from flightlake.operators.connections import connection_counts
from flightlake.operators.counts import counts_by_load, counts_of_lines
from flightlake.operators.dedup import curated_flights
from flightlake.operators.history import daily_outcomes as daily_outcome_rows
from flightlake.operators.history import history_features as add_history
from flightlake.operators.validate import REASON, line_values, quarantined_lines, tag_lines
from flightlake.plans.deliveries import DeliveryTable
from flightlake.plans.ingest import DELIVERY_COLUMNS, run_ingest, with_delivery_columns
from flightlake.plans.tables import curated, curated_table, flight_records, load, tagged_records
from flightlake.schema import CURATED_SCHEMA, HISTORY_GROUPS, IDENTITY
from flightlake.session import new_run_dir
from flightlake.sources.lake import NULL_MARK, read_csv, read_table, write_csv
from flightlake.sources.logs import etl_runs_log
from flightlake.sources.raw import header_mapping_frame
from pyspark.sql import types as T


# ----------------------------------------------------------------- ingest jobs
def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flight ingest (inference mode) and return the written curated table."""
    out = new_run_dir(spark, "ingest")
    log = etl_runs_log(spark, f"{out}/etl_runs", existing=load(spark, data_dir, "etl_runs"))
    result = run_ingest(spark, flight_records(spark, data_dir), out, "monthly_file", run_log=log, build_features=False)
    return read_table(spark, result.curated_path, CURATED_SCHEMA)


def ingest_flights_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flight ingest in training mode and return the written curated table."""
    out = new_run_dir(spark, "ingest-training")
    log = etl_runs_log(spark, f"{out}/etl_runs", existing=load(spark, data_dir, "etl_runs"))
    result = run_ingest(spark, flight_records(spark, data_dir), out, "monthly_file", require_target=True,
                        run_log=log, build_features=False)
    return read_table(spark, result.curated_path, CURATED_SCHEMA)


def record_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training-mode ingest and return the run-log row it appended."""
    out = new_run_dir(spark, "audit")
    log = etl_runs_log(spark, f"{out}/etl_runs", existing=load(spark, data_dir, "etl_runs"))
    result = run_ingest(spark, flight_records(spark, data_dir), out, "monthly_file", require_target=True,
                        run_log=log, build_features=False)
    return log.rows_with_id(result.run_id)


def validate_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its typed values and first failing reason (inference mode)."""
    return line_values(tagged_records(spark, data_dir), ["load_id", "loaded_at"])


def validate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its typed values and first failing reason (training mode)."""
    return line_values(tagged_records(spark, data_dir, require_target=True), ["load_id", "loaded_at"])


def quarantine_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines exactly as read with their reason; also written as a header
    CSV under a fresh run folder when there is at least one."""
    rejected = quarantined_lines(tagged_records(spark, data_dir))
    if not rejected.isEmpty():
        path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
        write_csv(rejected, path, NULL_MARK)
        return read_csv(spark, path, rejected.schema, NULL_MARK)
    return rejected


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per reason (training mode)."""
    tagged = tagged_records(spark, data_dir, require_target=True)
    return tagged.filter(F.col(REASON).isNotNull()).groupBy(REASON).agg(F.count(F.lit(1)).alias("rows"))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training-mode ingest balance in one row."""
    return counts_of_lines(tagged_records(spark, data_dir, require_target=True))


def ingest_counts_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest balance per delivered file: new flights, repeats and rejects."""
    tagged = tagged_records(spark, data_dir)
    return counts_by_load(tagged, curated(spark, data_dir, carry=["load_id"]))


def map_flight_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw column name maps to the canonical flight schema."""
    return header_mapping_frame(spark, flight_records(spark, data_dir))


# ------------------------------------------------------- value normalisations
def _distinct_values(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct text of each of ``columns``, from one scan."""
    texts = raw.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return texts.unpivot([], columns, "column_name", "raw_value").distinct()


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw carrier and airport code with its normalised code."""
    values = _distinct_values(flight_records(spark, data_dir), ["op_unique_carrier", "origin", "dest"])
    return values.withColumn("code", fx.normalize_code("raw_value"))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw delay, duration, distance and flag text with its number."""
    values = _distinct_values(flight_records(spark, data_dir), ["arr_delay", "crselapsedtime", "distance", "cancelled", "diverted"])
    c = F.col("column_name")
    value = (
        F.when(c == "arr_delay", F.when(fx.delay_outcome("raw_value") == "number", fx.parse_number("raw_value")))
        .when(c == "crselapsedtime", fx.parse_number("raw_value"))
        .when(c == "distance", fx.nonnegative_number("raw_value"))
        .otherwise(fx.flag("raw_value").cast("double"))
    )
    outcome = F.when(c == "arr_delay", fx.delay_outcome("raw_value"))
    return values.select("column_name", "raw_value", value.alias("value"), outcome.alias("outcome"))


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw HHMM text with its minutes after midnight."""
    values = _distinct_values(flight_records(spark, data_dir), ["crs_dep_time", "crs_arr_time"])
    return values.select("raw_value").distinct().withColumn("minutes", fx.hhmm_minutes("raw_value"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw flight date text with its parsed date."""
    values = flight_records(spark, data_dir).select(F.col("flightdate").alias("raw_value")).distinct()
    return values.withColumn("flight_date", fx.flight_date("raw_value"))


# ----------------------------------------------------- per-flight derivations
def _identity() -> list[str]:
    return list(IDENTITY)


def label_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated flight with its delay label."""
    return curated(spark, data_dir).select(*_identity(), "arrival_delay_minutes", "cancelled", "diverted", "is_delayed")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, departure hour, month, weekday and weekend flag of every curated flight."""
    cal = fx.calendar_columns()
    return curated(spark, data_dir).select(*_identity(), *[v.alias(k) for k, v in cal.items()])


def prediction_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated flight's prediction moment, two hours before departure."""
    return curated(spark, data_dir).select(*_identity(), fx.cutoff_timestamp("flight_date", "sched_dep_minute").alias("cutoff_ts"))


def format_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled minutes rendered back to HHMM numbers and HH:MM labels."""
    return curated(spark, data_dir).select(
        *_identity(),
        fx.minutes_to_hhmm("sched_dep_minute").alias("dep_hhmm"),
        fx.minutes_to_hhmm("sched_arr_minute").alias("arr_hhmm"),
        fx.minutes_label("sched_dep_minute").alias("dep_label"),
        fx.minutes_label("sched_arr_minute").alias("arr_label"),
    )


# ------------------------------------------------------------------- history
def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time history of every curated flight for all four groupings."""
    flights = curated_table(spark, data_dir)
    hist = [p + s for _, _, p in HISTORY_GROUPS for s in ("flights", "delay_rate", "avg_delay")]
    return add_history(flights).select(*_identity(), *hist)


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time history of every curated flight's directed route."""
    flights = curated_table(spark, data_dir)
    route = [g for g in HISTORY_GROUPS if g[0] == "route"]
    return add_history(flights, route).select(
        *_identity(), "hist_route_flights", "hist_route_delay_rate", "hist_route_avg_delay"
    )


def daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grouping key and date: flights, labelled, delayed and delayed minutes."""
    return daily_outcome_rows(curated_table(spark, data_dir))


# ------------------------------------------------------------------- reports
def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the curated flights."""
    f = curated(spark, data_dir)
    return f.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        F.coalesce(F.avg("is_delayed"), F.lit(0.0)).alias("delayed_rate"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("diverted") == 1).alias("diverted"),
        F.count_if((F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("is_delayed").isNotNull()).alias("eligible"),
    )


def carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time scorecard per carrier."""
    f = curated(spark, data_dir)
    completed = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    agg = f.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("diverted") == 1).alias("diverted"),
        F.count("is_delayed").alias("labelled"),
        F.count_if(F.col("is_delayed") == 1).alias("delayed"),
        F.avg(F.when(completed, F.col("arrival_delay_minutes"))).alias("avg_arrival_delay"),
    )
    return agg.select(
        "carrier", "year", "month", "flights", "cancelled", "diverted", "labelled", "delayed",
        F.try_divide(F.col("delayed").cast("double"), F.col("labelled").cast("double")).alias("delayed_rate"),
        "avg_arrival_delay",
    )


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate by carrier and scheduled departure hour."""
    f = curated(spark, data_dir).withColumn("dep_hour", F.floor(F.col("sched_dep_minute") / 60).cast("int"))
    agg = f.groupBy("carrier", "dep_hour").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("is_delayed").alias("labelled"),
        F.count_if(F.col("is_delayed") == 1).alias("delayed"),
    )
    return agg.withColumn("delayed_rate", F.try_divide(F.col("delayed").cast("double"), F.col("labelled").cast("double")))


def top_delayed_routes(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Per flight month, the routes with the most delayed flights (top 10)."""
    f = curated(spark, data_dir).withColumn("route", F.concat("origin", F.lit("-"), "destination"))
    agg = f.groupBy("year", "month", "route").agg(
        F.count_if(F.col("is_delayed") == 1).alias("delayed"),
        F.count("is_delayed").alias("labelled"),
    ).filter(F.col("delayed") > 0)
    w = Window.partitionBy("year", "month").orderBy(F.desc("delayed"), F.asc("route"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return ranked.select(
        "year", "month", F.col("rank").cast("int").alias("rank"), "route", "delayed", "labelled",
        (F.col("delayed") / F.col("labelled")).alias("delayed_rate"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier
    (mergeable quantile sketches, rank error about 1/accuracy)."""
    f = curated(spark, data_dir).filter(F.col("arrival_delay_minutes").isNotNull())
    agg = f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("arrival_delay_minutes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("carrier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_routes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct directed routes per carrier (HyperLogLog++)."""
    f = curated(spark, data_dir)
    return f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct(F.struct("origin", "destination"), rsd).alias("approx_routes"),
    )


# -------------------------------------------------------- delivery analysis
def load_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: the flight dates it carried and how late they arrived."""
    raw = flight_records(spark, data_dir).select("load_id", "loaded_at", fx.flight_date("flightdate").alias("d"))
    return raw.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("d").isNull()).alias("unparsed_dates"),
        F.min("d").alias("first_flight_date"),
        F.max("d").alias("last_flight_date"),
        F.max(F.datediff(F.to_date("loaded_at"), F.col("d"))).cast("int").alias("max_lag_days"),
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with an ``_ok`` flag for accepted ones.

    Aggregates below count only flagged lines instead of filtering first; a
    filter on the reason would be pushed under the parse and evaluate it twice.
    """
    lines = line_values(tagged_records(spark, data_dir), ["load_id", "loaded_at"])
    return lines.withColumn("_ok", F.col(REASON).isNull()).drop(REASON)


def flight_identity_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights carried by more than one accepted line, with lines, deliveries
    and distinct delays."""
    ok = F.col("_ok")
    acc = _lines(spark, data_dir)
    per_load = acc.groupBy(*IDENTITY, "load_id").agg(
        F.count_if(ok).alias("_lines"),
        F.min(F.when(ok, F.col("loaded_at"))).alias("_first"),
        F.max(F.when(ok, F.col("loaded_at"))).alias("_last"),
    ).filter(F.col("_lines") > 0)
    per_flight = per_load.groupBy(*IDENTITY).agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("loads"),
        F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"),
    ).filter(F.col("lines") > 1)
    delays = acc.groupBy(*IDENTITY, "arrival_delay_minutes").agg(F.count_if(ok).alias("_n")).filter(
        (F.col("_n") > 0) & F.col("arrival_delay_minutes").isNotNull()
    )
    delays = delays.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("distinct_delays"))
    joined = per_flight.join(delays, [per_flight[c].eqNullSafe(delays[c]) for c in IDENTITY], "left")
    return joined.select(
        *[per_flight[c] for c in IDENTITY], "lines", "loads",
        F.coalesce(F.col("distinct_delays"), F.lit(0)).cast("long").alias("distinct_delays"),
        "first_loaded_at", "last_loaded_at",
    )


def flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose outcome (delay, cancellation, diversion) changed between deliveries."""
    ok = F.col("_ok")
    acc = _lines(spark, data_dir)
    outcome = ["arrival_delay_minutes", "cancelled", "diverted"]
    per_version = acc.groupBy(*IDENTITY, *outcome).agg(
        F.count_if(ok).alias("_n"),
        F.min(F.when(ok, F.struct("loaded_at", "load_id"))).alias("_first"),
        F.max(F.when(ok, F.struct("loaded_at", "load_id"))).alias("_last"),
    ).filter(F.col("_n") > 0)
    per_flight = per_version.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.min("arrival_delay_minutes").alias("min_delay"),
        F.max("arrival_delay_minutes").alias("max_delay"),
    ).filter(F.col("versions") > 1)
    return per_flight.select(
        *IDENTITY, "versions", F.col("_first.load_id").alias("first_load_id"),
        F.col("_last.load_id").alias("last_load_id"), "min_delay", "max_delay",
    )


# ------------------------------------------------------------------- exports
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("scheduled_departure", T.IntegerType()),
        T.StructField("scheduled_arrival", T.IntegerType()),
        T.StructField("scheduled_duration_minutes", T.DoubleType()),
        T.StructField("arrival_delay_minutes", T.DoubleType()),
        T.StructField("cancelled", T.IntegerType()),
        T.StructField("diverted", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("flight_number", T.StringType()),
    ]
)


def export_frame(flights: DataFrame) -> DataFrame:
    """Curated flights in the input form: ISO dates and HHMM times."""
    return flights.select(
        F.date_format("flight_date", "yyyy-MM-dd").alias("flight_date"),
        "carrier", "origin", "destination",
        fx.minutes_to_hhmm("sched_dep_minute").alias("scheduled_departure"),
        fx.minutes_to_hhmm("sched_arr_minute").alias("scheduled_arrival"),
        "sched_duration_minutes", "arrival_delay_minutes", "cancelled", "diverted", "distance", "flight_number",
    ).withColumnRenamed("sched_duration_minutes", "scheduled_duration_minutes")


def export_flights_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated flights as one header CSV folder and read it back."""
    path = f"{new_run_dir(spark, 'export')}/flights_csv"
    write_csv(export_frame(curated(spark, data_dir)), path)
    return read_csv(spark, path, EXPORT_SCHEMA)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connecting airport and layover length: connections, and those that a late arrival would have missed."""
    return connection_counts(curated_table(spark, data_dir))


DELAY_CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, month and reported cause: minutes of delay, and the minutes that no cause explains."""
    columns = [f"{cause}_delay" for cause in DELAY_CAUSES]
    lines = with_delivery_columns(flight_records(spark, data_dir)).withColumns({c: F.coalesce(fx.parse_number(c), F.lit(0.0)) for c in columns})
    values = line_values(tag_lines(lines), [*DELIVERY_COLUMNS, *columns])
    late = curated_flights(values, carry=columns, accepted=F.col(REASON).isNull()).where("is_delayed = 1")
    explained = sum((F.col(c) for c in columns), F.lit(0.0))
    minutes = {**dict(zip(DELAY_CAUSES, map(F.col, columns))), "unexplained": F.col("arrival_delay_minutes") - explained}
    sums = late.groupBy("carrier", "year", "month").agg(F.count("*").alias("delayed_flights"), *[F.sum(m).alias(f"{cause}_minutes") for cause, m in minutes.items()])
    by_cause = F.explode(F.array(*[F.struct(F.lit(cause).alias("cause"), F.col(f"{cause}_minutes").alias("minutes")) for cause in minutes]))
    return sums.withColumn("_c", by_cause).select("carrier", "year", "month", "_c.cause", "delayed_flights", "_c.minutes")


# --------------------------------------------------------------- maintenance
REFRESH_CUTOFF = "2025-12-01"


def incremental_history_update(spark: SparkSession, data_dir: str, dates_per_step: int = 31) -> DataFrame:
    """Running totals per key, advanced date by date with persisted progress
    (dates are processed in steps of ``dates_per_step``; results do not depend
    on the step size)."""
    from flightlake.plans.maintenance import advance_history

    state = f"{new_run_dir(spark, 'history-state')}"
    return advance_history(spark, curated_table(spark, data_dir), state, dates_per_step)


def refresh_flight_months(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Ingest lines loaded before ``cutoff``, then refresh only the months the
    later delivery touches; returns the whole table after the refresh."""
    from flightlake.plans.maintenance import refresh_months

    out = new_run_dir(spark, "refresh")
    lake = f"{out}/curated"
    raw = flight_records(spark, data_dir)
    before = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    from flightlake.plans.ingest import curated_from_raw
    from flightlake.sources.lake import write_partitioned

    write_partitioned(curated_from_raw(raw.filter(before), carry=DELIVERY_COLUMNS), lake, replace="all")
    refresh_months(spark, raw.filter(~before), lake, f"{out}/quarantine")
    return read_table(spark, lake, CURATED_SCHEMA)


def merge_flight_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every delivery to a flight table in load order; a later delivery of a flight wins."""
    table = DeliveryTable(spark, f"{new_run_dir(spark, 'merge')}/flights")
    table.add(flight_records(spark, data_dir))
    return table.read()


def flight_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivery changed in the flight table: one version per delivery."""
    table = DeliveryTable(spark, f"{new_run_dir(spark, 'versions')}/flights")
    table.add(flight_records(spark, data_dir))
    return table.history()
