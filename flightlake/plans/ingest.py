"""Flight ingest: raw lines -> quarantine + deduplicated, labelled curated lake.

``run_ingest`` is the one entry point: it reads the source with every field as
text, validates each line once (first failing reason), builds the curated
flights beside the lake and checks the balance read = accepted + duplicate +
quarantined.  Only then does it write rejected lines with their raw columns and
reason as a CSV in a folder of the run's own, and replace the curated table,
partitioned by year/month.  It optionally ingests weather and builds the
feature table, and appends one run-log row (a failed row with a short error
when anything raises).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.counts import COUNT_COLUMNS, ingest_counts
from flightlake.operators.dedup import curated_flights
from flightlake.operators.validate import REASON, line_values, quarantined_lines, tag_lines
from flightlake.schema import CURATED_SCHEMA, WEATHER_SCHEMA
from flightlake.session import new_run_dir
from flightlake.sources.lake import NULL_MARK, read_table, write_csv, write_partitioned
from flightlake.sources.logs import AppendLog, error_summary, now
from flightlake.sources.raw import read_raw
from flightlake.sources.versions import replace_table

DELIVERY_COLUMNS = ["load_id", "loaded_at"]


class BalanceError(RuntimeError):
    """Ingest counts do not balance: some line vanished or was counted twice."""


@dataclass
class IngestResult:
    """What an ingest run produced."""

    status: str
    counts: dict
    curated_path: str
    quarantine_path: str | None = None
    weather_path: str | None = None
    features_path: str | None = None
    run_id: int | None = None
    extra: dict = field(default_factory=dict)


def with_delivery_columns(raw: DataFrame) -> DataFrame:
    """Add NULL ``load_id``/``loaded_at`` to sources that lack delivery metadata."""
    out = raw
    if "load_id" not in raw.columns:
        out = out.withColumn("load_id", F.lit(None).cast("long"))
    if "loaded_at" not in raw.columns:
        out = out.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    return out


def curated_from_raw(raw: DataFrame, require_target: bool = False, latest: bool = False, carry: list[str] | None = None) -> DataFrame:
    """Lazy curated flights from raw lines (validate, keep accepted, dedup, label)."""
    tagged = tag_lines(with_delivery_columns(raw), require_target)
    return curated_flights(line_values(tagged, DELIVERY_COLUMNS), latest=latest, carry=carry,
                           accepted=F.col(REASON).isNull())


def check_balance(counts: dict) -> None:
    """Raise BalanceError unless read = accepted + duplicate + quarantined, all >= 0."""
    total = counts["rows_accepted"] + counts["rows_duplicate"] + counts["rows_quarantined"]
    if counts["rows_read"] != total or min(counts[c] for c in COUNT_COLUMNS) < 0:
        raise BalanceError(f"ingest counts do not balance: {counts}")


def run_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    source_type: str = "monthly_file",
    *,
    require_target: bool = False,
    weather_source: str | DataFrame | None = None,
    source_format: str = "parquet",
    run_log: AppendLog | None = None,
    build_features: bool = True,
    engine: str = "spark",
) -> IngestResult:
    """Ingest one flight source into ``out_dir`` (curated/, quarantine/, weather/, features/).

    Each table gets a new version, and readers of ``current_folder`` see the old
    one until it is complete; the result names the new folders.
    """
    started = now()
    curated_path = f"{out_dir}/curated"
    try:
        raw = read_raw(spark, source, source_format) if isinstance(source, str) else source
        staging = new_run_dir(spark, "ingest")
        tag_lines(with_delivery_columns(raw), require_target).write.parquet(f"{staging}/lines")
        tagged = spark.read.parquet(f"{staging}/lines")
        flights = curated_flights(line_values(tagged, DELIVERY_COLUMNS), accepted=F.col(REASON).isNull())
        flights.write.parquet(f"{staging}/flights")
        staged = read_table(spark, f"{staging}/flights", CURATED_SCHEMA)
        counts = ingest_counts(tagged, staged).first().asDict()
        check_balance(counts)
        result = IngestResult("completed", counts, curated_path)
        if counts["rows_quarantined"] > 0:
            result.quarantine_path = f"{out_dir}/quarantine/{source_type}/{staging.rsplit('/', 1)[-1]}"
            write_csv(quarantined_lines(tagged), result.quarantine_path, NULL_MARK)
        result.curated_path = replace_table(spark, curated_path, lambda folder: write_partitioned(staged, folder))
        written = read_table(spark, result.curated_path, CURATED_SCHEMA)
        weather = None
        if weather_source is not None:
            from flightlake.plans.features import ingest_weather_table

            result.weather_path = replace_table(spark, f"{out_dir}/weather", lambda folder: ingest_weather_table(spark, weather_source, folder, source_format))
            weather = read_table(spark, result.weather_path, WEATHER_SCHEMA)
        if build_features:
            from flightlake.plans.features import write_feature_table

            result.features_path = replace_table(spark, f"{out_dir}/features", lambda folder: write_feature_table(spark, written, weather, folder))
    except Exception as error:
        if run_log is not None:
            run_log.append_one(
                {"started_at": started, "finished_at": now(), "status": "failed", "source_type": source_type,
                 "engine": engine, "error_summary": error_summary(error)}
            )
        raise
    if run_log is not None:
        record = {"started_at": started, "finished_at": now(), "status": "completed", "source_type": source_type,
                  "engine": engine, **{c: counts[c] for c in COUNT_COLUMNS if c != "rows_missing_target"}}
        result.run_id = run_log.append_one(record)["id"]
    return result
