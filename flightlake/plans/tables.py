"""Named input tables of a data folder, and the lazy curated flights over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators.validate import tag_lines
from flightlake.plans.ingest import curated_from_raw, with_delivery_columns
from flightlake.operators.weather import clean_weather
from flightlake.session import table_path


FEW_SPLITS = 16


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw on-time lines as delivered."""
    return spread(load(spark, data_dir, "flight_records"))


def tagged_records(spark: SparkSession, data_dir: str, require_target: bool = False) -> DataFrame:
    """Raw lines with typed values and their first failing reason."""
    return tag_lines(with_delivery_columns(flight_records(spark, data_dir)), require_target)


def curated(spark: SparkSession, data_dir: str, require_target: bool = False, carry: list[str] | None = None) -> DataFrame:
    """Lazy curated flights (one per identity) from the raw lines."""
    return curated_from_raw(flight_records(spark, data_dir), require_target, carry=carry)


def curated_table(spark: SparkSession, data_dir: str, require_target: bool = False) -> DataFrame:
    """Curated flights written (partitioned by year/month) under a fresh run
    folder and read back.

    Jobs that read the flights several times (one aggregate per grouping, a
    join probe, split boundaries) use this so the raw lines are parsed and
    deduplicated once, and later stages scan narrow Parquet columns.
    """
    from flightlake.schema import CURATED_SCHEMA
    from flightlake.session import new_run_dir
    from flightlake.sources.lake import read_table, write_partitioned

    path = f"{new_run_dir(spark, 'curated')}/curated"
    write_partitioned(curated(spark, data_dir, require_target), path)
    return read_table(spark, path, CURATED_SCHEMA)


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy cleaned weather table from the raw reports."""
    return clean_weather(spread(load(spark, data_dir, "weather_reports")))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of a few splits over the cores, for parsing is CPU-bound.

    Only tables of under ``FEW_SPLITS`` splits are moved, a gigabyte or two at
    the usual split size, whatever the size of the cluster.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, FEW_SPLITS)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
