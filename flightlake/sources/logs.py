"""Append-only run and prediction logs stored as Parquet tables.

A log is the union of an optional existing table (read-only history) and the
rows this library appended under its own path.  Appends never rewrite files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.sources.lake import read_or_empty
from flightlake.sources.versions import Marks
from flightlake.schema import ERROR_SUMMARY_CHARS, ETL_RUNS_SCHEMA, MODEL_RUNS_SCHEMA


def now() -> _dt.datetime:
    """Current wall-clock time in UTC, zone-free, to the microsecond."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended under ``path``; an empty table when nothing was appended yet."""
    return read_or_empty(spark, path, schema)


class AppendLog:
    """An append-only log: an existing read-only table plus our own appends."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, existing: DataFrame | None = None, id_column: str = "id"):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.existing = existing
        self.id_column = id_column

    def table(self) -> DataFrame:
        """The whole log: existing rows and appended rows."""
        own = read_log(self.spark, self.path, self.schema)
        if self.existing is None:
            return own
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        return self.existing.select(*cols).unionByName(own)

    def next_id(self) -> int:
        """One more than the largest id in the log (1 for an empty log)."""
        top = self.table().agg(F.max(self.id_column)).first()[0]
        return (top or 0) + 1

    def append(self, rows: DataFrame) -> None:
        """Append rows in the log's schema, in a folder of their own, so that jobs may append at the same time."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        rows.select(*cols).write.parquet(f"{self.path}/append={uuid.uuid4().hex}")

    def append_one(self, record: dict) -> dict:
        """Append one record with the next id; returns the record as written.

        The id is claimed first, so runs that end at the same time get different ones.
        """
        record = dict(record)
        record[self.id_column] = Marks(self.spark, f"{self.path}_ids").append({}, least=self.next_id())
        values = tuple(record.get(f.name) for f in self.schema.fields)
        self.append(self.spark.createDataFrame([values], self.schema))
        return record

    def rows_with_id(self, value) -> DataFrame:
        """The appended rows whose id equals ``value``, read back."""
        return read_log(self.spark, self.path, self.schema).filter(F.col(self.id_column) == F.lit(value))


def etl_runs_log(spark: SparkSession, path: str, existing: DataFrame | None = None) -> AppendLog:
    """The ingest run log."""
    return AppendLog(spark, path, ETL_RUNS_SCHEMA, existing)


def model_runs_log(spark: SparkSession, path: str, existing: DataFrame | None = None) -> AppendLog:
    """The model training run log."""
    return AppendLog(spark, path, MODEL_RUNS_SCHEMA, existing)


def error_summary(error: BaseException) -> str:
    """A failure's message cut to the log's limit."""
    text = f"{type(error).__name__}: {error}"
    return text[:ERROR_SUMMARY_CHARS]
