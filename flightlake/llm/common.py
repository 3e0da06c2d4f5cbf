"""Helpers shared by the corpus operators: folds, bounded samples, text buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flightlake.session import new_run_dir

#: Longer texts are left out of the samples that models learn from, which the driver holds whole.
SAMPLE_BYTES = 1 << 17
#: Text that one task hands to Python, or handles, at a time.
BATCH_BYTES = 8 << 20


def fold(id_column: str, folds: int) -> Column:
    """The cross-validation fold of a row: crc32 of its id as text, modulo ``folds``.  Null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def limit_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches sent to Python by bytes, since texts may be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def unused(name: str, df: DataFrame) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps neither repeat its work nor lose it."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, stratum: str, id_column: str, per_stratum: int) -> DataFrame:
    """A repeatable sample of about ``per_stratum`` rows of each non-null value of ``stratum``.

    Rows are kept where a hash of their id falls under the share that the
    stratum needs, so no group is gathered in one task and the result has about
    the same size for any input.
    """
    rows = df.where(F.col(stratum).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(stratum).count().collect()}
    if not counts:
        return rows
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(1 << 30)) / float(1 << 30)
    keep = F.lit(False)
    for value, count in sorted(counts.items(), key=lambda item: str(item[0])):
        keep = keep | ((F.col(stratum) == F.lit(value)) & (draw < per_stratum / count))
    return rows.where(keep)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most`` bytes of text; a longer text has a slice of its own."""
    if not batch.num_rows:
        return
    sizes = np.diff(text_bytes(batch.column(column))[1])
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def segment_sums(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` along its first axis; empty runs sum to zero."""
    out = np.zeros((len(starts), *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    full = sizes > 0
    if full.any():
        out[full] = np.add.reduceat(values, starts[full], axis=0, dtype=out.dtype)
    return out


def with_results(rows: DataFrame, text_column: str, results: str, work: Callable[[pa.Array], list[pa.Array]], most: int = BATCH_BYTES, drop_text: bool = False) -> DataFrame:
    """``rows`` with further columns, ``results`` as DDL, that ``work`` makes of slices of the text column.

    ``results`` must name no column of ``rows``.  The text itself can be left out of the result.
    """
    limit_batches(rows.sparkSession)
    kept = [c for c in rows.columns if not (drop_text and c == text_column)]
    made = StructType.fromDDL(results)
    schema = StructType([*(StructField(c, rows.schema[c].dataType) for c in kept), *made.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_column, most):
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), *work(piece.column(text_column))], names=schema.names)

    return rows.mapInArrow(run, schema)
