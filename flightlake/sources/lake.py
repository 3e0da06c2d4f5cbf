"""The curated Parquet lake and CSV sinks.

Tables are written partitioned by ``year``/``month`` and read back with their
declared schema, which cuts the lineage and lets an empty table read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def in_few_files(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the rows of one folder in few tasks; adaptive execution splits a large folder and joins small ones."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_partitioned(df: DataFrame, path: str, replace: str = "all") -> None:
    """Write ``df`` partitioned by year and month.

    ``replace='all'`` replaces the whole table (static overwrite, so no stale
    partition survives); ``replace='touched'`` rewrites only the partitions
    present in ``df`` and keeps the others' files unchanged.
    """
    mode = "static" if replace == "all" else "dynamic"
    (
        in_few_files(df, "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``read_table``, or no rows if nothing was written to ``path`` yet; other errors are raised."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


#: Stands for a null where empty text must stay apart from it.
NULL_MARK = "\\N"


def _csv_options(null_mark: str) -> dict[str, str]:
    """Quotes inside a field are doubled, so that text comes back as it went in."""
    return {"header": "true", "quote": '"', "escape": '"', "nullValue": null_mark, "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, null_mark: str = "", mode: str = "errorifexists") -> None:
    """Write a header CSV folder (one file per task, written by the executors)."""
    (
        df.write.mode(mode)
        .options(**_csv_options(null_mark))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_mark: str = "") -> DataFrame:
    """Read a header CSV folder with a declared schema."""
    return (
        spark.read.options(**_csv_options(null_mark))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )
