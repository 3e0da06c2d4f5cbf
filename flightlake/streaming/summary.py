"""Running prediction summary over the prediction log read as a stream.

A streaming aggregate per model and source keeps its state in the checkpoint;
in complete mode each micro-batch rewrites the small result table, so after a
restart the table reflects every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.schema import PREDICTION_LOG_SCHEMA
from flightlake.streaming.feed import stream_path


def summary_aggregate(log: DataFrame) -> DataFrame:
    """Events and share predicted delayed per model and source."""
    return log.groupBy("model_name", "source").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("predicted_delayed").alias("predicted_delayed_share"),
    )


def start_summary(spark: SparkSession, log_path: str, result_dir: str, checkpoint_dir: str,
                  files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming summary; returns its StreamingQuery."""
    reader = spark.readStream.schema(PREDICTION_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    agg = summary_aggregate(reader.parquet(stream_path(log_path)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    writer = agg.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
