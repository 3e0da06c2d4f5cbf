"""Streaming jobs equal their batch counterparts and restart cleanly."""

from __future__ import annotations

import datetime as dt
from flightlake.plans.training import ModelSettings
from flightlake.streaming.summary import start_summary, summary_aggregate
from tests.helpers import rows_of

TINY = ModelSettings(forest_trees=5, forest_depth=4, regressor_trees=5, regressor_depth=4)


def test_summary_stream_equals_batch_across_restarts(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/prediction_log.parquet")
    src = str(tmp_path / "log")
    ordered = log.orderBy("predicted_at")
    half = ordered.limit(200)
    half.write.parquet(src)
    args = dict(result_dir=str(tmp_path / "summary"), checkpoint_dir=str(tmp_path / "ckpt"), files_per_trigger=1)
    start_summary(spark, src, **args).awaitTermination()
    ordered.subtract(half).write.mode("append").parquet(src)
    start_summary(spark, src, **args).awaitTermination()
    start_summary(spark, src, **args).awaitTermination()
    got = rows_of(spark.read.parquet(str(tmp_path / "summary")))
    assert got == rows_of(summary_aggregate(log))
