"""Corrections that turn scores into true probabilities, learned per model version."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MODEL_KEYS = ["model_name", "model_version"]


def never_falling(counts: pd.DataFrame) -> pd.Series:
    """The closest values to ``delayed / n`` that never fall, by weight ``n``; rows come in order of their score.

    Neighbours that would fall are pooled until none does; a pool has the share of all its rows.
    """
    pools: list[list[int]] = []  # rows, n, delayed
    for n, delayed in zip(counts["n"].tolist(), counts["delayed"].tolist()):
        pools.append([1, n, delayed])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return pd.Series([delayed / n for rows, n, delayed in pools for _ in range(rows)], index=counts.index, dtype="float64")


def learn_corrections(pairs: DataFrame, keys: list[str] = MODEL_KEYS, score: str = "delay_probability", label: str = "is_delayed") -> DataFrame:
    """Per model version and distinct score: ``n``, ``delayed`` and ``calibrated_probability``.

    Pairs are counted by score first.  Logged scores have four decimals, so a
    version has at most 10,001 of them, which are then smoothed together.
    """
    counts = pairs.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*keys, score).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("delayed")
    )

    def smooth(version: pd.DataFrame) -> pd.DataFrame:
        version = version.sort_values(score)
        return version.assign(calibrated_probability=never_falling(version))

    return counts.groupBy(*keys).applyInPandas(smooth, StructType([*counts.schema.fields, *StructType.fromDDL("calibrated_probability double").fields]))


def calibrate(scored: DataFrame, corrections: DataFrame, model_name: str, model_version: str, score: str = "delay_probability") -> DataFrame:
    """``scored`` with the ``calibrated_probability`` of its model version.

    A score between two known ones gets the value of the one below, one under
    all of them that of the lowest; without a correction for the version the
    column is null.
    """
    steps = corrections.where((F.col("model_name") == model_name) & (F.col("model_version") == model_version))
    # One row holds where the correction rises: fewer steps than scores.
    rises = steps.groupBy("calibrated_probability").agg(F.min(score).alias("from"))
    table = rises.agg(F.sort_array(F.collect_list(F.struct("from", "calibrated_probability"))).alias("steps_"))
    below = F.filter("steps_", lambda s: s["from"] <= F.col(score))
    value = F.when(F.size(below) > 0, F.try_element_at(below, F.lit(-1))).otherwise(F.try_element_at(F.col("steps_"), F.lit(1)))["calibrated_probability"]
    return scored.join(F.broadcast(table)).withColumn("calibrated_probability", F.when(F.col(score).isNotNull(), value)).drop("steps_")
