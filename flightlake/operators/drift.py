"""How two tables of model inputs differ, input by input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import new_run_dir


def profile(rows: DataFrame, texts: list[str], numbers: list[str], ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """One row per text value, null included, and one per number column, in a single pass.

    ``rows`` counts rows and ``present`` those with a value; ``total``, ``low``
    and ``high`` describe numbers, and ``outside`` counts those beyond ``ranges``.
    """
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number"), F.lit(False).alias("outside")) for c in texts]
    for c in numbers:
        low, high = (ranges or {}).get(c, (None, None))
        beyond = F.lit(False) if low is None else F.coalesce((F.col(c) < low) | (F.col(c) > high), F.lit(False))
        cells.append(F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"), F.col(c).alias("number"), beyond.alias("outside")))
    cell = rows.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    return cell.groupBy("feature", "text").agg(
        F.count("*").alias("rows"),
        F.count(F.coalesce(F.col("text"), F.col("number").cast("string"))).alias("present"),
        F.sum("number").alias("total"),
        F.min("number").alias("low"),
        F.max("number").alias("high"),
        F.count_if(F.col("outside")).alias("outside"),
    )


def _by_feature(profiled: DataFrame, prefix: str) -> DataFrame:
    sums = profiled.groupBy("feature").agg(F.sum("rows").alias("rows"), F.sum("present").alias("present"), F.sum("total").alias("total"), F.sum("outside").alias("outside"))
    return sums.select(
        "feature",
        F.try_divide(F.col("rows") - F.col("present"), F.col("rows")).alias(f"{prefix}_null_share"),
        F.try_divide("total", "present").alias(f"{prefix}_mean"),
        F.col("present").alias(f"{prefix}_present"),
        F.col("outside").alias(f"{prefix}_outside"),
    )


def input_drift(train: DataFrame, requests: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """One row per input: its share of nulls and its mean in both tables, and the share of request values outside training.

    A text is outside if no training row has it, a number if it lies beyond the
    smallest or largest training value.  Both tables are read once; what is
    joined afterwards is one row per distinct text.
    """
    spark = train.sparkSession
    path = new_run_dir(spark, "profile")
    profile(train, texts, numbers).write.parquet(path)
    known = spark.read.parquet(path)
    ranges = {r["feature"]: (r["low"], r["high"]) for r in known.where("low is not null").collect()}  # one row a number column
    asked = profile(requests, texts, numbers, ranges)
    seen = known.where("text is not null").select("feature", "text", F.lit(True).alias("seen"))
    unseen = F.when(F.col("text").isNotNull() & F.col("seen").isNull(), F.col("rows")).otherwise(F.col("outside"))
    asked = asked.join(seen, ["feature", "text"], "left").withColumn("outside", unseen)
    both = _by_feature(known, "train").join(_by_feature(asked, "request"), "feature", "left")
    share = F.when(F.col("request_present") == 0, None).when(F.col("train_present") == 0, 1.0).otherwise(F.col("request_outside") / F.col("request_present"))
    return both.select("feature", "train_null_share", "request_null_share", "train_mean", "request_mean", share.alias("unseen_share"))
