"""Evaluation over scored tables: confusion counts, exact ROC AUC, the best-F1
threshold, regression errors and a binned AUC.

Exact AUC and threshold search need, for every distinct score, how many
positives and negatives score lower.  A global prefix sum over an unpartitioned
window would run in one task, so the plan is two-level: scores are first
aggregated to distinct values (partial aggregation) and cut into buckets of
about equal counts at approximate quantiles, so that close scores spread too.
Bucket totals get offsets from a window over the buckets of a group, and each
distinct score gets its in-bucket prefix from a window over its own bucket only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.session import new_run_dir


def _on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


_ALL = "_all_rows"


def _grouped(pairs: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Pairs and group keys, with a constant key standing in for no keys."""
    if keys:
        return pairs, list(keys)
    return pairs.withColumn(_ALL, F.lit(1)), [_ALL]


def _ungrouped(df: DataFrame) -> DataFrame:
    return df.drop(_ALL) if _ALL in df.columns else df


def score_counts(pairs: DataFrame, keys: list[str], score: str = "delay_probability", label: str = "is_delayed", buckets: int = 256) -> DataFrame:
    """Per group and distinct score: pos, neg, and pos_below/neg_below (counts
    of positives and negatives with a strictly lower score)."""
    per_score = pairs.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    # Stored, for the scored pairs behind it are dear and it is read three times.
    spark = pairs.sparkSession
    path = new_run_dir(spark, "scores")
    per_score.write.parquet(path)
    per_score = spark.read.schema(per_score.schema).parquet(path)
    cuts = per_score.groupBy(*keys).agg(F.percentile_approx(score, [i / buckets for i in range(1, buckets)], 100 * buckets).alias("_cuts"))
    p, c = per_score.alias("p"), cuts.alias("c")
    bucket = F.size(F.filter("_cuts", lambda cut: cut <= F.col(f"p.{score}")))
    per_score = p.join(c, _on(p, c, keys)).select(*[p[k] for k in keys], p[score], "pos", "neg", bucket.alias("_bucket"))
    per_bucket = per_score.groupBy(*keys, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *[F.col(k) for k in keys], "_bucket",
        F.coalesce(F.sum("_bp").over(wb), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_neg_off"),
    )
    ws = Window.partitionBy(*keys, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = per_score.select(
        *[F.col(k) for k in keys], "_bucket", score, "pos", "neg",
        F.coalesce(F.sum("pos").over(ws), F.lit(0)).alias("_pos_local"),
        F.coalesce(F.sum("neg").over(ws), F.lit(0)).alias("_neg_local"),
    )
    o = offsets.alias("o")
    joined = local.join(o, _on(local, o, keys + ["_bucket"]), "inner")
    return joined.select(
        *[local[k] for k in keys],
        local[score].alias("score"),
        local["pos"],
        local["neg"],
        (local["_pos_local"] + o["_pos_off"]).alias("pos_below"),
        (local["_neg_local"] + o["_neg_off"]).alias("neg_below"),
    )


def roc_auc(pairs: DataFrame, keys: list[str], score: str = "delay_probability", label: str = "is_delayed") -> DataFrame:
    """Exact ROC AUC per group (ties count one half); NULL unless both classes occur."""
    pairs, keys = _grouped(pairs, keys)
    counts = score_counts(pairs, keys, score, label)
    agg = counts.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(both, F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return _ungrouped(agg.select(*keys, "positives", "negatives", auc.alias("roc_auc")))


def best_threshold(pairs: DataFrame, keys: list[str], score: str = "delay_probability", label: str = "is_delayed",
                   low: float = 0.01, high: float = 0.99, default: float = 0.5) -> DataFrame:
    """Per group, the candidate score with the best F1 (lowest score on ties),
    clipped to [low, high]; ``default`` and NULL F1 unless both classes occur."""
    pairs, keys = _grouped(pairs, keys)
    counts = score_counts(pairs, keys, score, label)
    sums = counts.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    c = counts.alias("c")
    s = sums.alias("s")
    joined = c.join(s, _on(c, s, keys), "inner")
    tp = joined["_P"] - c["pos_below"]
    fp = joined["_N"] - c["neg_below"]
    fn = c["pos_below"]
    f1 = F.try_divide((tp * 2).cast("double"), (tp * 2 + fp + fn).cast("double"))
    cand = joined.select(*[c[k] for k in keys], c["score"], f1.alias("_f1"), joined["_P"], joined["_N"])
    best = cand.groupBy(*keys).agg(
        F.min(F.struct((-F.coalesce(F.col("_f1"), F.lit(0.0))).alias("_neg_f1"), F.col("score"))).alias("_b"),
        F.first("_P").alias("_P"),
        F.first("_N").alias("_N"),
    )
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    clipped = F.least(F.greatest(F.col("_b.score"), F.lit(low)), F.lit(high))
    return _ungrouped(best.select(
        *keys,
        F.when(both, clipped).otherwise(F.lit(default)).alias("threshold"),
        F.when(both, -F.col("_b._neg_f1")).alias("best_f1"),
    ))


def confusion(pairs: DataFrame, keys: list[str], threshold: Column, score: str = "delay_probability", label: str = "is_delayed") -> DataFrame:
    """Confusion counts and rates per group at ``score >= threshold``; zero
    denominators give 0.0."""
    pred = F.col(score) >= threshold
    y = F.col(label) == 1
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.first(threshold).alias("threshold"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, tn, fp, fn, n = (F.col(x) for x in ("tp", "tn", "fp", "fn", "n"))
    return agg.select(
        *keys, "n", "threshold", "tn", "fp", "fn", "tp",
        ratio(tp + tn, n).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision_delayed"),
        ratio(tp, tp + fn).alias("recall_delayed"),
        ratio(tp * 2, tp * 2 + fp + fn).alias("f1_delayed"),
        ratio(tp + fn, n).alias("delayed_rate"),
    )


def regression_errors(pairs: DataFrame, keys: list[str], predicted: str, actual: str) -> DataFrame:
    """n, MAE and RMSE per group over rows where both values are present."""
    e = F.col(predicted) - F.col(actual)
    ok = F.col(predicted).isNotNull() & F.col(actual).isNotNull()
    agg = pairs.groupBy(*keys).agg(
        F.count_if(ok).alias("n"),
        F.avg(F.when(ok, F.abs(e))).alias("mae"),
        F.avg(F.when(ok, e * e)).alias("_mse"),
    )
    return agg.select(*keys, "n", "mae", F.sqrt("_mse").alias("rmse"))


def binned_roc_auc(pairs: DataFrame, keys: list[str], bins: int = 10000, score: str = "delay_probability", label: str = "is_delayed") -> DataFrame:
    """ROC AUC from a fixed histogram of ``bins`` score bins per group (pairs
    in one bin count one half); a window over at most ``bins`` rows per group."""
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = pairs.filter(F.col(label).isNotNull()).groupBy(*keys, b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("_neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = cum.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") * 0.5)).alias("_wins"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(both, F.least(F.greatest(F.col("_wins") / (F.col("positives") * F.col("negatives")), F.lit(0.0)), F.lit(1.0)))
    return agg.select(*keys, "positives", "negatives", auc.alias("approx_roc_auc"))
