"""Train, tune, test and publish the delay models with MLlib.

Eligible feature-table flights are optionally capped, split by date, encoded
once by the preprocessing fitted on train, and persisted as one vector table.
Each classifier gets its threshold from validation scores (best F1) and its
metrics from test scores, all computed as distributed aggregates; only the
fitted constants and one-row metrics reach the driver.  Bundles (one
PipelineModel holding preprocessing and estimator, plus a metadata file) are
saved under the run id and model name.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators import evaluation as ev
from flightlake.operators.forest import fit_forest
from flightlake.operators.preprocess import Preprocessing, assemble_inputs, build_encoder, encoded_scales, fit_preprocessing, scaler
from flightlake.operators.splits import cap_rows, chronological_split, eligible_rows, split_summary
from flightlake.schema import CATEGORICAL_FEATURES, IDENTITY, MODEL_INPUTS
from flightlake.sources.logs import now

CLASSIFIERS = ["baseline", "random_forest", "gradient_boosted"]
DURATION_MODEL = "duration_regressor"
MIN_DELAYED_TRAIN_ROWS = 30
#: Training rows in a partition of the vector table, about.
ROWS_PER_PART = 250_000
#: Partitions of a small vector table.  One task a stage would leave the cores idle; more would cost more to start than they save.
LEAST_PARTS = 4


@dataclass
class ModelSettings:
    """Estimator settings; the ensemble sizes are the project's defaults.

    MLlib trees are depth-limited (the depth is a parameter here), bin
    continuous features into ``max_bins`` bins, and boosting uses MLlib's GBT.
    """

    forest_trees: int = 300
    forest_depth: int = 10
    boosted_rounds: int = 400
    boosted_rate: float = 0.08
    boosted_depth: int = 6
    boosted_sampling: float = 0.9
    # A leaf of fewer flights fits their noise; over hundreds of rounds that adds up.
    boosted_leaf_rows: int = 10
    regressor_trees: int = 200
    regressor_depth: int = 8
    max_bins: int = 32
    # Split statistics a tree task may hold at once; every concurrent task on
    # an executor reserves this much, so it must fit executor memory / cores.
    max_memory_mb: int = 64


@dataclass
class TrainingData:
    """Encoded, split training rows and what produced them."""

    inputs: DataFrame
    vectors: DataFrame
    prep: Preprocessing
    encoder: PipelineModel
    counts: dict
    rows_before_cap: int
    rows_after_cap: int
    split_dates: dict = field(default_factory=dict)

    def release(self) -> None:
        self.vectors.unpersist()


def probability(col: str = "probability"):
    """The positive-class probability of an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


def prepare_training(features: DataFrame, max_rows: int = 0, seed: int = 42, approximate_medians: bool = False) -> TrainingData:
    """Eligible rows -> optional cap -> chronological split -> fitted encoding."""
    eligible = eligible_rows(features)
    if max_rows > 0:
        capped, before = cap_rows(eligible, max_rows, seed)
    else:
        capped, before = eligible, None
    split, _ = chronological_split(capped)
    inputs = assemble_inputs(split, keep=[*IDENTITY, "split", "is_delayed", "arrival_delay_minutes"])
    train = inputs.filter(F.col("split") == "train")
    prep = fit_preprocessing(train, approximate_medians=approximate_medians)
    encoder = build_encoder(prep, train)
    vectors = encoder.transform(inputs).select(
        *IDENTITY, "split", F.col("is_delayed").cast("double").alias("label"), "arrival_delay_minutes", "features",
        *[f"{c}__index" for c in CATEGORICAL_FEATURES], *[f"{c}__filled" for c in prep.numeric_kept],
    )
    # Trees sample rows by partition and place, so both must follow from the rows alone for a refit to give the same model.
    parts = max(LEAST_PARTS, -(-prep.train_rows // ROWS_PER_PART))
    vectors = vectors.repartition(parts, *IDENTITY).sortWithinPartitions(*IDENTITY).persist(StorageLevel.MEMORY_AND_DISK)
    summary = {r["split"]: r for r in split_summary(vectors).collect()}
    counts = {k: r["rows"] for k, r in summary.items()}
    dates = {}
    for k, short in (("train", "train"), ("validation", "val"), ("test", "test")):
        if k in summary:
            dates[f"{short}_start"] = summary[k]["first_date"].isoformat()
            dates[f"{short}_end"] = summary[k]["last_date"].isoformat()
    after = sum(counts.values())
    return TrainingData(inputs, vectors, prep, encoder, counts, before if before is not None else after, after, dates)


def class_weights(vectors: DataFrame) -> tuple[float, float]:
    """Balanced weights of on-time and delayed rows: n / (2 x the class count) over train rows."""
    c = vectors.filter(F.col("split") == "train").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = c["n"], c["pos"] or 0.0
    neg = n - pos
    w_pos = n / (2.0 * pos) if pos else 1.0
    w_neg = n / (2.0 * neg) if neg else 1.0
    return w_neg, w_pos


def fit_trees(data: TrainingData, forest: RandomForestClassifier | RandomForestRegressor, train: DataFrame, weights: tuple[float, float] | None = None):
    """Fit a forest on rows of the vector table."""
    categories = {f"{c}__index": len(data.prep.vocab.get(c, [])) for c in CATEGORICAL_FEATURES}
    return fit_forest(forest, train, categories, [f"{c}__filled" for c in data.prep.numeric_kept], IDENTITY, weights)


def estimator(name: str, settings: ModelSettings, seed: int, n_train: int):
    """The MLlib estimator for a classifier name."""
    if name == "baseline":
        return LogisticRegression(featuresCol="scaled_features", labelCol="label", maxIter=2000,
                                  regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False)
    if name == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label",
                                      numTrees=settings.forest_trees, maxDepth=settings.forest_depth,
                                      minInstancesPerNode=2, featureSubsetStrategy="sqrt", maxBins=settings.max_bins,
                                      maxMemoryInMB=settings.max_memory_mb, seed=seed)
    if name == "gradient_boosted":
        return GBTClassifier(featuresCol="features", labelCol="label", lossType="logistic",
                             maxIter=settings.boosted_rounds, stepSize=settings.boosted_rate,
                             maxDepth=settings.boosted_depth, subsamplingRate=settings.boosted_sampling,
                             minInstancesPerNode=settings.boosted_leaf_rows,
                             featureSubsetStrategy=str(settings.boosted_sampling), maxBins=settings.max_bins,
                             maxMemoryInMB=settings.max_memory_mb, seed=seed)
    raise ValueError(f"unknown classifier: {name}")


@dataclass
class TrainedModel:
    """A fitted model (preprocessing included), its threshold and test metrics."""

    name: str
    model: PipelineModel
    threshold: float | None
    metrics: dict
    counts: dict
    started_at: dt.datetime
    finished_at: dt.datetime


def fit_classifier(data: TrainingData, name: str, settings: ModelSettings | None = None, seed: int = 42) -> TrainedModel:
    """Fit one classifier on train, choose its threshold on validation, measure on test."""
    started = now()
    settings = settings or ModelSettings()
    extra = []
    if name == "baseline":
        extra.append(scaler(encoded_scales(data.inputs.filter(F.col("split") == "train"), data.prep)))
    train = data.vectors.filter(F.col("split") == "train")
    for stage in extra:
        train = stage.transform(train)
    chosen = estimator(name, settings, seed, data.counts.get("train", 0))
    fitted = fit_trees(data, chosen, train, class_weights(data.vectors)) if name == "random_forest" else chosen.fit(train)
    scoring = PipelineModel([*extra, fitted])
    scored = scoring.transform(data.vectors.filter(F.col("split") != "train")).withColumn("_p", probability())
    validation = scored.filter(F.col("split") == "validation")
    threshold = float(ev.best_threshold(validation, [], score="_p", label="label").first()["threshold"])
    test = scored.filter(F.col("split") == "test")
    metrics = ev.confusion(test, [], F.lit(threshold), score="_p", label="label").first().asDict()
    metrics["roc_auc"] = ev.roc_auc(test, [], score="_p", label="label").first()["roc_auc"]
    return TrainedModel(name, PipelineModel([data.encoder, *extra, fitted]), threshold, metrics, dict(data.counts), started, now())


def fit_classifiers(data: TrainingData, names: list[str], settings: ModelSettings | None = None, seed: int = 42) -> dict[str, TrainedModel | Exception]:
    """Fit several classifiers at the same time; one that fails gives its error and stops no other.

    Boosting runs thousands of short jobs one after another, which leave most
    executors idle; the other models fill them.
    """
    spark = data.vectors.sparkSession

    def fit(name: str) -> TrainedModel | Exception:
        try:
            return fit_classifier(data, name, settings, seed)
        except Exception as error:
            return error

    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(fit), name) for name in names}
        return {name: job.result() for name, job in running.items()}


def fit_duration_model(data: TrainingData, settings: ModelSettings | None = None, seed: int = 42) -> dict:
    """Regressor of delay minutes on delayed flights; skipped with a note when
    train has fewer than 30 delayed rows or test has none."""
    settings = settings or ModelSettings()
    delayed = data.vectors.filter(F.col("label") == 1.0)
    n = {r["split"]: r["count"] for r in delayed.groupBy("split").count().collect()}
    train_rows, test_rows = n.get("train", 0), n.get("test", 0)
    result = {"status": "skipped", "note": None, "train_rows": train_rows, "test_rows": test_rows, "mae": None,
              "rmse": None, "model": None}
    if train_rows < MIN_DELAYED_TRAIN_ROWS:
        result["note"] = f"fewer than {MIN_DELAYED_TRAIN_ROWS} delayed training rows ({train_rows})"
        return result
    if test_rows == 0:
        result["note"] = "no delayed test rows"
        return result
    reg = RandomForestRegressor(featuresCol="features", labelCol="arrival_delay_minutes",
                                numTrees=settings.regressor_trees, maxDepth=settings.regressor_depth,
                                minInstancesPerNode=2, featureSubsetStrategy="all", maxBins=settings.max_bins,
                                maxMemoryInMB=settings.max_memory_mb, seed=seed)
    fitted = fit_trees(data, reg, delayed.filter(F.col("split") == "train"))
    test = fitted.transform(delayed.filter(F.col("split") == "test"))
    err = ev.regression_errors(test, [], "prediction", "arrival_delay_minutes").first()
    result.update(status="trained", mae=err["mae"], rmse=err["rmse"], model=PipelineModel([data.encoder, fitted]))
    return result


def save_bundle(spark: SparkSession, root: str, run_id: str, name: str, model: PipelineModel, meta: dict) -> str:
    """Save a PipelineModel and its metadata under ``root/run_id/name``."""
    path = f"{root}/{run_id}/{name}"
    model.write().overwrite().save(f"{path}/model")
    payload = json.dumps({"run_id": run_id, "model_name": name, "features": list(MODEL_INPUTS), **meta}, default=str)
    spark.createDataFrame([(payload,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")
    return path


@dataclass
class Bundle:
    """A loaded model bundle."""

    name: str
    run_id: str
    model: PipelineModel
    threshold: float | None
    meta: dict


class MissingModelError(FileNotFoundError):
    """No saved model under the requested run and name."""


def load_bundle(spark: SparkSession, root: str, run_id: str, name: str, required: bool = True) -> Bundle | None:
    """Load a bundle by run and name; a missing one raises unless ``required`` is False."""
    path = f"{root}/{run_id}/{name}"
    try:
        model = PipelineModel.load(f"{path}/model")
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    except Exception as error:
        if required:
            raise MissingModelError(f"no saved model '{name}' for run '{run_id}' under {root}") from error
        return None
    return Bundle(name, run_id, model, meta.get("threshold"), meta)


def new_version() -> str:
    """A model version shared by the models of one training session."""
    return now().strftime("%Y%m%d-%H%M%S-") + uuid.uuid4().hex[:6]
