"""Training-set, preprocessing, model and scoring jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.operators.preprocess import (
    assemble_inputs,
    categorical_modes,
    encoded_scales,
    fit_preprocessing,
    numeric_medians,
)
from flightlake.operators.splits import assign_split, cap_rows, eligible_rows, split_boundaries
from flightlake.operators.splits import chronological_split as split_by_dates
from flightlake.operators.splits import split_summary as summarize_splits
from flightlake.plans.features import feature_frame
from flightlake.plans.scoring import prediction_log_rows, score_frame
from flightlake.plans.tables import curated, curated_table, load, weather
from flightlake.plans.training import (
    CLASSIFIERS,
    Bundle,
    DURATION_MODEL,
    ModelSettings,
    fit_classifiers,
    fit_duration_model,
    load_bundle,
    new_version,
    prepare_training,
    save_bundle,
)
from flightlake.plans.upcoming_jobs import prepare_inference, upcoming_flights
from flightlake.plans.weather_jobs import feature_table
from flightlake.schema import CATEGORICAL_FEATURES, IDENTITY, NUMERIC_FEATURES, PREDICTION_LOG_SCHEMA
from flightlake.session import new_run_dir
from flightlake.sources.logs import AppendLog, error_summary, model_runs_log, now, read_log


# -------------------------------------------------------------- training set
def eligible_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table flights that can train a model (completed and labelled)."""
    return eligible_rows(curated(spark, data_dir)).select(*IDENTITY, "is_delayed", "arrival_delay_minutes")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible flights with their train / validation / test split by date."""
    split, _ = chronological_split_rows(spark, data_dir)
    return split.select(*IDENTITY, "split")


def chronological_split_rows(spark: SparkSession, data_dir: str):
    """Eligible flights with a split column, and the boundaries used."""
    return split_by_dates(eligible_rows(curated_table(spark, data_dir)))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, dates and rows of each split."""
    split, _ = chronological_split_rows(spark, data_dir)
    return summarize_splits(split)


def cap_training_rows(spark: SparkSession, data_dir: str, max_rows: int = 100000, seed: int = 42) -> DataFrame:
    """A repeatable seeded sample of exactly max_rows eligible flights, by date."""
    rows = eligible_rows(curated_table(spark, data_dir)).select(*IDENTITY, "is_delayed")
    capped, before = cap_rows(rows, max_rows, seed)
    return capped.withColumn("rows_before", F.lit(before).cast("long"))


def assemble_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 model inputs, in order, of every feature-table flight."""
    return assemble_inputs(feature_frame(curated_table(spark, data_dir), weather(spark, data_dir)))


def _train_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of the training flights.  The flights alone give the dates of the split, before features are joined to them."""
    flights = curated_table(spark, data_dir)
    bounds = split_boundaries(eligible_rows(flights))
    split = assign_split(eligible_rows(feature_frame(flights, weather(spark, data_dir))), bounds)
    return assemble_inputs(split.filter(F.col("split") == "train"))


def _stored_train_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training inputs written and read back, for jobs that read them more than once."""
    inputs, path = _train_inputs(spark, data_dir), f"{new_run_dir(spark, 'train-inputs')}/inputs"
    inputs.write.parquet(path)
    return spark.read.schema(inputs.schema).parquet(path)


# ------------------------------------------------------------ preprocessing
def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent training value of each categorical input."""
    return categorical_modes(_train_inputs(spark, data_dir))


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training median of each numeric input with a training value."""
    return numeric_medians(_stored_train_inputs(spark, data_dir)).select("feature", "fill_value")


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate training medians of the numeric inputs (mergeable sketches)."""
    m = numeric_medians(_train_inputs(spark, data_dir), approximate=True)
    return m.select("feature", "count", F.col("fill_value").alias("approx_median"))


def _fitted(spark: SparkSession, data_dir: str):
    train = _stored_train_inputs(spark, data_dir)
    return train, fit_preprocessing(train)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vocabulary (category positions) of each categorical input."""
    _, prep = _fitted(spark, data_dir)
    rows = [(c, v, i) for c in CATEGORICAL_FEATURES for i, v in enumerate(prep.vocab.get(c, []))]
    return spark.createDataFrame(rows, "feature string, category string, position int")


def fit_preprocessing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of the encoded vector fitted on training rows."""
    _, prep = _fitted(spark, data_dir)
    return spark.createDataFrame(prep.layout(), "position int, feature string, category string, kind string, numeric_fill double")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training population deviation of each encoded column (1.0 when 0)."""
    train, prep = _fitted(spark, data_dir)
    scales = encoded_scales(train, prep)
    return spark.createDataFrame(list(zip(prep.encoded_names(), scales)), "column_name string, scale double")


# ------------------------------------------------------------------ training
def train_models(spark: SparkSession, features: DataFrame, out_dir: str, model_names: list[str] | None = None,
                 seed: int = 42, max_rows: int = 0, settings: ModelSettings | None = None,
                 run_log: AppendLog | None = None, dataset_source: str = "features",
                 with_duration: bool = True, keep_models: bool = False, version: str | None = None) -> dict:
    """The training entry point: fit preprocessing on train, each classifier
    (a failing one does not stop the others), optionally the minutes model;
    save every bundle under ``out_dir/models/<version>/<name>`` and log one
    model-run row per attempted model.  ``version`` adds to a session that
    was published before.  No eligible rows is an error."""
    settings = settings or ModelSettings()
    names = list(CLASSIFIERS if model_names is None else model_names)
    version = version or new_version()
    root = f"{out_dir}/models"
    data = prepare_training(features, max_rows=max_rows, seed=seed)
    if data.rows_after_cap == 0:
        raise ValueError("no eligible training rows")
    lineage = {"dataset_source": dataset_source, "rows_before_cap": data.rows_before_cap,
               "rows_after_cap": data.rows_after_cap, **data.split_dates}
    results = []

    def log(record: dict) -> None:
        if run_log is not None:
            base = {"model_version": version, "dataset_source": dataset_source,
                    "train_rows": data.counts.get("train", 0), "val_rows": data.counts.get("validation", 0),
                    "test_rows": data.counts.get("test", 0), **data.split_dates}
            run_log.append_one({**base, **record})

    started = now()
    for name, trained in fit_classifiers(data, names, settings, seed).items():
        try:
            if isinstance(trained, Exception):
                raise trained
            path = save_bundle(spark, root, version, name, trained.model,
                               {"threshold": trained.threshold, "metrics": trained.metrics, "lineage": lineage})
            results.append({"model_name": name, "status": "completed", "threshold": trained.threshold,
                            "path": path, "model": trained.model if keep_models else None, **trained.metrics})
            log({"started_at": trained.started_at, "finished_at": trained.finished_at, "status": "completed", "model_name": name,
                 "threshold": trained.threshold, "metrics_json": _json(trained.metrics), "artifact_path": path})
        except Exception as error:
            results.append({"model_name": name, "status": "failed", "error": error_summary(error)})
            log({"started_at": started, "finished_at": now(), "status": "failed", "model_name": name,
                 "error_summary": error_summary(error)})
    duration = None
    if with_duration:
        started = now()
        try:
            duration = fit_duration_model(data, settings, seed)
        except Exception as error:
            log({"started_at": started, "finished_at": now(), "status": "failed", "model_name": DURATION_MODEL,
                 "error_summary": error_summary(error)})
            data.release()
            raise
        if duration["model"] is not None:
            duration["path"] = save_bundle(spark, root, version, DURATION_MODEL, duration["model"],
                                           {"threshold": None, "metrics": {k: duration[k] for k in ("mae", "rmse")},
                                            "lineage": lineage})
            duration["trained"] = True
            if not keep_models:
                duration["model"] = None
        log({"started_at": started, "finished_at": now(), "status": "completed" if duration.get("trained") else duration["status"],
             "model_name": DURATION_MODEL, "metrics_json": _json({k: duration[k] for k in ("mae", "rmse", "note")}),
             "artifact_path": duration.get("path")})
    counts = dict(data.counts)
    data.release()
    return {"version": version, "root": root, "results": results, "counts": counts, "duration": duration,
            "rows_before_cap": data.rows_before_cap, "rows_after_cap": data.rows_after_cap}


def _json(d: dict) -> str:
    import json

    return json.dumps(d, default=str)


def _run(spark: SparkSession, data_dir: str, names: list[str], with_duration: bool = False,
         keep_models: bool = False) -> tuple[dict, str]:
    """Train and publish into the model home, where scoring looks for the newest version."""
    home = model_home(spark)
    log = model_runs_log(spark, f"{home}/model_runs", existing=load(spark, data_dir, "model_runs"))
    # A minutes model that is trained alone belongs to the newest classifiers.
    published = [p["version"] for name in CLASSIFIERS if not names and (p := latest_published(spark, data_dir, [name]))]
    run = train_models(spark, feature_table(spark, data_dir), home, names, run_log=log, dataset_source=data_dir,
                       with_duration=with_duration, keep_models=keep_models, version=max(published, default=None))
    return run, home


_SINGLE = "model_name string, train_rows bigint, val_rows bigint, test_rows bigint, threshold double, roc_auc double"


def _single(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run, _ = _run(spark, data_dir, [name])
    r = run["results"][0]
    if r["status"] != "completed":
        raise RuntimeError(f"{name} failed: {r.get('error')}")
    c = run["counts"]
    row = (name, c.get("train", 0), c.get("validation", 0), c.get("test", 0), r["threshold"], r["roc_auc"])
    return spark.createDataFrame([row], _SINGLE)


def train_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, tune and test the L2 logistic baseline."""
    return _single(spark, data_dir, "baseline")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, tune and test the class-balanced random forest."""
    return _single(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, tune and test the gradient-boosted trees."""
    return _single(spark, data_dir, "gradient_boosted")


_SUMMARY = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("model_name", T.StringType()), ("status", T.StringType()), ("train_rows", T.LongType()),
        ("val_rows", T.LongType()), ("test_rows", T.LongType()), ("threshold", T.DoubleType()), ("tn", T.LongType()),
        ("fp", T.LongType()), ("fn", T.LongType()), ("tp", T.LongType()), ("f1_delayed", T.DoubleType()),
        ("roc_auc", T.DoubleType())]]
)


def train_delay_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune, test and publish the three classifiers; one row per model."""
    run, _ = _run(spark, data_dir, list(CLASSIFIERS))
    c = run["counts"]
    rows = []
    for r in run["results"]:
        rows.append((r["model_name"], r["status"], c.get("train", 0), c.get("validation", 0), c.get("test", 0),
                     r.get("threshold"), r.get("tn"), r.get("fp"), r.get("fn"), r.get("tp"), r.get("f1_delayed"),
                     r.get("roc_auc")))
    return spark.createDataFrame(rows, _SUMMARY)


def train_delay_minutes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regressor of delay minutes for delayed flights."""
    run, _ = _run(spark, data_dir, [], with_duration=True)
    d = run["duration"]
    row = (d["status"], d["note"], d["train_rows"], d["test_rows"], d["mae"], d["rmse"])
    return spark.createDataFrame([row], "status string, note string, train_rows bigint, test_rows bigint, mae double, rmse double")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """The 15 largest impurity importances of the latest trained random forest."""
    run, _ = published_models(spark, data_dir, ["random_forest"])
    bundle = load_bundle(spark, run["root"], run["version"], "random_forest")
    forest = bundle.model.stages[-1]
    encoder = bundle.model.stages[0]
    names = _encoded_names(encoder)
    values = forest.featureImportances.toArray().tolist()
    ranked = sorted(zip(names, values), key=lambda t: (-t[1], t[0]))[:top]
    rows = [(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, column_name string, importance double")


def _encoded_names(encoder) -> list[str]:
    """Encoded column names from a fitted encoding (indicators, then numerics)."""
    indexers = [s for s in encoder.stages if s.__class__.__name__ == "StringIndexerModel"]
    assembler = encoder.stages[-1]
    names = []
    for s in indexers:
        feature = s.getInputCol().replace("__filled", "")
        if f"{feature}__onehot" in assembler.getInputCols():
            names += [f"{feature}={v}" for v in s.labels]
    names += [c.replace("__filled", "") for c in assembler.getInputCols() if not c.endswith("__onehot")]
    return names


# ------------------------------------------------------------------- scoring
def model_home(spark: SparkSession) -> str:
    """The folder holding published bundles and their run log for this work folder."""
    from flightlake.session import work_dir

    return f"{work_dir(spark)}/model_home"


def latest_published(spark: SparkSession, data_dir: str, names: list[str], home: str | None = None) -> dict | None:
    """The newest completed training session that published every named model
    for this dataset, from the model home's run log; None when there is none."""
    from flightlake.schema import MODEL_RUNS_SCHEMA

    home = home or model_home(spark)
    runs = read_log(spark, f"{home}/model_runs", MODEL_RUNS_SCHEMA).filter(
        (F.col("status") == "completed") & (F.col("dataset_source") == F.lit(data_dir)) & F.col("model_name").isin(names)
    )
    complete = runs.groupBy("model_version").agg(F.countDistinct("model_name").alias("n"), F.max("started_at").alias("t"))
    best = complete.filter(F.col("n") == len(set(names))).orderBy(F.desc("t"), F.desc("model_version")).first()
    if best is None:
        return None
    return {"version": best["model_version"], "root": f"{home}/models"}


def published_models(spark: SparkSession, data_dir: str, names: list[str]) -> tuple[dict, str]:
    """The latest completed bundles of ``names`` for this dataset, and as
    ``minutes_version`` that of the minutes model, which may come from another
    session; trains and publishes what was never trained."""
    found = latest_published(spark, data_dir, names)
    minutes = latest_published(spark, data_dir, [DURATION_MODEL])
    if found is None or minutes is None:
        run, _ = _run(spark, data_dir, names if found is None else [], with_duration=minutes is None)
        failed = [r for r in run["results"] if r["status"] != "completed"]
        if failed:
            raise RuntimeError(f"training failed: {failed}")
        found, minutes = found or run, minutes or run
    return {"version": found["version"], "root": found["root"], "minutes_version": minutes["version"]}, new_run_dir(spark, "score")


def score_requests(spark: SparkSession, data_dir: str, run: dict, name: str = "random_forest") -> DataFrame:
    """Score every scoring request with a published bundle of ``run``."""
    bundle = load_bundle(spark, run["root"], run["version"], name)
    duration = load_bundle(spark, run["root"], run["minutes_version"], DURATION_MODEL, required=False)
    prepared = prepare_inference(upcoming_flights(spark, data_dir), keep=["request_id"])
    return score_frame(prepared, bundle, duration, keep=["request_id"])


def score_flights_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every upcoming flight with the latest classifier and minutes model."""
    run, out = published_models(spark, data_dir, ["random_forest"])
    scored = score_requests(spark, data_dir, run)
    path = f"{out}/scored"
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).drop("raw_probability", "raw_minutes_if_delayed")


def append_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append batch scores to the prediction log; returns the appended rows."""
    run, out = published_models(spark, data_dir, ["random_forest"])
    scored = score_requests(spark, data_dir, run)
    log = AppendLog(spark, f"{out}/prediction_log", PREDICTION_LOG_SCHEMA, existing=load(spark, data_dir, "prediction_log"),
                    id_column="prediction_id")
    rows = prediction_log_rows(scored, "random_forest", run["version"], "batch", log.next_id())
    log.append(rows)
    return read_log(spark, log.path, PREDICTION_LOG_SCHEMA)


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest, then score requests with the in-memory bundle and with
    the bundle saved and loaded back by run and name."""
    run, _ = _run(spark, data_dir, ["random_forest"], keep_models=True)
    result = next(r for r in run["results"] if r["model_name"] == "random_forest")
    loaded = load_bundle(spark, run["root"], run["version"], "random_forest")
    prepared = prepare_inference(upcoming_flights(spark, data_dir), keep=["request_id"])
    in_memory = Bundle("random_forest", run["version"], result["model"], result["threshold"], {})
    before = score_frame(prepared, in_memory, keep=["request_id"])
    after = score_frame(prepared, loaded, keep=["request_id"])
    b = before.select("request_id", F.col("raw_probability").alias("probability_before"),
                      F.col("applied_threshold").alias("threshold_before"))
    a = after.select("request_id", F.col("raw_probability").alias("probability_after"),
                     F.col("applied_threshold").alias("threshold_after"))
    return b.join(a, "request_id").select("request_id", "probability_before", "probability_after", "threshold_before",
                                          "threshold_after")
