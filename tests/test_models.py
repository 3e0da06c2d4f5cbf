"""Training, tuning, saving and scoring on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlake.plans.model_jobs import train_models
from flightlake.plans.training import  ModelSettings
from flightlake.plans.weather_jobs import feature_table
from flightlake.plans.tables import load
from flightlake.sources.logs import model_runs_log

SMALL = ModelSettings(forest_trees=20, forest_depth=6, boosted_rounds=10, regressor_trees=10, regressor_depth=5)


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("train"))
    log = model_runs_log(spark, f"{out}/model_runs")
    features = feature_table(spark, small_dir)
    run = train_models(spark, features, out, ["baseline", "random_forest", "gradient_boosted", "no_such_model"],
                       settings=SMALL, run_log=log, keep_models=True)
    return run, log


def test_every_attempted_model_is_logged(trained):
    run, log = trained
    status = {r["model_name"]: r["status"] for r in run["results"]}
    assert status == {"baseline": "completed", "random_forest": "completed", "gradient_boosted": "completed",
                      "no_such_model": "failed"}
    logged = {r.model_name: r.status for r in log.table().collect()}
    assert logged["no_such_model"] == "failed" and "duration_regressor" in logged
    for r in run["results"]:
        if r["status"] == "completed":
            assert 0.01 <= r["threshold"] <= 0.99
            assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == run["counts"]["test"]
            assert r["roc_auc"] > 0.5
