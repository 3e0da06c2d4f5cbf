"""Metrics over scored rows, against hand examples and brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flightlake.operators import evaluation as ev

SCORES = "g string, label int, p double"


def scored(spark, pos, neg, group="m"):
    return spark.createDataFrame([(group, 1, p) for p in pos] + [(group, 0, p) for p in neg], SCORES)


def test_confusion_and_auc_example(spark):
    df = scored(spark, [.9, .8, .7, .55, .3], [.6, .4, .2, .1, .05])
    m = ev.confusion(df, ["g"], F.lit(0.5), score="p", label="label").first()
    assert (m.tn, m.fp, m.fn, m.tp) == (4, 1, 1, 4)
    assert all(abs(v - 0.8) < 1e-12 for v in (m.accuracy, m.precision_delayed, m.recall_delayed, m.f1_delayed))
    auc = ev.roc_auc(df, ["g"], score="p", label="label").first()
    assert abs(auc.roc_auc - 0.88) < 1e-12 and (auc.positives, auc.negatives) == (5, 5)


def test_degenerate_cases(spark):
    only_pos = scored(spark, [.9, .4], [])
    assert ev.roc_auc(only_pos, ["g"], score="p", label="label").first().roc_auc is None
    t = ev.best_threshold(only_pos, ["g"], score="p", label="label").first()
    assert t.threshold == 0.5 and t.best_f1 is None
    m = ev.confusion(scored(spark, [], [.2]), ["g"], F.lit(0.5), score="p", label="label").first()
    assert m.precision_delayed == 0.0 and m.recall_delayed == 0.0 and m.f1_delayed == 0.0


def test_threshold_example_and_clipping(spark):
    df = scored(spark, [.8, .85, .9, .95], [.05, .1, .15, .2])
    t = ev.best_threshold(df, ["g"], score="p", label="label").first()
    assert t.threshold == 0.8 and t.best_f1 == 1.0
    low = scored(spark, [.001, .002], [.0001])
    assert ev.best_threshold(low, ["g"], score="p", label="label").first().threshold == 0.01
    no_keys = ev.best_threshold(df, [], score="p", label="label").first()
    assert no_keys.threshold == 0.8


def test_regression_errors(spark):
    df = spark.createDataFrame([("m", 10.0, 20.0), ("m", 40.0, 20.0), ("m", 5.0, None)], "g string, y double, e double")
    r = ev.regression_errors(df, ["g"], "e", "y").first()
    assert r.n == 2 and r.mae == 15.0 and abs(r.rmse - 250 ** 0.5) < 1e-12


def brute(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    auc = None
    if pos and neg:
        auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    best = None
    for t in sorted({p for _, p in rows}):
        tp = sum(1 for y, p in rows if y == 1 and p >= t)
        fp = sum(1 for y, p in rows if y == 0 and p >= t)
        fn = len(pos) - tp
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
        if best is None or f1 > best[1]:
            best = (t, f1)
    threshold = min(max(best[0], 0.01), 0.99) if pos and neg else 0.5
    return auc, threshold


def test_two_level_prefix_sums_match_brute_force(spark):
    rng = random.Random(3)
    data = []
    for g in ("a", "b", "c"):
        for _ in range(300):
            p = round(rng.random() ** 2, rng.choice([1, 2, 3, 4]))
            y = 1 if rng.random() < p * 0.9 + 0.05 else 0
            data.append((g, y, p))
    data += [("d", 1, 0.5), ("d", 1, 0.5)]
    df = spark.createDataFrame(data, SCORES)
    aucs = {r.g: r.roc_auc for r in ev.roc_auc(df, ["g"], score="p", label="label").collect()}
    ths = {r.g: r.threshold for r in ev.best_threshold(df, ["g"], score="p", label="label").collect()}
    binned = {r.g: r.approx_roc_auc for r in ev.binned_roc_auc(df, ["g"], score="p", label="label").collect()}
    for g in ("a", "b", "c", "d"):
        want_auc, want_t = brute([(y, p) for gg, y, p in data if gg == g])
        assert (aucs[g] is None and want_auc is None) or abs(aucs[g] - want_auc) < 1e-12
        assert ths[g] == want_t
        if want_auc is not None:
            assert abs(binned[g] - want_auc) <= 0.01
