"""Logistic fit, scaling, scoring and card storage."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from riskloom.operators import binning as bn
from riskloom.operators import encoding as enc
from riskloom.operators.autocard import CardEstimator
from riskloom.operators.logit import fit_compressed, fit_logit, stepwise
from riskloom.operators.card import Scaling, PointsCard, read_card, store_card


def _synthetic(n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, noise = rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)
        p = 1 / (1 + math.exp(-(-1.5 + 1.2 * a - 0.7 * b)))
        rows.append((i, round(a, 1), round(b, 1), round(noise, 1), 1 if rnd.random() < p else 0))
    return rows


def _newton(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_fit_logit_matches_numpy(spark):
    rows = _synthetic()
    df = spark.createDataFrame(rows, "id long, a double, b double, noise double, bad int")
    fit = fit_logit(df, ["a", "b"], "bad")
    arr = np.array([(r[1], r[2]) for r in rows])
    want = _newton(arr, np.array([r[4] for r in rows], dtype=float))
    assert np.allclose(fit.coef, want, atol=1e-7)
    assert fit.n == len(rows) and fit.std_err[1] > 0


def test_stepwise_adds_informative_features_first(spark):
    df = spark.createDataFrame(_synthetic(seed=2), "id long, a double, b double, noise double, bad int")
    log, fit = stepwise(df, ["a", "b", "noise"], "bad")
    assert [s["feature"] for s in log[:2]] == ["a", "b"]
    assert all(x["aic"] > y["aic"] for x, y in zip(log, log[1:]))


def _card():
    bins = {"x": bn.manual_bins("x", [10.0, 20.0], specials=[-1.0])}
    woe = {"x": {0: 0.5, 1: -0.2, 2: -0.9, -1: 0.3, -2: 0.1}}
    return PointsCard(bins, woe, {"x": 0.8}, -2.0, Scaling(600, 50, 20))


def test_points_sum_to_score_and_pd(spark):
    card = _card()
    df = spark.createDataFrame([(1, 5.0), (2, 15.0), (3, None), (4, -1.0), (5, 99.0)], "id long, x double")
    scored = card.score(df, keep=["id", "x"], points=True).collect()
    factor = 20 / math.log(2)
    offset = 600 - factor * math.log(50)
    for r in scored:
        assert abs(r["score"] - (card.base_points + r["points_x"])) < 1e-9
        assert abs(r["pd"] - 1 / (1 + math.exp((r["score"] - offset) / factor))) < 1e-12
    assert abs(card.base_points - (offset + factor * 2.0)) < 1e-9


def test_saved_card_scores_identically(spark, tmp_path):
    card = _card()
    path = str(tmp_path / "card")
    store_card(card, spark, path)
    loaded = read_card(spark, path)
    df = spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in
                                enumerate([5, 15, 25, None, -1, 10, 20])], "id long, x double")
    a = df.select("id", card.score_expr().alias("s")).orderBy("id").collect()
    b = df.select("id", loaded.score_expr().alias("s")).orderBy("id").collect()
    assert a == b


def test_estimator_honours_overrides(spark):
    df = spark.createDataFrame(_synthetic(seed=4), "id long, a double, b double, noise double, bad int")
    est = CardEstimator(numericCols=["a", "b", "noise"], manualCuts={"a": [-0.5, 0.5]}, forceDrop=["b"],
                             forceKeep=["noise"], maxBins=5)
    model = est.fit(df)
    assert "b" not in model.card.features and "noise" in model.card.features
    assert model.card.bins["a"].cuts == [-0.5, 0.5]
    out = model.transform(df).select("score", "pd").first()
    assert 0 < out["pd"] < 1
    assert any(e["feature"] == "b" and e["decision"] == "drop" for e in model.log)


def test_woe_encoding_of_unseen_bin_is_zero(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 1), (2.0, 0)], "x double, bad int")
    bins = {"x": bn.manual_bins("x", [1.5])}
    woe = enc.woe_map(enc.bin_stats(df, bins, "bad"))
    out = spark.createDataFrame([(None,)], "x double").select(enc.woe_expr(bins, woe, "x").alias("w")).first()
    assert out["w"] == 0.0


def test_fit_tolerates_tasks_without_rows(spark):
    # 12 distinct rows spread over 16 partitions: several tasks see no rows at all
    rows = [(float(i % 4), 1 if i % 3 == 0 else 0, 1.0, 1) for i in range(12)]
    comp = spark.createDataFrame(rows, "x double, bad int, _w double, _n long").repartition(16)
    fit = fit_compressed(comp, ["x"], "bad")
    arr = np.array([[r[0]] for r in rows])
    want = _newton(arr, np.array([r[1] for r in rows], dtype=float))
    assert np.allclose(fit.coef, want, atol=1e-7) and fit.n == 12


def test_scoring_plan_has_no_shuffle_and_no_python(spark, capsys):
    card = _card()
    df = spark.range(1000).select(F.col("id").alias("app_id"), (F.col("id") % 30).cast("double").alias("x"))
    card.score(df, keep=["app_id"]).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
