"""Feature selection, tree bins, reason codes and inferred rejects on cases worked out another way (made-up rows)."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import binning as bn
from riskloom.operators import selection as sel
from riskloom.operators.card import PointsCard, Scaling, infer_rejects


def test_correlation_filter_keeps_the_stronger_of_two_alike(spark):
    rnd = np.random.default_rng(1)
    a, c = rnd.standard_normal(400), rnd.standard_normal(400)
    x = {"a": a, "b": -a + rnd.normal(0, 0.3, 400), "c": c, "d": a + c}
    df = spark.createDataFrame(pd.DataFrame(x))
    got = {r["feature"]: r for r in sel.correlation_filter(df, {"a": 0.2, "b": 0.3, "c": 0.3, "d": 0.1}, 0.7)}
    corr = lambda f, g: abs(np.corrcoef(x[f], x[g])[0, 1])
    assert list(got) == ["b", "c", "a", "d"]
    assert [got[f]["keep"] for f in "bcad"] == [True, True, False, max(corr("d", "b"), corr("d", "c")) <= 0.7]
    assert got["a"]["dropped_for"] == "b" and got["a"]["max_abs_corr"] == pytest.approx(corr("a", "b"))
    assert got["b"]["max_abs_corr"] is None and got["c"]["max_abs_corr"] == pytest.approx(corr("c", "b"))


def test_vif_matches_regressions(spark):
    rnd = np.random.default_rng(2)
    x = rnd.standard_normal((300, 3))
    x = np.column_stack([x, x[:, 0] + 0.5 * x[:, 1] + rnd.normal(0, 0.4, 300), np.ones(300)])
    got = {r["feature"]: r["vif"] for r in sel.vif(spark.createDataFrame(pd.DataFrame(x, columns=list("abcde"))), list("abcde"))}
    for i, f in enumerate("abcd"):
        others = np.column_stack([np.ones(300), np.delete(x[:, :4], i, axis=1)])
        rest = x[:, i] - others @ np.linalg.lstsq(others, x[:, i], rcond=None)[0]
        assert got[f] == pytest.approx(x[:, i].var() / rest.var(), rel=1e-6)
    assert got["e"] is None
    doubled = sel.vif(spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": 2 * x[:, 0]})), ["a", "b"])
    assert [r["vif"] for r in doubled] == [math.inf] * 2


def test_first_tree_cut_is_the_best_of_all(spark):
    rnd = random.Random(8)
    rows = [(float(x), int(rnd.random() < (0.1 if x < 7 else 0.6))) for x in range(12) for _ in range(40)]
    bins, _ = bn.supervised_bins(spark.createDataFrame(rows, "x double, bad int"), ["x"], "bad", "tree")

    def entropy(part):
        p = sum(part) / len(part)
        return 0.0 if p in (0, 1) else -len(part) * (p * math.log(p) + (1 - p) * math.log(1 - p))

    best = min(range(1, 12), key=lambda c: entropy([b for x, b in rows if x < c]) + entropy([b for x, b in rows if x >= c]))
    assert best in bins["x"].cuts and len(bins["x"].cuts) <= 5
    sizes = bn.apply_bins(spark.createDataFrame(rows, "x double, bad int"), bins, keep=[]).groupBy("bin_id").count().collect()
    assert min(r["count"] for r in sizes) >= 0.05 * len(rows)


def test_reasons_are_the_points_lost_against_the_best_bin(spark):
    bins = {f: bn.manual_bins(f, [10.0]) for f in "abc"}
    woe = {"a": {0: 0.5, 1: -0.5}, "b": {0: -1.0, 1: 1.0}, "c": {0: 0.5, 1: -0.5}}
    card = PointsCard(bins, woe, {"a": 1.0, "b": 1.0, "c": 1.0}, -2.0, Scaling(600, 50, 20))
    df = spark.createDataFrame([(1, 1.0, 20.0, 1.0), (2, 20.0, 1.0, 20.0)], "id long, a double, b double, c double")
    got = {r["id"]: [(x["feature"], x["loss"]) for x in r["reasons"]] for r in card.reasons(df, ["id"], k=2).collect()}
    factor = 20 / math.log(2)
    assert got == {1: [("b", pytest.approx(2 * factor)), ("a", pytest.approx(factor))], 2: []}


def test_rejects_count_as_a_weighted_bad_and_good(spark):
    accepted = spark.createDataFrame([(1, 0), (2, 1)], "app_id long, bad int")
    rejected = spark.createDataFrame([(3, 0.2), (4, 0.0)], "app_id long, pd double")
    got = infer_rejects(accepted, rejected, 2.0).orderBy("app_id", F.desc("bad")).collect()
    assert [(r["app_id"], r["bad"], r["source"]) for r in got] == [
        (1, 0, "accepted"), (2, 1, "accepted"), (3, 1, "rejected"), (3, 0, "rejected"), (4, 1, "rejected"), (4, 0, "rejected")]
    # Odds of 1 to 4 doubled are 1 to 2.
    assert [r["weight"] for r in got] == pytest.approx([1, 1, 1 / 3, 2 / 3, 0, 1])
