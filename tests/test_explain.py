"""Effects of features under boosted trees, against the mean over all orders and reference rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from riskloom.operators import challenger as ch
from riskloom.operators.explain import Effects, Trees, explain_rows


@pytest.fixture(scope="module")
def fitted(spark):
    rnd, rows = random.Random(8), []
    for i in range(1500):
        a, b, c, level = rnd.random(), rnd.choice([None, rnd.random()]), rnd.random(), rnd.choice("xyz")
        risk = 0.05 + 0.5 * (a > 0.6) * (level != "x") + 0.2 * (b is None)
        rows.append((i, a, b, c, 1.0, level, float(rnd.random() < risk)))
    df = ch.with_missing_flags(spark.createDataFrame(rows, "app_id long, a double, b double, c double, same double, level string, bad double"), ["a", "b", "c", "same"])
    df = df.repartition(3, "app_id").sortWithinPartitions("app_id").cache()
    return df, ch.challenger_pipeline(["a", "b", "c", "same"], ["level"], params=dict(maxIter=12)).fit(df)


def test_effects_match_all_orders_and_references(spark, fitted):
    df, model = fitted
    references, rows = df.filter("app_id < 300"), df.filter("app_id >= 1480")
    got = {}
    for r in explain_rows(model, rows, references).collect():
        got.setdefault(r["app_id"], {})[r["feature"]] = (r["effect"], r["rank"])
    vectors = lambda d: {r[0]: (np.array(r[1]), r[2]) for r in model.transform(d).select(
        "app_id", vector_to_array("features"), vector_to_array("probability")[1]).collect()}
    background, explained = vectors(references), vectors(rows)
    inputs = [c.split("__")[0] for c in model.stages[-2].getInputCols()]
    names = sorted(set(inputs))
    assert set(got) == set(explained)
    # Mean probability with each subset of the features taken from the explained row.
    subsets = [frozenset(s) for n in range(len(names) + 1) for s in itertools.combinations(names, n)]
    mixed = [(app, i, np.where([c in s for c in inputs], x, ref).tolist()) for app, (x, _) in list(explained.items())[:6]
             for i, s in enumerate(subsets) for ref, _ in background.values()]
    table = spark.createDataFrame(mixed, "app_id long, s int, x array<double>").select("app_id", "s", array_to_vector("x").alias("features"))
    mean = {(r[0], subsets[r[1]]): r[2] for r in model.stages[-1].transform(table).groupBy("app_id", "s").agg(F.avg(vector_to_array("probability")[1])).collect()}
    errors = []
    for app in list(explained)[:6]:
        for name in names:
            steps = [mean[app, frozenset(o[:o.index(name) + 1])] - mean[app, frozenset(o[:o.index(name)])] for o in itertools.permutations(names)]
            errors.append(abs(got[app][name][0] - np.mean(steps)))
    assert np.mean(np.array(errors) <= 0.01) >= 0.95 and max(errors) < 0.02
    for app, (_, pd) in explained.items():
        assert sum(e for e, _ in got[app].values()) == pytest.approx(pd, abs=1e-9)
        assert got[app]["same"][0] == 0 and got[app]["_base"] == (pytest.approx(np.mean([p for _, p in background.values()])), None)
        ranked = sorted(names, key=lambda n: (-got[app][n][0], n))
        assert [got[app][n][1] for n in ranked] == [1, 2, 3, 4, 5]


def test_no_rows_have_no_effects(fitted):
    df, model = fitted
    assert explain_rows(model, df.limit(0), df).count() == 0


def test_features_that_no_tree_uses_take_no_step():
    stump = Trees(np.array([[3]]), np.array([[0.5]]), {}, np.array([[-1.0, 1.0]]))
    references, rows = np.zeros((4, 50)), np.ones((1, 50))
    effects = Effects(stump, np.arange(50), references, base=1 / (1 + np.exp(2)))
    found = effects.of(stump.turns(rows)[0], {})
    assert effects.groups == 2  # the first feature is always there
    assert found[3] == pytest.approx(1 / (1 + np.exp(-2)) - 1 / (1 + np.exp(2))) and np.count_nonzero(found) == 1
