"""The logistic fit against closed forms, a plain Newton fit and data that has no finite solution."""

import numpy as np
import pytest

from riskloom.operators.logit import compress, fit_logit, fit_many, stepwise


def frame(spark, x, y):
    names = [f"x{i}" for i in range(x.shape[1])]
    return spark.createDataFrame([(*map(float, row), int(b)) for row, b in zip(x, y)], ", ".join(f"{c} double" for c in names) + ", bad int"), names


def test_fit_equals_plain_newton(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-3, 4, (600, 3)).astype(float)
    y = rng.random(600) < 1 / (1 + np.exp(-(0.3 + x @ [0.8, -0.4, 0.0])))
    df, names = frame(spark, x, y)
    fit = fit_logit(df, names)
    full, beta = np.column_stack((np.ones(600), x)), np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-full @ beta))
        hess = (full * (p * (1 - p))[:, None]).T @ full
        beta = beta + np.linalg.solve(hess, full.T @ (y - p))
    assert np.allclose(fit.coef, beta, atol=1e-8) and np.allclose(fit.std_err, np.sqrt(np.diag(np.linalg.inv(hess))), atol=1e-6)
    assert fit.converged and not fit.separated


def test_separated_classes_give_a_finite_fit(spark):
    x = np.arange(-10, 10)[:, None] + 0.5
    df, names = frame(spark, np.column_stack((x, x % 3)), x[:, 0] > 0)
    fit = fit_logit(df, names)
    assert fit.separated and np.isfinite(fit.coef).all() and fit.deviance < 0.01 and fit.coef[1] > 0
    log, best = stepwise(df, names)
    assert log[0]["feature"] == "x0" and best.separated


def test_one_separating_level_leaves_the_other_coefficients_alone(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 2, (400, 2)).astype(float)
    y = rng.random(400) < np.where(x[:, 0] == 1, 0.5, 0.2)
    y[x[:, 1] == 1] = True
    df, names = frame(spark, x, y)
    fit = fit_logit(df, names)
    rest = x[:, 1] == 0
    odds = lambda rows: np.log(y[rows].mean() / (1 - y[rows].mean()))
    assert fit.separated and fit.coef[2] > 10
    assert fit.coef[1] == pytest.approx(odds(rest & (x[:, 0] == 1)) - odds(rest & (x[:, 0] == 0)), abs=1e-3)


def test_one_class_alone_has_no_fit(spark):
    df, names = frame(spark, np.ones((5, 1)), np.zeros(5))
    with pytest.raises(ValueError):
        fit_logit(df, names)


def test_fit_from_a_far_start_goes_back_when_it_overshoots(spark):
    x = np.array([[-4.0], [-3.0], [-0.1], [0.1], [3.0], [40.0]] * 20)
    y = np.array([0, 0, 1, 0, 1, 1] * 20)
    df, names = frame(spark, x, y)
    comp = compress(df, names, "bad")
    far = fit_many(comp, [names], "bad", starts=[np.array([-3.0, 2.5])])[0]
    assert far.converged and np.allclose(far.coef, fit_logit(df, names).coef, atol=1e-6) and far.deviance < 120 * np.log(4)
