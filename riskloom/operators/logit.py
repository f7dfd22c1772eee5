"""Logistic regression by iteratively reweighted least squares on Spark.

Each Newton step is one distributed pass in which every task returns its
share of the gradient and the Hessian (``k + 1`` by ``k + 1`` for ``k``
features); only those small matrices reach the driver. Several models (the
candidate moves of a stepwise step) share each pass. WOE-encoded rows repeat heavily, so the input is
first compressed to distinct ``(x..., y)`` rows with summed weights and
cached, which makes every iteration (and every stepwise candidate) cheap
while the deviance and counts still refer to the original rows.
"""

from __future__ import annotations

import itertools
import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The deviance has settled when a step lowers it by less than this part of it.
SETTLED = 1e-5
#: With less deviance than this over all rows, the classes are told apart without error.
WITHOUT_ERROR = 0.01

# Newton steps evaluate partitions in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LogitFit:
    features: list
    coef: np.ndarray          # intercept first
    std_err: np.ndarray
    deviance: float
    n: int
    iterations: int
    converged: bool
    separated: bool = False   # a combination of features tells the classes apart without error

    @property
    def intercept(self) -> float:
        return float(self.coef[0])

    def coefficients(self) -> dict:
        return {f: float(c) for f, c in zip(self.features, self.coef[1:])}

    def aic(self) -> float:
        return self.deviance + 2 * (len(self.features) + 1)

    def table(self) -> list[dict]:
        """One row per term with coef, std_err, z, two-sided normal p-value and sign flag."""
        rows = []
        for i, term in enumerate(["intercept"] + list(self.features)):
            c, se = float(self.coef[i]), float(self.std_err[i])
            z = c / se if se and math.isfinite(se) and se > 0 else None
            p = math.erfc(abs(z) / math.sqrt(2)) if z is not None else None
            rows.append(dict(term=term, coef=c, std_err=se, z=z, p_value=p,
                             negative=(i > 0 and c < 0), deviance=self.deviance, n=self.n))
        return rows


def compress(df: DataFrame, cols: list[str], y: str, weight: str | None = None) -> DataFrame:
    """Distinct ``(cols..., y)`` rows with summed weight ``_w`` and row count ``_n``."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return (df.filter(F.col(y).isNotNull())
            .groupBy(*cols, y).agg(F.sum(w).alias("_w"), F.count(F.lit(1)).alias("_n")))


def _partial_sums(comp: DataFrame, cols: list[str], y: str, models: list[tuple[list[int], np.ndarray]]):
    """Gradient, Hessian and log-likelihood of several models in one pass.

    ``models`` holds ``(column indexes into cols, beta)`` pairs; each task
    evaluates every model on its rows with NumPy over Arrow batches and
    returns one small row of partial sums per model, so a whole set of
    candidate fits (a stepwise step) costs one scan of the compressed frame
    per Newton iteration, and only ``k + 1`` by ``k + 1`` numbers per model and
    task reach the driver.
    """
    specs = [([int(i) for i in idx], [float(v) for v in beta]) for idx, beta in models]

    def partials(batches):
        acc = [None] * len(specs)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            full = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in cols])
            w = pdf["_w"].to_numpy(dtype=float)
            yy = pdf[y].to_numpy(dtype=float)
            for m, (idx, b) in enumerate(specs):
                x = full[:, [0] + [i + 1 for i in idx]]
                p = 1.0 / (1.0 + np.exp(-(x @ np.asarray(b))))
                g = x.T @ (w * (yy - p))
                h = (x * (w * p * (1.0 - p))[:, None]).T @ x
                pc = np.clip(p, 1e-300, 1.0)
                qc = np.clip(1.0 - p, 1e-300, 1.0)
                ll = float(np.sum(w * np.where(yy == 1.0, np.log(pc), np.log(qc))))
                if acc[m] is None:
                    acc[m] = [g, h, ll]
                else:
                    acc[m][0] += g
                    acc[m][1] += h
                    acc[m][2] += ll
        ms, gs, hs, lls = [], [], [], []
        for m, a in enumerate(acc):
            if a is not None:
                ms.append(m)
                gs.append(a[0].tolist())
                hs.append(a[1].ravel().tolist())
                lls.append(a[2])
        if ms:  # a task whose rows were all filtered out returns nothing
            yield pd.DataFrame({"m": ms, "g": gs, "h": hs, "ll": lls})

    rows = (comp.select(*cols, y, "_w")
            .mapInPandas(partials, "m int, g array<double>, h array<double>, ll double").collect())
    out = []
    for m, (idx, _) in enumerate(specs):
        k1 = len(idx) + 1
        out.append([np.zeros(k1), np.zeros((k1, k1)), 0.0])
    for r in rows:
        o = out[r["m"]]
        k1 = len(o[0])
        o[0] = o[0] + np.asarray(r["g"])
        o[1] = o[1] + np.asarray(r["h"]).reshape(k1, k1)
        o[2] += float(r["ll"])
    return out


def _class_totals(comp: DataFrame, y: str) -> tuple[float, float, int]:
    yv = F.col(y).cast("double")
    info = comp.agg(F.sum("_w").alias("w"), F.sum(F.col("_w") * yv).alias("wy"), F.sum("_n").alias("n")).first()
    total_w, total_wy, n_rows = float(info["w"] or 0), float(info["wy"] or 0), int(info["n"] or 0)
    if total_w == 0 or total_wy <= 0 or total_wy >= total_w:
        raise ValueError("logistic fit needs both classes among the rows")
    return total_w, total_wy, n_rows


def _standard_errors(hess: np.ndarray) -> np.ndarray:
    try:
        return np.sqrt(np.maximum(np.diag(np.linalg.inv(hess)), 0.0))
    except np.linalg.LinAlgError:
        return np.full(len(hess), float("inf"))


def fit_many(comp: DataFrame, col_sets: list[list[str]], y: str, max_iter: int = 30, tol: float = 1e-9,
             totals: tuple | None = None, starts: list | None = None) -> list[LogitFit]:
    """Newton-Raphson for several feature sets in lockstep on a compressed frame.

    Every iteration is one distributed pass that updates all models not yet
    converged; a converged model takes one more pass for its final Hessian
    and deviance. ``starts`` optionally gives each model's starting
    coefficients (intercept first), e.g. a neighbouring model's solution.

    Where features separate the classes, the likelihood has no maximum: the
    coefficients grow by equal steps while the deviance settles. Such a fit ends
    once the deviance has settled, keeps the coefficients reached and is marked
    ``separated``. A step that raises the deviance is halved until it lowers it.
    """
    total_w, total_wy, n_rows = totals or _class_totals(comp, y)
    cols = sorted({c for cs in col_sets for c in cs})
    pos = {c: i for i, c in enumerate(cols)}
    idxs = [[pos[c] for c in cs] for cs in col_sets]
    betas = []
    for m, cs in enumerate(col_sets):
        if starts is not None and starts[m] is not None:
            b = np.asarray(starts[m], dtype=float).copy()
        else:
            b = np.zeros(len(cs) + 1)
            b[0] = math.log(total_wy / (total_w - total_wy))  # intercept-only solution
        betas.append(b)
    iters = [0] * len(col_sets)
    pending = [False] * len(col_sets)
    converged = [False] * len(col_sets)
    fits: list = [None] * len(col_sets)
    deviances = [math.inf] * len(col_sets)
    steps: list = [np.full(1, math.inf)] * len(col_sets)
    while True:
        active = [m for m in range(len(col_sets)) if fits[m] is None]
        if not active:
            break
        sums = _partial_sums(comp, cols, y, [(idxs[m], betas[m]) for m in active])
        for m, (grad, hess, ll) in zip(active, sums):
            if pending[m]:
                fits[m] = LogitFit(list(col_sets[m]), betas[m], _standard_errors(hess), float(-2.0 * ll), n_rows, iters[m], converged[m])
                continue
            deviance = -2.0 * ll
            if deviance > deviances[m] * (1 + 1e-12) + 1e-9 and iters[m] < max_iter:  # overshot: go back half of the way
                steps[m] = steps[m] / 2
                betas[m] = betas[m] - steps[m]
                iters[m] += 1
                continue
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            size = float(np.max(np.abs(step)))
            settled = deviances[m] - deviance <= SETTLED * (deviance + 0.1) and size > max(tol, np.max(np.abs(steps[m])) / 2)
            if settled or deviance < WITHOUT_ERROR:
                fits[m] = LogitFit(list(col_sets[m]), betas[m], _standard_errors(hess), float(deviance), n_rows, iters[m], True, True)
                continue
            deviances[m], steps[m] = deviance, step
            betas[m] = betas[m] + step
            iters[m] += 1
            if size < tol:
                converged[m] = True
                pending[m] = True
            elif iters[m] >= max_iter:
                pending[m] = True
    return fits


def fit_compressed(comp: DataFrame, cols: list[str], y: str, max_iter: int = 30, tol: float = 1e-9,
                   near: LogitFit | None = None) -> LogitFit:
    """Newton-Raphson on a compressed frame (see :func:`compress`).

    ``near`` is the fit of a similar feature set, whose coefficients make a good start.
    """
    start = None
    if near is not None and not near.separated:
        known = near.coefficients()
        start = np.array([near.intercept, *[known.get(c, 0.0) for c in cols]])
    return _converged(fit_many(comp, [list(cols)], y, max_iter, tol, starts=[start])[0])


def _converged(fit: LogitFit) -> LogitFit:
    if not fit.converged:
        raise ArithmeticError(f"the logistic fit on {fit.features} did not converge in {fit.iterations} iterations")
    return fit


def fit_logit(df: DataFrame, cols: list[str], y: str = "bad", weight: str | None = None,
              max_iter: int = 30) -> LogitFit:
    """Unpenalised maximum-likelihood logistic regression of ``y`` on ``cols``."""
    comp = compress(df, cols, y, weight).cache()
    try:
        return fit_compressed(comp, cols, y, max_iter)
    finally:
        comp.unpersist()


def stepwise(df: DataFrame, candidates: list[str], y: str = "bad", criterion: str = "aic",
             tol: float = 1e-6, direction: str = "both", counted: bool = False) -> tuple[list[dict], LogitFit]:
    """Stepwise selection by AIC (or BIC).

    ``direction`` is ``"both"`` or ``"forward"`` (from the intercept alone), or
    ``"backward"`` (removals only, from all candidates).

    Each step takes the single addition or removal that lowers the criterion
    most (alphabetically first feature on ties) and stops when no move lowers
    it by more than ``tol``. BIC uses the original row count. ``counted`` says that
    ``df`` comes from :func:`compress`.
    """
    comp = (df if counted else compress(df, candidates, y)).cache()
    try:
        n_rows = int(comp.agg(F.sum("_n")).first()[0] or 0)

        def crit(fit: LogitFit) -> float:
            k = len(fit.features) + 1
            return fit.deviance + (2 * k if criterion == "aic" else math.log(max(n_rows, 1)) * k)

        totals = _class_totals(comp, y)
        included = {"both": [], "forward": [], "backward": sorted(candidates)}[direction]
        current = fit_many(comp, [included], y, totals=totals)[0]
        best_val = crit(current)
        log = []
        for step in itertools.count(1):
            moves = []
            for f in sorted(candidates):
                if f in included and direction != "forward":
                    moves.append(("remove", f, [c for c in included if c != f]))
                elif f not in included and direction != "backward":
                    moves.append(("add", f, included + [f]))
            if not moves:
                break
            # Warm start each move from the current solution: Newton then
            # needs a few passes instead of a cold start's six or seven.
            now = dict(zip(current.features, current.coef[1:]))
            starts = [np.array([current.coef[0]] + [now.get(c, 0.0) for c in cols]) for _, _, cols in moves]
            fits = fit_many(comp, [cols for _, _, cols in moves], y, totals=totals, starts=starts)
            best = None
            for (action, f, cols), fit in zip(moves, fits):
                v = crit(fit)
                if best is None or v < best[0] - 1e-12 or (abs(v - best[0]) <= 1e-12 and f < best[2]):
                    best = (v, action, f, cols, fit)
            if best is None or best[0] >= best_val - tol:
                break
            best_val, action, f, included, current = best[0], best[1], best[2], best[3], best[4]
            log.append(dict(step=step, action=action, feature=f, aic=best_val))
        return log, _converged(current)
    finally:
        comp.unpersist()
