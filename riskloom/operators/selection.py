"""Feature selection: information value, screening, correlation and VIF.

Correlations of WOE columns come from one aggregate of sums and cross
products (a feature-by-feature matrix, the only thing collected).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clean import is_missing


def information_value(stats: DataFrame) -> DataFrame:
    """IV (sum of bin terms), number of bins and rank per feature; ties share a rank."""
    per = stats.groupBy("feature").agg(F.sum("iv").alias("iv"), F.count(F.lit(1)).cast("int").alias("n_bins"))
    return per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("iv"))).cast("int"))


def missing_and_top(df: DataFrame, features: list[str], numeric: list[str]) -> DataFrame:
    """Per feature: missing share and the share of rows held by the most frequent value."""
    items = []
    for f in features:
        miss = is_missing(f) if f in numeric else F.col(f).isNull()
        items.append(F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("v"), miss.alias("m")))
    long = df.select(F.explode(F.array(*items)).alias("_v")).select("_v.*")
    return missing_and_top_of(long.groupBy("feature", "v", "m").agg(F.count(F.lit(1)).alias("n")), F.col("m"))


def missing_and_top_of(counts: DataFrame, missing: Column) -> DataFrame:
    """:func:`missing_and_top` from the number of rows ``n`` of each feature's distinct values."""
    per = counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing"),
        F.max(F.when(~missing, F.col("n"))).alias("top"))
    return per.select("feature", (F.col("missing") / F.col("n")).alias("missing_rate"),
                      (F.coalesce(F.col("top"), F.lit(0)) / F.col("n")).alias("top_share"))


def screen_features(profile: DataFrame, iv: DataFrame, max_missing: float = 0.9, max_top: float = 0.95,
                    min_iv: float = 0.02) -> DataFrame:
    """Keep or drop each feature; ``reason`` is the first rule it failed."""
    j = profile.join(iv.select("feature", "iv"), "feature", "left")
    reason = (F.when(F.col("missing_rate") > max_missing, "missing")
              .when(F.col("top_share") > max_top, "dominant")
              .when(F.coalesce(F.col("iv"), F.lit(0.0)) < min_iv, "weak"))
    return j.select("feature", "missing_rate", "top_share", "iv", reason.isNull().alias("keep"), reason.alias("reason"))


def correlation_matrix(df: DataFrame, cols: list[str], weight: str | None = None) -> np.ndarray:
    """Pearson correlations of ``cols`` from one aggregate; constant columns correlate 0.

    With ``weight`` each row counts that many times (a compressed frame of
    distinct rows with their counts gives the same result as the raw rows).
    """
    k = len(cols)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    aggs = [F.sum(w).alias("n")]
    aggs += [F.sum(w * F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(w * F.col(a).cast("double") * F.col(b).cast("double")).alias(f"p{i}_{j}")
             for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    r = df.agg(*aggs).first()
    n = float(r["n"] or 0)
    mean = np.array([(r[f"s{i}"] or 0.0) / n if n else 0.0 for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = ((r[f"p{i}_{j}"] or 0.0) / n - mean[i] * mean[j]) if n else 0.0
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    corr = np.zeros((k, k))
    for i in range(k):
        for j in range(k):
            if sd[i] > 1e-12 and sd[j] > 1e-12:
                corr[i, j] = max(-1.0, min(1.0, cov[i, j] / (sd[i] * sd[j])))
    return corr, sd


def correlation_filter(df: DataFrame, iv: dict, threshold: float = 0.7, weight: str | None = None) -> list[dict]:
    """Visit features by IV (name on ties); drop one correlated above ``threshold`` with a kept one.

    ``df`` holds one WOE column per feature named as the feature.
    """
    order = sorted(iv, key=lambda f: (-iv[f], f))
    corr, _ = correlation_matrix(df, order, weight)
    kept: list[int] = []
    out = []
    for i, f in enumerate(order):
        best_j, best = None, 0.0
        for j in kept:
            a = abs(corr[i, j])
            if best_j is None or a > best:
                best_j, best = j, a
        keep = best_j is None or best <= threshold
        out.append(dict(feature=f, iv=float(iv[f]), keep=bool(keep), dropped_for=None if keep else order[best_j],
                        max_abs_corr=float(best) if best_j is not None else None))
        if keep:
            kept.append(i)
    return out


def vif(df: DataFrame, cols: list[str], weight: str | None = None) -> list[dict]:
    """Variance inflation ``1 / (1 - R^2)`` of each column on the others (with intercept)."""
    corr, sd = correlation_matrix(df, cols, weight)
    out = []
    for i, f in enumerate(cols):
        if sd[i] <= 1e-12:
            out.append(dict(feature=f, vif=None))
            continue
        others = [j for j in range(len(cols)) if j != i and sd[j] > 1e-12]
        if not others:
            out.append(dict(feature=f, vif=1.0))
            continue
        r_oo = corr[np.ix_(others, others)]
        r_io = corr[i, others]
        r2 = float(r_io @ np.linalg.pinv(r_oo, rcond=1e-12) @ r_io)
        out.append(dict(feature=f, vif=math.inf if 1 - r2 <= 1e-10 else 1.0 / (1.0 - r2)))
    return out
