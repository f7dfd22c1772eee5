"""Binning of numeric and categorical features into bin tables.

A bin table is small: one row per feature and bin (``feature, bin_id, kind,
lo, hi, levels``). Ranges are ``[lo, hi)`` numbered from 0, a null bound is
open; missing values form bin -1 and declared special values bins -2, -3, ...
Neither ever merges with a range. Categorical bins list their levels; an
unseen level goes to the bin holding 'other' when there is one.

Fitting works on a long frame ``(feature, x, state[, bad])`` built once from
the wide sample, so the number of scans does not grow with the number of
features. Exact quantile cuts come from :mod:`riskloom.functions.quantiles`;
supervised methods read only a ``(feature, fine bin, goods, bads)``
histogram and merge it per feature with ``applyInPandas``.

Fitted bins are applied as literal ``CASE`` expressions, so applying them is
a map-only projection that Catalyst constant-folds.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.clean import finite
from riskloom.functions.quantiles import quantile_cuts

MISSING, OTHER = "missing", "other"

# The per-feature merge functions run in Python workers; ship them by value so
# workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIN_TABLE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("bin_id", T.IntegerType()),
    T.StructField("kind", T.StringType()), T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()), T.StructField("levels", T.ArrayType(T.StringType())),
])


@dataclass
class FeatureBins:
    """Fitted bins of one feature."""

    feature: str
    kind: str = "numeric"                     # 'numeric' or 'categorical'
    cuts: list = field(default_factory=list)  # numeric: sorted cut values
    specials: list = field(default_factory=list)  # numeric: special codes -> bins -2, -3, ...
    has_missing: bool = True
    present_specials: list = field(default_factory=list)  # specials that got a bin
    levels: dict = field(default_factory=dict)  # categorical: level -> bin_id
    has_range: bool = True

    # -- description -----------------------------------------------------
    def range_bins(self) -> list[tuple[int, float | None, float | None]]:
        edges = [None] + list(self.cuts) + [None]
        return [(i, edges[i], edges[i + 1]) for i in range(len(self.cuts) + 1)]

    def special_bin(self, value) -> int:
        return -2 - self.specials.index(value)

    def rows(self) -> list[dict]:
        out = []
        if self.kind == "numeric":
            if self.has_range:
                for i, lo, hi in self.range_bins():
                    out.append(dict(feature=self.feature, bin_id=i, kind="range", lo=lo, hi=hi, levels=None))
            if self.has_missing:
                out.append(dict(feature=self.feature, bin_id=-1, kind="missing", lo=None, hi=None, levels=None))
            for v in self.present_specials:
                out.append(dict(feature=self.feature, bin_id=self.special_bin(v), kind="special",
                                lo=float(v), hi=float(v), levels=None))
        else:
            groups: dict[int, list] = {}
            for lvl, b in self.levels.items():
                groups.setdefault(b, []).append(lvl)
            for b in sorted(groups):
                lv = sorted(groups[b])
                out.append(dict(feature=self.feature, bin_id=b, kind=OTHER if OTHER in lv else "set",
                                lo=None, hi=None, levels=lv))
            if self.has_missing:
                out.append(dict(feature=self.feature, bin_id=-1, kind="missing", lo=None, hi=None, levels=None))
        return out

    def bin_ids(self) -> list[int]:
        return [r["bin_id"] for r in self.rows()]

    # -- application -----------------------------------------------------
    def expr(self, col: Column | str | None = None) -> Column:
        """``bin_id`` of the value in ``col`` (the feature column by default)."""
        return self._case(col, F.lit).cast("int")

    def value_expr(self, values: dict, default: float = 0.0, col: Column | str | None = None) -> Column:
        """What ``values`` holds for the bin of a value; ``default`` for other bins and for values without one.

        The bin never appears as a column of its own, so the expression has one branch per bin.
        """
        return self._case(col, lambda b: F.lit(float(values.get(b, default))))

    def _case(self, col, result) -> Column:
        c = F.col(self.feature) if col is None else (F.col(col) if isinstance(col, str) else col)
        if self.kind == "numeric":
            x = c.cast("double")
            e = F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), result(-1))
            for v in self.specials:
                e = e.when(x == F.lit(float(v)), result(self.special_bin(v)))
            for i, cut in enumerate(self.cuts):
                e = e.when(x < F.lit(float(cut)), result(i))
            return e.otherwise(result(len(self.cuts)))
        x = c.cast("string")
        e = F.when(x.isNull(), result(-1))
        groups: dict[int, list] = {}
        for lvl, b in self.levels.items():
            groups.setdefault(b, []).append(lvl)
        for b in sorted(groups):
            e = e.when(x.isin(sorted(groups[b])), result(b))
        return e.otherwise(result(self.levels.get(OTHER)))


Bins = dict  # feature -> FeatureBins


def bins_frame(spark, bins: Bins) -> DataFrame:
    """The bin table as a DataFrame."""
    rows = [r for b in bins.values() for r in b.rows()]
    return spark.createDataFrame(rows, BIN_TABLE_SCHEMA) if rows else spark.createDataFrame([], BIN_TABLE_SCHEMA)


def long_values(df: DataFrame, features: list[str], specials: dict | None = None,
                keep: list[str] | None = None, categorical: list[str] | None = None) -> DataFrame:
    """Unpivot features to ``(keep..., feature, x, state)``.

    ``state`` is 'missing' (null, NaN, infinite), 'special' (a declared
    code) or 'value'. Numeric ``x`` is a double; categorical features go to
    a string column ``level`` instead.
    """
    specials = specials or {}
    keep = keep or []
    categorical = categorical or []
    items = []
    for f in features:
        if f in categorical:
            v = F.col(f).cast("string")
            state = F.when(v.isNull(), F.lit(MISSING)).otherwise(F.lit("value"))
            items.append(F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("x"),
                                  v.alias("level"), state.alias("state")))
        else:
            x = finite(f)
            sp = specials.get(f, [])
            state = F.when(x.isNull(), F.lit(MISSING))
            if sp:
                state = state.when(x.isin([float(s) for s in sp]), F.lit("special"))
            state = state.otherwise(F.lit("value"))
            items.append(F.struct(F.lit(f).alias("feature"), x.alias("x"),
                                  F.lit(None).cast("string").alias("level"), state.alias("state")))
    return (df.select(*keep, F.explode(F.array(*items)).alias("_v"))
            .select(*keep, "_v.feature", "_v.x", "_v.level", "_v.state"))


def value_counts(df: DataFrame, features: list[str], specials: dict | None = None, categorical: list[str] | None = None) -> DataFrame:
    """The distinct rows of :func:`long_values` with their number of rows ``n``."""
    return long_values(df, features, specials, categorical=categorical).groupBy("feature", "x", "level", "state").agg(F.count(F.lit(1)).alias("n"))


def _presence(long: DataFrame) -> dict:
    """Per feature: whether missing values and which special values occur."""
    rows = (long.filter(F.col("state") != "value")
            .groupBy("feature", "state", "x").count().collect())
    out: dict = {}
    for r in rows:
        d = out.setdefault(r["feature"], {"missing": False, "specials": set()})
        if r["state"] == MISSING:
            d["missing"] = True
        else:
            d["specials"].add(r["x"])
    return out


def _finish(features, specials, cuts: dict, presence: dict) -> Bins:
    bins: Bins = {}
    for f in features:
        pr = presence.get(f, {"missing": False, "specials": set()})
        sp = list(specials.get(f, []))
        bins[f] = FeatureBins(
            feature=f, cuts=sorted(set(cuts.get(f, []))), specials=sp, has_missing=pr["missing"],
            present_specials=[v for v in sp if float(v) in pr["specials"]])
    return bins


def bin_equal_width(df: DataFrame, features: list[str], n: int = 10, specials: dict | None = None) -> Bins:
    """Cut at ``min + i * (max - min) / n`` over the regular values of each feature."""
    specials = specials or {}
    long = long_values(df, features, specials)
    stats = {r["feature"]: (r["mn"], r["mx"]) for r in
             long.filter(F.col("state") == "value").groupBy("feature")
             .agg(F.min("x").alias("mn"), F.max("x").alias("mx")).collect()}
    cuts = {}
    for f in features:
        if f not in stats:
            continue
        mn, mx = stats[f]
        cuts[f] = [] if mx == mn else sorted({mn + i * (mx - mn) / n for i in range(1, n)})
    return _finish(features, specials, cuts, _presence(long))


def bin_quantile(df: DataFrame, features: list[str], n: int = 10, specials: dict | None = None,
                 exact: bool = True, rank_error: float = 0.001, counts: DataFrame | None = None) -> Bins:
    """Cut at the i/n quantiles of the regular values of each feature.

    ``counts`` may pass :func:`value_counts` of the rows, from which exact cuts are found without reading them.

    Exact cuts use the distributed cumulative count; ``exact=False`` uses
    ``percentile_approx`` with the given rank error in one aggregate.
    """
    specials = specials or {}
    long = long_values(df, features, specials) if counts is None else counts.filter(F.col("feature").isin(features))
    regular = long.filter(F.col("state") == "value")
    if exact:
        cuts = {k[0]: v for k, v in quantile_cuts(regular, ["feature"], "x", n, None if counts is None else "n").items()}
    else:
        accuracy = max(1, int(math.ceil(1.0 / rank_error)))
        probs = [i / n for i in range(1, n)]
        rows = regular.groupBy("feature").agg(
            F.percentile_approx("x", probs, accuracy).alias("q"), F.min("x").alias("mn")).collect()
        cuts = {r["feature"]: sorted({c for c in r["q"] if c > r["mn"]}) for r in rows}
    return _finish(features, specials, cuts, _presence(long))


def bin_categories(df: DataFrame, features: list[str], y: str = "bad", max_bins: int = 5,
                   min_share: float = 0.05) -> Bins:
    """Group levels by bad rate into at most ``max_bins`` bins.

    Levels under ``min_share`` of the non-missing rows pool into 'other', which
    also takes levels that are new later.
    Levels are ordered by bad rate, then name; a level's bin is
    ``floor(cum * max_bins)`` with ``cum`` the row share of the levels before it.
    """
    long = long_values(df, features, keep=[y], categorical=features)
    counts = (long.filter(F.col("state") == "value")
              .groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(y)).alias("bads")))
    tot = Window.partitionBy("feature")
    pooled = (counts.withColumn("_share", F.col("n") / F.sum("n").over(tot))
              .withColumn("_lvl", F.when(F.col("_share") < min_share, F.lit(OTHER)).otherwise(F.col("level"))))
    levels = pooled.groupBy("feature", "_lvl").agg(F.sum("n").alias("n"), F.sum("bads").alias("bads"))
    order = Window.partitionBy("feature").orderBy(F.col("bads") / F.col("n"), F.col("_lvl"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.withColumn("_cum", F.coalesce(F.sum("n").over(before), F.lit(0)) / F.sum("n").over(tot))
    ranked = ranked.withColumn("bin_id", F.floor(F.col("_cum") * max_bins).cast("int"))
    members = pooled.filter(F.col("_share") >= min_share).select("feature", "level", "_lvl").join(ranked.select("feature", "_lvl", "bin_id"),
                                                             ["feature", "_lvl"])
    miss = {r["feature"] for r in long.filter(F.col("state") == MISSING).select("feature").distinct().collect()}
    bins: Bins = {f: FeatureBins(feature=f, kind="categorical", has_missing=f in miss) for f in features}
    for r in members.collect():
        bins[r["feature"]].levels[r["level"]] = int(r["bin_id"])
    for r in ranked.filter(F.col("_lvl") == OTHER).collect():
        bins[r["feature"]].levels.setdefault(OTHER, int(r["bin_id"]))
    return bins


def level_bins(df: DataFrame, features: list[str], counts: DataFrame | None = None) -> Bins:
    """One bin per observed level (numbered by level name) plus missing; ``counts`` as for :func:`bin_quantile`."""
    long = long_values(df, features, categorical=features) if counts is None else counts.filter(F.col("feature").isin(features))
    rows = long.groupBy("feature", "level").count().collect()
    bins: Bins = {f: FeatureBins(feature=f, kind="categorical", has_missing=False) for f in features}
    per: dict = {}
    for r in rows:
        if r["level"] is None:
            bins[r["feature"]].has_missing = True
        else:
            per.setdefault(r["feature"], []).append(r["level"])
    for f, lv in per.items():
        bins[f].levels = {name: i for i, name in enumerate(sorted(lv))}
    return bins


# -- supervised binning ---------------------------------------------------

HIST_SCHEMA = "feature string, fine int, lo double, hi double, good long, bad long"


def fine_histogram(df: DataFrame, features: list[str], y: str, q: int, specials: dict | None = None):
    """Goods and bads per feature and fine quantile bin of the regular values.

    Returns ``(histogram frame, presence)``; the histogram has one row per
    feature and fine bin with its bounds (the exact ``q``-quantile cuts).
    """
    specials = specials or {}
    long = long_values(df, features, specials, keep=[y])
    regular = long.filter(F.col("state") == "value")
    cuts = {k[0]: v for k, v in quantile_cuts(regular, ["feature"], "x", q).items()}
    cut_map = F.create_map(*[x for f in features for x in (F.lit(f), F.array(*[F.lit(float(c)) for c in cuts.get(f, [])])
                                                              if cuts.get(f) else F.array().cast("array<double>"))])
    fine = F.size(F.filter(F.element_at(cut_map, F.col("feature")), lambda c: c <= F.col("x")))
    hist = (regular.withColumn("fine", fine)
            .groupBy("feature", "fine")
            .agg(F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).cast("long").alias("good"),
                 F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).cast("long").alias("bad")))
    spark = df.sparkSession
    bounds = []
    for f in features:
        edges = [None] + cuts.get(f, []) + [None]
        bounds += [(f, i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)]
    bframe = spark.createDataFrame(bounds, "feature string, fine int, lo double, hi double")
    hist = hist.join(F.broadcast(bframe), ["feature", "fine"]).select("feature", "fine", "lo", "hi", "good", "bad")
    return hist, _presence(long)


def _chi2(a, b) -> float:
    """Chi-square of a 2x2 table of (good, bad) pairs; zero expected counts add 0."""
    (g1, b1), (g2, b2) = a, b
    n = g1 + b1 + g2 + b2
    if n == 0:
        return 0.0
    rows, cols = (g1 + b1, g2 + b2), (g1 + g2, b1 + b2)
    obs = ((g1, b1), (g2, b2))
    s = 0.0
    for i in range(2):
        for j in range(2):
            e = rows[i] * cols[j] / n
            if e > 0:
                s += (obs[i][j] - e) ** 2 / e
    return s


def chimerge_cuts(pdf: pd.DataFrame, max_bins: int = 6, min_share: float = 0.05) -> list:
    """ChiMerge on one feature's ordered fine bins; returns the kept cuts."""
    pdf = pdf.sort_values("fine")
    blocks = [[float(r.lo) if pd.notna(r.lo) else None, int(r.good), int(r.bad)] for r in pdf.itertuples()]
    if not blocks:
        return []

    def merge(i):  # merge block i with i + 1
        blocks[i][1] += blocks[i + 1][1]
        blocks[i][2] += blocks[i + 1][2]
        del blocks[i + 1]

    while len(blocks) > max_bins:
        chis = [_chi2(blocks[i][1:], blocks[i + 1][1:]) for i in range(len(blocks) - 1)]
        merge(chis.index(min(chis)))
    total = sum(b[1] + b[2] for b in blocks)
    while len(blocks) > 1:
        small = [i for i, b in enumerate(blocks) if (b[1] + b[2]) < min_share * total]
        if not small:
            break
        i = small[0]
        if i == 0:
            merge(0)
        elif i == len(blocks) - 1:
            merge(i - 1)
        else:
            left = _chi2(blocks[i - 1][1:], blocks[i][1:])
            right = _chi2(blocks[i][1:], blocks[i + 1][1:])
            merge(i - 1 if left <= right else i)
    return [b[0] for b in blocks[1:]]


def _entropy(good: float, bad: float) -> float:
    n = good + bad
    if n == 0 or good == 0 or bad == 0:
        return 0.0
    p = bad / n
    return -(p * math.log(p) + (1 - p) * math.log(1 - p))


def tree_cuts(pdf: pd.DataFrame, max_bins: int = 6, min_share: float = 0.05) -> list:
    """Greedy entropy-gain cuts over one feature's fine bins; returns cut values."""
    pdf = pdf.sort_values("fine")
    lo = [float(v) if pd.notna(v) else None for v in pdf["lo"]]
    good = [int(v) for v in pdf["good"]]
    bad = [int(v) for v in pdf["bad"]]
    total = sum(good) + sum(bad)
    if total == 0:
        return []
    chosen: list[int] = []  # fine indexes where a new bin starts (index >= 1)

    def segments(cuts):
        edges = [0] + sorted(cuts) + [len(good)]
        return [(edges[k], edges[k + 1]) for k in range(len(edges) - 1)]

    def seg_stats(a, b):
        return sum(good[a:b]), sum(bad[a:b])

    def weighted_entropy(cuts):
        s = 0.0
        for a, b in segments(cuts):
            g, bb = seg_stats(a, b)
            s += (g + bb) / total * _entropy(g, bb)
        return s

    while len(chosen) + 1 < max_bins:
        base = weighted_entropy(chosen)
        best, best_gain = None, 0.0
        for k in range(1, len(good)):
            if k in chosen:
                continue
            trial = chosen + [k]
            if any(sum(good[a:b]) + sum(bad[a:b]) < min_share * total for a, b in segments(trial)):
                continue
            gain = base - weighted_entropy(trial)
            if gain > best_gain + 1e-12:
                best, best_gain = k, gain
        if best is None:
            break
        chosen.append(best)
    return sorted(lo[k] for k in chosen)


def _woe_iv(blocks, tot_good, tot_bad) -> float:
    iv = 0.0
    for g, b in blocks:
        if g + b == 0:
            continue
        if g == 0 or b == 0:
            g, b = g + 0.5, b + 0.5
        bs, gs = b / tot_bad, g / tot_good
        iv += (bs - gs) * math.log(bs / gs)
    return iv


def _pava(blocks, increasing: bool):
    """Pool adjacent violators of bad rate; blocks are [start_index, good, bad]."""
    out = []
    for blk in blocks:
        out.append(list(blk))
        while len(out) > 1:
            (_, g1, b1), (_, g2, b2) = out[-2], out[-1]
            r1 = b1 / (g1 + b1) if g1 + b1 else 0.0
            r2 = b2 / (g2 + b2) if g2 + b2 else 0.0
            violates = r1 > r2 if increasing else r1 < r2
            if not violates:
                break
            out[-2] = [out[-2][0], g1 + g2, b1 + b2]
            out.pop()
    return out


def monotonic_cuts(pdf: pd.DataFrame, tot_good: int, tot_bad: int, direction: str | None = None) -> tuple[list, str]:
    """Pool-adjacent-violators in ``direction``, or in both, keeping the one with higher IV ('up' on ties)."""
    pdf = pdf.sort_values("fine")
    lo = [float(v) if pd.notna(v) else None for v in pdf["lo"]]
    blocks = [[i, int(g), int(b)] for i, (g, b) in enumerate(zip(pdf["good"], pdf["bad"]))]
    if not blocks:
        return [], direction or "up"
    up, down = _pava(blocks, True), _pava(blocks, False)
    tg, tb = max(tot_good, 1), max(tot_bad, 1)
    iv_up = _woe_iv([(g, b) for _, g, b in up], tg, tb)
    iv_down = _woe_iv([(g, b) for _, g, b in down], tg, tb)
    direction = direction or ("up" if iv_up >= iv_down else "down")
    best = {"up": up, "down": down}[direction]
    return [lo[s] for s, _, _ in best[1:]], direction


def supervised_bins(df: DataFrame, features: list[str], y: str, method: str, specials: dict | None = None,
                    max_bins: int = 6, min_share: float = 0.05, q: int | None = None,
                    directions: dict[str, str] | None = None) -> tuple[Bins, dict]:
    """Fit ChiMerge, tree or monotonic bins; returns ``(bins, extra)``.

    ``extra`` maps feature to the direction of the bad rate for the monotonic
    method; ``directions`` may fix it to ``"up"`` or ``"down"`` by feature.
    The per-feature merging runs in ``applyInPandas`` over the histogram,
    which holds at most ``q`` rows per feature.
    """
    specials = specials or {}
    q = q or (20 if method == "monotonic" else 100)
    hist, presence = fine_histogram(df, features, y, q, specials)
    totals = df.groupBy().agg(F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).alias("g"),
                              F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).alias("b")).first()
    tot_good, tot_bad = int(totals["g"] or 0), int(totals["b"] or 0)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        feature = pdf["feature"].iloc[0]
        direction = None
        if method == "chimerge":
            cuts = chimerge_cuts(pdf, max_bins, min_share)
        elif method == "tree":
            cuts = tree_cuts(pdf, max_bins, min_share)
        elif method == "monotonic":
            cuts, direction = monotonic_cuts(pdf, tot_good, tot_bad, (directions or {}).get(feature))
        else:
            raise ValueError(f"unknown binning method {method!r}")
        return pd.DataFrame({"feature": [feature] * max(len(cuts), 1),
                             "cut": cuts if cuts else [None],
                             "direction": [direction] * max(len(cuts), 1)})

    fitted = (hist.groupBy("feature")
              .applyInPandas(fit, "feature string, cut double, direction string").collect())
    cuts: dict = {}
    extra: dict = {}
    for r in fitted:
        cuts.setdefault(r["feature"], [])
        if r["cut"] is not None:
            cuts[r["feature"]].append(r["cut"])
        extra[r["feature"]] = r["direction"]
    return _finish(features, specials, cuts, presence), extra


def manual_bins(feature: str, cuts: list, specials: list | None = None, has_missing: bool = True) -> FeatureBins:
    """Hand-written range bins for a numeric feature."""
    sp = list(specials or [])
    return FeatureBins(feature=feature, cuts=sorted(cuts), specials=sp, has_missing=has_missing,
                       present_specials=sp)


def apply_bins(df: DataFrame, bins: Bins, keep: list[str], long: bool = True) -> DataFrame:
    """Map each feature value to its ``bin_id``.

    ``long`` returns ``(keep..., feature, bin_id)``; otherwise one
    ``bin_<feature>`` column per feature.
    """
    if not long:
        return df.select(*keep, *[b.expr().alias(f"bin_{f}") for f, b in bins.items()])
    items = [F.struct(F.lit(f).alias("feature"), b.expr().alias("bin_id")) for f, b in bins.items()]
    return (df.select(*keep, F.explode(F.array(*items)).alias("_b"))
            .select(*keep, "_b.feature", "_b.bin_id"))
