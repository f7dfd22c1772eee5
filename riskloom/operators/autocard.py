"""Semi-automatic card fitting as a ``pyspark.ml`` estimator.

:class:`CardEstimator` bins, screens, encodes, selects, fits and scales
a points card in one ``fit`` call, honouring manual cuts and keep or drop
lists, and logs every decision. Because it is an ``Estimator`` the whole
flow (including binning and WOE) is refitted inside each fold of
``pyspark.ml.tuning.CrossValidator``, so no fold ever sees its own labels.

Every step reads the training rows in aggregate only: one count of the distinct
values of all features, which gives bins and screening, one grouped count for all bin statistics, one
aggregate for the correlation matrix and one pass per Newton iteration for
the logistic fit. What reaches the driver is bounded by the number of
features and bins, never by the number of rows.
"""

from __future__ import annotations

from threading import Lock

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import binning as bn
from riskloom.operators import encoding as enc
from riskloom.operators import selection as sel
from riskloom.operators.logit import compress, fit_compressed
from riskloom.operators.card import Scaling, PointsCard


def _identity(v):
    return v


class _CardParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "target column: 1 bad, 0 good, null unknown",
                     TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "optional row weight column", TypeConverters.toString)
    numericCols = Param(Params._dummy(), "numericCols", "numeric candidate features", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical candidate features",
                            TypeConverters.toListString)
    specialValues = Param(Params._dummy(), "specialValues", "feature -> special codes with their own bins",
                          _identity)
    maxBins = Param(Params._dummy(), "maxBins", "quantile bins per numeric feature", TypeConverters.toInt)
    binning = Param(Params._dummy(), "binning",
                    "numeric binning: 'quantile', or supervised 'monotonic', 'chimerge' or 'tree'",
                    TypeConverters.toString)
    manualCuts = Param(Params._dummy(), "manualCuts", "feature -> hand-written cut list", _identity)
    forceKeep = Param(Params._dummy(), "forceKeep", "features always kept", TypeConverters.toListString)
    forceDrop = Param(Params._dummy(), "forceDrop", "features always dropped", TypeConverters.toListString)
    maxMissing = Param(Params._dummy(), "maxMissing", "drop above this missing share", TypeConverters.toFloat)
    maxTop = Param(Params._dummy(), "maxTop", "drop above this share of one value", TypeConverters.toFloat)
    minIv = Param(Params._dummy(), "minIv", "drop below this information value", TypeConverters.toFloat)
    maxCorr = Param(Params._dummy(), "maxCorr", "drop above this absolute WOE correlation with a stronger feature",
                    TypeConverters.toFloat)
    maxPValue = Param(Params._dummy(), "maxPValue", "drop the least significant feature while its p-value is above this",
                      TypeConverters.toFloat)
    base = Param(Params._dummy(), "base", "score at the reference odds", TypeConverters.toFloat)
    odds = Param(Params._dummy(), "odds", "reference good:bad odds", TypeConverters.toFloat)
    pdo = Param(Params._dummy(), "pdo", "points to double the odds", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="bad", numericCols=[], categoricalCols=[], specialValues={}, maxBins=10, binning="quantile",
                         manualCuts={}, forceKeep=[], forceDrop=[], maxMissing=0.9, maxTop=0.95, minIv=0.02,
                         maxCorr=0.7, maxPValue=0.05, base=600.0, odds=50.0, pdo=20.0)


class CardModel(Model, _CardParams):
    """A fitted card; ``transform`` adds ``score``, ``pd`` and ``grade`` in one projection."""

    def __init__(self, card: PointsCard | None = None, log: list | None = None):
        super().__init__()
        self.card = card
        self.log = list(log or [])

    def _transform(self, df: DataFrame) -> DataFrame:
        score = self.card.score_expr()
        return (df.withColumn("score", score).withColumn("pd", self.card.pd_expr(F.col("score")))
                .withColumn("grade", _grade(F.col("score"))))

    def copy(self, extra=None):
        that = super().copy(extra)
        that.card, that.log = self.card, list(self.log)
        return that


def _grade(score):
    from riskloom.operators.card import grade_expr
    return grade_expr(score)


#: Settings that decide which values a fit reads.
READ_BY = {"labelCol", "weightCol", "numericCols", "categoricalCols", "specialValues", "forceDrop"}


class _TrainingValues:
    """Labelled rows and the counts of their distinct values, kept until the last of ``fits`` has read them."""

    def __init__(self, rows: DataFrame, counts: DataFrame, fits: int = 1):
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        self.counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        self._fits, self._lock = fits, Lock()

    def release(self) -> None:
        with self._lock:
            self._fits -= 1
            if not self._fits:
                self.counts.unpersist()
                self.rows.unpersist()


class CardEstimator(Estimator, _CardParams):
    """Bin, screen, encode, select, fit and scale a points card.

    Numeric features get ``maxBins`` exact quantile bins (or their manual
    cuts), categorical ones a bin per level. Features are dropped by the
    screening rules (missing share, one dominant value, weak IV), then by
    WOE correlation with a stronger kept feature, then one at a time while
    the fit gives a feature a negative coefficient (a sign flip) or while the
    least significant feature's p-value exceeds ``maxPValue`` (backward
    elimination). Forced keeps survive every rule; forced drops never enter.
    """

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)
        self._values: _TrainingValues | None = None

    def _features(self) -> tuple[list[str], list[str]]:
        """Numeric and categorical features that are not dropped by force."""
        drop = set(self.getOrDefault("forceDrop"))
        return tuple([f for f in self.getOrDefault(cols) if f not in drop] for cols in ("numericCols", "categoricalCols"))

    def _read(self, df: DataFrame, fits: int = 1) -> _TrainingValues:
        g = self.getOrDefault
        numeric, categorical = self._features()
        weight = [g("weightCol")] if self.isSet("weightCol") else []
        rows = df.filter(F.col(g("labelCol")).isNotNull()).select(*numeric, *categorical, g("labelCol"), *weight)
        return _TrainingValues(rows, bn.value_counts(rows, numeric + categorical, dict(g("specialValues")), categorical), fits)

    def fitMultiple(self, dataset: DataFrame, paramMaps):
        """Fit with each of several settings; where all read the same values, these are counted once."""
        if not paramMaps or any(param.name in READ_BY for settings in paramMaps for param in settings):
            return super().fitMultiple(dataset, paramMaps)
        that = self.copy()
        that._values = self._read(dataset, len(paramMaps))
        return super(CardEstimator, that).fitMultiple(dataset, paramMaps)

    def _fit(self, df: DataFrame) -> CardModel:
        g = self.getOrDefault
        y, weight = g("labelCol"), (g("weightCol") if self.isDefined("weightCol") and self.isSet("weightCol") else None)
        drop, keep, manual = set(g("forceDrop")), set(g("forceKeep")), dict(g("manualCuts"))
        specials = dict(g("specialValues"))
        numeric, categorical = self._features()
        features = numeric + categorical
        log = [dict(step="override", feature=f, decision="drop", reason="forced drop", value=None)
               for f in g("numericCols") + g("categoricalCols") if f in drop]

        values = self._values or self._read(df)
        rows, counts = values.rows, values.counts
        try:
            auto = [f for f in numeric if f not in manual]
            auto_specials = {f: specials.get(f, []) for f in auto}
            method = g("binning")
            if not auto:
                bins = {}
            elif method == "quantile":
                bins = bn.bin_quantile(rows, auto, g("maxBins"), auto_specials, counts=counts)
            else:
                bins, _ = bn.supervised_bins(rows, auto, y, method, auto_specials, max_bins=g("maxBins"))
            for f in numeric:
                if f in manual:
                    bins[f] = bn.manual_bins(f, manual[f], specials.get(f, []))
                    log.append(dict(step="binning", feature=f, decision="manual", reason="manual cuts",
                                    value=float(len(manual[f]) + 1)))
                else:
                    log.append(dict(step="binning", feature=f, decision=method,
                                    reason=f"{method} bins, at most {g('maxBins')}", value=float(len(bins[f].cuts) + 1)))
            if categorical:
                bins.update(bn.level_bins(rows, categorical, counts))
                for f in categorical:
                    log.append(dict(step="binning", feature=f, decision="levels", reason="one bin per level",
                                    value=float(len(bins[f].levels))))

            stats = enc.bin_stats(rows, bins, y, weight=weight)
            stats = df.sparkSession.createDataFrame(stats.collect(), stats.schema)  # a row per bin, read three times
            woe = enc.woe_map(stats)
            iv = {r["feature"]: float(r["iv"]) for r in sel.information_value(stats).collect()}
            prof = sel.missing_and_top_of(counts, F.col("state") == bn.MISSING)
            screen = {r["feature"]: r for r in sel.screen_features(
                prof, sel.information_value(stats), g("maxMissing"), g("maxTop"), g("minIv")).collect()}
            kept = []
            for f in sorted(features, key=lambda c: (-iv.get(c, 0.0), c)):
                reason = screen[f]["reason"] if f in screen else "weak"
                if reason and f not in keep:
                    log.append(dict(step="screen", feature=f, decision="drop", reason=reason, value=iv.get(f)))
                else:
                    kept.append(f)
                    log.append(dict(step="screen", feature=f, decision="keep",
                                    reason="forced keep" if reason else None, value=iv.get(f)))

            woe_rows = rows.select(y, *([weight] if weight else []),
                                   *[enc.woe_expr(bins, woe, f).alias(f) for f in kept])
            # Distinct WOE rows with their counts: the correlation matrix and every
            # refit below read this small frame instead of the training rows.
            comp = compress(woe_rows, kept, y, weight).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if kept:
                    corr, _ = sel.correlation_matrix(comp, kept, "_n")
                    chosen: list[int] = []
                    for i, f in enumerate(kept):
                        worst = max((abs(corr[i, j]) for j in chosen), default=0.0)
                        if worst > g("maxCorr") and f not in keep:
                            log.append(dict(step="correlation", feature=f, decision="drop",
                                            reason=f"|corr| > {g('maxCorr')}", value=float(worst)))
                        else:
                            chosen.append(i)
                            log.append(dict(step="correlation", feature=f, decision="keep", reason=None,
                                            value=float(worst)))
                    model = [kept[i] for i in chosen]
                else:
                    model = []

                fit = None
                while True:
                    fit = fit_compressed(comp, model, y, near=fit)
                    flips = [(c, f) for f, c in fit.coefficients().items() if c < 0 and f not in keep]
                    if flips:
                        coef, f = min(flips)
                        model = [m for m in model if m != f]
                        log.append(dict(step="fit", feature=f, decision="drop", reason="negative coefficient",
                                        value=float(coef)))
                        continue
                    pvals = [(r["p_value"] if r["p_value"] is not None else 1.0, r["term"])
                             for r in fit.table()[1:] if r["term"] not in keep]
                    worst = max(pvals, default=None)
                    if worst is None or worst[0] <= g("maxPValue"):
                        break
                    model = [m for m in model if m != worst[1]]
                    log.append(dict(step="fit", feature=worst[1], decision="drop",
                                    reason=f"p-value > {g('maxPValue')}", value=float(worst[0])))
            finally:
                comp.unpersist()
            if fit.separated:
                log.append(dict(step="fit", feature=None, decision="separated", reason="the features tell good and bad apart without error", value=fit.deviance))
            for f, c in fit.coefficients().items():
                log.append(dict(step="fit", feature=f, decision="keep", reason=None, value=float(c)))
        finally:
            values.release()

        card = PointsCard({f: bins[f] for f in model}, {f: woe.get(f, {}) for f in model}, fit.coefficients(),
                         fit.intercept, Scaling(g("base"), g("odds"), g("pdo")))
        m = CardModel(card, log)
        return self._copyValues(m)


LOG_SCHEMA = "step string, feature string, decision string, reason string, value double"
