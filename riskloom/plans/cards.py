"""Card life-cycle jobs: fit in one call, save, score in batch, validate.

These jobs wrap the standard application card (:class:`CardBuilder`) and the
semi-automatic :class:`CardEstimator` into what a risk team runs: fit
with overrides and a decision log, store the card, score a month range into
a month-partitioned table, cross-validate settings, calibrate scores to PD,
measure feature importance and refit with inferred rejects.

Cards are small (bins by features), so storing or loading one is a tiny
job; scoring with it is a single projection of literal ``CASE``
expressions over the applications, with no join or shuffle.
"""

from __future__ import annotations

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.quantiles import quantile_cuts, running_sums
from riskloom.operators import calibration as cal
from riskloom.operators import directional
from riskloom.operators import encoding as enc
from riskloom.operators import metrics as mt
from riskloom.operators.autocard import LOG_SCHEMA, CardEstimator
from riskloom.operators.directional import FALLS, RISES
from riskloom.operators.logit import fit_logit
from riskloom.operators.prepare import CATEGORICAL_FEATURES, SPECIAL_VALUES, application_features
from riskloom.operators.card import BASE_FEATURE, CARD_SCHEMA, PointsCard, infer_rejects, read_card, store_card
from riskloom.plans.common import Portfolio
from riskloom.plans.application_card import MODEL_NUMERIC, CardBuilder, scored_applications
from riskloom.sources import sinks
from riskloom.sources.ingest import clean_applications
from riskloom.sources.tables import read_table

# Overrides of the semi-automatic application card: hand-set bureau score
# cuts, channel never used (a distribution decision, not a risk driver) and
# amount always kept.
AUTO_OVERRIDES = dict(manualCuts={"bureau_score": [550.0, 600.0, 650.0, 700.0]}, forceDrop=["channel"],
                      forceKeep=["amount"])
# Binnings among which the one-call card chooses by its AUC on folds of the train part.
AUTO_BINNINGS = [dict(binning="chimerge", maxBins=6), dict(binning="quantile", maxBins=5), dict(binning="quantile", maxBins=10)]
CARD_ROW_COLUMNS = ["feature", "bin_id", "lo", "hi", "levels", "woe", "points"]
PARTS = ("train", "test", "oot")


def application_estimator(**params) -> CardEstimator:
    """The application card estimator over the standard candidate features."""
    return CardEstimator(numericCols=MODEL_NUMERIC, categoricalCols=CATEGORICAL_FEATURES,
                              specialValues={k: [float(v) for v in vs] for k, vs in SPECIAL_VALUES.items()},
                              **params)


def _card_rows(card: PointsCard, spark: SparkSession) -> DataFrame:
    return card.frame(spark).select(*CARD_ROW_COLUMNS)


def _write_log(spark: SparkSession, log: list, path: str) -> None:
    spark.createDataFrame(log or [], LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


# -- storage and batch scoring -------------------------------------------------

def save_card(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the fitted application card, load it back and score every application with both."""
    p = Portfolio(spark, data_dir)
    card = CardBuilder(p).card
    path = sinks.default_path(spark, "cards/application", out_dir, data_dir)
    store_card(card, spark, path)
    loaded = read_card(spark, path)
    return p.features.select("app_id", loaded.score_expr().alias("score_saved"),
                             card.score_expr().alias("score_fresh"))


def write_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score all applications and write them by submission month, replacing only those months."""
    p = Portfolio(spark, data_dir)
    scored = scored_applications(p, CardBuilder(p).card)
    return sinks.write_scores(scored, sinks.default_path(spark, "scores", out_dir, data_dir))


def score_portfolio(spark: SparkSession, data_dir: str, card_dir: str | None = None, out_dir: str | None = None,
                    months: tuple[str, str] | None = None) -> DataFrame:
    """Monthly batch scoring with a saved card.

    Applications are ingested, scored with the card stored at ``card_dir`` (fitted
    and stored first when none is given) with their top three reason features, and
    written by submission month so that only the scored months are replaced. Invalid
    applications are kept in the same table, with the reason in ``rejected_for`` and
    no score: a corrected delivery replaces both kinds. Returns the valid ones.
    ``months`` limits the run to an inclusive ``(first, last)`` month range.
    """
    root = sinks.default_path(spark, "portfolio_scores", out_dir, data_dir)
    if card_dir is None:
        card_dir = os.path.join(root, "_card")
        store_card(CardBuilder(Portfolio(spark, data_dir)).card, spark, card_dir)
    card = read_card(spark, card_dir)
    clean, quarantine = clean_applications(read_table(spark, data_dir, "applications"),
                                           read_table(spark, data_dir, "products"))
    feats = application_features(clean, read_table(spark, data_dir, "borrowers")) \
        .withColumn("submitted_month", F.trunc("submitted_at", "month"))
    if months is not None:
        lo, hi = months
        feats = feats.filter(F.col("submitted_month").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
        quarantine = quarantine.filter(F.col("submitted_month").between(F.lit(lo).cast("date"),
                                                                        F.lit(hi).cast("date")))
    score = card.score_expr()
    scored = feats.select("app_id", "submitted_month", score.alias("score"),
                          F.transform(card.reasons_expr(3), lambda r: r["feature"]).alias("reasons"))
    scored = scored.select("app_id", "submitted_month", "score", card.pd_expr(F.col("score")).alias("pd"),
                           _grade(F.col("score")).alias("grade"), "reasons")
    rejected = quarantine.select("app_id", "submitted_month", F.col("reason").alias("rejected_for"))
    scored = scored.unionByName(rejected, allowMissingColumns=True)
    table = os.path.join(root, "scores")
    sinks.write_partitions(scored, table, ["submitted_month"])
    written = spark.read.schema(scored.schema).parquet(table).filter(F.col("rejected_for").isNull())
    return written.select("app_id", "submitted_month", "score", "pd", "grade", "reasons")


def _grade(score):
    from riskloom.operators.card import grade_expr
    return grade_expr(score)


# -- fitting in one call ---------------------------------------------------------

def _fold_rows(p: Portfolio, k: int) -> DataFrame:
    """The labelled train part in ``k`` folds; all applications of a customer share a fold."""
    return (p.labelled.filter(F.col("part") == "train")
            .withColumn("fold", F.pmod(F.col("customer_id"), F.lit(k)).cast("int"))
            .withColumn("label", F.col("bad").cast("double")))


def _fit_by_folds(rows: DataFrame, est: CardEstimator, grid: list, k: int, parallelism: int):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="pd", labelCol="label", metricName="areaUnderROC", numBins=0)
    return CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=evaluator, numFolds=k,
                          foldCol="fold", parallelism=parallelism).fit(rows)


def auto_fit_card(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the application card on the train part with manual overrides; save it and its decision log.

    The binning is the one with the best mean AUC over customer folds of the train part; the
    first of :data:`AUTO_BINNINGS` wins ties, and is taken where a fold lacks goods or bads.
    """
    p = Portfolio(spark, data_dir)
    est = application_estimator(**AUTO_OVERRIDES)
    grid = [{est.getParam(name): value for name, value in binning.items()} for binning in AUTO_BINNINGS]
    k = 3
    rows = _fold_rows(p, k)
    if rows.select("fold", "bad").distinct().count() == 2 * k:
        fitted = _fit_by_folds(rows, est, grid, k, k)
        model, scores = fitted.bestModel, fitted.avgMetrics
    else:
        model, scores = est.fit(rows, grid[0]), []
    for binning, auc in zip(AUTO_BINNINGS, scores):
        reason = f"{binning['binning']} bins, at most {binning['maxBins']}: mean AUC over folds"
        model.log.append(dict(step="choice", feature=None, decision="compared", reason=reason, value=float(auc)))
    root = sinks.default_path(spark, "auto_card", out_dir, data_dir)
    store_card(model.card, spark, os.path.join(root, "card"))
    _write_log(spark, model.log, os.path.join(root, "decisions"))
    return _card_rows(model.card, spark)


def _part_psi(scored: DataFrame, cuts: list, floor: float = 0.0001) -> DataFrame:
    """PSI of each part's score-band shares against the train part's."""
    banded = scored.withColumn("band", mt.band_expr(cuts, F.col("score")))
    share = mt.shares(banded, ["band"], ["part"])
    base = {(r["band"],): r["share"] for r in share.filter(F.col("part") == "train").collect()}
    terms = mt.psi_terms(base, share, ["band"], ["part"], floor)
    return terms.groupBy("part").agg(F.sum("psi").alias("psi"))


def fit_application_card(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole application-card job: sample, fit on train, save, log and validate per part.

    Invalid applications stay out of the sample. Writes the modelling sample, the card, its decision log and a report with,
    per part, labelled count, bads, AUC, KS, Gini and the PSI of the score's
    train deciles against the part.
    """
    valid, _ = clean_applications(read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "products"))
    p = Portfolio(spark, data_dir, applications=valid)
    root = sinks.default_path(spark, "application_card", out_dir, data_dir)
    sample = p.sample
    sample.write.mode("overwrite").parquet(os.path.join(root, "sample"))
    model = application_estimator().fit(sample.filter((F.col("part") == "train") & F.col("bad").isNotNull()))
    store_card(model.card, spark, os.path.join(root, "card"))
    _write_log(spark, model.log, os.path.join(root, "decisions"))

    scored = sample.select("app_id", "part", "bad", model.card.score_expr().alias("score"))
    cuts = quantile_cuts(scored.filter(F.col("part") == "train").withColumn("_g", F.lit(0)),
                         ["_g"], "score", 10).get((0,), [])
    psi = _part_psi(scored, cuts)
    disc = mt.ks_auc(scored.filter(F.col("bad").isNotNull()), "score", "bad", ["part"])
    parts = spark.createDataFrame([(pt,) for pt in PARTS], "part string")
    report = (parts.join(disc, "part", "left").join(psi, "part", "left")
              .select("part", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      F.coalesce(F.col("bads"), F.lit(0)).cast("long").alias("bads"),
                      "auc", "ks", "gini", "psi"))
    report.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "report"))
    return spark.read.parquet(os.path.join(root, "report"))


# -- model selection and calibration -----------------------------------------

def cross_validate(spark: SparkSession, data_dir: str, parallelism: int = 5) -> DataFrame:
    """Five-fold customer-grouped cross-validated AUC of the card for 4, 6 and 8 bins per feature.

    The whole card (bins, WOE, selection, coefficients) is refitted on the
    other folds in each fold, by ``CrossValidator`` over the estimator.
    """
    est = application_estimator()
    grid = ParamGridBuilder().addGrid(est.maxBins, [4, 6, 8]).build()
    k = 5
    fitted = _fit_by_folds(_fold_rows(Portfolio(spark, data_dir), k), est, grid, k, parallelism)
    out = []
    for pm, avg, std in zip(grid, fitted.avgMetrics, fitted.stdMetrics):
        params = ",".join(f"{param.name}={value}" for param, value in sorted(pm.items(), key=lambda t: t[0].name))
        # CrossValidator reports the population spread; the sample one is wider by sqrt(k / (k - 1)).
        out.append((params, float(avg), float(std) * math.sqrt(k / (k - 1)), k))
    return spark.createDataFrame(out, "params string, mean_auc double, std_auc double, n_folds int")


def calibrate(spark: SparkSession, data_dir: str, method: str = "isotonic") -> DataFrame:
    """Calibrated PD of every application's card score, fitted on test rows.

    ``method`` is ``"isotonic"`` (steps that never rise with the score) or
    ``"logistic"`` (a smooth curve, steadier where bads are few).
    """
    p = Portfolio(spark, data_dir)
    card = CardBuilder(p).card
    test = p.labelled.filter(F.col("part") == "test").select(card.score_expr().alias("score"),
                                                               F.col("bad").cast("double").alias("bad"))
    scored = p.features.select("app_id", card.score_expr().alias("score"))
    if method == "logistic":
        fit = fit_logit(test, ["score"], "bad")
        log_odds = fit.intercept + fit.coefficients()["score"] * F.col("score")
        return scored.withColumn("pd_calibrated", 1 / (1 + F.exp(-log_odds)))
    if method != "isotonic":
        raise ValueError(f"unknown calibration {method!r}")
    iso = IsotonicRegression(isotonic=False, featuresCol="score", labelCol="bad",
                             predictionCol="pd_calibrated").fit(test)
    return iso.transform(scored).select("app_id", "score", "pd_calibrated")


def select_calibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare three mappings from score to PD on rows they were not fitted on, and save the best one.

    Each customer of the test part lies in one of five folds; a mapping is judged on a fold by
    what the other four taught it. The chosen mapping is fitted again on all rows.
    """
    p = Portfolio(spark, data_dir)
    card = CardBuilder(p).card
    rows = p.materialize(p.labelled.filter(F.col("part") == "test").select(
        card.score_expr().alias("score"), "bad", F.pmod("customer_id", F.lit(5)).cast("int").alias("fold")))
    report = p.materialize(cal.compare(cal.held_out(rows, card.scaling)))
    chosen = report.filter("chosen").first()["method"]
    cal.store_mapping(spark, cal.fit_mapping(rows, chosen, card.scaling), sinks.default_path(spark, "calibration", out_dir, data_dir))
    return report


# How the risk of an applicant is expected to run along each feature's values.
EXPECTED_RISK = {"bureau_score": FALLS, "income": FALLS, "employment_years": FALLS, "inquiries_6m": RISES, "debt_to_income": RISES}


def fit_directional_card(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save and return a card whose points move only as :data:`EXPECTED_RISK` says; its decision log is saved too."""
    p = Portfolio(spark, data_dir)
    train = p.labelled.filter(F.col("part") == "train")
    card, log = directional.fit_directional_card(train, EXPECTED_RISK, SPECIAL_VALUES)
    root = sinks.default_path(spark, "directional_card", out_dir, data_dir)
    store_card(card, spark, os.path.join(root, "card"))
    _write_log(spark, log, os.path.join(root, "decisions"))
    kind = F.when(F.col("feature") != BASE_FEATURE, F.col("kind"))
    return card.frame(spark).select("feature", "bin_id", kind.alias("kind"), "lo", "hi", "woe", "points")


# -- importance and reject inference ----------------------------------------

def expected_permuted_auc(rows: DataFrame, score: str, points: dict[str, str], y: str = "bad") -> DataFrame:
    """Mean AUC over all ways to deal out a feature's points anew among the rows.

    Each row's score without the feature meets every value of the feature's points,
    weighted by its number of rows. ``points`` maps features to columns. Returns
    ``feature, auc``; a sample of one class has a null AUC.
    """
    parts = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(c).alias("pts")) for f, c in points.items()]))
    long = rows.select(score, F.col(y).cast("long").alias("_y"), parts.alias("_f")).select(
        "_f.feature", "_f.pts", (F.col(score) - F.col("_f.pts")).alias("rest"), "_y")
    rest = long.groupBy("feature", "rest").agg(F.sum("_y").alias("b"), F.sum(1 - F.col("_y")).alias("g"))
    donors = long.groupBy("feature", "pts").agg(F.count(F.lit(1)).cast("double").alias("n"))
    dealt = rest.join(donors, "feature").groupBy("feature", (F.col("rest") + F.col("pts")).alias("s")).agg(
        F.sum(F.col("b") * F.col("n")).alias("bads"), F.sum(F.col("g") * F.col("n")).alias("goods"))
    sums = running_sums(dealt, ["feature"], "s", ["bads", "goods"])
    pairs = F.sum(F.col("bads") * (F.col("total_goods") - F.col("cum_goods") + F.col("goods") / 2))
    return sums.groupBy("feature").agg(F.try_divide(pairs, F.first("total_bads") * F.first("total_goods")).alias("auc"))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected drop in test AUC when one model feature's points are permuted across rows."""
    p = Portfolio(spark, data_dir)
    card = CardBuilder(p).card
    if not card.features:
        return spark.createDataFrame([], "feature string, base_auc double, drop double")
    points = {f: f"_pt_{f}" for f in card.features}
    test = p.labelled.filter(F.col("part") == "test").select(
        "bad", card.score_expr().alias("score"), *[card.points_expr(f).alias(c) for f, c in points.items()])
    base = F.lit(mt.ks_auc(test, "score", "bad").first()["auc"]).cast("double")
    auc = expected_permuted_auc(test, "score", points)
    return auc.select("feature", base.alias("base_auc"), (base - F.col("auc")).alias("drop"))


def reject_inference_refit(spark: SparkSession, data_dir: str, odds_factor: float = 2.0) -> DataFrame:
    """Refit WOE and coefficients on accepted rows plus weighted inferred rejects; points before and after."""
    p = Portfolio(spark, data_dir)
    card = CardBuilder(p).card
    rejects = p.before_oot(p.features.filter(F.col("decision") == "decline"))
    aug = infer_rejects(p.training, card.score(rejects, keep=["app_id"]), odds_factor)
    rows = aug.join(p.features.drop("bad"), "app_id")
    bins = card.bins
    woe = enc.woe_map(enc.bin_stats(rows, bins, "bad", weight="weight"))
    feats = card.features
    woe_rows = rows.select("bad", "weight", *[enc.woe_expr(bins, woe, f).alias(f) for f in feats])
    fit = fit_logit(woe_rows, feats, "bad", weight="weight")
    new = PointsCard(bins, {f: woe.get(f, {}) for f in feats}, fit.coefficients(), fit.intercept, card.scaling)
    out = []
    for f in feats:
        old_pts, new_pts = card.bin_points(f), new.bin_points(f)
        for b in bins[f].bin_ids():
            out.append((f, int(b), float(old_pts[b]), float(new_pts[b]), float(new_pts[b] - old_pts[b])))
    return spark.createDataFrame(out, "feature string, bin_id int, base_points double, new_points double, "
                                      "change double")


__all__ = [
    "CARD_SCHEMA", "auto_fit_card", "calibrate", "cross_validate", "fit_application_card", "permutation_importance",
    "reject_inference_refit", "save_card", "score_portfolio", "write_scores",
]
