"""Application card jobs: binning, encoding, selection, fitting, scoring.

The standard application card uses exact training deciles for numeric
features (with missing and special bins) and one bin per level for the
categorical ones, WOE from labelled training rows, the features kept by the
screening rules and the correlation filter, and an unpenalised logistic fit.
:class:`CardBuilder` fits it once per job and exposes every intermediate.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import binning as bn
from riskloom.operators import book
from riskloom.operators import encoding as enc
from riskloom.operators import selection as sel
from riskloom.operators.decline_rules import mine_rules, range_counts
from riskloom.operators.logit import compress, fit_compressed, stepwise
from riskloom.operators.prepare import (CATEGORICAL_FEATURES, NUMERIC_FEATURES, SPECIAL_VALUES,
                                        distinct_applications, normalised_codes)
from riskloom.operators.card import Scaling, PointsCard, infer_rejects
from riskloom.plans.common import AS_OF, Portfolio

MODEL_NUMERIC = NUMERIC_FEATURES + ["age"]
ALL_FEATURES = MODEL_NUMERIC + CATEGORICAL_FEATURES


def _bins_table(bins: bn.Bins, spark, cols=("feature", "bin_id", "kind", "lo", "hi")) -> DataFrame:
    return bn.bins_frame(spark, bins).select(*cols)


class CardBuilder:
    """Fits the standard application card from a :class:`Portfolio`."""

    def __init__(self, p: Portfolio, training: DataFrame | None = None):
        self.p = p
        self.spark = p.spark
        self.train = training if training is not None else p.training

    @cached_property
    def bins(self) -> bn.Bins:
        numeric = bn.bin_quantile(self.train, MODEL_NUMERIC, 10, SPECIAL_VALUES)
        cats = bn.level_bins(self.train, CATEGORICAL_FEATURES)
        return {**numeric, **cats}

    @cached_property
    def stats(self) -> DataFrame:
        return enc.bin_stats(self.train, self.bins, "bad")

    @cached_property
    def woe(self) -> dict:
        return enc.woe_map(self.stats)

    @cached_property
    def iv(self) -> DataFrame:
        return sel.information_value(self.stats)

    @cached_property
    def iv_map(self) -> dict:
        return {r["feature"]: float(r["iv"]) for r in self.iv.collect()}

    @cached_property
    def screen(self) -> DataFrame:
        prof = sel.missing_and_top(self.train, ALL_FEATURES, MODEL_NUMERIC)
        return sel.screen_features(prof, self.iv)

    def woe_frame(self, df: DataFrame, features=None, keep=("app_id", "bad")) -> DataFrame:
        feats = list(features or ALL_FEATURES)
        return df.select(*keep, *[enc.woe_expr(self.bins, self.woe, f).alias(f) for f in feats])

    @cached_property
    def compressed(self) -> DataFrame:
        """Distinct training WOE rows of all candidate features with their counts, materialised.

        WOE rows repeat heavily (a few bins per feature), so the correlation
        matrix and every Newton pass of the fit read this small weighted frame
        instead of the training rows.
        """
        return self.p.materialize(compress(self.woe_frame(self.train), ALL_FEATURES, "bad"))

    @cached_property
    def correlation(self) -> list[dict]:
        return sel.correlation_filter(self.compressed, self.iv_map, weight="_n")

    @cached_property
    def model_features(self) -> list[str]:
        screened = {r["feature"] for r in self.screen.collect() if r["keep"]}
        corr_kept = {r["feature"] for r in self.correlation if r["keep"]}
        ordered = sorted(self.iv_map, key=lambda f: (-self.iv_map[f], f))
        return [f for f in ordered if f in screened and f in corr_kept]

    @cached_property
    def fit(self):
        return fit_compressed(self.compressed, self.model_features, "bad")

    @cached_property
    def card(self) -> PointsCard:
        bins = {f: self.bins[f] for f in self.model_features}
        woe = {f: self.woe.get(f, {}) for f in self.model_features}
        return PointsCard(bins, woe, self.fit.coefficients(), self.fit.intercept, Scaling())


def _portfolio(spark, data_dir, as_of=AS_OF) -> Portfolio:
    return Portfolio(spark, data_dir, as_of)


# -- binning ------------------------------------------------------------------

def bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width bins (10) of every numeric application feature over all applications."""
    p = _portfolio(spark, data_dir)
    apps = distinct_applications(p.t.applications)
    return _bins_table(bn.bin_equal_width(apps, NUMERIC_FEATURES, 10, SPECIAL_VALUES), spark)


def bin_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decile bins of the numeric features of applications before the out-of-time period."""
    p = _portfolio(spark, data_dir)
    train = p.before_oot(distinct_applications(p.t.applications))
    return _bins_table(bn.bin_quantile(train, NUMERIC_FEATURES, 10, SPECIAL_VALUES), spark)


def bin_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile bins (rank error 0.01) of application and bureau numeric features."""
    p = _portfolio(spark, data_dir)
    train = p.before_oot(distinct_applications(p.t.applications))
    app_bins = bn.bin_quantile(train, NUMERIC_FEATURES, 10, SPECIAL_VALUES, exact=False, rank_error=0.001)
    events = p.t.bureau_events.dropDuplicates(["event_id"])
    bureau = bn.bin_quantile(events.select(F.col("amount").alias("bureau_amount"),
                                           F.col("days_late").alias("bureau_days_late")),
                             ["bureau_amount", "bureau_days_late"], 10, {}, exact=False, rank_error=0.001)
    return _bins_table({**app_bins, **bureau}, spark)


def _supervised(spark, data_dir, method, with_direction=False) -> DataFrame:
    p = _portfolio(spark, data_dir)
    bins, extra = bn.supervised_bins(p.training, NUMERIC_FEATURES, "bad", method, SPECIAL_VALUES)
    table = _bins_table(bins, spark)
    if with_direction:
        dirs = spark.createDataFrame([(f, d or "up") for f, d in extra.items()] or [("", "up")],
                                     "feature string, direction string")
        table = table.join(F.broadcast(dirs), "feature", "left")
    return table


def bin_chimerge(spark: SparkSession, data_dir: str) -> DataFrame:
    """ChiMerge bins (at most 6, each at least 5%) of numeric features on labelled training rows."""
    return _supervised(spark, data_dir, "chimerge")


def bin_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy-gain tree bins (at most 6, each at least 5%) on labelled training rows."""
    return _supervised(spark, data_dir, "tree")


def bin_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone bad-rate bins by pool-adjacent-violators from 20-quantile bins."""
    return _supervised(spark, data_dir, "monotonic", with_direction=True)


def bin_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical levels grouped by bad rate into at most five bins, rare levels pooled."""
    p = _portfolio(spark, data_dir)
    bins = bn.bin_categories(p.training, CATEGORICAL_FEATURES, "bad", 5, 0.05)
    rows = []
    for f, b in bins.items():
        for lvl, i in b.levels.items():
            rows.append((f, i, lvl))
        if b.has_missing:
            rows.append((f, -1, None))
    return spark.createDataFrame(rows, "feature string, bin_id int, level string")


def apply_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile bin id of every application and numeric feature (long format)."""
    p = _portfolio(spark, data_dir)
    apps = distinct_applications(p.t.applications)
    bins = bn.bin_quantile(p.before_oot(apps), NUMERIC_FEATURES, 10, SPECIAL_VALUES)
    return bn.apply_bins(apps, bins, keep=["app_id"])


# -- encoding and selection ---------------------------------------------------

def _training_decile_bins(p: Portfolio) -> bn.Bins:
    return bn.bin_quantile(p.training, NUMERIC_FEATURES, 10, SPECIAL_VALUES)


def bin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods, bads, WOE and IV per submission month, feature and decile bin over labelled rows."""
    p = _portfolio(spark, data_dir)
    bins = _training_decile_bins(p)
    rows = p.labelled.withColumn("month", F.trunc("submitted_at", "month"))
    return enc.bin_stats(rows, bins, "bad", by=["month"])


def encode_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training WOE of each numeric feature for every distinct application."""
    p = _portfolio(spark, data_dir)
    bins = _training_decile_bins(p)
    woe = enc.woe_map(enc.bin_stats(p.training, bins, "bad"))
    return enc.encode_woe(p.features, bins, woe, keep=["app_id"])


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold smoothed bad rate of product code and channel (fold = customer_id mod 5)."""
    p = _portfolio(spark, data_dir)
    rows = p.labelled.withColumn("fold", F.pmod(F.col("customer_id"), F.lit(5)))
    return enc.encode_target(rows, ["product_code", "channel"], "bad", "fold", 20.0)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV and rank of every application feature on the labelled training rows."""
    return CardBuilder(_portfolio(spark, data_dir)).iv


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop per feature by missing rate, dominant value and IV."""
    return CardBuilder(_portfolio(spark, data_dir)).screen


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop WOE features correlated above 0.7 with a stronger kept feature."""
    cb = CardBuilder(_portfolio(spark, data_dir))
    return spark.createDataFrame(cb.correlation, "feature string, iv double, keep boolean, dropped_for string, "
                                                 "max_abs_corr double")


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each WOE-encoded numeric feature."""
    cb = CardBuilder(_portfolio(spark, data_dir))
    rows = sel.vif(cb.compressed, MODEL_NUMERIC, weight="_n")
    return spark.createDataFrame(rows, "feature string, vif double")


def fit_logit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic coefficients, standard errors and p-values of the selected WOE features."""
    cb = CardBuilder(_portfolio(spark, data_dir))
    return spark.createDataFrame(cb.fit.table(), "term string, coef double, std_err double, z double, "
                                                 "p_value double, negative boolean, deviance double, n bigint")


def stepwise_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way stepwise AIC selection over all ten WOE features, one row per step."""
    cb = CardBuilder(_portfolio(spark, data_dir))
    log, _ = stepwise(cb.woe_frame(cb.train), ALL_FEATURES, "bad")
    return spark.createDataFrame(log, "step int, action string, feature string, aic double") if log else \
        spark.createDataFrame([], "step int, action string, feature string, aic double")


# -- card and scoring -----------------------------------------------------------

def build_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per bin of every model feature plus the base points row."""
    card = CardBuilder(_portfolio(spark, data_dir)).card
    return card.frame(spark).select("feature", "bin_id", "woe", "coef", "points")


def scored_applications(p: Portfolio, card: PointsCard) -> DataFrame:
    feats = p.features.withColumn("submitted_month", F.trunc("submitted_at", "month"))
    return card.score(feats, keep=["app_id", "submitted_month"])


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, PD and grade of every distinct application with the fitted card."""
    p = _portfolio(spark, data_dir)
    card = CardBuilder(p).card
    return scored_applications(p, card).select("app_id", "submitted_month", "score", "pd", "grade")


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features costing each application most points against their best bin."""
    p = _portfolio(spark, data_dir)
    card = CardBuilder(p).card
    r = card.reasons(p.features, keep=["app_id"], k=3)
    return (r.select("app_id", F.posexplode("reasons").alias("pos", "r"))
            .select("app_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.feature").alias("feature"),
                    F.col("r.loss").alias("loss")))


def infer_rejects_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows plus each pre-2024 decline as a weighted bad and good."""
    p = _portfolio(spark, data_dir)
    card = CardBuilder(p).card
    rejects = p.before_oot(p.features.filter(F.col("decision") == "decline"))
    scored = card.score(rejects, keep=["app_id"])
    return infer_rejects(p.training, scored, odds_factor=2.0)


def return_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return that the ended loans of each risk grade earned after losses, beside their contract rate."""
    p = _portfolio(spark, data_dir)
    grades = scored_applications(p, CardBuilder(p).card)
    return book.return_by_grade(p.t.loans, p.t.installments, p.ledger, grades, p.as_of)


RULE_FEATURES = ["amount", "term_months", "income", "employment_years", "inquiries_6m", "bureau_score", "debt_to_income"]


def mine_decline_rules(spark: SparkSession, data_dir: str, later_from: str = "2023-07-01") -> DataFrame:
    """Decline rules of one or two conditions found on earlier loans, and how they hold on later ones."""
    p = _portfolio(spark, data_dir)
    known = p.labels.where("bad is not null").select("app_id", "bad").join(distinct_applications(p.applications), "app_id")
    rows = known.withColumn("later", ~F.coalesce(F.col("submitted_at") < F.lit(later_from).cast("timestamp_ntz"), F.lit(False)))
    counts, cuts = range_counts(p.materialize(rows.select("bad", "later", *RULE_FEATURES)), RULE_FEATURES, "bad", "later", SPECIAL_VALUES)
    return mine_rules(p.materialize(counts), cuts)


def normalised_applications(p: Portfolio) -> DataFrame:
    return normalised_codes(distinct_applications(p.t.applications))
