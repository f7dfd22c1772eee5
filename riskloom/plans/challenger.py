"""Challenger jobs: fit a machine-learning PD model and compare it with the card.

The challenger sees the application features, missing flags and bureau
look-back features known strictly before submission; it is fitted on the
train part and judged, like the card, on test and out-of-time rows.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import challenger as ch
from riskloom.operators import history as hx
from riskloom.operators import metrics as mt
from riskloom.operators.backtest import in_parallel
from riskloom.operators.explain import explain_rows
from riskloom.operators.prepare import CATEGORICAL_FEATURES
from riskloom.plans.cards import application_estimator
from riskloom.plans.common import Portfolio
from riskloom.plans.application_card import MODEL_NUMERIC
from riskloom.sources.sinks import default_path

LOOKBACK_NUMERIC = ["inq_30", "inq_90", "inq_365", "inq_730", "dlq_30", "dlq_90", "dlq_365", "dlq_730",
                    "max_late_365", "max_late_730", "amt_365", "lenders_365", "days_since_dlq", "ratio_inq"]
CHALLENGER_NUMERIC = MODEL_NUMERIC + ["term_months"] + LOOKBACK_NUMERIC
CARD_MODEL, CHALLENGER_MODEL = "card", "challenger"
EVAL_PARTS = ("test", "oot")


def challenger_rows(p: Portfolio) -> DataFrame:
    """The modelling sample with missing flags and point-in-time bureau features, materialised."""
    sample = p.sample
    lb = hx.lookback_features(sample.select("app_id", "customer_id", "submitted_at"),
                              hx.known_events(p.t.bureau_events))
    rows = sample.join(lb, "app_id", "left")
    rows = ch.with_missing_flags(rows, CHALLENGER_NUMERIC).withColumn("label", F.col("bad").cast("double"))
    # Trees draw their rows by position, so a fixed order makes a rerun give the same model.
    return p.materialize(rows.repartition("app_id").sortWithinPartitions("app_id"))


def _fit(p: Portfolio, rows: DataFrame, kind: str, seed: int = 42):
    train = rows.filter((F.col("part") == "train") & F.col("bad").isNotNull())
    return ch.challenger_pipeline(CHALLENGER_NUMERIC, CATEGORICAL_FEATURES, "label", kind, seed).fit(train)


def fit_challenger(spark: SparkSession, data_dir: str, kind: str = "gbt", seed: int = 42,
                   out_dir: str | None = None) -> DataFrame:
    """PD of every test and out-of-time application from a challenger fitted on the train part.

    Applications without a label get a PD too. The fitted pipeline is saved so the same model
    can score later batches.
    """
    p = Portfolio(spark, data_dir)
    rows = challenger_rows(p)
    model = _fit(p, rows, kind, seed)
    model.write().overwrite().save(default_path(spark, f"challenger_{kind}", out_dir, data_dir))
    held = rows.filter(F.col("part").isin(*EVAL_PARTS))
    return model.transform(held).select("app_id", "part", F.lit(kind).alias("kind"),
                                        ch.predict_pd(model, held).alias("pd"))


def explain_challenger(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Effect of each feature on the PD of every test and out-of-time application, against the labelled train part.

    ``model_dir`` holds boosted trees that :func:`fit_challenger` saved; without one the same
    model is fitted again.
    """
    p = Portfolio(spark, data_dir)
    rows = challenger_rows(p)
    model = PipelineModel.load(model_dir) if model_dir else _fit(p, rows, "gbt")
    return explain_rows(model, rows.filter(F.col("part").isin(*EVAL_PARTS)), rows.filter((F.col("part") == "train") & F.col("bad").isNotNull()))


def challenger_comparison(spark: SparkSession, data_dir: str, kind: str = "gbt", approval: float = 0.7,
                          out_dir: str | None = None) -> DataFrame:
    """Card against challenger on test and out-of-time rows: AUC, KS, Brier and the approval swap.

    Both models are fitted on the train part. Each approves the ``approval`` share of all
    applications of a part that have the lowest PD (app id first on ties), labelled or not;
    ``swap_in`` counts those a model approves and the other declines, ``swap_out`` the reverse.
    AUC, KS and Brier score are over labelled rows. The report is written to the output folder.
    """
    p = Portfolio(spark, data_dir)
    rows = challenger_rows(p)
    card = application_estimator().fit(rows.filter((F.col("part") == "train") & F.col("bad").isNotNull())).card
    model = _fit(p, rows, kind)
    held = rows.filter(F.col("part").isin(*EVAL_PARTS))
    by_card = held.select("app_id", "part", "bad", F.lit(CARD_MODEL).alias("model"),
                          card.pd_expr(card.score_expr()).alias("pd"))
    by_ch = model.transform(held).select("app_id", "part", "bad", F.lit(CHALLENGER_MODEL).alias("model"),
                                         ch.predict_pd(model, held).alias("pd"))
    long = by_card.unionByName(by_ch)
    disc = mt.ks_auc(long, "pd", "bad", ["part", "model"], higher_is_riskier=True).select(
        "part", "model", "n", "bads", "auc", "ks")
    brier = long.groupBy("part", "model").agg(F.count(F.lit(1)).alias("applications"), F.avg((F.col("pd") - F.col("bad")) ** 2).alias("brier"))
    flagged = ch.lowest_share_flag(long, ["part", "model"], "pd", "app_id", approval, "approve")
    per_app = flagged.groupBy("part", "app_id").agg(
        F.max(F.when(F.col("model") == CARD_MODEL, F.col("approve"))).alias("_card"),
        F.max(F.when(F.col("model") == CHALLENGER_MODEL, F.col("approve"))).alias("_ch"))
    swaps = per_app.groupBy("part").agg(
        F.sum((F.col("_card") & ~F.col("_ch")).cast("long")).alias("_card_only"),
        F.sum((~F.col("_card") & F.col("_ch")).cast("long")).alias("_ch_only"))
    cells = spark.createDataFrame([(pt, m) for pt in EVAL_PARTS for m in (CARD_MODEL, CHALLENGER_MODEL)],
                                  "part string, model string")
    is_card = F.col("model") == CARD_MODEL
    report = (cells.join(disc, ["part", "model"], "left").join(brier, ["part", "model"], "left")
              .join(swaps, "part", "left")
              .select("part", "model", F.coalesce(F.col("applications"), F.lit(0)).cast("long").alias("applications"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      F.coalesce(F.col("bads"), F.lit(0)).cast("long").alias("bads"), "auc", "ks", "brier",
                      F.coalesce(F.when(is_card, F.col("_card_only")).otherwise(F.col("_ch_only")), F.lit(0))
                      .cast("long").alias("swap_in"),
                      F.coalesce(F.when(is_card, F.col("_ch_only")).otherwise(F.col("_card_only")), F.lit(0))
                      .cast("long").alias("swap_out")))
    path = os.path.join(default_path(spark, "challenger_comparison", out_dir, data_dir), "report")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


#: The models that are compared fold by fold, and the kind of challenger behind each.
FOLD_MODELS = {"boosted_trees": "gbt", "random_forest": "rf", CARD_MODEL: None}


def challenger_cross_validate(spark: SparkSession, data_dir: str, folds: int = 5, at_once: int = 5) -> DataFrame:
    """AUC of boosted trees, a random forest and the card on the same customer folds.

    All that is fitted for a fold (fills, levels, bins and model) comes from the other folds.
    """
    p = Portfolio(spark, data_dir)
    rows = p.materialize(challenger_rows(p).filter((F.col("part") == "train") & F.col("bad").isNotNull())
                         .withColumn("fold", F.pmod("customer_id", F.lit(folds)).cast("int")))
    return cross_validate_models(rows, FOLD_MODELS, at_once)


def cross_validate_models(rows: DataFrame, models: dict[str, str | None], at_once: int = 5) -> DataFrame:
    """``model, fold, n, bads, auc`` for labelled ``rows`` that carry a ``fold``.

    ``models`` names a kind of challenger for each model, or None for the card. AUC is null if
    the fold or the rest of the rows lack a class.
    """
    spark = rows.sparkSession
    counts = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").cast("long").alias("bads")).collect()
    n, bads = sum(c["n"] for c in counts), sum(c["bads"] for c in counts)
    usable = [c["fold"] for c in counts if 0 < c["bads"] < c["n"] and 0 < bads - c["bads"] < n - c["n"]]

    def predict(name, kind, fold):
        train, held = rows.filter(F.col("fold") != fold), rows.filter(F.col("fold") == fold)
        if kind is None:
            card = application_estimator().fit(train).card
            scored = held.withColumn("pd", card.pd_expr(card.score_expr()))
        else:
            model = ch.challenger_pipeline(CHALLENGER_NUMERIC, CATEGORICAL_FEATURES, "label", kind).fit(train)
            scored = model.transform(held).withColumn("pd", ch.predict_pd(model, held))
        found = mt.ks_auc(scored.select("pd", "bad"), "pd", "bad", higher_is_riskier=True).first()
        return name, fold, float(found["auc"])

    calls = [lambda m=m, k=k, f=f: predict(m, k, f) for m, k in models.items() for f in usable]
    auc = {(m, f): a for m, f, a in in_parallel(spark, calls, at_once)}
    out = [(m, c["fold"], c["n"], c["bads"], auc.get((m, c["fold"]))) for m in models for c in counts]
    return spark.createDataFrame(out, "model string, fold int, n long, bads long, auc double")
