"""Validation and monitoring jobs: discrimination, calibration, cutoffs and drift.

The benchmark score of these reports is the bureau score (higher is safer)
over loans with a 12-month good or bad label; the application card is used
where a report is about the card itself (score shift).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import binning as bn
from riskloom.operators import history as hx
from riskloom.operators import metrics as mt
from riskloom.operators.card import GRADES
from riskloom.operators.prepare import SPECIAL_VALUES
from riskloom.plans.common import Portfolio
from riskloom.plans.application_card import CardBuilder, scored_applications
from riskloom.sources.sinks import default_path, write_partitions

CUTOFFS = list(range(500, 776, 25))


def _scored_labelled(p: Portfolio) -> DataFrame:
    """Labelled applications with a bureau score on record (not null, not 0)."""
    return p.labelled.filter(F.col("bureau_score").isNotNull() & (F.col("bureau_score") != 0))


def bad_good_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS of the bureau score per product and over all products, with the score where it peaks."""
    rows = _scored_labelled(Portfolio(spark, data_dir))
    per = mt.ks_auc(rows, "bureau_score", "bad", ["product_code"])
    tot = mt.ks_auc(rows, "bureau_score", "bad").withColumn("product_code", F.lit("ALL"))
    cols = ["product_code", "n", "bads", "ks", F.col("at_score").cast("int").alias("at_score")]
    return per.select(*cols).unionByName(tot.select(*cols))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC (ties half) and Gini of the bureau score per product and overall."""
    rows = _scored_labelled(Portfolio(spark, data_dir))
    per = mt.ks_auc(rows, "bureau_score", "bad", ["product_code"])
    tot = mt.ks_auc(rows, "bureau_score", "bad").withColumn("product_code", F.lit("ALL"))
    cols = ["product_code", "n", "bads", "auc", "gini"]
    return per.select(*cols).unionByName(tot.select(*cols))


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile gains table of the bureau score with a total row."""
    rows = _scored_labelled(Portfolio(spark, data_dir))
    g = mt.gains_table(rows, "bureau_score", "bad", 10)
    return g.select("band", F.col("lo").cast("int").alias("lo"), F.col("hi").cast("int").alias("hi"), "n", "bads",
                    "goods", "bad_rate", "odds", "lift", "cum_bad_capture")


def cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval, confusion counts, precision, recall and profit at cutoffs 500..775."""
    rows = _scored_labelled(Portfolio(spark, data_dir))
    return mt.cutoff_table(rows, "bureau_score", CUTOFFS, "bad", 1.0, 5.0)


def bureau_pd(score: str = "bureau_score"):
    return F.lit(1.0) / (F.lit(1.0) + F.exp((F.col(score) - F.lit(600.0)) / F.lit(40.0)))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against observed bads per PD decile, with Brier score and Hosmer-Lemeshow."""
    rows = _scored_labelled(Portfolio(spark, data_dir)).withColumn("pd", bureau_pd())
    return mt.calibration_table(rows, "pd", "bad", 10)


def swap_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve/decline cells of the bureau score (>= 620) against it less 15 points per recent inquiry (>= 600)."""
    p = Portfolio(spark, data_dir)
    rows = _scored_labelled(p)
    inquiries = hx.known_events(p.t.bureau_events).filter(F.col("event_type") == "inquiry")
    counts = hx.window_sums(rows.select("app_id", "customer_id", "submitted_at"), inquiries,
                            {"inq": F.lit(1).cast("long")}, (365,)).select("app_id", F.col("inq_365").alias("_inq"))
    j = rows.join(counts, "app_id", "left").fillna(0, ["_inq"])
    old = F.col("bureau_score") >= 620
    new = (F.col("bureau_score") - 15 * F.col("_inq")) >= 600
    return mt.swap_set(j, old, new, "bad")


def base_bins(base: DataFrame, features: list[str]) -> bn.Bins:
    """Exact decile bins fitted on the base population."""
    return bn.bin_quantile(base, features, 10, SPECIAL_VALUES)


def psi_report(rows: DataFrame, bins: bn.Bins, base_filter, month_filter, floor: float = 0.0001) -> DataFrame:
    """PSI per month, feature and bin against the base rows, plus a total row (bin_id null) per month."""
    binned = bn.apply_bins(rows.withColumn("month", F.trunc("submitted_at", "month")), bins, keep=["month", "submitted_at"])
    base = binned.filter(base_filter)
    base_sh = {(r["feature"], r["bin_id"]): r["share"] for r in mt.shares(base, ["bin_id"], ["feature"]).collect()}
    cur = mt.shares(binned.filter(month_filter), ["bin_id"], ["month", "feature"])
    terms = mt.psi_terms(base_sh, cur, ["feature", "bin_id"], ["month"], floor)
    total = terms.groupBy("month", "feature").agg(
        F.lit(None).cast("int").alias("bin_id"), F.sum("base_share").alias("base_share"),
        F.sum("share").alias("share"), F.sum("psi").alias("psi"))
    return terms.select("month", "feature", F.col("bin_id").cast("int").alias("bin_id"), "base_share", "share", "psi") \
        .unionByName(total.select("month", "feature", "bin_id", "base_share", "share", "psi"))


def _year(col: str, y: int):
    return F.year(col) == y


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly PSI from 2023 of inquiries, bureau score and amount against the 2022 population."""
    p = Portfolio(spark, data_dir)
    apps = p.features
    feats = ["inquiries_6m", "bureau_score", "amount"]
    bins = base_bins(apps.filter(_year("submitted_at", 2022)), feats)
    return psi_report(apps, bins, _year("submitted_at", 2022), F.col("month") >= F.lit("2023-01-01").cast("date"))


def score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in mean score per month against 2022, split into feature contributions."""
    p = Portfolio(spark, data_dir)
    card = CardBuilder(p).card
    apps = p.features.withColumn("month", F.trunc("submitted_at", "month"))
    scored = apps.select("month", F.year("submitted_at").alias("_y"), card.score_expr().alias("score"),
                         *[card.bins[f].expr().alias(f"bin_{f}") for f in card.features])
    # The mean points of a feature are its bin shares times the bins' points.
    means = [F.avg("score").alias("_total")]
    for f in card.features:
        points = F.lit(0.0)
        for b, v in card.bin_points(f).items():
            points = F.when(F.col(f"bin_{f}") == b, float(v)).otherwise(points)
        means.append(F.avg(points).alias(f))
    base = scored.filter(F.col("_y") == 2022).agg(*means).first().asDict()
    months = scored.filter(F.col("month") >= F.lit("2023-01-01").cast("date")).groupBy("month").agg(*means)
    shifts = [F.struct(F.lit(f).alias("feature"), (F.col(f) - F.lit(v).cast("double")).alias("shift")) for f, v in base.items()]
    return months.select("month", F.inline(F.array(*shifts)))


def score_band_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of applications per risk grade from 2023, against 2022, with PSI terms and a total."""
    p = Portfolio(spark, data_dir)
    return grade_stability(scored_applications(p, CardBuilder(p).card), 2022)


def grade_stability(scored: DataFrame, base_year: int, floor: float = 0.0001) -> DataFrame:
    """Shares of ``scored (submitted_month, grade)`` per month after ``base_year`` and grade, against that year.

    Grades without applications have rows too. ``psi`` compares the shares, each at least
    ``floor``; the row ``_total`` of a month adds its terms up.
    """
    grades = [g for g, _ in GRADES] + ["E"]
    counts = [F.sum((F.col("grade") == g).cast("long")).alias(g) for g in grades]
    base = scored.filter(F.year("submitted_month") == base_year).agg(*counts, F.count(F.lit(1)).alias("n")).first()
    months = scored.filter(F.year("submitted_month") > base_year).groupBy(F.col("submitted_month").alias("month")).agg(*counts, F.count(F.lit(1)).alias("_all"))
    rows = []
    for g in grades:
        e, a = (base[g] or 0) / max(base["n"], 1), F.col(g) / F.col("_all")
        e_floor, a_floor = F.lit(max(e, floor)), F.greatest(a, F.lit(floor))
        rows.append(F.struct(F.lit(g).alias("grade"), F.col(g).alias("n"), F.lit(e).alias("base_share"), a.alias("share"),
                             ((a_floor - e_floor) * F.log(a_floor / e_floor)).alias("psi")))
    terms = months.select("month", "_all", F.array(*rows).alias("_rows"))
    total = F.struct(F.lit("_total").alias("grade"), F.col("_all").alias("n"), F.lit(1.0).alias("base_share"), F.lit(1.0).alias("share"),
                     F.reduce("_rows", F.lit(0.0), lambda s, r: s + r["psi"]).alias("psi"))
    return terms.select("month", F.inline(F.concat("_rows", F.array(total))))


def monitoring_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per submission month: volume, approvals, mean bureau score, PSI against 2022 and, where labelled, AUC and KS."""
    p = Portfolio(spark, data_dir)
    apps = p.features.withColumn("month", F.trunc("submitted_at", "month"))
    vol = apps.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("decision") == "approve", 1).otherwise(0)).cast("long")
        .alias("approved"),
        F.avg(F.when(F.col("bureau_score") != 0, F.col("bureau_score"))).alias("mean_bureau_score"))
    bins = base_bins(apps.filter(_year("submitted_at", 2022)), ["bureau_score"])
    drift = psi_report(apps, bins, _year("submitted_at", 2022), F.lit(True))
    drift = drift.filter(F.col("bin_id").isNull()).select("month", "psi")
    lab = p.labelled.withColumn("month", F.trunc("submitted_at", "month"))
    perf = lab.groupBy("month").agg(F.count(F.lit(1)).alias("labelled"), F.avg("bad").alias("bad_rate"))
    disc = mt.ks_auc(lab.filter(F.col("bureau_score").isNotNull() & (F.col("bureau_score") != 0)),
                     "bureau_score", "bad", ["month"]).select("month", "auc", "ks")
    rep = (vol.join(drift, "month", "left").join(perf, "month", "left").join(disc, "month", "left")
           .select("month", "n", "approved", (F.col("approved") / F.col("n")).alias("approval_rate"),
                   "mean_bureau_score", "psi", F.coalesce(F.col("labelled"), F.lit(0)).cast("long").alias("labelled"),
                   "bad_rate", "auc", "ks"))
    path = default_path(spark, "monitoring_report", out_dir, data_dir)
    write_partitions(rep, path, ["month"])
    return spark.read.parquet(path).select("month", "n", "approved", "approval_rate", "mean_bureau_score", "psi",
                                           "labelled", "bad_rate", "auc", "ks")
