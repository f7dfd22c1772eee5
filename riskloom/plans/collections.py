"""Collections jobs over the repayment tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt
import os

from riskloom.functions.ranks import rank_all
from riskloom.operators import book
from riskloom.operators import contacts as ct
from riskloom.operators import delinquency as dq
from riskloom.operators import early_warning as ew
from riskloom.operators import tables as mt
from riskloom.operators.autocard import LOG_SCHEMA, CardEstimator
from riskloom.operators.ledger import settle_installments
from riskloom.operators.card import read_card, store_card
from riskloom.operators.prepare import SPECIAL_VALUES
from riskloom.plans.common import AS_OF, Portfolio
from riskloom.sources.sinks import default_path, exists, upsert, write_partitions


def delinquency_snapshots(spark: SparkSession, data_dir: str, as_of: str = AS_OF, max_mob: int | None = 36) -> DataFrame:
    """Loan-by-month-end panel of DPD, bucket, overdue amount and balance."""
    p = Portfolio(spark, data_dir, as_of)
    snaps = dq.delinquency_snapshots(p.t.loans, p.t.installments, p.ledger, as_of, max_mob)
    return snaps.select(*dq.SNAPSHOT_COLUMNS)


def label_performance(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Good, bad, indeterminate or immature label per loan from its first 12 months."""
    return Portfolio(spark, data_dir, as_of).labels


def allocate_payments(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Paid date of every installment by oldest-first settlement as of a day."""
    p = Portfolio(spark, data_dir, as_of)
    return settle_installments(p.t.installments, p.ledger, as_of)


def roll_rates(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Month-to-month bucket transitions by count and balance."""
    p = Portfolio(spark, data_dir, as_of)
    return dq.roll_rates(dq.delinquency_snapshots(p.t.loans, p.t.installments, p.ledger, as_of, 36))


def vintage(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Ever-30/60/90 shares by opening month, product and MOB."""
    p = Portfolio(spark, data_dir, as_of)
    return dq.vintage(dq.delinquency_snapshots(p.t.loans, p.t.installments, p.ledger, as_of, 36))


def behaviour_features(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Trailing delinquency behaviour per loan and month end."""
    p = Portfolio(spark, data_dir, as_of)
    return dq.behaviour_features(dq.delinquency_snapshots(p.t.loans, p.t.installments, p.ledger, as_of, 36))


def collection_labels(spark: SparkSession, data_dir: str, as_of: str = AS_OF, horizon: int = 3) -> DataFrame:
    """Three-month outcome of every overdue month-end snapshot."""
    p = Portfolio(spark, data_dir, as_of)
    snaps = dq.delinquency_snapshots(p.t.loans, p.t.installments, p.ledger, as_of, None)
    return dq.collection_labels(snaps, horizon)


def recovery_curve(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Share of overdue amounts paid back within 30, 60, 90 and 180 days, by due month."""
    p = Portfolio(spark, data_dir, as_of)
    return dq.recovery_curve(settle_installments(p.t.installments, p.ledger, as_of), as_of)


def collection_queue(spark: SparkSession, data_dir: str, as_of: str = AS_OF, capacity: int = 500) -> DataFrame:
    """Top overdue loans per bucket queue by expected loss on the working day."""
    p = Portfolio(spark, data_dir, as_of)
    pos = dq.positions_at(p.t.loans, p.t.installments, p.ledger, as_of)
    return dq.collection_queue(pos, capacity)


def portfolio_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Month-end book per product: loans, balances and bucket mix."""
    p = Portfolio(spark, data_dir, as_of)
    snaps = dq.delinquency_snapshots(p.t.loans, p.t.installments, p.ledger, as_of, None)
    return dq.portfolio_summary(snaps)


def _all_snapshots(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    p = Portfolio(spark, data_dir, as_of)
    return dq.delinquency_snapshots(p.t.loans, p.t.installments, p.ledger, as_of, None)


def cure_rate_by_queue(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Share of the accounts in each bucket queue that cure within one and three months."""
    return book.cure_rates(_all_snapshots(spark, data_dir, as_of), as_of)


def loss_given_default(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Unpaid share of each defaulted loan's balance a year after default."""
    return book.loss_given_default(_all_snapshots(spark, data_dir, as_of))


def forecast_loan_book(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Balance per delinquency bucket over the next twelve months."""
    return book.forecast_balances(_all_snapshots(spark, data_dir, as_of), as_of)


def promise_kept_rate(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per agent and month: promises to pay, how many were kept and the cents promised and paid."""
    p = Portfolio(spark, data_dir, as_of)
    return ct.promise_kept_rate(ct.promise_outcomes(p.t.collection_actions, p.ledger, as_of))


def contact_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action type and outcome: share of contacts followed by a payment within seven days."""
    p = Portfolio(spark, data_dir)
    return ct.contact_effectiveness(p.t.collection_actions, p.ledger, 7)


def contact_uplift(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How much more often contacted overdue accounts cure than untouched ones of the same month end and bucket."""
    p = Portfolio(spark, data_dir, as_of)
    return ct.contact_uplift(_all_snapshots(spark, data_dir, as_of), p.t.collection_actions, p.ledger, as_of)


SAMPLE_FEATURES = ["dpd", "worst_dpd_6", "months_late_6", "late_streak", "balance_ratio", "actions_30",
                   "promises_30", "broken_promises"]


def overdue_accounts(p: Portfolio, horizon: int = 3, months: tuple[str, str] | None = None) -> DataFrame:
    """Every snapshot with 1-90 DPD, its behaviour and contact features and what became of it.

    Features use only what was known at the snapshot day. ``months`` limits the
    snapshots to an inclusive range of days.
    """
    snaps = dq.delinquency_snapshots(p.t.loans, p.t.installments, p.ledger, p.as_of, None)
    # Behaviour and outcome come from windows over the same per-loan order.
    beh = dq.behaviour_features(snaps.withColumn("dpd_now", F.col("dpd")).withColumn("balance_now", F.col("balance_cents")),
                                keep=("dpd_now", "balance_now", "bucket"))
    lab = dq.collection_labels(beh.withColumnRenamed("dpd_now", "dpd").withColumn("days", F.col("dpd")), horizon,
                               keep=("days", "balance_now", "worst_dpd_6", "months_late_6", "late_streak", "balance_ratio"))
    rows = lab.filter(F.col("days").between(1, 90))
    if months is not None:
        rows = rows.filter(F.col("snapshot_date").between(*[F.lit(day).cast("date") for day in months]))
    promises = ct.promise_outcomes(p.t.collection_actions, p.ledger)
    contacts = ct.contact_features(rows.select("loan_id", "snapshot_date"), p.t.collection_actions, promises, 30)
    out = rows.join(contacts, ["loan_id", "snapshot_date"], "left")
    return out.select(
        "loan_id", "snapshot_date", F.col("days").cast("int").alias("dpd"), "worst_dpd_6", "months_late_6",
        "late_streak", "balance_ratio",
        F.coalesce(F.col("actions_30"), F.lit(0)).cast("long").alias("actions_30"),
        F.coalesce(F.col("promises_30"), F.lit(0)).cast("long").alias("promises_30"),
        F.coalesce(F.col("broken_promises"), F.lit(0)).cast("long").alias("broken_promises"),
        "bucket", F.col("balance_now").alias("balance_cents"), "outcome", "observed")


def collections_sample_frame(p: Portfolio, horizon: int = 3) -> DataFrame:
    """Overdue accounts whose outcome is observed.

    ``target`` is 1 unless the account cured ``horizon`` months later;
    ``part`` splits by loan (``loan_id mod 10 < 7`` trains), so every
    snapshot of a loan lies in one part.
    """
    return overdue_accounts(p, horizon).filter("observed").select(
        "loan_id", "snapshot_date", *SAMPLE_FEATURES,
        F.when(F.col("outcome") == "cured", 0).otherwise(1).cast("int").alias("target"),
        F.when(F.pmod(F.col("loan_id"), F.lit(10)) < 7, "train").otherwise("test").alias("part"))


def collection_sample(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write and return the collections modelling sample."""
    p = Portfolio(spark, data_dir, as_of)
    path = default_path(spark, "collection_sample", out_dir, data_dir)
    collections_sample_frame(p).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_collection_card(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Fit a card ranking overdue accounts by chance to cure; score the test snapshots.

    The sample is written, the card is fitted on the train loans (target 1 =
    not cured, so a higher score is likelier to cure) and saved with its
    decision log.
    """
    p = Portfolio(spark, data_dir, as_of)
    root = default_path(spark, "collection_card", out_dir, data_dir)
    # The scores are read from the checkpoint: a later run replaces the written sample.
    sample = p.materialize(collections_sample_frame(p))
    sample.write.mode("overwrite").parquet(os.path.join(root, "sample"))
    model = CardEstimator(labelCol="target", numericCols=SAMPLE_FEATURES, maxBins=10).fit(
        sample.filter(F.col("part") == "train"))
    store_card(model.card, spark, os.path.join(root, "card"))
    spark.createDataFrame(model.log or [], LOG_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(root, "decisions"))
    card = model.card
    return sample.filter(F.col("part") == "test").select(
        "loan_id", "snapshot_date", card.score_expr().alias("score")) \
        .withColumn("pd", card.pd_expr(F.col("score")))


def fit_behaviour_card(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Fit and save a card that warns which accounts in good standing will be over 60 days late within six months.

    It learns from the month ends of the train loans whose six months are over, by
    repayment behaviour, loan terms and application. Returns every month end with a balance
    and nothing overdue, its outcome where known, score (higher is safer) and PD.
    """
    p = Portfolio(spark, data_dir, as_of)
    rows = ew.with_origin(ew.accounts_in_good_standing(_all_snapshots(spark, data_dir, as_of), as_of), p.t.loans, p.applications)
    part = F.when(F.pmod(F.col("loan_id"), F.lit(10)) < 7, "train").otherwise("test")
    rows = p.materialize(rows.withColumn("part", part))
    # Most accounts were never late, so a feature may hold one value in nearly all rows.
    model = CardEstimator(labelCol="target", numericCols=ew.BEHAVIOUR + ew.TERMS + ew.APPLICATION, categoricalCols=ew.LEVELS,
                          specialValues={k: [float(v) for v in vs] for k, vs in SPECIAL_VALUES.items()},
                          maxBins=8, maxTop=0.995, maxMissing=0.99).fit(rows.filter("part = 'train' and target is not null"))
    root = default_path(spark, "behaviour_card", out_dir, data_dir)
    store_card(model.card, spark, os.path.join(root, "card"))
    spark.createDataFrame(model.log or [], LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "decisions"))
    scored = rows.select("loan_id", "snapshot_date", "part", "target", model.card.score_expr().alias("score"))
    return scored.withColumn("pd", model.card.pd_expr(F.col("score")))


def score_overdue_accounts(spark: SparkSession, data_dir: str, as_of: str = AS_OF, card_dir: str | None = None,
                           out_dir: str | None = None, months: tuple[str, str] | None = None) -> DataFrame:
    """Month-end job: score all accounts with 1-90 DPD by a saved card and rank each bucket's queue.

    ``card_dir`` holds a card that :func:`fit_collection_card` saved; without one the card of
    this data folder is taken. If that job has not finished yet, a card is fitted in a folder of
    its own, so that both jobs can run at the same time. ``priority`` is the
    chance of not curing times the balance, and ``rank`` numbers every account of a month and
    bucket by it, the loan id deciding ties. The scores are written by month; a run over some
    ``months`` (first and last day) replaces those alone. Returns the months scored.
    """
    p = Portfolio(spark, data_dir, as_of)
    if card_dir is None:
        saved, own = [default_path(spark, name, None, data_dir) for name in ("collection_card", "overdue_card")]
        root = saved if exists(spark, os.path.join(saved, "card")) else own
        card_dir = os.path.join(root, "card")
        if not exists(spark, card_dir):
            fit_collection_card(spark, data_dir, as_of, own)
    card = read_card(spark, card_dir)
    scored = overdue_accounts(p, months=months).select("loan_id", "snapshot_date", "bucket", "balance_cents", card.score_expr().alias("score"))
    scored = scored.withColumn("pd", card.pd_expr(F.col("score"))).withColumn("priority", F.col("pd") * F.col("balance_cents"))
    ranked = rank_all(scored, ["snapshot_date", "bucket"], [F.desc("priority"), F.asc("loan_id")])
    path = default_path(spark, "overdue_scores", out_dir, data_dir)
    write_partitions(ranked, path, ["snapshot_date"])
    table = spark.read.schema(ranked.schema).parquet(path).select(*ranked.columns)
    return table if months is None else table.filter(F.col("snapshot_date").between(*[F.lit(day).cast("date") for day in months]))


def snapshot_table_job(spark: SparkSession, data_dir: str, first: str = "2022-01-31", last: str = AS_OF,
                       grace_days: int = 5, out_dir: str | None = None) -> DataFrame:
    """Run the monthly snapshot-table job for every month end from ``first`` to ``last``, in order.

    Each run sees payments received by its month end plus ``grace_days``,
    writes that month and restates earlier months changed by late payments.
    Returns the table after the last run.
    """
    p = Portfolio(spark, data_dir)
    path = default_path(spark, "snapshot_table", out_dir, data_dir)
    payments = p.materialize(mt.first_arrivals(p.t.payments))
    prev = None
    for m in mt.month_ends(dt.date.fromisoformat(first), dt.date.fromisoformat(last)):
        mt.snapshot_month_run(p.t.loans, p.t.installments, payments, m, path, grace_days, prev, unique=True)
        prev = m
    return spark.read.parquet(path).select(*dq.SNAPSHOT_COLUMNS)


def upsert_loan_status(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Merge the loan state at ``as_of`` into the loan master table (update changed loans, insert new ones)."""
    p = Portfolio(spark, data_dir, as_of)
    path = default_path(spark, "loan_master", out_dir, data_dir)
    status = mt.loan_status(p.t.loans, p.t.installments, p.t.payments, as_of) \
        .withColumn("loan_bucket", F.pmod(F.col("loan_id"), F.lit(64)).cast("int"))
    changed = mt.changed_rows(status, path, "loan_bucket")
    if changed.count():
        upsert(changed, path, ["loan_id"], "loan_bucket")
    return spark.read.parquet(path).select("loan_id", "customer_id", "paid_cents", "outstanding_cents", "dpd",
                                           "state", "last_change")
