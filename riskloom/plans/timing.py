"""When applicants would default if their loans were booked."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.card import store_card
from riskloom.operators.delinquency import delinquency_snapshots
from riskloom.operators.timing import fit_timing, loan_months, months_observed
from riskloom.plans.cards import application_estimator
from riskloom.plans.common import AS_OF, Portfolio
from riskloom.sources.sinks import default_path

BY_MONTHS = (6, 12, 18, 24)


def fit_default_timing(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Probability that each applicant defaults within 6, 12, 18 and 24 months on book.

    Learns from the months that booked loans were observed, young loans included, leaving
    out all loans of customers in the test part. The card behind it is saved.
    """
    p = Portfolio(spark, data_dir, as_of)
    snaps = delinquency_snapshots(p.t.loans, p.t.installments, p.ledger, as_of, None, keep=("app_id",))
    seen = months_observed(snaps, max(BY_MONTHS), keep=("app_id",)).drop("loan_id")
    tested = p.sample.filter("part = 'test'").select("customer_id").distinct()
    learn = p.materialize(p.sample.join(tested, "customer_id", "left_anti").join(seen, "app_id"))
    card = application_estimator(labelCol="default", weightCol="weight").fit(loan_months(learn)).card
    store_card(card, spark, os.path.join(default_path(spark, "default_timing", out_dir, data_dir), "card"))
    timing = fit_timing(learn, card, max(BY_MONTHS))
    rows = p.sample.select("app_id", "part", timing.risk().alias("risk"))
    return rows.select("app_id", "part", *[timing.pd_by(m, F.col("risk")).alias(f"pd_{m}") for m in BY_MONTHS])
