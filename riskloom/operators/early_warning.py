"""Which accounts in good standing fall seriously behind: outcomes and inputs per month end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clean import finite
from riskloom.operators.delinquency import behaviour_features
from riskloom.operators.ledger import as_date
from riskloom.operators.prepare import distinct_applications, normalised_codes

BEHAVIOUR = ["mob", "worst_dpd_3", "worst_dpd_6", "worst_dpd_12", "months_late_6", "months_since_late", "balance_ratio"]
TERMS = ["annual_rate", "loan_term", "principal_cents", "unpaid_share"]
APPLICATION = ["income", "employment_years", "inquiries_6m", "bureau_score", "debt_to_income"]
LEVELS = ["product_code", "housing", "channel"]


def accounts_in_good_standing(snaps: DataFrame, as_of, horizon: int = 6, serious_dpd: int = 60) -> DataFrame:
    """Month ends with a balance and nothing overdue, their behaviour so far and what followed.

    ``target`` is 1 if the loan is over ``serious_dpd`` days past due at any of its next
    ``horizon`` month ends, else 0, and null while the last of them is after ``as_of``.
    Behaviour and outcome are windows over the same order of a loan's month ends, so they
    share one shuffle.
    """
    ahead = Window.partitionBy("loan_id").orderBy("mob").rowsBetween(1, horizon)
    complete = F.last_day(F.add_months(F.trunc("snapshot_date", "month"), horizon)) <= as_date(as_of)
    fell = F.coalesce(F.max("dpd").over(ahead) > serious_dpd, F.lit(False))
    rows = snaps.select("*", F.when(complete, fell.cast("int")).alias("target"), F.col("dpd").alias("dpd_now"), F.col("balance_cents").alias("balance_now"))
    known = behaviour_features(rows, keep=("target", "dpd_now", "balance_now"))
    return known.filter("dpd_now = 0 and balance_now > 0").select("loan_id", "snapshot_date", *BEHAVIOUR, F.col("balance_now").alias("balance_cents"), "target")


def with_origin(rows: DataFrame, loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Add each loan's terms and what its application said; columns that later events change stay out."""
    terms = loans.select("loan_id", "app_id", "annual_rate", F.col("term_months").alias("loan_term"), "principal_cents")
    filed = normalised_codes(distinct_applications(applications)).select(
        "app_id", "product_code", "housing", "channel", *[finite(c).alias(c) for c in APPLICATION])
    origin = terms.join(filed, "app_id", "left").drop("app_id")
    unpaid = F.when(F.col("principal_cents") > 0, F.col("balance_cents") / F.col("principal_cents"))
    return rows.join(origin, "loan_id", "left").withColumn("unpaid_share", unpaid)
