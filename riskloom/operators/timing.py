"""By when a loan defaults: a monthly hazard learnt from finished and unfinished loans alike.

A loan counts in every month in which it was observed and had not defaulted yet. Young
loans therefore teach what their few months show and nothing about later ones. The
monthly odds are a points card's odds, which tell loans apart, times the odds of the
month on book, which all loans share.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.card import PointsCard
from riskloom.operators.logit import compress, fit_compressed


def months_observed(snaps: DataFrame, last_month: int = 24, default_dpd: int = 90, keep=()) -> DataFrame:
    """``months`` each loan was at risk, from month 0 to ``last_month`` on book, and whether it ended in default.

    The month of default is the first month end with more than ``default_dpd`` days past
    due. A repaid loan stays at risk and never defaults. ``keep`` are further columns of the loan.
    """
    seen = snaps.filter(F.col("mob") <= last_month).groupBy("loan_id", *keep).agg(
        F.min(F.when(F.col("dpd") > default_dpd, F.col("mob"))).alias("_default"), F.max("mob").alias("_last"))
    return seen.select("loan_id", *keep, (F.coalesce("_default", "_last") + 1).cast("int").alias("months"),
                       F.col("_default").isNotNull().alias("defaulted"))


def loan_months(loans: DataFrame, y: str = "default", weight: str = "weight") -> DataFrame:
    """Each loan's months without default as one weighted row, and its month of default as another."""
    event = F.col("defaulted").cast("int")
    kinds = F.array(F.struct(F.lit(0).alias(y), (F.col("months") - event).cast("double").alias(weight)),
                    F.struct(F.lit(1).alias(y), event.cast("double").alias(weight)))
    return loans.select("*", F.explode(kinds).alias("_kind")).select(*loans.columns, "_kind.*").filter(F.col(weight) > 0)


@dataclass
class DefaultTiming:
    """Log-odds of default in each month on book for a loan of average risk, and the weight of the card's log-odds."""

    card: PointsCard
    monthly: list[float]
    slope: float

    def pd_by(self, month: int, risk: Column) -> Column:
        """Probability of default at or before ``month``; never falls from one month to the next."""
        odds = F.array(*[F.lit(math.exp(m)) for m in self.monthly[:month + 1]])
        factor = F.exp(F.lit(self.slope) * risk)
        survived = F.aggregate(odds, F.lit(0.0), lambda total, o: total + F.log1p(o * factor))
        return -F.expm1(-survived)

    def risk(self) -> Column:
        return card_log_odds(self.card)


def card_log_odds(card: PointsCard) -> Column:
    return (F.lit(card.scaling.offset) - card.score_expr()) / F.lit(card.scaling.factor)


def fit_timing(loans: DataFrame, card: PointsCard, last_month: int = 24) -> DefaultTiming:
    """Fit the monthly odds of default on ``loans`` (the card's features, ``months``, ``defaulted``).

    Loans are counted by card odds, months and outcome before they are spread over their
    months, so the work follows the number of different scores. A month without defaults
    gets the odds of one loan's share of the average month.
    """
    groups = loans.groupBy(card_log_odds(card).alias("risk"), "months", "defaulted").agg(F.count(F.lit(1)).cast("double").alias("loans"))
    spread = groups.select("risk", "loans", F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("month"), "months", "defaulted")
    rows = spread.select("risk", "month", "loans", (F.col("defaulted") & (F.col("month") == F.col("months") - 1)).cast("int").alias("default"))
    table = {r["month"]: (r["n"], r["bad"]) for r in rows.groupBy("month").agg(
        F.sum("loans").alias("n"), F.sum(F.col("loans") * F.col("default")).alias("bad")).collect()}
    average = sum(bad for _, bad in table.values()) / max(1.0, sum(n for n, _ in table.values()))
    shares = [(table.get(m, (0, 0))[1] + average) / (table.get(m, (0, 0))[0] + 1) for m in range(last_month + 1)]
    month_odds = [math.log(s / (1 - s)) for s in shares]
    by_month = F.element_at(F.array(*[F.lit(o) for o in month_odds]), F.col("month") + 1)
    terms = ["month_odds", "risk"] if card.features else ["month_odds"]
    counted = compress(rows.withColumn("month_odds", by_month), terms, "default", "loans").persist()
    try:
        fit = fit_compressed(counted, terms, "default")
    finally:
        counted.unpersist()
    weights = fit.coefficients()
    return DefaultTiming(card, [fit.intercept + weights["month_odds"] * o for o in month_odds], weights.get("risk", 0.0))
