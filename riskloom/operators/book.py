"""The loan book ahead: cure rates of queues, losses after default and balance forecasts.

All reports read the month-end panel of loans. It is partitioned by loan, so the windows
below add no shuffle, and only the few cells of each report are aggregated across loans.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ledger import as_date, last_month_end

BUCKETS = range(5)


def cure_rates(snaps: DataFrame, as_of, months: tuple[int, ...] = (1, 3)) -> DataFrame:
    """Share of overdue accounts that are current at one of the next month ends.

    One row per month end and bucket, and one per bucket over all months (``snapshot_date``
    null): ``accounts`` and ``cured_<n>`` for each n of ``months``. Accounts whose n-th month
    end lies after ``as_of`` do not count towards ``cured_<n>``; it is null if none is left.
    """
    last = F.lit(last_month_end(as_of)).cast("date")
    by_loan = Window.partitionBy("loan_id").orderBy("mob")
    followed = snaps.select("snapshot_date", "bucket", "dpd", *[F.min("dpd").over(by_loan.rangeBetween(1, n)).alias(f"_least_{n}") for n in months])
    overdue = followed.where("dpd > 0")
    seen = {n: F.last_day(F.add_months(F.trunc("snapshot_date", "month"), n)) <= last for n in months}
    cured = [F.avg(F.when(seen[n], (F.col(f"_least_{n}") == 0).cast("double"))).alias(f"cured_{n}") for n in months]
    dated, every = [F.col("snapshot_date"), F.col("bucket")], [F.col("bucket")]
    return overdue.groupingSets([dated, every], "snapshot_date", "bucket").agg(F.count(F.lit(1)).alias("accounts"), *cured)


def loss_given_default(snaps: DataFrame, months: int = 12, default_dpd: int = 90) -> DataFrame:
    """What is left of a loan's balance ``months`` month ends after it first passed ``default_dpd`` days.

    One row per defaulted loan: ``product_code, default_date, exposure_cents, recovered_cents,
    lgd``. The last two are null while the later month end is not observed, ``lgd`` also for
    an exposure of 0.
    """
    defaulted = F.min(F.when(F.col("dpd") > default_dpd, F.col("mob"))).over(Window.partitionBy("loan_id"))
    since = (F.col("mob") - F.col("_default")).alias("_since")
    ends = snaps.withColumn("_default", defaulted).select("loan_id", "product_code", "snapshot_date", "balance_cents", since).where(F.col("_since").isin(0, months))
    at = lambda month, column: F.max(F.when(F.col("_since") == month, F.col(column)))
    loans = ends.groupBy("loan_id", "product_code").agg(
        at(0, "snapshot_date").alias("default_date"), at(0, "balance_cents").alias("exposure_cents"), at(months, "balance_cents").alias("_left"))
    recovered = F.col("exposure_cents") - F.col("_left")
    return loans.select("loan_id", "product_code", "default_date", "exposure_cents", recovered.alias("recovered_cents"),
                        (1 - F.try_divide(recovered, F.col("exposure_cents"))).alias("lgd"))


def _month_end(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month + months
    return dt.date(index // 12, index % 12 + 1, 1) - dt.timedelta(days=1)


def forecast_balances(snaps: DataFrame, as_of, months: int = 12, learn_months: int = 12) -> DataFrame:
    """Balance per delinquency bucket for the next ``months`` month ends, from recent roll rates.

    The rate from bucket i to j is the later balance of accounts that went from i to j between
    two month ends, divided by the earlier balance of all accounts in i; repayment makes the
    book shrink. Rates come from pairs whose later month end is one of the last
    ``learn_months``. A bucket without such balance keeps what it holds. No new loans join.

    Only the 5 by 5 cells of the transition table leave the executors. Returns ``horizon`` (0
    is today's book), ``month_end, bucket, balance, share``.
    """
    last = last_month_end(as_of)
    by_loan = Window.partitionBy("loan_id").orderBy("mob")
    earlier = lambda column: F.when(F.lag("mob").over(by_loan) == F.col("mob") - 1, F.lag(column).over(by_loan))
    pairs = snaps.select("snapshot_date", "bucket", "balance_cents", earlier("bucket").alias("_from"), earlier("balance_cents").alias("_before"))
    today = F.when(F.col("snapshot_date") == as_date(last), F.col("balance_cents"))
    cells = pairs.where(F.col("snapshot_date") > as_date(_month_end(last, -learn_months))).groupBy("_from", "bucket").agg(
        F.sum("balance_cents").alias("after"), F.sum("_before").alias("before"), F.sum(today).alias("today")).collect()

    balance = [float(sum(c["today"] or 0 for c in cells if c["bucket"] == b)) for b in BUCKETS]
    rates = [[float(i == j) for j in BUCKETS] for i in BUCKETS]
    for i in BUCKETS:
        own = [c for c in cells if c["_from"] == i]
        before = sum(c["before"] for c in own)
        if before:
            rates[i] = [sum(c["after"] for c in own if c["bucket"] == j) / before for j in BUCKETS]
    rows = []
    for horizon in range(months + 1):
        total = sum(balance)
        rows += [(horizon, _month_end(last, horizon), b, balance[b], balance[b] / total if total else None) for b in BUCKETS]
        balance = [sum(balance[i] * rates[i][j] for i in BUCKETS) for j in BUCKETS]
    return snaps.sparkSession.createDataFrame(rows, "horizon int, month_end date, bucket int, balance double, share double")


def yearly_rate(lent: float, days: np.ndarray, paid: np.ndarray) -> float | None:
    """The rate r > -1 nearest 0 at which the payments, each worth (1 + r)^(-days / 365), equal ``lent``; None without one."""
    if not len(days):
        return None
    # Steps in log(1 + r): even around 0, then ever longer, as far as no power overflows.
    far = 600 / max(1.0, np.abs(days).max() / 365)
    steps = np.concatenate([np.arange(0, min(3, far), 0.002), np.geomspace(3, far, 4000) if far > 3 else []])
    x = np.unique(np.concatenate([-steps, steps]))

    def gap(at):
        return np.exp(np.multiply.outer(at, -days / 365)) @ paid - lent

    signs = np.sign(np.concatenate([gap(part) for part in np.array_split(x, 64)]))
    roots = list(x[signs == 0])
    for i in np.flatnonzero(signs[1:] * signs[:-1] < 0):
        low, high = x[i], x[i + 1]
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if np.sign(gap(middle)) == signs[i] else (low, middle)
        roots.append((low + high) / 2)
    rates = [float(r) for r in np.expm1(roots) if r > -1]
    return min(rates, key=abs, default=None)


def return_by_grade(loans: DataFrame, installments: DataFrame, ledger: DataFrame, grades: DataFrame, as_of) -> DataFrame:
    """Yearly return after losses of the loans whose last due date has passed, by risk grade.

    ``grades (app_id, grade)`` has one row per application. One row per grade and one named
    ``_all``, which also has the loans without a grade: ``loans, lent_cents, received_cents``,
    ``contract_rate`` (weighted by principal) and ``annual_return``, the rate at which what was
    paid by ``as_of`` is worth what was lent. What is still unpaid counts as lost.

    Payments are summed by grade and days since opening first, so a grade has at most as many
    sums as its loans have days.
    """
    ended = installments.groupBy("loan_id").agg(F.max("due_date").alias("last")).where(F.col("last") <= as_date(as_of)).select("loan_id")
    groups = F.explode(F.array_compact(F.array(F.lit("_all"), F.col("grade")))).alias("grade")
    done = loans.join(ended, "loan_id", "left_semi").join(grades.select("app_id", "grade"), "app_id", "left").select(
        "loan_id", "open_date", "principal_cents", "annual_rate", groups)
    weighted = F.try_divide(F.sum(F.col("annual_rate") * F.col("principal_cents")), F.sum("principal_cents"))
    terms = done.groupBy("grade").agg(F.count(F.lit(1)).alias("loans"), F.coalesce(F.sum("principal_cents"), F.lit(0)).alias("lent_cents"),
                                      weighted.alias("contract_rate"))
    flows = done.join(ledger.select("loan_id", "paid_date", "amount_cents"), "loan_id").groupBy("grade", F.datediff("paid_date", "open_date").alias("day")).agg(
        F.sum("amount_cents").alias("cents"))
    flows = flows.groupBy("grade").agg(F.sum("cents").alias("received_cents"), F.collect_list("day").alias("days"), F.collect_list("cents").alias("paid"))

    @F.pandas_udf("double")
    def rate(lent: pd.Series, days: pd.Series, paid: pd.Series) -> pd.Series:
        return pd.Series([yearly_rate(float(v), np.asarray(d, float), np.asarray(p, float)) for v, d, p in zip(lent, days, paid)], dtype="float64")

    received = F.coalesce("received_cents", F.lit(0))
    empty = F.array().cast("array<long>")
    solved = rate("lent_cents", F.coalesce(F.col("days").cast("array<long>"), empty), F.coalesce("paid", empty))
    # A column of pandas holds a missing rate as NaN.
    return terms.join(flows, "grade", "left").withColumn("annual_return", solved).select(
        "grade", "loans", "lent_cents", received.alias("received_cents"), "contract_rate",
        F.when((F.col("lent_cents") > 0) & (received > 0) & ~F.isnan("annual_return"), F.col("annual_return")).alias("annual_return"))
