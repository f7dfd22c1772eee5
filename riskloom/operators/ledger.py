"""Repayment ledger: payments netted and settled against the schedule.

Payments name no installment; they settle the oldest open amount. Every
question about a loan's position at a day (days past due, overdue amount,
unpaid balance) therefore reduces to comparing the net amount paid by that day
with the cumulative amount due along the schedule.

All work here is keyed by ``loan_id``: the ledger, the schedule and the query
days of a loan are unioned into one frame and settled with window functions
partitioned by loan, so a whole computation costs one shuffle by loan and a
few sorts within each loan. No loan holds more than its schedule, its payments
and its query days, so partitions stay small however large the portfolio.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds of rows in the unioned settlement frame. On equal dates a payment is
# counted before a query day (paid on the day counts as paid) and a query day
# before an installment due that day (due today is not yet overdue).
_PAY, _POINT, _DUE = 0, 1, 2


def as_date(value) -> Column:
    """A literal date column from a ``date`` or ISO string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def distinct_payments(payments: DataFrame, as_of=None, received_by=None) -> DataFrame:
    """One row per ``payment_id`` with its ``paid_date``.

    Repeated deliveries of a payment are exact copies, so one is kept.
    Reversals stay as their own rows with a negative amount, which nets them.
    ``as_of`` keeps payments paid on or before that day; ``received_by`` keeps
    those that had arrived by then.
    """
    p = payments
    if received_by is not None:
        p = p.filter(F.col("received_at") <= F.lit(received_by).cast("timestamp_ntz"))
    p = p.dropDuplicates(["payment_id"]).withColumn("paid_date", F.to_date("paid_at"))
    if as_of is not None:
        p = p.filter(F.col("paid_date") <= as_date(as_of))
    return p


def dpd_bucket(dpd) -> Column:
    """Delinquency bucket: 0 current, 1 for 1-30, 2 for 31-60, 3 for 61-90, 4 above."""
    d = F.col(dpd) if isinstance(dpd, str) else dpd
    return (F.when(d <= 0, 0).when(d <= 30, 1).when(d <= 60, 2).when(d <= 90, 3)
            .otherwise(4).cast("int"))


def loan_positions(points: DataFrame, installments: DataFrame, ledger: DataFrame,
                   day_col: str = "s") -> DataFrame:
    """Position of each loan at each query day.

    ``points`` holds distinct ``(loan_id, <day_col>)`` rows plus any payload
    columns, which are passed through. ``ledger`` is a distinct-payment frame
    (see :func:`distinct_payments`); only its ``loan_id``, ``paid_date`` and
    ``amount_cents`` are used.

    Adds ``paid_cents`` (net paid on or before the day), ``due_before_cents``
    (due strictly before the day), ``total_due_cents``, ``oldest_unpaid_due``
    (due date of the oldest installment not covered by the net paid),
    ``dpd``, ``bucket``, ``overdue_cents`` and ``balance_cents``.
    """
    payload_cols = [c for c in points.columns if c not in ("loan_id", day_col)]
    payload_type = T.StructType([points.schema[c] for c in payload_cols])
    null_payload = F.lit(None).cast(payload_type)

    def rows(df, d, kind, amt, due, term, payload):
        return df.select(
            F.col("loan_id"), d.alias("d"), F.lit(kind).alias("kind"),
            amt.cast("long").alias("amt"), due.cast("long").alias("due"),
            term.cast("int").alias("term"), payload.alias("payload"))

    zero = F.lit(0)
    union = (
        rows(ledger, F.col("paid_date"), _PAY, F.col("amount_cents"), zero, F.lit(None), null_payload)
        .unionByName(rows(points, F.col(day_col), _POINT, zero, zero, F.lit(None),
                          F.struct(*payload_cols) if payload_cols else null_payload))
        .unionByName(rows(installments, F.col("due_date"), _DUE, zero, F.col("due_cents"),
                          F.col("term"), null_payload))
    )

    by_loan = Window.partitionBy("loan_id")
    in_time = by_loan.orderBy("d", "kind", "term").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = union.select(
        "loan_id", "d", "kind", "term", "payload",
        F.sum("amt").over(in_time).alias("paid_run"),
        F.sum("due").over(in_time).alias("due_run"),
        F.sum("due").over(by_loan).alias("total_due"),
    ).filter(F.col("kind") != _PAY)

    # For a query day, the oldest unpaid installment is the first one in
    # schedule order whose cumulative due exceeds the net paid. Ordering
    # installments (key = cumulative due) and query days (key = paid) by key
    # descending, the nearest installment above a query day is that one.
    keyed = timed.withColumn(
        "key", F.when(F.col("kind") == _POINT, F.col("paid_run")).otherwise(F.col("due_run")))
    by_key = (by_loan.orderBy(F.desc("key"), F.asc("kind"), F.desc("d"), F.desc("term"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    settled = keyed.select(
        "loan_id", "d", "kind", "payload", "paid_run", "due_run", "total_due",
        F.last(F.when(F.col("kind") == _DUE, F.col("d")), ignorenulls=True).over(by_key)
        .alias("oldest_unpaid_due"),
    ).filter(F.col("kind") == _POINT)

    dpd = (F.when(F.col("oldest_unpaid_due") < F.col("d"),
                  F.datediff(F.col("d"), F.col("oldest_unpaid_due")))
           .otherwise(0).cast("int"))
    total_due = F.coalesce(F.col("total_due"), F.lit(0)).cast("long")
    return settled.select(
        "loan_id", F.col("d").alias(day_col),
        *[F.col("payload")[c].alias(c) for c in payload_cols],
        F.col("paid_run").alias("paid_cents"),
        F.col("due_run").alias("due_before_cents"),
        total_due.alias("total_due_cents"),
        "oldest_unpaid_due",
        dpd.alias("dpd"),
        dpd_bucket(dpd).alias("bucket"),
        F.greatest(F.col("due_run") - F.col("paid_run"), F.lit(0)).cast("long").alias("overdue_cents"),
        F.greatest(total_due - F.col("paid_run"), F.lit(0)).cast("long").alias("balance_cents"),
    )


def last_month_end(as_of) -> dt.date:
    """The last month end on or before ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    nxt = as_of + dt.timedelta(days=1)
    if nxt.month != as_of.month:
        return as_of
    return as_of.replace(day=1) - dt.timedelta(days=1)


def month_end_grid(loans: DataFrame, as_of, max_mob: int | None = None,
                   keep=("product_code", "open_date")) -> DataFrame:
    """Month-end snapshot days of each loan: ``loan_id, s, mob`` plus ``keep``.

    MOB 0 is the end of the opening month; the last snapshot is the last
    month end on or before ``as_of``, capped at ``max_mob`` months on book.
    """
    last_me = last_month_end(as_of)
    last_index = last_me.year * 12 + last_me.month
    n = F.lit(last_index) - (F.year("open_date") * 12 + F.month("open_date"))
    if max_mob is not None:
        n = F.least(n, F.lit(max_mob))
    extra = [c for c in keep if c != "open_date"]
    grid = (loans.select("loan_id", "open_date", *extra, n.alias("_n"))
            .filter(F.col("_n") >= 0)
            .select("loan_id", "open_date", *extra, F.explode(F.sequence(F.lit(0), F.col("_n"))).alias("mob")))
    return grid.select(
        "loan_id",
        F.last_day(F.add_months(F.trunc("open_date", "month"), F.col("mob"))).alias("s"),
        F.col("mob").cast("int").alias("mob"), *keep)


def settle_installments(installments: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Paid date of every installment by oldest-first settlement as of a day.

    An installment is covered on day d when the net paid through d reaches the
    cumulative due through it (schedule ordered by due date, then term). Its
    paid date is the first day from which it stays covered through ``as_of``,
    null when it is not covered on ``as_of``. Returns ``loan_id, term,
    due_date, due_cents, cum_due_cents, paid_date, days_late``.
    """
    pay = (ledger.filter(F.col("paid_date") <= as_date(as_of))
           .groupBy("loan_id", "paid_date").agg(F.sum("amount_cents").alias("amt")))
    by_loan = Window.partitionBy("loan_id")
    running = by_loan.orderBy("paid_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    suffix = by_loan.orderBy(F.desc("paid_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = pay.withColumn("net", F.sum("amt").over(running))
    # Smallest net from this payment day on: an amount covered at that level
    # stays covered through as_of.
    floor = net.withColumn("floor", F.min("net").over(suffix))

    sched_order = by_loan.orderBy("due_date", "term").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sched = installments.select("loan_id", "term", "due_date", "due_cents",
                                F.sum("due_cents").over(sched_order).alias("cum_due_cents"))

    union = (
        floor.select("loan_id", F.col("floor").alias("key"), F.lit(0).alias("kind"),
                     F.col("paid_date").alias("d"), F.lit(None).cast("int").alias("term"),
                     F.lit(None).cast("date").alias("due_date"), F.lit(None).cast("long").alias("due_cents"))
        .unionByName(sched.select("loan_id", F.col("cum_due_cents").alias("key"), F.lit(1).alias("kind"),
                                  F.lit(None).cast("date").alias("d"), "term", "due_date", "due_cents"))
    )
    # Nearest payment day at or above an installment's cumulative due, with
    # the earliest day among equal floors.
    by_key = (by_loan.orderBy(F.desc("key"), F.asc("kind"), F.desc("d"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = union.select(
        "loan_id", "term", "due_date", "due_cents", F.col("key").alias("cum_due_cents"), "kind",
        F.last(F.when(F.col("kind") == 0, F.col("d")), ignorenulls=True).over(by_key).alias("paid_date"),
    ).filter(F.col("kind") == 1)
    return out.select(
        "loan_id", "term", "due_date", "due_cents", "cum_due_cents", "paid_date",
        F.datediff("paid_date", "due_date").cast("int").alias("days_late"))
