"""Maintained tables: the month-end snapshot table and the loan master.

Both are partitioned tables merged in place by key, rewriting only the
partitions that actually change (see :func:`riskloom.sources.sinks.upsert`),
so a rerun with the same input writes nothing.

The snapshot table gets one run per month end. A run sees only payments
received by then (plus a short grace period), writes the new month and
restates earlier months of the loans whose late-arriving payments changed
them. Only those loans and months are recomputed.

The loan master holds each loan's paid amount, outstanding balance, DPD,
state and the last day any of state, DPD bucket or balance changed. Those
values only change on payment days, on the days an unpaid installment
crosses a bucket boundary (due date plus 1, 31, 61 and 91 days) and on the
last due date, so the last change is found by comparing the position on each of
those candidate days with the one before it, which equals merging every single day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.delinquency import SNAPSHOT_COLUMNS
from riskloom.operators.ledger import as_date, distinct_payments, dpd_bucket, loan_positions, month_end_grid
from riskloom.session import checkpoint_root
from riskloom.sources.sinks import upsert

BUCKET_EDGES = (1, 31, 61, 91)  # days after a due date at which the DPD bucket moves up


def changed_rows(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Rows that differ from (or are missing in) the stored table, in any column."""
    spark = rows.sparkSession
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:  # no table yet: every row is new
        return rows
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)  # read for its partitions and again for the comparison
    values = [r[0] for r in rows.select(partition_col).distinct().collect()]
    same = stored.filter(F.col(partition_col).isin(values)).select(*rows.columns)
    # Null-safe comparison of every column: rows equal to the stored ones are dropped.
    cond = [rows[c].eqNullSafe(same[c]) for c in rows.columns]
    return rows.join(same, cond, "left_anti")


def _latest_snapshot(spark: SparkSession, path: str) -> dt.date | None:
    try:
        return spark.read.parquet(path).agg(F.max("snapshot_date")).first()[0]
    except AnalysisException:  # no table yet
        return None


def first_arrivals(payments: DataFrame) -> DataFrame:
    """One row per payment with the time it first arrived, for runs that each see what had arrived by their day."""
    first = payments.groupBy("payment_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct("loan_id", F.to_date("paid_at").alias("paid_date"), "amount_cents"), "received_at").alias("_first"))
    return first.select("payment_id", "received_at", "_first.*")


def snapshot_month_run(loans: DataFrame, installments: DataFrame, payments: DataFrame, month_end: dt.date,
                       path: str, grace_days: int = 5, previous_month_end: dt.date | None = None,
                       unique: bool = False) -> int:
    """One monthly run of the snapshot table; returns the number of rows written.

    Sees payments received up to ``month_end + grace_days``, or up to that day of
    the latest month in the table: rerunning an earlier month never takes back what
    later payments have restated. Writes the
    snapshots of ``month_end`` and restates months from the earliest paid
    day of payments that arrived since the previous run, for those loans.
    ``unique`` says that ``payments`` come from :func:`first_arrivals`.
    """
    last_run = max(month_end, _latest_snapshot(loans.sparkSession, path) or month_end)
    cutoff = dt.datetime.combine(last_run + dt.timedelta(days=grace_days), dt.time.max)
    ledger = payments.filter(F.col("received_at") <= F.lit(cutoff)) if unique else distinct_payments(payments, received_by=cutoff)
    opened = loans.filter(F.col("open_date") <= as_date(month_end))
    points = opened.select("loan_id", as_date(month_end).alias("s"),
                           (F.year(F.lit(month_end)) * 12 + F.month(F.lit(month_end))
                            - F.year("open_date") * 12 - F.month("open_date")).cast("int").alias("mob"))
    parts = [points]
    if previous_month_end is not None:
        prev_cut = dt.datetime.combine(previous_month_end + dt.timedelta(days=grace_days), dt.time.max)
        late = (ledger.filter((F.col("received_at") > F.lit(prev_cut)) & (F.col("paid_date") <= as_date(previous_month_end)))
                .groupBy("loan_id").agg(F.min("paid_date").alias("_from")))
        grid = month_end_grid(opened.join(late, "loan_id", "left_semi"), previous_month_end, None, keep=("open_date",))
        parts.append(grid.join(late, "loan_id").filter(F.col("s") >= F.col("_from")).select("loan_id", "s", "mob"))
    todo = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    pos = loan_positions(todo, installments, ledger, day_col="s")
    rows = pos.select("loan_id", F.col("s").alias("snapshot_date"), "mob", "dpd", "bucket", "overdue_cents",
                      "balance_cents")
    checkpoint_root(rows.sparkSession)
    changed = changed_rows(rows, path, "snapshot_date").checkpoint(eager=True)
    n = changed.count()
    if n:
        upsert(changed, path, ["loan_id", "snapshot_date"], "snapshot_date")
    return n


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        out.append(end)
        y, m = nxt.year, nxt.month


def loan_status(loans: DataFrame, installments: DataFrame, payments: DataFrame, day, first_day="2022-01-01") -> DataFrame:
    """Loan master rows at ``day``: paid, outstanding, DPD, state and the last day they changed.

    Merging these rows every day from ``first_day`` gives the same table as
    merging them once at ``day``.
    """
    d = as_date(day)
    start = as_date(first_day)
    ledger = distinct_payments(payments, as_of=day)
    opened = loans.filter(F.col("open_date") <= d).select("loan_id", "customer_id", "open_date")
    since = F.greatest(F.col("open_date"), start)
    last_due = installments.groupBy("loan_id").agg(F.max("due_date").alias("_last_due"))
    cand = (ledger.select("loan_id", F.col("paid_date").alias("c"))
            .unionByName(installments.select("loan_id", F.explode(F.array(*[F.date_add("due_date", k) for k in BUCKET_EDGES])).alias("c")))
            .unionByName(last_due.select("loan_id", F.col("_last_due").alias("c")))
            .distinct()
            .join(opened, "loan_id")
            .filter((F.col("c") > since) & (F.col("c") <= d)))
    points = (cand.select("loan_id", F.col("c").alias("s"))
              .unionByName(opened.filter(since < d).select("loan_id", since.alias("s")))
              .unionByName(opened.select("loan_id", d.alias("s"))).distinct())
    pos = loan_positions(points, installments, ledger, day_col="s").join(last_due, "loan_id", "left")
    state = (F.when((F.col("balance_cents") == 0) & (F.coalesce(F.col("_last_due"), F.col("s")) <= F.col("s")),
                    "closed")
             .when(F.col("dpd") > 0, "overdue").otherwise("current"))
    now = F.struct(state.alias("state"), dpd_bucket("dpd").alias("_b"), "balance_cents")
    by_day = Window.partitionBy("loan_id").orderBy("s")
    compared = pos.select("loan_id", "s", "paid_cents", "dpd", now.alias("_now")).withColumn("_before", F.lag("_now").over(by_day))
    latest = compared.groupBy("loan_id").agg(
        F.max(F.when(F.col("_now") != F.col("_before"), F.col("s"))).alias("_changed"),
        F.max(F.when(F.col("s") == d, F.struct("paid_cents", "dpd", "_now"))).alias("_today"))
    today = latest.select("loan_id", "_changed", "_today.paid_cents", "_today.dpd", "_today._now.state", "_today._now.balance_cents")
    return (opened.join(today, "loan_id")
            .select("loan_id", "customer_id", F.col("paid_cents").cast("long").alias("paid_cents"),
                    F.col("balance_cents").cast("long").alias("outstanding_cents"), F.col("dpd").cast("int"),
                    "state", F.coalesce(F.col("_changed"), since).alias("last_change")))


__all__ = ["SNAPSHOT_COLUMNS", "changed_rows", "first_arrivals", "loan_status", "month_ends", "snapshot_month_run"]
