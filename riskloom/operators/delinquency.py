"""Delinquency analysis for collections: snapshots, labels, roll rates.

Everything starts from :func:`delinquency_snapshots`, a loan-by-month-end
panel computed by :func:`riskloom.operators.ledger.loan_positions`. The panel
is partitioned by loan, so the per-loan windows below (trailing behaviour,
transitions, outcomes) reuse that partitioning and add no shuffle; only the
final grouped reports shuffle, and they aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.topk import top_k_per_group
from riskloom.operators.ledger import as_date, dpd_bucket, loan_positions, month_end_grid

SNAPSHOT_COLUMNS = ["loan_id", "snapshot_date", "mob", "dpd", "bucket", "overdue_cents", "balance_cents"]


def delinquency_snapshots(loans: DataFrame, installments: DataFrame, ledger: DataFrame, as_of,
                          max_mob: int | None = 36, keep=("product_code", "open_date")) -> DataFrame:
    """DPD, bucket, overdue amount and unpaid balance per loan and month end.

    Snapshots run from the end of the opening month (MOB 0) to the last month
    end on or before ``as_of``, capped at ``max_mob`` (``None`` for no cap).
    ``keep`` loan columns are carried along for grouped reports.
    """
    grid = month_end_grid(loans, as_of, max_mob, keep=tuple(keep))
    pos = loan_positions(grid, installments, ledger, day_col="s")
    return pos.select(
        "loan_id", F.col("s").alias("snapshot_date"), "mob", "dpd", "bucket",
        "overdue_cents", "balance_cents", *keep)


def label_performance(loans: DataFrame, installments: DataFrame, ledger: DataFrame, as_of,
                      months: int = 12, bad_dpd: int = 90, good_dpd: int = 60) -> DataFrame:
    """Good, bad, indeterminate or immature label per booked loan.

    ``worst_dpd`` is the highest DPD over month ends MOB 0..``months`` that lie
    on or before ``as_of``. A loan whose MOB ``months`` month end is after
    ``as_of`` is immature: an unfinished window never counts as good.
    """
    snaps = delinquency_snapshots(loans, installments, ledger, as_of, max_mob=months,
                                  keep=("app_id", "open_date"))
    worst = snaps.groupBy("loan_id", "app_id", "open_date").agg(F.max("dpd").alias("worst_dpd"))
    # Loans opened after the last month end have no snapshot yet.
    unseen = (loans.join(worst.select("loan_id"), "loan_id", "left_anti")
              .select("loan_id", "app_id", "open_date", F.lit(None).cast("int").alias("worst_dpd")))
    allw = worst.unionByName(unseen)
    window_end = label_known_on("open_date", months)
    label = (F.when(window_end > as_date(as_of), "immature")
             .when(F.col("worst_dpd") > bad_dpd, "bad")
             .when(F.col("worst_dpd") <= good_dpd, "good")
             .otherwise("indeterminate"))
    return allw.select(
        "loan_id", "app_id", "open_date", F.col("worst_dpd").cast("int").alias("worst_dpd"),
        label.alias("label"),
        F.when(label == "bad", 1).when(label == "good", 0).cast("int").alias("bad"))


def label_known_on(open_date="open_date", months: int = 12) -> Column:
    """The day on which a loan's performance label is complete: the month end that closes its window.

    Neither payments nor reversals after that day change the label.
    """
    return F.last_day(F.add_months(F.trunc(open_date, "month"), months))


def roll_rates(snaps: DataFrame) -> DataFrame:
    """Bucket transitions between consecutive month ends of the same loan.

    Only pairs at MOB k and k + 1 count. ``rate`` is the share of pairs from
    a bucket; ``balance_rate`` the same share by the from balance.
    """
    w = Window.partitionBy("loan_id").orderBy("mob")
    pairs = (snaps.select("loan_id", "mob", "bucket", "balance_cents",
                          F.lead("mob").over(w).alias("next_mob"),
                          F.lead("bucket").over(w).alias("next_bucket"))
             .filter(F.col("next_mob") == F.col("mob") + 1))
    cells = pairs.groupBy(F.col("bucket").alias("from_bucket"), F.col("next_bucket").alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance_cents").cast("long").alias("balance_cents"))
    by_from = Window.partitionBy("from_bucket")
    from_balance = F.sum("balance_cents").over(by_from)
    return cells.select(
        F.col("from_bucket").cast("int").alias("from_bucket"), F.col("to_bucket").cast("int").alias("to_bucket"),
        "n", "balance_cents",
        (F.col("n") / F.sum("n").over(by_from)).alias("rate"),
        F.when(from_balance != 0, F.col("balance_cents") / from_balance).alias("balance_rate"))


def vintage(snaps: DataFrame, thresholds=(30, 60, 90)) -> DataFrame:
    """Share of loans ever past ``thresholds`` days by opening month and MOB.

    Needs ``product_code`` and ``open_date`` on the snapshots. Each cell
    counts the loans observed at that MOB; cells never observed are absent.
    """
    w = Window.partitionBy("loan_id").orderBy("mob").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = snaps.select("loan_id", "mob", "product_code", F.trunc("open_date", "month").alias("open_month"),
                       F.max("dpd").over(w).alias("worst"))
    aggs = [F.count(F.lit(1)).alias("loans")] + [
        F.avg(F.when(F.col("worst") > t, 1.0).otherwise(0.0)).alias(f"ever{t}") for t in thresholds]
    return run.groupBy("open_month", "product_code", "mob").agg(*aggs)


def behaviour_features(snaps: DataFrame, keep=()) -> DataFrame:
    """Trailing delinquency behaviour per loan and month end.

    worst DPD over the last 3, 6 and 12 MOBs, months late in the last 6,
    the current late streak, months since the last late month end and the
    balance relative to three snapshots earlier. ``keep`` snapshot columns
    are passed through.
    """
    keep = [c for c in keep if c not in ("loan_id", "snapshot_date", "mob", "dpd", "balance_cents")]
    by_loan = Window.partitionBy("loan_id").orderBy("mob")

    def trailing(n):
        return by_loan.rangeBetween(-(n - 1), 0)

    upto = by_loan.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = F.col("dpd") > 0
    rn = F.row_number().over(by_loan)
    base = snaps.select("loan_id", "snapshot_date", "mob", "dpd", "balance_cents", *keep,
                        rn.alias("_rn"))
    feats = base.select(
        "loan_id", "snapshot_date", "mob", "dpd", "balance_cents", *keep, "_rn",
        F.max("dpd").over(trailing(3)).alias("worst_dpd_3"),
        F.max("dpd").over(trailing(6)).alias("worst_dpd_6"),
        F.max("dpd").over(trailing(12)).alias("worst_dpd_12"),
        F.sum(late.cast("int")).over(trailing(6)).alias("months_late_6"),
        F.max(F.when(~late, F.col("_rn"))).over(upto).alias("_last_current_rn"),
        F.max(F.when(late, F.col("mob"))).over(upto).alias("_last_late_mob"),
        F.lag("balance_cents", 3).over(by_loan).alias("_balance_3"),
    )
    return feats.select(
        "loan_id", "snapshot_date", "mob",
        F.col("worst_dpd_3").cast("int").alias("worst_dpd_3"),
        F.col("worst_dpd_6").cast("int").alias("worst_dpd_6"),
        F.col("worst_dpd_12").cast("int").alias("worst_dpd_12"),
        F.col("months_late_6").cast("int").alias("months_late_6"),
        F.when(late, F.col("_rn") - F.coalesce(F.col("_last_current_rn"), F.lit(0))).otherwise(0)
        .cast("int").alias("late_streak"),
        (F.col("mob") - F.col("_last_late_mob")).cast("int").alias("months_since_late"),
        F.when(F.col("_balance_3") != 0, F.col("balance_cents") / F.col("_balance_3")).alias("balance_ratio"),
        *keep,
    )


def collection_labels(snaps: DataFrame, horizon: int = 3, keep=()) -> DataFrame:
    """Outcome of every overdue snapshot ``horizon`` month ends later.

    cured (DPD 0), improved (lower bucket), unchanged or worse; null with
    ``observed`` false when that snapshot lies beyond the data. ``keep``
    snapshot columns are passed through.
    """
    keep = [c for c in keep if c not in ("loan_id", "snapshot_date", "mob", "dpd", "bucket")]
    w = Window.partitionBy("loan_id").orderBy("mob")
    ahead = snaps.select(
        "loan_id", "snapshot_date", "mob", "dpd", "bucket", *keep,
        F.lead("mob", horizon).over(w).alias("_mob_after"),
        F.lead("dpd", horizon).over(w).alias("_dpd_after"),
        F.lead("bucket", horizon).over(w).alias("_bucket_after"),
    ).filter(F.col("dpd") > 0)
    seen = F.coalesce(F.col("_mob_after") == F.col("mob") + horizon, F.lit(False))
    bucket_after = F.when(seen, F.col("_bucket_after"))
    outcome = (F.when(~seen, F.lit(None).cast("string"))
               .when(F.col("_dpd_after") == 0, "cured")
               .when(F.col("_bucket_after") < F.col("bucket"), "improved")
               .when(F.col("_bucket_after") == F.col("bucket"), "unchanged")
               .otherwise("worse"))
    return ahead.select("loan_id", "snapshot_date", "bucket",
                        bucket_after.cast("int").alias("bucket_after"),
                        outcome.alias("outcome"), seen.alias("observed"), *keep)


def recovery_curve(settled: DataFrame, as_of, days=(30, 60, 90, 180)) -> DataFrame:
    """Share of overdue amounts paid back within n days, by due month.

    ``settled`` is the output of :func:`settle_installments`. An installment
    counts as overdue when it was paid after its due date or not at all; a
    cell is null until the due month end plus n days has been observed.
    """
    cutoff = as_date(as_of)
    late = settled.filter((F.col("due_date") <= cutoff)
                          & (F.col("paid_date").isNull() | (F.col("paid_date") > F.col("due_date"))))
    aggs = [F.sum("due_cents").cast("long").alias("overdue_cents")] + [
        F.sum(F.when(F.col("days_late") <= n, F.col("due_cents")).otherwise(0)).alias(f"_rec_{n}") for n in days]
    cells = late.groupBy(F.trunc("due_date", "month").alias("due_month")).agg(*aggs)
    return cells.select(
        "due_month", "overdue_cents",
        *[F.when(F.date_add(F.last_day("due_month"), n) <= cutoff,
                 F.col(f"_rec_{n}") / F.col("overdue_cents")).alias(f"rec_{n}") for n in days])


def collection_queue(positions: DataFrame, capacity: int = 500, pd_days: int = 120) -> DataFrame:
    """Daily work list: top overdue loans per bucket by expected loss.

    ``positions`` holds one row per loan at the working day (``dpd``,
    ``bucket``, ``balance_cents``). PD is ``min(1, dpd / pd_days)``; each
    bucket queue keeps its ``capacity`` highest priorities, loan id first on
    ties.
    """
    overdue = positions.filter(F.col("dpd") > 0).select(
        "bucket", "loan_id", "dpd", "balance_cents",
        (F.least(F.lit(1.0), F.col("dpd") / float(pd_days)) * F.col("balance_cents")).alias("priority"))
    top = top_k_per_group(overdue, ["bucket"], [F.desc("priority"), F.asc("loan_id")], capacity)
    return top.select("bucket", "rank", "loan_id", "dpd", "balance_cents", "priority")


def portfolio_summary(snaps: DataFrame) -> DataFrame:
    """Month-end book per product: loans, new loans, balances and bucket mix."""
    on_book = snaps.filter(F.col("balance_cents") > 0)
    bal = F.col("balance_cents")
    cells = on_book.groupBy("snapshot_date", "product_code").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.when(F.col("mob") == 0, 1).otherwise(0)).cast("long").alias("new_loans"),
        F.sum(bal).cast("long").alias("balance_cents"),
        F.sum("overdue_cents").cast("long").alias("overdue_cents"),
        *[F.sum(F.when(F.col("bucket") == b, bal).otherwise(0)).alias(f"_b{b}") for b in range(1, 5)])
    return cells.select(
        "snapshot_date", "product_code", "loans", "new_loans", "balance_cents", "overdue_cents",
        *[(F.col(f"_b{b}") / F.col("balance_cents")).alias(f"bucket_{b}_share") for b in range(1, 5)])


def positions_at(loans: DataFrame, installments: DataFrame, ledger: DataFrame, day,
                 keep=("customer_id", "product_code", "open_date")) -> DataFrame:
    """Position of every loan opened on or before ``day`` at that day."""
    d = as_date(day)
    points = loans.filter(F.col("open_date") <= d).select("loan_id", d.alias("s"), *keep)
    return loan_positions(points, installments, ledger, day_col="s")


__all__ = [
    "SNAPSHOT_COLUMNS", "behaviour_features", "collection_labels", "collection_queue",
    "delinquency_snapshots", "dpd_bucket", "label_performance", "portfolio_summary",
    "positions_at", "recovery_curve", "roll_rates", "vintage",
]
