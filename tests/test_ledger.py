"""Settlement of payments against schedules, checked against a brute-force walk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators.delinquency import delinquency_snapshots, label_performance, roll_rates
from riskloom.operators.ledger import distinct_payments, loan_positions, settle_installments

D = dt.date


def _frames(spark):
    loans = spark.createDataFrame(
        [(1, 10, D(2023, 1, 15), "P1"), (2, 20, D(2023, 3, 31), "P1"), (3, 30, D(2023, 2, 1), "P2")],
        "loan_id long, app_id long, open_date date, product_code string")
    inst = spark.createDataFrame(
        [(1, 1, D(2023, 2, 15), 100), (1, 2, D(2023, 3, 15), 100), (1, 3, D(2023, 4, 15), 100),
         (2, 1, D(2023, 4, 30), 50), (2, 2, D(2023, 5, 31), 50),
         (3, 1, D(2023, 3, 1), 70), (3, 2, D(2023, 3, 1), 30)],
        "loan_id long, term int, due_date date, due_cents long")
    ts = dt.datetime
    pays = spark.createDataFrame(
        [(1, 1, ts(2023, 2, 15, 9), ts(2023, 2, 16), 100, "posted"),
         (1, 1, ts(2023, 2, 15, 9), ts(2023, 2, 16), 100, "posted"),   # repeated delivery
         (2, 1, ts(2023, 3, 20, 9), ts(2023, 3, 21), 100, "posted"),
         (3, 1, ts(2023, 3, 25, 9), ts(2023, 3, 26), -100, "reversed"),  # reverses payment 2
         (4, 2, ts(2023, 4, 30, 0), ts(2023, 5, 2), 120, "posted"),
         (5, 3, ts(2023, 2, 20, 0), ts(2023, 2, 21), 70, "posted")],
        "payment_id long, loan_id long, paid_at timestamp_ntz, received_at timestamp_ntz, amount_cents long, "
        "status string")
    return loans, inst, pays


def _brute_position(sched, pays, day):
    """DPD, overdue and balance of one loan at ``day`` by walking its schedule."""
    paid = sum(a for d, a in pays if d <= day)
    cum, oldest = 0, None
    for due_date, _term, due in sorted(sched):
        cum += due
        if cum > paid and due_date < day:
            oldest = due_date
            break
    due_before = sum(due for due_date, _t, due in sched if due_date < day)
    total = sum(due for _d, _t, due in sched)
    dpd = (day - oldest).days if oldest else 0
    return dpd, max(due_before - paid, 0), max(total - paid, 0)


def test_positions_match_brute_force(spark):
    loans, inst, pays = _frames(spark)
    ledger = distinct_payments(pays)
    days = [D(2023, 2, 15), D(2023, 2, 16), D(2023, 3, 31), D(2023, 4, 30), D(2023, 5, 1), D(2023, 6, 30)]
    points = spark.createDataFrame([(loan, d) for loan in (1, 2, 3) for d in days], "loan_id long, s date")
    got = {(r["loan_id"], r["s"]): (r["dpd"], r["overdue_cents"], r["balance_cents"])
           for r in loan_positions(points, inst, ledger).collect()}
    sched = {}
    for r in inst.collect():
        sched.setdefault(r["loan_id"], []).append((r["due_date"], r["term"], r["due_cents"]))
    paid = {}
    for r in ledger.collect():
        paid.setdefault(r["loan_id"], []).append((r["paid_date"], r["amount_cents"]))
    for loan in (1, 2, 3):
        for d in days:
            assert got[(loan, d)] == _brute_position(sched[loan], paid.get(loan, []), d), (loan, d)


def test_payment_on_due_day_is_not_late(spark):
    loans, inst, pays = _frames(spark)
    pos = loan_positions(spark.createDataFrame([(1, D(2023, 2, 15))], "loan_id long, s date"), inst,
                         distinct_payments(pays)).first()
    assert pos["dpd"] == 0 and pos["overdue_cents"] == 0


def test_settlement_paid_dates(spark):
    _loans, inst, pays = _frames(spark)
    rows = {(r["loan_id"], r["term"]): r for r in
            settle_installments(inst, distinct_payments(pays), "2023-12-31").collect()}
    # Loan 1: 100 on 2-15 covers term 1; 100 on 3-20 was reversed on 3-25, so term 2 stays unpaid.
    assert rows[(1, 1)]["paid_date"] == D(2023, 2, 15)
    assert rows[(1, 2)]["paid_date"] is None and rows[(1, 3)]["paid_date"] is None
    # Loan 2: 120 on 4-30 covers both terms (100 due).
    assert rows[(2, 1)]["paid_date"] == D(2023, 4, 30) and rows[(2, 2)]["days_late"] == -31
    # Loan 3: 70 paid covers term 1 (same due day, term order) but not term 2.
    assert rows[(3, 1)]["paid_date"] == D(2023, 2, 20) and rows[(3, 2)]["paid_date"] is None


def test_snapshots_labels_and_roll_rates(spark):
    loans, inst, pays = _frames(spark)
    ledger = distinct_payments(pays, as_of="2023-12-31")
    snaps = delinquency_snapshots(loans, inst, ledger, "2023-12-31", 36)
    per_loan = snaps.groupBy("loan_id").agg(F.min("mob").alias("lo"), F.max("mob").alias("hi")).collect()
    # one snapshot per month end from the opening month to the as-of month
    assert {r["loan_id"]: (r["lo"], r["hi"]) for r in per_loan} == {1: (0, 11), 2: (0, 9), 3: (0, 10)}
    labels = {r["loan_id"]: r["label"] for r in label_performance(loans, inst, ledger, "2023-12-31").collect()}
    assert set(labels.values()) == {"immature"}
    rates = roll_rates(snaps).collect()
    by_from = {}
    for r in rates:
        by_from[r["from_bucket"]] = by_from.get(r["from_bucket"], 0.0) + r["rate"]
    assert all(abs(v - 1.0) < 1e-12 for v in by_from.values())
