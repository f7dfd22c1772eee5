"""Maintained tables: the loan master against a brute-force daily merge, and the sink merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators.tables import first_arrivals, loan_status, snapshot_month_run
from riskloom.sources.sinks import append_new, upsert
from test_ledger import _brute_position, _frames

D = dt.date


def _bucket(d):
    return 0 if d <= 0 else 1 if d <= 30 else 2 if d <= 60 else 3 if d <= 90 else 4


def test_loan_status_equals_daily_merges(spark):
    loans, inst, pays = _frames(spark)
    loans = loans.withColumn("customer_id", F.col("loan_id") * 100)
    first, last = D(2023, 1, 1), D(2023, 8, 31)
    sched, paid, open_date = {}, {}, {}
    for r in inst.collect():
        sched.setdefault(r["loan_id"], []).append((r["due_date"], r["term"], r["due_cents"]))
    for r in pays.dropDuplicates(["payment_id"]).collect():
        paid.setdefault(r["loan_id"], []).append((r["paid_at"].date(), r["amount_cents"]))
    for r in loans.collect():
        open_date[r["loan_id"]] = r["open_date"]
    master = {}
    day = first
    while day <= last:
        for loan, od in open_date.items():
            if od > day:
                continue
            dpd, _over, bal = _brute_position(sched[loan], paid.get(loan, []), day)
            last_due = max(d for d, _t, _a in sched[loan])
            state = "closed" if bal == 0 and last_due <= day else "overdue" if dpd > 0 else "current"
            sig = (state, _bucket(dpd), bal)
            if loan not in master or master[loan]["sig"] != sig:
                master[loan] = {"sig": sig, "last_change": day}
            master[loan].update(dpd=dpd, bal=bal, state=state)
        day += dt.timedelta(days=1)
    got = {r["loan_id"]: r for r in loan_status(loans, inst, pays, last.isoformat(), first.isoformat()).collect()}
    assert set(got) == set(master)
    for loan, m in master.items():
        g = got[loan]
        assert (g["dpd"], g["outstanding_cents"], g["state"], g["last_change"]) == \
            (m["dpd"], m["bal"], m["state"], m["last_change"]), loan


def test_loan_status_settles_the_loans_once(spark):
    loans, inst, pays = _frames(spark)
    status = loan_status(loans.withColumn("customer_id", F.col("loan_id")), inst, pays, "2023-08-31")
    plan = status._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS oldest_unpaid_due") == 1


def test_monthly_runs_over_first_arrivals(spark, tmp_path):
    at = lambda month, n: dt.datetime(2023, month, n, 12)
    loans = spark.createDataFrame([(1, D(2023, 1, 5)), (2, D(2023, 1, 20))], "loan_id long, open_date date")
    inst = spark.createDataFrame([(k, n, D(2023, n + 1, 5), 100) for k in (1, 2) for n in (1, 2)], "loan_id long, term int, due_date date, due_cents long")
    # Payment 1 is delivered twice and payment 2 arrives after the run of its month.
    pays = first_arrivals(spark.createDataFrame(
        [(1, 1, at(2, 4), at(4, 20), 100), (1, 1, at(2, 4), at(2, 5), 100), (2, 2, at(2, 4), at(3, 20), 100)],
        "payment_id long, loan_id long, paid_at timestamp_ntz, received_at timestamp_ntz, amount_cents long"))
    assert pays.count() == 2
    ends = [D(2023, 2, 28), D(2023, 3, 31)]
    run = lambda k: snapshot_month_run(loans, inst, pays, ends[k], f"{tmp_path}/t", previous_month_end=ends[k - 1] if k else None, unique=True)
    late = lambda: sorted(map(tuple, spark.read.parquet(f"{tmp_path}/t").select("snapshot_date", "loan_id", "dpd").collect()))
    assert run(0) == 2 and late() == [(ends[0], 1, 0), (ends[0], 2, 23)]
    assert run(1) == 3 and late() == [(ends[0], 1, 0), (ends[0], 2, 0), (ends[1], 1, 26), (ends[1], 2, 26)]
    assert run(1) == 0


def test_upsert_and_append_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "x", 1), (2, "y", 1), (3, "z", 2)], "k long, v string, p int")
    upsert(a, path, ["k"], "p")
    b = spark.createDataFrame([(2, "y2", 1), (4, "w", 3)], "k long, v string, p int")
    upsert(b, path, ["k"], "p")
    upsert(b, path, ["k"], "p")
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
    assert rows == [(1, "x", 1), (2, "y2", 1), (3, "z", 2), (4, "w", 3)]
    log = str(tmp_path / "log")
    assert append_new(a, log, ["k"], "p") == 3
    assert append_new(a.union(b), log, ["k"], "p") == 1
    assert spark.read.parquet(log).count() == 4
