"""Point-in-time history, repeated filings and reruns of maintained tables, against plain walks over the rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from riskloom.operators import binning, prepare
from riskloom.operators.logit import stepwise
from riskloom.operators.tables import snapshot_month_run
from riskloom.plans import cards
from test_ledger import _frames

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def filed(spark):
    """Applications of three customers, one of whom files most of them, with ties in time."""
    rnd = random.Random(5)
    rows = []
    for app in range(150):
        at = dt.datetime(2023, 1, 1) + rnd.randrange(500) * DAY + dt.timedelta(hours=rnd.choice([0, 9, 9, 17]))
        rows.append((app, rnd.choice([1, 1, 1, 1, 2, 3]), rnd.choice(["A", " a", "B", None]), at, rnd.choice(["approve", "decline"]), 1.0))
    return rows, spark.createDataFrame(rows, "app_id long, customer_id long, product_code string, submitted_at timestamp_ntz, decision string, amount double")


def test_repeated_filings_keep_the_last(filed):
    rows, apps = filed
    product = lambda r: r[2] and r[2].strip().upper()
    later = lambda r: [o for o in rows if o[1] == r[1] and product(o) == product(r) and (o[3], o[0]) > (r[3], r[0])]
    kept = {r[0] for r in rows if not any(o[3] <= r[3] + 30 * DAY for o in later(r))}
    assert {r["app_id"] for r in prepare.dedupe_applications(apps).collect()} == kept


def test_rerunning_an_earlier_month_changes_nothing(spark, tmp_path):
    loans, installments, payments = _frames(spark)
    late = spark.createDataFrame([(9, 3, dt.datetime(2023, 3, 5), dt.datetime(2023, 4, 20), 30, "posted")], payments.schema)
    payments, path = payments.union(late), str(tmp_path / "snapshots")
    march, april = dt.date(2023, 3, 31), dt.date(2023, 4, 30)
    read = lambda: {tuple(r) for r in spark.read.parquet(path).select("loan_id", "snapshot_date", "dpd", "balance_cents").collect()}
    snapshot_month_run(loans, installments, payments, march, path)
    assert (3, march, 30, 30) in read()
    snapshot_month_run(loans, installments, payments, april, path, previous_month_end=march)
    after = read()
    assert (3, march, 0, 0) in after
    assert snapshot_month_run(loans, installments, payments, march, path) == 0
    assert read() == after


def test_missing_numbers_take_the_asked_fill(spark):
    rows = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 6.0), (4, None), (5, float("nan"))], "app_id long, x double")
    filled = lambda fill: [r["x"] for r in prepare.impute(rows, rows, ["x"], [], numeric_fill=fill).orderBy("app_id").collect()][3:]
    assert (filled("median"), filled("mean"), filled(-1.0)) == ([2.0, 2.0], [3.0, 3.0], [-1.0, -1.0])
    with pytest.raises(ValueError):
        filled("mode")


def test_directions_can_be_set(spark):
    rnd = random.Random(3)
    rows = [(x := rnd.random(), rnd.random(), int(rnd.random() < 0.2 + 0.6 * x)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "x double, noise double, bad int")
    fit = lambda **options: binning.supervised_bins(df, ["x"], "bad", "monotonic", **options)
    free, up, down = fit(), fit(directions={"x": "up"}), fit(directions={"x": "down"})
    assert free[1]["x"] == up[1]["x"] == "up" and free[0]["x"].cuts == up[0]["x"].cuts
    assert down[1]["x"] == "down" and len(down[0]["x"].cuts) < len(up[0]["x"].cuts)
    assert [(s["action"], s["feature"]) for s in stepwise(df, ["x", "noise"], direction="backward")[0]] == [("remove", "noise")]
    assert [(s["action"], s["feature"]) for s in stepwise(df, ["x", "noise"], direction="forward")[0]] == [("add", "x")]


def test_rejected_applications_have_no_score(spark, odd, tmp_path):
    scores = cards.score_portfolio(spark, odd, out_dir=str(tmp_path))
    table = spark.read.parquet(str(tmp_path / "scores"))
    assert table.count() == table.select("app_id").distinct().count()
    assert table.where("rejected_for is not null and score is not null").isEmpty()
    assert scores.count() == table.where("rejected_for is null").count() and scores.where("score is null").isEmpty()
