"""Reports on the loan book against plain walks over a small random panel, and exact ranks of large groups."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.ranks import rank_all
from riskloom.operators import book
from riskloom.plans import collections

AS_OF = "2024-12-31"


def month_end(index):
    return dt.date(index // 12 + (index % 12 == 11), (index + 1) % 12 + 1, 1) - dt.timedelta(days=1)


@pytest.fixture(scope="module")
def panel():
    """Month ends of 60 loans up to 2024-12, as {loan: [(index, dpd, bucket, balance), ...]}."""
    rnd, last, loans = random.Random(11), 2024 * 12 + 11, {}
    for loan in range(60):
        dpd, balance, rows = 0, rnd.choice([0, 5000, 90000]), []
        for index in range(last - rnd.randrange(30), last + 1):
            dpd = rnd.choice([0, dpd + 30, dpd + 30, max(dpd - 30, 0)]) if dpd or rnd.random() < 0.4 else 0
            balance = max(0, balance + rnd.choice([-4000, -1000, 0, 500]))
            rows.append((index, dpd, 0 if dpd <= 0 else min(4, 1 + (dpd - 1) // 30), balance))
        loans[loan] = rows
    return loans


@pytest.fixture(scope="module")
def snaps(spark, panel):
    rows = [(loan, "P1", month_end(i), k, d, b, c) for loan, own in panel.items() for k, (i, d, b, c) in enumerate(own)]
    return spark.createDataFrame(rows, "loan_id long, product_code string, snapshot_date date, mob int, dpd int, bucket int, balance_cents long")


def test_cure_rates(panel, snaps):
    cells = {}
    for own in panel.values():
        for k, (i, dpd, bucket, _) in enumerate(own):
            if dpd > 0:
                cured = [any(r[1] == 0 for r in own[k + 1:k + 1 + n]) if k + n < len(own) else None for n in (1, 3)]
                for key in ((month_end(i), bucket), (None, bucket)):
                    cells.setdefault(key, []).append(cured)
    mean = lambda values: pytest.approx(sum(values) / len(values)) if values else None
    expected = {key: (len(rows), *[mean([r[n] for r in rows if r[n] is not None]) for n in (0, 1)]) for key, rows in cells.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in book.cure_rates(snaps, AS_OF).collect()} == expected


def test_loss_given_default(panel, snaps):
    expected = {}
    for loan, own in panel.items():
        first = next((k for k, r in enumerate(own) if r[1] > 90), None)
        if first is not None:
            exposure = own[first][3]
            later = own[first + 12][3] if first + 12 < len(own) else None
            recovered = None if later is None else exposure - later
            expected[loan] = ("P1", month_end(own[first][0]), exposure, recovered, 1 - recovered / exposure if exposure and later is not None else None)
    got = {r[0]: tuple(r)[1:] for r in book.loss_given_default(snaps).collect()}
    assert got == {k: (*v[:4], v[4] if v[4] is None else pytest.approx(v[4])) for k, v in expected.items()}
    assert {v[4] is None for v in expected.values()} == {True, False}


def test_forecast_balances(panel, snaps):
    last = 2024 * 12 + 11
    balance, after, before = [0.0] * 5, {}, [0.0] * 5
    for own in panel.values():
        balance[own[-1][2]] += own[-1][3]
        for a, b in zip(own, own[1:]):
            if b[0] > last - 12:
                before[a[2]] += a[3]
                after[a[2], b[2]] = after.get((a[2], b[2]), 0) + b[3]
    got = book.forecast_balances(snaps, AS_OF).orderBy("horizon", "bucket").collect()
    assert len(got) == 65 and got[-1]["month_end"] == dt.date(2025, 12, 31)
    for h in range(13):
        rows = got[5 * h:5 * h + 5]
        assert [r["balance"] for r in rows] == pytest.approx(balance)
        assert sum(r["share"] for r in rows) == pytest.approx(1)
        balance = [sum(balance[i] * after.get((i, j), 0) / before[i] if before[i] else balance[i] * (i == j) for i in range(5)) for j in range(5)]


def test_bucket_without_history_keeps_its_balance(snaps):
    new = snaps.where("snapshot_date = '2024-12-31'")
    rows = book.forecast_balances(new, AS_OF).collect()
    assert len({r["balance"] for r in rows if r["bucket"] == 0}) == 1
    assert {r["share"] for r in book.forecast_balances(snaps.limit(0), AS_OF).collect()} == {None}


def test_ranks_of_a_large_group_with_ties(spark):
    df = spark.range(20_000).select("id", F.when(F.col("id") % 50 == 0, None).when(F.col("id") % 7 == 0, "b").otherwise("a").alias("g"),
                                    F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") % 400).alias("v"))
    got = rank_all(df, ["g"], [F.desc("v"), F.asc("id")]).collect()
    for g in (None, "a", "b"):
        own = sorted((r for r in got if r["g"] == g), key=lambda r: (-r["v"], r["id"]))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
    assert len(got) == 20_000


def test_overdue_accounts_are_scored_by_the_saved_card(spark, tiny, tmp_path):
    fitted = {(r[0], r[1]): r["pd"] for r in collections.fit_collection_card(spark, tiny, out_dir=f"{tmp_path}/card").collect()}
    run = lambda **k: {(r["loan_id"], r["snapshot_date"]): r for r in collections.score_overdue_accounts(
        spark, tiny, card_dir=f"{tmp_path}/card/card", out_dir=f"{tmp_path}/scores", **k).collect()}
    every = run()
    assert fitted and all(every[key]["pd"] == pytest.approx(pd) for key, pd in fitted.items())
    queues = {}
    for r in every.values():
        assert r["priority"] == pytest.approx(r["pd"] * r["balance_cents"])
        queues.setdefault((r["snapshot_date"], r["bucket"]), []).append(r)
    for rows in queues.values():
        assert [r["rank"] for r in sorted(rows, key=lambda r: (-r["priority"], r["loan_id"]))] == list(range(1, len(rows) + 1))
    month = max(queues)[0]
    assert run(months=(str(month), str(month))) == {k: r for k, r in every.items() if k[1] == month}
    assert spark.read.parquet(f"{tmp_path}/scores").count() == len(every)


def test_card_scores_outlive_a_later_run(spark, tmp_path, monkeypatch):
    n, late = F.col("id"), (F.xxhash64("id") % 5 > 0).cast("int")
    rows = spark.range(3000).select(
        (n % 500).alias("loan_id"), F.date_add(F.lit("2024-01-31").cast("date"), (n / 500).cast("int")).alias("snapshot_date"),
        *[(n * k % 17 + 9 * late).cast("double").alias(f) for k, f in enumerate(collections.SAMPLE_FEATURES, 2)],
        F.when(n % 7 == 0, 1 - late).otherwise(late).alias("target"), F.when(n % 10 < 7, "train").otherwise("test").alias("part"))
    monkeypatch.setattr(collections, "collections_sample_frame", lambda p: rows)
    spark.range(1).write.parquet(f"{tmp_path}/tables/applications.parquet")
    first, second = [collections.fit_collection_card(spark, f"{tmp_path}/tables", out_dir=f"{tmp_path}/card") for _ in range(2)]
    assert sorted(first.collect()) == sorted(second.collect()) and first.count() == 900
    assert spark.read.parquet(f"{tmp_path}/card/sample").count() == 3000


def test_yearly_rate():
    rate = lambda lent, *flows: book.yearly_rate(lent, np.array([float(d) for d, _ in flows]), np.array([float(c) for _, c in flows]))
    assert rate(100, (365, 110)) == pytest.approx(0.1) and rate(100, (730, 25)) == pytest.approx(-0.5)
    assert rate(100, (0, 40), (365, 72)) == pytest.approx(0.2) and rate(100, (365, 100)) == pytest.approx(0, abs=1e-9)
    assert rate(100, (0, 90)) is None and rate(100) is None
    # 230 / q - 132 / q^2 = 100 has the rates 10% and 20%.
    assert rate(100, (365, 230), (730, -132)) == pytest.approx(0.1)


def test_return_by_grade(spark):
    day = dt.date
    loans = spark.createDataFrame([(1, 11, day(2022, 1, 1), 1000, 0.2), (2, 12, day(2022, 1, 1), 3000, 0.1), (3, None, day(2022, 1, 1), 1000, 0.3),
                                   (4, 11, day(2024, 6, 1), 9000, 0.9), (5, 13, day(2022, 1, 1), 500, 0.5)],
                                  "loan_id long, app_id long, open_date date, principal_cents long, annual_rate double")
    due = spark.createDataFrame([(1, day(2022, 6, 1)), (1, day(2024, 12, 31)), (2, day(2023, 1, 1)), (3, day(2023, 1, 1)), (4, day(2025, 1, 1)), (5, day(2023, 1, 1))],
                                "loan_id long, due_date date")
    paid = spark.createDataFrame([(1, day(2023, 1, 1), 1100), (2, day(2023, 1, 1), 1500), (3, day(2023, 1, 1), 1300), (4, day(2024, 7, 1), 100),
                                  (5, day(2022, 2, 1), 70), (5, day(2022, 2, 2), -70)], "loan_id long, paid_date date, amount_cents long")
    grades = spark.createDataFrame([(11, "A"), (12, "A"), (13, "B"), (14, "C")], "app_id long, grade string")
    got = {r["grade"]: tuple(r)[1:] for r in book.return_by_grade(loans, due, paid, grades, AS_OF).collect()}
    assert got["A"] == (2, 4000, 2600, pytest.approx(0.125), pytest.approx(-0.35))
    assert got["B"] == (1, 500, 0, 0.5, None) and set(got) == {"_all", "A", "B"}
    assert got["_all"] == (4, 5500, 3900, pytest.approx((200 + 300 + 300 + 250) / 5500), pytest.approx(book.yearly_rate(
        5500.0, np.array([365.0, 31, 32]), np.array([3900.0, 70, -70]))))
