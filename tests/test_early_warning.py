"""Warning of accounts in good standing, and the month by which loans default."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import early_warning as ew
from riskloom.operators import timing as tm
from riskloom.operators.autocard import CardEstimator
from riskloom.operators.card import PointsCard, read_card
from riskloom.plans import collections
from riskloom.plans.timing import fit_default_timing

AS_OF = "2024-12-31"
SNAPS = "loan_id long, snapshot_date date, mob int, dpd int, balance_cents long"


def month_end(index):
    return dt.date(index // 12 + (index % 12 == 11), (index + 1) % 12 + 1, 1) - dt.timedelta(days=1)


@pytest.fixture(scope="module")
def panel():
    """Month ends up to 2024-12 of 80 loans made up for the test, as {loan: [(day, dpd, balance), ...]}."""
    rnd, last, loans = random.Random(5), 2024 * 12 + 11, {}
    for loan in range(80):
        dpd, rows = 0, []
        for index in range(last - rnd.randrange(30), last + 1):
            dpd = rnd.choice([0, 0, dpd + 30, dpd + 31])
            rows.append((month_end(index), dpd, rnd.choice([0, 100, 5000])))
        loans[loan] = rows
    return loans


@pytest.fixture(scope="module")
def snaps(spark, panel):
    return spark.createDataFrame([(loan, day, k, dpd, cents) for loan, own in panel.items() for k, (day, dpd, cents) in enumerate(own)], SNAPS)


def test_outcome_of_accounts_in_good_standing(panel, snaps):
    expected = {}
    for loan, own in panel.items():
        for k, (day, dpd, cents) in enumerate(own):
            if dpd == 0 and cents > 0:
                after = [r[1] for r in own[k + 1:k + 7]]
                expected[loan, day] = int(max(after) > 60) if len(after) == 6 else None
    got = {(r["loan_id"], r["snapshot_date"]): r["target"] for r in ew.accounts_in_good_standing(snaps, AS_OF).collect()}
    assert got == expected and {0, 1, None} == set(expected.values())
    assert ew.accounts_in_good_standing(snaps.limit(0), AS_OF).count() == 0


def test_later_months_change_no_input(snaps):
    day = "2024-03-31"
    inputs = lambda rows: sorted(map(tuple, ew.accounts_in_good_standing(rows, AS_OF).filter(F.col("snapshot_date") <= day).drop("target").collect()), key=repr)
    changed = snaps.withColumn("dpd", F.when(F.col("snapshot_date") > day, 500).otherwise(F.col("dpd")))
    assert inputs(snaps) == inputs(changed)


def test_months_observed(panel, snaps):
    expected = {}
    for loan, own in panel.items():
        first = next((k for k, r in enumerate(own[:13]) if r[1] > 90), None)
        expected[loan] = (min(len(own), 13) if first is None else first + 1, first is not None)
    got = tm.months_observed(snaps, last_month=12)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected
    rows = tm.loan_months(got).groupBy("loan_id").agg(F.sum("weight"), F.max("default")).collect()
    assert {r[0]: (r[1], r[2] == 1) for r in rows} == expected


def test_without_features_the_timing_is_the_life_table(spark):
    rnd = random.Random(6)
    loans = []
    for _ in range(4000):
        default = next((m for m in range(3, 13) if rnd.random() < 0.01 * m), 99)
        last = rnd.randrange(13)
        loans.append((min(default, last) + 1, default <= last))
    got = tm.fit_timing(spark.createDataFrame(loans, "months int, defaulted boolean"), PointsCard({}, {}, {}, 0.0), 12)
    survived = 1.0
    for m in range(13):
        at_risk = [d and n == m + 1 for n, d in loans if n > m]
        survived *= 1 - sum(at_risk) / len(at_risk)
        assert spark.range(1).select(got.pd_by(m, F.lit(0.0))).first()[0] == pytest.approx(1 - survived, abs=0.004)


def test_timing_tells_risky_loans_apart_though_most_are_young(spark):
    rnd, hazard, loans = random.Random(7), {"safe": 0.01, "risky": 0.04}, []
    for i in range(8000):
        kind = rnd.choice(list(hazard))
        default = next((m for m in range(13) if rnd.random() < hazard[kind]), 99)
        last = rnd.choice([2, 4, 6, 12])
        loans.append((i, kind, min(default, last) + 1, default <= last))
    df = spark.createDataFrame(loans, "loan_id long, kind string, months int, defaulted boolean")
    card = CardEstimator(labelCol="default", weightCol="weight", categoricalCols=["kind"]).fit(tm.loan_months(df)).card
    timing = tm.fit_timing(df, card, 12)
    kinds = spark.createDataFrame([(k,) for k in hazard], "kind string")
    for row in kinds.select("kind", *[timing.pd_by(m, timing.risk()).alias(str(m)) for m in (0, 5, 12)]).collect():
        for m in (0, 5, 12):
            assert row[str(m)] == pytest.approx(1 - (1 - hazard[row["kind"]]) ** (m + 1), abs=0.03)


def test_behaviour_card_job(spark, data_root, tmp_path):
    rows = collections.fit_behaviour_card(spark, f"{data_root}/sf0.01", out_dir=str(tmp_path)).cache()
    card = read_card(spark, f"{tmp_path}/card")
    assert card.features and not {"status", "closed_date"} & set(card.features)
    assert rows.count() == rows.select("loan_id", "snapshot_date").distinct().count()
    assert rows.filter("target is null").count() and rows.filter("pd is null or pd < 0 or pd > 1").count() == 0
    train = rows.filter("part = 'train' and target is not null").agg(F.avg("pd"), F.avg("target")).first()
    assert train[0] == pytest.approx(train[1], abs=1e-4)
    by_score = [r["pd"] for r in rows.select("score", "pd").distinct().orderBy("score").collect()]
    assert by_score == sorted(by_score, reverse=True)


def test_default_timing_job(spark, data_root, tmp_path):
    rows = fit_default_timing(spark, f"{data_root}/sf0.01", out_dir=str(tmp_path)).cache()
    assert rows.count() == rows.select("app_id").distinct().count() > 0
    assert rows.filter("0 <= pd_6 and pd_6 <= pd_12 and pd_12 <= pd_18 and pd_18 <= pd_24 and pd_24 <= 1").count() == rows.count()
    assert {r[0] for r in rows.select("part").distinct().collect()} == {"train", "test", "oot"}
