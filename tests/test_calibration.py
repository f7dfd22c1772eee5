"""Held-out comparison of score-to-PD mappings, their storage, and grade stability."""

import datetime as dt
import math

import numpy as np
import pytest
from riskloom.plans.monitoring import grade_stability


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(6)
    score = rng.normal(560, 40, 2000).round()
    bad = rng.random(2000) < 1 / (1 + np.exp((score - 540) / 15))
    return spark.createDataFrame([(float(s), int(b), i % 5) for i, (s, b) in enumerate(zip(score, bad))], "score double, bad int, fold int")


def test_grade_stability(spark):
    months = {dt.date(2022, 5, 1): "AAB", dt.date(2022, 9, 1): "BBCD", dt.date(2023, 2, 1): "ABBBE", dt.date(2024, 1, 1): "C"}
    df = spark.createDataFrame([(m, g) for m, grades in months.items() for g in grades], "submitted_month date, grade string")
    got = {(r["month"], r["grade"]): r for r in grade_stability(df, 2022).collect()}
    assert len(got) == 12
    for month in (dt.date(2023, 2, 1), dt.date(2024, 1, 1)):
        total = 0
        for g in "ABCDE":
            e, a = "AABBBCD".count(g) / 7, months[month].count(g) / len(months[month])
            term = (max(a, 1e-4) - max(e, 1e-4)) * math.log(max(a, 1e-4) / max(e, 1e-4))
            assert tuple(got[month, g])[2:] == (months[month].count(g), pytest.approx(e), pytest.approx(a), pytest.approx(term))
            total += term
        assert tuple(got[month, "_total"])[2:] == (len(months[month]), 1.0, 1.0, pytest.approx(total))
