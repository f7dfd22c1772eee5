"""Cards with points in one direction, on made-up applicants and on the small tables."""

import numpy as np
import pytest

from riskloom.operators import directional as di
from riskloom.operators.card import read_card
from riskloom.plans import cards


def test_pooling_joins_the_worst_break_first():
    ranges = [di.Range(None, 1, 90, 10), di.Range(1, 2, 50, 50), di.Range(2, 3, 80, 20), di.Range(3, None, 95, 5)]
    left, joined = di.pool_ranges(ranges, 315, 85, di.FALLS)
    assert [(r.lo, r.hi, r.good, r.bad) for r in left] == [(None, 2, 140, 60), (2, 3, 80, 20), (3, None, 95, 5)]
    assert len(joined) == 1 and joined[0][1] == pytest.approx(np.log(50 / 50 / (10 / 90)))
    left, joined = di.pool_ranges(ranges, 315, 85, di.RISES)
    woe = [r.woe(315, 85) for r in left]
    assert woe == sorted(woe) and left[0].lo is None and left[-1].hi is None and sum(r.bad for r in left) == 85


def test_a_feature_that_runs_the_other_way_is_dropped(spark):
    rng = np.random.default_rng(3)
    n = 3000
    income, late = rng.uniform(0, 100, n), rng.integers(0, 6, n)
    bad = rng.random(n) < 1 / (1 + np.exp(1.5 + income / 40 - late / 2))
    other = np.where(rng.random(n) < 0.7, income, rng.uniform(0, 100, n)) + 40 * bad  # safer values, yet more bads
    rows = [(None if i % 50 == 0 else float(a), -1 if i % 40 == 0 else int(b), float(c), int(y)) for i, (a, b, c, y) in enumerate(zip(income, late, other, bad))]
    df = spark.createDataFrame(rows, "income double, late int, other double, bad int")
    card, log = di.fit_directional_card(df, {"income": di.FALLS, "late": di.RISES, "other": di.FALLS}, {"late": [-1]})
    assert set(card.features) == {"income", "late"} and {r["feature"] for r in log if r["decision"] == "drop"} == {"other"}
    for feature, sign in (("income", 1), ("late", -1)):
        points = card.bin_points(feature)
        ranges = [sign * points[b] for b, _, _ in card.bins[feature].range_bins()]
        assert len(ranges) > 2 and ranges == sorted(ranges)
    assert -1 in card.bin_points("income") and -2 in card.bin_points("late")


def test_saved_card_scores_like_the_returned_rows(spark, tiny, tmp_path):
    rows = cards.fit_directional_card(spark, tiny, str(tmp_path)).collect()
    card = read_card(spark, f"{tmp_path}/card")
    assert {r["feature"] for r in rows} == {*card.features, "_base"} and spark.read.parquet(f"{tmp_path}/decisions").count()
    for feature in card.features:
        own = sorted((r for r in rows if r["feature"] == feature and r["kind"] == "range"), key=lambda r: r["bin_id"])
        assert own[0]["lo"] is None and own[-1]["hi"] is None and all(a["hi"] == b["lo"] for a, b in zip(own, own[1:]))
        sign = 1 if cards.EXPECTED_RISK[feature] == di.FALLS else -1
        assert all(sign * (b["points"] - a["points"]) >= 0 for a, b in zip(own, own[1:]))
