"""Jobs on the fitted application card: what must hold whatever the card."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import autocard
from riskloom.plans import cards, monitoring
from riskloom.plans.common import Portfolio


def test_calibrated_pd_never_rises_with_the_score_and_has_the_bad_rate_of_its_rows(spark, tiny):
    rows = cards.calibrate(spark, tiny).join(Portfolio(spark, tiny).labelled.select("app_id", "bad", "part"), "app_id", "left").collect()
    by_score = [r["pd_calibrated"] for r in sorted(rows, key=lambda r: (r["score"], -r["pd_calibrated"]))]
    assert all(a >= b for a, b in zip(by_score, by_score[1:])) and 0 <= by_score[-1] <= by_score[0] <= 1
    fitted = [r for r in rows if r["part"] == "test"]
    assert fitted and sum(r["pd_calibrated"] for r in fitted) == pytest.approx(sum(r["bad"] for r in fitted))


def test_shifts_of_the_features_add_up_to_that_of_the_score(spark, tiny):
    total = F.col("feature") == "_total"
    months = monitoring.score_shift(spark, tiny).groupBy("month").agg(
        F.sum(F.when(total, F.col("shift"))).alias("score"), F.coalesce(F.sum(F.when(~total, F.col("shift"))), F.lit(0.0)).alias("features")).collect()
    assert len(months) > 12
    for m in months:
        assert m["score"] == pytest.approx(m["features"], abs=1e-6)


def test_binning_of_the_automatic_card_is_chosen_on_the_train_part(spark, data_root, tmp_path, monkeypatch):
    good, useless = dict(binning="chimerge", maxBins=6), dict(binning="quantile", maxBins=5, forceDrop=["bureau_score", "channel", *cards.MODEL_NUMERIC])
    monkeypatch.setattr(cards, "AUTO_BINNINGS", [useless, good])
    monkeypatch.setattr(cards, "AUTO_OVERRIDES", {"forceDrop": ["channel"]})
    rows = cards.auto_fit_card(spark, f"{data_root}/sf0.1", str(tmp_path)).collect()
    scores = [r["value"] for r in spark.read.parquet(f"{tmp_path}/decisions").filter("step = 'choice'").collect()]
    assert len(scores) == 2 and max(scores) != min(scores)
    assert ("bureau_score" in {r["feature"] for r in rows}) == (max(scores) == scores[1])


def test_automatic_card_of_few_rows_takes_the_first_binning(spark, tiny, tmp_path):
    rows = {r["feature"] for r in cards.auto_fit_card(spark, tiny, str(tmp_path)).collect()}
    log = spark.read.parquet(f"{tmp_path}/decisions")
    assert {"amount", "_base"} <= rows and "channel" not in rows
    assert log.filter("step = 'choice'").count() == 0 and log.filter("decision = 'chimerge'").count() > 0


def test_cross_validation_reports_each_number_of_bins(spark, data_root):
    rows = cards.cross_validate(spark, f"{data_root}/sf0.01").collect()
    assert {r["params"] for r in rows} == {"maxBins=4", "maxBins=6", "maxBins=8"}
    assert all(0 < r["mean_auc"] < 1 and r["std_auc"] >= 0 and r["n_folds"] == 5 for r in rows)


def test_settings_that_read_the_same_values_count_them_once(spark, monkeypatch):
    rows = spark.range(400).select((F.col("id") % 40).cast("double").alias("a"), (F.col("id") * 7 % 31).cast("double").alias("b"),
                                   ((F.col("id") % 40 + F.col("id") * 11 % 29) > 40).cast("int").alias("bad"))
    counted, count = [], autocard.bn.value_counts
    monkeypatch.setattr(autocard.bn, "value_counts", lambda *args: counted.append(args) or count(*args))
    est = autocard.CardEstimator(numericCols=["a", "b"])
    settings = [{est.maxBins: n} for n in (3, 8)]
    together = dict(est.fitMultiple(rows, settings))
    assert len(counted) == 1
    for i, setting in enumerate(settings):
        alone = est.fit(rows, setting)
        assert together[i].card.frame(spark).collect() == alone.card.frame(spark).collect() and together[i].log == alone.log
    assert len(counted) == 3
    dropped = dict(est.fitMultiple(rows, [{est.forceDrop: ["a"]}]))[0]
    assert "a" not in dropped.card.bins
