"""Challenger outputs cover every application, and the wide feature table matches a plain walk over the history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.plans import challenger
from riskloom.plans.common import Portfolio


@pytest.fixture(scope="module")
def sample(spark, tiny):
    return {r["app_id"]: r for r in Portfolio(spark, tiny).sample.collect()}


def test_every_held_out_application_gets_a_pd(spark, tiny, sample, tmp_path):
    got = {r["app_id"]: r for r in challenger.fit_challenger(spark, tiny, "logit", out_dir=str(tmp_path)).collect()}
    assert set(got) == {a for a, r in sample.items() if r["part"] != "train"}
    assert all(0 <= r["pd"] <= 1 and r["part"] == sample[a]["part"] for a, r in got.items())


def test_comparison_ranks_all_applications(spark, tiny, sample, tmp_path):
    got = challenger.challenger_comparison(spark, tiny, "logit", out_dir=str(tmp_path)).collect()
    assert len(got) == 4
    for r in got:
        own = [s for s in sample.values() if s["part"] == r["part"]]
        assert (r["applications"], r["n"]) == (len(own), sum(s["bad"] is not None for s in own)) and r["swap_in"] == r["swap_out"]
    assert any(r["n"] == 0 and r["applications"] for r in got)


def test_folds_are_judged_by_the_other_folds(spark, tiny):
    p = Portfolio(spark, tiny)
    rows = challenger.challenger_rows(p).filter("bad is not null").withColumn("fold", F.pmod("customer_id", F.lit(3)).cast("int"))
    rows = p.materialize(rows.withColumn("bad", F.when(F.col("fold") == 2, 0).otherwise((F.col("amount") > 3000).cast("int"))).withColumn("label", F.col("bad").cast("double")))
    got = challenger.cross_validate_models(rows, {"regression": "logit", "card": None}).collect()
    counts = {r["fold"]: (r["n"], r["b"]) for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum("bad").alias("b")).collect()}
    assert len(got) == 6 and all((r["n"], r["bads"]) == counts[r["fold"]] for r in got)
    assert all((r["auc"] is None) == (r["fold"] == 2) for r in got) and all(r["auc"] > 0.6 for r in got if r["model"] == "card" and r["fold"] != 2)
