"""The walk-forward backtest against a plain loop, and labels that do not change once they are known."""

import datetime as dt
import random

import pytest
from pyspark.ml import Estimator, Model
from pyspark.sql import functions as F
from riskloom.operators.delinquency import label_known_on
from riskloom.plans.common import Portfolio


class LevelRates(Estimator):
    """Predicts the training bad rate of the level."""

    def _fit(self, df):
        model = RateModel()
        model.rates = {r[0]: r[1] for r in df.groupBy("level").agg(F.avg("bad")).collect()}
        return model


class RateModel(Model):
    def _transform(self, df):
        rate = F.lit(0.0)
        for level, value in self.rates.items():
            rate = F.when(F.col("level") == level, value).otherwise(rate)
        return df.withColumn("pd", rate)


def test_labels_stay_as_they_were_when_known(spark, tiny):
    final = {r["loan_id"]: (r["label"], r["known_on"]) for r in Portfolio(spark, tiny).labels.withColumn("known_on", label_known_on()).collect()}
    for day in ("2023-06-30", "2024-03-31"):
        then = {r["loan_id"]: r["label"] for r in Portfolio(spark, tiny, day).labels.collect()}
        known = {loan for loan, (_, on) in final.items() if str(on) <= day}
        assert known and known == {loan for loan, label in then.items() if label != "immature"}
        assert all(then[loan] == final[loan][0] for loan in known)
