"""Backtest of the application card as it would have run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.backtest import walk_forward
from riskloom.operators.delinquency import label_known_on
from riskloom.plans.cards import application_estimator
from riskloom.plans.common import AS_OF, Portfolio


def dated_labels(p: Portfolio) -> DataFrame:
    """Features and label of every application whose loan turned out good or bad, with the day this was known."""
    labels = p.labels.where(F.col("bad").isNotNull()).select("app_id", "bad", label_known_on().alias("known_on"))
    return p.materialize(p.features.join(labels, "app_id"))


def walk_forward_backtest(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Refit the card each quarter on the labels known by then and judge it on that quarter's applicants."""
    report = walk_forward(dated_labels(Portfolio(spark, data_dir, as_of)), application_estimator())
    return report.withColumnRenamed("period", "quarter")
