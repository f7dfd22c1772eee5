"""Scoring applications as they arrive, exactly once each, with a saved card.

Each micro-batch builds the model features of its applications (age from
the borrower table as it stands at scoring time), scores them with the card
loaded once at start-up (a single projection) and appends only application
ids not yet in the score table, so repeated deliveries and replayed batches
never produce a second row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.prepare import application_features
from riskloom.operators.card import PointsCard, grade_expr
from riskloom.sources.sinks import append_new
from riskloom.streaming.ledger import read_stream

SCORE_COLUMNS = ["app_id", "score", "pd", "grade"]


def start_scoring_stream(spark: SparkSession, source_dir: str, card: PointsCard, borrowers_dir: str, out_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the scoring stream (``availableNow`` trigger); scores land in ``out_dir`` by month."""
    apps = read_stream(spark, "applications", source_dir, max_files_per_trigger)

    def score_batch(batch: DataFrame, _id) -> None:
        borrowers = spark.read.parquet(borrowers_dir)
        feats = application_features(batch, borrowers)
        scored = feats.select("app_id", F.trunc("submitted_at", "month").alias("submitted_month"),
                              card.score_expr().alias("score"))
        scored = scored.select("app_id", "score", card.pd_expr(F.col("score")).alias("pd"),
                               grade_expr(F.col("score")).alias("grade"), "submitted_month")
        append_new(scored, out_dir, ["app_id"], "submitted_month")

    return (apps.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*SCORE_COLUMNS)
