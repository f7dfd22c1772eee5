"""Streaming daily application volumes and approval rates per channel.

Applications arrive in delivery files. Rows received within the lateness
allowance of their submission are deduplicated and counted per submission
day and channel by a windowed streaming aggregation with an event-time
watermark on ``submitted_at``, so the state of a day is dropped once no
allowed row can still arrive for it. Rows received later than that are
not counted in the day's volumes; a second stream records them, once per
application, so each day reports how many arrived too late.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.clean import level
from riskloom.session import checkpoint_root
from riskloom.sources.sinks import append_new, upsert
from riskloom.streaming.ledger import read_stream

VOLUME_COLUMNS = ["day", "channel", "n", "declines", "approval_rate", "late_dropped"]


def _channel():
    return F.coalesce(level("channel"), F.lit("unknown"))


def _late(days: int):
    return F.col("received_at") > F.col("submitted_at") + F.expr(f"INTERVAL {int(days)} DAYS")


def start_volume_streams(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         lateness_days: int = 15, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the on-time volume stream and the late-arrival stream (``availableNow`` triggers)."""
    checkpoint_root(spark)
    apps = read_stream(spark, "applications", source_dir, max_files_per_trigger)
    # Watermarks need a zoned timestamp; the session time zone maps the local wall clock one to one.
    on_time = (apps.filter(~_late(lateness_days))
               .withColumn("event_time", F.col("submitted_at").cast("timestamp"))
               .withWatermark("event_time", f"{int(lateness_days)} days")
               .dropDuplicatesWithinWatermark(["app_id"])
               .groupBy(F.window("event_time", "1 day").alias("w"), _channel().alias("channel"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.when(F.col("decision") == "decline", 1).otherwise(0)).cast("long").alias("declines"),
                    F.sum(F.when(F.col("decision") == "approve", 1).otherwise(0)).cast("long").alias("approvals")))

    def volumes(batch: DataFrame, _id) -> None:
        start = F.col("w.start").cast("timestamp_ntz")
        rows = batch.select(F.to_date(start).alias("day"), "channel", "n", "declines", "approvals",
                            F.trunc(start, "month").alias("month"))
        # Computed once: every further read of the batch would update the state again.
        upsert(rows.checkpoint(eager=True), os.path.join(out_dir, "volumes"), ["day", "channel"], "month")

    late = apps.filter(_late(lateness_days)).select(
        "app_id", F.to_date("submitted_at").alias("day"), _channel().alias("channel"),
        F.trunc("submitted_at", "month").alias("month"))

    def late_rows(batch: DataFrame, _id) -> None:
        append_new(batch.checkpoint(eager=True), os.path.join(out_dir, "late"), ["app_id"], "month")

    q1 = (on_time.writeStream.outputMode("update").foreachBatch(volumes)
          .option("checkpointLocation", os.path.join(checkpoint_dir, "volumes")).trigger(availableNow=True).start())
    q2 = (late.writeStream.foreachBatch(late_rows)
          .option("checkpointLocation", os.path.join(checkpoint_dir, "late")).trigger(availableNow=True).start())
    return [q1, q2]


def daily_volumes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report: one row per submission day and channel, with late arrivals counted apart."""
    vol = spark.read.parquet(os.path.join(out_dir, "volumes")).select("day", "channel", "n", "declines", "approvals")
    try:
        late = spark.read.parquet(os.path.join(out_dir, "late"))
        late = late.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("late_dropped"))
    except AnalysisException:  # no late row has arrived
        late = spark.createDataFrame([], "day date, channel string, late_dropped long")
    j = vol.join(late, ["day", "channel"], "full_outer")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.select("day", "channel", n.alias("n"), F.coalesce(F.col("declines"), F.lit(0)).cast("long").alias("declines"),
                    F.when(n > 0, F.col("approvals") / n).alias("approval_rate"),
                    F.coalesce(F.col("late_dropped"), F.lit(0)).cast("long").alias("late_dropped"))
