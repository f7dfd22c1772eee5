"""Streaming jobs over small deliveries made up for the tests."""

from __future__ import annotations

import datetime as dt

from riskloom.sources.tables import SCHEMAS
from riskloom.streaming import volumes


def deliver(spark, table, folder, rows):
    """Write a delivery file; columns that a row leaves out are null."""
    full = [tuple(row.get(name) for name in SCHEMAS[table].names) for row in rows]
    spark.createDataFrame(full, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def rows_read(queries):
    for query in queries:
        query.awaitTermination()
    return sum(p["numInputRows"] for query in queries for p in query.recentProgress)


def test_each_delivery_is_counted_in_one_pass(spark, tmp_path):
    at = lambda n: dt.datetime(2024, 1, n, 12)
    app = lambda key, sent, came, decision: dict(app_id=key, channel="web", decision=decision, submitted_at=at(sent), received_at=at(came))
    source, out = f"{tmp_path}/applications", f"{tmp_path}/out"
    deliver(spark, "applications", source, [app(1, 1, 2, "approve"), app(1, 1, 2, "approve"), app(2, 1, 3, "decline"), app(3, 1, 30, "decline")])
    # Two streams read the delivery: one for the volumes, one for late rows.
    assert rows_read(volumes.start_volume_streams(spark, source, out, f"{tmp_path}/state")) == 8
    assert [tuple(r) for r in volumes.daily_volumes(spark, out).collect()] == [(dt.date(2024, 1, 1), "web", 2, 1, 0.5, 1)]
