"""Size of the record batches that Spark and its Python workers exchange."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, most: str = "2m") -> None:
    """Let record batches end at ``most`` bytes, unless the session has its own limit.

    By default they end at ten thousand rows. With whole texts these are tens of
    megabytes, which an executor holds several times over for each of its tasks.
    """
    if spark.conf.get(_SETTING, None) is None:
        spark.conf.set(_SETTING, most)
