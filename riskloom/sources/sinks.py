"""Sinks: partitioned tables where a rerun replaces only what it rewrites."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskloom.session import checkpoint_root, table_root


def default_path(spark: SparkSession, name: str, out_dir: str | None, source: str = "") -> str:
    """``out_dir`` when given, else ``<warehouse>/riskloom/<source key>/<name>``.

    The source key is a short hash of the input folder, so tables a job keeps
    between runs never mix rows derived from different inputs.
    """
    if out_dir:
        return out_dir
    key = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12] if source else "default"
    return os.path.join(table_root(spark), key, name)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished table lies at ``path``, on any storage that Spark can reach."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Dynamic partition overwrite leaves every partition absent from ``df``
    untouched, so rerunning a month rewrites that month alone and writing
    the same frame twice gives the same table. A large partition is written
    by several tasks.
    """
    (df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_partitions(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_scores(df: DataFrame, path: str, partition_by: str = "submitted_month") -> DataFrame:
    """Write scored rows by month (replacing only those months) and return the table."""
    cols = ["app_id", partition_by, "score", "pd", "grade"] + [c for c in df.columns if c not in
                                                                ("app_id", partition_by, "score", "pd", "grade")]
    write_partitions(df.select(*cols), path, [partition_by])
    out = df.sparkSession.read.parquet(path)
    return out.select(*cols)


def _existing(spark: SparkSession, path: str, partition_col: str, values: list) -> DataFrame | None:
    """Rows of the table at ``path`` in the given partitions, or None when the table does not exist yet."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return None
    return table.filter(F.col(partition_col).isin(values))


def append_new(df: DataFrame, path: str, key: list[str], partition_col: str) -> int:
    """Append the rows of ``df`` whose ``key`` is not yet in the table; returns how many were added.

    Only the partitions the new rows fall into are read, so the cost follows
    the batch, not the table. Replaying a batch (after a restart) adds
    nothing, which makes a streaming sink built on it exactly-once.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    batch = df.dropDuplicates(key)
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not values:
        return 0
    old = _existing(spark, path, partition_col, values)
    new = batch if old is None else batch.join(old.select(*key), key, "left_anti")
    new = new.checkpoint(eager=True)
    added = new.count()
    if added:
        new.select(*df.columns).hint("rebalance", F.col(partition_col)).write.mode("append") \
            .partitionBy(partition_col).parquet(path)
    return added


def upsert(df: DataFrame, path: str, key: list[str], partition_col: str) -> None:
    """Merge ``df`` into the table by ``key``: matched rows are replaced, new rows inserted.

    Only the partitions holding the incoming rows are rewritten (dynamic
    partition overwrite); the merged partitions are checkpointed first so
    the write never reads the files it replaces. Merging the same rows
    twice leaves the table unchanged.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    batch = df.dropDuplicates(key)
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not values:
        return
    old = _existing(spark, path, partition_col, values)
    merged = batch if old is None else old.join(batch.select(*key), key, "left_anti") \
        .select(*df.columns).unionByName(batch.select(*df.columns))
    merged = merged.checkpoint(eager=True)
    write_partitions(merged, path, [partition_col])
