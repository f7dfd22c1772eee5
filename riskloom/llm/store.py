"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import checkpoint_root


class Scratch:
    """Parquet tables of one run, kept where every executor can read them.

    A saved table cuts the lineage: when an executor is lost, later stages read
    the files again instead of recomputing what led to them. ``drop`` removes a
    table of this run that nothing reads any more; tables that a returned
    DataFrame still reads stay until the folder is cleaned.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._made = 0
        self._kept: dict[str, DataFrame] = {}

    def new_path(self) -> str:
        self._made += 1
        return f"{self.root}/{self._made:03d}"

    def save(self, df: DataFrame) -> DataFrame:
        path = self.new_path()
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.scratch_path = path
        self._kept[path] = saved
        return saved

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = getattr(table, "scratch_path", None)
            if path and path.startswith(f"{self.root}/"):
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
                self._kept.pop(path, None)

    def drop_all_but(self, *tables: DataFrame) -> None:
        """Remove every table saved so far but ``tables``."""
        stay = {table.scratch_path for table in tables}
        self.drop(*[table for path, table in list(self._kept.items()) if path not in stay])
