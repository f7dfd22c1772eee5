"""Ingestion of raw deliveries into clean, typed, de-duplicated tables.

Invalid rows are not dropped silently: they go to a quarantine table with the
first rule they broke, so the clean table and the quarantine together account
for every distinct delivered key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.clean import DEFAULT_NULL_TOKENS, blank_as_null, code, level, null_token
from riskloom.sources.sinks import default_path, write_partitions
from riskloom.sources.tables import SCHEMAS, read_table

CLEAN_APPLICATION_COLUMNS = [
    "app_id", "customer_id", "submitted_at", "received_at", "submitted_month", "product_code", "channel", "amount",
    "term_months", "income", "employment_years", "housing", "inquiries_6m", "bureau_score", "debt_to_income",
    "purpose", "documents", "decision"]


def tagged_applications(apps: DataFrame, products: DataFrame) -> DataFrame:
    """One normalised row per distinct ``app_id``, with the ``reason`` to reject it or null.

    Codes are canonicalised (product upper case, channel and housing lower
    case, all trimmed, blanks null), non-finite ratios become null, purpose
    is trimmed and document lists are de-duplicated and sorted. Special codes
    (-1, 0) are kept. A row is quarantined when its amount or term is not
    positive or its product code is unknown; ``reason`` then names the first rule it broke.
    """
    dedup = apps.dropDuplicates(["app_id"])
    known = products.select(code("product_code").alias("_code"), F.lit(True).alias("_known"))
    dti = F.col("debt_to_income")
    norm = dedup.select(
        "app_id", "customer_id", "submitted_at", "received_at",
        F.trunc("submitted_at", "month").alias("submitted_month"),
        code("product_code").alias("product_code"), level("channel").alias("channel"), "amount", "term_months",
        "income", "employment_years", level("housing").alias("housing"), "inquiries_6m", "bureau_score",
        F.when(F.isnan(dti) | (F.abs(dti) == float("inf")), F.lit(None).cast("double")).otherwise(dti)
        .alias("debt_to_income"),
        blank_as_null(F.trim("purpose")).alias("purpose"),
        F.when(F.col("documents").isNotNull(), F.array_sort(F.array_distinct("documents"))).alias("documents"),
        blank_as_null("decision").alias("decision"))
    joined = norm.join(known, norm["product_code"] == known["_code"], "left")
    reason = (F.when(~(F.coalesce(F.col("amount"), F.lit(0.0)) > 0), "non_positive_amount")
              .when(~(F.coalesce(F.col("term_months"), F.lit(0)) > 0), "non_positive_term")
              .when(F.col("_known").isNull(), "unknown_product"))
    return joined.withColumn("reason", reason).select(*CLEAN_APPLICATION_COLUMNS, "reason")


def clean_applications(apps: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` frames of :func:`tagged_applications`."""
    tagged = tagged_applications(apps, products)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def ingest_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the delivered applications by month and return the valid ones.

    Valid and rejected rows share one table, so a corrected delivery of a month
    replaces both, and an application is never in two places.
    """
    path = os.path.join(default_path(spark, "applications", out_dir, data_dir), "applications")
    tagged = tagged_applications(read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "products"))
    write_partitions(tagged, path, ["submitted_month"])
    return spark.read.schema(tagged.schema).parquet(path).filter(F.col("reason").isNull()).select(*CLEAN_APPLICATION_COLUMNS)


def write_bureau_history(spark: SparkSession, known: DataFrame, out_dir: str | None = None,
                         data_dir: str = "") -> DataFrame:
    """Write distinct bureau events (with ``known_at``) partitioned by event month."""
    path = default_path(spark, "bureau_history", out_dir, data_dir)
    cols = ["event_id", "customer_id", "event_at", "known_at", "event_type", "lender", "amount", "days_late",
            "source"]
    write_partitions(known.select(*cols, F.trunc("event_at", "month").alias("event_month")), path, ["event_month"])
    return spark.read.parquet(path).select(*cols)


def load_sample(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                null_tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Read a sample with a declared schema, nulling tokens, non-finite doubles and bad casts.

    CSV and JSON are read as strings and cast with ``try_cast``, so a value
    that does not parse becomes null instead of failing the job. Every row
    is kept, repeats included. Quoted CSV values may hold line breaks, so one
    task reads each CSV file: deliver large samples in many files.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        src = {f.name: F.col(f.name) for f in schema.fields}
    else:
        as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        reader = spark.read.schema(as_text)
        raw = reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path) if fmt == "csv" else reader.json(path)
        src = {f.name: F.col(f.name) for f in schema.fields}
    out = []
    for f in schema.fields:
        c = src[f.name]
        if isinstance(f.dataType, T.StringType):
            out.append(null_token(c.cast("string"), null_tokens).alias(f.name))
            continue
        if fmt != "parquet":
            c = null_token(c, null_tokens)
        typed = c.try_cast(f.dataType) if hasattr(c, "try_cast") else c.cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            typed = F.when(F.isnan(typed) | (F.abs(typed) == float("inf")), F.lit(None).cast(f.dataType)).otherwise(typed)
        out.append(typed.alias(f.name))
    return raw.select(*out)


SAMPLE_COLUMNS = ["app_id", "customer_id", "submitted_at", "product_code", "channel", "amount", "term_months",
                  "income", "employment_years", "housing", "inquiries_6m", "bureau_score", "debt_to_income",
                  "purpose", "decision"]


def sample_schema() -> T.StructType:
    fields = {f.name: f for f in SCHEMAS["applications"].fields}
    return T.StructType([fields[c] for c in SAMPLE_COLUMNS])


def load_application_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application sample read from Parquet with the declared sample schema."""
    return load_sample(spark, os.path.join(data_dir, "applications.parquet"), "parquet", sample_schema())
