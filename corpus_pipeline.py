"""Prepare the documents of a corpus for training: filter, deduplicate, decontaminate and pack.

``run`` applies the stages to the table ``documents`` of a folder. Each stage gets what
the one before it kept, written and read again, so that a lost executor costs no more
than the work of its stage. Null and empty texts are judged like any other, rows with the
same id and text count once, an empty table gives an empty result, and further columns of
``documents`` pass through, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontamination, near_copies, packing, quality, repeated_passages
from riskloom.llm.lookup import split_by_ids
from riskloom.llm.store import Scratch
from riskloom.llm.tokens import Vocabulary

#: Probability of good quality that a document needs to stay.
LEAST_QUALITY = 0.7


def _set_aside(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with its column ``name``, if there is one, under a free name, since a stage adds its own."""
    free = name
    while free in docs.columns:
        free = f"_{free}"
    return docs.withColumnRenamed(name, free)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the table ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = _set_aside(docs, "score")
    scored = quality.score_quality(rows, quality.fit_quality(docs, labels, F.lit(True)))
    return scored.where(F.col("score") >= LEAST_QUALITY).select(*rows.columns).toDF(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows with the same id and text one stays.
    """
    scratch = Scratch(spark, "pipeline-near-copies")
    groups = near_copies.near_copy_components(docs, scratch)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    doubtful, alone = split_by_ids(docs, copies.unionByName(repeated))
    kept = doubtful.join(copies, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(once.select(*docs.columns)).unionByName(again.select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the passages that an earlier document has; ``n_chars`` follows the new texts."""
    rows = _set_aside(docs, "n_removed")
    cut = repeated_passages.remove_repeated_passages(rows)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cut.select(*rows.columns).toDF(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of an item of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_benchmark_text(docs, benchmark, Scratch(spark, "pipeline-benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; one row with its token ids for each piece of a document."""
    return packing.pack_documents(docs, Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        kept = scratch.save(stage(spark, docs, folder))
        scratch.drop(docs)
        docs = kept
    return docs
