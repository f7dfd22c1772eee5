"""Jobs over the corpus tables: each reads whole tables of a folder and returns one row per document, page, vector or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    decontamination,
    license_scan,
    main_text,
    near_copies,
    packing,
    quality,
    repeated_passages,
    token_store,
    toxicity,
    url_filter,
    vector_clusters,
    vector_copies,
)
from riskloom.llm.store import Scratch
from riskloom.llm.tokens import Vocabulary


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_copies.near_copy_components(_table(spark, folder, "documents"), Scratch(spark, "near-copies"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a store in the shared folder and read them back."""
    store = Scratch(spark, "token-store").new_path()
    token_store.write_tokens(_table(spark, folder, "documents"), store, _vocabulary(spark))
    return token_store.token_index(spark, store)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary(spark))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """What every document has of the benchmark's items."""
    return decontamination.find_benchmark_text(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), Scratch(spark, "benchmark"))


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of the labels is held out to judge the scores by."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), _fold(5) != 0)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality; a quarter of the labels is held out to judge the scores by."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"), _fold(4) != 2)
    return quality.score_quality(docs.select("doc_id", F.col("text").cast("string").alias("text")), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


#: Sites to leave out, and parts of them or others to take all the same.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the address of every page."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.page_links(pages), Scratch(spark, "urls"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return vector_copies.near_vectors(_table(spark, folder, "embeddings"), Scratch(spark, "vectors"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.learn_weights(pages))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding around eight moving centroids."""
    return vector_clusters.cluster_vectors(_table(spark, folder, "embeddings"), Scratch(spark, "clusters"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.license_report(_table(spark, folder, "documents"))
