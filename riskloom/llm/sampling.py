"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """At most ``per_class`` documents of each class, and the weight of a row of each class.

    Documents are chosen by the hash of their id among the labelled rows that
    ``usable`` allows. The weights restore the shares that the classes have among all
    of these. Rows with a null label or id are left out.
    """
    rows = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    total, chosen, weights = sum(counts.values()), [], {}
    for value, count in counts.items():
        own = rows.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()
        weights[value] = count / total / len(own)
        chosen += [(r[0], value) for r in own]
    kind = labels.schema["doc_id"].dataType.simpleString()
    sample = docs.sparkSession.createDataFrame(chosen, f"doc_id {kind}, label int")
    return docs.join(F.broadcast(sample), "doc_id"), weights
