"""Rows are told apart by ids without a shuffle."""

from pyspark.sql import functions as F

from riskloom.llm.lookup import split_by_ids


def test_every_row_with_a_given_id_is_in_the_first_part(spark):
    rows = spark.range(3000).select(F.col("id").cast("int").alias("doc_id"), F.lit("text").alias("part"), F.col("id").alias("bits"))
    rows = rows.unionByName(rows.where("doc_id < 5")).unionByName(rows.limit(1).withColumn("doc_id", F.lit(None).cast("int")))
    ids = spark.range(0, 3000, 3).toDF("doc_id")
    found, others = split_by_ids(rows, ids)
    assert found.columns == others.columns == rows.columns
    assert found.count() + others.count() == rows.count()
    assert found.join(ids, "doc_id").count() == rows.join(ids, "doc_id").count() == 1002
    assert others.join(ids, "doc_id").isEmpty()
    assert found.count() < 1010


def test_no_ids_leave_all_rows_in_the_second_part(spark):
    rows = spark.range(10).toDF("doc_id")
    found, others = split_by_ids(rows, rows.limit(0))
    assert (found.count(), others.count()) == (0, 10)
