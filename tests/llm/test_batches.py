import pyarrow as pa

from riskloom.llm.batches import _SETTING, bound_batches


def _largest(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    texts = spark.range(4000, numPartitions=1).selectExpr("repeat('word ', 1000) text")
    return texts.mapInArrow(sizes, "bytes long").agg({"bytes": "max"}).first()[0]


def test_batches_of_texts_are_bounded_unless_the_session_has_a_limit(spark):
    before = spark.conf.get(_SETTING, None)
    try:
        spark.conf.unset(_SETTING)
        bound_batches(spark)
        assert _largest(spark) < 3 << 20
        spark.conf.set(_SETTING, "8m")
        bound_batches(spark)
        assert spark.conf.get(_SETTING) == "8m"
    finally:
        spark.conf.unset(_SETTING) if before is None else spark.conf.set(_SETTING, before)
