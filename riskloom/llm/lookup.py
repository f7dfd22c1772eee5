"""Rows looked up by their ids without moving the others between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids are marked by hash in so many bits, cut into parts of as many as Spark's bitmaps have.
MARKS, PART = 1 << 24, 1 << 15


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have one of the ``doc_id`` of ``ids``, and those that have none of them.

    Every task gets the ids as marks in two megabytes of bits, however many there are, so
    rows with long texts stay where they are read. Now and then another id has the same
    mark: a join with ``ids`` must follow for the first part, and has few rows to move.
    """
    def mark(table: DataFrame):
        return F.xxhash64(table["doc_id"].cast("long")).bitwiseAND(MARKS - 1)

    own = ids.select(mark(ids).alias("mark")).groupBy(F.floor(F.col("mark") / PART).alias("part")).agg(
        F.bitmap_construct_agg(F.col("mark") % PART).alias("bits"))
    at = mark(rows) % PART
    joined = rows.join(F.broadcast(own), F.floor(mark(rows) / PART) == own["part"], "left")
    byte = F.conv(F.hex(F.substring(own["bits"], F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    columns = [rows[c] for c in rows.columns]
    return joined.where(marked).select(*columns), joined.where(~marked).select(*columns)
