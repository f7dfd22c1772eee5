"""Near-duplicate embeddings by sorted projection passes.

In each pass the vectors are ordered by a string of random projection signs, and each is
compared with its neighbours in that order. Similar pairs are united across the passes,
which come in rounds. The last round is the one that unites nothing more, so that the
number of passes follows the table: the more vectors, the seldomer a pair is adjacent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import bound_batches
from riskloom.llm.components import connected_components
from riskloom.llm.store import Scratch

#: Passes in a round, and signs that order the vectors of a pass.
PASSES, BITS = 6, 63
#: A vector is compared with at least this many others before and after it.
WINDOW = 512
#: Bytes of unit vectors in a sorted partition, and the least number of partitions, which spreads small tables.
PARTITION_BYTES, PARTITIONS = 1 << 26, 8
#: Vectors of a component that are multiplied with as many others at once to count their links.
BLOCK = 512
#: Tasks that a label which many rows share is spread over.
SALTS = 16


def _unit(batches):
    """Unit vectors in double precision; vectors that cannot have a cosine are left out."""
    for batch in batches:
        ids, rows = [], []
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = vector.values
            if values is None or not len(values) or values.null_count:
                continue
            x = values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(x).max()
            if np.isfinite(largest) and largest > 0:
                x = x / largest
                ids.append(vec_id)
                rows.append((x / np.linalg.norm(x)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["vec_id", "unit"])


def _by_size(units: np.ndarray):
    """The places of the vectors of each length, and these vectors as a matrix."""
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        yield own, np.frombuffer(b"".join(units[own]), np.float64).reshape(len(own), -1)


def _sum(batches):
    for batch in batches:
        x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.float64).reshape(batch.num_rows, -1)
        total = x.sum(axis=0) if len(x) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])


def _signs(first: int, mean: np.ndarray):
    """Each vector once for every pass of a round, with the signs of its projections as one integer.

    Vectors as long as ``mean`` are taken relative to it: where all share a direction,
    the projections would otherwise hardly differ.
    """
    def order(batches):
        for batch in batches:
            parts = list(_by_size(np.array(batch.column("unit").to_pylist(), object)))
            for number in range(first, first + PASSES):
                signs = np.zeros(batch.num_rows, np.int64)
                for own, x in parts:
                    planes = np.random.default_rng((number, x.shape[1])).standard_normal((x.shape[1], BITS))
                    signs[own] = ((x - mean if x.shape[1] == len(mean) else x) @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(batch.num_rows, number)), pa.array(signs), *batch.columns], ["pass", "signs", "vec_id", "component", "unit"])
    return order


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` for all i; ``root`` has the smallest member of each node's set."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        root[np.maximum(root[a], root[b])] = np.minimum(root[a], root[b])
        while (root[root] != root).any():
            root[:] = root[root]


def _united(components: np.ndarray, units: np.ndarray, fresh: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Components that similar vectors connect, each with the smallest that it reaches; only pairs with a vector from ``fresh`` on."""
    labels, place = np.unique(components, return_inverse=True)
    root = np.arange(len(labels))
    for own, x in _by_size(units):
        new = np.searchsorted(own, fresh)
        a, b = np.nonzero(x[new:] @ x.T >= least)
        _unite(root, place[own[new + a]], place[own[b]])
    moved = root != np.arange(len(root))
    return labels[moved], labels[root[moved]]


def _compare_neighbours(least: float):
    """From sorted vectors: connected components, and the rows at both ends of the partition, which the next ones are compared with."""
    def rows(a, b, edge, unit):
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(edge, pa.int32()), pa.array(unit, pa.binary())],
                                          ["a", "b", "edge", "unit"])

    def compare(batches):
        number, read = TaskContext.get().partitionId(), 0
        components, units = np.zeros(0, np.int64), np.zeros(0, object)
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW):
                part = batch.slice(start, WINDOW)
                fresh = len(units)
                components = np.concatenate([components, part.column(0).to_numpy()])
                units = np.concatenate([units, np.array(part.column(1).to_pylist(), object)])
                a, b = _united(components, units, fresh, least)
                yield rows(a, b, [None] * len(a), [None] * len(a))
                head = max(0, min(WINDOW - read, part.num_rows))
                yield rows(components[fresh:fresh + head], [None] * head, [number] * head, units[fresh:fresh + head])
                read += part.num_rows
                components, units = components[-WINDOW:], units[-WINDOW:]
        yield rows(components, [None] * len(units), [number + 1] * len(units), units)
    return compare


def _compare_edges(least: float):
    def compare(found: pd.DataFrame) -> pd.DataFrame:
        a, b = _united(found["a"].to_numpy(), found["unit"].to_numpy(), 0, least)
        return pd.DataFrame({"a": a, "b": b})
    return compare


def _count_links(least: float):
    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """How many vectors of the right block each of the left one is linked to, itself included."""
        found = np.zeros(len(left), np.int64)
        others = list(_by_size(right["unit"].to_numpy()))
        for own, x in _by_size(left["unit"].to_numpy()):
            for theirs, y in others:
                if x.shape[1] == y.shape[1]:
                    same = left["component"].to_numpy()[own, None] == right["component"].to_numpy()[None, theirs]
                    found[own] += ((x @ y.T >= least) & same) @ right["copies"].to_numpy()[theirs]
        return pd.DataFrame({"vec_id": left["vec_id"], "linked": found})
    return count


def _look_up(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Left join on a key that very many ``rows`` may share; ``table`` has one row for each of its keys."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)))
    return salted.join(table.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))), [key, "salt"], "left").drop("salt")


def _components(units: DataFrame, scratch: Scratch, least: float) -> DataFrame:
    """``units (vec_id, unit)`` with the ``component`` that the passes put each vector in."""
    size = F.length("unit")
    volume, common = units.groupBy(size.alias("size")).count().agg(F.sum(F.col("size") * F.col("count")), F.max_by("size", "count")).first()
    if not volume:
        return units.withColumn("component", F.col("vec_id"))
    sums = units.where(size == common).select("unit").mapInArrow(_sum, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    mean = np.array([r["total"] for r in sums.orderBy("place").collect()])
    mean /= units.where(size == common).count()

    partitions = max(PARTITIONS, -(-PASSES * volume // PARTITION_BYTES))
    current, first = scratch.save(units.select("vec_id", F.col("vec_id").alias("component"), "unit")), 0
    while True:
        order = ["pass", size, "signs", "vec_id"]
        listed = current.mapInArrow(_signs(first, mean), "pass long, signs long, vec_id long, component long, unit binary")
        ordered = listed.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
        found = scratch.save(ordered.select("component", "unit").mapInArrow(_compare_neighbours(least), "a long, b long, edge int, unit binary"))
        edges = found.where("edge is not null").groupBy("edge").applyInPandas(_compare_edges(least), "a long, b long")
        moved = connected_components(found.where("edge is null").select("a", "b").unionByName(edges), scratch)
        scratch.drop(found)
        if moved.isEmpty():
            return current
        label = F.coalesce("moved", "component").alias("component")
        following = scratch.save(_look_up(current, "component", moved.toDF("component", "moved")).select("vec_id", label, "unit"))
        scratch.drop(current, moved)
        current, first = following, first + PASSES


def _block_meetings(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Left and right sides of all meetings ``place, i, j``: large components in blocks, small ones several to a place."""
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    places = members.agg(F.ceil(F.count("*") / BLOCK)).first()[0] or 1

    def large(yes: Column, no: Column) -> Column:
        return F.when(F.col("size") > BLOCK, yes).otherwise(no)

    sizes = sizes.where("size > 1").select(
        "component", large(F.ceil(F.col("size") / BLOCK), F.lit(1)).alias("blocks"),
        large(F.col("component"), F.pmod(F.xxhash64("component"), F.lit(places))).alias("place"))
    dealt = _look_up(members, "component", sizes).where("blocks is not null").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["vec_id", "component", "unit", "copies", "place"]
    left = dealt.select(*columns, F.col("block").alias("i"), others.alias("j"))
    return left, dealt.select(*columns, others.alias("i"), F.col("block").alias("j")).toDF(*left.columns)


def near_vectors(vectors: DataFrame, scratch: Scratch, least: float = 0.95) -> DataFrame:
    """Group ``vectors (vec_id, embedding)`` that are linked by a cosine of ``least`` or more.

    Returns ``vec_id, n_links, component_id, kept``: the number of other vectors linked
    directly, the smallest id reachable by links, and whether that is the vector itself.
    A pair that was never adjacent in a pass, nor connected through others, is missed.
    Within a component all links are counted. Exact copies are compared once for all.

    Vectors that are null, empty or zero, or that hold null or non-finite components link
    with nothing, and vectors of different length do not link. Rows of equal id count as
    one vector of which any is taken; each row is returned. Other columns are ignored.
    """
    bound_batches(vectors.sparkSession)
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    units = ids.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(_unit, "vec_id long, unit binary")
    units = scratch.save(units.dropDuplicates(["vec_id"]).withColumn("digest", F.md5("unit")))
    distinct = scratch.save(units.groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.first("unit").alias("unit"), F.count("*").alias("copies")))

    grouped = _components(distinct.select("vec_id", "unit"), scratch, least)
    members = scratch.save(distinct.join(grouped.select("vec_id", "component"), "vec_id"))
    left, right = _block_meetings(members)
    keys = ["place", "i", "j"]
    counts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_count_links(least), "vec_id long, linked long")
    counts = counts.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    found = members.join(counts, "vec_id", "left").where("copies > 1 or linked > 1")
    found = scratch.save(found.select("digest", (F.coalesce("linked", "copies") - 1).alias("n_links"), F.col("component").alias("component_id")))

    result = _look_up(ids.select("vec_id").join(units.select("vec_id", "digest"), "vec_id", "left"), "digest", found)
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
