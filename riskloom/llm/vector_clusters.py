"""Clusters of embeddings around moving centroids, in exact integer arithmetic.

Every vector keeps two bounds from round to round: how far its own centroid is at most,
and how near any other one is at least. While the first stays below the second, the vector
cannot change its cluster and is not compared with the centroids. After centroids moved,
the lower bound is loosened only by what the geometry of the vector's cluster allows: all
its members lie in a sphere, and a centroid that moves sideways or away from this sphere
comes nearer to them by less than it moved. Only vectors whose bounds meet are compared
with all centroids again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import bound_batches
from riskloom.llm.store import Scratch

_STATE = "vec_id long, point binary, cluster int, upper double, lower double"
#: Whole components stay below this, so that 64-bit integers hold every squared distance.
_LARGEST = 1 << 27
#: Bounds closer than this part of their size count as met; it covers their rounding errors.
_SLACK = 1e-9


def _whole_points(size: int, scale: float):
    """Vectors as 32-bit integers, without those that are null, of another size or not finite."""
    def convert(batches):
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False))
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            x = np.floor(scale * x)
            usable = (np.abs(x) < _LARGEST).all(axis=1)
            points = [row.tobytes() for row in x[usable].astype("<i4")]
            n = len(points)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.array(points, pa.binary()), pa.array(np.zeros(n, np.int32)),
                 pa.array(np.full(n, np.inf)), pa.array(np.full(n, -np.inf))], ["vec_id", "point", "cluster", "upper", "lower"])
    return convert


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i4").reshape(batch.num_rows, -1).astype(np.int64)


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every centroid."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(axis=1)


def approach(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much nearer centroid j can have come to a member of cluster i, as row i, column j.

    The members of cluster i lie within ``radii[i]`` of its old centroid. Seen from the old
    place of centroid j they fill a cone around the line to that centroid. A move comes
    nearer to a point by at most its length times the cosine of the angle between the move
    and the direction of the point, so the member whose direction is closest to the move
    decides. That angle lies in the plane of the move and the line. Negative values mean that
    the centroid has gone away from all members.
    """
    old, moves = old.astype(np.float64), (new - old).astype(np.float64)
    lengths = np.linalg.norm(moves, axis=1)
    lines = old[:, None] - old[None]
    reach = np.linalg.norm(lines, axis=2)
    inside = reach <= radii[:, None] * (1 + _SLACK)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((lines * moves[None]).sum(axis=2) / (reach * lengths), -1, 1))
        cone = np.arcsin(np.clip(radii[:, None] / reach, 0, 1))
    nearer = lengths * np.cos(np.maximum(angle - cone, 0))
    return np.where(lengths == 0, 0.0, np.where(inside, lengths, nearer))


def _assign(old: np.ndarray | None, new: np.ndarray, radii: np.ndarray | None):
    """Move the bounds along with the centroids and give vectors whose bounds meet their nearest centroid."""
    k = len(new)
    if old is not None:
        drift = np.linalg.norm((new - old).astype(np.float64), axis=1)
        nearer = approach(old, new, radii)
        np.fill_diagonal(nearer, -np.inf)
        loosened = nearer.max(axis=1)

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _points(batch)
            cluster, upper, lower = (batch.column(i).to_numpy().copy() for i in (2, 3, 4))
            if old is not None:
                upper += drift[cluster]
                lower -= loosened[cluster]
            met = np.flatnonzero(~(upper * (1 + _SLACK) + _SLACK < lower * (1 - _SLACK)))
            squared = _squared(x[met], new)
            nearest = squared.argmin(axis=1)
            rows = np.arange(len(met))
            cluster[met], upper[met] = nearest, np.sqrt(squared[rows, nearest])
            others = squared.astype(np.float64)
            others[rows, nearest] = np.inf
            lower[met] = np.sqrt(others.min(axis=1)) if k > 1 else np.inf
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster), pa.array(upper), pa.array(lower)], ["vec_id", "point", "cluster", "upper", "lower"])
    return assign


def _sums(clusters: int, size: int):
    """Count, radius and componentwise sums of each cluster over the vectors of a task."""
    def add(batches):
        counts, radii, sums = np.zeros(clusters, np.int64), np.zeros(clusters), np.zeros((clusters, size), np.int64)
        for batch in batches:
            if batch.num_rows:
                x, cluster = _points(batch), batch.column(2).to_numpy()
                counts += np.bincount(cluster, minlength=clusters)
                np.maximum.at(radii, cluster, batch.column(3).to_numpy())
                for i in np.unique(cluster):
                    sums[i] += x[cluster == i].sum(axis=0)
        own = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(own, size).astype(np.int32)), pa.array(np.tile(np.arange(size, dtype=np.int32), len(own))),
             pa.array(sums[own].ravel()), pa.array(np.repeat(counts[own], size)), pa.array(np.repeat(radii[own], size))],
            ["cluster", "place", "total", "n", "radius"])
    return add


def _distances(centroids: np.ndarray):
    def measure(batches):
        for batch in batches:
            if batch.num_rows:
                apart = _points(batch) - centroids[batch.column(2).to_numpy()]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array((apart * apart).sum(axis=1))], ["vec_id", "cluster", "distance"])
    return measure


def cluster_vectors(vectors: DataFrame, scratch: Scratch, clusters: int = 8, rounds: int = 10, size: int = 64,
                    scale: float = 1024, seed: str = "3") -> DataFrame:
    """Deal ``vectors (vec_id, embedding)`` into ``clusters`` groups around their means.

    Components count as the integers ``floor(scale * x)``, so that results do not depend on
    the order of additions. The first centroids are the vectors whose ids have the smallest
    SHA-256 of ``<seed>:<vec_id>``. Each round gives every vector its nearest centroid by
    squared Euclidean distance (on ties the one of the smaller number) and then moves every
    centroid to the floor of its vectors' mean; a centroid without vectors stays. After the
    last round vectors are dealt once more.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all vectors; null if a sum exceeds 64 bits) and
    ``centroid_sha256`` of the centroid's components joined by commas.

    Left out are vectors that are null, have other than ``size`` components, hold null or
    non-finite ones, or exceed 2^27 after scaling, where distances no longer fit 64 bits. Each
    row of a repeated id counts. With fewer vectors than ``clusters`` each starts a cluster of
    its own; an empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    columns = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    state = scratch.save(columns.mapInArrow(_whole_points(size, scale), _STATE))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = state.orderBy(order, "point").limit(clusters).collect()
    new = np.array([np.frombuffer(r["point"], "<i4") for r in first], np.int64).reshape(-1, size)
    old = radii = None
    for done in range(rounds + 1 if len(new) else 0):
        dealt = scratch.save(state.mapInArrow(_assign(old, new, radii), _STATE))
        scratch.drop(state)
        state = dealt
        if done == rounds:
            break
        sums = state.mapInArrow(_sums(len(new), size), "cluster int, place int, total long, n long, radius double")
        sums = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"), F.max("radius").alias("radius"))
        old, new, radii = new, new.copy(), np.zeros(len(new))
        for r in sums.collect():
            new[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
            radii[r["cluster"]] = r["radius"]
        if (old == new).all():
            break

    result = scratch.save(state.mapInArrow(_distances(new), "vec_id long, cluster int, distance long"))
    scratch.drop(state)
    inertia = {r[0]: int(r[1]) for r in result.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in new.tolist()]
    facts = [(i, fits(total), fits(sum(inertia.values())), hashes[i]) for i, total in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
