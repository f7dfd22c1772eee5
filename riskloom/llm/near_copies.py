"""Near-duplicate documents: a set join on the Jaccard similarity of word shingles.

Shingles fall into classes by hash, and a first pass counts how often each class occurs in
the corpus. All sets are ordered the same way, shingles of rare classes first, so that two
similar sets share some of the first ones. Those of rare classes are index keys by
themselves. Boilerplate and large groups of copies fill frequent classes; a set whose prefix
reaches into these is indexed by combinations of several shingles too, which only similar
sets have in common. Prefixes are longer than one common key needs, so that a set with too
few keys that occur elsewhere can be left out at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import text as tx
from riskloom.llm.batches import bound_batches
from riskloom.llm.components import connected_components
from riskloom.llm.lookup import split_by_ids
from riskloom.llm.store import Scratch

SHINGLE = 5
#: Similar means 100 * intersection >= PERCENT * union.
PERCENT = 80


def shingle_sets(column: pa.Array, size: int = SHINGLE):
    """Yield each text's distinct shingles as a sorted array of hashes.

    A text with fewer words than ``size`` is one shingle, one without words none.
    """
    found = tx.words(column, tx.NON_SPACE)
    grams = tx.runs(found.hashes, size)
    for low, high in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if high - low >= size:
            own = np.sort(grams[low:high - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif high > low:
            yield tx.runs(found.hashes[low:high], high - low)
        else:
            yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """64-bit identity of a set; equal sets share it."""
    total = shingles.sum(dtype=np.uint64, keepdims=True)
    return int(tx.mix(total + np.uint64(len(shingles))).view(np.int64)[0])


#: Sets up to this size are indexed by all of their parts.
SHORT = 256


def _bits(n: int) -> int:
    """Parts, as a power of two, for sets of n shingles: about one shingle in each for short sets, else 1.5 to 3.1."""
    return max(1, (4 * n // 3 if n <= SHORT else 16 * n // 25).bit_length() - 1)


#: Classes of shingles, by the first bits of their hashes.
CLASS_BITS = 14
#: A class is frequent if it holds more than this many times its fair share of shingles.
FREQUENT = 2


def class_order(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The place of each class in the order of rarity, and how many classes are not frequent."""
    place = np.empty(len(counts), np.uint64)
    place[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return place, int((counts <= FREQUENT * counts.mean() + 32).sum())


def index_keys(shingles: np.ndarray, place: np.ndarray, rare: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of a set, and for each the least number of its kind that a similar set shares.

    Of n shingles a similar set has at least four fifths. So among the first n / 5 + k of each
    set in a common order there are k common ones. Where all of these are of rare classes,
    they are the keys. Otherwise the set adds the keys of :func:`prefix_keys`, by which it
    meets other sets of that sort.
    """
    n = len(shingles)
    least = -(-n * PERCENT // 100)
    prefix = n - least + n // 32 + 1
    shift = np.uint64(64 - CLASS_BITS)
    ordered = place[(shingles >> shift).astype(np.int64)] << shift | shingles & ((np.uint64(1) << shift) - np.uint64(1))
    first = ordered if prefix >= n else np.partition(ordered, prefix - 1)[:prefix]
    single = np.unique(first[first >> shift < np.uint64(rare)] & ~np.uint64(63))
    common = np.full(len(single), 1 + least // 32, np.int32)
    if len(single) == len(first):
        return single, common
    combined, shared = prefix_keys(shingles)
    return np.concatenate((single, combined)), np.concatenate((common, shared))


def prefix_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of shingles as keys, and for each the number of keys that any similar set shares with it.

    The set is cut at fixed points of the hash range, and all shingles of a part make one
    key. Similar sets agree on all filled parts but as many as they have differing
    shingles. In one common order of contents, those of most shingles first, a prefix
    of that many parts and n / 32 + 1 more therefore holds about n / 32 common ones.
    A similar set has at least four fifths of the size, so the set is also cut into as
    many parts as such sets use. Where too few parts are filled, it is cut more
    finely too. The last six bits of a key tell the number of parts.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    least = -(-n * PERCENT // 100)
    differences = (n + n * 100 // PERCENT) * (100 - PERCENT) // (100 + PERCENT)
    prefix = differences + (n // 32 if n > SHORT else 0) + 1
    keys, common, done = [], [], set()
    for bits in (_bits(n), _bits(least), *([_bits(SHORT)] if least <= SHORT < n else [])):
        while bits not in done:
            done.add(bits)
            parts = shingles >> np.uint64(64 - bits)
            starts = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))
            filled = len(starts)
            contents = tx.mix(np.add.reduceat(shingles, starts)) >> np.uint64(8)
            sizes = np.diff(np.append(starts, n)).clip(max=255).astype(np.uint64)
            contents = ((np.uint64(255) - sizes) << np.uint64(56) | contents) & ~np.uint64(63) | np.uint64(bits)
            if filled > prefix and n > SHORT:
                contents = np.partition(contents, prefix - 1)[:prefix]
            shared = filled - differences
            if n * 100 > SHORT * PERCENT:  # a similar set may be indexed by a prefix only
                shared = min(shared, 1 + (least // 32 if least > SHORT else SHORT // 32))
            keys.append(contents)
            common.append(np.full(len(contents), max(1, shared), np.int32))
            if filled >= prefix or bits == 63:
                break
            bits += 1
    return np.concatenate(keys), np.concatenate(common)


def parity(shingles: np.ndarray) -> list[int]:
    """512 bits that tell for each part of the hash range whether it holds an odd number of shingles.

    Two sets differ in at least as many shingles as their bits do.
    """
    counts = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=512)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist()


def _class_counts(batches):
    counts = np.zeros(1 << CLASS_BITS, np.int64)
    for whole in batches:
        for batch in tx.batches(whole, "text"):
            for shingles in shingle_sets(batch.column(0)):
                counts += np.bincount((shingles >> np.uint64(64 - CLASS_BITS)).astype(np.int64), minlength=len(counts))
    own = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(counts[own])], ["class", "n"])


def _describe(place: np.ndarray, rare: int):
    def describe(batches):
        for whole in batches:
            for batch in tx.batches(whole, "text"):
                sizes, ids, bits, keys, common = [], [], [], [], []
                for shingles in shingle_sets(batch.column(1)):
                    sizes.append(len(shingles))
                    ids.append(set_id(shingles) if len(shingles) else None)
                    bits.append(parity(shingles))
                    for out, values in zip((keys, common), index_keys(shingles, place, rare)):
                        out.append(values.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                     pa.array(bits, pa.list_(pa.int64())), pa.array(keys, pa.binary()), pa.array(common, pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "parity", "keys", "common"])
    return describe


def _index(batches):
    for batch in batches:
        keys = [np.frombuffer(k.as_buffer(), np.int64) for k in batch.column(2)]
        lengths = [len(k) for k in keys]
        if sum(lengths):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.repeat(batch.column(0).to_numpy(), lengths)),
                 pa.array(np.repeat(batch.column(1).to_numpy().astype(np.int32), lengths)),
                 pa.array(np.concatenate([np.frombuffer(k.as_buffer(), np.int32) for k in batch.column(3)]))], ["key", "set_id", "n", "common"])


def _shared_keys(batches):
    """From rows sorted by key and set: the distinct sets of every key that has several, ranked.

    Works on a stream: what passes from batch to batch is the last set seen and its rank.
    """
    columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)]
    rank_before, shared_before = 0, False
    for batch in _with_end(batches):
        if batch is not None:
            columns = [np.concatenate((old, new.to_numpy())) for old, new in zip(columns, batch.columns)]
        key, sets = columns[:2]
        if not len(key):
            continue
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (sets[1:] != sets[:-1])))
        columns = [c[new] for c in columns]
        key = columns[0]
        opens = np.concatenate(([True], key[1:] != key[:-1]))
        first = np.maximum.accumulate(np.where(opens, np.arange(len(key)), 0))
        rank = np.arange(len(key)) - first + np.where(first == 0, rank_before, 0)
        shared = ~opens
        shared[:-1] |= ~opens[1:]
        shared[0] |= shared_before
        ready = len(key) - (batch is not None)  # the last set waits for what follows it
        keep = np.flatnonzero(shared[:ready])
        if len(keep):
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (*columns, rank.astype(np.int64))], ["key", "set_id", "n", "common", "rank"])
        rank_before, shared_before = int(rank[-1]), bool(not opens[-1] or (len(key) == 1 and shared_before))
        columns = [c[ready:] for c in columns]


def _with_shared_keys(index: DataFrame, scratch: Scratch, *order) -> DataFrame:
    index = index.repartition("key").sortWithinPartitions("key", *order, "set_id").select("key", "set_id", "n", "common")
    return scratch.save(index.mapInArrow(_shared_keys, "key long, set_id long, n int, common int, rank long"))


def _with_end(batches):
    yield from batches
    yield None


def _sets(batches):
    for whole in batches:
        for batch in tx.batches(whole, "text"):
            rows = [(i, s.tobytes()) for i, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))) if len(s) and set_id(s) == i]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["set_id", "shingles"])


def _similar(batches):
    for batch in batches:
        keep = []
        last, left = None, None
        for i in range(batch.num_rows):
            if (a := batch.column(0)[i].as_py()) != last:
                last, left = a, np.frombuffer(batch.column(2)[i].as_buffer(), np.uint64)
            right = np.frombuffer(batch.column(3)[i].as_buffer(), np.uint64)
            small, large = (left, right) if len(left) < len(right) else (right, left)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            keep.append(100 * common >= PERCENT * (len(left) + len(right) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_copy_components(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Group documents that are linked by near-duplicate pairs.

    ``docs`` needs ``doc_id`` (integer, not null) and ``text``; other columns are
    ignored. Returns ``doc_id, n_shingles, component_id`` with one row per input
    row. Documents without words have size 0 and stay alone; equal texts always
    share a component; an empty table gives an empty one.

    Equal sets are compared once. Within a key only a few pivots are compared with
    the sets that are not yet in their component, and more pivots follow while a
    key still spans several components, so a large group of copies costs a number
    of comparisons in proportion to its size, and no link is left out. Of the tables in
    ``scratch`` only the result stays.
    """
    bound_batches(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = np.zeros(1 << CLASS_BITS, np.int64)
    for r in source.select("text").mapInArrow(_class_counts, "class int, n long").groupBy("class").agg(F.sum("n")).collect():
        counts[r[0]] = r[1]
    described = scratch.save(source.mapInArrow(_describe(*class_order(counts)), "doc_id long, n_shingles long, set_id long, parity array<long>, keys binary, common binary"))
    base = scratch.save(described.drop("keys", "common"))
    first = scratch.save(base.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("parity").alias("parity")))
    keys = described.where("set_id is not null").select("set_id", "n_shingles", "keys", "common")
    index = _with_shared_keys(keys.mapInArrow(_index, "key long, set_id long, n int, common int"), scratch)
    scratch.drop(described)
    # A set with too few keys that others have is similar to none. With more, it may miss
    # some, and misses those that most sets have. Sets are then ranked within each key by
    # how many others they meet, so that the text which others were copied from comes first.
    sizes = index.groupBy("key").agg((F.max("rank") + 1).alias("size"))
    own = Window.partitionBy("set_id", F.col("key").bitwiseAND(63))
    rows = index.join(sizes, "key").withColumn("spare", F.count("*").over(own) - F.col("common"))
    rows = rows.where("spare >= 0").withColumn("place", F.row_number().over(own.orderBy("size", "key"))).where("place <= spare + 1")
    rows = rows.withColumn("reach", F.sum("size").over(Window.partitionBy("set_id")))
    candidates = _with_shared_keys(rows, scratch, F.desc("reach"))
    scratch.drop(index)
    index = scratch.save(candidates.join(first.select("set_id", "parity"), "set_id"))
    scratch.drop(candidates)

    involved = index.select("set_id").distinct().join(first, "set_id").select("set_id", F.col("first_id").alias("doc_id"))
    sets = split_by_ids(source, involved)[0].join(involved, "doc_id").select("set_id", "text").mapInArrow(_sets, "set_id long, shingles binary")
    sets = scratch.save(sets)

    different = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("p_parity")[i])) for i in range(8))
    tested, labels = None, None
    low, high = 0, 1
    while True:
        rows = index.withColumn("component", F.col("set_id")) if labels is None else (
            index.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
        spread = rows.groupBy("key").agg(F.min("component").alias("c1"), F.max("component").alias("c2"), F.max("rank").alias("last"))
        spread = spread.where((F.col("c1") < F.col("c2")) & (F.col("last") > low)).select("key")
        rows = rows.join(spread, "key")
        pivots = rows.where((F.col("rank") >= low) & (F.col("rank") < high)).select("key", *(F.col(c).alias(f"p_{c}") for c in ("set_id", "n", "parity", "component")))
        pairs = rows.join(pivots, "key").where(
            (F.col("component") != F.col("p_component"))
            & (100 * F.least("n", "p_n") >= PERCENT * F.greatest("n", "p_n"))
            & ((100 + PERCENT) * different <= (100 - PERCENT) * (F.col("n") + F.col("p_n"))))
        pairs = pairs.select(F.least("set_id", "p_set_id").alias("a"), F.greatest("set_id", "p_set_id").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = scratch.save(pairs)
        if not pairs.isEmpty():
            compared = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")
            fresh = scratch.save(compared.mapInArrow(_similar, "a long, b long"))
            if not fresh.isEmpty():
                known = fresh if labels is None else fresh.unionByName(labels.toDF("a", "b"))
                labels = connected_components(known, scratch).toDF("set_id", "component")
            tested = pairs if tested is None else tested.unionByName(pairs)
        elif rows.where(F.col("rank") >= high).isEmpty():
            break
        low, high = high, high * 8

    groups = first.withColumn("component", F.col("set_id")) if labels is None else (
        first.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(smallest, "component").select("set_id", "component_id")
    found = base.join(groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = scratch.save(found)
    scratch.drop_all_but(found)
    return found
