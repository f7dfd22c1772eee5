import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import pyarrow as pa

from riskloom.llm import near_copies as nc
from riskloom.llm.store import Scratch


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {(i, len(s), group[i]) for i, s in sets}


def variants(seed, count):
    """Texts with copies that differ in a few words, and texts that share a long passage."""
    rnd = random.Random(seed)
    word = lambda: "w" + str(rnd.randrange(4000))
    passage = " ".join(word() for _ in range(40))
    rows = []
    while len(rows) < count:
        base = [word() for _ in range(rnd.choice([1, 3, 4, 5, 6, 8, 12, 30, 90, 250]))]
        if rnd.random() < 0.3:
            base = base[:20] + passage.split() + base[20:]
        for _ in range(rnd.choice([1, 1, 2, 6])):
            own = list(base)
            for _ in range(rnd.randrange(4)):
                own[rnd.randrange(len(own))] = word()
            rows.append((len(rows), rnd.choice([" ", "\n", " \t"]).join(own)))
    return rows


def test_matches_brute_force(spark):
    rows = variants(1, 260) + [(900, None), (901, ""), (902, " \n"), (903, "Ä b"), (904, "ä b"), (905, "A\x1cb"), (906, "a\x1cB"), (907, "x " * 3000)]
    df = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, key string").repartition(5)
    got = {tuple(r) for r in nc.near_copy_components(df, Scratch(spark, "t")).collect()}
    assert got == brute_force(rows)


def test_copies_of_a_frequent_text_and_an_empty_table(spark):
    """A hot group of near copies ends in one component, each with one word of its own."""
    words = [f"v{i}" for i in range(80)]
    rows = [(i, " ".join([*words[:i % 70], f"own{i}", *words[i % 70 + 1:]])) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in nc.near_copy_components(df, Scratch(spark, "t")).collect()}
    assert got == brute_force(rows)
    assert nc.near_copy_components(df.limit(0), Scratch(spark, "t")).count() == 0


def classes(rng):
    """An order of classes in which a random share is frequent."""
    counts = np.where(np.random.default_rng(7).random(1 << nc.CLASS_BITS) < SHARES[rng.bit_generator.seed_seq.entropy % len(SHARES)], 10**6, 1)
    return nc.class_order(counts)


SHARES = (0.0, 0.02, 0.2, 0.3)


def check_promise(keys):
    shared = np.intersect1d(keys[0][0], keys[1][0])
    levels = {int(k & np.uint64(63)): (shared & np.uint64(63) == k & np.uint64(63)).sum() for k in shared}
    assert any(all((common[own & np.uint64(63) == level] <= count).all() for own, common in keys) for level, count in levels.items())


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 700), st.integers(0, 10**6))
def test_similar_sets_share_as_many_keys_as_promised(n, seed):
    rng = np.random.default_rng(seed)
    a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))
    b = a.copy()
    while True:
        c = b[rng.permutation(len(b))[1:]] if rng.random() < 0.5 else np.append(b, np.uint64(rng.integers(0, 2**63)))
        c = np.unique(c)
        if not len(c) or 100 * len(np.intersect1d(a, c)) < 80 * len(np.union1d(a, c)):
            break
        b = c
    for keys_of in (nc.prefix_keys, lambda x: nc.index_keys(x, *classes(rng))):
        check_promise([keys_of(x) for x in (a, b)])


def test_shared_keys_do_not_depend_on_batches():
    """The stream keeps every distinct set of a key with several, wherever batches end."""
    rng = random.Random(4)
    rows = sorted((rng.randrange(12), rng.randrange(4)) for _ in range(60))
    want = []
    for k in range(12):
        members = sorted({s for key, s in rows if key == k})
        want += [(k, s, 1, 1, i) for i, s in enumerate(members) if len(members) > 1]
    for size in (1, 2, 3, 7, 60):
        parts = [pa.RecordBatch.from_arrays([pa.array([r[0] for r in p], pa.int64()), pa.array([r[1] for r in p], pa.int64()), *[pa.array([1] * len(p), pa.int32())] * 2], ["key", "set_id", "n", "common"])
                 for p in (rows[i:i + size] for i in range(0, 60, size))]
        assert [tuple(r.values()) for b in nc._shared_keys(iter(parts)) for r in b.to_pylist()] == want
