import hashlib

import numpy as np

from riskloom.llm import vector_clusters as vc
from riskloom.llm.store import Scratch


def plain_clusters(rows, k, rounds):
    """The same clusters by comparing every vector with every centroid in each round."""
    kept = [(i, [int(np.floor(1024 * float(v))) for v in x]) for i, x in rows
            if x is not None and len(x) == 4 and all(v is not None and np.isfinite(v) for v in x)]
    centroids = [x for _, x in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]
    apart = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    for done in range(rounds + 1):
        found = [min((apart(x, c), j) for j, c in enumerate(centroids)) for _, x in kept]
        for j in range(len(centroids)):
            own = [x for (_, x), (_, cluster) in zip(kept, found) if cluster == j]
            if own and done < rounds:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (j, d) for (i, _), (d, j) in zip(kept, found)}, centroids


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((9, 4))[rng.integers(0, 9, 700)] + rng.normal(0, 0.4, (700, 4))).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(i, [0.5, 0.5, -0.5, 0.0]) for i in range(700, 760)]
    rows += [(800, None), (801, []), (802, [1.0] * 5), (803, [1.0, None, 1.0, 1.0]), (804, [float("nan")] * 4), (805, [float("inf"), 0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    for rounds in (0, 3, 10):
        got = {r["vec_id"]: r for r in vc.cluster_vectors(df, Scratch(spark, "t"), 6, rounds, 4).collect()}
        expected, centroids = plain_clusters(rows, 6, rounds)
        assert {i: (r["cluster"], r["distance"]) for i, r in got.items()} == expected
        for r in got.values():
            assert r["inertia"] == sum(d for _, d in expected.values())
            assert r["cluster_inertia"] == sum(d for j, d in expected.values() if j == r["cluster"])
            assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_no_centroid_comes_nearer_than_the_bound_says():
    rng = np.random.default_rng(8)
    loosened_less = 0
    for _ in range(200):
        old = rng.integers(-1000, 1000, (3, 5))
        new = old + rng.integers(-300, 300, (3, 5))
        radii = rng.uniform(0, 900, 3)
        bound = vc.approach(old, new, radii)
        inside = rng.standard_normal((400, 5))
        inside *= rng.uniform(0, 1, (400, 1)) / np.linalg.norm(inside, axis=1, keepdims=True)
        for i in range(3):
            x = old[i] + radii[i] * inside
            for j in range(3):
                nearer = np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)
                assert nearer.max() <= bound[i, j] + 1e-6
                loosened_less += bound[i, j] < 0.9 * np.linalg.norm(new[j] - old[j])
    assert loosened_less > 300


def test_few_and_no_vectors_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 9e9]), (3, [0.0, -1.0])], "vec_id long, embedding array<double>")
    got = vc.cluster_vectors(df, Scratch(spark, "t"), size=2).collect()
    assert sorted((r["vec_id"], r["distance"]) for r in got) == [(1, 0), (1, 0), (3, 0)]
    assert len({r["cluster"] for r in got if r["vec_id"] == 1}) == 1
    assert vc.cluster_vectors(df.limit(0), Scratch(spark, "t"), size=2).count() == 0
