import hashlib

import numpy as np

from riskloom.llm import periodic_runs as pr


def plain_runs(words):
    """Every run by comparing all words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = np.random.default_rng(3)
    out = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a", "a b\tA b a b a b", "x a b a b a b a b a y", "a a b " * 4, "ab cd ef " * 7,
           "a " * 500, "a a a a a a b " * 9, " ".join(map(str, range(300))) + " go on" * 30]
    for _ in range(250):
        words = rng.integers(0, rng.integers(2, 6), rng.integers(5, 90)).tolist()
        at, period = rng.integers(0, len(words)), rng.integers(1, 12)
        out.append(" ".join(map(str, words[:at] + words[at:at + period] * rng.integers(1, 9) + words[at:])))
    return out


def test_runs_match_plain_search(spark):
    rows = [(i, t, 1) for i, t in enumerate(texts())] + [(None, "b " * 8, 1), (7, "b " * 8, 1)]
    got = pr.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)).collect()
    assert len(got) == len(rows)
    expected = []
    for i, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        expected.append((str(i), plain_collapse(words, runs), runs))
    assert sorted((str(r["doc_id"]), r["text"], [tuple(x) for x in r["runs"]]) for r in got) == sorted(expected)
    assert sum(len(r[2]) for r in expected) > 200


def test_report_names_the_strongest_run(spark):
    rows = [(1, "a b a b a b a b x c c c c c c c y d d d d d d d"), (2, "none here"), (3, "e f g " * 5 + "e")]
    got = {r["doc_id"]: r for r in pr.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (3, 9, 7, 1, 7000)
    assert got[1]["runs_sha256"] == hashlib.sha256(b"0,8,2\n9,7,1\n17,7,1\n").hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"a b x c y d").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None) and got[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert tuple(got[3])[1:6] == (1, 0, 16, 3, 5333)
    assert pr.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_texts():
    rng = np.random.default_rng(1)
    block = rng.integers(1, 1 << 60, 50_000).astype(np.uint64)
    assert pr.segment_runs(np.tile(block, 5), 4, 6) == [(0, 250_000, 50_000)]
    assert pr.segment_runs(np.full(300_000, 7, np.uint64), 4, 6) == [(0, 300_000, 1)]
