"""KS, AUC, gains and approval flags against brute-force calculations on small random data."""

from __future__ import annotations

import random

from riskloom.operators import metrics as mt
from riskloom.operators.challenger import lowest_share_flag


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        score = rnd.randint(500, 560)          # many ties
        bad = 1 if rnd.random() < (0.5 if score < 520 else 0.15) else 0
        rows.append((i, "A" if i % 3 else "B", score, bad))
    return rows


def _brute(rows):
    bads = [s for _, _, s, b in rows if b == 1]
    goods = [s for _, _, s, b in rows if b == 0]
    auc = sum(1.0 if b < g else 0.5 if b == g else 0.0 for b in bads for g in goods) / (len(bads) * len(goods))
    ks, at = -1.0, None
    for s in sorted({r[2] for r in rows}):
        gap = abs(sum(1 for x in bads if x <= s) / len(bads) - sum(1 for x in goods if x <= s) / len(goods))
        if gap > ks + 1e-12:
            ks, at = gap, s
    return auc, ks, at


def test_ks_auc_by_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, grp string, score int, bad int")
    got = {r["grp"]: r for r in mt.ks_auc(df, "score", "bad", ["grp"]).collect()}
    for g in ("A", "B"):
        auc, ks, at = _brute([r for r in rows if r[1] == g])
        assert abs(got[g]["auc"] - auc) < 1e-12
        assert abs(got[g]["ks"] - ks) < 1e-12 and got[g]["at_score"] == at
        assert abs(got[g]["gini"] - (2 * auc - 1)) < 1e-12


def test_one_class_group_gives_nulls(spark):
    df = spark.createDataFrame([(1, "A", 500, 0), (2, "A", 510, 0)], "id long, grp string, score int, bad int")
    r = mt.ks_auc(df, "score", "bad", ["grp"]).first()
    assert r["auc"] is None and r["ks"] is None


def test_gains_table_totals(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "id long, grp string, score int, bad int")
    g = {r["band"]: r for r in mt.gains_table(df, "score", "bad", 10).collect()}
    total = g.pop(0)
    assert total["n"] == len(rows) and total["bads"] == sum(r[3] for r in rows)
    assert sum(r["n"] for r in g.values()) == len(rows)
    assert abs(max(g.values(), key=lambda r: r["band"])["cum_bad_capture"] - 1.0) < 1e-12


def test_lowest_share_flag_breaks_ties_by_id(spark):
    rows = [(i, "p", float(i % 4)) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "app_id long, part string, pd double")
    got = {r["app_id"] for r in lowest_share_flag(df, ["part"], "pd", "app_id", 0.7, "ok").collect() if r["ok"]}
    want = {i for _, i in sorted((pd, i) for i, _, pd in rows)[:14]}
    assert got == want
