import hashlib
import random
import re

import pytest

from riskloom.llm import decontamination as dc
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.store import Scratch


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(10, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == item[i:i + size]:
                        hit.update(range(j, j + size))
                        found.add(str(item_id))
        yield doc_id, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block", [200_000, 25])
def test_benchmark_text_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(dc, "BLOCK_WINDOWS", block)
    rnd = random.Random(2)
    word = lambda: rnd.choice("the of a to Über x1 and in is it was for on".split() + [f"w{rnd.randrange(90)}"] * 9)
    items = [(i, " ".join(word() for _ in range(rnd.choice([1, 2, 9, 10, 11, 30])))) for i in range(14)]
    items += [(14, None), (15, "!?"), (3, items[5][1]), (16, items[6][1].upper())]
    docs = []
    for i in range(60):
        own = [word() for _ in range(rnd.choice([0, 3, 40, 200]))]
        for _ in range(rnd.randrange(3)):
            source = words(rnd.choice(items)[1])
            low = rnd.randrange(len(source) + 1)
            at = rnd.randrange(len(own) + 1)
            own[at:at] = source[low:low + 15]
        docs.append((i, rnd.choice([" ", ", ", "\n"]).join(own)))
    docs += [(60, None), (5, docs[5][1]), (61, "_the_of_"), (None, docs[7][1]), (None, items[5][1])]
    got = dc.find_benchmark_text(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, items int"),
                                 spark.createDataFrame(items, "item_id long, text string"), Scratch(spark, "t"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(docs, items), key=repr)


def test_capitals_belong_to_the_words_of_benchmark_and_documents(spark):
    docs = [(1, "A plain Answer"), (2, "so a PLAIN answer, I say"), (3, "nswer plain")]
    items = [(1, "a Plain answer"), (2, "I")]
    got = dc.find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"), Scratch(spark, "t"))
    assert sorted(tuple(r)[:4] for r in got.collect()) == [(1, 3, 3, 1), (2, 6, 4, 2), (3, 2, 0, 0)]


def test_an_empty_benchmark_hits_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    got = dc.find_benchmark_text(docs, spark.createDataFrame([], "item_id long, text string"), Scratch(spark, "t")).collect()
    assert [tuple(r)[:4] for r in got] == [(1, 2, 0, 0)]
    assert dc.find_benchmark_text(docs.limit(0), docs.toDF("item_id", "text"), Scratch(spark, "t")).count() == 0


def test_repeated_passages_keep_their_first_place(spark):
    rnd = random.Random(3)
    sentence = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n)) + "."
    passage = " ".join(sentence(n) for n in (9, 4, 12, 3, 16, 2, 11))
    long_one = sentence(60)
    own = [[sentence(rnd.randrange(1, 15)) for _ in range(6)] for _ in range(7)]
    rows = [
        (4, " ".join([*own[0], passage, *own[1]])),
        (2, "\n".join([*own[2], passage])),
        (7, passage.upper()),
        (8, f"{long_one}\n{own[3][0]}"),
        (9, f"{own[4][0]} {long_one}"),
        (10, None), (11, ""), (12, "  Odd  spacing stays. "), (13, own[0][0]),
        (14, f"{passage} {own[5][0]} {passage}"), (15, " ".join(own[6])), (15, " ".join(own[6])),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, low int").repartition(5)
    got = sorted((tuple(r) for r in remove_repeated_passages(df).collect()), key=lambda r: r[0])
    text = {r[0]: r[1] for r in got}
    assert {r[2] for r in got} == {1}
    assert len(got) == len(rows)
    assert text[4] == " ".join([*own[0], *own[1]]) and text[7] == "" and text[14] == own[5][0]
    assert text[9] == own[4][0]
    unchanged = dict(rows)
    assert all(text[i] == unchanged[i] for i in (2, 8, 10, 11, 12, 13, 15))
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_a_passage_without_sentence_ends_is_cut_wherever_it_starts(spark):
    rnd = random.Random(4)
    own = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    passage = own(80)
    docs = [(i, " ".join([*own(30 + i), *passage, *own(25)])) for i in range(20)]
    docs += [(i, " ".join([*own(i), *["la"] * (40 + i)])) for i in range(20, 23)]
    got = dict(remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).select("doc_id", "text").collect())
    assert got[0] == docs[0][1]
    assert all(len(set(got[i].split()) & set(passage)) <= 25 for i in range(1, 20))
    assert all(len(set(docs[i][1].split()) - set(passage) - set(got[i].split())) == 0 for i in range(20))
    assert all(got[i].split().count("la") < 20 for i in (21, 22))
