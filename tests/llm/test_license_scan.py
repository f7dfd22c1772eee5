import re

from riskloom.llm import license_scan as ls


def test_expressions():
    cases = {
        "MIT": (["mit"], 0.2), "(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0": (["cc-by", "gpl", "mit"], 0.3),
        "GPL-2.0-or-later WITH GCC-exception-3.1 */": (["gpl"], 0.4), "MIT OR GPL-3.0-only AND AGPL-3.0-only": (["agpl", "gpl", "mit"], 0.2),
        "(mit or gpl-3.0) and AGPL-3.0": (["agpl", "gpl", "mit"], 0.8), "BSD-3-Clause": (["bsd"], 0.2), "CC0-1.0": (["cc0"], 0.1),
        "LicenseRef-own AND MIT": (["mit", "other"], 0.9), "MIT AND (": (["mit"], 0.2), "(MIT AND (GPL-2.0+ OR": (["gpl", "mit"], 0.7), "MIT) OR GPL-2.0": (["mit"], 0.2),
        "": None, "OR MIT": None, "((": None, "()": None,
    }
    assert {text: ls.evaluate(text) for text in cases} == cases


TEXTS = [
    None, "", "...", "Under the MIT License.", "mit-license MIT\nLICENSE, mit licenses", "GNU Affero General Public License; apache license",
    "Licensed under CC BY-NC 4.0.", "cc by nc-sa and CC-BY", "// SPDX-License-Identifier: Apache-2.0 OR MIT\n// all rights reserved",
    "SPDX-License-Identifier:\nMIT", "é MIT license é", "general public license general public license", "mit license " * 20_000, "x" * 2_000_000 + " Apache License",
]


def test_report_matches_plain_search(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "mit license", "x")]
    got = ls.license_report(spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = TEXTS[r["doc_id"]] if r["doc_id"] is not None else "mit license"
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in ls.NAMES.items() for i in range(len(words)) if words[i] == phrase.split()[0] and words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_further_notices(spark):
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in ls.license_report(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect()}
    assert got[5] == ("agpl,apache,gpl", 0.8) and got[6] == ("cc-by-nc", 0.9) and got[7] == ("cc-by,cc-by-nc-sa", 0.9)
    assert got[8] == ("all-rights-reserved,apache,mit", 1.0) and got[9] == ("", 0.0) and got[0] == ("", 0.0)
    assert ls.license_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
