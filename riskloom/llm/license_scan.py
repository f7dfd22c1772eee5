"""Licences that documents name, and how far their terms bind whoever reuses the text.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a single pass
over the words of a text. After a tag stands an expression such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0``, which a shunting-yard
parser evaluates.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import text as tx
from riskloom.llm.batches import bound_batches

#: How binding the terms of each licence family are, from free (0) to no reuse (1).
TERMS = {
    "public-domain": 0.1, "cc0": 0.1, "unlicense": 0.1,
    "mit": 0.2, "bsd": 0.2, "isc": 0.2, "zlib": 0.2, "apache": 0.2, "cc-by": 0.3,
    "lgpl": 0.5, "mpl": 0.5, "epl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.8, "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.9, "other": 0.9, "all-rights-reserved": 1.0,
}
#: Copyleft with an exception binds no more than this.
WITH_EXCEPTION = 0.4

#: The licences that a scan always reports, wherever their names stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices. Of those that lie within one another only the longest counts.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd", "bsd license": "bsd", "isc license": "isc", "zlib license": "zlib",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "mozilla public license": "mpl", "eclipse public license": "epl",
    "cc0": "cc0", "creative commons zero": "cc0", "public domain": "public-domain", "all rights reserved": "all-rights-reserved",
    "cc by": "cc-by", "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa", "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd", "creative commons attribution noderivatives": "cc-by-nd",
    "cc by nc": "cc-by-nc", "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa", "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd", "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
}
#: Words before a licence expression, which ends with its line.
TAGS = ["spdx license identifier", "license expression"]

FOUND = "array<struct<word: long, phrase: string, labels: array<string>, terms: double>>"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if tx.ALPHANUMERIC[c] else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The licence family of an identifier such as ``GPL-3.0-or-later``; ``other`` if it is unknown."""
    name = re.split(r"-\d|\+", identifier.lower())[0]
    return name if name in TERMS else "other"


def _apply(operator: str, left: tuple[frozenset, float], right: tuple[frozenset, float]) -> tuple[frozenset, float]:
    if operator == "with":  # the right side names an exception, not a licence
        return left[0], min(left[1], WITH_EXCEPTION)
    return left[0] | right[0], (min if operator == "or" else max)(left[1], right[1])


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Families that a licence expression names, and how binding it is.

    Who reuses the text may choose between the sides of ``or``, so the freer one counts; of
    ``and`` the stricter one does. ``with`` binds closest, then ``and``. Reading ends at the
    first token that fits no expression, such as the end of a comment; None without a licence.
    """
    values, operators, expects_value = [], [], True

    def reduce(least: int) -> None:
        while operators and operators[-1] != "(" and _BINDS[operators[-1]] >= least:
            right, left = values.pop(), values.pop()
            values.append(_apply(operators.pop(), left, right))

    for token in _TOKEN.findall(expression):
        word = token.lower()
        if expects_value:
            if word == "(":
                operators.append(word)
            elif word == ")" or word in _BINDS:
                break
            else:
                name = family(token)
                values.append((frozenset([name]), TERMS[name]))
                expects_value = False
        elif word in _BINDS:
            reduce(_BINDS[word])
            operators.append(word)
            expects_value = True
        elif word == ")" and "(" in operators:
            reduce(0)
            operators.pop()
        else:
            break
    while expects_value and operators:  # an operator or bracket that nothing follows
        expects_value = operators.pop() == "("
    while operators:
        reduce(0)
        if operators:
            operators.pop()
    return (sorted(values[0][0]), values[0][1]) if values else None


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*NAMES, *NOTICES, *TAGS]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(raw: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[dict]]:
    """Number of words of a UTF-8 text and what licences it names where."""
    words = raw.translate(_LOWER).split()
    line = f" {b' '.join(words).decode()} "
    places, at, count = [], 0, 0
    for end, phrase in automaton.iter(line):
        count += line.count(" ", at, end)
        at = end
        size = phrase.count(" ") + 1
        places.append((count - size, count, phrase))
    found, ends, reach = [], None, -1
    for start, end, phrase in sorted(places, key=lambda p: (p[0], -p[1])):
        inside, reach = end <= reach, max(reach, end)
        if phrase in TAGS:
            ends = ends or [m.end() for m in _WORD.finditer(raw)]
            stop = raw.find(b"\n", ends[end - 1])
            value = evaluate(raw[ends[end - 1]:stop if stop >= 0 else len(raw)].decode())
            if value:
                found.append(dict(word=start, phrase=phrase, labels=value[0], terms=value[1]))
        elif phrase in NAMES or not inside:
            label = NAMES.get(phrase) or NOTICES[phrase]
            found.append(dict(word=start, phrase=phrase, labels=[label], terms=TERMS[label]))
    return len(words), found


def _scan_batches(batches):
    automaton = _automaton()
    kind = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("labels", pa.list_(pa.string())), ("terms", pa.float64())]))
    for batch in batches:
        data, offsets = tx.text_bytes(batch.column(1))
        results = [scan(data[a:b].tobytes(), automaton) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([n for n, _ in results], pa.int64()), pa.array([found for _, found in results], kind)], ["doc_id", "n_words", "found"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """Every licence notice of ``docs (doc_id, text)``.

    Returns ``doc_id, n_words, found``. ``found`` lists, by place, the number of the notice's
    first word, the phrase, the licence families it names and how binding its terms are. Words
    are runs of letters, digits and non-ASCII characters; the case of A-Z does not count.

    Each row gets a result, also rows of equal or null id. A null or empty text has no words
    and an empty list. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_scan_batches, f"doc_id {kind}, n_words long, found {FOUND}")


def license_report(docs: DataFrame) -> DataFrame:
    """The licences of each document in one row.

    ``n_base, first_word, last_word, base_labels`` tell where the names of the common
    licences stand. ``labels`` adds those of all other notices and expressions. ``score`` is
    how binding the strictest notice is; 0 without any.
    """
    named = F.filter("found", lambda f: f["phrase"].isin(*NAMES))
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda f: f["labels"])))), ",")
    places = F.transform("named", lambda f: f["word"])
    return find_licenses(docs).withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(F.col("named")).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["terms"])), F.lit(0.0)).alias("score"))
