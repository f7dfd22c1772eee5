"""Stretches of a text in which the same words come again and again.

A stretch of period q repeats its first q words. In one that repeats often enough every
word is frequent, so words that are rare within a segment of the text cannot belong to any
and split the segment. In the smaller parts further words become rare, and so on until
nothing splits any more. Little is left of ordinary text; only what is left is searched for
equal words at every distance.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import text as tx
from riskloom.llm.batches import bound_batches

RUNS = "array<struct<start: long, length: long, period: long>>"
_BASE = 0x9E3779B97F4A7C15
#: Places compared at once while searching a segment.
_BLOCK = 1 << 19


def frequent_segments(words: np.ndarray, texts: np.ndarray, repeats: int, shortest: int) -> np.ndarray:
    """``(begin, end)`` of the segments left after splitting at words that are too rare.

    ``words`` are hashes, ``texts`` numbers the text of each word. Words are counted in a
    table of hashed counts. Two words in one place count too much, which only leaves more
    to search.
    """
    left = np.arange(len(words))
    while True:
        opens = np.ones(len(left), bool)
        opens[1:] = (np.diff(left) > 1) | (np.diff(texts[left]) != 0)
        segment = np.cumsum(opens) - 1
        long_enough = np.bincount(segment)[segment] >= shortest if len(left) else opens
        slots = max(1 << 10, 4 << int(len(left)).bit_length())
        place = (tx.mix(words[left] + segment.astype(np.uint64) * np.uint64(_BASE)) & np.uint64(slots - 1)).astype(np.int64)
        stays = long_enough & (np.bincount(place, minlength=slots)[place] >= repeats)
        if stays.all():
            begins = left[opens]
            return np.column_stack((begins, begins + np.bincount(segment))) if len(left) else np.zeros((0, 2), np.int64)
        left = left[stays]


def _smallest_factors(most: int) -> np.ndarray:
    """Smallest prime factor of each number up to ``most``."""
    factor = np.arange(most + 1)
    for p in range(2, int(most ** 0.5) + 1):
        if factor[p] == p:
            multiples = factor[p * p::p]
            multiples[multiples == np.arange(p * p, most + 1, p)] = p
    return factor


def segment_runs(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of one segment.

    A run of period q with at least four repeats holds three equal blocks of q words that
    start at a multiple of q, so only these places are compared, by hashes of blocks. Blocks
    that themselves repeat something shorter belong to a run of a smaller period.
    """
    n, blocks = len(words), repeats - 1
    longest = n // repeats
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * powers[:n], out=sums[1:])
    factors = _smallest_factors(longest)

    def repeated(at, size, lag):
        """Whether ``size`` words from ``at`` equal those that start ``lag`` later."""
        return (sums[at + size] - sums[at]) * powers[lag] == sums[at + size + lag] - sums[at + lag]

    found, low = [], 1
    while low <= longest:
        high = low + max(1, _BLOCK * low // n)
        lags = np.arange(low, min(high, longest + 1))
        counts = n // lags - blocks + 1
        lag = np.repeat(lags, counts)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)) * lag
        hit = repeated(at, (blocks - 1) * lag, lag)
        lag, at = lag[hit], at[hit]
        rest = lag.copy()
        while len(lag) and rest.max() > 1:
            shorter = lag // factors[rest]
            single = (rest == 1) | ~repeated(at, blocks * lag - shorter, shorter)
            lag, at, rest = lag[single], at[single], rest[single] // factors[rest[single]]
        for q in np.unique(lag).tolist():
            same = np.zeros(n - q + 2, bool)
            same[1:-1] = words[:-q] == words[q:]
            edges = np.flatnonzero(same[1:] != same[:-1])
            starts, ends = edges[::2], edges[1::2] + q
            own = np.unique(np.searchsorted(starts, at[lag == q], side="right") - 1)
            own = own[(own >= 0) & (ends[own] - starts[own] >= max(shortest, repeats * q))]
            found += [(s, e - s, q) for s, e in zip(starts[own].tolist(), ends[own].tolist())]
        low = high
    return found


def _search(repeats: int, shortest: int):
    def search(batches):
        for whole in batches:
            for batch in tx.batches(whole, "text"):
                column = batch.column(1)
                found = tx.words(column, tx.NON_SPACE, fold=False)
                texts = np.repeat(np.arange(batch.num_rows), np.diff(found.bounds))
                runs = [[] for _ in range(batch.num_rows)]
                for begin, end in frequent_segments(found.hashes, texts, repeats, shortest).tolist():
                    text = texts[begin]
                    shift = begin - int(found.bounds[text])
                    runs[text] += [(s + shift, length, q) for s, length, q in segment_runs(found.hashes[begin:end], repeats, shortest)]
                data, offsets = tx.text_bytes(column)
                texts_left = []
                for i, own in enumerate(runs):
                    words = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    if own:
                        own.sort(key=lambda run: (run[0], run[2]))
                        kept = np.ones(len(words), bool)
                        for start, length, q in own:
                            kept[start + q:start + length] = False
                        words = compress(words, kept)
                    texts_left.append(b" ".join(words))
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                runs = pa.array([[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs], kind)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts_left, pa.string()), runs], ["doc_id", "text", "runs"])
    return search


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Find the periodic runs of ``docs (doc_id, text)`` and reduce each to its first period.

    Words are what white space separates; case counts. A run is a stretch of at least
    ``shortest`` words that holds its smallest period at least ``repeats`` times (4 or more)
    and that neither neighbouring word continues. Returns ``doc_id``, ``text`` (words kept,
    joined by one space) and ``runs``, an array of ``start, length, period`` in words, by
    start and period. Runs may overlap; a word goes if any run holds it after its first
    period.

    Each row gets a result, also rows of equal or null id. A null or empty text has no runs
    and an empty text. Other columns are ignored.
    """
    if repeats < 4:
        raise ValueError("runs need at least four repeats")
    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_search(repeats, shortest), f"doc_id {kind}, text string, runs {RUNS}")


def run_report(docs: DataFrame) -> DataFrame:
    """How repetitive each document is, and checksums of its runs and of its collapsed text.

    ``start, length, period`` and ``exponent_milli`` (length by period, in thousandths) are
    those of the run with most repeats, of equal ones the first; null without a run.
    """
    more = lambda run, best: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    strongest = F.reduce("runs", F.lit(None).cast(RUNS[6:-1]), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", strongest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
