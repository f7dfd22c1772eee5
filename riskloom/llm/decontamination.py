"""Benchmark text in training documents: an exact containment join on word windows.

An item's windows are runs of ten consecutive words. A window is contained in a
document only if its rarest word is, so that word alone is the prefix to join on.
Words are ordered by how often all documents use them. Each place of a prefix word
gives the one place where its window could start; places outside the document are
dropped, and the others are compared word by word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import text as tx
from riskloom.llm.batches import bound_batches
from riskloom.llm.store import Scratch

WINDOW = 10
#: Distinct windows that a task holds at once; a larger benchmark is searched block by block.
BLOCK_WINDOWS = 200_000
#: What the report needs of the found places.
FOUND = ["doc_id", "n_words", "spans", "items"]


def _windows(batches):
    for whole in batches:
        for batch in tx.batches(whole, "text"):
            found = tx.words(batch.column(1), tx.ALPHANUMERIC)
            ids, rows = [], []
            for item, low, high in zip(batch.column(0).to_pylist(), found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
                own = found.hashes[low:high].view(np.int64)
                size = min(WINDOW, len(own))
                windows = {tuple(own[i:i + size].tolist()) for i in range(len(own) - size + 1)} if size else ()
                rows += windows
                ids += [item] * len(windows)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(rows, pa.list_(pa.int64()))], ["item_id", "words"])


class Index:
    """The windows of a block by their rarest word."""

    def __init__(self, rows: list, counts: dict[int, int]):
        windows = [r["words"] for r in rows]
        self.items = [r["items"] for r in rows]
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.words = np.zeros((len(windows), WINDOW), np.uint64)
        for i, window in enumerate(windows):
            self.words[i, :len(window)] = np.array(window, np.int64).view(np.uint64)
        self.offsets = np.array([min(range(len(w)), key=lambda j: (counts.get(w[j], 0), w[j])) for w in windows], np.int64)
        prefix = self.words[np.arange(len(windows)), self.offsets]
        self.order = np.argsort(prefix, kind="stable")
        self.prefixes, self.first, self.sizes = np.unique(prefix[self.order], return_index=True, return_counts=True)

    def find(self, words: np.ndarray, bounds: np.ndarray):
        """Yield arrays ``(document, start, window)`` of all places where windows occur."""
        place = np.minimum(np.searchsorted(self.prefixes, words), len(self.prefixes) - 1)
        at = np.flatnonzero(self.prefixes[place] == words)
        place, document = place[at], np.searchsorted(bounds, at, side="right") - 1
        ends = np.cumsum(self.sizes[place])
        low = 0
        while low < len(at):  # some million comparisons at a time
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + (1 << 20), side="right")))
            size = self.sizes[place[low:high]]
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            window = self.order[np.repeat(self.first[place[low:high]], size) + inner]
            owner = np.repeat(document[low:high], size)
            start = np.repeat(at[low:high], size) - self.offsets[window]
            fits = (start >= bounds[owner]) & (start + self.lengths[window] <= bounds[owner + 1])
            owner, start, window = owner[fits], start[fits], window[fits]
            for j in range(WINDOW):
                short = self.lengths[window] <= j
                same = short | (words[np.minimum(start + j, len(words) - 1)] == self.words[window, j])
                owner, start, window = owner[same], start[same], window[same]
            yield owner, start, window
            low = high


def _merged(spans: list[tuple[int, int]]) -> int:
    """Number of words in a union of spans."""
    total, reached = 0, 0
    for low, high in sorted(spans):
        total += max(0, high - max(low, reached))
        reached = max(reached, high)
    return total


def _search(index: Index | None):
    def search(batches):
        held = index.value if index is not None else None
        for whole in batches:
            for batch in tx.batches(whole, "text", 4 << 20):
                found = tx.words(batch.column(1), tx.ALPHANUMERIC)
                spans, items = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
                for owner, start, window in held.find(found.hashes, found.bounds) if held and len(found.hashes) else ():
                    for d, s, w in zip(owner.tolist(), (start - found.bounds[owner]).tolist(), window.tolist()):
                        spans[d].append((s, s + int(held.lengths[w])))
                        items[d].update(held.items[w])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(np.diff(found.bounds)),
                     pa.array([[x for span in own for x in span] for own in spans], pa.list_(pa.int64())),
                     pa.array([sorted(own) for own in items], pa.list_(pa.string()))], ["doc_id", "version", "n_words", "spans", "items"])
    return search


def _report(batches):
    for batch in batches:
        spans, items = batch.column(2).to_pylist(), [sorted(set(i)) for i in batch.column(3).to_pylist()]
        hits = [_merged(list(zip(s[::2], s[1::2]))) for s in spans]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(hits, pa.int64()), pa.array([len(i) for i in items], pa.int64()),
             pa.array([hashlib.sha256(",".join(i).encode()).hexdigest() for i in items], pa.string()), pa.array([h > 0 for h in hits], pa.bool_())],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, scratch: Scratch) -> DataFrame:
    """Report for every row of ``docs (doc_id, text)`` the words that benchmark items cover.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters, digits and
    non-ASCII characters, with A-Z in lower case. An item of fewer than ten words is
    one window. Null texts have no words; items without words or with a null id match
    nothing. Items of equal id count once. Either table may be empty.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("version"))
    source = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = source.mapInArrow(_windows, "item_id string, words array<long>").groupBy("words").agg(F.collect_set("item_id").alias("items"))
    windows = scratch.save(windows)
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, version long, n_words long, spans array<long>, items array<string>"
    report = f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    found = []
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        index = None
        if rows:
            vocabulary = spark.sparkContext.broadcast(np.unique(np.array([w for r in rows for w in r["words"]], np.int64)))
            index = spark.sparkContext.broadcast(Index(rows, _counts(docs, vocabulary)))
        search = _search(index)
        if blocks == 1:  # one pass over the texts, with one Python worker a task
            return docs.mapInArrow(lambda batches: _report(b.select(FOUND) for b in search(batches)), report)
        found.append(docs.mapInArrow(search, schema))
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    result = result.groupBy("doc_id", "version", "n_words").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    rows = docs.select(F.col("doc_id").alias("row_id"), F.col("version").alias("row_version"))
    result = rows.join(result, F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_version") == F.col("version")))
    return result.select(*FOUND).mapInArrow(_report, report)


def _counts(docs: DataFrame, vocabulary) -> dict[int, int]:
    """How often all documents use each word of a vocabulary."""
    def count(batches):
        known = vocabulary.value.view(np.uint64)
        order = np.argsort(known)
        known, total = known[order], np.zeros(len(known), np.int64)
        for whole in batches:
            for batch in tx.batches(whole, "text"):
                words = tx.words(batch.column(0), tx.ALPHANUMERIC).hashes
                place = np.minimum(np.searchsorted(known, words), len(known) - 1)
                total += np.bincount(place[known[place] == words], minlength=len(known))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known[used].view(np.int64)), pa.array(total[used])], ["word", "n"])

    return {r[0]: r[1] for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()}
