"""Passages that recur across documents: removal of repeated runs of sentences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from riskloom.llm import text as tx
from riskloom.llm.batches import bound_batches

#: A run has at least so many sentences and words. Sentences longer than LONGEST words are cut
#: before each word whose hash is the least among NEAR words on either side, so that a passage
#: has the same cuts whatever stands before it.
SENTENCES, WORDS, LONGEST, NEAR = 2, 20, 20, 3
_P = np.uint64(0xD1342543DE82EF95)


def _cuts(hashes: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Words before which a long sentence is cut; every long sentence has one at least."""
    first = np.flatnonzero(opens)
    sizes = np.diff(np.append(first, len(hashes)))
    sentence, least = np.repeat(np.arange(len(first)), sizes), ~opens
    for step in range(1, NEAR + 1):
        # The first word of a sentence is no place for a cut and keeps none from its neighbours.
        beside = (sentence[step:] == sentence[:-step]) & ~opens[:-step]
        least[:-step] &= ~beside | (hashes[:-step] <= hashes[step:])
        least[step:] &= ~beside | (hashes[step:] <= hashes[:-step])
    return least & (sizes > LONGEST)[sentence]


def _sentences(column: pa.Array):
    """First word, start byte and hash of all sentences of a batch, and which are each text's."""
    data, offsets = tx.text_bytes(column)
    found = tx.words(column, tx.NON_SPACE)
    count = len(found.starts)
    opens = np.zeros(count, bool)
    if count:
        stops = np.isin(data[found.ends - 1], list(b".!?"))
        lines = np.concatenate(([0], np.cumsum(data == 10)))
        opens[1:] = stops[:-1] | (lines[found.starts[1:]] > lines[found.ends[:-1]])
        opens[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
        opens |= _cuts(found.hashes, opens)
    first = np.flatnonzero(opens)
    place = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
    powers = np.cumprod(np.append(np.uint64(1), np.full(place.max(initial=0), _P)))
    hashes = tx.mix(np.add.reduceat(found.hashes * powers[place], first)) if count else np.zeros(0, np.uint64)
    return data, offsets, np.append(first, count), found.starts[first], hashes, np.searchsorted(first, found.bounds)


def _runs(batches):
    """Hash and place of the shortest long-enough run that starts, and that ends, at each sentence."""
    for whole in batches:
        for batch in tx.batches(whole, "text"):
            _, _, first, _, hashes, bounds = _sentences(batch.column(1))
            count = len(hashes)
            at = np.arange(count)
            owner = np.searchsorted(bounds, at, side="right") - 1
            end = np.maximum(at + SENTENCES, np.searchsorted(first, first[:-1] + WORDS))
            begin = np.minimum(at + 1 - SENTENCES, np.searchsorted(first, first[1:] - WORDS, side="right") - 1)
            low, high = np.concatenate((at, begin)), np.concatenate((end, at + 1))
            owner = np.concatenate((owner, owner))
            inside = (low >= bounds[owner]) & (high <= bounds[owner + 1])
            low, high, owner = low[inside], high[inside], owner[inside]
            _, once = np.unique(low * (count + 1) + high, return_index=True)
            low, high, owner = low[once], high[once], owner[once]
            size, run = high - low, np.zeros(len(low), np.uint64)
            for j in range(int(size.max(initial=0))):
                live = size > j
                run[live] = run[live] * _P + hashes[low[live] + j]
            ids, texts = (batch.column(i).to_numpy(zero_copy_only=False)[owner] for i in (0, 2))
            low, high, run = low - bounds[owner], high - bounds[owner], tx.mix(run + size.astype(np.uint64))
            # Of a run that occurs several times here, only the first place can be the first of
            # all. The others are known to go and are dealt out evenly.
            order = np.lexsort((low, texts, ids, run))
            low, high, run, ids, texts = low[order], high[order], run[order], ids[order], texts[order]
            first = np.maximum.accumulate(np.where(np.append(True, run[1:] != run[:-1])[:len(run)], np.arange(len(run)), 0))
            known = (ids != ids[first]) | (texts != texts[first]) | (low != low[first])
            run = np.where(known, tx.mix(ids.astype(np.uint64) + (low.astype(np.uint64) << np.uint64(40))), run)
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.view(np.int64)), pa.array(ids, pa.int64()), pa.array(texts, pa.int32()), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(known)],
                ["run", "doc_id", "text_id", "low", "high", "known"])


def _later(batches):
    """From runs sorted by hash and place: all but the first place of each."""
    last = (None, 0, 0, 0)
    for batch in batches:
        known = batch.column(5).to_numpy(zero_copy_only=False)
        run, doc_id, text_id, low, high = (c.to_numpy() for c in batch.columns[:5])
        if not len(run):
            continue
        opens = np.concatenate(([run[0] != last[0]], run[1:] != run[:-1]))
        first = np.maximum.accumulate(np.where(opens, np.arange(len(run)), -1))
        firsts = [np.where(first < 0, before, c[first]) for before, c in zip(last[1:], (doc_id, text_id, low))]
        later = known | (doc_id != firsts[0]) | (text_id != firsts[1]) | (low != firsts[2])
        yield pa.RecordBatch.from_arrays([pa.array(c[later]) for c in (doc_id, text_id, low, high)], ["doc_id", "text_id", "low", "high"])
        last = (run[-1], *(c[-1] for c in firsts))


def _remove(batches):
    for whole in batches:
        place = whole.schema.get_field_index("text")
        for batch in tx.batches(whole, "text"):
            data, offsets, _, starts, _, bounds = _sentences(batch.column(place))
            texts, removed = batch.column(place).to_pylist(), []
            for i, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                gone = np.zeros(bounds[i + 1] - bounds[i] + 1, np.int64)
                for span in spans or ():
                    gone[span["low"]] += 1
                    gone[span["high"]] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                removed.append(int(gone.sum()))
                if removed[-1]:
                    cuts = np.append(starts[bounds[i]:bounds[i + 1]], offsets[i + 1])
                    kept = b"".join(data[cuts[j]:cuts[j + 1]].tobytes() for j in np.flatnonzero(~gone).tolist())
                    texts[i] = kept.decode().rstrip()
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*batch.schema.names[:-1], "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from each text the sentences that an earlier place of the corpus has in the same company.

    Every run of consecutive sentences of at least two sentences and twenty words is
    hashed, with A-Z in lower case and white space aside. Of all places where a run
    occurs, the first by ``doc_id`` and position stays; the sentences of the others go,
    so one copy of each passage remains. Sentences end at ``.``, ``!``, ``?`` or a line
    break; long ones count as several, divided by what they say and not by position. Of a
    passage that begins or ends within a long sentence, a few words can stay at that end.

    ``docs`` needs ``doc_id`` (integer, not null) and ``text``. Returns all rows and
    columns of ``docs`` with the new texts, and ``n_removed``, the number of sentences cut
    (a column of that name is replaced). Texts without repeated runs, null and empty ones
    come back unchanged. Rows of equal id and text count as one document; of rows of equal id
    and different texts either may come first.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("n_removed").withColumn("text", F.col("text").cast("string"))
    text_id = F.xxhash64("text").bitwiseAND((1 << 31) - 1).cast("int")
    runs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_id.alias("text_id")).mapInArrow(
        _runs, "run long, doc_id long, text_id int, low int, high int, known boolean")
    later = runs.repartition("run").sortWithinPartitions("run", "doc_id", "text_id", "low").mapInArrow(_later, "doc_id long, text_id int, low int, high int")
    spans = later.groupBy(F.col("doc_id").alias("span_doc_id"), F.col("text_id").alias("span_text_id")).agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    same = (docs["doc_id"] == spans["span_doc_id"]) & (text_id == spans["span_text_id"])
    joined = docs.join(spans, same, "left").select(*(docs[c] for c in docs.columns), spans["spans"])
    return joined.mapInArrow(_remove, StructType([*docs.schema.fields]).add("n_removed", LongType()))
