"""Token ids of texts from a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from riskloom.llm import text as tx

#: Places in a task's table of known words, a power of two.
SLOTS = 1 << 20


class Vocabulary:
    """The content of a vocabulary file, sent to every executor once."""

    def __init__(self, spark: SparkSession, file: str):
        with open(file, encoding="utf-8") as source:
            self._shared = spark.sparkContext.broadcast(source.read())

    def encoder(self) -> Encoder:
        """An encoder that all tasks of a Python worker share, with the words it knows."""
        return _encoder(self._shared.value)


class Encoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    This holds for vocabularies that ignore the case of A-Z and drop white space, which
    the constructor checks by an example. Words are known by 64-bit hashes in a table of
    fixed size, where a new word takes the place of an older one.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        self._marks = self._tokenizer.get_added_tokens_decoder()
        self._signs = {ord(c): self._raw("a" + c)[len(self._raw("a")):] for c in ",."}
        if self._raw("In a\n b.") != self._raw("in") + self._raw("A") + self._raw("b") + self._signs[46] or max(map(len, self._signs.values())) > 1:
            raise ValueError("this vocabulary keeps case or white space; word-wise encoding needs one that drops both")
        self.wide = self._tokenizer.get_vocab_size() > 1 << 16
        self._forget()

    def _raw(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known = np.zeros(SLOTS, np.uint64)
        self._entry = np.zeros(SLOTS, np.int64)
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_words(self, found: list[str]) -> list[np.ndarray]:
        """Ids of words, encoded some hundred at a time with a special token between them."""
        mark, token = next(iter(self._marks.items()))
        out = []
        for i in range(0, len(found), 500):
            joined = token.content.join(found[i:i + 500])
            ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            out += [part[1:] for part in np.split(np.append(np.uint32(mark), ids), np.flatnonzero(ids == mark) + 1)]
        return out

    def encode(self, column: pa.Array) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; null has none."""
        data, _ = tx.text_bytes(column)
        found = tx.words(column, tx.NON_SPACE, trim=b",.")
        slots = (found.hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        entries = self._entry[slots]
        new = self._known[slots] != found.hashes
        special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))  # words with <| may hold special tokens
        special = np.unique(np.searchsorted(found.starts, special, side="right") - 1)
        new[special] = False
        new = np.flatnonzero(new)
        _, first, place = np.unique(found.hashes[new], return_index=True, return_inverse=True)
        first = new[first]
        text = lambda i: data[found.starts[i]:found.ends[i]].tobytes().decode()
        ids = self._encode_words([text(i) for i in first.tolist()]) if len(first) else []
        ids += [np.array(self._raw(text(i)), np.uint32) for i in special.tolist()]
        if ids:
            count = len(self._bounds) - 1
            self._bounds = np.append(self._bounds, self._bounds[-1] + np.cumsum([len(i) for i in ids]))
            self._ids = np.concatenate((self._ids, *ids))
            entries[new] = count + place
            entries[special] = count + len(first) + np.arange(len(special))
            self._known[slots[first]] = found.hashes[first]
            self._entry[slots[first]] = count + np.arange(len(first))
        begins, lengths = self._bounds[entries], self._bounds[entries + 1] - self._bounds[entries]
        signs = found.trimmed > 0 if len(entries) else np.zeros(0, bool)
        ends = np.cumsum(lengths + signs)
        at = np.repeat(begins - (ends - lengths - signs), lengths + signs) + np.arange(ends[-1] if len(ends) else 0)
        out = self._ids[np.minimum(at, len(self._ids) - 1)] if len(self._ids) else np.zeros(0, np.uint32)
        for sign, own in self._signs.items():
            if len(entries):
                out[ends[found.trimmed == sign] - 1] = own[0]
        cuts = np.append(0, ends)[found.bounds].tolist()
        if len(self._bounds) > SLOTS:
            self._forget()
        raw = out.astype("<u4").tobytes()
        return [raw[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(content: str) -> Encoder:
    return Encoder(content)


def encoded_documents(batches, vocabulary: Vocabulary, end_id: int):
    """Yield ``(doc_id, ids)`` for batches of ``doc_id, text``; every document ends with ``end_id``."""
    encoder, end = vocabulary.encoder(), np.array([end_id], "<u4").tobytes()
    for whole in batches:
        for batch in tx.batches(whole, "text", 1 << 20):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                yield doc_id, ids + end


def in_record_batches(rows, names: list[str], types: list[pa.DataType], size: int = 20_000):
    """Collect tuples into record batches of ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
