"""Packing of tokenised documents into training sequences without padding.

Documents are placed online by the sum-of-squares rule: a piece goes to the fill
level whose choice keeps the sum of squared counts of partly filled sequences
smallest, so that sequences of every level stay at hand and pieces find a level
that they fill up exactly. An array holds the count of each level.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import bound_batches
from riskloom.llm.tokens import Vocabulary, encoded_documents, in_record_batches

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")
_NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


class Packer:
    """Packs the documents of one task. A piece is ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, capacity: int, most_open: int = 4096):
        self.capacity, self.most_open = capacity, most_open
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def _level(self, size: int) -> int:
        """The fill level to put a piece of ``size`` tokens on; 0 opens a sequence."""
        before = self.counts[:self.capacity - size + 1]
        after = self.counts[size:].copy()
        after[-1] = -1  # full sequences do not count, which also saves the one of its level
        change = after - before + 1
        change[0] = self.counts[size]
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(np.argmin(change))

    def add(self, doc_id: int, ids: bytes):
        """Place a document and yield the sequences that it fills."""
        total, room = len(ids) // 4, 4 * self.capacity
        whole = len(ids) - len(ids) % room
        for at in range(0, whole, room):
            yield [(doc_id, at // 4, ids[at:at + room], total)]
        size = (len(ids) - whole) // 4
        if not size:
            return
        level = self._level(size)
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append((doc_id, whole // 4, ids[whole:], total))
        if level + size == self.capacity:
            yield sequence
            return
        self.counts[level + size] += 1
        self.open.setdefault(level + size, []).append(sequence)
        if self.counts.sum() > self.most_open:
            yield from self.close(keep_rest=True)

    def close(self, keep_rest: bool = False):
        """Yield all open sequences: the fuller ones filled up with cuts of the emptier ones.

        What remains is one sequence at most. It stays open with ``keep_rest`` and is
        cut into lengths that are powers of two otherwise.
        """
        waiting = [s for level in sorted(self.open, reverse=True) for s in self.open[level]]
        self.open, self.counts[:] = {}, 0
        spare: list[tuple] = []
        low, rest = len(waiting), []
        for i, sequence in enumerate(waiting):
            if i >= low:
                break
            missing = self.capacity - sum(len(p[2]) for p in sequence) // 4
            while missing and (spare or low > i + 1):
                if not spare:
                    low -= 1
                    spare = waiting[low]
                taken, left = _cut(spare.pop(), missing)
                sequence.append(taken)
                missing -= len(taken[2]) // 4
                if left:
                    spare.append(left)
            if missing:
                rest = sequence
            else:
                yield sequence
        pieces = rest + spare
        size = sum(len(p[2]) for p in pieces) // 4
        while size >= self.capacity:
            sequence, pieces = _take(pieces, self.capacity)
            size -= self.capacity
            yield sequence
        if keep_rest and size:
            self.open, self.counts[size] = {size: [pieces]}, 1
            return
        while size:
            length = 1 << (size.bit_length() - 1)
            sequence, pieces = _take(pieces, length)
            size -= length
            yield sequence


def _cut(piece: tuple, size: int) -> tuple[tuple, tuple | None]:
    doc_id, start, ids, total = piece
    if len(ids) <= 4 * size:
        return piece, None
    return (doc_id, start, ids[:4 * size], total), (doc_id, start + size, ids[4 * size:], total)


def _take(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``size`` tokens of some pieces, and the rest."""
    taken, pieces = [], pieces[::-1]
    while size:
        piece, left = _cut(pieces.pop(), size)
        taken.append(piece)
        size -= len(piece[2]) // 4
        if left:
            pieces.append(left)
    return taken, pieces[::-1]


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of at most ``capacity`` tokens (a power of two).

    Returns a row for each piece of a document: where it starts in its document and
    in its sequence, its length and checksum, and ``with_ids`` the token ids themselves as
    little-endian unsigned 32-bit integers. The pieces of a sequence, put together by
    ``offset``, are the sequence to train on. Every sequence is full or has a length
    that is a power of two, so none needs padding. A null or empty text is its end
    token alone; repeated rows are packed as often as they occur; other columns are
    ignored. Each task packs the rows of its own partition, without a shuffle.
    """
    bound_batches(docs.sparkSession)
    def pack(batches):
        first = TaskContext.get().partitionId() << 33
        packer = Packer(capacity)

        def sequences():
            for doc_id, ids in encoded_documents(batches, vocabulary, end_id):
                yield from packer.add(doc_id, ids)
            yield from packer.close()

        def rows():
            for number, sequence in enumerate(sequences()):
                offset, length = 0, sum(len(p[2]) for p in sequence) // 4
                for doc_id, start, ids, total in sequence:
                    piece = doc_id, start, len(ids) // 4, zlib.crc32(ids), total, first + number, offset, length
                    yield (*piece, ids) if with_ids else piece
                    offset += len(ids) // 4

        if with_ids:
            yield from in_record_batches(rows(), [*_NAMES, "ids"], [*[pa.int64()] * len(_NAMES), pa.binary()], 500)
        else:
            yield from in_record_batches(rows(), _NAMES, [pa.int64()] * len(_NAMES))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        pack, f"{SCHEMA}, ids binary" if with_ids else SCHEMA)
