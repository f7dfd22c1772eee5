"""Token-id files: documents compressed one by one with a shared dictionary.

A store is a folder with two Parquet tables. ``dictionary`` has one row: the
zstandard dictionary trained on serialized ids, and its SHA-256. ``blocks`` has a
row for some megabytes of documents in ascending order of id: the compressed
documents end to end, their ids, token counts and byte offsets, the hash of the
dictionary they need and the number of tokens before them in their part. One
document is read by fetching its block and decompressing its own bytes.
Spark's writers commit the files, so a lost executor leaves no half-written block.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import bound_batches
from riskloom.llm.tokens import Vocabulary, encoded_documents, in_record_batches

#: Documents whose ids train the dictionary, and pieces of 4 KB taken from each at most.
SAMPLE_DOCUMENTS, SAMPLE_PIECES = 1000, 16
BLOCK_BYTES = 4 << 20
_BLOCKS = ("part int, before long, first_id long, last_id long, tokens long, dictionary_sha256 string, width int, "
           "doc_ids array<long>, counts array<long>, offsets array<long>, payload binary")


def _narrow(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def _train(docs: DataFrame, vocabulary: Vocabulary, end_id: int, width: int, size: int) -> bytes:
    """A dictionary from the documents with the smallest hashes of their ids; empty if they are too few."""
    chosen = [r[0] for r in docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()]

    def pieces(batches):
        def rows():
            for _, ids in encoded_documents(batches, vocabulary, end_id):
                ids = _narrow(ids, width)
                step = max(4096, len(ids) // SAMPLE_PIECES // 4 * 4)
                for at in range(0, len(ids), step):
                    yield (ids[at:at + 4096],)
        yield from in_record_batches(rows(), ["piece"], [pa.binary()])

    sample = [bytes(r[0]) for r in docs.where(F.col("doc_id").isin(chosen)).mapInArrow(pieces, "piece binary").collect()]
    try:
        return zstandard.train_dictionary(size, sorted(sample)).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b""


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_tokens(docs: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int = 1, dictionary_bytes: int = 65536) -> None:
    """Encode ``doc_id, text`` and write them to ``folder``, which must not hold a store yet.

    A null text counts as empty and is its end token alone. Rows with equal ids stay
    apart, next to each other. An empty table gives a store without blocks. Other
    columns are ignored.
    """
    bound_batches(docs.sparkSession)
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    width = 4 if vocabulary.encoder().wide else 2
    content = _train(docs, vocabulary, end_id, width, dictionary_bytes)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "sha256 string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast(content)

    def compress(batches):
        part, before = TaskContext.get().partitionId(), 0
        codec = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(shared.value), write_checksum=False)
        names = [c.split()[0] for c in _BLOCKS.split(", ")]
        types = [pa.int32(), *[pa.int64()] * 4, pa.string(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        doc_ids, counts, offsets, payload = [], [], [0], []

        def block():
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                (part, before, doc_ids[0], doc_ids[-1], sum(counts), digest, width, doc_ids, counts, offsets, b"".join(payload)), types)], names)

        for doc_id, ids in encoded_documents(batches, vocabulary, end_id):
            payload.append(codec.compress(_narrow(ids, width)))
            doc_ids.append(doc_id)
            counts.append(len(ids) // 4)
            offsets.append(offsets[-1] + len(payload[-1]))
            if offsets[-1] >= BLOCK_BYTES:
                yield block()
                before += sum(counts)
                doc_ids, counts, offsets, payload = [], [], [0], []
        if doc_ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(compress, _BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def _documents(block: dict, codec: zstandard.ZstdDecompressor):
    """Yield ``(doc_id, tokens before it in its part, ids)`` of a block."""
    before = block["before"]
    for i, doc_id in enumerate(block["doc_ids"]):
        raw = codec.decompress(block["payload"][block["offsets"][i]:block["offsets"][i + 1]])
        yield doc_id, before, np.frombuffer(raw, f"<u{block['width']}").astype("<u4")
        before += block["counts"][i]


def _store_dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    digest, content = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(content).hexdigest() != digest:
        raise ValueError(f"the dictionary in {folder} does not match its hash")
    return digest, bytes(content)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a whole store back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` is the number of ids of all documents before it. The checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    bound_batches(spark)
    digest, content = _store_dictionary(spark, folder)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.min("first_id").alias("first_id"), F.sum("tokens").alias("tokens")).orderBy("first_id").collect()
    starts, total = {}, 0
    for part in parts:  # one row for each task that wrote
        starts[part["part"]] = total
        total += part["tokens"]
    shared = spark.sparkContext.broadcast((content, starts))

    def read(batches):
        content, starts = shared.value
        codec = zstandard.ZstdDecompressor(dict_data=_dictionary(content))

        def rows():
            for batch in batches:
                for i in range(batch.num_rows):
                    block = batch.slice(i, 1).to_pylist()[0]
                    if block["dictionary_sha256"] != digest:
                        raise ValueError("a block needs another dictionary than the store has")
                    for doc_id, before, ids in _documents(block, codec):
                        yield doc_id, starts[block["part"]] + before, len(ids), zlib.crc32(ids.tobytes())
        yield from in_record_batches(rows(), ["doc_id", "start", "n_tokens", "ids_crc32"], [pa.int64()] * 4)

    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, once for each row it had; only its own bytes are decompressed."""
    codec = zstandard.ZstdDecompressor(dict_data=_dictionary(_store_dictionary(spark, folder)[1]))
    found = []
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    for row in blocks.toLocalIterator():
        for i in (i for i, d in enumerate(row["doc_ids"]) if d == doc_id):
            raw = codec.decompress(bytes(row["payload"][row["offsets"][i]:row["offsets"][i + 1]]))
            found.append(np.frombuffer(raw, f"<u{row['width']}"))
    return found
