import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm import packing, token_store
from riskloom.llm.tokens import Encoder, Vocabulary

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Odd texts made up for the tests: control spaces, special tokens as text, combining marks.
TEXTS = ["Plain words, plain words.", "", None, " \n\t ", "a\x1cb c d e\x85f", "x<|endoftext|>y <|startoftext|>", "é ́a ΑΣ ΑΣ. İi",
         "it's we'LL\n\nnew 12345 !!!???", "日本語 テキスト 🙂🙂", "\r\n\x0b", "Wörter " * 3000, "longword" * 900,
         "X<|ENDOFTEXT|>y. Be, be. BE., .a ,b a.b, é, ...", "<|endoftext|>.", "a, b. c"]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(FILE)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * i - 5, t, 9) for i, t in enumerate(TEXTS)], "doc_id long, text string, start long").repartition(4)


def test_word_wise_ids_equal_those_of_whole_texts(expected):
    encoder = Encoder(open(FILE, encoding="utf-8").read())
    for _ in range(2):
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(pa.array(TEXTS))] == [e[:-1].tolist() for e in expected]


def test_store_round_trip(spark, docs, expected, tmp_path):
    vocabulary = Vocabulary(spark, FILE)
    token_store.write_tokens(docs, str(tmp_path / "s"), vocabulary)
    rows = token_store.token_index(spark, str(tmp_path / "s")).orderBy("doc_id").collect()
    starts = np.cumsum([0, *map(len, expected)])
    assert [tuple(r) for r in rows] == [(3 * i - 5, starts[i], len(e), zlib.crc32(e.tobytes())) for i, e in enumerate(expected)]
    assert [a.tolist() for a in token_store.read_document(spark, str(tmp_path / "s"), 19)] == [expected[8].tolist()]
    token_store.write_tokens(docs.limit(0), str(tmp_path / "none"), vocabulary)
    assert token_store.token_index(spark, str(tmp_path / "none")).count() == 0


def check_pieces(pieces, ids_of, capacity):
    """Every id lies in one piece; sequences are gapless and full or as long as a power of two."""
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    assert by_doc.keys() == ids_of.keys()
    for doc_id, own in by_doc.items():
        at = 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids_of[doc_id])
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids_of[doc_id][p["start"]:at].tobytes())
        assert at == len(ids_of[doc_id])
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= capacity and at & (at - 1) == 0 and all(p["sequence_length"] == at for p in own)


def test_packed_documents(spark, docs, expected):
    pieces = [r.asDict() for r in packing.pack_documents(docs, Vocabulary(spark, FILE)).collect()]
    check_pieces(pieces, {3 * i - 5: e for i, e in enumerate(expected)}, 2048)


@pytest.mark.parametrize("most_open", [3, 4096])
def test_packer_keeps_most_documents_whole(most_open):
    rnd = random.Random(1)
    ids_of = {i: np.arange(i, i + rnd.choice([1, 5, 20, 33, 64, 65, 150]), dtype="<u4") for i in range(3000)}
    packer, sequences = packing.Packer(64, most_open), []
    for i, ids in ids_of.items():
        sequences += packer.add(i, ids.tobytes())
    sequences += packer.close()
    pieces = []
    for number, sequence in enumerate(sequences):
        offset = 0
        for doc_id, start, ids, total in sequence:
            pieces.append({"doc_id": doc_id, "start": start, "length": len(ids) // 4, "ids_crc32": zlib.crc32(ids), "doc_tokens": total,
                           "sequence_id": number, "offset": offset, "sequence_length": sum(len(p[2]) for p in sequence) // 4})
            offset += len(ids) // 4
    check_pieces(pieces, ids_of, 64)
    least = sum(-(-len(ids) // 64) for ids in ids_of.values())
    assert len(pieces) < least * (1.05 if most_open > 3 else 1.5)
