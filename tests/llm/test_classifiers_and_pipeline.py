import os
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import jobs, quality


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


def held_out(spark, folder, scores, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return scores.where("held_out").join(labels, "doc_id").toPandas()


def test_toxicity_on_held_out_labels(spark, folder):
    rows = held_out(spark, folder, jobs.toxicity_scores(spark, folder), "toxic")
    assert rows[rows.toxic == 0].predicted.mean() < 0.02
    assert rows[rows.toxic == 1].predicted.mean() > 0.7


def test_quality_on_held_out_labels(spark, folder):
    rows = held_out(spark, folder, jobs.quality_scores(spark, folder), "quality")
    assert (rows.predicted == rows.quality).mean() > 0.97


def test_word_vectors_need_little_memory_beyond_the_texts():
    def peak(words):
        texts = [(np.arange(1000) * i % 50_021).astype(np.uint16) for i in range(words // 1000)]
        tracemalloc.start()
        quality.word_vectors(texts)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(2_000_000) - peak(500_000) < 8 * 1_500_000


def test_neighbours_count_across_blocks_but_not_across_texts(monkeypatch):
    texts = [np.array(t, np.uint16) for t in ([1, 2, 3, 1, 4], [5], [], [6, 2])]
    whole = quality.word_vectors(texts)
    monkeypatch.setattr(quality, "BLOCK", 2)
    assert (quality.word_vectors(texts) == whole).all()
    alone = quality.word_vectors([])
    changed = np.flatnonzero((whole != alone).any(axis=1))
    assert changed.tolist() == [1, 2, 3, 4, 6]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path, folder):
    text = lambda name, n=90: " ".join(f"{name}{i * i % 97}x{i}" for i in range(n)) + "."
    passage = ". ".join(text(f"p{k}", 12) for k in range(6))
    docs = [(1, text("a")), (2, text("a") + " end"), (3, f"{text('b')}\n{passage}"), (4, f"{text('c')}\n{passage}"), (5, text("d") + " " + text("e", 12)), (6, text("f"))]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, text("e", 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(7)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    frame = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = frame.columns
        frame = stage(spark, frame, str(tmp_path))
        assert frame.columns == columns
        kept[name] = {r["doc_id"]: r for r in frame.collect()}
    assert set(kept["quality"]) == {1, 2, 3, 4, 5, 6} and set(kept["near_copies"]) == {1, 3, 4, 5, 6}
    assert kept["repeated_passages"][4]["text"] == text("c") and kept["repeated_passages"][4]["n_chars"] == len(text("c"))
    assert kept["repeated_passages"][3]["text"] == docs[2][1]
    assert set(kept["benchmark"]) == {1, 3, 4, 6}
    packed = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    assert {r["doc_id"] for r in packed} == {1, 3, 4, 6}
    sequences = {}
    for r in packed:
        assert sequences.get(r["sequence_id"], b"") == sequences.get(r["sequence_id"], b"")[:4 * r["offset"]]
        sequences[r["sequence_id"]] = sequences.get(r["sequence_id"], b"") + r["ids"]
    for doc_id, row in kept["benchmark"].items():
        encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        ids = np.array([*encoder.encode(row["text"], add_special_tokens=False).ids, 1], "<u4").tobytes()
        pieces = sorted((r["start"], r["sequence_id"], r["offset"], r["length"]) for r in packed if r["doc_id"] == doc_id)
        assert b"".join(sequences[s][4 * o:4 * (o + n)] for _, s, o, n in pieces) == ids


def test_stages_with_equal_ids_clashing_columns_and_no_rows(spark, tmp_path):
    text = lambda name, n=12: " ".join(f"{name}{i * i % 97}x{i}" for i in range(n)) + "."
    passage = " ".join(text(f"p{k}") for k in range(8))
    rows = [(1, passage, 5, 6), (2, f"{text('a')} {passage}", 5, 6), (2, text("b"), 5, 6), (2, f"{text('c')} {text('d')} {passage}", 5, 6), (3, None, 5, 6), (4, "", 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, n_removed int")
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in cut) == sorted([(1, passage), (2, text("a")), (2, text("b")), (2, f"{text('c')} {text('d')}"), (3, ""), (4, "")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert {(r["score"], r["n_removed"]) for r in stage(spark, docs, str(tmp_path)).collect()} == {(5, 6)}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_rows_delivered_twice_are_kept_once(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a"), 0), (1, text("a"), 1), (2, text("b"), 0), (3, text("c"), 0), (3, text("d"), 0), (4, None, 0), (4, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    got = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"], (r["text"] or "")[:1]) for r in got) == [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (4, "")]
