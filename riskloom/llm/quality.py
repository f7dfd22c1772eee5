"""Quality classifier: random-indexing word vectors pooled per document, and a two-layer network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import text as tx
from riskloom.llm.batches import bound_batches
from riskloom.llm.sampling import labelled_sample

#: Hashed vocabulary, vector length, signs in an index vector, neighbours on each side.
BUCKETS, SIZE, SIGNS, REACH = 1 << 16, 32, 4, 2
#: Documents of each class that the model is fitted on at most.
PER_CLASS = 4000
#: Words whose neighbours are added at once.
BLOCK = 1 << 17
_SIGN_BYTES = ~tx.WITHOUT_CAPITALS & tx.NON_SPACE & (np.arange(256) > 32)


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and of runs of capitals and punctuation in order; bounds of the texts."""
    words, signs = tx.words(column, tx.WITHOUT_CAPITALS, fold=False), tx.words(column, _SIGN_BYTES, fold=False)
    order = np.argsort(np.concatenate((words.starts, signs.starts)), kind="stable")
    return (np.concatenate((words.hashes, signs.hashes))[order] >> np.uint64(48)).astype(np.int64), words.bounds + signs.bounds


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each bucket the places and values of its few non-zero entries."""
    random = tx.mix(np.arange(1, BUCKETS * SIGNS + 1, dtype=np.uint64)).reshape(BUCKETS, SIGNS)
    return (random % np.uint64(SIZE)).astype(np.int64), np.where(random >> np.uint64(63), 1.0, -1.0)


def word_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """A vector for each bucket: the index vectors of itself and of its neighbours in the texts.

    Neighbours are added block by block, so the memory beyond the texts does not grow with them.
    """
    places, values = _index_vectors()
    total = np.zeros(BUCKETS * SIZE)
    units = np.full(sum(len(t) + REACH for t in texts), -1, np.int32)
    at = 0
    for text in texts:
        units[at:at + len(text)] = text
        at += len(text) + REACH
    for step in range(1, REACH + 1):
        for at in range(0, len(units) - step, BLOCK):
            after = units[at + step:at + step + BLOCK]
            before = units[at:at + len(after)]
            both = (before >= 0) & (after >= 0)
            before, after = before[both], after[both]
            for word, near in ((after, before), (before, after)):
                for k in range(SIGNS):
                    np.add.at(total, word * SIZE + places[near, k], values[near, k])
    vectors = total.reshape(BUCKETS, SIZE)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    np.add.at(vectors, (np.repeat(np.arange(BUCKETS), SIGNS), places.ravel()), values.ravel() / SIGNS)
    return vectors.astype(np.float32)


def pooled(units: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text, its length, the log of the word count and the share of repeated neighbours."""
    out = np.zeros((len(bounds) - 1, SIZE + 3), np.float32)
    for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        for at in range(low, high, 1 << 16):
            out[i, :SIZE] += vectors[units[at:min(high, at + (1 << 16))]].sum(axis=0)
        if high > low:
            out[i, :SIZE] /= high - low
            out[i, SIZE] = np.linalg.norm(out[i, :SIZE])
            out[i, SIZE + 2] = (units[low + 1:high] == units[low:high - 1]).mean() if high - low > 1 else 0
        out[i, SIZE + 1] = np.log1p(high - low) / 5
    return out


@dataclass
class Network:
    """A hidden layer of tanh units and a logistic output with a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 0) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the others."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, order = order[:len(y) // 5], order[len(y) // 5:]
    weight = weight / weight.mean()
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-3, [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    scaled = (x - net.mean) / net.scale
    first, second, step = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights], 0
    for _ in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), 128):
            rows = order[at:at + 128]
            a, b, c, d = net.weights
            inner = np.tanh(scaled[rows] @ a + b)
            error = (1 / (1 + np.exp(-np.clip(inner @ c + d[0], -40, 40))) - y[rows]) * weight[rows] / len(rows)
            back = np.outer(error, c) * (1 - inner ** 2)
            step += 1
            for i, g in enumerate((scaled[rows].T @ back + 1e-4 * a, back.sum(axis=0), inner.T @ error + 1e-4 * c, np.array([error.sum()]))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                net.weights[i] = net.weights[i] - 0.005 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])
        loss = lambda t: (weight[held] * np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t)).sum()
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS) -> tuple[np.ndarray, Network]:
    """Fit word vectors and network on a bounded sample of the labelled rows that ``usable`` allows.

    Only the text of a document is an input. Without rows of both classes, the network
    returns the known class, or one half if there is none.
    """
    bound_batches(docs.sparkSession)
    sample, weights = labelled_sample(docs, labels, "quality", usable, per_class)

    def read(batches):
        for whole in batches:
            for batch in tx.batches(whole, "text"):
                units, bounds = _units(batch.column(2))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([units[a:b].astype(np.uint16).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["order", "label", "units"])

    rows = sample.select(F.xxhash64("doc_id").alias("order"), "label", F.col("text").cast("string").alias("text")).mapInArrow(
        read, "order long, label int, units binary").collect()
    rows.sort(key=lambda r: (r["order"], bytes(r["units"])))
    texts = [np.frombuffer(r["units"], np.uint16) for r in rows]
    vectors = word_vectors(texts)
    y = np.array([r["label"] for r in rows], float)
    if len(set(y)) < 2:
        constant = 0.0 if not len(y) else 10.0 if y[0] else -10.0
        n = SIZE + 3
        return vectors, Network(np.zeros(n), np.ones(n), [np.zeros((n, 1)), np.zeros(1), np.zeros(1), np.array([constant])])
    x = np.concatenate([pooled(t, np.array([0, len(t)]), vectors) for t in texts])
    return vectors, fit_network(x.astype(float), y, np.array([weights[int(v)] for v in y]))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, Network]) -> DataFrame:
    """``docs`` with a column ``score``: the probability that a text is of good quality.

    Null and empty texts get the score of a text without words. An existing column
    ``score`` is replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def score(batches):
        vectors, network = shared.value
        for whole in batches:
            for batch in tx.batches(whole, "text"):
                units, bounds = _units(batch.column(batch.schema.get_field_index("text")))
                values = network.probability(pooled(units, bounds, vectors).astype(float))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())], [*batch.schema.names, "score"])

    from pyspark.sql.types import DoubleType, StructType
    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add("score", DoubleType()))
