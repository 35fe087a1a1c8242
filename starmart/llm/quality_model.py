"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector, drawn from its hash. Its word
vector is the direction of the summed index vectors of the words next to it. The
first and the last three bytes of words have such vectors too; they stand in for
words that the model does not know. A document is the mean and the spread of its
word vectors. A network with one hidden layer turns them into a score, and a
temperature fitted on documents it did not learn from makes the score a
calibrated probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.labelled import training_sample
from starmart.llm.texts import map_batches, mixed, text_bytes, word_hashes
from starmart.session import ensure_checkpoint_dir

SAMPLE = 4_000
VOCABULARY = 1 << 16
SIZE = 48
HIDDEN = 24
PART = 1 << 16
# Words hold no white space, so these keys differ from all words.
_REPEATED = word_hashes([b" "])[0]


def own_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each whole word; a word that repeats the one before it counts as a repetition."""
    hashes = word_hashes(words)
    return np.where(np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)], _REPEATED, hashes)


def end_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first and of the last three bytes of each word."""
    return word_hashes([b" " + w[:3] for w in words]), word_hashes([w[-3:] + b" " for w in words])


def index_vectors(hashes: np.ndarray) -> np.ndarray:
    """Sparse random vectors: up to six places of each are 1 or -1."""
    out, bits, rows = np.zeros((len(hashes), SIZE), np.int8), mixed(hashes), np.arange(len(hashes))
    for _ in range(6):
        out[rows, (bits >> np.uint64(1)) % np.uint64(SIZE)] = (bits & np.uint64(1)).astype(np.int8) * 2 - 1
        bits = mixed(bits)
    return out


def _contexts(batch) -> dict:
    """Summed index vectors of the neighbours of every word and word end in a batch of texts."""
    units, near = [], []
    for text in text_bytes(batch.column("text")):
        words = text.split()
        index = np.pad(index_vectors(word_hashes(words)), ((1, 1), (0, 0)))
        units.append(np.stack([own_hashes(words), *end_hashes(words)]))
        near.append(index[:-2] + index[2:])
    units, near = np.concatenate(units, axis=1), np.concatenate(near)
    known, place = np.unique(units, return_inverse=True)
    sums = {f"v{k}": sum(np.bincount(p, near[:, k], len(known)) for p in place.reshape(units.shape)) for k in range(SIZE)}
    return {"unit": known.view(np.int64), "times": np.bincount(place.ravel(), minlength=len(known)), **sums}


@dataclass
class QualityModel:
    """Word vectors by ascending hash, then a row of zeros, and network weights; ``score`` gives the probability of label 1."""

    known: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, hashes)
        return np.where(np.append(self.known, 0)[at] == hashes, at, len(self.known))

    def word_vectors(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """A vector for each word: its own, or the mean of those of its ends."""
        rows = self._rows(hashes)
        found = self.vectors[rows]
        missing = np.flatnonzero(rows == len(self.known))
        first, last = end_hashes([words[i] for i in missing])
        found[missing] = (self.vectors[self._rows(first)] + self.vectors[self._rows(last)]) / 2
        return found

    def document_vectors(self, texts: list[bytes]) -> np.ndarray:
        """Mean and spread of each text's word vectors; zeros for a text without words."""
        pooled = np.zeros((len(texts), 2 * SIZE), np.float32)
        for row, text in zip(pooled, texts):
            words = text.split()
            hashes = own_hashes(words)
            for at in range(0, len(words), PART):
                vectors = self.word_vectors(words[at:at + PART], hashes[at:at + PART])
                row[:SIZE] += vectors.sum(axis=0)
                row[SIZE:] += np.einsum("ij,ij->j", vectors, vectors)
            row /= max(1, len(words))
        pooled[:, SIZE:] = np.sqrt(np.maximum(pooled[:, SIZE:] - pooled[:, :SIZE] ** 2, 0))
        return pooled

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, texts: list[bytes]) -> np.ndarray:
        z = self.logits(self.document_vectors(texts)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -30, 30).astype(np.float64)))


def _fit(pooled: np.ndarray, labels: np.ndarray, model: QualityModel, rounds: int = 400) -> None:
    """Full-batch Adam on the logistic loss with weight decay."""
    x = (pooled - model.centre) / model.scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    for step in range(1, rounds + 1):
        w1, b1, w2, b2 = model.weights
        hidden = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - labels) / len(labels)
        back = np.outer(error, w2) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-3 * w1, back.sum(axis=0), hidden.T @ error + 1e-3 * w2, error.sum(keepdims=True)]
        for i, (slope, (m, v)) in enumerate(zip(slopes, moments)):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            model.weights[i] = model.weights[i] - 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE) -> QualityModel:
    """Fit on at most ``rows`` labelled documents; without any, every score is 0.5.

    Spark sums the neighbours of all words of the sample. The ``VOCABULARY`` most
    frequent words and word ends get vectors. Only these and one vector for each
    document reach the driver, which fits the network. A fifth of the documents
    sets the temperature.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = training_sample(docs, labels, label, rows).checkpoint()
    places = [f"v{k}" for k in range(SIZE)]
    # Arrow keeps the vectors as plain numbers on the driver, where rows would make an object of each.
    words = (map_batches(sample.select("text").coalesce(8), _contexts, f"unit long, times long, {' long, '.join(places)} long")
             .groupBy("unit").agg(F.sum("times").alias("times"), F.array(*[F.sum(p).cast("float") for p in places]).alias("near"))
             .orderBy(F.desc("times"), "unit").limit(VOCABULARY).select("unit", "near").toArrow().combine_chunks())
    known = words["unit"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    vectors = np.asarray(pc.list_flatten(words["near"]), np.float32).reshape(-1, SIZE)[order]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    rng = np.random.default_rng(3)
    weights = [rng.normal(0, 0.1, (2 * SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    model = QualityModel(known[order], np.pad(vectors, ((0, 1), (0, 0))), np.zeros(2 * SIZE), np.ones(2 * SIZE), weights)
    pooled_texts = map_batches(sample, lambda batch: {
        "doc_id": batch.column("doc_id"), "label": batch.column("label"),
        "pooled": list(model.document_vectors(text_bytes(batch.column("text"))))}, "doc_id long, label double, pooled array<float>")
    learned = pooled_texts.toArrow().to_pandas().sort_values(["doc_id", "label"])
    if learned.empty:
        return model
    y, pooled = learned["label"].to_numpy(np.float64), np.stack(learned["pooled"]).astype(np.float64)
    model.centre, model.scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-4
    weights[2] = rng.normal(0, 0.1, HIDDEN)
    test = np.arange(len(y)) % 5 == 4
    _fit(pooled[~test], y[~test], model)
    if test.any():
        z = model.logits(pooled[test])
        loss = lambda t: np.mean(np.logaddexp(0, z / t) - y[test] * z / t)
        model.temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every whole text: the probability of label 1, also for null and empty texts."""
    return map_batches(docs.select("doc_id", "text"),
                       lambda batch: {"doc_id": batch.column("doc_id"), "score": model.score(text_bytes(batch.column("text")))},
                       "doc_id long, score double")


def quality_column(model: QualityModel, text: str = "text") -> Column:
    """The score as a column, to filter documents where they are read."""
    return F.pandas_udf(lambda t: pd.Series(model.score([(x or "").encode() for x in t])), "double")(text)
