"""Pseudo-likelihood of texts: how well each word follows from the words on both sides.

Words fall into ``CLASSES`` classes: the most frequent words of the corpus have
one each, all others share the rest by their endings. A small network predicts
the class of a word from the two words before and the two after it, in two steps:
a group of classes, then the class within the group. The score of
a word is the log-probability of its class plus that of the word within its class,
its share of the class in the whole corpus; a document's score is the sum over its words.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import map_batches, text_bytes
from starmart.session import ensure_checkpoint_dir

GROUPS = 16
CLASSES = GROUPS * GROUPS
OWN = 192
EDGE = CLASSES
INPUT, HIDDEN = 12, 32
COMMON = 50_000
MIXED_WORDS = 1 << 16
ROUNDS = 3
_PLACES = (-2, -1, 1, 2)
_SHAPES = [(CLASSES + 1, INPUT), (4 * INPUT, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES + GROUPS), (CLASSES + GROUPS,)]
_ENDS = np.cumsum([0, *(int(np.prod(s)) for s in _SHAPES)])


def _unpacked(flat: np.ndarray) -> list[np.ndarray]:
    return [flat[a:b].reshape(s) for a, b, s in zip(_ENDS, _ENDS[1:], _SHAPES)]


def _start() -> np.ndarray:
    return np.random.default_rng(5).normal(0, 0.15, _ENDS[-1]).astype(np.float32)


def word_classes(words: list[bytes], own: dict[bytes, int]) -> np.ndarray:
    """Class of each word: its own, or one of the shared ones by its last two bytes."""
    shared = CLASSES - OWN
    return np.fromiter((own[w] if w in own else OWN + (w[-1] * 31 + w[-2:][0]) % shared for w in words), np.int64, len(words))


def windows(classes: np.ndarray) -> np.ndarray:
    """The classes around each word; places beyond the text have a class of their own."""
    padded = np.concatenate([[EDGE, EDGE], classes, [EDGE, EDGE]])
    return np.stack([padded[2 + p:2 + p + len(classes)] for p in _PLACES], 1)


def _forward(weights: list[np.ndarray], around: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """Inputs, hidden values, and for each word the two steps to its class.

    ``steps`` are the rows of outputs that the steps choose from, and ``logs`` the log-probabilities of
    these outputs. Row 0 holds the groups and row g + 1 the classes of group g.
    """
    vectors, w1, b1, w2, b2 = weights
    x = vectors[around].reshape(len(around), -1)
    hidden = np.tanh(x @ w1 + b1)
    steps = np.arange(len(target)) * (GROUPS + 1) + np.stack([np.zeros_like(target), target // GROUPS + 1])
    logs = (hidden @ w2 + b2).reshape(-1, GROUPS)[steps]
    logs -= logs.max(axis=2, keepdims=True)
    logs -= np.log(np.exp(logs).sum(axis=2, keepdims=True))
    return x, hidden, steps, logs


def class_logs(weights: list[np.ndarray], around: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-probability of each word's class."""
    logs, rows = _forward(weights, around, target)[3], np.arange(len(target))
    return logs[0, rows, target // GROUPS] + logs[1, rows, target % GROUPS]


def train_step(flat: np.ndarray, around: np.ndarray, target: np.ndarray, rate: float) -> None:
    """One step of gradient descent on the cross-entropy, in place."""
    vectors, w1, b1, w2, b2 = weights = _unpacked(flat)
    x, hidden, steps, logs = _forward(weights, around, target)
    chosen, rows = np.exp(logs), np.arange(len(target))
    chosen[0, rows, target // GROUPS] -= 1
    chosen[1, rows, target % GROUPS] -= 1
    error = np.zeros((len(target) * (GROUPS + 1), GROUPS), np.float32)
    error[steps] = chosen * (rate / len(target))
    error = error.reshape(len(target), -1)
    back = (error @ w2.T) * (1 - hidden ** 2)
    inputs = (back @ w1.T).reshape(-1, INPUT)
    w2 -= hidden.T @ error
    b2 -= error.sum(axis=0)
    w1 -= x.T @ back
    b1 -= back.sum(axis=0)
    # One index for each number is several times faster than one for each row.
    np.subtract.at(vectors.reshape(-1), (around.reshape(-1, 1) * INPUT + np.arange(INPUT)).ravel(), inputs.ravel())


def _examples(batches: Iterator[pa.RecordBatch], own: dict[bytes, int]) -> Iterator[np.ndarray]:
    """Every word's surroundings and class, mixed over about ``MIXED_WORDS`` words at a time."""
    rng, held, size = np.random.default_rng(7), [], 0
    for batch in batches:
        for text in text_bytes(batch.column("text")):
            classes = word_classes(text.split(), own)
            held.append(np.concatenate([windows(classes), classes[:, None]], axis=1))
            size += len(classes)
            if size >= MIXED_WORDS:
                yield rng.permutation(np.concatenate(held))
                held, size = [], 0
    if size:
        yield rng.permutation(np.concatenate(held))


def _trained(flat: np.ndarray, classes: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = flat.copy(), 0
        for rows in _examples(batches, classes):
            for at in range(0, len(rows), 128):
                part = rows[at:at + 128]
                train_step(own, part[:, :4], part[:, 4], 0.5)
            seen += len(rows)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own))), pa.array(own.astype(np.float64) * seen),
                                              pa.array(np.full(len(own), seen))], ["place", "value", "weight"])

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; a text without words has likelihood
    0 and per_word NULL. Word counts cover the whole corpus. The network learns
    from every word of all texts: every task trains on its own words, Spark
    averages the weights, and the next round starts from the average. The shares
    of the ``COMMON`` most frequent words are sent to the tasks; those of all
    others are joined on the word.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    counts = (docs.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
              .groupBy("word").count().checkpoint())
    frequent = counts.orderBy(F.desc("count"), "word").limit(COMMON).toPandas()
    common = [w.encode() for w in frequent["word"]]
    own = {w: i for i, w in enumerate(common[:OWN])}

    def class_of(batch) -> dict:
        return {"class": word_classes(text_bytes(batch.column("word")), own), "times": batch.column("count")}

    sizes = np.ones(CLASSES)
    for row in map_batches(counts, class_of, "class int, times long", rows=10_000).groupBy("class").agg(
            F.sum("times").alias("times")).collect():
        sizes[row["class"]] = row["times"]
    shares = dict(zip(common, np.log(frequent["count"].to_numpy(np.float64) / sizes[word_classes(common, own)]).tolist()))

    flat = _start()
    for _ in range(ROUNDS):
        learned = (docs.select("text").mapInArrow(_trained(flat, own), "place long, value double, weight long").groupBy("place")
                   .agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas().sort_values("place"))
        flat = learned["value"].to_numpy(np.float32) if len(learned) else flat

    def scored(batch) -> dict:
        weights, n_words, sums, keys = _unpacked(flat), [], [], []
        for text in text_bytes(batch.column("text")):
            words = text.split()
            classes = word_classes(words, own)
            around, total = windows(classes), sum(shares.get(w, 0.0) for w in words)
            for at in range(0, len(classes), 4096):
                part = classes[at:at + 4096]
                total += float(class_logs(weights, around[at:at + 4096], part).sum())
            n_words.append(len(classes))
            sums.append(total)
            keys.append(_text_key(text))
        return {"doc_id": batch.column("doc_id"), "n_words": n_words, "known": sums, "text_key": keys}

    def rare_words(batch) -> dict:
        rows = [(_text_key(text), word, times) for text in text_bytes(batch.column("text"))
                for word, times in Counter(w for w in text.split() if w not in shares).items()]
        return {"text_key": [r[0] for r in rows], "word": [r[1].decode() for r in rows], "times": [r[2] for r in rows]}

    def share_of(batch) -> dict:
        classes = word_classes(text_bytes(batch.column("word")), own)
        return {"word": batch.column("word"), "share": np.log(batch.column("count").to_numpy() / sizes[classes])}

    # Texts that occur twice have one key and the same counts, so the largest count is that of a single text.
    rare = (map_batches(docs, rare_words, "text_key binary, word string, times long")
            .groupBy("text_key", "word").agg(F.max("times").alias("times"))
            .join(map_batches(counts, share_of, "word string, share double", rows=10_000), "word")
            .groupBy("text_key").agg(F.sum(F.col("times") * F.col("share")).alias("rare")))
    total = F.col("known") + F.coalesce("rare", F.lit(0.0))
    return (map_batches(docs, scored, "doc_id long, n_words long, known double, text_key binary")
            .join(rare, "text_key", "left")
            .select("doc_id", "n_words", total.alias("log_likelihood"),
                    F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")))


def _text_key(text: bytes) -> bytes:
    return hashlib.blake2b(text, digest_size=16).digest()
