"""Quality rules on document statistics: two fixed limits, then gradient-boosted trees.

The trees are small and complete, so that each is three flat arrays (feature,
limit, value) and a batch walks all of them with array lookups. Features that
can only speak against a text, such as its share of symbols, are constrained:
a higher value never raises the score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.labelled import training_sample
from starmart.llm.texts import map_batches, text_bytes

SAMPLE = 10_000
DEPTH = 3
TREES = 40
RATE = 0.3
BINS = 32
KEPT_FROM = 0.3
LEAST_WORDS = 50
MOST_REPEATED = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE = ("n_capitals", "n_marks", "n_digits", "n_distinct")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?;:()[]{}\"'/\\=+_@^~`", np.uint8))
#: Features of the trees, each with the direction in which it may move the score (0: either).
FEATURES = (("length", 0), ("letters per word", 0), ("symbols", -1), ("repeated lines", -1), ("repeated words", -1),
            ("capitals", -1), ("marks", -1), ("digits", 0), ("distinct words", 0))


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(ids) < 4:
        return 0
    n = int(ids.max()) + 1
    windows = _ranks(ids[:-2] * n + ids[1:-1]) * n + ids[2:]
    _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
    twice = times[at] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:len(ids) - 2 + shift] |= twice
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` and of the further counts that the trees use."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    used = np.bincount(np.frombuffer(b"".join(words), np.uint8), minlength=256)
    return (len(words), int(used[:128].sum() + used[192:].sum()), int(used[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated_words(ids),
            int(used[_CAPITALS].sum()), int(used[_MARKS].sum()), int(used[_DIGITS].sum()), len(numbers))


def features(counts: np.ndarray) -> np.ndarray:
    """(documents, features) from (documents, counts)."""
    words, chars, symbols, lines, repeated, capitals, marks, digits, distinct = counts.T.astype(np.float64)
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([np.log1p(words), chars / per_word, symbols / per_char, lines / (lines + 3), repeated / per_word,
                     capitals / per_char, marks / per_char, digits / per_char, distinct / np.sqrt(per_word)], 1)


@dataclass
class Trees:
    """Complete trees of one depth as (tree, node) arrays, and the score that they start from."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), np.int64)
        for _ in range(DEPTH):
            right = x[np.arange(len(x))[:, None], self.feature[tree, node]] > self.limit[tree, node]
            node = 2 * node + 1 + right
        total = self.start + self.value[tree, node - (2 ** DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_split(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, low: float, high: float):
    """(gain, feature, bin, left value, right value) of the best allowed split, or None."""
    best = None
    whole = slope.sum() ** 2 / (weight.sum() + 1)
    for feature, (_, direction) in enumerate(FEATURES):
        g = np.cumsum(np.bincount(bins[:, feature], slope, BINS))[:-1]
        h = np.cumsum(np.bincount(bins[:, feature], weight, BINS))[:-1]
        g_right, h_right = slope.sum() - g, weight.sum() - h
        left, right = np.clip(-g / (h + 1), low, high), np.clip(-g_right / (h_right + 1), low, high)
        gain = np.where((h > 0.5) & (h_right > 0.5) & (direction * (right - left) >= 0),
                        g ** 2 / (h + 1) + g_right ** 2 / (h_right + 1) - whole, 0)
        at = int(gain.argmax())
        if gain[at] > 1e-6 and (best is None or gain[at] > best[0]):
            best = (gain[at], feature, at, left[at], right[at])
    return best


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost on the logistic loss; with a constraint, the two sides of a split also bound all splits below."""
    mean = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    out = Trees(float(np.log(mean / (1 - mean))), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                np.zeros((TREES, leaves)))
    if not len(y):
        return out
    limits = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(limits[:, f], x[:, f], side="left") for f in range(x.shape[1])], 1)
    total = np.full(len(y), out.start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(inner):
            own, (low, high) = node == at, bounds[at]
            split = _best_split(bins[own], slope[own], weight[own], low, high) if own.any() else None
            below, above = (low, high), (low, high)
            if split:
                _, feature, cut, left, right = split
                out.feature[tree, at], out.limit[tree, at] = feature, limits[cut, feature]
                node[own] = 2 * at + 1 + (bins[own, feature] > cut)
                middle = (left + right) / 2
                if FEATURES[feature][1] < 0:
                    below, above = (middle, high), (low, middle)
                elif FEATURES[feature][1] > 0:
                    below, above = (low, middle), (middle, high)
            else:
                node[own] = 2 * at + 1
            bounds[2 * at + 1], bounds[2 * at + 2] = below, above
        leaf = node - inner
        g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, weight, leaves)
        low, high = np.array([bounds[inner + i] for i in range(leaves)]).T
        out.value[tree] = RATE * np.clip(-g / (h + 1), low, high)
        total += out.value[tree, leaf]
    return out


def _counted(more: Callable[[np.ndarray], dict] = lambda counts: {}) -> Callable:
    def count(batch) -> dict:
        counts = np.array([text_counts(t) for t in text_bytes(batch.column("text"))])
        return {"doc_id": batch.column("doc_id")} | dict(zip(COUNTS + _MORE, counts.T)) | more(counts)

    return count


_SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS + _MORE)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE) -> Trees:
    """Fit the trees on at most ``rows`` labelled documents; without any, they keep every text.

    Statistics are counted where the texts are read; only they reach the driver.
    """
    sample = training_sample(docs, labels, label, rows)
    counted = (map_batches(sample.select("doc_id", "text"), _counted(), _SCHEMA)
               .join(F.broadcast(sample.select("doc_id", "label").limit(rows)), "doc_id").toPandas().sort_values("doc_id"))
    return fit_trees(features(counted[[*COUNTS, *_MORE]].to_numpy()), counted["label"].to_numpy(np.float64))


def apply_quality_rules(docs: DataFrame, trees: Trees) -> DataFrame:
    """Count every whole text and judge it.

    Returns doc_id, the ``COUNTS``, base_failed (fewer than 50 words, or more
    than half of them repeated), score and kept (not base_failed, and a score of
    0.3 or more). A null text has no words.
    """
    scored = map_batches(docs.select("doc_id", "text"),
                         _counted(lambda counts: {"score": trees.score(features(counts))}), _SCHEMA + ", score double")
    failed = _base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"), "score",
                         (~failed & (F.col("score") >= KEPT_FROM)).alias("kept"))


def _base_failed(words, repeated):
    return (words < LEAST_WORDS) | (repeated > MOST_REPEATED * words)


def passes_rules(trees: Trees, text: str = "text") -> Column:
    """The verdict ``kept`` as a column, to filter documents where they are read."""

    def judge(column: pd.Series) -> pd.Series:
        counts = np.array([text_counts((t or "").encode()) for t in column]).reshape(len(column), -1)
        return pd.Series(~_base_failed(counts[:, 0], counts[:, 4]) & (trees.score(features(counts)) >= KEPT_FROM))

    return F.pandas_udf(judge, "boolean")(text)
