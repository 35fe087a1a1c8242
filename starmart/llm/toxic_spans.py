"""Toxic spans of texts, tagged by a linear-chain conditional random field.

Documents are labelled as a whole, a random field learns from labelled words. So
the first step finds units (words, their beginnings and endings) that occur in
toxic documents far more often than chance allows, next to different words each
time, and labels the words that have one. The field then learns how much each
unit says about its word and how toxic words follow each other. Forward-backward
gives every word's marginal probability of being toxic; a document scores as its
most certain word, and runs of likely words are its offending spans.

All words of a batch form one chain that starts anew at each text. Its messages are
products of 2 x 2 matrices, computed for many stretches of the chain at once.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.labelled import training_sample
from starmart.llm.texts import map_batches, mixed, text_bytes

SAMPLE = 4_000
LONGEST = 20_000
PASSAGE = 1 << 19
BITS = 18
EVIDENCE = 10.0
STEPS = 300
BATCH_WORDS = 50_000
SPAN_PROBABILITY = 0.5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_UNITS = ("word", 4, 5, 6, -5)
_WORD = np.array([b >= 128 or chr(b).isalnum() or b == ord("'") for b in range(256)])


@functools.cache
def _powers(base: int) -> np.ndarray:
    factors = np.full(4 * PASSAGE, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def words_and_units(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, units): byte offsets of a passage's words, and a hash for each unit of each word.

    Capital ASCII letters count as small ones. Any part of the text is hashed
    from sums of its bytes times powers of an odd number, without a loop over words.
    """
    data = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_WORD[data], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(int(_BASE))[:len(data)], out=sums[1:])
    back = _powers(int(_INVERSE))
    units = np.empty((len(start), len(_UNITS)), np.uint64)
    for i, part in enumerate(_UNITS):
        a, b = start, end
        if part != "word":
            a, b = (start, np.minimum(end, start + part)) if part > 0 else (np.maximum(start, end + part), end)
        units[:, i] = mixed((sums[b] - sums[a]) * back[a] + np.uint64(i))
    return start, end, units


def _messages(steps: np.ndarray) -> np.ndarray:
    """Row vectors v[t] = v[t-1] @ steps[t], each scaled to sum 1; v[-1] is (1, 0)."""
    n = len(steps)
    lanes = stretch = math.ceil(math.sqrt(n))
    padded = np.broadcast_to(np.eye(2), (lanes * stretch, 2, 2)).copy()
    padded[:n] = steps
    padded = padded.reshape(lanes, stretch, 2, 2).transpose(1, 2, 3, 0).copy()

    def advance(v: np.ndarray, step: np.ndarray) -> np.ndarray:
        v = v[..., 0, None, :] * step[0] + v[..., 1, None, :] * step[1]
        return v / v.sum(axis=tuple(range(v.ndim - 1)))

    whole = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, lanes))
    for step in padded:
        whole = advance(whole, step)
    first, v = np.empty((2, lanes)), np.array([1.0, 0.0])
    for lane in range(lanes):
        first[:, lane] = v
        v = v @ whole[..., lane]
        v = v / v.sum()
    found, v = np.empty((stretch, 2, lanes)), first
    for t, step in enumerate(padded):
        found[t] = v = advance(v, step)
    return found.transpose(2, 0, 1).reshape(-1, 2)[:n]


@dataclass
class ToxicTagger:
    """A unit's slot holds its hash and weight; ``moves`` are the log weights of (previous, next) tags."""

    hashes: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def slots(self, units: np.ndarray) -> np.ndarray:
        """Each unit's slot; the last one, of weight 0, for units that were not learned."""
        slot = (units >> np.uint64(64 - BITS)).astype(np.int32)
        return np.where(self.hashes[slot] == units, slot, 1 << BITS)

    def chain(self, slots: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(steps, forward, backward) of words of which some begin a text. Before a text, the tag is clean."""
        own = np.exp(np.clip(self.weights[slots].sum(axis=1), -30, 30))
        steps = np.exp(self.moves)[None] * np.stack([np.ones_like(own), own], 1)[:, None, :]
        steps[begins, 1] = steps[begins, 0]
        forward = _messages(steps)
        backward = np.full_like(forward, 0.5)
        if len(steps) > 1:
            turned = steps[:0:-1].transpose(0, 2, 1).copy()
            turned[0] = turned[0].sum(axis=0)
            backward[:-1] = _messages(turned)[::-1]
        return steps, forward, backward

    def probabilities(self, units: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Each word's marginal probability of being toxic."""
        if not len(units):
            return np.empty(0)
        _, forward, backward = self.chain(self.slots(units), begins)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)


def _passages(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts joined to passages of about PASSAGE bytes; a longer text is cut between words.

    With each passage come its parts: (text, offset in the text, offset in the passage).
    """
    held, parts, size = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = min(at + PASSAGE, len(text))
            while end < min(at + PASSAGE + 1_000, len(text)) and _WORD[text[end]]:
                end += 1
            held.append(text[at:end])
            parts.append((i, at, size))
            size += end - at + 1
            at = end
            if size >= PASSAGE:
                yield b"\n".join(held), np.array(parts)
                held, parts, size = [], [], 0
    if held:
        yield b"\n".join(held), np.array(parts)


def _distinct(units: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(unit, count): how many different values of ``other`` each unit occurs with."""
    _, first = np.unique(mixed(units + mixed(other.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.unique(units[first], return_counts=True)


def _unit_evidence(toxic: list[tuple], clean: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(unit, documents, evidence) of all units in toxic documents.

    Evidence is the log-likelihood ratio of the unit's share of toxic documents
    to the share that chance gives. A toxic document counts only if a word with
    the unit stands before another word than in earlier ones, so copies of one text count once.
    """
    units, documents = np.concatenate([u for u, _ in toxic]), np.concatenate([d for _, d in toxic])
    following = np.append(units[1:, 0], np.uint64(0))
    found, counts, met = [], [], []
    for column in units.T:
        first = np.unique(mixed(column + mixed(following)), return_index=True)[1]
        unit, count = _distinct(column[first], documents[first])
        found.append(unit)
        counts.append(count)
        others = [np.empty(0, np.uint64)]
        for words, document in clean:
            mine = words[:, len(found) - 1]
            known = unit[np.minimum(np.searchsorted(unit, mine), len(unit) - 1)] == mine
            others.append(np.repeat(*_distinct(mine[known], document[known])))
        met.append(np.bincount(np.searchsorted(unit, np.concatenate(others)), minlength=len(unit)))
    unit, inside, outside = map(np.concatenate, (found, counts, met))
    n_toxic, n_clean = (len(np.unique(np.concatenate([d for _, d in part]))) if part else 0 for part in (toxic, clean))
    base, share = n_toxic / (n_toxic + n_clean), inside / (inside + outside)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = inside * np.log(share / base) + np.where(outside > 0, outside * np.log((1 - share) / (1 - base)), 0)
    return unit, inside, np.where(share > max(base, 0.8), evidence, 0)


def _learn(tagger: ToxicTagger, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
    """Raise the likelihood of the words' tags by gradient steps of adaptive size, STEPS in all at least."""
    size, squares, move_squares = len(tagger.weights), np.full(len(tagger.weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(max(3, -(-STEPS // len(batches)))):
        for units, begins, tags in batches:
            slots = tagger.slots(units)
            steps, forward, backward = tagger.chain(slots, begins)
            before, tag_before = np.roll(forward, 1, axis=0), np.roll(tags, 1)
            before[begins], tag_before[begins] = (1, 0), 0
            pairs = before[:, :, None] * steps * backward[:, None, :]
            pairs /= pairs.sum(axis=(1, 2), keepdims=True)
            slope = np.bincount(slots.ravel(), np.repeat(tags - pairs[:, :, 1].sum(axis=1), slots.shape[1]), size)
            slope -= 1e-3 * tagger.weights
            slope[-1] = 0
            squares += slope ** 2
            tagger.weights += 0.3 * slope / np.sqrt(squares)
            slope = np.bincount(2 * tag_before + tags, minlength=4).reshape(2, 2) - pairs.sum(axis=0) - 1e-3 * tagger.moves
            move_squares += slope ** 2
            tagger.moves += 0.3 * slope / np.sqrt(move_squares)


def fit_toxic_tagger(docs: DataFrame, labels: DataFrame, label: str = "toxic", parts: int = 3, part: int = 1,
                     rows: int = SAMPLE) -> ToxicTagger:
    """Fit on at most ``rows`` labelled documents of up to LONGEST bytes; without toxic ones nothing is toxic.

    Documents for which ``held_out(doc_id, parts, part)`` is true are not learned from.
    """
    tagger = ToxicTagger(np.zeros(1 << BITS, np.uint64), np.zeros((1 << BITS) + 1), np.array([[0.0, -6.0], [0.0, -2.0]]))
    sample = training_sample(docs.where(F.octet_length("text") <= LONGEST), labels, label, rows, parts, part).toPandas()
    read = {0: [], 1: []}
    for i, (text, value) in enumerate(sample.sort_values(["doc_id", "text"])[["text", "label"]].itertuples(index=False)):
        units = words_and_units(text.encode())[2]
        if len(units):
            read[int(value > 0)].append((units, np.full(len(units), i)))
    if not read[1]:
        return tagger
    unit, documents, evidence = _unit_evidence(read[1], read[0])
    order = np.argsort(documents, kind="stable")
    tagger.hashes[(unit[order] >> np.uint64(64 - BITS)).astype(int)] = unit[order]
    toxic = np.sort(unit[evidence >= EVIDENCE])
    every = [(u, np.isin(u, toxic).any(axis=1).astype(int) if value else np.zeros(len(u), int))
             for value in (1, 0) for u, _ in read[value]]
    order = np.random.default_rng(5).permutation(len(every))
    words = np.cumsum([len(every[i][0]) for i in order])
    batches = []
    for part in np.split(order, np.searchsorted(words, np.arange(BATCH_WORDS, words[-1], BATCH_WORDS))):
        if len(part):
            units, tags = zip(*(every[i] for i in part))
            batches.append((np.concatenate(units), np.cumsum([0, *map(len, units[:-1])]), np.concatenate(tags)))
    _learn(tagger, batches)
    return tagger


def tag_texts(tagger: ToxicTagger, texts: list[bytes]) -> tuple[np.ndarray, list[list[dict]]]:
    """(scores, spans) of texts. A span's start and end count code points; it ends before ``end``."""
    scores, spans = np.zeros(len(texts)), [[] for _ in texts]
    for passage, parts in _passages(texts):
        start, end, units = words_and_units(passage)
        part = np.searchsorted(parts[:, 2], start, side="right") - 1
        found = tagger.probabilities(units, np.flatnonzero(np.diff(part, prepend=-1)))
        np.maximum.at(scores, parts[part, 0], found)
        likely = np.flatnonzero(found >= SPAN_PROBABILITY)
        for run in np.split(likely, np.flatnonzero((np.diff(likely) > 1) | (np.diff(part[likely]) > 0)) + 1):
            if len(run):
                text, before, at = parts[part[run[0]]]
                head = texts[text][:before + start[run[0]] - at]
                first = len(head.decode())
                length = len(passage[start[run[0]]:end[run[-1]]].decode())
                spans[text].append({"start": first, "end": first + length, "probability": float(found[run].max())})
    return scores, spans


def toxic_spans(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """(doc_id, score, spans) of every row of ``docs``, over whole texts.

    ``score`` is the probability (0 to 1) that the text is toxic, 0 without
    words; null texts are empty. ``spans`` lists its offending parts. Null and repeated
    ids are kept as they are; other columns are ignored.
    """
    def tag(batch) -> dict:
        scores, spans = tag_texts(tagger, text_bytes(batch.column("text")))
        return {"doc_id": batch.column("doc_id"), "score": scores, "spans": spans}

    return map_batches(docs.select("doc_id", "text"), tag,
                       "doc_id long, score double, spans array<struct<start:long,end:long,probability:double>>")
