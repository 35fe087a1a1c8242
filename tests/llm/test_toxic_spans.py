import itertools

import numpy as np
import pytest

from starmart.llm import toxic_spans as ts

# Made up for the test: the insults are invented words that begin with "grak" or equal "vulp".
PLAIN = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran sel tim dor nuk pel".split()]


def made_up_corpus(n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = list(rng.choice(PLAIN, rng.integers(1, 60)))
        toxic = int(i % 5 == 0)
        for _ in range(toxic * rng.integers(1, 4)):
            words.insert(rng.integers(len(words) + 1), "Vulp" if rng.random() < 0.5 else "grak" + rng.choice(PLAIN))
        rows.append((i, " ".join(words) + ".", toxic))
    return rows


@pytest.fixture(scope="module")
def tagger(spark):
    rows = made_up_corpus(900, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return ts.fit_toxic_tagger(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))


def test_marginals_equal_those_of_all_taggings():
    rng = np.random.default_rng(0)
    n = 9
    tagger = ts.ToxicTagger(np.zeros(1 << ts.BITS, np.uint64), rng.normal(size=(1 << ts.BITS) + 1), rng.normal(size=(2, 2)))
    slots, begins = rng.integers(1 << ts.BITS, size=(n, 3)), np.array([0, 4, 5])
    _, forward, backward = tagger.chain(slots, begins)
    found = (forward * backward)[:, 1] / (forward * backward).sum(axis=1)
    total, toxic = 0, np.zeros(n)
    for tags in itertools.product((0, 1), repeat=n):
        score = sum(tagger.moves[0 if t in begins else tags[t - 1], tags[t]] + tags[t] * tagger.weights[slots[t]].sum() for t in range(n))
        total += np.exp(score)
        toxic += np.exp(score) * np.array(tags)
    assert np.allclose(found, toxic / total)


def test_finds_new_toxic_documents_and_their_spans(spark, tagger):
    rows = made_up_corpus(400, 2)
    docs = spark.createDataFrame([(*r[:2], "x") for r in rows], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in ts.toxic_spans(docs, tagger).collect()}
    right = sum((found[i].score >= 0.7) == bool(toxic) for i, _, toxic in rows)
    assert right >= 0.98 * len(rows)
    words = [text[s.start:s.end].lower() for i, text, _ in rows for s in found[i].spans]
    assert len(words) > 80
    assert all(w == "vulp" or w.startswith("grak") or " " in w for w in words)


def test_odd_texts(spark, tagger):
    long = "bader ñandú 👍 " * 100_000
    rows = [(1, None), (2, ""), (3, " \n.,"), (None, "vulp"), (5, "vulp"), (5, "vulp"), (6, long + "so Vulp!"), (7, "a" * 1_500_000)]
    found = ts.toxic_spans(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    scores = [r.score for r in found]
    assert scores[:3] == [0, 0, 0] and min(scores[3:7]) > 0.7 and scores[7] < 0.5
    assert [(s.start, s.end) for s in found[6].spans] == [(len(long) + 3, len(long) + 7)]
    assert ts.toxic_spans(spark.createDataFrame([], "doc_id long, text string"), tagger).count() == 0


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "vulp"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1), (3, 0)], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in ts.toxic_spans(docs, ts.fit_toxic_tagger(docs, labels)).collect())
