"""The masked model prefers held-back ordered text to the same words shuffled; all texts are made up."""

import math
import random

import numpy as np
import pytest

from starmart.llm import masked_lm
from starmart.llm.masked_lm import score_texts


def test_order_is_likelier_than_disorder(spark):
    rng = random.Random(8)
    cycle = [f"w{i}" for i in range(12)]
    line = lambda n: " ".join(cycle[(s + i) % 12] for s in [rng.randrange(12)] for i in range(n))
    texts = [line(400) for _ in range(600)]
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    rows = [*enumerate(texts), (1000, " ".join(shuffled)), (1001, None), (1002, " \n"), (1003, "w1")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, count string")
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    assert found.keys() == {r[0] for r in rows}
    assert found[0].per_word > found[1000].per_word + 1
    assert (found[1001].log_likelihood, found[1002].per_word, found[1003].n_words) == (0, None, 1)


@pytest.mark.parametrize("common", [masked_lm.COMMON, 200])
def test_a_common_word_is_likelier_than_a_rare_one_of_its_class(spark, monkeypatch, common):
    monkeypatch.setattr(masked_lm, "COMMON", common)
    frequent = " ".join(f"w{i}" for i in range(masked_lm.OWN))
    rows = [(i, frequent) for i in range(60)] + [(100 + i, "w1 w2 walking w3") for i in range(20)] + [(200, "w1 w2 wolking w3")] * 2
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100].log_likelihood - found[200].log_likelihood == pytest.approx(math.log(20 / 2), abs=1e-4)


def test_class_probabilities_sum_to_one_and_learning_raises_them():
    rng = np.random.default_rng(1)
    flat = rng.normal(0, 0.5, masked_lm._ENDS[-1]).astype(np.float32)
    around, every = np.tile(rng.integers(0, 256, 4), (256, 1)), np.arange(256)
    logs = masked_lm.class_logs(masked_lm._unpacked(flat), around, every)
    assert np.exp(logs.astype(float)).sum() == pytest.approx(1, abs=1e-4)
    masked_lm.train_step(flat, around[:128], np.full(128, 37), 0.1)
    after = masked_lm.class_logs(masked_lm._unpacked(flat), around, every)
    assert after[37] > logs[37] and np.exp(after.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_no_texts(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
