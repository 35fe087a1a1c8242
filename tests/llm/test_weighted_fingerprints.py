"""Fingerprints against exact similarities of made-up texts."""

import hashlib
import random
from collections import Counter

from starmart.llm.weighted_fingerprints import compare_with_edits, next_ids


def _similarity(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_likeness_estimates_similarity(spark):
    rng = random.Random(4)
    texts = {i * 3: " ".join(rng.choices([f"wé{k}" for k in range(30)], k=rng.randint(1, 120))) for i in range(150)}
    texts |= {1000: None, 1001: "", 1002: " \n ", 99_999: texts[0], 5_000_000: texts[0]}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, next_id int")
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    order = sorted(texts)
    errors = []
    for i, j in zip(order, order[1:] + order[:1]):
        own, other, r = texts[i] or "", texts[j] or "", found[i]
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert r.n_chars == len(own) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if own.split() and other.split():
            errors += [r.near_edited - _similarity(own, edited), r.near_next - _similarity(own, other)]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.4
    assert found[0].fingerprint == found[99_999].fingerprint and found[99_999].near_next == 1
    assert found[1000].fingerprint == "" == found[1002].fingerprint and found[1000].near_next == 1


def test_next_ids_of_hashed_and_far_ids(spark):
    rng = random.Random(3)
    hashed = [rng.randrange(-2**63, 2**63) for _ in range(3000)] + [-2**63, 2**63 - 1]
    for ids in (hashed, [*range(5000), 2**62], [7]):
        order = sorted(ids)
        found = next_ids(spark.createDataFrame([(i,) for i in ids], "doc_id long")).collect()
        assert {r.doc_id: r.next_id for r in found} == dict(zip(order, order[1:] + order[:1])) and len(found) == len(ids)


def test_no_documents(spark):
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
