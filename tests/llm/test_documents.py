"""Near-duplicates, quality scores and quality rules on small made-up texts."""

import random

from pyspark.sql import functions as F

from starmart.llm.labelled import held_out
from starmart.llm.near_duplicates import drop_near_duplicates, near_duplicates, possible_pairs
from starmart.llm.quality_model import fit_quality_model, score_quality
from starmart.llm.quality_rules import apply_quality_rules, fit_quality_rules

SCHEMA = "doc_id long, text string, label string"


def _words(rng, n):
    return ["".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(n)]


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(1)
    texts = {}
    for group in range(12):
        base = _words(rng, 200)
        for copy in range(5):
            words = list(base)
            for _ in range(copy):
                words[rng.randrange(200)] = "new"
            texts[100 * group + copy] = " ".join(words)
    texts |= {5000: None, 5001: "", 5002: " ", 5003: "One two", 5004: "one\ttwo", 5005: "one two three", 5006: texts[0].upper()}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, parent = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    find = lambda x: x if parent[x] == x else find(parent[x])
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    rows = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def test_texts_that_only_quote_the_same_passage_are_not_compared(spark):
    rng = random.Random(11)
    draw = lambda n: [rng.getrandbits(63) for _ in range(n)]
    passage, phrases = draw(40), draw(120)
    sets = {i: passage + rng.sample(phrases, 60) for i in range(20)}
    sets |= {i: rng.sample(phrases, 60) + draw(40) for i in range(20, 120)}
    sets[200] = sets[3][:-5] + draw(5)
    sets[201] = sets[50][:-5] + draw(5)
    rows = spark.createDataFrame([(i, i, sorted(s)) for i, s in sets.items()], "doc_id long, group_id long, shingles array<long>")
    assert {tuple(r) for r in possible_pairs(rows).collect()} == {(3, 200), (50, 201)}
    # In one group, nothing is left to find.
    assert possible_pairs(rows.withColumn("group_id", F.lit(0).cast("long"))).isEmpty()


def test_dropping_near_duplicates_with_null_and_repeated_ids(spark):
    rng = random.Random(7)
    a, b, c, d = (" ".join(_words(rng, 40)) for _ in range(4))
    rows = [(1, a, "x"), (2, a + " end", "x"), (3, b, "x"), (3, b, "x"), (4, c, "x"), (4, d, "x"), (5, None, "x"), (6, "", "x"),
            (None, " ".join(_words(rng, 40)), "x"), (None, None, "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    expected = [r for i, r in enumerate(rows) if i not in (1, 3, 10)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_a_passage_links_all_texts_that_quote_it(spark):
    rng = random.Random(6)
    passage = " ".join(_words(rng, 104))
    rows = [(i, f"{passage} {' '.join(_words(rng, 30))}", "x") for i in range(4000)] + [(9000, passage, "x")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4001 and {r.component_id for r in found} == {0}


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(w + "$$" * (i % 3 == 0) for w in _words(rng, 80)), "x") for i in range(400)]
    odd = [(900, None, "x"), (901, "", "x"), (902, "a b c " * 40, "x")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _, _ in rows] + [(3000, None)], "doc_id long, quality int")
    test = {r.doc_id for r in docs.where(held_out("doc_id")).collect()} - {900, 901, 902}
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in test)
    found = {r.doc_id: r for r in apply_quality_rules(docs, fit_quality_rules(docs, labels)).collect()}
    assert len(found) == 403 and all(found[i].kept == (i % 3 > 0) for i in test)
    assert (found[900].n_words, found[900].base_failed, found[902].n_repeat_words, found[902].kept) == (0, True, 120, False)


def test_quality_sees_whole_words(spark):
    """Made-up words of both kinds differ only in the middle; one text is very long, one row is repeated."""
    rng = random.Random(9)
    text = lambda good, n: " ".join(rng.choice(("international", "intentional") if good else ("internal", "interval")) for _ in range(n))
    rows = [(i, text(i % 2, 60), "x") for i in range(300)] + [(1000, text(1, 150_000), "x"), (1001, text(0, 60), "x")]
    docs = spark.createDataFrame(rows + rows[-1:], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    one, other = model.document_vectors([b"international", b"internal"])
    assert abs(one - other).max() > 0.01
    found = [(r.doc_id, r.score >= 0.3) for r in score_quality(docs, model).where(held_out("doc_id") | F.expr("doc_id >= 1000")).collect()]
    assert sorted(found)[-3:] == [(1000, True), (1001, False), (1001, False)]
    assert all(good == (i % 2 == 1) for i, good in found if i < 1000)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert near_duplicates(docs).count() == 0
    assert score_quality(docs, fit_quality_model(docs, labels)).count() == 0
    assert apply_quality_rules(docs, fit_quality_rules(docs, labels)).count() == 0
