"""Stages of the corpus pipeline on small made-up texts."""

import random

from corpus_pipeline import keep_by_rules
from starmart.llm.labelled import held_out


def test_rules_learn_from_documents_that_earlier_stages_dropped(spark, scratch_dir):
    rng = random.Random(5)
    text = lambda bad: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) + "$$" * bad for _ in range(80))
    docs = spark.createDataFrame([(i, text(i % 3 == 0)) for i in range(400)], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    left = docs.where(held_out("doc_id") | (docs.doc_id % 3 > 0))
    kept = {r.doc_id for r in keep_by_rules(spark, left, scratch_dir).collect()}
    assert kept == {i for i in range(400) if i % 3}
