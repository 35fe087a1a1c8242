"""Token files and packed sequences; the texts are made up."""

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import packing, token_files
from starmart.llm.tokens import encode, load_encoding

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**32 - 1)), max_size=900), st.integers(0, 900), st.integers(0, 400))
def test_blocks_round_trip(ids, first, count):
    ids = np.array(ids, "<u4")
    data = token_files.pack(ids)
    assert token_files.unpack(data).tolist() == ids.tolist()
    assert token_files.unpack(data, first, count).tolist() == ids[first:first + count].tolist()


def _documents(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeñ", k=rng.randint(1, 9))) for _ in range(500)]
    texts = {i * 7 - 40: " ".join(rng.choices(words, k=int(rng.paretovariate(0.8)))) for i in range(300)}
    texts |= {5000: None, -9: "", 6000: " ".join(rng.choices(words, k=80_000))}
    rows = [(i, t, "x") for i, t in texts.items()]
    rng.shuffle(rows)
    return texts, spark.createDataFrame(rows, "doc_id long, text string, start string")


def test_token_files(spark, scratch_dir):
    texts, docs = _documents(spark)
    token_files.write_token_files(docs, VOCABULARY, f"{scratch_dir}/ids", end_id=2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/ids").collect()}
    start = 0
    for i in sorted(texts):
        ids = np.append(encode(load_encoding(VOCABULARY), texts[i] or ""), 2).astype("<u4")
        assert (found[i].start, found[i].n_tokens, bytes(found[i].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    assert len(found) == len(texts)


def test_packed_sequences(spark):
    texts, docs = _documents(spark)
    rows = packing.pack_documents(docs, VOCABULARY, end_id=0).collect()
    for i, text in texts.items():
        ids = np.append(encode(load_encoding(VOCABULARY), text or ""), 0).astype("<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)]).tolist()[:-1]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert len(filled) <= sum(filled.values()) / 1024 * 1.02 + 1


def test_first_fit_decreasing_against_a_plain_search():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 60))]
        bins, expected = [], {}
        for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            at = next((b for b, used in enumerate(bins) if used + lengths[item] <= 20), len(bins))
            bins += [0] * (at == len(bins))
            expected[item] = (at, bins[at])
            bins[at] += lengths[item]
        assert packing.first_fit_decreasing(lengths, 20) == [expected[i] for i in range(len(lengths))]


def test_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, VOCABULARY, f"{scratch_dir}/none", end_id=2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
    assert packing.pack_documents(docs, VOCABULARY, end_id=0).count() == 0
