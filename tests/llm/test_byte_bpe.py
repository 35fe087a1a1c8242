"""Chunked encoding against encoding each text in one go; the texts are made up."""

import hashlib
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import byte_bpe
from starmart.llm.tokens import load_encoding

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab1 \n\té!'s"), max_size=120), st.integers(8, 20))
def test_pieces_encode_like_the_whole(text, size):
    overlap = 6
    parts = []
    for _, chunk in byte_bpe.chunks(text, size, overlap):
        ends = byte_bpe.boundaries(chunk)
        parts.append((chunk, [e for e in ends if e <= overlap], [e for e in ends if size < e < len(chunk)]))
    pieces = list(byte_bpe.pieces(parts, size))
    encoding = load_encoding(VOCABULARY)
    assert "".join(pieces) == text
    assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_whole_texts(spark):
    rng = random.Random(3)
    long = " ".join("".join(rng.choices("abcdeéñ", k=rng.randint(1, 9))) for _ in range(30_000))
    rows = {1: None, 2: "", 3: "one two", 4: long, 5: long, 6: "x" * 40_000 + "  \n " * 20_000, 7: "<|endoftext|>"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r for r in byte_bpe.encode_and_decode(docs, VOCABULARY).collect()}
    assert found.keys() == rows.keys()
    encoding = load_encoding(VOCABULARY)
    for i, text in rows.items():
        ids = encoding.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_repeated_rows_and_null_ids_of_long_texts(spark):
    first, second = "one two " * 9_000, "three four " * 8_000
    rows = [(1, first), (1, first), (1, second), (None, first), (None, second)]
    found = byte_bpe.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string"), VOCABULARY).collect()
    assert sorted((str(r.doc_id), r.decoded_sha256) for r in found) == sorted(
        (str(i), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)


def test_empty_table(spark):
    assert byte_bpe.encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
