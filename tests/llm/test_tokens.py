"""Loaded vocabularies against the libraries that own the vocabulary files."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.tokens import encode, load_encoding

FOLDER = os.environ["TOKENIZER_DIR"]
JSON = f"{FOLDER}/byte_bpe_50k.json"
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"
LIBRARY = Tokenizer.from_file(JSON)
LIBRARY.encode_special_tokens = True
TEXTS = st.text(st.one_of(st.sampled_from(" \n\t\r\x0b\x1c\x85 　's1é<|endoftext|>"), st.characters(codec="utf-8")))


def _ids(path, text):
    return encode(load_encoding(path), text).tolist()


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_same_ids_as_the_libraries(text):
    assert _ids(JSON, text) == LIBRARY.encode(text, add_special_tokens=False).ids == _ids(RANKS, text)


@pytest.mark.parametrize("text", ["", " ", "\n", "a  b", "a \nb", "a\n b", "it's  'tis", "x\n\n\ny", " a", "a ", "<|endoftext|>"])
def test_white_space_and_special_strings(text):
    assert _ids(JSON, text) == LIBRARY.encode(text, add_special_tokens=False).ids
