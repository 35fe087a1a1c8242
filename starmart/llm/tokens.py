"""Byte-level BPE vocabularies and the ids of whole texts."""

from __future__ import annotations

import base64
import functools
import json

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it is printable, else the next free one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown}
    hidden = [b for b in range(256) if b not in set(shown)]
    return letters | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@functools.cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary, from a .tiktoken rank file or a tokenizers .json file.

    Special tokens are left out: their strings in a text are ordinary text.
    """
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        special = {t["content"] for t in data["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in data["model"]["vocab"].items() if token not in special}
    else:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text as little-endian unsigned 32-bit integers."""
    return np.array(encoding.encode_ordinary(text), "<u4")


def texts(column) -> list[str]:
    """The texts of an Arrow column; a null text is empty."""
    return [t or "" for t in column.to_pylist()]
