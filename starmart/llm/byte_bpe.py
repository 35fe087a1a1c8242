"""Byte-level BPE encoding of texts of any length, and decoding.

A long text is cut into overlapping chunks that are pre-tokenised in parallel.
Near a chunk's start its pre-tokens can be wrong, because the characters before
are missing, but they soon fall into step with those of the chunk before. The
text is cut again where both chunks see the same boundary, and the resulting
pieces are encoded on their own: no merge reaches across a pre-token boundary.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import map_batches
from starmart.llm.tokens import SPLIT, encode, load_encoding, texts

CHUNK = 32_768
OVERLAP = 256
_PRE_TOKENS = regex.compile(SPLIT)
_RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def boundaries(text: str) -> list[int]:
    """Ends of the pre-tokens that a text consists of."""
    return [m.end() for m in _PRE_TOKENS.finditer(text)]


def chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> Iterator[tuple[int, str]]:
    """(start, chunk) with each chunk reaching ``overlap`` characters into the next."""
    for start in range(0, max(len(text), 1), size):
        yield start, text[start:start + size + overlap]


def pieces(parts: Iterable[tuple[str, list[int], list[int]]], size: int = CHUNK) -> Iterator[str]:
    """Stitch pre-tokenised chunks of one text, in order, into pieces that can be encoded alone.

    Each part is a chunk with the boundaries in its first characters (as far as
    the overlap reaches) and in those after ``size``. Where two chunks share no
    boundary, the piece simply goes on through the next chunk.
    """
    pending, tail = "", set()
    for text, head, after in parts:
        shared = tail.intersection(head)
        if shared:
            cut = min(shared)
            yield pending + text[:cut]
            pending = text[cut:size]
        else:
            pending += text[:size]
        tail = {b - size for b in after}
    if pending:
        yield pending


def _summary(ids: Iterable[np.ndarray], tokens: np.ndarray) -> tuple[int, str, str]:
    """Count and digests of the ids and of the bytes that they decode to."""
    n, of_ids, of_bytes = 0, hashlib.sha256(), hashlib.sha256()
    for part in ids:
        if len(part):
            of_ids.update((b"," if n else b"") + ",".join(map(str, part.tolist())).encode())
            of_bytes.update(b"".join(tokens[part]))
            n += len(part)
    return n, of_ids.hexdigest(), of_bytes.hexdigest()


@functools.cache
def _token_bytes(vocabulary: str) -> np.ndarray:
    """The bytes of each id."""
    encoding = load_encoding(vocabulary)
    table = np.empty(encoding.n_vocab, object)
    for token in encoding.token_byte_values():
        table[encoding.encode_single_token(token)] = token
    return table


def _key(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def _keyed(batch) -> dict:
    return {"doc_id": batch.column("doc_id"), "key": [_key(t) for t in texts(batch.column("text"))]}


def _chunked(batch) -> dict:
    rows = [(key, start, part) for text in texts(batch.column("text")) for key in [_key(text)]
            for start, part in chunks(text)]
    key, start, part = zip(*rows)
    return {"key": key, "start": start, "part": part}


def _bounded(batch) -> dict:
    part = texts(batch.column("part"))
    ends = [boundaries(p) for p in part]
    return {"key": batch.column("key"), "start": batch.column("start"), "part": part,
            "head": [[e for e in b if e <= OVERLAP] for b in ends],
            "after": [[e for e in b if CHUNK < e < len(p)] for b, p in zip(ends, part)]}


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text, decode the ids again and summarise both.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and has no ids.
    Every row gives one row, also if its doc_id is null or occurs again. ``vocabulary`` is the path of a .tiktoken or
    tokenizers .json file on every machine. Returns doc_id, n_tokens,
    ids_sha256 (of the decimal ids joined by commas) and decoded_sha256.

    Texts of up to ``CHUNK`` characters are a single chunk and are encoded where
    they are read. Equal longer texts are encoded once. Their chunks are spread over all tasks for
    pre-tokenising, then sorted by text and streamed through the encoder, so
    that only one chunk and the text's digests are in memory.
    """
    docs = docs.select("doc_id", "text")
    long = F.length("text") > CHUNK

    def short_text(batch) -> dict:
        encoding = load_encoding(vocabulary)
        table = _token_bytes(vocabulary)
        found = [_summary([encode(encoding, t)], table) for t in texts(batch.column("text"))]
        n, ids, decoded = zip(*found)
        return {"doc_id": batch.column("doc_id"), "n_tokens": n, "ids_sha256": ids, "decoded_sha256": decoded}

    def long_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary)
        table = _token_bytes(vocabulary)
        rows = _Rows(row for b in batches for row in b.itertuples(index=False))
        while rows:
            key = rows.next.key
            parts = ((r.part, r.head, r.after) for r in rows.of(key))
            yield pd.DataFrame([(key, *_summary((encode(encoding, p) for p in pieces(parts)), table))],
                               columns=["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    parts = map_batches(docs.where(long), _chunked, "key binary, start long, part string")
    bounded = map_batches(parts.dropDuplicates(["key", "start"]), _bounded,
                          "key binary, start long, part string, head array<int>, after array<int>")
    encoded = (bounded.repartition("key").sortWithinPartitions("key", "start")
               .mapInPandas(long_texts, _RESULT.replace("doc_id long", "key binary")))
    stitched = map_batches(docs.where(long), _keyed, "doc_id long, key binary").join(encoded, "key").drop("key")
    return map_batches(docs.where(~long | F.col("text").isNull()), short_text, _RESULT).unionByName(stitched)


class _Rows:
    """An iterator of sorted rows that can hand out those of one text."""

    def __init__(self, rows: Iterator):
        self._rows = rows
        self.next = next(rows, None)

    def __bool__(self) -> bool:
        return self.next is not None

    def of(self, key: bytes) -> Iterator:
        while self.next is not None and self.next.key == key:
            row, self.next = self.next, next(self._rows, None)
            yield row
