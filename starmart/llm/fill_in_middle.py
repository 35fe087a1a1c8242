"""Fill-in-middle texts: documents cut in three, with the middle moved to the end.

A language model that is trained on them learns to write what belongs between a
given beginning and end. A document is cut between units (a run of ASCII letters,
or any other single character) at two places drawn from a hash of its id.

Texts are handled as pieces of bounded size. The pieces are dealt out by document
and sorted by their place in the output, so a task streams them through without
ever holding a whole text. To restore the documents, the same tasks sort the
pieces back; only the first step moves data between machines.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from starmart.llm.texts import map_batches, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT = 10
SPM_PERCENT = 20
PIECE_BYTES = 1 << 14
_BLOCK = 1 << 16
_ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
_ABOUT_NAMES = ("doc_id", "n", "form", "prefix_chars", "middle_chars")
_PLACE = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_END = 3


def _unit_starts(data: np.ndarray) -> np.ndarray:
    """For each byte of a UTF-8 text, whether a unit begins there."""
    letter = ((data | np.uint8(32)) - np.uint8(97)) < 26
    starts = (data & np.uint8(0xC0)) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def _offset_of(unit: int, starts: np.ndarray) -> int:
    """The byte at which the unit with this number (from 0) begins; the text's length after the last."""
    for at in range(0, len(starts), _BLOCK):
        here = np.count_nonzero(starts[at:at + _BLOCK])
        if unit < here:
            return at + int(np.flatnonzero(starts[at:at + _BLOCK])[unit])
        unit -= here
    return len(starts)


def _cut(section: bytes, starts: np.ndarray) -> Iterator[bytes]:
    """The section in pieces of about PIECE_BYTES that begin with a unit; one empty piece if it is empty."""
    at = 0
    while len(section) - at > PIECE_BYTES:
        end = at + PIECE_BYTES + int(np.argmax(starts[at + PIECE_BYTES:]))
        if not starts[end]:
            break
        yield section[at:end]
        at = end
    yield section[at:]


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & np.uint8(0xC0)) != 0x80))


def rearrange(text: bytes, name: str, seed: str) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """(units, form, prefix characters, middle characters, output pieces) of one text.

    ``name`` is the document's id as text. A text that is empty or contains a
    marker stays plain, as do PLAIN_PERCENT of all others.
    """
    first, second, plain, order = np.frombuffer(hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16], ">u4").tolist()
    starts = _unit_starts(np.frombuffer(text, np.uint8))
    n = int(np.count_nonzero(starts))
    if not n or any(m in text for m in _PLACE) or plain % 100 >= 100 - PLAIN_PERCENT:
        return n, "plain", None, None, list(_cut(text, starts))
    a, b = (_offset_of(unit, starts) for unit in sorted((first % (n + 1), second % (n + 1))))
    sections = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(text))}
    form, marks = ("spm", (SUFFIX, PREFIX, MIDDLE)) if order % 100 < SPM_PERCENT else ("psm", (PREFIX, SUFFIX, MIDDLE))
    pieces = []
    for mark in marks:
        start, end = sections[mark]
        head, *rest = _cut(text[start:end], starts[start:end])
        pieces += [mark + head, *rest]
    return n, form, _characters(text[:a]), _characters(text[a:b]), pieces


def fill_in_middle(docs: DataFrame, seed: str = "1") -> DataFrame:
    """The output of every document, in pieces.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a null
    text is empty. Returns key (of the document and its text), doc_id, n (units),
    form (plain, psm or spm), prefix_chars, middle_chars (null if plain), position
    and piece. All pieces of a document are in one partition, sorted by position:
    joined, they are the text to train on. A row that occurs twice has each
    piece twice. A null doc_id is drawn for as the text "None".
    """
    def pieces(batch) -> dict:
        found = {c: [] for c in ("key", "doc_id", "n", "form", "prefix_chars", "middle_chars", "position", "piece")}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
            *about, parts = rearrange(text, str(doc_id), seed)
            key = xxhash.xxh3_128_digest(text) + str(doc_id).encode()
            for position, piece in enumerate(parts):
                for column, value in zip(found.values(), (key, doc_id, *about, position, piece)):
                    column.append(value)
        return found

    return (map_batches(docs.select("doc_id", "text"), pieces, f"key binary, {_ABOUT}, position int, piece string", rows=64)
            .repartition("key").sortWithinPartitions("key", "position"))


def _record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    while held := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for start in range(0, batch.num_rows, 256)
            for row in batch.slice(start, 256).to_pylist())


def _read_output(rows: Iterator[dict]) -> Iterator[tuple]:
    """Digest each document's output and pass its pieces on without markers, with their place in the original text."""
    for key, pieces in itertools.groupby(rows, itemgetter("key")):
        digest, copies, seen, place = hashlib.sha256(), 0, -1, 0
        for row in pieces:
            copies += row["position"] == 0
            if row["position"] == seen:
                continue
            seen, piece = row["position"], row["piece"].encode()
            digest.update(piece)
            if row["form"] != "plain" and piece[:3] in _PLACE:
                place, piece = _PLACE[piece[:3]], piece[3:]
            yield key, place, seen, piece, None, None, *[None] * 5
        yield key, _END, 0, None, copies, digest.hexdigest(), *(row[c] for c in _ABOUT_NAMES)


def _read_restored(rows: Iterator[dict]) -> Iterator[tuple]:
    """Digest the pieces of each original text and return its row once for each copy."""
    digest = hashlib.sha256()
    for row in rows:
        if row["place"] != _END:
            digest.update(row["piece"])
            continue
        for _ in range(row["copies"]):
            yield *(row[c] for c in _ABOUT_NAMES), row["output_sha256"], digest.hexdigest()
        digest = hashlib.sha256()


def _streamed(pieces: DataFrame, step: Callable[[Iterator[dict]], Iterator[tuple]], schema: str) -> DataFrame:
    target = to_arrow_schema(_parse_datatype_string(schema))
    return pieces.mapInArrow(lambda batches: _record_batches(step(_rows(batches)), target), schema)


def restore_and_digest(pieces: DataFrame) -> DataFrame:
    """Rebuild every document from the pieces of its output, and digest both.

    ``pieces`` is what ``fill_in_middle`` returns. The text is rebuilt from the
    output and its form alone: the markers tell where each piece came from.
    Returns doc_id, n, form, prefix_chars, middle_chars, output_sha256 and
    restored_sha256, one row for each row of the documents.
    """
    read = _streamed(pieces, _read_output,
                     f"key binary, place int, position int, piece binary, copies long, output_sha256 string, {_ABOUT}")
    return _streamed(read.sortWithinPartitions("key", "place", "position"), _read_restored,
                     f"{_ABOUT}, output_sha256 string, restored_sha256 string")
