"""Token ids on disk as patched frame-of-reference blocks.

Ids are stored in blocks of ``BLOCK``. A block keeps its smallest id and packs
the differences to it in the width that holds 90 of 100 of them; the ones that
do not fit are outliers, listed with their place in the block. An index of
block starts lets a reader decode one document without the others.

A segment is a run of whole documents, encoded as

    count of ids, count of blocks                        2 unsigned 32-bit integers
    per block: start of its bits, smallest id            2 unsigned 32-bit integers each
    per block: width, outliers                           2 unsigned 16-bit integers each
    places of all outliers in their blocks               unsigned 16-bit integers
    differences of all outliers                          unsigned 32-bit integers
    packed bits of all blocks

in little-endian order. Segments are rows of a Parquet table beside the ids and
lengths of their documents, so that Spark writes, retries and commits them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.texts import map_batches
from starmart.llm.tokens import encode, load_encoding, texts

BLOCK = 256
FITTING = 0.9
SEGMENT = 65_536
_SEGMENTS = "part int, place long, doc_ids array<long>, lengths array<long>, data binary"


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as one segment."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(2, "<u4").tobytes()
    blocks = np.pad(ids, (0, n * BLOCK - len(ids)), "edge").reshape(n, BLOCK)
    least = blocks.min(axis=1)
    rest = (blocks - least[:, None]).astype("<u4")
    usual = np.partition(rest, int(BLOCK * FITTING), axis=1)[:, int(BLOCK * FITTING)]
    width = np.frexp(usual.astype(np.float64))[1]
    row, column = np.nonzero(rest.astype(np.uint64) >> width[:, None].astype(np.uint64))
    starts = np.cumsum(np.append(0, width * BLOCK // 8))
    bits = np.empty(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]):
        at = np.flatnonzero(width == w)
        single = np.unpackbits(rest[at].view(np.uint8).reshape(len(at), BLOCK, 4), axis=2, count=w, bitorder="little")
        bits[starts[at, None] + np.arange(w * BLOCK // 8)] = np.packbits(
            single.reshape(len(at), -1), axis=1, bitorder="little")
    return b"".join([
        np.array([len(ids), n], "<u4").tobytes(), np.stack([starts[:-1], least], 1).astype("<u4").tobytes(),
        np.stack([width, np.bincount(row, minlength=n)], 1).astype("<u2").tobytes(),
        column.astype("<u2").tobytes(), rest[row, column].tobytes(), bits.tobytes()])


def unpack(data: bytes, first: int = 0, count: int | None = None) -> np.ndarray:
    """Decode ``count`` ids of a segment from place ``first`` on, reading only their blocks."""
    total, n = np.frombuffer(data, "<u4", 2).tolist()
    last = total if count is None else min(total, first + count)
    if first >= last:
        return np.empty(0, "<u4")
    starts, least = np.frombuffer(data, "<u4", 2 * n, 8).reshape(n, 2).T
    width, outliers = np.frombuffer(data, "<u2", 2 * n, 8 + 8 * n).reshape(n, 2).T.astype(np.int64)
    ends = np.cumsum(outliers)
    at = 8 + 12 * n
    places = np.frombuffer(data, "<u2", ends[-1], at)
    values = np.frombuffer(data, "<u4", ends[-1], at + 2 * ends[-1])
    bits = np.frombuffer(data, np.uint8, offset=at + 6 * ends[-1])
    low, high = first // BLOCK, -(-last // BLOCK)
    rest = np.zeros((high - low, BLOCK), "<u4")
    for w in np.unique(width[low:high]):
        if w:
            own = np.flatnonzero(width[low:high] == w)
            packed = bits[starts[low + own, None] + np.arange(w * BLOCK // 8)]
            single = np.zeros((len(own), BLOCK, 32), np.uint8)
            single[..., :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, w)
            rest[own] = np.packbits(single, axis=2, bitorder="little").view("<u4")[..., 0]
    listed = slice(ends[low] - outliers[low], ends[high - 1])
    rest[np.repeat(np.arange(high - low), outliers[low:high]), places[listed]] = values[listed]
    return (rest + least[low:high, None]).ravel()[first - low * BLOCK:last - low * BLOCK].astype("<u4")


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int) -> None:
    """Write the ids of all texts to a new folder, in ascending order of doc_id.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; a null text is
    empty. Each document ends with ``end_id``. Texts are spread over the tasks
    by ranges of doc_id, and a task writes a segment as soon as it holds
    ``SEGMENT`` ids.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, place = load_encoding(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        held: list[tuple[int, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in held])
            row = [part, place, [i for i, _ in held], [len(x) for _, x in held], pack(ids)]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              ["part", "place", "doc_ids", "lengths", "data"])

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                held.append((doc_id, np.concatenate([encode(encoding, text), end])))
                size += len(held[-1][1])
                if size >= SEGMENT:
                    yield segment()
                    place, size, held = place + size, 0, []
        if held:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, _SEGMENTS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of token files: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    table = spark.read.schema(_SEGMENTS).parquet(path)
    totals = table.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def documents(batch) -> dict:
        out = {"doc_id": [], "start": [], "n_tokens": [], "ids": []}
        for row in batch.to_pylist():
            ids, at = unpack(row["data"]), 0
            for doc_id, n in zip(row["doc_ids"], row["lengths"]):
                for name, value in zip(out, (doc_id, row["before"] + row["place"] + at, n, ids[at:at + n].tobytes())):
                    out[name].append(value)
                at += n
        return out

    return map_batches(table.join(F.broadcast(before), "part").drop("part"), documents,
                       "doc_id long, start long, n_tokens long, ids binary", rows=4)
