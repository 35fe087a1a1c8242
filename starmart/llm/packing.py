"""Packing documents into training sequences with little padding."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import map_batches
from starmart.llm.tokens import encode, load_encoding, texts

LENGTH = 1024
GROUP = 4096


def first_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(bin, offset) of each item: longest first, each into the first bin that has room.

    The free room of the bins is the bottom row of a tournament tree whose inner
    nodes hold the larger room below them, so that a bin is found by walking
    down once. Ties are taken in the given order.
    """
    width = 1 << max(0, len(lengths) - 1).bit_length()
    room = [size] * (2 * width)
    places = [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[item], 1
        while node < width:
            node *= 2
            if room[node] < need:
                node += 1
        places[item] = (node - width, size - room[node])
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return places


def _packed(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["doc_id", "doc_tokens"])
    pieces = [(doc_id, at * LENGTH, min(LENGTH, tokens - at * LENGTH), crc, tokens)
              for doc_id, tokens, crcs in zip(group["doc_id"], group["doc_tokens"], group["crcs"])
              for at, crc in enumerate(crcs)]
    out = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    bins = pd.DataFrame(first_fit_decreasing(out["length"].tolist(), LENGTH), columns=["sequence_id", "offset"])
    return out.assign(sequence_id=bins["sequence_id"] + (int(group["group"].iloc[0]) << 32), offset=bins["offset"])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Place the ids of every whole text, each followed by ``end_id``, in sequences of ``LENGTH`` ids.

    ``docs`` needs ``doc_id`` (not null) and ``text``; a null text is empty and
    still has its end id. Repeated rows are each packed. Documents are cut every
    ``LENGTH`` ids; full pieces fill a sequence, and the rest of each document
    shares one with others. Returns a row per piece: doc_id, start, length,
    ids_crc32 (of little-endian unsigned 32-bit ids), doc_tokens, sequence_id
    and offset in the sequence.

    Only lengths and checksums are shuffled. Documents are dealt by a hash into
    groups of about ``GROUP``, packed independently of each other; each group
    leaves at most a few sequences partly filled.
    """

    def measured(batch) -> dict:
        encoding = load_encoding(vocabulary)
        ids = [encode(encoding, t).tobytes() + end_id.to_bytes(4, "little") for t in texts(batch.column("text"))]
        return {"doc_id": batch.column("doc_id"), "doc_tokens": [len(x) // 4 for x in ids],
                "crcs": [[zlib.crc32(x[at:at + 4 * LENGTH]) for at in range(0, len(x), 4 * LENGTH)] for x in ids]}

    groups = max(1, docs.count() // GROUP)
    rows = map_batches(docs.select("doc_id", "text"), measured, "doc_id long, doc_tokens long, crcs array<long>")
    return (rows.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).groupBy("group")
            .applyInPandas(_packed, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long"))
