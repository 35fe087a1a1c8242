"""Near-duplicate documents by MinHash with tensored band keys.

A band key needs several MinHash values. Instead of computing fresh values for
each of many tables, two small collections of ``HALVES`` half keys are computed
per document, and every pair (one half key from each) is the key of a table:
100 tables from 40 MinHash values. Two texts whose shingle sets have similarity
0.75 share a table with probability 0.9995, and more alike ones more surely.

A key that many texts share (a common passage, a large group of copies) is not
compared pair by pair. The rows of a table are sorted by key and then by eight
further MinHash values, which puts the most alike texts close together, and a
text is compared with at most ``REACH`` neighbours on either side. Alike texts meet in dozens of tables, each sorted by
other values, so that a pair separated in one table is mostly found in another.

Texts that share a key with others they were not compared with go through an
exact join. Their shingles are sorted by how common they are, rare ones first. The
first shingle that two texts share bounds how much they can share at all, so most
texts that only quote the same passage never meet, however many they are.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import map_batches, mixed, text_bytes, word_hashes
from starmart.operators.components import connected_components
from starmart.session import ensure_checkpoint_dir

WORDS = 5
HALVES = 10
ROWS = 2
REACH = 16
AGREEING = 6
CELL_BITS = 18
MARKS = 4
_SEEDS = np.random.default_rng(17).integers(1, 2**63, size=2 * HALVES * ROWS, dtype=np.uint64) | np.uint64(1)
_ORDERS = np.array([np.random.default_rng(t).permutation(2 * HALVES * ROWS)[:8] for t in range(HALVES * HALVES)])
_PLACES = np.random.default_rng(29).integers(1, 2**63, size=WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, ASCII letters in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    if len(words) < WORDS:
        return mixed((hashes * _PLACES[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - WORDS + 1
    total = np.zeros(n, np.uint64)
    for i, place in enumerate(_PLACES):
        total += hashes[i:i + n] * place
    return np.unique(mixed(total))


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048, None] * _SEEDS
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    return least


def _table_keys(least: np.ndarray) -> np.ndarray:
    """(documents, tables) keys: each half key of one collection with each of the other."""
    halves = least.reshape(len(least), 2, HALVES, ROWS)
    joined = mixed(halves[..., 0] * np.uint64(3) + mixed(halves[..., 1]))
    left, right = joined[:, 0, :, None], joined[:, 1, None, :]
    table = np.arange(HALVES * HALVES, dtype=np.uint64).reshape(HALVES, HALVES)
    return mixed(left * np.uint64(5) + mixed(right) + table).reshape(len(least), -1).view(np.int64)


def _signatures(batch) -> dict:
    sets = [shingle_set(t) for t in text_bytes(batch.column("text"))]
    return {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets],
            "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "least": [_min_hashes(s).tobytes() for s in sets]}


def _table_rows(batch) -> dict:
    """One row for each document and table: its key and the values that order the rows of that key."""
    least = np.frombuffer(b"".join(batch.column("least").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
    order = np.ascontiguousarray((mixed(least) >> np.uint64(56)).astype(np.uint8)[:, _ORDERS])
    return {"key": _table_keys(least).ravel(), "place": order.view(np.int64).ravel(),
            **{c: np.repeat(batch.column(c).to_numpy(), HALVES * HALVES) for c in ("doc_id", "group_id")}}


def _neighbours(batches, as_batch):
    """Pairs of documents of different groups whose rows of one key lie close together; the rows come sorted.

    ``as_batch`` makes the output of the pairs found in a batch.

    Adjacent rows are always paired, others when their order values mostly agree.
    A document that may share a key with one it is not paired with is also
    paired with itself. This includes the first and last key of a task, whose
    other rows can be in the next one. So a document without any pair shares no key.
    """
    rows = [np.empty(0, np.int64)] * 4
    first_key = None
    for batch in batches:
        held = len(rows[0])
        key, place, doc, group = rows = [np.concatenate([old, batch.column(c).to_numpy()])
                                  for old, c in zip(rows, ("key", "place", "doc_id", "group_id"))]
        if not len(key):
            continue
        first_key = key[0] if first_key is None else first_key
        values = place.view(np.uint8).reshape(-1, 8)
        alone = [np.flatnonzero(key == first_key)]
        found = []
        for distance in range(1, min(REACH, len(key) - 1) + 1):
            at = np.flatnonzero(key[distance:] == key[:-distance]) + distance
            at = at[(at >= held) & (group[at] != group[at - distance])]
            agree = (values[at] == values[at - distance]).sum(axis=1)
            if distance > 1:
                apart = at[agree < AGREEING]
                alone += [apart, apart - distance]
                at, agree = at[agree >= AGREEING], agree[agree >= AGREEING]
            found.append(np.stack([at, at - distance, agree]))
        far = np.flatnonzero(key[REACH + 1:] == key[:-REACH - 1])
        alone += [far, far + REACH + 1]
        rows = [x[-REACH - 1:] for x in rows]
        yield as_batch(doc, group, found, np.concatenate(alone))
    if len(rows[0]):
        yield as_batch(*rows[2:], [], np.flatnonzero(rows[0] == rows[0][-1]))


def _pair_batch(doc: np.ndarray, group: np.ndarray, found: list[np.ndarray], alone: np.ndarray) -> pa.RecordBatch:
    """Rows (a, b, group_a, group_b, agree, times) with a < b, or a = b for the rows ``alone``."""
    left, right, agree = np.concatenate([*found, np.stack([alone, alone, np.full_like(alone, -1)])], axis=1)
    swap = doc[left] > doc[right]
    left, right = np.where(swap, right, left), np.where(swap, left, right)
    pairs, times = np.unique(np.stack([doc[left], doc[right], group[left], group[right], agree]), axis=1, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*pairs, times)], ["a", "b", "group_a", "group_b", "agree", "times"])


def _partner_batch(doc: np.ndarray, group: np.ndarray, found: list[np.ndarray], alone: np.ndarray) -> pa.RecordBatch:
    """Rows (doc_id, other, agree): for each document the one that agrees most with it, or itself if it is only in ``alone``."""
    left, right, agree = np.concatenate([*found, np.stack([alone, alone, np.full_like(alone, -1)])], axis=1)
    one, other, agree = np.append(doc[left], doc[right]), np.append(doc[right], doc[left]), np.append(agree, agree)
    order = np.lexsort((other, -agree, one))
    best = order[np.unique(one[order], return_index=True)[1]]
    return pa.RecordBatch.from_arrays([pa.array(c[best]) for c in (one, other, agree)], ["doc_id", "other", "agree"])


def _sorted_tables(signed: DataFrame) -> DataFrame:
    return (map_batches(signed, _table_rows, "key long, place long, doc_id long, group_id long")
            .repartitionByRange("key", "place", "doc_id").sortWithinPartitions("key", "place", "doc_id"))


def _best_partners(signed: DataFrame) -> DataFrame:
    """(doc_id, other) for each document that shares a key: the neighbour in any table that agrees most with it, or itself."""
    return (_sorted_tables(signed).mapInArrow(lambda batches: _neighbours(batches, _partner_batch), "doc_id long, other long, agree long")
            .groupBy("doc_id").agg(F.max(F.struct("agree", -F.col("other"))).alias("best"))
            .select("doc_id", (-F.col("best.col2")).alias("other")))


def _close_pairs(signed: DataFrame) -> DataFrame:
    """Pairs of documents of different ``group_id`` that lie close together in a table, with repeats.

    ``agree`` counts the order values that they share there, ``times`` the tables. Rows with a = b name
    the documents that may share a key with others they are not paired with.
    """
    return _sorted_tables(signed).mapInArrow(lambda batches: _neighbours(batches, _pair_batch),
                                             "a long, b long, group_a long, group_b long, agree long, times long")


def _sets(batch) -> dict:
    return {"doc_id": batch.column("doc_id"),
            "shingles": [shingle_set(t).view(np.int64) for t in text_bytes(batch.column("text"))]}


def _linked(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have similarity 0.75 or more."""
    # The partners of a text are listed first, so that its shingles are looked up once for each list, not for each partner.
    listed = pairs.groupBy("b", F.pmod(F.xxhash64("a"), F.lit(4)).alias("part")).agg(F.collect_set("a").alias("others"))
    both = (listed.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("b", "y", F.explode("others").alias("a"))
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .withColumn("shared", F.size(F.array_intersect("x", "y"))))
    union = F.size("x") + F.size("y") - F.col("shared")
    return both.where(100 * F.col("shared") >= 75 * union).select("a", "b")


def _shingles(batch) -> list[np.ndarray]:
    column = batch.column("shingles")
    ends = np.cumsum(pc.list_value_length(column).to_numpy())
    return np.split(column.flatten().to_numpy().view(np.uint64), ends[:-1])


def _cells(batch) -> dict:
    cell, times = np.unique(np.concatenate(_shingles(batch)) >> np.uint64(64 - CELL_BITS), return_counts=True)
    return {"cell": cell.astype(np.int64), "times": times}


def _size_bin(n: np.ndarray) -> np.ndarray:
    return (10 * np.log(np.maximum(n, 1))).astype(np.int64)


def _marks(shingles: np.ndarray) -> np.ndarray:
    """``MARKS`` numbers of 64 bits for a set; a bit is 1 if an odd number of shingles fall on it.

    Sets that differ in d shingles differ in d bits at most.
    """
    times = np.bincount((shingles % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS)
    return np.packbits((times % 2).astype(np.uint8)).view(np.int64)


def possible_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of different ``group_id`` that hold every one with similarity 0.75 or more; a < b.

    Shingles are sorted by the count of their cell, a part of their hash, and
    then by the hash. Any order common to all texts finds every pair; one with rare
    shingles first finds few others. If a shingle is the first that two texts of
    x and y shingles share, they share no more than what is left from there on in
    either, and they need 3/7 of x + y. The smaller text waits under its size, and the
    larger one looks only under sizes that it can still reach. Nor can they differ in more
    than 1/7 of x + y, which their ``_marks`` tell of most texts that only quote the same passage.
    """
    common = np.zeros(1 << CELL_BITS, np.int64)
    for row in map_batches(sets.select("shingles"), _cells, "cell long, times long").groupBy("cell").agg(
            F.sum("times").alias("times")).collect():
        common[row["cell"]] = row["times"]

    def entries(batch) -> dict:
        parts = [np.empty((0, len(columns)), np.int64)]
        for doc_id, group, shingles in zip(batch.column("doc_id").to_pylist(), batch.column("group_id").to_pylist(), _shingles(batch)):
            times, n = common[shingles >> np.uint64(64 - CELL_BITS)], len(shingles)
            order = np.lexsort((shingles, times))
            left = n - np.arange(n)
            useful = (4 * left >= 3 * n) & (times[order] > 1)
            shingle, left = shingles[order][useful].view(np.int64), left[useful]
            own = 7 * left >= 6 * n
            low, high = _size_bin(np.array(-(-3 * n // 4))), _size_bin(np.minimum(n, 7 * left // 3 - n))
            seeks = [(np.full(len(left), 0), own, _size_bin(np.full(len(left), n)))]
            seeks += [(np.full(len(left), 1), high >= size, np.full(len(left), size))
                      for size in range(int(low), int(high.max(initial=-1)) + 1)]
            own_values = [np.full(len(left), v) for v in (doc_id, group, n, *_marks(shingles))]
            for larger, wanted, size in seeks:
                parts.append(np.stack([larger, shingle, size, left, *own_values], 1)[wanted])
        return dict(zip(columns, np.concatenate(parts).T))

    marks = [f"mark{i}" for i in range(MARKS)]
    columns = ["larger", "shingle", "size", "left", "doc_id", "group_id", "n", *marks]
    # The rows of a text differ in little, so as Parquet they take far less room than as a checkpoint.
    path = f"{ensure_checkpoint_dir(sets.sparkSession)}/shingles-{uuid.uuid4()}"
    map_batches(sets, entries, ", ".join(f"{c} long" for c in columns), rows=64).write.parquet(path)
    found = sets.sparkSession.read.parquet(path)
    small, large = (found.where(F.col("larger") == i).select(
        "shingle", "size", *(F.col(c).alias(f"{c}_{i}") for c in columns[3:])) for i in (0, 1))

    def of_groups(rows: DataFrame, i: int) -> DataFrame:
        """What the texts of a group have in common under a shingle: bits that are 1 in all or in any, and bounds of their sizes."""
        return rows.groupBy("shingle", "size", f"group_id_{i}").agg(
            F.min(f"n_{i}").alias(f"least_{i}"), F.max(f"n_{i}").alias(f"most_{i}"), F.max(f"left_{i}").alias(f"reach_{i}"),
            *(f(f"{m}_{i}").alias(f"{name}_{m}_{i}") for m in marks for name, f in (("all", F.bit_and), ("any", F.bit_or))))

    # Groups meet before their documents do, so that a large group is never compared with itself. Then each document of
    # one group meets the other group as a whole, and last its documents.
    def least_apart(*ends: tuple[str, str]) -> str:
        """A number of shingles in which two sides differ at least; each side is the names of its ``all`` and ``any`` bits."""
        return " + ".join(f"bit_count({x.format(m)} & ~{y.format(m)})" for m in marks for (x, _), (_, y) in (ends, ends[::-1]))

    group_0, group_1, text_0, text_1 = ("all_{}_0", "any_{}_0"), ("all_{}_1", "any_{}_1"), ("{}_0",) * 2, ("{}_1",) * 2
    met = (of_groups(small, 0).join(of_groups(large, 1), ["shingle", "size"])
           .where("group_id_0 != group_id_1 and 7 * least(reach_0, reach_1) >= 3 * (least_0 + least_1)")
           .where(f"7 * ({least_apart(group_0, group_1)}) <= most_0 + most_1"))
    near = (met.join(small, ["shingle", "size", "group_id_0"])
            .where(f"7 * least(left_0, reach_1) >= 3 * (n_0 + least_1) and 7 * ({least_apart(text_0, group_1)}) <= n_0 + most_1")
            .select("shingle", "size", "group_id_1", "doc_id_0", "n_0", "left_0", *(f"{m}_0" for m in marks)))
    return (near.join(large, ["shingle", "size", "group_id_1"])
            .where(f"n_0 <= n_1 and 7 * least(left_0, left_1) >= 3 * (n_0 + n_1) and 7 * ({least_apart(text_0, text_1)}) <= n_0 + n_1")
            .select(F.least("doc_id_0", "doc_id_1").alias("a"), F.greatest("doc_id_0", "doc_id_1").alias("b")).distinct())


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, group_id) after joining the groups of linked documents.

    Links are first reduced to one for each pair of groups, so the search for
    components never sees more rows than there are such pairs.
    """
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("doc_id").alias(end), F.col("group_id").alias(f"group_{end}")), end)
    ends = links.where("group_a != group_b").select(
        F.least("group_a", "group_b").alias("u"), F.greatest("group_a", "group_b").alias("v")).distinct().checkpoint()
    if ends.isEmpty():
        return labels
    joined = connected_components(ends, "u", "v").withColumnRenamed("node", "group_id")
    return labels.join(joined, "group_id", "left").select("doc_id", F.coalesce("component", "group_id").alias("group_id")).checkpoint()


def _of_different_groups(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        pairs = pairs.join(labels.select(F.col("doc_id").alias(end), F.col("group_id").alias(f"group_{end}")), end)
    return pairs.where("group_a != group_b").select("a", "b").checkpoint()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents linked by near-equal texts.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``. Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (true for that document). Null texts and texts without words have no
    shingles and are linked with nothing.

    Documents with equal sets are one class from the start, so large groups of
    copies cost no comparisons. The first pass through the tables compares each
    class with the partner that agrees with it most. The second leaves out
    documents that share no key, knows the groups found so far and looks for
    neighbours of different groups. Of each two groups one pair is compared first; the
    others only if that did not join them, so a large group of near copies is
    never compared pair by pair. Documents with further partners in a table then go
    through an exact join.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = map_batches(docs, _signatures, "doc_id long, n_shingles long, digest binary, least binary").checkpoint()
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    members = signed.join(classes, "digest", "left").select("doc_id", "n_shingles", "first_id").checkpoint()

    firsts = filled.select("doc_id", "least").join(members.where("doc_id = first_id"), "doc_id", "left_semi")
    partners = _best_partners(firsts.withColumn("group_id", F.col("doc_id"))).checkpoint()
    # Only texts that share a key are ever compared. Their shingles are written once.
    sets = map_batches(docs.join(partners, "doc_id", "left_semi"), _sets, "doc_id long, shingles array<long>").checkpoint()
    first_pairs = (partners.where("doc_id != other")
                   .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())
    labels = _merged(partners.select("doc_id", F.col("doc_id").alias("group_id")), _linked(sets, first_pairs))

    # Alike texts share dozens of tables. Those that met in one only and hardly agree there are either not alike,
    # or lie apart in the others and are named by rows with a = b.
    apart = (_close_pairs(firsts.join(labels, "doc_id")).groupBy("a", "b", "group_a", "group_b")
             .agg(F.max("agree").alias("agree"), F.sum("times").alias("times"))
             .where((F.col("a") == F.col("b")) | (F.col("agree") >= AGREEING) | (F.col("times") > 1)).checkpoint())
    one_each = (apart.where("a < b").groupBy(F.least("group_a", "group_b"), F.greatest("group_a", "group_b"))
                .agg(F.max(F.struct("agree", "a", "b")).alias("pair")).select("pair.a", "pair.b").checkpoint())
    labels = _merged(labels, _linked(sets, one_each))
    still_apart = apart.where("a < b").select("a", "b").join(one_each, ["a", "b"], "left_anti")
    labels = _merged(labels, _linked(sets, _of_different_groups(still_apart, labels)))

    crowded = labels.join(apart.where("a = b").select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
    further = possible_pairs(sets.join(crowded, "doc_id")).join(apart, ["a", "b"], "left_anti").checkpoint()
    labels = _merged(labels, _linked(sets, further))

    return (members.join(labels.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
            .withColumn("component_id", F.coalesce("group_id", "first_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each group, with all its columns.

    It is the one with the smallest doc_id. Rows equal in doc_id and text count once.
    Rows without a doc_id, and different texts of one doc_id, are documents of their
    own, told apart by a hash of both. Null texts and texts without words stay.
    """
    spark, key = docs.sparkSession, f"key_{uuid.uuid4().hex}"
    # Read back from a table, the ids have a known size: Spark broadcasts them only if they are few.
    path = f"{ensure_checkpoint_dir(spark)}/repeated-ids-{uuid.uuid4()}"
    docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id").write.parquet(path)
    repeated = spark.read.parquet(path)
    own = F.xxhash64("doc_id", "text")
    keyed = (docs.where("doc_id IS NOT NULL").join(repeated, "doc_id", "left_anti").withColumn(key, F.col("doc_id"))
             .unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn(key, own))
             .unionByName(docs.where("doc_id IS NULL").dropDuplicates(["text"]).withColumn(key, own)))
    kept = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").select(docs.columns)
