"""Hard negatives for training embeddings: rows of another label that score almost as high as true matches.

Both searches, for an anchor's best matches and for the negatives just below
them, are threshold joins. Each task holds a slice of the rows in an inverted
index, dimension by dimension. For a threshold, the index leaves out the last
dimensions of a row once the norms of what is left cannot reach the threshold on
their own. Scores are added up over the indexed dimensions; a row is completed only if
its partial score plus the norms of the rest can still reach the threshold. The
threshold starts high and is lowered, which extends the same index and scores,
until each anchor's windows are full or their lower end is reached.
Dense vectors save little of the work at low thresholds; results are exact at any.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

ANCHORS = 8192
CHUNK = 256
STEP = 8
LOWER = 0.7
LEAST = 0.1


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of rows without nulls or non-finite components, each component floor(scale * x).

    Of rows that share a vec_id, the one with the smallest label and vector stays.
    """
    x = F.col("embedding")
    unfit = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & ~unfit)
            .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.*"))


def _matrix(column: pa.ChunkedArray, width: int, missing: float = 0) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones are filled up."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    filled = np.full((len(column), width), float(missing))
    filled[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return filled


def _width(column: pa.ChunkedArray) -> int:
    return int(np.diff(column.combine_chunks().offsets.to_numpy()).max(initial=0))


def _rest_norms(x: np.ndarray) -> np.ndarray:
    """Norms of what is left of each row from each block of STEP dimensions on; the last column is 0."""
    squares = np.add.reduceat(x ** 2, np.arange(0, x.shape[1], STEP), axis=1)
    return np.sqrt(np.pad(squares[:, ::-1].cumsum(axis=1)[:, ::-1], ((0, 0), (0, 1))))


class Windows:
    """The best ``keep`` rows found so far for each anchor and window of scores."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.rows = np.empty((0, 4))
        self.reached = np.where(low <= high, low, np.inf)

    def add(self, anchor: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        new = [self.rows]
        for place in range(self.low.shape[1]):
            fits = (score >= self.reached[anchor, place]) & (score <= self.high[anchor, place])
            new.append(np.stack([anchor[fits] * self.low.shape[1] + place, -score[fits], vec_id[fits] >> 32, vec_id[fits] & 0xFFFFFFFF], 1))
        rows = np.concatenate(new)
        rows = rows[np.lexsort(rows.T[::-1])]
        first = np.flatnonzero(np.diff(rows[:, 0], prepend=-1))
        rank = np.arange(len(rows)) - np.repeat(first, np.diff(first, append=len(rows)))
        self.rows = rows[rank < self.keep]
        full = rows[rank == self.keep - 1]
        self.reached.ravel()[full[:, 0].astype(int)] = -full[:, 1]

    def needed(self) -> np.ndarray:
        """For each anchor, the lowest score that can still change its windows."""
        return self.reached.min(axis=1)

    def table(self, anchor_ids: np.ndarray) -> dict:
        at = self.rows[:, 0].astype(int)
        return {"anchor_id": anchor_ids[at // self.low.shape[1]], "place": at % self.low.shape[1],
                "vec_id": (self.rows[:, 2].astype(np.int64) << 32) | self.rows[:, 3].astype(np.int64),
                "score": -self.rows[:, 1].astype(np.int64)}


def join_above_thresholds(x: np.ndarray, ids: np.ndarray, allowed, anchors: np.ndarray, windows: Windows) -> None:
    """Add the rows of ``x`` that belong in the anchors' windows.

    ``allowed(rows, anchors)`` tells which of the given pairs may be returned.
    """
    order = np.argsort(-(x ** 2).sum(axis=0), kind="stable")
    x, anchors = x[:, order], anchors[:, order]
    rest_x, rest_a = _rest_norms(x), _rest_norms(anchors)
    blocks = rest_x.shape[1] - 1
    for start in range(0, len(x), CHUNK):
        part, rest = x[start:start + CHUNK], rest_x[start:start + CHUNK]
        scores, depth = np.zeros((len(part), len(anchors))), np.zeros(len(part), int)
        top = np.minimum(windows.high.max(axis=1), rest_a[:, 0] * rest[:, 0].max())
        above, share = np.full(len(anchors), np.inf), LOWER
        while True:
            needed = windows.needed()
            level = np.minimum(above, np.maximum(needed, top * share if share > LEAST else needed))
            still = level < above
            if not still.any():
                break

            def extend(to: np.ndarray) -> None:
                for block in range(blocks):
                    rows = np.flatnonzero((depth <= block) & (to > block))
                    if len(rows):
                        dims = slice(block * STEP, (block + 1) * STEP)
                        scores[rows] += part[rows, dims] @ anchors[:, dims].T
                np.maximum(depth, to, out=depth)

            extend((rest[:, :-1] * rest_a[still, :-1].max(axis=0) + 0.5 >= level[still].min()).sum(axis=1))
            left = rest[np.arange(len(part)), depth][:, None] * rest_a[:, depth].T
            live = ((scores + left * (1 + 1e-9) + 0.5 >= level) & still).any(axis=1)
            extend(np.where(live, blocks, 0))
            row, anchor = np.nonzero((scores >= level) & (scores < above) & (depth == blocks)[:, None])
            fits = allowed(row + start, anchor)
            windows.add(anchor[fits], scores[row, anchor][fits], ids[row + start][fits])
            above, share = level, share * LOWER


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, keep: int, n_rows: int, n_anchors: int) -> DataFrame:
    """(anchor_id, place, vec_id, score): the best rows in each anchor's windows, ``keep`` for each slice of the rows at most.

    ``anchors`` has anchor_id, anchor_label, anchor_vector and arrays ``low`` and ``high``, one item for each window. Rows are
    cut into slices and anchors into blocks; a task gets one of each. The number of slices
    grows with the root of the number of rows, and so does their size.
    """
    slices, blocks = math.ceil(math.sqrt(n_rows) / 16) or 1, math.ceil(n_anchors / ANCHORS) or 1

    def cells(df: DataFrame, key: str, own: int, step: int, others: int, other_step: int) -> DataFrame:
        mine = F.pmod(F.xxhash64(key), F.lit(own)) * step
        return df.withColumn("cell", F.explode(F.sequence(mine, mine + (others - 1) * other_step, F.lit(other_step).cast("long"))))

    target = pa.schema({"anchor_id": pa.int64(), "place": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()})

    def search(key, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return target.empty_table()
        width = max(_width(rows["vector"]), _width(anchors["anchor_vector"]), 1)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
        places = _width(anchors["low"])
        windows = Windows(_matrix(anchors["low"], places, np.inf), _matrix(anchors["high"], places), keep)
        join_above_thresholds(
            _matrix(rows["vector"], width), ids,
            lambda r, a: ((labels[r] == anchor_labels[a]) == same_label) & (ids[r] != anchor_ids[a]),
            _matrix(anchors["anchor_vector"], width), windows)
        return pa.table(windows.table(anchor_ids)).cast(target)

    return (cells(rows, "vec_id", slices, 1, blocks, slices).groupBy("cell")
            .cogroup(cells(anchors, "anchor_id", blocks, slices, slices, 1).groupBy("cell"))
            .applyInArrow(search, "anchor_id long, place int, vec_id long, score long"))


def _best(found: DataFrame, keep: int, *key: str) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Mine hard negatives for the rows of ``vectors`` that ``is_anchor`` selects.

    ``vectors`` needs vec_id, label and embedding; other columns are ignored. Rows
    with a null in these or with a null or non-finite component take no part. Of rows that
    share a vec_id one takes part, and missing components of shorter vectors
    count as 0. The score of two rows is the inner product of their
    components, each floor(scale * x). Scores are exact while they stay below
    2^53. Higher scores come first, ties by smaller vec_id.

    An anchor's positives are its first rows of the same label. For each of them
    the first rows of other labels are returned whose score is at least ``least_percent``
    percent of the positive's, and at most equal to it: anchor_id, positive_id, rank (from
    1), negative_id, positive_score, negative_score. A positive with a negative score
    has none.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = usable_vectors(vectors, scale).checkpoint()
    anchors = rows.where(is_anchor).toDF("anchor_id", "anchor_label", "anchor_vector")
    sizes = rows.count(), anchors.count()

    whole = anchors.withColumns({"low": F.array(F.lit(0.0)), "high": F.array(F.lit(2.0 ** 62))})
    matches = (_best(_search(rows, whole, True, positives, *sizes), positives, "anchor_id")
               .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("matches"))
               .checkpoint())
    bounded = (anchors.join(matches, "anchor_id")
               .withColumns({"low": F.transform("matches", lambda m: F.ceil(m["score"] * least_percent / 100).cast("double")),
                             "high": F.transform("matches", lambda m: m["score"].cast("double"))}).drop("matches"))
    found = _best(_search(rows, bounded, False, negatives, *sizes), negatives, "anchor_id", "place")
    match = F.col("matches")[F.col("place")]
    return found.join(matches, "anchor_id").select(
        "anchor_id", match["vec_id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), match["score"].alias("positive_score"), F.col("score").alias("negative_score"))
