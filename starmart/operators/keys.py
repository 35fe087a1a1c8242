"""Dense row numbering that scales past one task.

``row_number()`` over an unpartitioned window is correct but moves every row to
a single task. Here rows are range-partitioned on the full sort key (Spark
samples the key, so a hot leading value is split by the later keys), sorted
inside each partition and materialised once with a reliable checkpoint.
Partition sizes are then summed into offsets; a row's id is its partition's
offset plus its place inside the partition. The checkpoint fixes partition
contents, so the counting pass and the numbering pass see the same rows even
if an executor is lost and work is recomputed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import ensure_checkpoint_dir

_PART = "_sm_part"
_MONO = "_sm_mono"
_OFFSET = "_sm_offset"
# monotonically_increasing_id() puts the partition index above bit 33.
_ROW_BITS = 33


def _ascending(cols: Sequence[Column | str]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def dense_row_ids(df: DataFrame, order: Sequence[Column | str], id_name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``id_name`` numbering all rows 1..N in ``order`` (NULLs first).

    Rows that tie on every ordering column receive consecutive ids in an
    arbitrary order; callers order by all output columns so that tied rows
    are identical and the result is repeatable.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = _ascending(order)
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    tagged = (ranged.sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id()))
    stable = tagged.checkpoint(eager=True)
    # One row per partition: bounded by the partition count, never by the data.
    sizes = stable.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), _ROW_BITS)
    numbered = stable.join(F.broadcast(offsets), _PART).withColumn(
        id_name, (F.col(_OFFSET) + local + 1).cast("long")
    )
    return numbered.drop(_PART, _MONO, _OFFSET)


def non_null_key(df: DataFrame, col: str) -> tuple[Column, Column]:
    """(value with NULL replaced by a fixed default, is-NULL flag): an equality-joinable key."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        default = F.lit("")
    elif isinstance(dtype, T.DateType):
        default = F.lit(dt.date(1970, 1, 1))
    elif isinstance(dtype, T.TimestampType):
        default = F.lit(dt.datetime(1970, 1, 1))
    elif isinstance(dtype, T.BooleanType):
        default = F.lit(False)
    else:
        default = F.lit(0).cast(dtype)
    return F.coalesce(F.col(col), default), F.col(col).isNull()


def block_positions(df: DataFrame, keys: Sequence[str], block: Sequence[str], order: Sequence[Column | str],
                    times: str | None = None) -> DataFrame:
    """Add where each row stands when all rows are sorted by ``keys``, then ``block``, then ``order`` (NULLs first).

    Rows equal in ``keys`` and ``block`` form a block. Added are ``rows_before``
    the block, the row's ``place`` in it (from 0) and the ``block_size``. ``times``
    names a column that says how many rows each row stands for in ``rows_before``;
    it has to be the same in all rows of a block.

    Rows are counted per group of equal keys. The counts are added up inside each
    value of the first key, and those of its values on top. So a task never sees more
    than the groups of one such value, or the rows of one group: the first key has to
    have few values, such as a date, and the others have to keep groups small. Rows
    are shuffled once: the windows inside a group and the join with the offsets share
    one hash partitioning on NULL-free copies of the keys. Everything is
    deterministic: no range sampling, no checkpoint, and a recomputed task yields the
    same positions.
    """
    copies = {}
    for i, key in enumerate(keys):
        value, is_null = non_null_key(df, key)
        copies |= {f"_sm_n{i}": is_null, f"_sm_v{i}": value}
    every = list(copies)
    first, others = every[:2], every[2:]
    weight = F.col(times) if times else F.lit(1)
    # The copies stand for the keys while rows are shuffled and sorted.
    keyed = df.withColumns(copies).drop(*keys)
    restored = {key: F.when(~F.col(f"_sm_n{i}"), F.col(f"_sm_v{i}")).alias(key) for i, key in enumerate(keys)}
    sizes = keyed.groupBy(*every).agg(F.sum(weight).alias("_n"))

    def before(window: WindowSpec, names: Sequence[str]) -> Column:
        # NULL sorts first: the NULL flag descending, then the value.
        order = [F.col(c).desc() if c.startswith("_sm_n") else F.col(c).asc() for c in names] or [F.lit(1)]
        return F.coalesce(F.sum("_n").over(window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    starts = sizes.groupBy(*first).agg(F.sum("_n").alias("_n")).select(*first, before(Window.partitionBy(), first).alias("_start"))
    offsets = (sizes.select(*every, before(Window.partitionBy(*first), others).alias("_offset")).join(starts, first)
               .select(*every, (F.col("_start") + F.col("_offset")).alias("_offset")))
    # Sorting compares mostly the leading column, so that is one of many values: neither the first key nor a NULL flag.
    lead = every[:4][-1]
    group = [lead, *(c for c in every if c != lead)]
    rest = _ascending(order) or [F.lit(1)]
    placed, in_group = keyed, F.lit(0)
    if block:
        # This window sorts the rows as the next ones need them.
        upto = Window.partitionBy(*group).orderBy(*_ascending(block), *rest).rowsBetween(Window.unboundedPreceding, 0)
        placed = keyed.withColumn("_upto", F.sum(weight).over(upto))
        in_group = F.col("_upto") - F.col("_nth") * weight
    placed = (placed.withColumn("_nth", F.row_number().over(Window.partitionBy(*group, *block).orderBy(*rest)))
              .withColumn("block_size", F.count(F.lit(1)).over(Window.partitionBy(*group, *block))))
    joined = placed.join(offsets.hint("shuffle_merge"), group)
    return joined.select(*(restored.get(c, F.col(c)) for c in df.columns), (F.col("_offset") + in_group).alias("rows_before"),
                         (F.col("_nth") - 1).alias("place"), "block_size")


def dense_row_ids_nested(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], id_name: str) -> DataFrame:
    """Number rows 1..N in ``order``, which must sort by ``keys`` first, one after the other.

    See ``block_positions`` for the choice of keys.
    """
    rest = [c for c in order if not isinstance(c, str) or c not in keys]
    placed = block_positions(df, keys, [], rest)
    return placed.select(*df.columns, (F.col("rows_before") + F.col("place") + 1).cast("long").alias(id_name))


def window_row_ids(df: DataFrame, order: Sequence[Column | str], id_name: str) -> DataFrame:
    """Reference numbering with a single global window; for tests and tiny data."""
    w = Window.orderBy(*_ascending(order))
    return df.withColumn(id_name, F.row_number().over(w).cast("long"))
