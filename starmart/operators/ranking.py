"""Ranking operators that stay balanced when one group is huge.

``top_k_with_ties`` ranks in two stages. Rows are first ranked inside
(group, salt bucket) and only rows ranked k or better survive; then the
survivors are ranked inside the group. A row whose true rank is at most k has
at most k-1 larger rows, all of which also rank k or better in their buckets,
so every true top-k row survives with its exact rank, and no row outside the
top k can reach rank k among the survivors. The first stage splits a hot group
over ``buckets`` tasks; the second sees at most ``buckets * k`` rows (plus
ties) per group.

``value_positions`` and ``rank_counts`` work on counted values, so rows that
share a value are never sorted or gathered one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import non_null_key

DEFAULT_BUCKETS = 64


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], value: str, k: int,
                    rank_name: str = "rank", salt_cols: Sequence[str] | None = None,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows whose ``rank`` (1 + rows of the group with strictly greater ``value``) is <= k.

    ``salt_cols`` identify a row (default: all columns) and spread a group over
    ``buckets`` first-stage partitions. NULL values rank after all others.
    """
    salt_cols = list(salt_cols or df.columns)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    order = F.col(value).desc_nulls_last()
    stage1 = (salted.withColumn("_r1", F.rank().over(
        Window.partitionBy(*group_cols, "_salt").orderBy(order)))
        .where(F.col("_r1") <= k).drop("_r1", "_salt"))
    ranked = stage1.withColumn(rank_name, F.rank().over(
        Window.partitionBy(*group_cols).orderBy(order)).cast("int"))
    return ranked.where(F.col(rank_name) <= k)


def value_positions(df: DataFrame, group_cols: Sequence[str], value: str,
                    times: str | None = None) -> DataFrame:
    """One row per group and distinct ``value``: its ``rows``, the rows ``before`` it and the group's ``total``.

    Rows are counted per value before anything is sorted, so a value that a
    third of all rows share costs one row. Values then fall into bands of about
    0.4 percent width: the bands of a group are summed in order, and so are the
    values of a band, which keeps every sorted run short. ``value`` is numeric;
    NULL comes before all others. Where ``df`` is counted already, ``times``
    names the column that says how many rows each of its rows stands for; its rows
    then go straight to the task of their band.
    """
    number = F.col(value).cast("double")
    band = F.floor(F.signum(number) * F.log1p(F.abs(number)) * 256)
    banded = df.withColumn("_band", band)
    # NULL-free copies of the keys, so that the windows and the join share one hash partitioning.
    copies = {}
    for i, key in enumerate([*group_cols, "_band"]):
        copies |= dict(zip((f"_value{i}", f"_null{i}"), non_null_key(banded, key)))
    keys, group = list(copies), list(copies)[:-2]
    banded = banded.withColumns(copies)
    if times:
        banded = banded.repartition(*keys)
    counted = banded.groupBy(*keys, *group_cols, value).agg(F.sum(times or F.lit(1)).alias("rows"))
    bands = counted.groupBy(*keys).agg(F.sum("rows").alias("_in_band"))
    whole = Window.partitionBy(*group)
    # The NULL band comes first.
    running = whole.orderBy(F.col(keys[-1]).desc(), keys[-2]).rowsBetween(Window.unboundedPreceding, 0)
    bands = bands.select(*keys, (F.sum("_in_band").over(running) - F.col("_in_band")).alias("_below"),
                         F.sum("_in_band").over(whole).alias("total"))
    inside = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (counted.withColumn("_upto", F.sum("rows").over(inside)).join(bands, keys)
            .select(*group_cols, value, "rows", (F.col("_below") + F.col("_upto") - F.col("rows")).alias("before"),
                    "total"))


def rank_counts(df: DataFrame, value: str, out: str, descending: bool = False,
                among: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the number of rows of ``among`` (default: ``df``) with a strictly smaller (or larger) ``value``."""
    positions = value_positions(df if among is None else among, [], value)
    count = F.col("total") - F.col("before") - F.col("rows") if descending else F.col("before")
    counts = positions.select(F.col(value).alias("_value"), count.alias(out))
    return df.join(counts, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
