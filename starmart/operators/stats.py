"""Exact order statistics per group that stay balanced when one group or value is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import value_positions


def lower_median(df: DataFrame, group_cols: Sequence[str], value: str | Column,
                 out: str, times: str | None = None) -> DataFrame:
    """One row per group with ``out`` = element floor((n-1)/2) of the sorted values.

    NULL values are ignored; groups with no non-NULL value are absent. NULL
    group keys form a group of their own. ``times`` names a column that says how
    many values each row stands for (default: one).
    """
    value_col = F.col(value) if isinstance(value, str) else value
    counts = [times] if times else []
    rows = df.select(*group_cols, *counts, value_col.alias("_v")).where(F.col("_v").isNotNull())
    middle = F.floor((F.col("total") - 1) / 2)
    return (value_positions(rows, group_cols, "_v", times)
            .where((F.col("before") <= middle) & (middle < F.col("before") + F.col("rows")))
            .select(*group_cols, F.col("_v").alias(out)))
