"""Reading the loaded feed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def maestro(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "maestro")


def ventas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ventas")


def stock(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files")
