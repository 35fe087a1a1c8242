"""Quality report jobs: read the feed tables under ``root`` and return the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import quality as Q
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse
from starmart.sources.warehouse import Warehouse


def key_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys matching several dimension rows."""
    return Q.key_multiplicity(tables.maestro(spark, root), tables.stock(spark, root), tables.ventas(spark, root))


def unmatched_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows with NULL or unknown keys per feed and reason."""
    return Q.unmatched_keys(tables.ventas(spark, root), tables.stock(spark, root), tables.maestro(spark, root))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """How late sales and stock lines arrive."""
    return Q.late_rows_report(tables.ventas(spark, root), tables.stock(spark, root))


def missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Business days and Sundays without a file, per depot."""
    return Q.missing_files(tables.ventas(spark, root), tables.stock(spark, root))


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest file and closing date per feed, distributor and depot."""
    return Q.data_freshness(tables.maestro(spark, root), tables.ventas(spark, root), tables.stock(spark, root))


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Marketing-mart revenue against raw revenue per week."""
    return Q.mart_reconciliation(tables.ventas(spark, root), tables.maestro(spark, root), tables.stock(spark, root))



def quarantine_unmatched_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write ``clean.ventas_matched`` and ``clean.ventas_unmatched``; return the set-aside rows."""
    clean, bad = Q.split_unmatched_sales(tables.ventas(spark, root), tables.maestro(spark, root),
                                         tables.stock(spark, root))
    wh = Warehouse(spark)
    wh.stage("clean.ventas_matched", clean)
    out = wh.stage("clean.ventas_unmatched", bad)
    wh.publish()
    return out
