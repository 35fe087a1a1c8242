"""Master report jobs: read the feed tables under ``root`` and return the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import master as MS
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse


def debt_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Overdue debt by distributor and official province."""
    return MS.debt_exposure(tables.maestro(spark, root))


def cuit_check(spark: SparkSession, root: str) -> DataFrame:
    """Format and check digit of every tax id."""
    return MS.cuit_check(tables.maestro(spark, root))


def geo_check(spark: SparkSession, root: str) -> DataFrame:
    """Classify outlet coordinates."""
    return MS.geo_check(tables.maestro(spark, root))


def outlet_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Outlet codes linked to several customers or distributors."""
    return MS.outlet_code_collisions(tables.maestro(spark, root))


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Write ``clean.maestro_history``: validity intervals of outlet master data."""
    wh = Warehouse(spark)
    out = wh.stage("clean.maestro_history", MS.customer_history_scd2(tables.maestro(spark, root)))
    wh.publish()
    return out


def debt_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly overdue debt per distributor from the master history."""
    return MS.debt_trend_weekly(tables.maestro(spark, root))


def sales_point_in_time_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Write ``clean.ventas_enriched``: sales with master data as of the sale date."""
    wh = Warehouse(spark)
    out = wh.stage("clean.ventas_enriched", MS.sales_point_in_time_enrich(tables.ventas(spark, root), tables.maestro(spark, root)))
    wh.publish()
    return out


def customer_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Group customer codes of one firm through shared tax ids or phones."""
    return MS.customer_entity_resolution(tables.maestro(spark, root))

Warehouse


def debt_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Master lines whose overdue debt crosses the default limit."""
    return MS.debt_alerts(tables.maestro(spark, root))


def debt_aging(spark: SparkSession, root: str) -> DataFrame:
    """How long each outlet has been in debt without a break."""
    return MS.debt_aging(tables.maestro(spark, root))


def firm_debt_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Overdue debt per firm across its customer codes and distributors."""
    return MS.firm_debt_exposure(tables.maestro(spark, root))
