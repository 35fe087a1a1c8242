"""Warehouse jobs over a folder of loaded feed tables.

Each job takes a session and the folder holding ``maestro``, ``ventas`` and
``stock`` (and ``landing_files``), replaces its tables in the session's
warehouse and returns the table it built, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import dimensions as D
from starmart.plans import facts as FX
from starmart.plans import marts as M
from starmart.plans.warehouse import DM_TABLES, DWH_TABLES, stage_marts, stage_star_schema
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse


def _feeds(spark: SparkSession, root: str):
    return tables.maestro(spark, root), tables.ventas(spark, root), tables.stock(spark, root)


def build_dim_sucursal(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dwh.dim_sucursal``: one row per master line, numbered by outlet code."""
    wh = Warehouse(spark)
    out = wh.stage("dwh.dim_sucursal", D.dim_sucursal(tables.maestro(spark, root)))
    wh.publish()
    return out


def build_dim_cliente(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dwh.dim_cliente``: one row per master line, numbered by customer code."""
    wh = Warehouse(spark)
    out = wh.stage("dwh.dim_cliente", D.dim_cliente(tables.maestro(spark, root)))
    wh.publish()
    return out


def build_dim_producto(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dwh.dim_producto``: distinct (description, SKU, unit) of the stock feed."""
    wh = Warehouse(spark)
    out = wh.stage("dwh.dim_producto", D.dim_producto(tables.stock(spark, root)))
    wh.publish()
    return out


def build_dim_distribuidor(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dwh.dim_distribuidor`` from this run's outlet dimension."""
    wh = Warehouse(spark)
    suc = wh.stage("dwh.dim_sucursal", D.dim_sucursal(tables.maestro(spark, root)))
    out = wh.stage("dwh.dim_distribuidor", D.dim_distribuidor(suc))
    wh.publish()
    return out


def build_dim_fecha(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dwh.dim_fecha``: every closing date of sales or stock, with its week."""
    wh = Warehouse(spark)
    out = wh.stage("dwh.dim_fecha", D.dim_fecha(tables.ventas(spark, root),
                                                tables.stock(spark, root)))
    wh.publish()
    return out


def build_fact_ventas(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dwh.fact_ventas`` together with the dimensions it was looked up in."""
    maestro, ventas, stock = _feeds(spark, root)
    wh = Warehouse(spark)
    suc = wh.stage("dwh.dim_sucursal", D.dim_sucursal(maestro))
    cli = wh.stage("dwh.dim_cliente", D.dim_cliente(maestro))
    prod = wh.stage("dwh.dim_producto", D.dim_producto(stock))
    out = wh.stage("dwh.fact_ventas", FX.fact_ventas(ventas, suc, cli, prod))
    wh.publish()
    return out


def build_fact_stock(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dwh.fact_stock`` together with the outlet dimension it used."""
    maestro, _, stock = _feeds(spark, root)
    wh = Warehouse(spark)
    suc = wh.stage("dwh.dim_sucursal", D.dim_sucursal(maestro))
    out = wh.stage("dwh.fact_stock", FX.fact_stock(stock, suc))
    wh.publish()
    return out


def build_dwh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the seven star-schema tables, dimensions first; report rows written."""
    wh = Warehouse(spark)
    stage_star_schema(wh, *_feeds(spark, root))
    wh.publish()
    return wh.report(DWH_TABLES)


def build_dm_finanzas(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dm.finanzas`` from this run's customer and distributor dimensions."""
    maestro = tables.maestro(spark, root)
    wh = Warehouse(spark)
    suc = wh.stage("dwh.dim_sucursal", D.dim_sucursal(maestro))
    cli = wh.stage("dwh.dim_cliente", D.dim_cliente(maestro))
    dist = wh.stage("dwh.dim_distribuidor", D.dim_distribuidor(suc))
    out = wh.stage("dm.finanzas", M.dm_finanzas(cli, dist))
    wh.publish()
    return out


def build_dm_logistica(spark: SparkSession, root: str, first=M.WINDOW_FIRST,
                       last=M.WINDOW_LAST) -> DataFrame:
    """Replace ``dm.logistica``: stock counts in the window with product and place."""
    maestro, _, stock = _feeds(spark, root)
    wh = Warehouse(spark)
    suc = wh.stage("dwh.dim_sucursal", D.dim_sucursal(maestro))
    prod = wh.stage("dwh.dim_producto", D.dim_producto(stock))
    dist = wh.stage("dwh.dim_distribuidor", D.dim_distribuidor(suc))
    fst = wh.stage("dwh.fact_stock", FX.fact_stock(stock, suc))
    out = wh.stage("dm.logistica", M.dm_logistica(fst, suc, dist, prod, first, last),
                   sort_by=M.LOGISTICA_ORDER)
    wh.publish()
    return out


def build_dm_marketing(spark: SparkSession, root: str, first=M.WINDOW_FIRST,
                       last=M.WINDOW_LAST, week_first: int = M.WEEK_FIRST,
                       week_last: int = M.WEEK_LAST) -> DataFrame:
    """Replace ``dm.marketing``: weekly revenue and units in the reporting window."""
    maestro, ventas, stock = _feeds(spark, root)
    wh = Warehouse(spark)
    suc = wh.stage("dwh.dim_sucursal", D.dim_sucursal(maestro))
    cli = wh.stage("dwh.dim_cliente", D.dim_cliente(maestro))
    prod = wh.stage("dwh.dim_producto", D.dim_producto(stock))
    dist = wh.stage("dwh.dim_distribuidor", D.dim_distribuidor(suc))
    fecha = wh.stage("dwh.dim_fecha", D.dim_fecha(ventas, stock))
    out = wh.stage("dm.marketing", M.dm_marketing_from_sales(ventas, suc, cli, dist, prod, fecha, first,
                                                            last, week_first, week_last),
                   sort_by=M.MARKETING_ORDER)
    wh.publish()
    return out


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema of one run, then the three marts; report the marts' rows."""
    wh = Warehouse(spark)
    star = stage_star_schema(wh, *_feeds(spark, root))
    stage_marts(wh, star)
    wh.publish()
    return wh.report(DM_TABLES)


def build_warehouse_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the seven star-schema tables and three marts, publishing all ten together."""
    wh = Warehouse(spark)
    star = stage_star_schema(wh, *_feeds(spark, root))
    stage_marts(wh, star)
    wh.publish()
    return wh.report(DWH_TABLES + DM_TABLES)
