"""Full rebuilds of the star schema and marts into a :class:`Warehouse`.

Dimensions are written first and read back, so facts and marts use exactly
the stored dimension rows of the same run (ids shift when input changes, so
mixing runs would mismatch them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.plans import dimensions as D
from starmart.plans import facts as FX
from starmart.plans import marts as M
from starmart.sources.warehouse import Warehouse

DWH_TABLES = [
    "dwh.dim_sucursal", "dwh.dim_cliente", "dwh.dim_producto", "dwh.dim_distribuidor",
    "dwh.dim_fecha", "dwh.fact_ventas", "dwh.fact_stock",
]
DM_TABLES = ["dm.finanzas", "dm.logistica", "dm.marketing"]
RAW_TABLES = ["raw.Maestro", "raw.Ventas", "raw.Stock"]


def stage_star_schema(wh: Warehouse, maestro: DataFrame, ventas: DataFrame,
                      stock: DataFrame) -> dict[str, DataFrame]:
    """Write the five dimensions, then the two facts built from them."""
    t: dict[str, DataFrame] = {}
    t["dwh.dim_sucursal"] = wh.stage("dwh.dim_sucursal", D.dim_sucursal(maestro))
    t["dwh.dim_cliente"] = wh.stage("dwh.dim_cliente", D.dim_cliente(maestro))
    t["dwh.dim_producto"] = wh.stage("dwh.dim_producto", D.dim_producto(stock))
    t["dwh.dim_distribuidor"] = wh.stage(
        "dwh.dim_distribuidor", D.dim_distribuidor(t["dwh.dim_sucursal"]))
    t["dwh.dim_fecha"] = wh.stage("dwh.dim_fecha", D.dim_fecha(ventas, stock))
    t["dwh.fact_ventas"] = wh.stage("dwh.fact_ventas", FX.fact_ventas(
        ventas, t["dwh.dim_sucursal"], t["dwh.dim_cliente"], t["dwh.dim_producto"]))
    t["dwh.fact_stock"] = wh.stage(
        "dwh.fact_stock", FX.fact_stock(stock, t["dwh.dim_sucursal"]))
    return t


def stage_marts(wh: Warehouse, t: dict[str, DataFrame], first=M.WINDOW_FIRST,
                last=M.WINDOW_LAST, week_first: int = M.WEEK_FIRST,
                week_last: int = M.WEEK_LAST) -> dict[str, DataFrame]:
    """Write the finance, logistics and marketing marts from one run's star schema."""
    out: dict[str, DataFrame] = {}
    out["dm.finanzas"] = wh.stage("dm.finanzas", M.dm_finanzas(
        t["dwh.dim_cliente"], t["dwh.dim_distribuidor"]))
    out["dm.logistica"] = wh.stage("dm.logistica", M.dm_logistica(
        t["dwh.fact_stock"], t["dwh.dim_sucursal"], t["dwh.dim_distribuidor"],
        t["dwh.dim_producto"], first, last), sort_by=M.LOGISTICA_ORDER)
    out["dm.marketing"] = wh.stage("dm.marketing", M.dm_marketing(
        t["dwh.fact_ventas"], t["dwh.dim_cliente"], t["dwh.dim_distribuidor"],
        t["dwh.dim_producto"], t["dwh.dim_fecha"], first, last, week_first, week_last),
        sort_by=M.MARKETING_ORDER)
    return out


def _count_sql(items: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
             for name, sql in items]
    return "\nUNION ALL\n".join(parts)


def _dwh_items() -> list[tuple[str, str]]:
    return [("dwh.dim_sucursal", D.DIM_SUCURSAL_SQL), ("dwh.dim_cliente", D.DIM_CLIENTE_SQL),
            ("dwh.dim_producto", D.DIM_PRODUCTO_SQL),
            ("dwh.dim_distribuidor", D.DIM_DISTRIBUIDOR_SQL),
            ("dwh.dim_fecha", D.DIM_FECHA_SQL), ("dwh.fact_ventas", FX.FACT_VENTAS_SQL),
            ("dwh.fact_stock", FX.FACT_STOCK_SQL)]


def _dm_items() -> list[tuple[str, str]]:
    return [("dm.finanzas", M.DM_FINANZAS_SQL), ("dm.logistica", M.DM_LOGISTICA_SQL),
            ("dm.marketing", M.DM_MARKETING_SQL)]


# Reference SQL (DuckDB, feeds registered as views): rows each rebuild writes per table.
BUILD_DWH_SQL = _count_sql(_dwh_items())
BUILD_MARTS_SQL = _count_sql(_dm_items())
BUILD_WAREHOUSE_FROM_RAW_SQL = _count_sql(_dwh_items() + _dm_items())
