"""The five star-schema dimensions, built from the raw feeds.

Each builder is a pure ``DataFrame -> DataFrame`` function. The outlet and
customer dimensions are deliberately *not* deduplicated: one row per master
line, so an outlet sent in several files has several ids. That keeps the
warehouse's historic figures; ``maestro_latest_snapshot`` is the way to get
one row per outlet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import iso_week, week_start
from starmart.operators.keys import dense_row_ids
from starmart.schemas import (
    DIM_CLIENTE_COLUMNS,
    DIM_DISTRIBUIDOR_COLUMNS,
    DIM_FECHA_COLUMNS,
    DIM_PRODUCTO_COLUMNS,
    DIM_SUCURSAL_COLUMNS,
)


def dim_sucursal(maestro: DataFrame) -> DataFrame:
    """Outlet attributes, one row per master line, numbered by outlet code.

    Ties on ``sucursal`` are broken by the remaining output columns, NULLs
    first, so rows still tied are identical and ids are repeatable.
    """
    attrs = DIM_SUCURSAL_COLUMNS[1:]
    rows = maestro.select(*attrs)
    return dense_row_ids(rows, attrs, "sucursal_id").select(*DIM_SUCURSAL_COLUMNS)


def dim_cliente(maestro: DataFrame) -> DataFrame:
    """Customer attributes and overdue debt, one row per master line, numbered by customer."""
    attrs = DIM_CLIENTE_COLUMNS[1:]
    rows = maestro.select(*attrs)
    return dense_row_ids(rows, attrs, "cliente_id").select(*DIM_CLIENTE_COLUMNS)


def dim_producto(stock: DataFrame) -> DataFrame:
    """Distinct (description, SKU, unit) triples seen in the stock feed.

    Text is compared exactly, so spelling variants are separate rows and a SKU
    can appear more than once.
    """
    return stock.select(*DIM_PRODUCTO_COLUMNS).distinct()


def dim_distribuidor(sucursales: DataFrame) -> DataFrame:
    """One row per distributor code (NULL included) with a representative place.

    The province and city come together from the smallest
    ``(provincia IS NULL, provincia, ciudad IS NULL, ciudad)`` of the group, so
    non-NULL values win and the pair is a real one. ``min`` of a struct is a
    partial aggregate: a hot distributor is combined map-side.
    """
    pick = F.min(F.struct(
        F.col("provincia").isNull().alias("pn"), F.col("provincia").alias("p"),
        F.col("ciudad").isNull().alias("cn"), F.col("ciudad").alias("c"),
    )).alias("pick")
    grouped = sucursales.groupBy("distribuidor").agg(pick)
    return grouped.select(
        "distribuidor",
        F.col("pick.p").alias("provincia"),
        F.col("pick.c").alias("ciudad"),
        F.col("distribuidor").alias("filtro_distribuidor"),
        F.col("pick.p").alias("filtro_provincia"),
    ).select(*DIM_DISTRIBUIDOR_COLUMNS)


def dim_fecha(ventas: DataFrame, stock: DataFrame) -> DataFrame:
    """Every closing date seen in sales or stock, with ISO week and week start.

    Each side is reduced to its distinct dates before the union, so the shuffle
    carries at most one row per date and input partition.
    """
    dates = (ventas.select("fecha_cierre").distinct()
             .unionByName(stock.select("fecha_cierre").distinct())
             .distinct())
    return dates.select(
        "fecha_cierre",
        iso_week(F.col("fecha_cierre")).alias("semana"),
        week_start(F.col("fecha_cierre")).alias("semana_inicio"),
    ).select(*DIM_FECHA_COLUMNS)


# Reference SQL (DuckDB, feeds registered as views) stating what each dimension holds.
_SUCURSAL_ORDER = ", ".join(f"{c} NULLS FIRST" for c in DIM_SUCURSAL_COLUMNS[1:])
DIM_SUCURSAL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_SUCURSAL_ORDER}) AS BIGINT) AS sucursal_id,
       {", ".join(DIM_SUCURSAL_COLUMNS[1:])}
FROM maestro
"""

_CLIENTE_ORDER = ", ".join(f"{c} NULLS FIRST" for c in DIM_CLIENTE_COLUMNS[1:])
DIM_CLIENTE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_CLIENTE_ORDER}) AS BIGINT) AS cliente_id,
       {", ".join(DIM_CLIENTE_COLUMNS[1:])}
FROM maestro
"""

DIM_PRODUCTO_SQL = "SELECT DISTINCT producto, sku, unidad FROM stock"

DIM_DISTRIBUIDOR_SQL = """
SELECT distribuidor, pick.p AS provincia, pick.c AS ciudad,
       distribuidor AS filtro_distribuidor, pick.p AS filtro_provincia
FROM (
  SELECT distribuidor,
         min({'pn': provincia IS NULL, 'p': provincia, 'cn': ciudad IS NULL, 'c': ciudad}) AS pick
  FROM maestro GROUP BY distribuidor
)
"""

DIM_FECHA_SQL = """
SELECT fecha_cierre, CAST(weekofyear(fecha_cierre) AS BIGINT) AS semana,
       CAST(date_trunc('week', fecha_cierre) AS DATE) AS semana_inicio
FROM (SELECT fecha_cierre FROM ventas UNION SELECT fecha_cierre FROM stock)
"""
