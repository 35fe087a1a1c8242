"""The three reporting marts read by the finance, logistics and marketing dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_lit
from starmart.schemas import FINANZAS_COLUMNS, LOGISTICA_COLUMNS, MARKETING_COLUMNS

# Default reporting window of the logistics and marketing marts.
WINDOW_FIRST = dt.date(2025, 8, 24)
WINDOW_LAST = dt.date(2025, 11, 17)
# Default ISO weeks of the marketing mart.
WEEK_FIRST = 35
WEEK_LAST = 46


def dm_finanzas(dim_cliente: DataFrame, dim_distribuidor: DataFrame) -> DataFrame:
    """Overdue debt and contact details for every customer row with a distributor.

    Province and city are the customer's; rows are not deduplicated, and zero
    or negative debts and closed accounts stay.
    """
    dist = dim_distribuidor.select("distribuidor", "filtro_distribuidor")
    joined = dim_cliente.join(dist, "distribuidor", "inner")
    return joined.select(
        "ciudad", "cliente_id", "cuit", "deuda_vencida", "distribuidor", "filtro_distribuidor",
        F.col("provincia").alias("filtro_provincia"), "nombre_cliente", "provincia", "telefono",
    ).select(*FINANZAS_COLUMNS)


def dm_logistica(fact_stock: DataFrame, dim_sucursal: DataFrame, dim_distribuidor: DataFrame,
                 dim_producto: DataFrame, first=WINDOW_FIRST, last=WINDOW_LAST) -> DataFrame:
    """Stock counts in the window with product description and outlet location.

    Inner joins drop unknown outlets, distributors and SKUs; a count matching P
    product rows appears P times. The date filter is applied to the stored fact
    before any join, so it reaches the Parquet scan; with no dates, every count
    is joined.
    """
    facts = fact_stock
    if first is not None and last is not None:
        facts = facts.where(F.col("fecha_cierre").between(date_lit(first), date_lit(last)))
    suc = dim_sucursal.select("sucursal_id", "provincia", "ciudad")
    dist = (
        dim_distribuidor.select("distribuidor", "filtro_distribuidor", "filtro_provincia"))
    prod = dim_producto.select("sku", "producto", "unidad")
    joined = (facts.join(suc, "sucursal_id", "inner")
              .join(dist, "distribuidor", "inner")
              .join(prod, "sku", "inner"))
    return joined.select(*LOGISTICA_COLUMNS)


def dm_marketing(fact_ventas: DataFrame, dim_cliente: DataFrame, dim_distribuidor: DataFrame,
                 dim_producto: DataFrame, dim_fecha: DataFrame, first=WINDOW_FIRST,
                 last=WINDOW_LAST, week_first: int = WEEK_FIRST,
                 week_last: int = WEEK_LAST) -> DataFrame:
    """Weekly revenue and units by product name, customer place and distributor.

    Facts are first summed per join key (customer row, distributor, SKU, date):
    sums are linear, and a pre-summed row multiplied by the product join gives
    the same totals as multiplying each line. The joins then see one row per
    key instead of one per sales line.
    """
    facts = (fact_ventas
             .where(F.col("fecha_cierre").between(date_lit(first), date_lit(last)))
             .groupBy("cliente_id", "distribuidor", "sku", "fecha_cierre")
             .agg(F.sum("venta_importe").alias("_imp"), F.sum("venta_unidades").alias("_uni")))
    cli = dim_cliente.select("cliente_id", "provincia", "ciudad")
    return _weekly_totals(facts.join(cli, "cliente_id"), dim_distribuidor, dim_producto, dim_fecha,
                          week_first, week_last)


def dm_marketing_from_sales(ventas: DataFrame, dim_sucursal: DataFrame, dim_cliente: DataFrame,
                            dim_distribuidor: DataFrame, dim_producto: DataFrame, dim_fecha: DataFrame,
                            first=WINDOW_FIRST, last=WINDOW_LAST, week_first: int = WEEK_FIRST,
                            week_last: int = WEEK_LAST) -> DataFrame:
    """The marketing mart straight from the sales lines, equal to ``dm_marketing`` over their fact.

    The fact repeats a sale for every matching outlet, customer and product
    row. Here sales are summed first, and the sums are multiplied by the number
    of matching rows, so the repeated lines never exist.
    """
    sums = (ventas
            .where(F.col("fecha_cierre").between(date_lit(first), date_lit(last)))
            .groupBy("sucursal", "cliente", "sku", "fecha_cierre")
            .agg(F.sum("venta_importe").alias("_imp"), F.sum("venta_unidades").alias("_uni")))
    outlets = dim_sucursal.groupBy("sucursal").agg(F.count(F.lit(1)).alias("_outlets"))
    customers = dim_cliente.groupBy("cliente", "provincia", "ciudad", "distribuidor").agg(
        F.count(F.lit(1)).alias("_customers"))
    products = dim_producto.groupBy("sku").agg(F.count(F.lit(1)).alias("_products"))
    copies = F.coalesce("_outlets", F.lit(1)) * F.col("_customers") * F.col("_products")
    facts = (sums.join(products, "sku").join(outlets, "sucursal", "left").join(customers, "cliente")
             .withColumn("_imp", F.col("_imp") * copies).withColumn("_uni", F.col("_uni") * copies))
    return _weekly_totals(facts, dim_distribuidor, dim_producto, dim_fecha, week_first, week_last)


def _weekly_totals(facts: DataFrame, dim_distribuidor: DataFrame, dim_producto: DataFrame,
                   dim_fecha: DataFrame, week_first: int, week_last: int) -> DataFrame:
    """Sum facts with a customer's place by week, distributor and product name."""
    dist = (
        dim_distribuidor.select("distribuidor", "filtro_distribuidor", "filtro_provincia"))
    prod = dim_producto.select("sku", "producto")
    fechas = (
        dim_fecha.where(F.col("semana").between(week_first, week_last))
        .select("fecha_cierre", "semana", "semana_inicio"))
    joined = (facts.join(fechas, "fecha_cierre", "inner")
              .join(dist, "distribuidor", "inner")
              .join(prod, "sku", "inner"))
    keys = ["ciudad", "provincia", "distribuidor", "filtro_distribuidor", "filtro_provincia",
            "producto", "semana", "semana_inicio"]
    summed = joined.groupBy(*keys).agg(
        F.sum("_imp").cast("decimal(28,2)").alias("monto_total"),
        F.sum("_uni").cast("long").alias("venta_unidades_total"),
    )
    return summed.select(*MARKETING_COLUMNS)


LOGISTICA_ORDER = ["fecha_cierre", "distribuidor", "producto"]
MARKETING_ORDER = ["semana_inicio", "distribuidor", "producto"]


# Reference SQL (DuckDB, feeds registered as views) for the three marts with
# their default parameters. The dimensions are restated inline.
_DIMS_SQL = """
WITH suc AS (SELECT *, row_number() OVER (ORDER BY sucursal NULLS FIRST,
               provincia NULLS FIRST, ciudad NULLS FIRST, tipo_negocio NULLS FIRST,
               distribuidor NULLS FIRST, coordenada_latitud NULLS FIRST,
               coordenada_longitud NULLS FIRST) AS sucursal_id FROM maestro),
cli AS (SELECT *, row_number() OVER (ORDER BY cliente NULLS FIRST,
               nombre_cliente NULLS FIRST, razon_social NULLS FIRST, cuit NULLS FIRST,
               telefono NULLS FIRST, provincia NULLS FIRST, ciudad NULLS FIRST,
               dia_visita NULLS FIRST, fecha_alta NULLS FIRST, fecha_baja NULLS FIRST,
               deuda_vencida NULLS FIRST, distribuidor NULLS FIRST) AS cliente_id FROM maestro),
prod AS (SELECT DISTINCT producto, sku, unidad FROM stock),
dist AS (
  SELECT distribuidor, pick.p AS provincia, pick.c AS ciudad,
         distribuidor AS filtro_distribuidor, pick.p AS filtro_provincia
  FROM (SELECT distribuidor,
               min({'pn': provincia IS NULL, 'p': provincia, 'cn': ciudad IS NULL, 'c': ciudad}) AS pick
        FROM maestro GROUP BY distribuidor)),
fecha AS (
  SELECT fecha_cierre, CAST(weekofyear(fecha_cierre) AS BIGINT) AS semana,
         CAST(date_trunc('week', fecha_cierre) AS DATE) AS semana_inicio
  FROM (SELECT fecha_cierre FROM ventas UNION SELECT fecha_cierre FROM stock))
"""

DM_FINANZAS_SQL = _DIMS_SQL + """
SELECT c.ciudad, CAST(c.cliente_id AS BIGINT) AS cliente_id, c.cuit, c.deuda_vencida,
       c.distribuidor, d.filtro_distribuidor, c.provincia AS filtro_provincia,
       c.nombre_cliente, c.provincia, c.telefono
FROM cli c JOIN dist d ON c.distribuidor = d.distribuidor
"""

DM_LOGISTICA_SQL = _DIMS_SQL + """
, fst AS (SELECT s.sucursal_id, st.fecha_cierre, st.sku, st.stock, st.distribuidor
          FROM stock st LEFT JOIN suc s ON st.sucursal = s.sucursal)
SELECT s.ciudad, f.distribuidor, f.fecha_cierre, d.filtro_distribuidor, d.filtro_provincia,
       p.producto, s.provincia, f.sku, f.stock, p.unidad
FROM fst f
JOIN suc s ON f.sucursal_id = s.sucursal_id
JOIN dist d ON f.distribuidor = d.distribuidor
JOIN prod p ON f.sku = p.sku
WHERE f.fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17'
"""

DM_MARKETING_SQL = _DIMS_SQL + """
, fv AS (
  SELECT v.fecha_cierre, c.cliente_id, p.sku, v.venta_unidades, v.venta_importe, c.distribuidor
  FROM ventas v
  LEFT JOIN suc s ON v.sucursal = s.sucursal
  LEFT JOIN cli c ON v.cliente = c.cliente
  LEFT JOIN (SELECT sku FROM prod) p ON v.sku = p.sku)
SELECT c.ciudad, f.distribuidor, d.filtro_distribuidor, d.filtro_provincia,
       CAST(sum(f.venta_importe) AS DECIMAL(28,2)) AS monto_total, p.producto, c.provincia,
       fe.semana, fe.semana_inicio, CAST(sum(f.venta_unidades) AS BIGINT) AS venta_unidades_total
FROM fv f
JOIN cli c ON f.cliente_id = c.cliente_id
JOIN dist d ON f.distribuidor = d.distribuidor
JOIN prod p ON f.sku = p.sku
JOIN fecha fe ON f.fecha_cierre = fe.fecha_cierre
WHERE f.fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17'
  AND fe.semana BETWEEN 35 AND 46
GROUP BY c.ciudad, c.provincia, f.distribuidor, d.filtro_distribuidor, d.filtro_provincia,
         p.producto, fe.semana, fe.semana_inicio
"""
