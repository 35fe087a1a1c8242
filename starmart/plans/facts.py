"""The sales and stock facts.

Lookups are left joins on natural keys, so unknown keys stay with NULL ids.
Repeated keys in a dimension multiply fact rows (a sale matching S outlets, C
customer rows and P product rows yields max(S,1)*max(C,1)*max(P,1) rows);
the builders keep that on purpose so that every table agrees with the marts
built from it. Pass a master feed with unique outlet and customer keys (see
``maestro_latest_snapshot``) to avoid it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import block_positions
from starmart.schemas import FACT_STOCK_COLUMNS, FACT_VENTAS_COLUMNS


def fact_ventas_rows(ventas: DataFrame, dim_sucursal: DataFrame, dim_cliente: DataFrame,
                     dim_producto: DataFrame) -> DataFrame:
    """The sales fact's rows before numbering, with the raw customer and SKU kept.

    ``sku`` and ``distribuidor`` come from the matched product and customer
    rows, so a SKU never counted in stock becomes NULL. Reports that do not
    need ``venta_id`` use these rows directly and skip the numbering pass.
    """
    v = ventas.select(
        F.col("sucursal").alias("_suc"), F.col("cliente").alias("_cli"),
        F.col("fecha_cierre"), F.col("sku").alias("_sku"), "condicion_venta",
        "venta_unidades", "venta_importe",
    )
    suc = dim_sucursal.select(F.col("sucursal").alias("_s_key"), "sucursal_id")
    cli = dim_cliente.select(F.col("cliente").alias("_c_key"), "cliente_id", "distribuidor")
    prod = dim_producto.select(F.col("sku").alias("_p_key")).where(F.col("_p_key").isNotNull())
    joined = (
        v.join(suc, F.col("_suc") == F.col("_s_key"), "left")
        .join(cli, F.col("_cli") == F.col("_c_key"), "left")
        .join(prod, F.col("_sku") == F.col("_p_key"), "left")
        .select(
            "_cli", "_sku", "sucursal_id", "cliente_id", "fecha_cierre",
            F.col("_p_key").alias("sku"), "condicion_venta", "venta_unidades",
            "venta_importe", "distribuidor",
        )
    )
    return joined


def fact_ventas(ventas: DataFrame, dim_sucursal: DataFrame, dim_cliente: DataFrame,
                dim_producto: DataFrame) -> DataFrame:
    """Every sales line with outlet, customer and product looked up, each copy numbered.

    ``venta_id`` numbers all rows 1..N by the raw date, customer and SKU, then
    the output columns, so ids are repeatable for the same input.

    Only the sales lines are sorted, not their copies. Lines of one date,
    customer, SKU and outlet have the same matches, so the place of each copy
    among them follows from the places of its line, outlet row and customer row.
    The outlet and customer rows of one code need consecutive ids that rise with
    the code, as ``dim_sucursal`` and ``dim_cliente`` number them.
    """
    suc = dim_sucursal.where("sucursal IS NOT NULL").groupBy(F.col("sucursal").alias("_suc")).agg(
        F.min("sucursal_id").alias("_first_outlet"), F.count(F.lit(1)).alias("_outlets"))
    cli = dim_cliente.where("cliente IS NOT NULL").groupBy(F.col("cliente").alias("_cli")).agg(
        F.min("cliente_id").alias("_first_customer"), F.count(F.lit(1)).alias("_customers"))
    prod = dim_producto.where("sku IS NOT NULL").groupBy(F.col("sku").alias("_sku")).agg(
        F.count(F.lit(1)).alias("_products"))
    outlets, customers, products = (F.coalesce(c, F.lit(1)) for c in ("_outlets", "_customers", "_products"))
    lines = (ventas.select(F.col("sucursal").alias("_suc"), F.col("cliente").alias("_cli"), F.col("sku").alias("_sku"),
                           "fecha_cierre", "condicion_venta", "venta_unidades", "venta_importe")
             .join(suc, "_suc", "left").join(cli.drop("_first_customer"), "_cli", "left").join(prod, "_sku", "left")
             .withColumn("_copies", outlets * customers * products).drop("_suc", "_customers"))
    # Dates are bounded by the calendar, and (date, customer) groups by one customer's lines of a day.
    # Lines without a customer have no such bound, so they are also told apart by SKU and outlet.
    unknown = F.col("_cli").isNull()
    split = lines.withColumns({"_sku_of_unknown": F.when(unknown, F.col("_sku")),
                               "_outlet_of_unknown": F.when(unknown, F.col("_first_outlet"))})
    placed = block_positions(split, ["fecha_cierre", "_cli", "_sku_of_unknown", "_outlet_of_unknown"],
                             ["_sku", "_first_outlet"], ["condicion_venta", "venta_unidades", "venta_importe"], "_copies")
    matches = dim_cliente.select(F.col("cliente").alias("_cli"), "cliente_id", "distribuidor").join(cli, "_cli")
    # One row for each matching customer row, then one for each pair of outlet row and product row.
    pairs = F.explode(F.sequence(F.lit(0).cast("long"), outlets * products - 1))
    copies = placed.join(matches, "_cli", "left").select("*", pairs.alias("_pair"))
    outlet = F.expr("_pair div coalesce(_products, 1)")
    customer = F.coalesce(F.col("cliente_id") - F.col("_first_customer"), F.lit(0))
    line = (outlet * customers + customer) * F.col("block_size") + F.col("place")
    return copies.withColumns({
        "venta_id": F.col("rows_before") + line * products + F.col("_pair") % products + 1,
        "sku": F.when(F.col("_products").isNotNull(), F.col("_sku")),
        "sucursal_id": F.col("_first_outlet") + outlet}).select(*FACT_VENTAS_COLUMNS)


def fact_stock(stock: DataFrame, dim_sucursal: DataFrame) -> DataFrame:
    """Every stock count with its outlet id looked up; the count's own values kept."""
    suc = dim_sucursal.select(F.col("sucursal").alias("_s_key"), "sucursal_id")
    joined = stock.join(suc, stock["sucursal"] == F.col("_s_key"), "left")
    return joined.select(*FACT_STOCK_COLUMNS)


# Reference SQL (DuckDB, feeds registered as views) for the two facts.
FACT_VENTAS_SQL = """
WITH suc AS (SELECT sucursal, row_number() OVER (ORDER BY sucursal NULLS FIRST,
               provincia NULLS FIRST, ciudad NULLS FIRST, tipo_negocio NULLS FIRST,
               distribuidor NULLS FIRST, coordenada_latitud NULLS FIRST,
               coordenada_longitud NULLS FIRST) AS sucursal_id FROM maestro),
cli AS (SELECT cliente, distribuidor, row_number() OVER (ORDER BY cliente NULLS FIRST,
               nombre_cliente NULLS FIRST, razon_social NULLS FIRST, cuit NULLS FIRST,
               telefono NULLS FIRST, provincia NULLS FIRST, ciudad NULLS FIRST,
               dia_visita NULLS FIRST, fecha_alta NULLS FIRST, fecha_baja NULLS FIRST,
               deuda_vencida NULLS FIRST, distribuidor NULLS FIRST) AS cliente_id FROM maestro),
prod AS (SELECT sku FROM (SELECT DISTINCT producto, sku, unidad FROM stock)),
j AS (
  SELECT v.fecha_cierre, v.cliente AS raw_cliente, v.sku AS raw_sku,
         s.sucursal_id, c.cliente_id, p.sku, v.condicion_venta, v.venta_unidades,
         v.venta_importe, c.distribuidor
  FROM ventas v
  LEFT JOIN suc s ON v.sucursal = s.sucursal
  LEFT JOIN cli c ON v.cliente = c.cliente
  LEFT JOIN prod p ON v.sku = p.sku
)
SELECT CAST(row_number() OVER (ORDER BY fecha_cierre NULLS FIRST, raw_cliente NULLS FIRST,
         raw_sku NULLS FIRST, sucursal_id NULLS FIRST, cliente_id NULLS FIRST, sku NULLS FIRST,
         condicion_venta NULLS FIRST, venta_unidades NULLS FIRST, venta_importe NULLS FIRST,
         distribuidor NULLS FIRST) AS BIGINT) AS venta_id,
       CAST(sucursal_id AS BIGINT) AS sucursal_id, CAST(cliente_id AS BIGINT) AS cliente_id,
       fecha_cierre, sku, condicion_venta, venta_unidades, venta_importe, distribuidor
FROM j
"""

FACT_STOCK_SQL = """
WITH suc AS (SELECT sucursal, row_number() OVER (ORDER BY sucursal NULLS FIRST,
               provincia NULLS FIRST, ciudad NULLS FIRST, tipo_negocio NULLS FIRST,
               distribuidor NULLS FIRST, coordenada_latitud NULLS FIRST,
               coordenada_longitud NULLS FIRST) AS sucursal_id FROM maestro)
SELECT CAST(s.sucursal_id AS BIGINT) AS sucursal_id, st.fecha_cierre, st.sku, st.stock,
       st.distribuidor
FROM stock st LEFT JOIN suc s ON st.sucursal = s.sucursal
"""
