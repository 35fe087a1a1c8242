"""The warehouse's building blocks, each run on its own over the feed tables.

Each job applies one operator of the star-schema build (a scan, a projection,
a filter, a lookup, a grouping, a numbering, a set operation or a date
function) to the given tables and returns its result, so that every step can
be inspected, timed and tested separately from the full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_lit, iso_week, week_start
from starmart.plans import dimensions as D
from starmart.plans import facts as FX
from starmart.plans import marts as M
from starmart.schemas import FEEDS, MAESTRO, STOCK, VENTAS
from starmart.sources import landing as L
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landing files whose path contains a feed marker, at any depth and extension.

    A batch without any such file is an error.
    """
    lf = tables.landing_files(spark, root)
    parts = [L.select_feed_files(lf, f).select(F.lit(f.name).alias("feed"), "ruta",
                                               F.octet_length("contenido").alias("n_bytes"))
             for f in FEEDS.values()]
    found = parts[0].unionByName(parts[1]).unionByName(parts[2])
    if found.isEmpty():
        raise L.LandingError("no landing file belongs to a feed")
    return found


def landing_glob_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landing files in the listed distributors' feed folders named '<Prefix>*.csv'."""
    lf = tables.landing_files(spark, root)
    parts = [L.select_feed_files(lf, f, strict=True).select(
        F.lit(f.name).alias("feed"), "ruta", F.octet_length("contenido").alias("n_bytes"))
        for f in FEEDS.values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _checked_lines(spark: SparkSession, root: str, strict: bool) -> DataFrame:
    lines = L.feed_lines(L.select_feed_files(tables.landing_files(spark, root), VENTAS, strict),
                         VENTAS)
    return lines.select(*VENTAS.column_names, "archivo", "record_no",
                        L.line_problem(strict).alias("problem"))


def csv_jagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines under the combined loader's rules, short lines padded with NULL.

    ``problem`` names the rule a line breaks (the load would fail on it).
    """
    return _checked_lines(spark, root, strict=False)


def csv_strict_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines under the per-feed loader's rules, where short lines break a rule."""
    return _checked_lines(spark, root, strict=True)


def full_refresh_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``raw.Ventas`` in full with the loaded sales rows; return the new table."""
    wh = Warehouse(spark)
    out = wh.stage("raw.Ventas", tables.ventas(spark, root))
    wh.publish()
    return out


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Replace the three raw tables from the loaded feeds and report rows written to each."""
    wh = Warehouse(spark)
    for feed in (MAESTRO, VENTAS, STOCK):
        wh.stage(f"raw.{feed.table}", tables.read_table(spark, root, feed.name))
    wh.publish()
    return wh.report()


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Materialise a derived table (the date dimension) as a new version; return it."""
    wh = Warehouse(spark)
    out = wh.stage("dwh.dim_fecha", D.dim_fecha(tables.ventas(spark, root),
                                               tables.stock(spark, root)))
    wh.publish()
    return out


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read a table built earlier by its qualified name through the catalog."""
    replace_table(spark, root)
    return spark.table("dwh.dim_fecha")


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Select, order and rename customer columns; one input feeds two outputs."""
    cli = tables.maestro(spark, root)
    return cli.select("ciudad", "cuit", "deuda_vencida", "distribuidor",
                      F.col("distribuidor").alias("filtro_distribuidor"),
                      F.col("provincia").alias("filtro_provincia"), "nombre_cliente",
                      "provincia", "telefono")


def date_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Stock counts with closing date inside the default reporting window (NULL dates drop)."""
    return tables.stock(spark, root).where(
        F.col("fecha_cierre").between(date_lit(M.WINDOW_FIRST), date_lit(M.WINDOW_LAST)))


def week_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Sales in the reporting dates whose ISO week is in the reporting weeks."""
    v = tables.ventas(spark, root)
    fecha = D.dim_fecha(v, tables.stock(spark, root))
    # One row per calendar date: bounded, so it is broadcast without a check.
    return (v.where(F.col("fecha_cierre").between(date_lit(M.WINDOW_FIRST), date_lit(M.WINDOW_LAST)))
            .join(F.broadcast(fecha.where(F.col("semana").between(M.WEEK_FIRST, M.WEEK_LAST))),
                  "fecha_cierre"))


def left_lookup_chain(spark: SparkSession, root: str) -> DataFrame:
    """Sales with outlet, customer and product looked up by left joins (before numbering)."""
    maestro, stock = tables.maestro(spark, root), tables.stock(spark, root)
    return FX.fact_ventas_rows(tables.ventas(spark, root), D.dim_sucursal(maestro),
                               D.dim_cliente(maestro), D.dim_producto(stock)).drop("_cli", "_sku")


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Stock counts inner-joined to outlet, distributor and product rows (no window filter)."""
    maestro, stock = tables.maestro(spark, root), tables.stock(spark, root)
    suc = D.dim_sucursal(maestro)
    return M.dm_logistica(FX.fact_stock(stock, suc), suc, D.dim_distribuidor(suc),
                          D.dim_producto(stock), first=None, last=None)


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Set union of sales and stock closing dates; a NULL date is kept once."""
    return (tables.ventas(spark, root).select("fecha_cierre")
            .unionByName(tables.stock(spark, root).select("fecha_cierre")).distinct())


def iso_week_of_dates(spark: SparkSession, root: str) -> DataFrame:
    """ISO week number of every distinct sales date."""
    d = tables.ventas(spark, root).select("fecha_cierre").distinct()
    return d.select("fecha_cierre", iso_week(F.col("fecha_cierre")).alias("semana"))


def week_start_of_dates(spark: SparkSession, root: str) -> DataFrame:
    """Monday on or before every distinct sales date."""
    d = tables.ventas(spark, root).select("fecha_cierre").distinct()
    return d.select("fecha_cierre", week_start(F.col("fecha_cierre")).alias("semana_inicio"))


# Reference SQL (DuckDB, feeds registered as views).
DATE_RANGE_FILTER_SQL = """
SELECT * FROM stock WHERE fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17'
"""

UNION_DISTINCT_SQL = "SELECT fecha_cierre FROM ventas UNION SELECT fecha_cierre FROM stock"

ISO_WEEK_SQL = """
SELECT DISTINCT fecha_cierre, CAST(weekofyear(fecha_cierre) AS BIGINT) AS semana FROM ventas
"""

WEEK_START_SQL = """
SELECT DISTINCT fecha_cierre, CAST(date_trunc('week', fecha_cierre) AS DATE) AS semana_inicio
FROM ventas
"""

PROJECT_ALIAS_SQL = """
SELECT ciudad, cuit, deuda_vencida, distribuidor, distribuidor AS filtro_distribuidor,
       provincia AS filtro_provincia, nombre_cliente, provincia, telefono
FROM maestro
"""
