"""Data-quality reports on the feeds and on what the star schema does to them.

Repeated natural keys multiply sales in the star schema, unknown keys silently
drop them from the marts, and late or missing files distort weekly figures.
These reports measure each effect so that the warehouse's numbers can be
explained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import date_lit, iso_week
from starmart.functions.paths import depot_from_path, distributor_from_path, file_date_from_path
from starmart.plans import dimensions as D
from starmart.plans import marts as M
from starmart.schemas import MAESTRO, STOCK, VENTAS


def key_multiplicity(maestro: DataFrame, stock: DataFrame, ventas: DataFrame) -> DataFrame:
    """Natural keys matching two or more dimension rows, and the sales lines they multiply."""
    def repeated(df: DataFrame, col: str, key_type: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(col)
                .agg(F.count(F.lit(1)).alias("dim_rows")).where(F.col("dim_rows") >= 2)
                .select(F.lit(key_type).alias("key_type"),
                        F.col(col).cast("string").alias("key_value"), "dim_rows"))

    def sales(col: str, key_type: str) -> DataFrame:
        return (ventas.where(F.col(col).isNotNull()).groupBy(col)
                .agg(F.count(F.lit(1)).alias("sales_lines"))
                .select(F.lit(key_type).alias("key_type"),
                        F.col(col).cast("string").alias("key_value"), "sales_lines"))

    dims = (repeated(maestro, "sucursal", "sucursal")
            .unionByName(repeated(maestro, "cliente", "cliente"))
            .unionByName(repeated(D.dim_producto(stock), "sku", "sku")))
    lines = (sales("sucursal", "sucursal").unionByName(sales("cliente", "cliente"))
             .unionByName(sales("sku", "sku")))
    j = dims.join(lines, ["key_type", "key_value"], "left")
    return j.select("key_type", "key_value", "dim_rows",
                    F.coalesce(F.col("sales_lines"), F.lit(0)).cast("long").alias("sales_lines"))


_REASON_SCHEMA = T.StructType([T.StructField("feed", T.StringType()),
                               T.StructField("reason", T.StringType())])
VENTAS_REASONS = ["sucursal_null", "sucursal_unknown", "cliente_null", "cliente_unknown",
                  "sku_null", "sku_unknown"]
STOCK_REASONS = ["sucursal_null", "sucursal_unknown", "sku_null", "distribuidor_null",
                 "distribuidor_unknown"]


def _key_counts(df: DataFrame, col: str, known: DataFrame) -> DataFrame:
    """Rows per value of ``col`` with a flag for values present in ``known``.

    Counting per value first means the lookup join sees one row per distinct
    key, not one per line.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ks = known.select(F.col(col).alias("_k")).where("_k IS NOT NULL").distinct()
    return counts.join(ks, counts[col] == ks["_k"], "left").select(
        col, "_n", F.col("_k").isNotNull().alias("_known"))


def unmatched_keys(ventas: DataFrame, stock: DataFrame, maestro: DataFrame) -> DataFrame:
    """Sales and stock rows whose keys are NULL or unknown, per feed and reason."""
    def tally(df: DataFrame, col: str, known: DataFrame, feed: str) -> DataFrame:
        c = _key_counts(df, col, known)
        return c.agg(
            F.sum(F.when(F.col(col).isNull(), F.col("_n"))).alias("null"),
            F.sum(F.when(F.col(col).isNotNull() & ~F.col("_known"), F.col("_n"))).alias("unknown"),
        ).select(F.explode(F.array(
            F.struct(F.lit(feed).alias("feed"), F.lit(f"{col}_null").alias("reason"),
                     F.col("null").alias("rows")),
            F.struct(F.lit(feed).alias("feed"), F.lit(f"{col}_unknown").alias("reason"),
                     F.col("unknown").alias("rows")))).alias("r")).select("r.*")

    parts = [
        tally(ventas, "sucursal", maestro, "ventas"), tally(ventas, "cliente", maestro, "ventas"),
        tally(ventas, "sku", stock, "ventas"), tally(stock, "sucursal", maestro, "stock"),
        tally(stock, "sku", stock, "stock"), tally(stock, "distribuidor", maestro, "stock"),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    spark = ventas.sparkSession
    wanted = spark.createDataFrame(
        [("ventas", r) for r in VENTAS_REASONS] + [("stock", r) for r in STOCK_REASONS],
        _REASON_SCHEMA)
    totals = {"ventas": ventas.select(F.count(F.lit(1))).scalar(),
              "stock": stock.select(F.count(F.lit(1))).scalar()}
    j = wanted.join(counts, ["feed", "reason"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    total = F.when(F.col("feed") == "ventas", totals["ventas"]).otherwise(totals["stock"])
    return j.select("feed", "reason", rows.alias("rows"),
                    (rows.cast("double") / total.cast("double")).alias("share"))


def late_rows_report(ventas: DataFrame, stock: DataFrame) -> DataFrame:
    """Rows per feed, distributor and lateness bucket (file date minus closing date)."""
    def buckets(df: DataFrame, feed: str, prefix: str) -> DataFrame:
        lag = F.datediff(file_date_from_path(F.col("archivo"), prefix), F.col("fecha_cierre"))
        bucket = (F.when(F.col("fecha_cierre").isNull(), "null").when(lag < 0, "future")
                  .when(lag == 0, "0").when(lag <= 7, "1-7").when(lag <= 30, "8-30")
                  .when(lag <= 365, "31-365").otherwise("over_365"))
        return df.select(F.lit(feed).alias("feed"),
                         distributor_from_path(F.col("archivo")).alias("distribuidor"),
                         bucket.alias("bucket"))

    rows = buckets(ventas, "ventas", VENTAS.prefix).unionByName(
        buckets(stock, "stock", STOCK.prefix))
    return rows.groupBy("feed", "distribuidor", "bucket").agg(F.count(F.lit(1)).alias("rows"))


def _files(df: DataFrame, feed: str, prefix: str) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"),
                     distributor_from_path(F.col("archivo")).alias("distribuidor"),
                     depot_from_path(F.col("archivo")).alias("depot"),
                     file_date_from_path(F.col("archivo"), prefix).alias("file_date"),
                     "archivo", *(["fecha_cierre"] if "fecha_cierre" in df.columns else []))


def missing_files(ventas: DataFrame, stock: DataFrame) -> DataFrame:
    """Business days without a sales file and Sundays without a stock file, per depot."""
    keys = ["feed", "distribuidor", "depot"]
    files = (_files(ventas, "ventas", VENTAS.prefix).select(*keys, "file_date")
             .unionByName(_files(stock, "stock", STOCK.prefix).select(*keys, "file_date"))
             .where(F.col("file_date").isNotNull()).distinct())
    spans = files.groupBy(*keys).agg(F.min("file_date").alias("_a"), F.max("file_date").alias("_b"))
    days = spans.select(*keys, F.explode(F.sequence("_a", "_b")).alias("missing_date"))
    dow = F.dayofweek("missing_date")
    expected = days.where(((F.col("feed") == "ventas") & (dow != 1))
                          | ((F.col("feed") == "stock") & (dow == 1)))
    have = files.select(*[F.col(k).alias(f"_{k}") for k in keys],
                        F.col("file_date").alias("_d"))
    cond = (F.col("feed").eqNullSafe(F.col("_feed"))
            & F.col("distribuidor").eqNullSafe(F.col("_distribuidor"))
            & F.col("depot").eqNullSafe(F.col("_depot"))
            & (F.col("missing_date") == F.col("_d")))
    return expected.join(have, cond, "left_anti")


def data_freshness(maestro: DataFrame, ventas: DataFrame, stock: DataFrame) -> DataFrame:
    """Newest file and newest covered closing date per feed, distributor and depot."""
    m = _files(maestro, "maestro", MAESTRO.prefix).withColumn(
        "fecha_cierre", F.lit(None).cast("date"))
    rows = (m.unionByName(_files(ventas, "ventas", VENTAS.prefix))
            .unionByName(_files(stock, "stock", STOCK.prefix)))
    covered = F.when(F.col("fecha_cierre") <= F.col("file_date"), F.col("fecha_cierre"))
    return rows.groupBy("feed", "distribuidor", "depot").agg(
        F.max("file_date").alias("last_file_date"), F.max(covered).alias("last_fecha_cierre"),
        F.countDistinct("archivo").alias("files"), F.count(F.lit(1)).alias("rows"))


QUARANTINE_CHECKS = ["sucursal", "cliente", "sku", "fecha", "medida"]


def split_unmatched_sales(ventas: DataFrame, maestro: DataFrame,
                          stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, set-aside rows with the first failing check as ``reason``)."""
    def known(col: str, ref: DataFrame) -> DataFrame:
        return (
            ref.where(F.col(col).isNotNull()).select(F.col(col).alias(f"_k_{col}")).distinct())

    j = (ventas
         .join(known("sucursal", maestro), F.col("sucursal") == F.col("_k_sucursal"), "left")
         .join(known("cliente", maestro), F.col("cliente") == F.col("_k_cliente"), "left")
         .join(known("sku", stock), F.col("sku") == F.col("_k_sku"), "left"))
    reason = (F.when(F.col("_k_sucursal").isNull(), "sucursal")
              .when(F.col("_k_cliente").isNull(), "cliente")
              .when(F.col("_k_sku").isNull(), "sku")
              .when(F.col("fecha_cierre").isNull(), "fecha")
              .when(F.col("venta_importe").isNull() | F.col("venta_unidades").isNull(), "medida"))
    tagged = j.select(*ventas.columns, reason.alias("reason"))
    clean = tagged.where(F.col("reason").isNull()).select(*ventas.columns)
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad


def mart_reconciliation(ventas: DataFrame, maestro: DataFrame, stock: DataFrame,
                        first=M.WINDOW_FIRST, last=M.WINDOW_LAST,
                        week_first: int = M.WEEK_FIRST, week_last: int = M.WEEK_LAST) -> DataFrame:
    """Weekly marketing-mart revenue against raw sales revenue in the same weeks."""
    raw = (ventas.where(F.col("fecha_cierre").between(date_lit(first), date_lit(last)))
           .withColumn("semana", iso_week(F.col("fecha_cierre")))
           .where(F.col("semana").between(week_first, week_last))
           .groupBy("semana").agg(F.sum("venta_importe").alias("raw_monto")))
    # The mart needs no ids, so master lines stand in for the numbered outlets and customers.
    mart = M.dm_marketing_from_sales(
        ventas, maestro, maestro, D.dim_distribuidor(maestro), D.dim_producto(stock),
        D.dim_fecha(ventas, stock), first, last, week_first, week_last)
    mart_w = mart.groupBy("semana").agg(F.sum("monto_total").alias("mart_monto"))
    j = raw.join(mart_w, "semana", "full")
    raw_m = F.coalesce(F.col("raw_monto"), F.lit(0)).cast("decimal(28,2)")
    mart_m = F.coalesce(F.col("mart_monto"), F.lit(0)).cast("decimal(38,2)")
    return j.select("semana", raw_m.alias("raw_monto"), mart_m.alias("mart_monto"),
                    F.when(raw_m != 0, mart_m.cast("double") / raw_m.cast("double"))
                    .alias("ratio"))


# Reference SQL (DuckDB, feeds registered as views).
def _dist(expr: str = "archivo") -> str:
    return f"CAST(NULLIF(regexp_extract({expr}, '(^|/)distribuidor_([0-9]+)/', 2), '') AS BIGINT)"


def _fdate(prefix: str) -> str:
    return (f"try_strptime(NULLIF(regexp_extract(archivo, '{prefix}([0-9]{{8}})', 1), ''), "
            f"'%Y%m%d')::DATE")


_DEPOT = "NULLIF(regexp_extract(archivo, '_[0-9]{8}_(D[0-9]+)', 1), '')"

KEY_MULTIPLICITY_SQL = """
WITH dims AS (
  SELECT 'sucursal' AS key_type, CAST(sucursal AS VARCHAR) AS key_value, count(*) AS dim_rows
  FROM maestro WHERE sucursal IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
  UNION ALL
  SELECT 'cliente', CAST(cliente AS VARCHAR), count(*) FROM maestro WHERE cliente IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 2
  UNION ALL
  SELECT 'sku', sku, count(*) FROM (SELECT DISTINCT producto, sku, unidad FROM stock)
  WHERE sku IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT key_type, key_value, dim_rows,
  CASE key_type
    WHEN 'sucursal' THEN (SELECT count(*) FROM ventas v WHERE CAST(v.sucursal AS VARCHAR) = key_value)
    WHEN 'cliente' THEN (SELECT count(*) FROM ventas v WHERE CAST(v.cliente AS VARCHAR) = key_value)
    ELSE (SELECT count(*) FROM ventas v WHERE v.sku = key_value) END AS sales_lines
FROM dims
"""

UNMATCHED_KEYS_SQL = """
WITH v AS (SELECT
  count(*) FILTER (WHERE sucursal IS NULL) AS sucursal_null,
  count(*) FILTER (WHERE sucursal IS NOT NULL AND sucursal NOT IN
                   (SELECT sucursal FROM maestro WHERE sucursal IS NOT NULL)) AS sucursal_unknown,
  count(*) FILTER (WHERE cliente IS NULL) AS cliente_null,
  count(*) FILTER (WHERE cliente IS NOT NULL AND cliente NOT IN
                   (SELECT cliente FROM maestro WHERE cliente IS NOT NULL)) AS cliente_unknown,
  count(*) FILTER (WHERE sku IS NULL) AS sku_null,
  count(*) FILTER (WHERE sku IS NOT NULL AND sku NOT IN
                   (SELECT sku FROM stock WHERE sku IS NOT NULL)) AS sku_unknown,
  count(*) AS total FROM ventas),
s AS (SELECT
  count(*) FILTER (WHERE sucursal IS NULL) AS sucursal_null,
  count(*) FILTER (WHERE sucursal IS NOT NULL AND sucursal NOT IN
                   (SELECT sucursal FROM maestro WHERE sucursal IS NOT NULL)) AS sucursal_unknown,
  count(*) FILTER (WHERE sku IS NULL) AS sku_null,
  count(*) FILTER (WHERE distribuidor IS NULL) AS distribuidor_null,
  count(*) FILTER (WHERE distribuidor IS NOT NULL AND distribuidor NOT IN
        (SELECT distribuidor FROM maestro WHERE distribuidor IS NOT NULL)) AS distribuidor_unknown,
  count(*) AS total FROM stock)
SELECT 'ventas' AS feed, reason, rows, rows::DOUBLE / total AS share FROM (
  UNPIVOT v ON sucursal_null, sucursal_unknown, cliente_null, cliente_unknown, sku_null,
              sku_unknown INTO NAME reason VALUE rows)
UNION ALL
SELECT 'stock', reason, rows, rows::DOUBLE / total FROM (
  UNPIVOT s ON sucursal_null, sucursal_unknown, sku_null, distribuidor_null,
              distribuidor_unknown INTO NAME reason VALUE rows)
"""

_BUCKET = """CASE WHEN fecha_cierre IS NULL THEN 'null' WHEN lag < 0 THEN 'future'
  WHEN lag = 0 THEN '0' WHEN lag <= 7 THEN '1-7' WHEN lag <= 30 THEN '8-30'
  WHEN lag <= 365 THEN '31-365' ELSE 'over_365' END"""

LATE_ROWS_REPORT_SQL = f"""
WITH r AS (
  SELECT 'ventas' AS feed, {_dist()} AS distribuidor, fecha_cierre,
         {_fdate('Venta_Clientes_')} - fecha_cierre AS lag FROM ventas
  UNION ALL
  SELECT 'stock', {_dist()}, fecha_cierre, {_fdate('StockPeriodo_')} - fecha_cierre FROM stock)
SELECT feed, distribuidor, {_BUCKET} AS bucket, count(*) AS rows FROM r GROUP BY 1, 2, 3
"""

MISSING_FILES_SQL = f"""
WITH f AS (
  SELECT DISTINCT 'ventas' AS feed, {_dist()} AS distribuidor, {_DEPOT} AS depot,
         {_fdate('Venta_Clientes_')} AS d FROM ventas
  UNION
  SELECT DISTINCT 'stock', {_dist()}, {_DEPOT}, {_fdate('StockPeriodo_')} FROM stock),
s AS (SELECT feed, distribuidor, depot, min(d) AS a, max(d) AS b FROM f WHERE d IS NOT NULL
      GROUP BY 1, 2, 3),
e AS (SELECT feed, distribuidor, depot, unnest(range(a, b + 1, INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT feed, distribuidor, depot, day AS missing_date FROM e
WHERE ((feed = 'ventas' AND isodow(day) <> 7) OR (feed = 'stock' AND isodow(day) = 7))
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.feed = e.feed
                  AND f.distribuidor IS NOT DISTINCT FROM e.distribuidor
                  AND f.depot IS NOT DISTINCT FROM e.depot AND f.d = e.day)
"""

DATA_FRESHNESS_SQL = f"""
WITH r AS (
  SELECT 'maestro' AS feed, {_dist()} AS distribuidor, {_DEPOT} AS depot,
         {_fdate('Maestro_')} AS fd, archivo, CAST(NULL AS DATE) AS fecha_cierre FROM maestro
  UNION ALL
  SELECT 'ventas', {_dist()}, {_DEPOT}, {_fdate('Venta_Clientes_')}, archivo, fecha_cierre
  FROM ventas
  UNION ALL
  SELECT 'stock', {_dist()}, {_DEPOT}, {_fdate('StockPeriodo_')}, archivo, fecha_cierre FROM stock)
SELECT feed, distribuidor, depot, max(fd) AS last_file_date,
       max(fecha_cierre) FILTER (WHERE fecha_cierre <= fd) AS last_fecha_cierre,
       count(DISTINCT archivo) AS files, count(*) AS rows
FROM r GROUP BY 1, 2, 3
"""

QUARANTINE_UNMATCHED_SALES_SQL = """
SELECT v.*, CASE
  WHEN v.sucursal IS NULL OR v.sucursal NOT IN (SELECT sucursal FROM maestro
                                                WHERE sucursal IS NOT NULL) THEN 'sucursal'
  WHEN v.cliente IS NULL OR v.cliente NOT IN (SELECT cliente FROM maestro
                                              WHERE cliente IS NOT NULL) THEN 'cliente'
  WHEN v.sku IS NULL OR v.sku NOT IN (SELECT sku FROM stock WHERE sku IS NOT NULL) THEN 'sku'
  WHEN v.fecha_cierre IS NULL THEN 'fecha'
  WHEN v.venta_importe IS NULL OR v.venta_unidades IS NULL THEN 'medida' END AS reason
FROM ventas v
WHERE v.sucursal IS NULL OR v.sucursal NOT IN (SELECT sucursal FROM maestro WHERE sucursal IS NOT NULL)
   OR v.cliente IS NULL OR v.cliente NOT IN (SELECT cliente FROM maestro WHERE cliente IS NOT NULL)
   OR v.sku IS NULL OR v.sku NOT IN (SELECT sku FROM stock WHERE sku IS NOT NULL)
   OR v.fecha_cierre IS NULL OR v.venta_importe IS NULL OR v.venta_unidades IS NULL
"""


def _mart_reconciliation_sql() -> str:
    body = M.DM_MARKETING_SQL
    return f"""
WITH mart AS ({body}),
raw AS (SELECT CAST(weekofyear(fecha_cierre) AS BIGINT) AS semana, sum(venta_importe) AS m
        FROM ventas WHERE fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17'
          AND weekofyear(fecha_cierre) BETWEEN 35 AND 46 GROUP BY 1),
mw AS (SELECT semana, sum(monto_total) AS m FROM mart GROUP BY 1)
SELECT coalesce(raw.semana, mw.semana) AS semana,
       CAST(coalesce(raw.m, 0) AS DECIMAL(28,2)) AS raw_monto,
       CAST(coalesce(mw.m, 0) AS DECIMAL(38,2)) AS mart_monto,
       CASE WHEN coalesce(raw.m, 0) <> 0 THEN coalesce(mw.m, 0)::DOUBLE / raw.m::DOUBLE END AS ratio
FROM raw FULL JOIN mw ON raw.semana = mw.semana
"""


MART_RECONCILIATION_SQL = _mart_reconciliation_sql()
