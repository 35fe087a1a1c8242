"""Customer-master reports: debt, data quality, history and identity.

The master feed is re-sent weekly as delta files, so an outlet has several
lines over time. ``customer_history_scd2`` turns those lines into validity
intervals (a new version whenever a tracked attribute changes), which lets
sales be enriched with the master data as it was on the sale date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.checks import coordinate_status, cuit_check_ok, cuit_digits, cuit_format_ok
from starmart.functions.paths import file_date_from_path
from starmart.functions.text import official_province
from starmart.operators.components import connected_components
from starmart.plans.cleaning import dedup_ventas, maestro_latest_snapshot
from starmart.schemas import MAESTRO, MONEY_SUM

TRACKED = ["distribuidor", "provincia", "ciudad", "telefono", "fecha_baja", "deuda_vencida"]


def debt_exposure(maestro: DataFrame) -> DataFrame:
    """Overdue debt by distributor and official province, from the latest master lines."""
    snap = maestro_latest_snapshot(maestro).withColumn(
        "provincia", official_province(F.col("provincia")))
    pos = F.col("deuda_vencida") > 0
    return snap.groupBy("distribuidor", "provincia").agg(
        F.count(F.lit(1)).alias("outlets"), F.countDistinct("cliente").alias("customers"),
        F.count_if(pos).alias("with_debt"),
        F.coalesce(F.sum(F.when(pos, F.col("deuda_vencida"))), F.lit(0))
        .cast("decimal(28,2)").alias("total_deuda"),
        F.count_if(F.col("fecha_baja").isNotNull()).alias("closed"))


def cuit_check(maestro: DataFrame) -> DataFrame:
    """Format and modulo-11 check digit of every distinct tax id."""
    g = maestro.where(F.col("cuit").isNotNull()).groupBy("cuit").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("cliente").alias("n_clientes"))
    digits = cuit_digits(F.col("cuit"))
    return g.select("cuit", digits.alias("digits"), cuit_format_ok(digits).alias("valid_format"),
                    cuit_check_ok(digits).alias("valid_check"), "rows", "n_clientes")


def geo_check(maestro: DataFrame) -> DataFrame:
    """Classify each distinct outlet location as ok, missing, zero, swapped or outside."""
    keys = ["sucursal", "coordenada_latitud", "coordenada_longitud"]
    g = maestro.where(F.col("sucursal").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"))
    status = coordinate_status(F.col("coordenada_latitud"), F.col("coordenada_longitud"))
    return g.select(*keys, status.alias("status"), "rows")


def outlet_code_collisions(maestro: DataFrame) -> DataFrame:
    """Outlet codes linked to two or more customers or distributors."""
    g = maestro.where(F.col("sucursal").isNotNull()).groupBy("sucursal").agg(
        F.countDistinct("cliente").alias("n_clientes"),
        F.countDistinct("distribuidor").alias("n_distribuidores"),
        F.count(F.lit(1)).alias("rows"))
    return g.where((F.col("n_clientes") >= 2) | (F.col("n_distribuidores") >= 2))


HISTORY_COLUMNS = ["sucursal", "cliente", "version", "valid_from", "valid_to", "is_current",
                   *TRACKED]


def customer_history_scd2(maestro: DataFrame) -> DataFrame:
    """Validity intervals of each outlet's master data (slowly changing dimension, type 2).

    Lines of one (outlet, customer) are ordered by file date, path and the
    master columns; a line whose tracked attributes differ from the previous
    line's opens a new version. A pair's history is a few dozen weekly lines,
    so the per-pair window is small.
    """
    rows = (maestro.where(F.col("sucursal").isNotNull() & F.col("cliente").isNotNull())
            .withColumn("file_date", file_date_from_path(F.col("archivo"), MAESTRO.prefix)))
    order = [F.col(c).asc_nulls_first() for c in ["file_date", "archivo", *MAESTRO.column_names]]
    w = Window.partitionBy("sucursal", "cliente").orderBy(*order)
    cur = F.struct(*TRACKED)
    prev = F.lag(cur).over(w)
    marked = rows.withColumn("_new", prev.isNull() | ~cur.eqNullSafe(prev))
    marked = marked.withColumn("version", F.sum(F.col("_new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    firsts = marked.where("_new").select("sucursal", "cliente", "version",
                                         F.col("file_date").alias("valid_from"), *TRACKED)
    wv = Window.partitionBy("sucursal", "cliente").orderBy("version")
    nxt = F.lead("valid_from").over(wv)
    return firsts.select(
        "sucursal", "cliente", "version", "valid_from", nxt.alias("valid_to"),
        F.lead("version").over(wv).isNull().alias("is_current"), *TRACKED,
    ).select(*HISTORY_COLUMNS)


def debt_trend_weekly(maestro: DataFrame, first=dt.date(2025, 5, 5),
                      last=dt.date(2025, 12, 22)) -> DataFrame:
    """Overdue debt per distributor as it stood each Monday, from the master history.

    Each version is expanded to the Mondays it covers (at most the weeks of the
    period), so no range join is needed.
    """
    hist = customer_history_scd2(maestro).where(F.col("valid_from").isNotNull())
    first_l, last_l = F.lit(first), F.lit(last)
    # First Monday of the period on or after valid_from.
    offset = F.pmod(F.datediff(F.col("valid_from"), first_l), 7)
    start = F.greatest(first_l, F.when(offset == 0, F.col("valid_from"))
                       .otherwise(F.date_add(F.col("valid_from"), 7 - offset)))
    end = F.least(last_l, F.coalesce(F.date_sub(F.col("valid_to"), 1), last_l))
    covered = hist.where(start <= end).select(
        "distribuidor", "deuda_vencida",
        F.explode(F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))).alias("semana_inicio"))
    pos = F.col("deuda_vencida") > 0
    return covered.groupBy("semana_inicio", "distribuidor").agg(
        F.count(F.lit(1)).alias("outlets"), F.count_if(pos).alias("outlets_with_debt"),
        F.coalesce(F.sum(F.when(pos, F.col("deuda_vencida"))), F.lit(0))
        .cast("decimal(28,2)").alias("total_deuda"))


def debt_aging(maestro: DataFrame, as_of=dt.date(2025, 12, 28)) -> DataFrame:
    """Outlets that owe money now, and since when without a break.

    The run of debt starts after the last version with NULL, zero or negative
    debt. Changes of the amount or of other attributes don't end it. Without a known
    start date, age and bucket are NULL.
    """
    owes = F.coalesce(F.col("deuda_vencida") > 0, F.lit(False))
    last_break = F.max(F.when(~owes, F.col("version"))).over(Window.partitionBy("sucursal", "cliente"))
    runs = (customer_history_scd2(maestro).withColumn("_break", F.coalesce(last_break, F.lit(0)))
            .where(F.col("version") > F.col("_break")).groupBy("sucursal", "cliente").agg(
                F.max_by(F.struct("distribuidor", "deuda_vencida"), "version").alias("now"),
                F.min_by("valid_from", "version").alias("debt_since")))
    days = F.datediff(F.lit(as_of), "debt_since")
    bucket = F.when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90").when(days > 90, "over_90")
    return runs.select("sucursal", "cliente", "now.distribuidor", "now.deuda_vencida", "debt_since",
                       days.alias("days_in_debt"), bucket.alias("bucket"))


def sales_point_in_time_enrich(ventas: DataFrame, maestro: DataFrame) -> DataFrame:
    """Every deduplicated sale with the outlet's master version in effect on its date.

    A sale before the pair's first version takes version 1. The join is an
    equality on (outlet, customer) plus a date condition, so the shuffle is on
    the pair; a hot pair is split by adaptive skew handling.
    """
    d = dedup_ventas(ventas)
    hist = customer_history_scd2(maestro).select(
        F.col("sucursal").alias("_hs"), F.col("cliente").alias("_hc"), "version", "valid_from",
        "valid_to", F.col("distribuidor").alias("_dist"), F.col("provincia").alias("_prov"),
        F.col("deuda_vencida").alias("_deuda"))
    f = d["fecha_cierre"]
    in_effect = ((hist["valid_from"] <= f)
                 & (hist["valid_to"].isNull() | (hist["valid_to"] > f)))
    before_first = (hist["version"] == 1) & (f < hist["valid_from"])
    cond = ((d["sucursal"] == hist["_hs"]) & (d["cliente"] == hist["_hc"])
            & (in_effect | before_first))
    j = d.join(hist, cond, "left")
    return j.select(*d.columns, "version", F.col("_dist").alias("distribuidor"),
                    F.col("_prov").alias("provincia"), F.col("_deuda").alias("deuda_vencida"))


def debt_alerts(maestro: DataFrame, limit=Decimal("1000000.00")) -> DataFrame:
    """Master lines whose debt is above ``limit`` while the pair's previous line was not.

    Lines with a debt are ordered per (outlet, customer) as in the history; the
    first line above the limit, or one following a line at or below it, is an
    alert. Equal alerts from repeated lines count once.
    """
    rows = (maestro.where(F.col("sucursal").isNotNull() & F.col("cliente").isNotNull()
                          & F.col("deuda_vencida").isNotNull())
            .withColumn("file_date", file_date_from_path(F.col("archivo"), MAESTRO.prefix)))
    order = [F.col(c).asc_nulls_first() for c in ["file_date", "archivo", *MAESTRO.column_names]]
    w = Window.partitionBy("sucursal", "cliente").orderBy(*order)
    prev = F.lag("deuda_vencida").over(w)
    j = rows.select("sucursal", "cliente", "file_date", "deuda_vencida", prev.alias("prev_deuda"))
    return j.where((F.col("deuda_vencida") > F.lit(Decimal(limit)))
                   & (F.col("prev_deuda").isNull()
                      | (F.col("prev_deuda") <= F.lit(Decimal(limit))))).distinct()


def _link_keys(maestro: DataFrame) -> DataFrame:
    """(cliente, key) edges: normalised tax id or phone shared by customer codes."""
    cuit = cuit_digits(F.col("cuit"))
    phone = F.regexp_replace(F.col("telefono"), "[^0-9]", "")
    rows = maestro.where(F.col("cliente").isNotNull())
    by_cuit = rows.where(cuit.rlike("^[0-9]{11}$")).select(
        "cliente", F.concat(F.lit("c:"), cuit).alias("key"))
    by_phone = rows.where(F.length(phone) >= 8).select(
        "cliente", F.concat(F.lit("t:"), phone).alias("key"))
    return by_cuit.unionByName(by_phone).distinct()


def customer_entity_resolution(maestro: DataFrame) -> DataFrame:
    """Group customer codes of one firm, linked transitively by tax id or phone.

    Each code is linked to the smallest code with the same key (a partial
    aggregate and a join), and the groups are the connected components of these
    links, however long their chains are.
    """
    keys = _link_keys(maestro)
    smallest = keys.groupBy("key").agg(F.min("cliente").alias("_first"))
    groups = connected_components(keys.join(smallest, "key"), "cliente", "_first")
    nodes = maestro.where(F.col("cliente").isNotNull()).select("cliente").distinct()
    labels = (nodes.join(groups, nodes["cliente"] == groups["node"], "left")
              .select("cliente", F.coalesce("component", "cliente").alias("entity_id")).checkpoint())
    sizes = labels.groupBy("entity_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "entity_id").select("cliente", "entity_id", "component_size")


def firm_debt_exposure(maestro: DataFrame) -> DataFrame:
    """Overdue debt of every firm over all its customer codes and distributors.

    Credits don't offset debts. A firm whose codes have no current outlet has zeros.
    """
    firms = customer_entity_resolution(maestro)
    outlets = maestro_latest_snapshot(maestro).select(
        "cliente", "distribuidor", "deuda_vencida", F.lit(1).alias("_outlet"))
    debt = F.when(F.col("deuda_vencida") > 0, F.col("deuda_vencida"))
    return firms.join(outlets, "cliente", "left").groupBy("entity_id").agg(
        F.max("component_size").alias("clientes"), F.count("_outlet").alias("outlets"),
        F.count_distinct("distribuidor").alias("distribuidores"),
        F.count_distinct(F.when(debt.isNotNull(), F.col("distribuidor"))).alias("distribuidores_owed"),
        F.coalesce(F.sum(debt), F.lit(0)).cast(MONEY_SUM).alias("total_deuda"))


# Reference SQL (DuckDB, feeds registered as views).
_DEBT_EXPOSURE_BODY = """
SELECT s.distribuidor, f.canonical AS provincia, count(*) AS outlets,
       count(DISTINCT s.cliente) AS customers,
       count(*) FILTER (WHERE s.deuda_vencida > 0) AS with_debt,
       CAST(coalesce(sum(s.deuda_vencida) FILTER (WHERE s.deuda_vencida > 0), 0) AS DECIMAL(28,2))
         AS total_deuda,
       count(*) FILTER (WHERE s.fecha_baja IS NOT NULL) AS closed
FROM snap s LEFT JOIN province_forms f ON {form} = f.form
GROUP BY 1, 2
"""

CUIT_CHECK_SQL = """
WITH g AS (SELECT cuit, count(*) AS rows, count(DISTINCT cliente) AS n_clientes FROM maestro
           WHERE cuit IS NOT NULL GROUP BY cuit),
d AS (SELECT *, regexp_replace(cuit, '[- ]', '', 'g') AS digits FROM g),
v AS (SELECT *, regexp_full_match(digits, '[0-9]{11}') AS valid_format FROM d)
SELECT cuit, digits, valid_format,
  CASE WHEN valid_format THEN
    CAST(substr(digits, 11, 1) AS INTEGER) = (
      CASE 11 - (( 5 * CAST(substr(digits, 1, 1) AS INTEGER) + 4 * CAST(substr(digits, 2, 1) AS INTEGER)
                 + 3 * CAST(substr(digits, 3, 1) AS INTEGER) + 2 * CAST(substr(digits, 4, 1) AS INTEGER)
                 + 7 * CAST(substr(digits, 5, 1) AS INTEGER) + 6 * CAST(substr(digits, 6, 1) AS INTEGER)
                 + 5 * CAST(substr(digits, 7, 1) AS INTEGER) + 4 * CAST(substr(digits, 8, 1) AS INTEGER)
                 + 3 * CAST(substr(digits, 9, 1) AS INTEGER) + 2 * CAST(substr(digits, 10, 1) AS INTEGER)
                 ) % 11)
        WHEN 11 THEN 0 WHEN 10 THEN 9
        ELSE 11 - (( 5 * CAST(substr(digits, 1, 1) AS INTEGER) + 4 * CAST(substr(digits, 2, 1) AS INTEGER)
                 + 3 * CAST(substr(digits, 3, 1) AS INTEGER) + 2 * CAST(substr(digits, 4, 1) AS INTEGER)
                 + 7 * CAST(substr(digits, 5, 1) AS INTEGER) + 6 * CAST(substr(digits, 6, 1) AS INTEGER)
                 + 5 * CAST(substr(digits, 7, 1) AS INTEGER) + 4 * CAST(substr(digits, 8, 1) AS INTEGER)
                 + 3 * CAST(substr(digits, 9, 1) AS INTEGER) + 2 * CAST(substr(digits, 10, 1) AS INTEGER)
                 ) % 11) END)
  END AS valid_check,
  rows, n_clientes
FROM v
"""

GEO_CHECK_SQL = """
SELECT sucursal, coordenada_latitud, coordenada_longitud,
  CASE WHEN coordenada_latitud IS NULL OR coordenada_longitud IS NULL THEN 'missing'
       WHEN coordenada_latitud = 0 AND coordenada_longitud = 0 THEN 'zero'
       WHEN coordenada_latitud BETWEEN -56 AND -21 AND coordenada_longitud BETWEEN -74 AND -53
         THEN 'ok'
       WHEN coordenada_longitud BETWEEN -56 AND -21 AND coordenada_latitud BETWEEN -74 AND -53
         THEN 'swapped'
       ELSE 'outside' END AS status,
  count(*) AS rows
FROM maestro WHERE sucursal IS NOT NULL GROUP BY 1, 2, 3
"""

OUTLET_CODE_COLLISIONS_SQL = """
SELECT sucursal, count(DISTINCT cliente) AS n_clientes,
       count(DISTINCT distribuidor) AS n_distribuidores, count(*) AS rows
FROM maestro WHERE sucursal IS NOT NULL GROUP BY sucursal
HAVING count(DISTINCT cliente) >= 2 OR count(DISTINCT distribuidor) >= 2
"""

_ORDERED_MASTER = """
o AS (
  SELECT *, try_strptime(NULLIF(regexp_extract(archivo, 'Maestro_([0-9]{8})', 1), ''),
                         '%Y%m%d')::DATE AS file_date
  FROM maestro WHERE sucursal IS NOT NULL AND cliente IS NOT NULL),
l AS (
  SELECT *, lag({'a': distribuidor, 'b': provincia, 'c': ciudad, 'd': telefono,
                 'e': fecha_baja, 'f': deuda_vencida}) OVER w AS prev,
         row_number() OVER w AS rn
  FROM o WINDOW w AS (PARTITION BY sucursal, cliente ORDER BY file_date NULLS FIRST,
      archivo NULLS FIRST, sucursal NULLS FIRST, cliente NULLS FIRST, distribuidor NULLS FIRST,
      provincia NULLS FIRST, ciudad NULLS FIRST, tipo_negocio NULLS FIRST,
      coordenada_latitud NULLS FIRST, coordenada_longitud NULLS FIRST, nombre_cliente NULLS FIRST,
      razon_social NULLS FIRST, cuit NULLS FIRST, telefono NULLS FIRST, dia_visita NULLS FIRST,
      fecha_alta NULLS FIRST, fecha_baja NULLS FIRST, deuda_vencida NULLS FIRST)),
n AS (
  SELECT *, rn = 1 OR {'a': distribuidor, 'b': provincia, 'c': ciudad, 'd': telefono,
                       'e': fecha_baja, 'f': deuda_vencida} IS DISTINCT FROM prev AS is_new
  FROM l),
v AS (
  SELECT *, CAST(sum(CAST(is_new AS INTEGER)) OVER (PARTITION BY sucursal, cliente ORDER BY rn
         ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
  FROM n),
h AS (
  SELECT sucursal, cliente, version, file_date AS valid_from,
         lead(file_date) OVER (PARTITION BY sucursal, cliente ORDER BY version) AS valid_to,
         lead(version) OVER (PARTITION BY sucursal, cliente ORDER BY version) IS NULL AS is_current,
         distribuidor, provincia, ciudad, telefono, fecha_baja, deuda_vencida
  FROM v WHERE is_new)
"""

CUSTOMER_HISTORY_SCD2_SQL = "WITH " + _ORDERED_MASTER + "SELECT * FROM h"

DEBT_TREND_WEEKLY_SQL = "WITH " + _ORDERED_MASTER + """
, mondays AS (SELECT unnest(range(DATE '2025-05-05', DATE '2025-12-23', INTERVAL 7 DAY))::DATE
                AS m)
SELECT m AS semana_inicio, distribuidor, count(*) AS outlets,
       count(*) FILTER (WHERE deuda_vencida > 0) AS outlets_with_debt,
       CAST(coalesce(sum(deuda_vencida) FILTER (WHERE deuda_vencida > 0), 0) AS DECIMAL(28,2))
         AS total_deuda
FROM h JOIN mondays ON h.valid_from <= m AND (h.valid_to IS NULL OR h.valid_to > m)
GROUP BY 1, 2
"""

SALES_POINT_IN_TIME_ENRICH_SQL = "WITH " + _ORDERED_MASTER + """
, d AS (SELECT replace(archivo, '_reenvio', '') AS archivo, sucursal, cliente, fecha_cierre, sku,
               condicion_venta, venta_unidades, venta_importe, count(*) AS copies
        FROM ventas GROUP BY ALL)
SELECT d.*, h.version, h.distribuidor, h.provincia, h.deuda_vencida
FROM d LEFT JOIN h ON d.sucursal = h.sucursal AND d.cliente = h.cliente
  AND ((h.valid_from <= d.fecha_cierre AND (h.valid_to IS NULL OR h.valid_to > d.fecha_cierre))
       OR (h.version = 1 AND d.fecha_cierre < h.valid_from))
"""

CUSTOMER_ENTITY_RESOLUTION_SQL = """
WITH RECURSIVE
e AS (
  SELECT DISTINCT cliente, 'c:' || regexp_replace(cuit, '[- ]', '', 'g') AS k FROM maestro
  WHERE cliente IS NOT NULL AND regexp_full_match(regexp_replace(cuit, '[- ]', '', 'g'), '[0-9]{11}')
  UNION
  SELECT DISTINCT cliente, 't:' || regexp_replace(telefono, '[^0-9]', '', 'g') FROM maestro
  WHERE cliente IS NOT NULL AND length(regexp_replace(telefono, '[^0-9]', '', 'g')) >= 8),
adj AS (SELECT DISTINCT a.cliente AS x, b.cliente AS y FROM e a JOIN e b ON a.k = b.k),
reach(x, y) AS (
  SELECT DISTINCT cliente, cliente FROM maestro WHERE cliente IS NOT NULL
  UNION
  SELECT reach.x, adj.y FROM reach JOIN adj ON reach.y = adj.x),
comp AS (SELECT x AS cliente, min(y) AS entity_id FROM reach GROUP BY x)
SELECT cliente, entity_id, count(*) OVER (PARTITION BY entity_id) AS component_size FROM comp
"""


def _debt_exposure_sql() -> str:
    from starmart.plans.cleaning import (
        MAESTRO_LATEST_SNAPSHOT_SQL,
        PROVINCE_FORMS_SQL,
        province_form_sql,
    )
    return (f"WITH snap AS ({MAESTRO_LATEST_SNAPSHOT_SQL}), {PROVINCE_FORMS_SQL} "
            + _DEBT_EXPOSURE_BODY.format(form=province_form_sql("s.provincia")))


DEBT_EXPOSURE_SQL = _debt_exposure_sql()

DEBT_ALERTS_SQL = """
WITH o AS (
  SELECT *, try_strptime(NULLIF(regexp_extract(archivo, 'Maestro_([0-9]{8})', 1), ''),
                         '%Y%m%d')::DATE AS file_date
  FROM maestro
  WHERE sucursal IS NOT NULL AND cliente IS NOT NULL AND deuda_vencida IS NOT NULL),
l AS (
  SELECT sucursal, cliente, file_date, deuda_vencida,
         lag(deuda_vencida) OVER (PARTITION BY sucursal, cliente ORDER BY file_date NULLS FIRST,
           archivo NULLS FIRST, sucursal NULLS FIRST, cliente NULLS FIRST,
           distribuidor NULLS FIRST, provincia NULLS FIRST, ciudad NULLS FIRST,
           tipo_negocio NULLS FIRST, coordenada_latitud NULLS FIRST,
           coordenada_longitud NULLS FIRST, nombre_cliente NULLS FIRST, razon_social NULLS FIRST,
           cuit NULLS FIRST, telefono NULLS FIRST, dia_visita NULLS FIRST, fecha_alta NULLS FIRST,
           fecha_baja NULLS FIRST, deuda_vencida NULLS FIRST) AS prev_deuda
  FROM o)
SELECT DISTINCT sucursal, cliente, file_date, deuda_vencida, prev_deuda FROM l
WHERE deuda_vencida > 1000000.00 AND (prev_deuda IS NULL OR prev_deuda <= 1000000.00)
"""

DEBT_AGING_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SCD2_SQL}),
b AS (SELECT sucursal, cliente, coalesce(max(version) FILTER (WHERE NOT coalesce(deuda_vencida > 0, false)), 0) AS broken
      FROM h GROUP BY 1, 2),
s AS (SELECT h.sucursal, h.cliente, h.valid_from AS debt_since
      FROM h JOIN b USING (sucursal, cliente) WHERE h.version = b.broken + 1),
r AS (SELECT h.sucursal, h.cliente, h.distribuidor, h.deuda_vencida, s.debt_since,
             CAST(DATE '2025-12-28' - s.debt_since AS INTEGER) AS days_in_debt
      FROM h JOIN s USING (sucursal, cliente) WHERE h.is_current AND h.deuda_vencida > 0)
SELECT *, CASE WHEN days_in_debt <= 30 THEN '0-30' WHEN days_in_debt <= 60 THEN '31-60'
               WHEN days_in_debt <= 90 THEN '61-90' WHEN days_in_debt > 90 THEN 'over_90' END AS bucket
FROM r
"""
