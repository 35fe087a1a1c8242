"""Reference SQL (DuckDB, feeds registered as views) for the sales reports.

Each constant states, independently of the Spark plan, what the report of the
same name in :mod:`starmart.plans.sales` returns with its default parameters.
"""

from starmart.plans.cleaning import (
    DEDUP_VENTAS_SQL,
    MAESTRO_LATEST_SNAPSHOT_SQL,
    PROVINCE_FORMS_SQL,
    province_form_sql,
)


def folder_distributor_sql(expr: str) -> str:
    """DuckDB expression: K of the 'distribuidor_K' folder of a path, else NULL."""
    return f"CAST(NULLIF(regexp_extract({expr}, '(^|/)distribuidor_([0-9]+)/', 2), '') AS BIGINT)"


def week_start_sql(expr: str) -> str:
    return f"CAST(date_trunc('week', {expr}) AS DATE)"


def lower_median_sql(expr: str) -> str:
    """Element floor((n-1)/2) of the sorted non-NULL values (1-based list index)."""
    return (f"list_sort(list({expr}) FILTER (WHERE {expr} IS NOT NULL))"
            f"[CAST(floor((count({expr}) - 1) / 2) AS BIGINT) + 1]")


_WITH = f"""
WITH d AS ({DEDUP_VENTAS_SQL}),
dd AS (SELECT *, {folder_distributor_sql('archivo')} AS distribuidor FROM d),
snap AS ({MAESTRO_LATEST_SNAPSHOT_SQL}),
{PROVINCE_FORMS_SQL},
places AS (SELECT s.*, f.canonical AS provincia_oficial FROM snap s
           LEFT JOIN province_forms f ON {province_form_sql('s.provincia')} = f.form)
"""

WEEKLY_SALES_CLEAN_SQL = _WITH + f"""
SELECT {week_start_sql('d.fecha_cierre')} AS semana_inicio, p.distribuidor,
       p.provincia_oficial AS provincia, trim(upper(d.sku)) AS sku, count(*) AS lines,
       CAST(sum(d.venta_unidades) AS BIGINT) AS unidades,
       CAST(sum(d.venta_importe) AS DECIMAL(28,2)) AS monto
FROM d LEFT JOIN places p ON d.sucursal = p.sucursal AND d.cliente = p.cliente
WHERE d.fecha_cierre IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

DAILY_SALES_BY_DISTRIBUTOR_SQL = _WITH + """
SELECT fecha_cierre, distribuidor, count(*) AS lines,
       CAST(sum(venta_unidades) AS BIGINT) AS unidades,
       CAST(sum(venta_importe) AS DECIMAL(28,2)) AS monto,
       count(*) FILTER (WHERE venta_unidades < 0) AS return_lines
FROM dd WHERE fecha_cierre IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCTS_WEEKLY_SQL = _WITH + f"""
, m AS (
  SELECT {week_start_sql('fecha_cierre')} AS semana_inicio, distribuidor,
         trim(upper(sku)) AS sku, CAST(sum(venta_importe) AS DECIMAL(28,2)) AS monto
  FROM dd WHERE fecha_cierre IS NOT NULL AND sku IS NOT NULL AND venta_importe IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY semana_inicio, distribuidor
                                  ORDER BY monto DESC) AS INTEGER) AS rank FROM m)
SELECT semana_inicio, distribuidor, sku, monto, rank FROM r WHERE rank <= 10
"""

CUSTOMER_RFM_SQL = _WITH + """
, c AS (
  SELECT cliente, CAST(DATE '2025-12-28' - max(fecha_cierre) AS INTEGER) AS recency_days,
         count(DISTINCT fecha_cierre) AS frequency,
         CAST(sum(coalesce(venta_importe, 0)) AS DECIMAL(28,2)) AS monetary
  FROM d WHERE cliente IS NOT NULL
    AND fecha_cierre BETWEEN DATE '2025-05-05' AND DATE '2025-12-28'
  GROUP BY cliente),
n AS (SELECT count(*) AS n FROM c)
SELECT cliente, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM c, n
"""

RETURNS_SUMMARY_SQL = _WITH + f"""
SELECT {week_start_sql('fecha_cierre')} AS semana_inicio, distribuidor,
       count(*) FILTER (WHERE venta_unidades > 0) AS sale_lines,
       count(*) FILTER (WHERE venta_unidades < 0) AS return_lines,
       CAST(coalesce(-sum(venta_unidades) FILTER (WHERE venta_unidades < 0), 0) AS BIGINT)
         AS return_units,
       CAST(coalesce(-sum(venta_importe) FILTER (WHERE venta_unidades < 0), 0) AS DECIMAL(28,2))
         AS return_monto,
       CASE WHEN count(*) FILTER (WHERE venta_unidades <> 0) > 0 THEN
         (count(*) FILTER (WHERE venta_unidades < 0))::DOUBLE
         / (count(*) FILTER (WHERE venta_unidades <> 0)) END AS return_rate
FROM dd WHERE fecha_cierre IS NOT NULL AND venta_unidades IS NOT NULL
GROUP BY 1, 2
"""

BASKET_SIZE_SQL = _WITH + f"""
, o AS (
  SELECT distribuidor, sucursal, cliente, fecha_cierre, count(*) AS lines,
         CAST(sum(coalesce(venta_importe, 0)) AS DECIMAL(28,2)) AS monto
  FROM dd WHERE sucursal IS NOT NULL AND cliente IS NOT NULL AND fecha_cierre IS NOT NULL
  GROUP BY ALL)
SELECT distribuidor, CAST(date_trunc('month', fecha_cierre) AS DATE) AS month,
       count(*) AS orders, avg(lines::DOUBLE) AS avg_lines, avg(monto::DOUBLE) AS avg_monto,
       CAST({lower_median_sql('monto')} AS DECIMAL(28,2)) AS median_monto
FROM o GROUP BY 1, 2
"""

PRODUCT_PAIRS_SQL = _WITH + """
, orders AS (SELECT DISTINCT sucursal, cliente, fecha_cierre FROM dd
             WHERE sucursal IS NOT NULL AND cliente IS NOT NULL AND fecha_cierre IS NOT NULL),
b AS (SELECT DISTINCT sucursal, cliente, fecha_cierre, trim(upper(sku)) AS sku FROM dd
      WHERE sucursal IS NOT NULL AND cliente IS NOT NULL AND fecha_cierre IS NOT NULL
        AND sku IS NOT NULL),
cnt AS (SELECT sku, count(*) AS c FROM b GROUP BY sku),
p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS support
      FROM b x JOIN b y USING (sucursal, cliente, fecha_cierre)
      WHERE x.sku < y.sku GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.sku_a, p.sku_b, p.support, p.support::DOUBLE / ca.c AS confidence_ab,
       p.support::DOUBLE / cb.c AS confidence_ba,
       p.support::DOUBLE * (SELECT count(*) FROM orders) / (ca.c::DOUBLE * cb.c) AS lift
FROM p JOIN cnt ca ON p.sku_a = ca.sku JOIN cnt cb ON p.sku_b = cb.sku
"""

INACTIVE_CUSTOMERS_SQL = _WITH + """
, last AS (SELECT sucursal, cliente, max(fecha_cierre) AS last_sale FROM ventas
           WHERE fecha_cierre <= DATE '2025-12-28' GROUP BY 1, 2)
SELECT s.sucursal, s.cliente, s.distribuidor, l.last_sale,
       CAST(DATE '2025-12-28' - l.last_sale AS INTEGER) AS days_inactive, s.deuda_vencida
FROM snap s JOIN last l ON s.sucursal = l.sucursal AND s.cliente = l.cliente
WHERE s.fecha_baja IS NULL AND l.last_sale < DATE '2025-12-28' - INTERVAL 55 DAY
"""

_DAILY = """
daily AS (
  SELECT fecha_cierre, distribuidor, CAST(sum(venta_importe) AS DECIMAL(28,2)) AS monto
  FROM dd WHERE fecha_cierre IS NOT NULL GROUP BY 1, 2)
"""

REVENUE_ANOMALY_DAYS_SQL = _WITH + ", " + _DAILY + """
, h AS (
  SELECT a.fecha_cierre, a.distribuidor, a.monto, list_sort(list(b.monto)) AS hist
  FROM daily a JOIN daily b ON a.distribuidor = b.distribuidor
   AND b.fecha_cierre IN (a.fecha_cierre - 7, a.fecha_cierre - 14, a.fecha_cierre - 21,
       a.fecha_cierre - 28, a.fecha_cierre - 35, a.fecha_cierre - 42, a.fecha_cierre - 49,
       a.fecha_cierre - 56)
  WHERE a.monto IS NOT NULL AND b.monto IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(*) >= 4),
m AS (SELECT *, hist[CAST(floor((len(hist) - 1) / 2) AS BIGINT) + 1] AS baseline FROM h),
m2 AS (SELECT *, list_sort(list_transform(hist, lambda x: abs(x - baseline)))
                  [CAST(floor((len(hist) - 1) / 2) AS BIGINT) + 1] AS mad FROM m)
SELECT fecha_cierre, distribuidor, monto, CAST(baseline AS DECIMAL(28,2)) AS baseline,
       CAST(mad AS DECIMAL(28,2)) AS mad,
       CASE WHEN monto > baseline THEN 'high' ELSE 'low' END AS direction
FROM m2 WHERE mad > 0 AND abs(monto - baseline) > 4 * mad
"""

ACTIVE_CUSTOMERS_WEEKLY_SQL = f"""
SELECT {week_start_sql('fecha_cierre')} AS semana_inicio,
       {folder_distributor_sql('archivo')} AS distribuidor,
       count(DISTINCT cliente) AS customers, count(*) AS lines
FROM ventas WHERE cliente IS NOT NULL AND fecha_cierre IS NOT NULL
GROUP BY 1, 2
"""

APPROX_TOP_SKUS_SQL = """
WITH c AS (SELECT trim(upper(sku)) AS sku, count(*) AS n FROM ventas WHERE sku IS NOT NULL
           GROUP BY 1)
SELECT sku, n AS est_lines FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

NEW_CUSTOMER_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT cliente, {week_start_sql('fecha_cierre')} AS wk FROM ventas
           WHERE cliente IS NOT NULL
             AND fecha_cierre BETWEEN DATE '2025-05-05' AND DATE '2025-12-28'),
c AS (SELECT cliente, min(wk) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_week, cohort_size,
             unnest(range(0, CAST((DATE '2025-12-22' - cohort_week) / 7 AS BIGINT) + 1)) AS k
      FROM s),
a AS (SELECT c.cohort_week, CAST((w.wk - c.cohort_week) / 7 AS BIGINT) AS k, count(*) AS active
      FROM w JOIN c USING (cliente) GROUP BY 1, 2)
SELECT g.cohort_week, CAST(g.k AS INTEGER) AS weeks_since, g.cohort_size,
       coalesce(a.active, 0) AS active, coalesce(a.active, 0)::DOUBLE / g.cohort_size AS retention
FROM g LEFT JOIN a ON g.cohort_week = a.cohort_week AND g.k = a.k
"""

VISIT_DAY_COMPLIANCE_SQL = _WITH + """
, v AS (SELECT sucursal, cliente, trim(lower(strip_accents(nfc_normalize(dia_visita)))) AS dia
        FROM snap),
days AS (SELECT DISTINCT sucursal, cliente, fecha_cierre FROM d WHERE fecha_cierre IS NOT NULL)
SELECT v.sucursal, v.cliente, v.dia AS dia_visita, count(*) AS sale_days,
       count(*) FILTER (WHERE isodow(days.fecha_cierre) =
         list_position(['lunes','martes','miercoles','jueves','viernes','sabado'], v.dia))
         AS on_visit_days,
       (count(*) FILTER (WHERE isodow(days.fecha_cierre) =
         list_position(['lunes','martes','miercoles','jueves','viernes','sabado'], v.dia)))::DOUBLE
         / count(*) AS share
FROM v JOIN days ON v.sucursal = days.sucursal AND v.cliente = days.cliente
WHERE v.dia IN ('lunes','martes','miercoles','jueves','viernes','sabado')
GROUP BY 1, 2, 3
"""

_PRICES = """
pr AS (SELECT archivo, sucursal, cliente, fecha_cierre, trim(upper(sku)) AS sku, venta_unidades,
              venta_importe, venta_importe::DOUBLE / venta_unidades::DOUBLE AS unit_price,
              CAST(date_trunc('month', fecha_cierre) AS DATE) AS month
       FROM d WHERE venta_unidades > 0 AND venta_importe > 0 AND sku IS NOT NULL
         AND fecha_cierre IS NOT NULL)
"""

PRICE_ANOMALIES_SQL = _WITH + ", " + _PRICES + f"""
, med AS (SELECT sku, month, {lower_median_sql('unit_price')} AS median_price FROM pr GROUP BY 1, 2),
dev AS (SELECT pr.*, med.median_price, abs(pr.unit_price - med.median_price) AS dv
        FROM pr JOIN med USING (sku, month)),
mad AS (SELECT sku, month, {lower_median_sql('dv')} AS mad FROM dev GROUP BY 1, 2)
SELECT archivo, sucursal, cliente, fecha_cierre, sku, venta_unidades, venta_importe, unit_price,
       median_price, mad
FROM dev JOIN mad USING (sku, month)
WHERE mad > 0 AND dv > 5 * mad
"""

WOW_GROWTH_SQL = _WITH + f"""
, w AS (SELECT distribuidor, {week_start_sql('fecha_cierre')} AS semana_inicio,
               CAST(sum(venta_importe) AS DECIMAL(28,2)) AS monto
        FROM dd WHERE fecha_cierre IS NOT NULL AND venta_importe IS NOT NULL GROUP BY 1, 2)
SELECT a.distribuidor, a.semana_inicio, a.monto, b.monto AS prev_monto,
       CASE WHEN b.monto <> 0 THEN a.monto::DOUBLE / b.monto::DOUBLE - 1 END AS growth
FROM w a LEFT JOIN w b ON a.distribuidor IS NOT DISTINCT FROM b.distribuidor
                      AND b.semana_inicio = a.semana_inicio - 7
"""

MONTH_TO_DATE_REVENUE_SQL = _WITH + ", " + _DAILY + """
SELECT fecha_cierre, distribuidor, monto AS monto_dia,
       CAST(sum(monto) OVER (PARTITION BY distribuidor, date_trunc('month', fecha_cierre)
                             ORDER BY fecha_cierre) AS DECIMAL(38,2)) AS monto_mtd
FROM daily WHERE monto IS NOT NULL
"""

REVENUE_ROLLUP_SQL = _WITH + """
, j AS (SELECT p.distribuidor, p.provincia_oficial AS provincia,
               upper(trim(regexp_replace(strip_accents(nfc_normalize(p.ciudad)), '\\s+', ' ', 'g')))
                 AS ciudad, d.venta_importe
        FROM d JOIN places p ON d.sucursal = p.sucursal AND d.cliente = p.cliente
        WHERE d.fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17')
SELECT CASE grouping(distribuidor, provincia, ciudad) WHEN 0 THEN 'ciudad'
         WHEN 1 THEN 'provincia' WHEN 3 THEN 'distribuidor' ELSE 'total' END AS level,
       distribuidor, provincia, ciudad, CAST(sum(venta_importe) AS DECIMAL(28,2)) AS monto,
       count(*) AS lines
FROM j GROUP BY ROLLUP (distribuidor, provincia, ciudad)
"""

WEEKDAY_UNITS_PIVOT_SQL = _WITH + """
SELECT distribuidor,
  CAST(coalesce(sum(venta_unidades) FILTER (WHERE isodow(fecha_cierre) = 1), 0) AS BIGINT) AS lun,
  CAST(coalesce(sum(venta_unidades) FILTER (WHERE isodow(fecha_cierre) = 2), 0) AS BIGINT) AS mar,
  CAST(coalesce(sum(venta_unidades) FILTER (WHERE isodow(fecha_cierre) = 3), 0) AS BIGINT) AS mie,
  CAST(coalesce(sum(venta_unidades) FILTER (WHERE isodow(fecha_cierre) = 4), 0) AS BIGINT) AS jue,
  CAST(coalesce(sum(venta_unidades) FILTER (WHERE isodow(fecha_cierre) = 5), 0) AS BIGINT) AS vie,
  CAST(coalesce(sum(venta_unidades) FILTER (WHERE isodow(fecha_cierre) = 6), 0) AS BIGINT) AS sab,
  CAST(coalesce(sum(venta_unidades) FILTER (WHERE isodow(fecha_cierre) = 7), 0) AS BIGINT) AS dom
FROM dd WHERE fecha_cierre IS NOT NULL AND venta_unidades IS NOT NULL
GROUP BY 1
"""

ABC_CLASSIFICATION_SQL = _WITH + """
, m AS (SELECT distribuidor, trim(upper(sku)) AS sku,
               CAST(sum(venta_importe) AS DECIMAL(28,2)) AS monto
        FROM dd WHERE sku IS NOT NULL AND venta_importe IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, sum(monto) OVER (PARTITION BY distribuidor ORDER BY monto DESC, sku
                                 ROWS UNBOUNDED PRECEDING)::DOUBLE AS cum,
             sum(monto) OVER (PARTITION BY distribuidor)::DOUBLE AS tot
      FROM m WHERE monto > 0)
SELECT distribuidor, sku, monto, cum / tot AS cum_share,
       CASE WHEN (cum - monto::DOUBLE) / tot < 0.8 THEN 'A'
            WHEN (cum - monto::DOUBLE) / tot < 0.95 THEN 'B' ELSE 'C' END AS class
FROM c
"""

MARKET_SHARE_BY_PROVINCE_SQL = _WITH + """
, g AS (SELECT p.provincia_oficial AS provincia, p.distribuidor,
               CAST(sum(d.venta_importe) AS DECIMAL(28,2)) AS monto
        FROM d JOIN places p ON d.sucursal = p.sucursal AND d.cliente = p.cliente
        WHERE p.provincia_oficial IS NOT NULL AND p.distribuidor IS NOT NULL
        GROUP BY 1, 2)
SELECT provincia, distribuidor, monto,
       CASE WHEN sum(monto) OVER (PARTITION BY provincia) <> 0
            THEN monto::DOUBLE / (sum(monto) OVER (PARTITION BY provincia))::DOUBLE END AS share
FROM g
"""

TOP_OUTLETS_BY_PROVINCE_SQL = _WITH + """
, m AS (SELECT p.provincia_oficial AS provincia, d.sucursal, d.cliente,
               CAST(sum(d.venta_importe) AS DECIMAL(28,2)) AS monto
        FROM d JOIN places p ON d.sucursal = p.sucursal AND d.cliente = p.cliente
        WHERE d.fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17'
          AND d.venta_importe IS NOT NULL AND p.provincia_oficial IS NOT NULL
        GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY provincia ORDER BY monto DESC) AS INTEGER) AS rank
      FROM m)
SELECT provincia, sucursal, cliente, monto, rank FROM r WHERE rank <= 5
"""

PRICE_INDEX_MONTHLY_SQL = _WITH + ", " + _PRICES + f"""
, m AS (SELECT sku, month, {lower_median_sql('unit_price')} AS median_price, count(*) AS lines
        FROM pr WHERE fecha_cierre BETWEEN DATE '2025-05-01' AND DATE '2025-12-31'
        GROUP BY 1, 2)
SELECT m.sku, m.month, m.median_price, m.lines,
       100.0 * m.median_price / b.median_price AS price_index
FROM m LEFT JOIN m b ON m.sku = b.sku AND b.month = DATE '2025-05-01'
"""

ROLLING_UNITS_4W_SQL = _WITH + f"""
, w AS (SELECT distribuidor, trim(upper(sku)) AS sku,
               {week_start_sql('fecha_cierre')} AS semana_inicio,
               CAST(sum(venta_unidades) AS BIGINT) AS units
        FROM dd WHERE fecha_cierre IS NOT NULL AND sku IS NOT NULL
          AND venta_unidades IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.distribuidor, a.sku, a.semana_inicio, a.units, CAST(sum(b.units) AS BIGINT) AS units_4w
FROM w a JOIN w b ON a.distribuidor IS NOT DISTINCT FROM b.distribuidor AND a.sku = b.sku
  AND b.semana_inicio BETWEEN a.semana_inicio - 21 AND a.semana_inicio
GROUP BY 1, 2, 3, 4
"""

LATE_RESTATEMENT_SQL = f"""
WITH r AS (
  SELECT {week_start_sql('fecha_cierre')} AS semana_inicio,
         {folder_distributor_sql('archivo')} AS distribuidor,
         try_strptime(NULLIF(regexp_extract(archivo, 'Venta_Clientes_([0-9]{{8}})', 1), ''),
                      '%Y%m%d')::DATE AS fd,
         venta_importe
  FROM ventas WHERE fecha_cierre IS NOT NULL)
SELECT semana_inicio, distribuidor,
  CAST(coalesce(sum(venta_importe) FILTER (WHERE fd <= semana_inicio + 7), 0) AS DECIMAL(28,2))
    AS first_monto,
  CAST(coalesce(sum(venta_importe), 0) AS DECIMAL(28,2)) AS final_monto,
  CAST(coalesce(sum(venta_importe), 0)
       - coalesce(sum(venta_importe) FILTER (WHERE fd <= semana_inicio + 7), 0) AS DECIMAL(29,2))
    AS restated,
  count(*) - count(*) FILTER (WHERE fd <= semana_inicio + 7) AS late_lines
FROM r GROUP BY 1, 2
"""

SALES_OUTSIDE_ACCOUNT_LIFE_SQL = _WITH + """
, j AS (SELECT s.distribuidor,
               CASE WHEN v.fecha_cierre > s.fecha_baja THEN 'after_baja'
                    WHEN v.fecha_cierre < s.fecha_alta THEN 'before_alta' END AS reason,
               v.venta_importe
        FROM ventas v JOIN snap s ON v.sucursal = s.sucursal AND v.cliente = s.cliente)
SELECT distribuidor, reason, count(*) AS lines, CAST(sum(venta_importe) AS DECIMAL(28,2)) AS monto
FROM j WHERE reason IS NOT NULL GROUP BY 1, 2
"""

EXECUTIVE_SUMMARY_SQL = _WITH + f"""
, k AS (SELECT {folder_distributor_sql('archivo')} AS distribuidor FROM ventas
        UNION SELECT {folder_distributor_sql('archivo')} FROM stock
        UNION SELECT distribuidor FROM snap),
s AS (SELECT distribuidor, sum(coalesce(venta_importe, 0)) AS monto,
             sum(coalesce(venta_unidades, 0)) AS unidades, count(DISTINCT cliente) AS customers
      FROM dd WHERE fecha_cierre BETWEEN DATE '2025-08-24' AND DATE '2025-11-17' GROUP BY 1),
dt AS (SELECT distribuidor, sum(deuda_vencida) FILTER (WHERE deuda_vencida > 0) AS total_deuda
       FROM snap GROUP BY 1),
st AS (SELECT distribuidor, sum(coalesce(stock, 0)) AS stock_units
       FROM (SELECT DISTINCT {folder_distributor_sql('archivo')} AS distribuidor, sucursal, sku,
                    stock FROM stock WHERE fecha_cierre = DATE '2025-11-16')
       GROUP BY 1)
SELECT k.distribuidor, CAST(coalesce(s.monto, 0) AS DECIMAL(28,2)) AS monto,
       CAST(coalesce(s.unidades, 0) AS BIGINT) AS unidades,
       CAST(coalesce(s.customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(dt.total_deuda, 0) AS DECIMAL(28,2)) AS total_deuda,
       CAST(coalesce(st.stock_units, 0) AS BIGINT) AS stock_units
FROM k LEFT JOIN s USING (distribuidor) LEFT JOIN dt USING (distribuidor)
     LEFT JOIN st USING (distribuidor)
WHERE k.distribuidor IS NOT NULL
"""
