"""Cleaned views of the raw feeds that the analytic reports start from.

* ``dedup_ventas`` removes re-sent files and lines repeated inside a file.
* ``maestro_latest_snapshot`` keeps the newest master line per (outlet,
  customer), so joins to it never multiply sales.
* ``normalize_provinces`` maps hand-typed province spellings to official names.

All three are single aggregations with bounded reducers (count, max of a struct).
For outlets and provinces they are partial, so a hot key is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.paths import canonical_file, distributor_from_path, file_date_from_path
from starmart.functions.text import official_province
from starmart.schemas import MAESTRO, VENTAS

SALES_LINE = [c for c in VENTAS.column_names]
DEDUP_KEY = ["archivo", *SALES_LINE]
# A split of a Parquet file holds about 15 million sales lines; a task should compare one million of them.
PARTS_PER_SPLIT = 16


def dedup_ventas(ventas: DataFrame) -> DataFrame:
    """One row per distinct (canonical file, sales line), with the number of copies.

    The canonical file drops '_reenvio' from the path, so a re-sent copy of a
    file collapses into the original; equal lines in different files stay apart.
    The number of tasks follows the size of ``ventas``, a stored table, so that a
    task needs no more memory for more sales.
    """
    parts = PARTS_PER_SPLIT * ventas.rdd.getNumPartitions()
    keyed = ventas.select(canonical_file(F.col("archivo")).alias("archivo"), *SALES_LINE)
    # Hardly any line repeats, so combining before the shuffle would only fill a task's memory with its whole split.
    return keyed.repartition(parts, *DEDUP_KEY).groupBy(*DEDUP_KEY).agg(F.count(F.lit(1)).alias("copies")).select(
        *DEDUP_KEY, "copies")


def with_folder_distributor(df: DataFrame) -> DataFrame:
    """Add ``distribuidor``: K of the 'distribuidor_K' folder of ``archivo``."""
    return df.withColumn("distribuidor", distributor_from_path(F.col("archivo")))


MAESTRO_ATTRS = MAESTRO.column_names
SNAPSHOT_COLUMNS = [*MAESTRO_ATTRS, "archivo", "file_date", "n_versions"]


def maestro_latest_snapshot(maestro: DataFrame) -> DataFrame:
    """The newest master line of each (sucursal, cliente) pair.

    Newest means the latest file date, then the greatest path, then the
    greatest line comparing the master columns in order with NULLs lowest.
    ``max`` over a struct is a partial aggregate, so the choice needs no
    window and no single task ever holds a whole key's history.
    """
    dated = (maestro.where(F.col("sucursal").isNotNull() & F.col("cliente").isNotNull())
             .withColumn("file_date", file_date_from_path(F.col("archivo"), MAESTRO.prefix)))
    pick = F.max(F.struct("file_date", "archivo", *MAESTRO_ATTRS)).alias("pick")
    grouped = dated.groupBy("sucursal", "cliente").agg(
        pick, F.count(F.lit(1)).alias("n_versions"))
    return grouped.select(
        *[F.col(f"pick.{c}").alias(c) for c in MAESTRO_ATTRS],
        F.col("pick.archivo").alias("archivo"),
        F.col("pick.file_date").alias("file_date"),
        "n_versions",
    )


def normalize_provinces(maestro: DataFrame) -> DataFrame:
    """Each distinct province spelling, its official name (or NULL) and its row count."""
    counted = (maestro.where(F.col("provincia").isNotNull())
               .groupBy("provincia").agg(F.count(F.lit(1)).alias("rows")))
    return counted.select("provincia", official_province(F.col("provincia")).alias("canonical"),
                          "rows")


# Reference SQL (DuckDB, feeds registered as views).
DEDUP_VENTAS_SQL = """
SELECT replace(archivo, '_reenvio', '') AS archivo, sucursal, cliente, fecha_cierre, sku,
       condicion_venta, venta_unidades, venta_importe, count(*) AS copies
FROM ventas
GROUP BY ALL
"""

MAESTRO_LATEST_SNAPSHOT_SQL = """
WITH d AS (
  SELECT *, CASE WHEN regexp_extract(archivo, 'Maestro_([0-9]{8})', 1) <> ''
            THEN try_strptime(regexp_extract(archivo, 'Maestro_([0-9]{8})', 1), '%Y%m%d')::DATE
            END AS file_date
  FROM maestro WHERE sucursal IS NOT NULL AND cliente IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY sucursal, cliente ORDER BY
      file_date DESC NULLS LAST, archivo DESC NULLS LAST, sucursal DESC NULLS LAST,
      cliente DESC NULLS LAST, distribuidor DESC NULLS LAST, provincia DESC NULLS LAST,
      ciudad DESC NULLS LAST, tipo_negocio DESC NULLS LAST, coordenada_latitud DESC NULLS LAST,
      coordenada_longitud DESC NULLS LAST, nombre_cliente DESC NULLS LAST,
      razon_social DESC NULLS LAST, cuit DESC NULLS LAST, telefono DESC NULLS LAST,
      dia_visita DESC NULLS LAST, fecha_alta DESC NULLS LAST, fecha_baja DESC NULLS LAST,
      deuda_vencida DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY sucursal, cliente) AS n_versions
  FROM d)
SELECT sucursal, cliente, distribuidor, provincia, ciudad, tipo_negocio, coordenada_latitud,
       coordenada_longitud, nombre_cliente, razon_social, cuit, telefono, dia_visita,
       fecha_alta, fecha_baja, deuda_vencida, archivo, file_date, n_versions
FROM r WHERE rn = 1
"""

# Official names and aliases as a DuckDB relation, for the reference SQL below.
PROVINCE_FORMS_SQL = """
province_forms(form, canonical) AS (
  SELECT lower(strip_accents(name)), name FROM (VALUES
    ('Buenos Aires'), ('Catamarca'), ('Chaco'), ('Chubut'), ('Ciudad Autónoma de Buenos Aires'),
    ('Córdoba'), ('Corrientes'), ('Entre Ríos'), ('Formosa'), ('Jujuy'), ('La Pampa'),
    ('La Rioja'), ('Mendoza'), ('Misiones'), ('Neuquén'), ('Río Negro'), ('Salta'),
    ('San Juan'), ('San Luis'), ('Santa Cruz'), ('Santa Fe'), ('Santiago del Estero'),
    ('Tierra del Fuego'), ('Tucumán')) t(name)
  UNION ALL SELECT * FROM (VALUES
    ('caba', 'Ciudad Autónoma de Buenos Aires'), ('capital federal', 'Ciudad Autónoma de Buenos Aires'),
    ('bs as', 'Buenos Aires'), ('sgo del estero', 'Santiago del Estero'),
    ('t del fuego', 'Tierra del Fuego')) a(form, canonical))
"""


def province_form_sql(expr: str) -> str:
    """DuckDB expression for the comparable form of a province spelling."""
    return (f"trim(regexp_replace(replace(lower(strip_accents(nfc_normalize({expr}))), '.', ''), "
            f"'\\s+', ' ', 'g'))")


NORMALIZE_PROVINCES_SQL = f"""
WITH {PROVINCE_FORMS_SQL}
SELECT m.provincia, f.canonical, count(*) AS rows
FROM maestro m LEFT JOIN province_forms f ON {province_form_sql('m.provincia')} = f.form
WHERE m.provincia IS NOT NULL
GROUP BY m.provincia, f.canonical
"""
