"""Column lists, types and file markers of the three distributor feeds.

The raw tables keep the feeds' Spanish column names because dashboards and
distributors use them as the data contract.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Master feed columns, in file order.
MAESTRO_COLUMNS: list[tuple[str, T.DataType]] = [
    ("sucursal", T.LongType()),
    ("cliente", T.LongType()),
    ("distribuidor", T.LongType()),
    ("provincia", T.StringType()),
    ("ciudad", T.StringType()),
    ("tipo_negocio", T.StringType()),
    ("coordenada_latitud", T.DoubleType()),
    ("coordenada_longitud", T.DoubleType()),
    ("nombre_cliente", T.StringType()),
    ("razon_social", T.StringType()),
    ("cuit", T.StringType()),
    ("telefono", T.StringType()),
    ("dia_visita", T.StringType()),
    ("fecha_alta", T.DateType()),
    ("fecha_baja", T.DateType()),
    ("deuda_vencida", MONEY),
]

# Sales feed columns, in file order.
VENTAS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("sucursal", T.LongType()),
    ("cliente", T.LongType()),
    ("fecha_cierre", T.DateType()),
    ("sku", T.StringType()),
    ("condicion_venta", T.StringType()),
    ("venta_unidades", T.LongType()),
    ("venta_importe", MONEY),
]

# Stock feed columns, in file order.
STOCK_COLUMNS: list[tuple[str, T.DataType]] = [
    ("sucursal", T.LongType()),
    ("fecha_cierre", T.DateType()),
    ("sku", T.StringType()),
    ("producto", T.StringType()),
    ("unidad", T.StringType()),
    ("stock", T.LongType()),
    ("distribuidor", T.LongType()),
]


class Feed:
    """One distributor feed: its name, file markers and columns.

    ``day_counts``: its files may write a date as the number of days since 1970-01-01.
    """

    def __init__(self, name: str, folder: str, prefix: str, table: str, columns, day_counts: bool = False):
        self.name = name
        self.folder = folder
        self.prefix = prefix
        self.table = table
        self.columns = columns
        self.day_counts = day_counts

    @property
    def marker(self) -> str:
        """Case-sensitive path fragment that identifies the feed's files."""
        return f"/{self.folder}/{self.prefix}"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def header(self) -> str:
        return ",".join(self.column_names)

    def raw_schema(self) -> T.StructType:
        fields = [T.StructField(c, t, True) for c, t in self.columns]
        fields.append(T.StructField("archivo", T.StringType(), True))
        return T.StructType(fields)


MAESTRO = Feed("maestro", "maestro", "Maestro_", "Maestro", MAESTRO_COLUMNS, day_counts=True)
VENTAS = Feed("ventas", "ventas", "Venta_Clientes_", "Ventas", VENTAS_COLUMNS)
STOCK = Feed("stock", "stock", "StockPeriodo_", "Stock", STOCK_COLUMNS)

FEEDS = {f.name: f for f in (MAESTRO, VENTAS, STOCK)}

# The five distributors whose folders the per-feed (strict) loader reads.
LISTED_DISTRIBUTORS = (1, 2, 3, 4, 5)

# Output columns of the star-schema tables and marts, in table order.
DIM_SUCURSAL_COLUMNS = [
    "sucursal_id", "sucursal", "provincia", "ciudad", "tipo_negocio", "distribuidor",
    "coordenada_latitud", "coordenada_longitud",
]
DIM_CLIENTE_COLUMNS = [
    "cliente_id", "cliente", "nombre_cliente", "razon_social", "cuit", "telefono", "provincia",
    "ciudad", "dia_visita", "fecha_alta", "fecha_baja", "deuda_vencida", "distribuidor",
]
DIM_PRODUCTO_COLUMNS = ["producto", "sku", "unidad"]
DIM_DISTRIBUIDOR_COLUMNS = [
    "distribuidor", "provincia", "ciudad", "filtro_distribuidor", "filtro_provincia",
]
DIM_FECHA_COLUMNS = ["fecha_cierre", "semana", "semana_inicio"]
FACT_VENTAS_COLUMNS = [
    "venta_id", "sucursal_id", "cliente_id", "fecha_cierre", "sku", "condicion_venta",
    "venta_unidades", "venta_importe", "distribuidor",
]
FACT_STOCK_COLUMNS = ["sucursal_id", "fecha_cierre", "sku", "stock", "distribuidor"]
FINANZAS_COLUMNS = [
    "ciudad", "cliente_id", "cuit", "deuda_vencida", "distribuidor", "filtro_distribuidor",
    "filtro_provincia", "nombre_cliente", "provincia", "telefono",
]
LOGISTICA_COLUMNS = [
    "ciudad", "distribuidor", "fecha_cierre", "filtro_distribuidor", "filtro_provincia",
    "producto", "provincia", "sku", "stock", "unidad",
]
MARKETING_COLUMNS = [
    "ciudad", "distribuidor", "filtro_distribuidor", "filtro_provincia", "monto_total",
    "producto", "provincia", "semana", "semana_inicio", "venta_unidades_total",
]
