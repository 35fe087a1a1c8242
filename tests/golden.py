"""A hand-worked example of 16 feed rows and the tables it must produce.

The rows are made up for the tests. They exercise repeated keys (which
multiply facts), unknown keys (kept by facts, dropped by marts), the window
edges and a SKU sold but never stocked.
"""

import datetime as dt
from decimal import Decimal

from starmart.schemas import MAESTRO, STOCK, VENTAS

D = dt.date


def _rows(feed, partial: list[dict]) -> list[tuple]:
    return [tuple(r.get(c) for c in feed.column_names) + ("data/test.csv",) for r in partial]


MAESTRO_ROWS = _rows(MAESTRO, [
    dict(sucursal=10, cliente=1, distribuidor=1, provincia="Salta", ciudad="Orán",
         deuda_vencida=Decimal("100.00")),
    dict(sucursal=10, cliente=2, distribuidor=1, provincia="Jujuy", ciudad="Tilcara",
         deuda_vencida=Decimal("0.00")),
    dict(sucursal=20, cliente=3, distribuidor=2, provincia="Chaco", ciudad="Charata",
         deuda_vencida=Decimal("50.00")),
    dict(sucursal=30, cliente=4, distribuidor=None, provincia="Chubut", ciudad="Trelew",
         deuda_vencida=Decimal("7.00")),
])

STOCK_ROWS = _rows(STOCK, [
    dict(sucursal=10, fecha_cierre=D(2025, 8, 24), sku="A", producto="Yerba", unidad="kg",
         stock=5, distribuidor=1),
    dict(sucursal=20, fecha_cierre=D(2025, 11, 17), sku="B", producto="Arroz", unidad="kg",
         stock=7, distribuidor=2),
    dict(sucursal=20, fecha_cierre=D(2025, 11, 18), sku="B", producto="Arroz", unidad="caja",
         stock=9, distribuidor=2),
    dict(sucursal=99, fecha_cierre=D(2025, 9, 1), sku="A", producto="Yerba", unidad="kg",
         stock=3, distribuidor=1),
])


def _sale(s, c, d, sku, u, amount):
    return dict(sucursal=s, cliente=c, fecha_cierre=d, sku=sku, venta_unidades=u,
                venta_importe=Decimal(amount))


VENTAS_ROWS = _rows(VENTAS, [
    _sale(10, 1, D(2025, 8, 25), "A", 1, "10.00"),
    _sale(20, 3, D(2025, 11, 16), "B", 2, "30.00"),
    _sale(20, 3, D(2025, 8, 24), "A", 1, "1.00"),
    _sale(20, 3, D(2025, 11, 17), "A", 1, "2.00"),
    _sale(20, 9, D(2025, 9, 1), "A", 1, "3.00"),
    _sale(20, 3, D(2025, 9, 1), "Z", 1, "4.00"),
    _sale(99, 2, D(2025, 9, 1), "A", 4, "40.00"),
    _sale(30, 4, D(2025, 9, 1), "A", 1, "5.00"),
])


def frames(spark):
    return (spark.createDataFrame(MAESTRO_ROWS, MAESTRO.raw_schema()),
            spark.createDataFrame(VENTAS_ROWS, VENTAS.raw_schema()),
            spark.createDataFrame(STOCK_ROWS, STOCK.raw_schema()))
