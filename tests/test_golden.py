"""The star schema and marts on the hand-worked example."""

import datetime as dt
from decimal import Decimal

from starmart.plans import dimensions as D
from starmart.plans import facts as FX
from starmart.plans import marts as M
from tests import golden


def _null_safe(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _tuples(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_null_safe)


def test_dimensions(spark):
    maestro, ventas, stock = golden.frames(spark)
    suc = D.dim_sucursal(maestro)
    assert _tuples(suc, ["sucursal_id", "sucursal", "provincia"]) == [
        (1, 10, "Jujuy"), (2, 10, "Salta"), (3, 20, "Chaco"), (4, 30, "Chubut")]
    cli = D.dim_cliente(maestro)
    assert _tuples(cli, ["cliente_id", "cliente"]) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert _tuples(D.dim_producto(stock), ["producto", "sku", "unidad"]) == sorted([
        ("Yerba", "A", "kg"), ("Arroz", "B", "kg"), ("Arroz", "B", "caja")], key=_null_safe)
    dist = D.dim_distribuidor(suc)
    got = {r["distribuidor"]: (r["provincia"], r["ciudad"], r["filtro_provincia"])
           for r in dist.collect()}
    assert got == {None: ("Chubut", "Trelew", "Chubut"), 1: ("Jujuy", "Tilcara", "Jujuy"),
                   2: ("Chaco", "Charata", "Chaco")}
    fecha = {r["fecha_cierre"]: r["semana"] for r in D.dim_fecha(ventas, stock).collect()}
    d = dt.date
    assert fecha == {d(2025, 8, 24): 34, d(2025, 8, 25): 35, d(2025, 9, 1): 36,
                     d(2025, 11, 16): 46, d(2025, 11, 17): 47, d(2025, 11, 18): 47}


def test_fact_ventas_numbering_and_multiplication(spark):
    maestro, ventas, stock = golden.frames(spark)
    fv = FX.fact_ventas(ventas, D.dim_sucursal(maestro), D.dim_cliente(maestro),
                        D.dim_producto(stock))
    got = _tuples(fv, ["venta_id", "sucursal_id", "cliente_id", "fecha_cierre", "sku",
                       "venta_unidades", "venta_importe", "distribuidor"])
    d = dt.date
    m = Decimal
    assert got == [
        (1, 3, 3, d(2025, 8, 24), "A", 1, m("1.00"), 2),
        (2, 1, 1, d(2025, 8, 25), "A", 1, m("10.00"), 1),
        (3, 2, 1, d(2025, 8, 25), "A", 1, m("10.00"), 1),
        (4, None, 2, d(2025, 9, 1), "A", 4, m("40.00"), 1),
        (5, 3, 3, d(2025, 9, 1), None, 1, m("4.00"), 2),
        (6, 4, 4, d(2025, 9, 1), "A", 1, m("5.00"), None),
        (7, 3, None, d(2025, 9, 1), "A", 1, m("3.00"), None),
        (8, 3, 3, d(2025, 11, 16), "B", 2, m("30.00"), 2),
        (9, 3, 3, d(2025, 11, 16), "B", 2, m("30.00"), 2),
        (10, 3, 3, d(2025, 11, 17), "A", 1, m("2.00"), 2),
    ]


def test_fact_stock_keeps_unknown_outlets(spark):
    maestro, _, stock = golden.frames(spark)
    fs = FX.fact_stock(stock, D.dim_sucursal(maestro))
    got = _tuples(fs, ["sucursal_id", "fecha_cierre", "sku", "stock", "distribuidor"])
    d = dt.date
    assert got == [(1, d(2025, 8, 24), "A", 5, 1), (2, d(2025, 8, 24), "A", 5, 1),
                   (3, d(2025, 11, 17), "B", 7, 2), (3, d(2025, 11, 18), "B", 9, 2),
                   (None, d(2025, 9, 1), "A", 3, 1)]


def test_marts(spark):
    maestro, ventas, stock = golden.frames(spark)
    suc, cli = D.dim_sucursal(maestro), D.dim_cliente(maestro)
    prod, dist = D.dim_producto(stock), D.dim_distribuidor(suc)
    fecha = D.dim_fecha(ventas, stock)
    fin = M.dm_finanzas(cli, dist)
    assert _tuples(fin, ["ciudad", "cliente_id", "deuda_vencida", "distribuidor",
                         "filtro_provincia"]) == sorted([
        ("Orán", 1, Decimal("100.00"), 1, "Salta"), ("Tilcara", 2, Decimal("0.00"), 1, "Jujuy"),
        ("Charata", 3, Decimal("50.00"), 2, "Chaco")], key=_null_safe)
    log = M.dm_logistica(FX.fact_stock(stock, suc), suc, dist, prod)
    d = dt.date
    assert _tuples(log, ["ciudad", "distribuidor", "fecha_cierre", "filtro_provincia", "producto",
                         "provincia", "sku", "stock", "unidad"]) == sorted([
        ("Tilcara", 1, d(2025, 8, 24), "Jujuy", "Yerba", "Jujuy", "A", 5, "kg"),
        ("Orán", 1, d(2025, 8, 24), "Jujuy", "Yerba", "Salta", "A", 5, "kg"),
        ("Charata", 2, d(2025, 11, 17), "Chaco", "Arroz", "Chaco", "B", 7, "kg"),
        ("Charata", 2, d(2025, 11, 17), "Chaco", "Arroz", "Chaco", "B", 7, "caja")],
        key=_null_safe)
    mk = M.dm_marketing(FX.fact_ventas(ventas, suc, cli, prod), cli, dist, prod, fecha)
    assert _tuples(mk, ["ciudad", "distribuidor", "filtro_provincia", "monto_total", "producto",
                        "provincia", "semana", "semana_inicio", "venta_unidades_total"]) == sorted([
        ("Orán", 1, "Jujuy", Decimal("20.00"), "Yerba", "Salta", 35, d(2025, 8, 25), 2),
        ("Tilcara", 1, "Jujuy", Decimal("40.00"), "Yerba", "Jujuy", 36, d(2025, 9, 1), 4),
        ("Charata", 2, "Chaco", Decimal("120.00"), "Arroz", "Chaco", 46, d(2025, 11, 10), 8)],
        key=_null_safe)
