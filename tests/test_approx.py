"""Approximate reports stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from starmart.functions.paths import distributor_from_path
from starmart.plans import cleaning, sales
from starmart.sources import tables


def test_approx_active_customers_within_tolerance(spark, data_dir):
    ventas = tables.ventas(spark, f"{data_dir}/sf0.01")
    exact = {(r.semana_inicio, r.distribuidor): r.customers
             for r in sales.active_customers_weekly(ventas).collect()}
    approx = {(r.semana_inicio, r.distribuidor): r.customers_approx
              for r in sales.approx_active_customers_weekly(ventas).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
    assert all(approx[k] == v for k, v in exact.items() if v <= 100)


def test_approx_quantiles_rank_error(spark, data_dir):
    ventas = tables.ventas(spark, f"{data_dir}/sf0.01")
    q = {r.distribuidor: r for r in sales.approx_sales_quantiles(ventas).collect()}
    d = (cleaning.dedup_ventas(ventas).where(F.col("venta_importe") > 0)
         .select(distributor_from_path(F.col("archivo")).alias("d"), "venta_importe"))
    amounts = {}
    for r in d.collect():
        amounts.setdefault(r.d, []).append(r.venta_importe)
    assert set(q) == set(amounts)
    for dist, vals in amounts.items():
        for col, target in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[dist][col]
            assert v in vals
            frac = sum(1 for x in vals if x <= v) / len(vals)
            assert abs(frac - target) <= 0.01


def test_sample_is_reproducible_and_bounded(spark, data_dir):
    ventas = tables.ventas(spark, f"{data_dir}/sf0.01")
    a = sales.sample_sales_audit(ventas, 0.05, seed=11)
    b = sales.sample_sales_audit(ventas.repartition(13), 0.05, seed=11)
    rows_a = sorted(map(repr, a.collect()))
    assert rows_a == sorted(map(repr, b.collect()))
    dedup = cleaning.dedup_ventas(ventas)
    assert a.exceptAll(dedup).count() == 0
    n = {r.d: r.n for r in dedup.groupBy(distributor_from_path(F.col("archivo")).alias("d"))
         .agg(F.count("*").alias("n")).collect()}
    k = {r.d: r.n for r in a.groupBy(distributor_from_path(F.col("archivo")).alias("d"))
         .agg(F.count("*").alias("n")).collect()}
    for d, total in n.items():
        mean = total * 0.05
        assert abs(k.get(d, 0) - mean) <= 4 * math.sqrt(mean * 0.95) + 1
    other = sales.sample_sales_audit(ventas, 0.05, seed=12)
    assert sorted(map(repr, other.collect())) != rows_a
