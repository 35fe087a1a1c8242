"""Whole loads of made-up landing batches without faults, and one very long file."""

import datetime as dt

import pytest

from starmart.jobs import landing as jobs
from starmart.jobs import operators
from starmart.plans.master import customer_entity_resolution
from starmart.schemas import MAESTRO, STOCK, VENTAS
from starmart.sources import landing as L

RECEIVED = dt.datetime(2026, 1, 6, 12, tzinfo=dt.timezone.utc)
SALE = "10,20,2026-01-05,P000001,CONTADO,3,45.50"


def _batch(spark, files):
    return spark.createDataFrame([(k, v, RECEIVED) for k, v in files.items()], "ruta string, contenido string, recibido timestamp")


def test_all_feeds_of_a_clean_batch_are_loaded(spark, scratch_dir):
    master = "10,20,1,Salta,Salta,kiosco,-24.7,-65.4,Uno,Uno SA,20-11111111-2,3874000000,lunes,2020-01-01,,0.00"
    stock = "10,2026-01-04,P000001,agua,un,7,1"
    files = {f"data/distribuidor_1/{f.folder}/{f.prefix}20260105_D0001.csv": f"{f.header}\n" + "\n".join(lines)
             for f, lines in ((MAESTRO, [master]), (VENTAS, [SALE, SALE]), (STOCK, [stock] * 3))}
    _batch(spark, files).write.parquet(f"{scratch_dir}/landing_files.parquet")
    report = [tuple(r) for r in jobs.load_raw_all(spark, scratch_dir).collect()]
    assert [n for _, n in report] == [1, 2, 3]


def test_a_long_file_is_loaded(spark):
    path = "data/distribuidor_1/ventas/Venta_Clientes_20260105_D0001.csv"
    batch = _batch(spark, {path: f"{VENTAS.header}\n" + "\n".join([SALE] * 100_000)})
    assert L.load_feed(batch, VENTAS).selectExpr("sum(venta_unidades) AS n").first().n == 300_000


def test_arrival_delay_does_not_depend_on_the_session_time_zone(spark):
    batch = _batch(spark, {"data/distribuidor_1/ventas/Venta_Clientes_20260105_D0001.csv": ""})
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
    try:
        assert L.landing_arrival_delay(batch).first().delay_hours == 36
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_long_chain_of_shared_phones_is_one_firm(spark):
    rows = [(i, None, f"38740{(i + k) // 2:05d}") for i in range(300) for k in (0, 1)]
    found = customer_entity_resolution(spark.createDataFrame(rows, "cliente long, cuit string, telefono string")).collect()
    assert {(r.entity_id, r.component_size) for r in found} == {(0, 300)} and len(found) == 300


def test_scan_of_a_batch_without_feed_files_fails(spark, data_dir, scratch_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.001/landing_files.parquet")
    files.limit(0).write.parquet(f"{scratch_dir}/landing_files.parquet")
    with pytest.raises(L.LandingError, match="no landing file"):
        operators.landing_scan(spark, scratch_dir)
    assert operators.landing_scan(spark, f"{data_dir}/sf0.001").count() > 0
