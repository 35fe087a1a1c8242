"""Landing batches: each keeps what earlier ones brought, and readers see whole publishes only."""

import datetime as dt

import pytest

from starmart import __main__ as command
from starmart.jobs import landing as jobs
from starmart.schemas import FEEDS, MAESTRO, STOCK, VENTAS
from starmart.sources import batches as B
from starmart.sources.warehouse import Warehouse, read_published

RECEIVED = dt.datetime(2026, 1, 5)
PATH = "data/distribuidor_1/ventas/Venta_Clientes_2026010{}_D0001.csv"


# Files of made-up sales, master and stock lines.
def sales(*skus):
    return f"{VENTAS.header}\n" + "".join(f"1,2,2025-10-06,{s},X,1,2.50\n" for s in skus)


def batch(spark, files):
    return spark.createDataFrame([(k, v, RECEIVED) for k, v in files.items()], "ruta string, contenido string, recibido timestamp")


OTHER_FEEDS = {
    "data/distribuidor_1/maestro/Maestro_20260105_D0001.csv": f"{MAESTRO.header}\n1,2,1,Salta,Salta,kiosco,,,N,N,,,lunes,20105,,3\n",
    "data/distribuidor_1/stock/StockPeriodo_20260105_D0001.csv": f"{STOCK.header}\n1,2025-10-05,A,Arroz,kg,5,1\n",
}


@pytest.fixture()
def warehouse(spark, scratch_dir, monkeypatch):
    """A new warehouse whose raw tables hold one sales file loaded before any batch."""
    monkeypatch.setattr("starmart.sources.warehouse.warehouse_root", lambda _: f"{scratch_dir}/wh")
    wh = Warehouse(spark)
    for feed in FEEDS.values():
        wh.stage(f"raw.{feed.table}", spark.createDataFrame([], feed.raw_schema()))
    wh.append("raw.Ventas", jobs.L.load_feed(batch(spark, {PATH.format(1): sales("A", "B")}), VENTAS))
    wh.publish()
    return wh


def loaded(spark):
    return sorted((r.archivo[-13:-10], r.sku) for r in read_published(spark, "raw.Ventas").collect())


def test_batches_add_up_and_applying_them_again_changes_nothing(spark, warehouse):
    first = batch(spark, {PATH.format(1): sales("A", "C"), PATH.format(2): sales("D"), PATH.format(3): "wrong,header\n1,2\n"})
    second = batch(spark, {PATH.format(2): sales("E", "E"), PATH.format(3): sales("F"), PATH.format(1): sales() + "too,short?\n"})
    jobs.land_batch(spark, first, 1)
    assert loaded(spark) == [("101", "A"), ("101", "C"), ("102", "D")]
    jobs.land_batch(spark, second, 2)
    after = loaded(spark)
    assert after == [("101", "A"), ("101", "C"), ("102", "E"), ("102", "E"), ("103", "F")]
    log = sorted(map(repr, read_published(spark, B.LOG_TABLE).collect()))
    for again, number in ((second, 2), (first, 1)):
        jobs.land_batch(spark, again, number)
        assert loaded(spark) == after
        assert sorted(map(repr, read_published(spark, B.LOG_TABLE).collect())) == log
    aside = {(r.batch, r.ruta[-13:-10], r.reason): r.contenido for r in read_published(spark, B.REJECTED_TABLE).collect()}
    assert aside == {(1, "103", "header"): "wrong,header\n1,2\n", (2, "101", "bad_lines"): sales() + "too,short?\n"}


def test_appending_twice_adds_lines_twice_and_a_bad_file_changes_nothing(spark, warehouse):
    files = {PATH.format(1): sales("A"), **OTHER_FEEDS}
    for _ in range(2):
        wh = Warehouse(spark)
        assert jobs.append_feeds(wh, batch(spark, files)) == {"raw.Maestro": 1, "raw.Ventas": 1, "raw.Stock": 1}
        wh.publish()
    assert [s for _, s in loaded(spark)] == ["A", "A", "A", "B"]
    assert spark.table("raw.Ventas").count() == 4 and spark.table("raw.Stock").count() == 2
    with pytest.raises(Exception, match="extra_fields|cannot load"):
        jobs.append_feeds(Warehouse(spark), batch(spark, {**files, PATH.format(4): sales("A") + "1,2,2025-10-06,B,X,1,2,3\n"}))
    assert spark.table("raw.Ventas").count() == 4 and read_published(spark, "raw.Maestro").count() == 2


def test_catalog_follows_one_commit(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    for name in ("dwh.one", "dwh.two"):
        wh.stage(name, spark.range(1))
    wh.publish()
    second = Warehouse(spark, f"{scratch_dir}/wh")
    for name in ("dwh.one", "dwh.two"):
        second.stage(name, spark.range(5))
    assert [spark.table(n).count() for n in ("dwh.one", "dwh.two")] == [1, 1]
    # The run stops right after its commit, before it can touch the catalog.
    monkeypatch.setattr("starmart.sources.warehouse.register_view", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        second.publish()
    assert [spark.table(n).count() for n in ("dwh.one", "dwh.two")] == [5, 5]


def test_resent_lines_are_compared_as_multisets(spark):
    schema = VENTAS.raw_schema()
    row = lambda sku, path: (1, None, None, sku, None, 1, None, path)
    old = spark.createDataFrame([row("A", "f"), row("A", "f"), row("B", "f"), row(None, "f"), row("C", "gone")], schema)
    new = spark.createDataFrame([row(None, "f"), row("A", "f"), row("a", "f"), row("a", "f"), row("B", "f"), row("C", "new")], schema)
    found = {(r.archivo, r.sku): (r.old_copies, r.new_copies) for r in B.resent_lines(old, new).collect()}
    assert found == {("f", "A"): (2, 1), ("f", "a"): (0, 2)}


def test_command_rebuilds_from_a_folder_of_files(spark, warehouse, scratch_dir, capsys):
    import os

    for path, text in {PATH.format(1): sales("A", "A"), PATH.format(2): sales("B"), **OTHER_FEEDS}.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/in/{path}"), exist_ok=True)
        with open(f"{scratch_dir}/in/{path}", "w") as f:
            f.write(text)
    command.main([f"{scratch_dir}/in"])
    assert "1 rows" in capsys.readouterr().out
    row = read_published(spark, "dm.marketing").first()
    assert (row.producto, row.semana, row.monto_total, row.venta_unidades_total) == ("Arroz", 41, 5, 2)
    os.makedirs(f"{scratch_dir}/empty")
    with pytest.raises(Exception):
        command.main([f"{scratch_dir}/empty"])
    assert spark.table("dm.marketing").count() == 1
