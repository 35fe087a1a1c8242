"""Landing files: CSV parsing, loader rules, verdicts and quarantine."""

import csv
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.schemas import MAESTRO, STOCK, VENTAS
from starmart.sources import landing as L
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse, read_published

V_HEADER = VENTAS.header
S_HEADER = STOCK.header
RECEIVED = dt.datetime(2026, 1, 2, 12, 0, 0)

# Small landing batch made up for the tests; each file exercises one rule.
FILES = {
    "data/distribuidor_1/ventas/Venta_Clientes_20251229_D0001.csv":
        "﻿" + V_HEADER + "\r\n1,2,2025-12-29,P1,\"CTA, CTE\",3,10.50\r\n"
        "1,2,2025-12-29,\"P\"\"2\",,1,\"\"\r\n",
    "data/distribuidor_2/ventas/Venta_Clientes_20251230_D0001.csv":
        V_HEADER + "\n5,6,2025-12-30,P3,\"multi\nline\",1,2\n7,8,2025-12-30,P4",
    "data/distribuidor_3/ventas/Venta_Clientes_20251230_D0001.csv.bak":
        V_HEADER + "\n9,9,2025-12-30,P5,CONTADO,1,1\n",
    "data/distribuidor_1/ventas/venta_clientes_20251230_D0001.csv":
        V_HEADER + "\n1,1,2025-12-30,P6,CONTADO,1,1\n",
    "data/distribuidor_4/ventas/Venta_Clientes_20251231_D0001_vacio.csv": "",
    "data/distribuidor_5/ventas/Venta_Clientes_20251231_D0001.csv": V_HEADER + "\n",
    "data/distribuidor_1/stock/StockPeriodo_20260104_D0001.csv":
        S_HEADER + "\n1,2026-01-04,P1,Yerba ñandú,kg,5,1\n",
    "data/LEEME.txt": "no es un archivo de datos\n",
}


def batch(spark, extra=None):
    rows = [(k, v, RECEIVED) for k, v in {**FILES, **(extra or {})}.items()]
    return spark.createDataFrame(rows, "ruta string, contenido string, recibido timestamp")


def python_records(text):
    if text.startswith("﻿"):
        text = text[1:]
    return [[f if f != "" else None for f in rec] for rec in csv.reader(io.StringIO(text, newline=""))]


def test_parser_matches_python_csv_on_landing_files(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        lf = tables.landing_files(spark, f"{data_dir}/{folder}")
        got = {(r.ruta, r.record_no): list(r.fields) for r in L.parse_landing_records(lf).collect()}
        want = {}
        for r in lf.collect():
            if r.ruta.endswith(".csv"):
                for i, rec in enumerate(python_records(r.contenido)):
                    want[(r.ruta, i)] = rec
        assert got == want


def test_parser_matches_python_csv_on_made_up_files(spark):
    got = {(r.ruta, r.record_no): (r.n_fields, list(r.fields))
           for r in L.parse_landing_records(batch(spark)).collect()}
    want = {}
    for ruta, text in FILES.items():
        if ruta.endswith(".csv"):
            for i, rec in enumerate(python_records(text)):
                want[(ruta, i)] = (len(rec), rec)
    assert got == want


def test_records_end_at_line_feeds_only(spark):
    # Made up: an empty line, a lone carriage return, quoted line breaks, and a quote that is never closed.
    texts = {"a.csv": 'x,y\r\n\r\n1,a\rb\n"q\r\nr",""\n\n', "b.csv": "x\n", "c.csv": "", "d.csv": "x", "e.csv": 'x\n1,"open\n2'}
    found = {}
    for r in L.parse_landing_records(spark.createDataFrame(
            [(k, v, RECEIVED) for k, v in texts.items()], "ruta string, contenido string, recibido timestamp")).collect():
        found.setdefault(r.ruta, []).append(r.fields)
    assert found.pop("e.csv")[0] == ["x"]
    assert found == {"a.csv": [["x", "y"], [None], ["1", "a\rb"], ["q\r\nr", None], [None]], "b.csv": [["x"]], "d.csv": [["x"]]}


def test_master_dates_may_be_day_counts(spark):
    line = ",".join({"fecha_alta": "20105", "fecha_baja": "-1", "deuda_vencida": "1.5"}.get(c, "") for c in MAESTRO.column_names)
    row = L.load_feed(batch(spark, {"data/distribuidor_1/maestro/Maestro_20990101.csv": f"{MAESTRO.header}\n{line}\n"}), MAESTRO)
    row = row.where("deuda_vencida = 1.5").first()
    assert (row.fecha_alta, row.fecha_baja) == (dt.date(2025, 1, 17), dt.date(1969, 12, 31))
    sale = batch(spark, {"data/distribuidor_1/ventas/Venta_Clientes_20990101.csv": f"{VENTAS.header}\n1,2,20105,P1,X,1,1\n"})
    with pytest.raises(Exception, match="bad_value"):
        L.load_feed(sale, VENTAS).collect()


def test_combined_loader_rules(spark):
    rows = L.load_feed(batch(spark), VENTAS).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.archivo, []).append(r)
    # '.bak' copies are loaded, lower-case names are not, empty files add nothing.
    assert set(by_file) == {
        "data/distribuidor_1/ventas/Venta_Clientes_20251229_D0001.csv",
        "data/distribuidor_2/ventas/Venta_Clientes_20251230_D0001.csv",
        "data/distribuidor_3/ventas/Venta_Clientes_20251230_D0001.csv.bak"}
    first = {r.sku: r for r in by_file["data/distribuidor_1/ventas/Venta_Clientes_20251229_D0001.csv"]}
    assert first["P1"].condicion_venta == "CTA, CTE"
    assert first["P1"].venta_importe == Decimal("10.50")
    assert first['P"2'].condicion_venta is None and first['P"2'].venta_importe is None
    second = sorted(by_file["data/distribuidor_2/ventas/Venta_Clientes_20251230_D0001.csv"],
                    key=lambda r: r.sku)
    assert second[0].condicion_venta == "multi\nline"
    # A short final line is padded with NULL.
    assert second[1].sku == "P4" and second[1].venta_unidades is None
    assert second[1].fecha_cierre == dt.date(2025, 12, 30)


@pytest.mark.parametrize("bad_text", [
    V_HEADER + "\n1,2,2025-12-29,P1,CONTADO,1,1,extra\n",
    V_HEADER + "\nN/D,2,2025-12-29,P1,CONTADO,1,1\n",
    V_HEADER + "\n1,2,20105,P1,CONTADO,1,1\n",
])
def test_combined_loader_fails_on_bad_lines(spark, bad_text):
    extra = {"data/distribuidor_1/ventas/Venta_Clientes_20260101_D0001.csv": bad_text}
    with pytest.raises(Exception, match="cannot load ventas line"):
        L.load_feed(batch(spark, extra), VENTAS).collect()


def test_loader_fails_on_swapped_header_and_without_files(spark):
    swapped = "cliente,sucursal" + V_HEADER[len("sucursal,cliente"):]
    extra = {"data/distribuidor_1/ventas/Venta_Clientes_20260101_D0001.csv": swapped + "\n1,2,2025-12-29,P1,C,1,1\n"}
    with pytest.raises(L.LandingError, match="header"):
        L.load_feed(batch(spark, extra), VENTAS)
    with pytest.raises(L.LandingError, match="no landing file"):
        L.load_feed(batch(spark), MAESTRO)


def test_strict_loader_rules(spark):
    ok = {f"data/distribuidor_{k}/stock/StockPeriodo_20260104_D0001.csv":
          S_HEADER + f"\n{k},2026-01-04,P1,Yerba,kg,5,{k}\n" for k in range(1, 6)}
    b = batch(spark, ok)
    rows = L.load_feed(b, STOCK, strict=True).collect()
    assert sorted(r.sucursal for r in rows) == [1, 2, 3, 4, 5]
    short = {"data/distribuidor_1/stock/StockPeriodo_20260105_D0001.csv": S_HEADER + "\n1,2026-01-04\n"}
    with pytest.raises(Exception, match="short_line"):
        L.load_feed(batch(spark, {**ok, **short}), STOCK, strict=True).collect()
    with pytest.raises(L.LandingError, match="distributor"):
        L.load_feed(batch(spark), VENTAS, strict=True)


def test_failed_load_keeps_previous_table(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    wh = Warehouse(spark, root)
    wh.stage("raw.Ventas", L.load_feed(batch(spark), VENTAS))
    wh.publish()
    before = read_published(spark, "raw.Ventas", root).count()
    bad = {"data/distribuidor_1/ventas/Venta_Clientes_20260101_D0001.csv":
           V_HEADER + "\n1,2,2025-12-29,P1,CONTADO,x,1\n"}
    again = Warehouse(spark, root)
    with pytest.raises(Exception):
        again.stage("raw.Ventas", L.load_feed(batch(spark, bad), VENTAS))
        again.publish()
    assert read_published(spark, "raw.Ventas", root).count() == before


def test_verdicts(spark):
    extra = {"data/distribuidor_1/ventas/Venta_Clientes_20260101_D0001.csv":
             V_HEADER + "\n1,2,2025-12-29,P1,CONTADO,N/D,1\n1,2,2025-12-29,P1\n"}
    got = {r.ruta: (r.feed, r.distribuidor, r.file_date, r.data_lines, r.bad_lines, r.status,
                    r.reason) for r in L.validate_landing_files(batch(spark, extra)).collect()}
    d = dt.date
    assert got["data/distribuidor_1/ventas/Venta_Clientes_20260101_D0001.csv"] == (
        "ventas", 1, d(2026, 1, 1), 2, 1, "rejected", "bad_lines")
    assert got["data/distribuidor_1/ventas/Venta_Clientes_20251229_D0001.csv"][5:] == (
        "accepted", None)
    assert got["data/distribuidor_4/ventas/Venta_Clientes_20251231_D0001_vacio.csv"][5:] == (
        "empty", "no_rows")
    assert got["data/distribuidor_5/ventas/Venta_Clientes_20251231_D0001.csv"][5:] == (
        "empty", "no_rows")
    assert got["data/distribuidor_1/ventas/venta_clientes_20251230_D0001.csv"][5:] == (
        "ignored", "no_feed")
    assert got["data/LEEME.txt"][0] is None


def test_quarantine_sets_bad_lines_aside(spark):
    extra = {"data/distribuidor_1/ventas/Venta_Clientes_20260101_D0001.csv":
             V_HEADER + "\n1,2,2025-12-29,P1,CONTADO,N/D,1\n1,2,2025-12-29,P1,C,1,1,x\n3,4\n"}
    good, bad = L.feed_good_and_bad(batch(spark, extra), VENTAS)
    reasons = sorted((r.record_no, r.reason, r.raw_text) for r in bad.collect())
    assert reasons == [(1, "bad_value", "1,2,2025-12-29,P1,CONTADO,N/D,1"),
                       (2, "extra_fields", "1,2,2025-12-29,P1,C,1,1,x")]
    assert good.where(F.col("sucursal") == 3).count() == 1


def test_infer_schema(spark):
    got = {(r.feed, r.position): (r.column_name, r.inferred_type)
           for r in L.infer_feed_schema(batch(spark)).collect()}
    assert got[("ventas", 1)] == ("sucursal", "bigint")
    assert got[("ventas", 3)] == ("fecha_cierre", "date")
    assert got[("ventas", 7)] == ("venta_importe", "double")
    assert got[("ventas", 5)] == ("condicion_venta", "string")
    assert got[("stock", 4)] == ("producto", "string")


def test_empty_files_match_but_add_no_rows(spark):
    only_empty = {"data/distribuidor_1/maestro/Maestro_20260101_D0001.csv": ""}
    lf = spark.createDataFrame([(k, v, RECEIVED) for k, v in only_empty.items()],
                               "ruta string, contenido string, recibido timestamp")
    assert L.load_feed(lf, MAESTRO).count() == 0


def _python_verdict(ruta, text):
    """Brute-force verdict of one landing file, written independently with Python's csv."""
    import re
    from decimal import Decimal, InvalidOperation

    feed = next((f for f in (MAESTRO, VENTAS, STOCK) if f.marker in ruta), None)
    m = re.search(r"(?:^|/)distribuidor_([0-9]+)/", ruta)
    dist = int(m.group(1)) if m else None
    d = re.search(r"(?:Maestro_|Venta_Clientes_|StockPeriodo_)[^/]*?([0-9]{8})", ruta)
    try:
        fdate = dt.datetime.strptime(d.group(1), "%Y%m%d").date() if d else None
    except ValueError:
        fdate = None
    recs = python_records(text)
    data_lines = max(len(recs) - 1, 0)

    def ok(v, t):
        if v is None:
            return True
        name = type(t).__name__
        if name == "LongType":
            return bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -2**63 <= int(v) < 2**63
        if name == "DoubleType":
            return bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v))
        if name == "DateType":
            if feed is MAESTRO and re.fullmatch(r"[+-]?[0-9]+", v):
                return dt.date.min.toordinal() <= int(v) + dt.date(1970, 1, 1).toordinal() <= dt.date.max.toordinal()
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                return False
            try:
                dt.date.fromisoformat(v)
                return True
            except ValueError:
                return False
        if name == "DecimalType":
            if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v):
                return False
            try:
                return abs(Decimal(v).quantize(Decimal("0.01"))) < Decimal(10) ** 16
            except InvalidOperation:
                return False
        return True

    if feed is None:
        return (None, dist, fdate, data_lines, None, "ignored", "no_feed")
    if text == "":
        return (feed.name, dist, fdate, 0, 0, "empty", "no_rows")
    if recs[0] != feed.column_names:
        return (feed.name, dist, fdate, data_lines, None, "rejected", "header")
    bad = sum(1 for r in recs[1:] if len(r) > len(feed.columns)
              or not all(ok(v, t) for v, (_, t) in zip(r, feed.columns)))
    if bad:
        return (feed.name, dist, fdate, data_lines, bad, "rejected", "bad_lines")
    if data_lines == 0:
        return (feed.name, dist, fdate, 0, 0, "empty", "no_rows")
    return (feed.name, dist, fdate, data_lines, 0, "accepted", None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_match_brute_force(spark, data_dir, folder):
    lf = tables.landing_files(spark, f"{data_dir}/{folder}")
    got = {r.ruta: tuple(r)[1:] for r in L.validate_landing_files(lf).collect()}
    want = {r.ruta: _python_verdict(r.ruta, r.contenido) for r in lf.collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force(spark, data_dir, folder):
    lf = tables.landing_files(spark, f"{data_dir}/{folder}")
    got = set()
    for feed in (MAESTRO, VENTAS, STOCK):
        _, bad = L.feed_good_and_bad(lf, feed)
        got |= {(r.ruta, r.feed, r.record_no, r.reason) for r in bad.collect()}
    want = set()
    for r in lf.collect():
        verdict = _python_verdict(r.ruta, r.contenido)
        feed = next((f for f in (MAESTRO, VENTAS, STOCK) if f.marker in r.ruta), None)
        if feed is None or r.contenido == "":
            continue
        recs = python_records(r.contenido)
        for i, rec in enumerate(recs[1:], 1):
            if verdict[5:] == ("rejected", "header"):
                want.add((r.ruta, feed.name, i, "header"))
            elif len(rec) > len(feed.columns):
                want.add((r.ruta, feed.name, i, "extra_fields"))
            elif _python_verdict(r.ruta, feed.header + "\n" + recs_text(rec))[4]:
                want.add((r.ruta, feed.name, i, "bad_value"))
    assert got == want


def recs_text(rec):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerow(["" if v is None else v for v in rec])
    return out.getvalue()


def test_fields_of_lines_are_unquoted_one_by_one(spark):
    lines = L.feed_lines(batch(spark), VENTAS)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(lines._jdf.queryExecution(), "simple")
    assert "regexp_extract_all(raw_text" in plan and "transform(regexp_extract_all(raw_text" not in plan
