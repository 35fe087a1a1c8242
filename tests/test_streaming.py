"""Streams end where the batch answers end, whatever the batching, and resume cleanly."""

import pytest
from pyspark.sql import functions as F

from starmart.jobs import landing as landing_jobs
from starmart.plans import cleaning
from starmart.sources import tables
from starmart.streaming import jobs as S
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def split_feeds(spark, data_dir, tmp_path_factory):
    """The odd tables rewritten as several files each, so streams see several batches."""
    out = str(tmp_path_factory.mktemp("split"))
    src = f"{data_dir}/odd"
    for name, n in [("ventas", 3), ("stock", 3), ("maestro", 2), ("landing_files", 4)]:
        tables.read_table(spark, src, name).repartition(n).write.parquet(f"{out}/{name}.parquet")
    return src, out


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_dedup_stream(spark, split_feeds, tmp_path):
    src, split = split_feeds
    got = S.stream_dedup_sales(spark, split, 1, str(tmp_path))
    assert _rows(got) == _rows(cleaning.dedup_ventas(tables.ventas(spark, src)).drop("copies"))
    again = S.stream_dedup_sales(spark, split, 1, str(tmp_path))
    assert _rows(again) == _rows(got)


def test_weekly_stream_and_late_side_output(spark, split_feeds, tmp_path, data_dir):
    src, split = split_feeds
    got = S.stream_weekly_sales(spark, split, 1, str(tmp_path))
    assert_same_rows(got, src, S.STREAM_WEEKLY_SALES_SQL)
    on_time, late = S.weekly_on_time(tables.ventas(spark, src))
    late_out = spark.read.parquet(
        S.StreamPaths(spark, "stream_weekly_sales", split, str(tmp_path)).output("late"))
    assert late_out.count() == late.count()
    assert on_time.count() + late.count() == tables.ventas(spark, src).where(
        F.col("fecha_cierre").isNotNull()).count()


def test_ingest_stream_equals_incremental_load(spark, split_feeds, tmp_path):
    _, split = split_feeds
    got = S.stream_ingest_landing(spark, split, 1, str(tmp_path))
    want = landing_jobs.incremental_load_landing(spark, split)
    assert _rows(got) == _rows(want)
    again = S.stream_ingest_landing(spark, split, 1, str(tmp_path))
    assert _rows(again) == _rows(got)


def test_ingest_stream_can_follow_a_batch_load(spark, split_feeds, tmp_path):
    """Both write the same log and rejected files, so either can replace the other's tables."""
    _, split = split_feeds
    landing_jobs.incremental_load_landing(spark, split)
    tables_of_batch = {name: spark.table(name).columns for name in ("raw.landing_log", "raw.rejected_files")}
    S.stream_ingest_landing(spark, split, 1, str(tmp_path))
    assert {name: spark.table(name).columns for name in tables_of_batch} == tables_of_batch


def test_late_count_cancels_a_stockout(spark, tmp_path):
    """The second batch puts a count of zero between the positive one and the next zero; the last file of a day counts."""
    def arrives(*counts):
        rows = [(1, "A", day, stock, 1, f"data/distribuidor_1/stock/StockPeriodo_{sent}_D1.csv") for day, stock, sent in counts]
        (spark.createDataFrame(rows, "sucursal long, sku string, day string, stock long, distribuidor long, archivo string")
         .withColumn("fecha_cierre", F.to_date("day")).drop("day").coalesce(1).write.mode("append").parquet(f"{tmp_path}/stock.parquet"))
        found = S.stream_stockout_alerts(spark, str(tmp_path), state_dir=f"{tmp_path}/state")
        return [(str(r.fecha_cierre), r.prev_stock, r.stock) for r in found.collect()]

    assert arrives(("2025-01-06", 5, "20250107"), ("2025-01-20", 0, "20250121")) == [("2025-01-20", 5, 0)]
    assert arrives(("2025-01-13", 3, "20250114"), ("2025-01-13", 0, "20250115")) == [("2025-01-13", 5, 0)]
    assert arrives(("2025-01-13", 4, "20250116"), ("2025-01-20", 1, "20250122")) == []


def test_alerts_are_judged_from_plain_columns(spark):
    """No row of a key's history passes through Python, so a feed of very many keys stays cheap."""
    counts = spark.sql("SELECT array(named_struct('fecha_cierre', DATE'2025-01-06', 'stock', 2L),"
                       " named_struct('fecha_cierre', DATE'2025-01-13', 'stock', -1L)) AS history")
    assert [tuple(a)[1:] for a in S.stockouts(counts).first()["alerts"]] == [(2, -1)]
