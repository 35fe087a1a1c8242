"""Publishing: failed runs leave the previous tables readable; reruns are identical."""

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from starmart.plans.warehouse import stage_star_schema
from starmart.sources.warehouse import Warehouse, read_published
from tests import golden


def test_failed_run_keeps_previous_tables(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    first = Warehouse(spark, root)
    first.stage("dwh.t", spark.range(3))
    first.publish()
    second = Warehouse(spark, root)
    second.stage("dwh.t", spark.range(10))
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom")))
                                .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        second.stage("dwh.u", bad)
    # The second run never published, so readers still see the first table.
    assert read_published(spark, "dwh.t", root).count() == 3


def test_tables_of_a_run_appear_together(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    wh = Warehouse(spark, root)
    wh.stage("dwh.a", spark.range(2))
    wh.stage("dwh.b", spark.range(4))
    with pytest.raises(LookupError):
        read_published(spark, "dwh.a", root)
    wh.publish()
    assert read_published(spark, "dwh.a", root).count() == 2
    assert read_published(spark, "dwh.b", root).count() == 4
    assert [tuple(r) for r in wh.report().collect()] == [("dwh.a", 2), ("dwh.b", 4)]


def test_rerun_gives_identical_star_schema(spark, scratch_dir):
    maestro, ventas, stock = golden.frames(spark)
    runs = []
    for i in range(2):
        wh = Warehouse(spark, f"{scratch_dir}/wh{i}")
        t = stage_star_schema(wh, maestro.repartition(3 - i), ventas.repartition(2 + i), stock)
        runs.append({k: sorted(map(tuple, v.collect()), key=repr) for k, v in t.items()})
    assert runs[0] == runs[1]


def test_partitioned_table_prunes_by_date(spark, scratch_dir):
    import datetime as dt

    wh = Warehouse(spark, f"{scratch_dir}/wh")
    df = spark.createDataFrame([(dt.date(2025, 1, d % 5 + 1), d) for d in range(50)],
                               "fecha_cierre date, v long")
    out = wh.stage("dwh.f", df, partition_by=["fecha_cierre"])
    assert wh.staged_count("dwh.f") == 50
    one_day = out.where(F.col("fecha_cierre") == dt.date(2025, 1, 2))
    assert one_day.count() == 10
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        one_day._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(fecha_cierre" in plan


def test_row_numbers_are_stored_without_a_dictionary(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.stage("dwh.f", spark.range(1000).select(F.col("id").alias("venta_id"), (F.col("id") % 3).alias("sku")))
    for part in ds.dataset(f"{scratch_dir}/wh/dwh/f").get_fragments():
        ids, skus = (part.metadata.row_group(0).column(i) for i in (0, 1))
        assert (ids.compression, ids.has_dictionary_page, skus.has_dictionary_page) == ("ZSTD", False, True)
