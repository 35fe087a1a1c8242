"""Physical plans: filters reach the scans, scans read only needed columns, no Python per row."""

import re

import pytest

from starmart.jobs import landing, master, sales, warehouse
from starmart.operators.keys import dense_row_ids_nested
from starmart.plans import cleaning
from starmart.plans import dimensions as D
from starmart.plans import marts as M
from starmart.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_filter_reaches_stored_fact_scan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    fact = warehouse.build_fact_stock(spark, root)
    maestro, st = tables.maestro(spark, root), tables.stock(spark, root)
    suc = D.dim_sucursal(maestro)
    plan = _plan(M.dm_logistica(fact, suc, D.dim_distribuidor(suc), D.dim_producto(st)))
    assert "GreaterThanOrEqual(fecha_cierre,2025-08-24)" in plan
    assert "LessThanOrEqual(fecha_cierre,2025-11-17)" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(sales.active_customers_weekly(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<cliente:bigint,fecha_cierre:date,archivo:string>" in plan


def test_nested_numbering_shuffles_rows_once_and_never_to_one_task(spark):
    df = spark.range(10_000).selectExpr("id % 37 AS d", "id % 101 AS c", "id AS v")
    out = dense_row_ids_nested(df, ["d", "c"], ["d", "c", "v"], "rid")
    jvm = spark.sparkContext._jvm
    lines = jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "simple").splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-partition exchange carries per-date counts, not rows.
    assert len(singles) == 1 and "HashAggregate" in lines[singles[0] + 1]
    # From the row-numbering window down to the rows' scan there is one exchange,
    # and the join above the window adds none on that side.
    win = next(i for i, line in enumerate(lines) if "row_number()" in line)
    leaf = next(i for i in range(win, len(lines)) if "Range (0, 10000" in lines[i])
    assert sum("Exchange" in line for line in lines[win:leaf]) == 1
    assert "SortMergeJoin" in lines[win - 1]


def test_repeated_lines_are_shuffled_before_they_are_counted(spark, data_dir):
    """Otherwise a task holds every distinct line of its part of the input in memory."""
    plan = cleaning.dedup_ventas(tables.ventas(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange")


def test_repeated_sales_are_looked_for_in_more_tasks_where_there_are_more_sales(spark, data_dir):
    ventas = tables.ventas(spark, f"{data_dir}/sf0.001")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        few, many = (cleaning.dedup_ventas(ventas.repartition(n)).rdd.getNumPartitions() for n in (1, 5))
    finally:
        spark.conf.set(key, before)
    assert many == 5 * few > 2


def test_reports_with_medians_look_for_repeated_sales_once(spark, data_dir):
    for report in (sales.basket_size, sales.price_index_monthly):
        plan = report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "parquet" not in plan.lower(), "the sales are read again"


def test_lines_of_files_not_sent_again_are_dropped_before_any_shuffle(spark, data_dir):
    plan = landing.resent_file_changes(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "venta_importe" in line]
    assert scans
    for scan in scans:
        depth, above = re.search("[A-Z]", plan[scan]).start(), []
        for line in reversed(plan[:scan]):
            found = re.search("[A-Z]", line)
            if found and found.start() < depth:
                depth = found.start()
                above.append(line)
        nearest = next(line for line in above if "Join" in line or "Exchange" in line)
        assert "BroadcastHashJoin" in nearest and "LeftSemi" in nearest
