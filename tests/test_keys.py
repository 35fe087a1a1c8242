"""Dense numbering equals the single-task window, whatever the input partitioning."""

import datetime as dt
import random


from starmart.operators.keys import dense_row_ids, window_row_ids
from starmart.operators.ranking import rank_counts, top_k_with_ties


def _data(spark, n=3000, parts=7):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3, 5, 8]), rnd.choice([None, "a", "b", "B", "ñ", ""]),
             rnd.randint(0, 40)) for _ in range(n)]
    # a hot key holding a third of the rows
    rows += [(2, "a", i % 3) for i in range(n // 2)]
    return spark.createDataFrame(rows, "k long, s string, v long").repartition(parts)


def test_dense_ids_match_global_window(spark):
    df = _data(spark)
    order = ["k", "s", "v"]
    got = sorted(tuple(r) for r in dense_row_ids(df, order, "id").select("id", *order).collect())
    want = sorted(tuple(r) for r in window_row_ids(df, order, "id").select("id", *order).collect())
    assert got == want
    ids = [g[0] for g in got]
    assert ids == list(range(1, len(ids) + 1))


def test_dense_ids_ignore_input_partitioning(spark):
    order = ["k", "s", "v"]
    a = dense_row_ids(_data(spark).repartition(3), order, "id", num_partitions=5)
    b = dense_row_ids(_data(spark).coalesce(1), order, "id", num_partitions=2)
    def by_id(rows):
        return sorted((tuple(r) for r in rows), key=lambda t: t[-1])

    assert by_id(a.select(*order, "id").collect()) == by_id(b.select(*order, "id").collect())


def test_rank_counts_counts_strictly_smaller(spark):
    df = _data(spark, n=500)
    got = {(r["v"], r["less"]) for r in rank_counts(df.select("v"), "v", "less").collect()}
    values = [r["v"] for r in df.select("v").collect()]
    assert got == {(v, sum(1 for x in values if x < v)) for v in set(values)}


def test_top_k_keeps_ties_and_matches_plain_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y"]), f"i{i}", rnd.randint(0, 30)) for i in range(800)]
    rows += [("x", f"hot{i}", 30) for i in range(12)]
    df = spark.createDataFrame(rows, "g string, item string, v long")
    got = sorted(map(tuple, top_k_with_ties(df, ["g"], "v", 10, "rank", ["item"], buckets=16)
                     .select("g", "item", "v", "rank").collect()))
    want = []
    for g in ("x", "y"):
        vals = [r for r in rows if r[0] == g]
        for r in vals:
            rank = 1 + sum(1 for o in vals if o[2] > r[2])
            if rank <= 10:
                want.append((*r, rank))
    assert got == sorted(want)
    assert sum(1 for r in got if r[0] == "x") >= 12


def test_nested_ids_match_global_window(spark):
    from starmart.operators.keys import dense_row_ids_nested

    df = _data(spark)
    order = ["k", "s", "v"]
    got = sorted((tuple(r) for r in dense_row_ids_nested(df, ["k", "s"], order, "id")
                  .select("id", *order).collect()), key=lambda t: t[0])
    want = sorted((tuple(r) for r in window_row_ids(df, order, "id").select("id", *order)
                   .collect()), key=lambda t: t[0])
    assert got == want


def test_sales_of_one_day_without_a_customer_are_numbered_in_many_tasks(spark):
    from pyspark.sql import functions as F

    from starmart.plans.facts import fact_ventas
    from starmart.schemas import STOCK, VENTAS

    rnd = random.Random(2)
    day = dt.date(2025, 9, 1)
    rows = [(rnd.choice([None, 1, 2, 3]), None if i % 50 else rnd.choice([7, 8]), day, rnd.choice([None, "A", *"BCDEFG"]), "X", i % 9, None, "f")
            for i in range(4000)]
    ventas = spark.createDataFrame(rows, VENTAS.raw_schema())
    stock = spark.createDataFrame([(1, day, s, s, "kg", 1, 1, "f") for s in "ABCDEFG"], STOCK.raw_schema())
    outlets = spark.createDataFrame([(i, i * 10) for i in (1, 2, 3)], "sucursal long, sucursal_id long")
    customers = spark.createDataFrame([(7, 70, 1), (8, 80, 1)], "cliente long, cliente_id long, distribuidor long")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        found = fact_ventas(ventas, outlets, customers, stock.select("sku")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(key, "true")
    assert len({r.task for r in found if r.cliente_id is None}) > 4
    order = sorted(((r[1], r[3], r[0] and r[0] * 10, r[5]) for r in rows), key=lambda t: [(v is not None, v if v is not None else 0) for v in t])
    got = [(r.cliente_id and r.cliente_id // 10, r.sku, r.sucursal_id, r.venta_unidades) for r in sorted(found, key=lambda r: r.venta_id)]
    assert [r.venta_id for r in sorted(found, key=lambda r: r.venta_id)] == list(range(1, len(rows) + 1))
    assert got == order


def test_sales_are_sorted_before_their_copies_are_made_and_numbered_as_the_copies_sort(spark):
    from starmart.plans import dimensions as D
    from starmart.plans.facts import fact_ventas, fact_ventas_rows
    from starmart.schemas import MAESTRO, STOCK, VENTAS

    rnd = random.Random(4)
    days = [None, dt.date(2025, 9, 1), dt.date(2025, 9, 2)]
    ventas = spark.createDataFrame(
        [(rnd.choice([None, 1, 2, 3, 9]), rnd.choice([None, 5, 6, 7]), rnd.choice(days), rnd.choice([None, "A", "B", "Z"]),
          rnd.choice([None, "X"]), rnd.randint(0, 2), None, "f") for _ in range(600)], VENTAS.raw_schema())
    names = MAESTRO.column_names
    lines = [{"sucursal": rnd.choice([None, 1, 2, 3]), "cliente": rnd.choice([None, 5, 6]), "distribuidor": rnd.choice([None, 1, 2])} for _ in range(25)]
    maestro = spark.createDataFrame([(*map(line.get, names), "f") for line in lines], MAESTRO.raw_schema())
    stock = spark.createDataFrame([(1, days[1], s, p, "kg", 1, 1, "f") for s, p in [("A", "a"), ("A", "b"), ("B", "c"), (None, "d")]], STOCK.raw_schema())
    dims = D.dim_sucursal(maestro), D.dim_cliente(maestro), D.dim_producto(stock)
    order = ["fecha_cierre", "_cli", "_sku", "sucursal_id", "cliente_id", "sku", "condicion_venta", "venta_unidades", "venta_importe", "distribuidor"]
    found = fact_ventas(ventas, *dims)
    want = window_row_ids(fact_ventas_rows(ventas, *dims), order, "venta_id").select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple").splitlines()
    assert next(i for i, line in enumerate(plan) if "Generate explode" in line) < next(i for i, line in enumerate(plan) if "row_number()" in line)


def test_lower_median_matches_brute_force_with_a_hot_group(spark):
    from starmart.operators.stats import lower_median

    rnd = random.Random(9)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, 1.5, 2.0, 3.25, 7.0, 7.0, 9.5]))
            for _ in range(2000)]
    rows += [("hot", float(i % 17)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(r[1] for r in rows if r[0] == g and r[1] is not None)
        if vals:
            want[g] = vals[(len(vals) - 1) // 2]
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    assert got == want
