"""Structured Streaming jobs over the feed tables.

Every job reads its input as a stream (any order, any batching), keeps its
progress in a checkpoint, and writes sinks that are idempotent per micro-batch:
file sinks (exactly-once through their commit log) or ``foreachBatch`` writes
that overwrite the folder of their batch id. Restarting from the checkpoint
therefore neither skips nor repeats work. Each job runs with an
``availableNow`` trigger and returns its final result.

* ``stream_dedup_sales``: ``dropDuplicates`` on the sales line, state in RocksDB.
* ``stream_weekly_sales``: lines on time relative to their file date are
  aggregated per week and distributor (update mode); later lines go to a side
  output.
* ``stream_stockout_alerts`` / ``stream_debt_alerts``: each key's rows are kept
  as aggregation state. Late rows re-order a key's history, so each
  update re-judges the key and replaces its alerts.
* ``stream_ingest_landing``: landing files judged and parsed per micro-batch,
  upserted into the raw tables by file path.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import week_start
from starmart.functions.paths import canonical_file, distributor_from_path, file_date_from_path
from starmart.plans.cleaning import DEDUP_KEY, SALES_LINE
from starmart.schemas import FEEDS, MAESTRO, STOCK, VENTAS
from starmart.sources import batches as B
from starmart.sources import landing as L
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sources import StreamPaths, read_output, table_stream, use_rocksdb_state


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_batch(path: str):
    """foreachBatch writer: each batch id owns one folder, so a replay overwrites it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


# -- deduplication -------------------------------------------------------------

DEDUP_SCHEMA = T.StructType([T.StructField("archivo", T.StringType())]
                            + [T.StructField(c, t) for c, t in VENTAS.columns])


def stream_dedup_sales(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """Pass each distinct sales line once (re-sent copies and in-file repeats dropped)."""
    use_rocksdb_state(spark)
    paths = StreamPaths(spark, "stream_dedup_sales", root, state_dir)
    src = table_stream(spark, root, "ventas", max_files_per_trigger)
    lines = src.select(canonical_file(F.col("archivo")).alias("archivo"), *SALES_LINE)
    q = (lines.dropDuplicates(DEDUP_KEY).writeStream.format("parquet")
         .option("path", paths.output("lines"))
         .option("checkpointLocation", paths.checkpoint("dedup"))
         .outputMode("append").trigger(availableNow=True).start())
    _run(q)
    return read_output(spark, paths.output("lines"), DEDUP_SCHEMA)


# -- weekly sales with a late side output ----------------------------------------

WEEKLY_SCHEMA = T.StructType([
    T.StructField("semana_inicio", T.DateType()), T.StructField("distribuidor", T.LongType()),
    T.StructField("lines", T.LongType()), T.StructField("monto", T.DecimalType(28, 2)),
    T.StructField("batch_id", T.LongType())])


def weekly_on_time(sales: DataFrame, late_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """(on-time lines, late lines) of dated sales, judged against each line's file date."""
    dated = (sales.where(F.col("fecha_cierre").isNotNull())
             .withColumn("_fd", file_date_from_path(F.col("archivo"), VENTAS.prefix))
             .withColumn("distribuidor", distributor_from_path(F.col("archivo"))))
    on_time = F.coalesce(F.col("fecha_cierre").between(
        F.date_sub(F.col("_fd"), late_days), F.col("_fd")), F.lit(False))
    return dated.where(on_time), dated.where(~on_time).drop("_fd")


def stream_weekly_sales(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                        state_dir: str | None = None) -> DataFrame:
    """Weekly on-time lines and revenue per distributor; late lines to ``late`` output."""
    use_rocksdb_state(spark)
    paths = StreamPaths(spark, "stream_weekly_sales", root, state_dir)
    src = table_stream(spark, root, "ventas", max_files_per_trigger)
    on_time, late = weekly_on_time(src)
    weekly = on_time.groupBy(week_start(F.col("fecha_cierre")).alias("semana_inicio"),
                             "distribuidor").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("venta_importe").cast("decimal(28,2)").alias("monto"))
    q_totals = (weekly.writeStream.outputMode("update")
                .foreachBatch(_overwrite_batch(paths.output("updates")))
                .option("checkpointLocation", paths.checkpoint("weekly"))
                .trigger(availableNow=True).start())
    q_late = (late.writeStream.format("parquet").option("path", paths.output("late"))
              .option("checkpointLocation", paths.checkpoint("late"))
              .outputMode("append").trigger(availableNow=True).start())
    _run(q_totals)
    _run(q_late)
    updates = read_output(spark, paths.output("updates"), WEEKLY_SCHEMA)
    newest = Window.partitionBy("semana_inicio", "distribuidor").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
            .select("semana_inicio", "distribuidor", "lines", "monto"))


# -- keyed alerts with per-key state ------------------------------------------------

def _run_alerts(rows: DataFrame, keys: list[str], order: list[str], judge, paths: StreamPaths) -> DataFrame:
    """Keep every key's rows as stream state, judge a key anew when it changes, return the alerts in force.

    ``judge`` gets the keys with ``history``, their distinct rows sorted by ``order`` (NULLs first), and
    adds ``alerts``. A key's newest alerts replace its earlier ones, also when none are left.
    """
    history = rows.groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct(*order))).alias("history"))
    judged = judge(history).select(*keys, "alerts")
    q = (judged.writeStream.outputMode("update")
         .foreachBatch(_overwrite_batch(paths.output("judged")))
         .option("checkpointLocation", paths.checkpoint("judged"))
         .trigger(availableNow=True).start())
    _run(q)
    schema = T.StructType([*judged.schema.fields, T.StructField("batch_id", T.LongType())])
    updates = read_output(rows.sparkSession, paths.output("judged"), schema)
    # Keys that never had an alert need no comparison of batches.
    alerted = updates.where(F.size("alerts") > 0)
    newest = (updates.join(alerted.select(*keys).distinct(), keys, "left_semi")
              .groupBy(*keys).agg(F.max("batch_id").alias("batch_id")))
    return alerted.join(newest, [*keys, "batch_id"], "left_semi").select(*keys, F.inline("alerts"))


def stockouts(history: DataFrame) -> DataFrame:
    """Add ``alerts``: counts at or below zero whose previous count was positive.

    Of several counts of one day, the last in the sorted history is in force.
    """
    in_force = F.filter("history", lambda c, i: ~c["fecha_cierre"].eqNullSafe(F.get("history", i + 1)["fecha_cierre"]))
    changes = F.transform("in_force", lambda c, i: F.struct(
        c["fecha_cierre"].alias("fecha_cierre"), F.get("in_force", i - 1)["stock"].alias("prev_stock"),
        c["stock"].alias("stock")))
    return history.withColumn("in_force", in_force).withColumn(
        "alerts", F.filter(changes, lambda c: (c["stock"] <= 0) & (c["prev_stock"] > 0)))


def stream_stockout_alerts(spark: SparkSession, root: str,
                           max_files_per_trigger: int | None = None,
                           state_dir: str | None = None) -> DataFrame:
    """Counts at or below zero whose previous count (by closing date) was positive."""
    use_rocksdb_state(spark)
    paths = StreamPaths(spark, "stream_stockout_alerts", root, state_dir)
    src = table_stream(spark, root, "stock", max_files_per_trigger)
    rows = (src.where(F.col("sucursal").isNotNull() & F.col("sku").isNotNull()
                      & F.col("fecha_cierre").isNotNull())
            .withColumn("_fd", file_date_from_path(F.col("archivo"), STOCK.prefix)))
    return _run_alerts(rows, ["sucursal", "sku"], ["fecha_cierre", "_fd", "archivo", "stock", "distribuidor"],
                       stockouts, paths)


DEFAULT_DEBT_LIMIT = Decimal("1000000.00")


def debts_above(limit: Decimal):
    """A function that adds ``alerts``: lines above ``limit`` that are the first or follow one at or below it."""
    def judge(history: DataFrame) -> DataFrame:
        debts = F.transform("history", lambda m, i: F.struct(
            m["file_date"].alias("file_date"), m["deuda_vencida"].alias("deuda_vencida"),
            F.get("history", i - 1)["deuda_vencida"].alias("prev_deuda")))
        crossed = F.filter(debts, lambda d: (d["deuda_vencida"] > F.lit(limit))
                           & (d["prev_deuda"].isNull() | (d["prev_deuda"] <= F.lit(limit))))
        return history.withColumn("alerts", F.array_distinct(crossed))
    return judge


def stream_debt_alerts(spark: SparkSession, root: str, limit: Decimal = DEFAULT_DEBT_LIMIT,
                       max_files_per_trigger: int | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """Master lines whose overdue debt crosses ``limit`` (first line above it, or after one below)."""
    use_rocksdb_state(spark)
    paths = StreamPaths(spark, "stream_debt_alerts", root, state_dir)
    src = table_stream(spark, root, "maestro", max_files_per_trigger)
    rows = (src.where(F.col("sucursal").isNotNull() & F.col("cliente").isNotNull()
                      & F.col("deuda_vencida").isNotNull())
            .withColumn("file_date", file_date_from_path(F.col("archivo"), MAESTRO.prefix)))
    return _run_alerts(rows, ["sucursal", "cliente"], ["file_date", "archivo", *MAESTRO.column_names],
                       debts_above(Decimal(limit)), paths)


# -- landing ingestion ----------------------------------------------------------------

def _ingest_batch(paths: StreamPaths):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            log_path = f"{paths.output('files')}/batch_id={batch_id}"
            B.judge_batch(batch, batch_id).write.mode("overwrite").parquet(log_path)
            verdicts = batch.sparkSession.read.parquet(log_path)
            B.rejected_files(batch, verdicts).write.mode("overwrite").parquet(
                f"{paths.output('rejected')}/batch_id={batch_id}")
            accepted = verdicts.where(F.col("status") == "accepted")
            for feed in FEEDS.values():
                files = accepted.where(F.col("feed") == feed.name).select("ruta")
                good, _ = L.feed_good_and_bad(batch.join(files, "ruta", "left_semi"), feed)
                good.write.mode("overwrite").parquet(
                    f"{paths.output('rows_' + feed.name)}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return process


def stream_ingest_landing(spark: SparkSession, root: str,
                          max_files_per_trigger: int | None = None,
                          state_dir: str | None = None) -> DataFrame:
    """Judge and parse landing files as they arrive; upsert the raw tables by file path.

    The loaded feed tables under ``root`` are the starting state. Every file's
    verdict is logged, and rejected files are set aside with reason and text.
    The three raw tables, the log and the rejected files are published together; the
    new sales table is returned.
    """
    paths = StreamPaths(spark, "stream_ingest_landing", root, state_dir)
    src = table_stream(spark, root, "landing_files", max_files_per_trigger)
    q = (src.writeStream.foreachBatch(_ingest_batch(paths))
         .option("checkpointLocation", paths.checkpoint("ingest"))
         .trigger(availableNow=True).start())
    _run(q)
    # Tables that batch jobs write too: without the column of the stream's own folders.
    log = read_output(spark, paths.output("files"), B.LOG_COLUMNS).drop("batch_id")
    newest = B.files_in_force(log)
    wh = Warehouse(spark)
    staged = {}
    for feed in FEEDS.values():
        schema = T.StructType([*feed.raw_schema().fields, T.StructField("batch_id", T.LongType())])
        rows = read_output(spark, paths.output("rows_" + feed.name), schema)
        fresh = rows.join(newest.select(F.col("ruta").alias("archivo"), F.col("batch").alias("batch_id")),
                          ["archivo", "batch_id"], "left_semi").select(*feed.column_names, "archivo")
        replaced = newest.where(F.col("feed") == feed.name).select(F.col("ruta").alias("archivo"))
        kept = tables.read_table(spark, root, feed.name).join(replaced, "archivo", "left_anti")
        staged[feed.name] = wh.stage(
            f"raw.{feed.table}", kept.select(*feed.column_names, "archivo").unionByName(fresh))
    wh.stage(B.LOG_TABLE, log)
    wh.stage(B.REJECTED_TABLE, read_output(spark, paths.output("rejected"), B.REJECTED_COLUMNS).drop("batch_id"))
    wh.publish()
    return staged["ventas"]


# Reference SQL (DuckDB, feeds registered as views) for the final results of the streams.
STREAM_DEDUP_SALES_SQL = """
SELECT DISTINCT replace(archivo, '_reenvio', '') AS archivo, sucursal, cliente, fecha_cierre, sku,
       condicion_venta, venta_unidades, venta_importe
FROM ventas
"""

STREAM_WEEKLY_SALES_SQL = """
WITH r AS (
  SELECT fecha_cierre, venta_importe,
         CAST(NULLIF(regexp_extract(archivo, '(^|/)distribuidor_([0-9]+)/', 2), '') AS BIGINT)
           AS distribuidor,
         try_strptime(NULLIF(regexp_extract(archivo, 'Venta_Clientes_([0-9]{8})', 1), ''),
                      '%Y%m%d')::DATE AS fd
  FROM ventas WHERE fecha_cierre IS NOT NULL)
SELECT CAST(date_trunc('week', fecha_cierre) AS DATE) AS semana_inicio, distribuidor,
       count(*) AS lines, CAST(sum(venta_importe) AS DECIMAL(28,2)) AS monto
FROM r WHERE fecha_cierre BETWEEN fd - 7 AND fd
GROUP BY 1, 2
"""
