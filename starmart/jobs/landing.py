"""Landing-zone jobs: load, validate, quarantine and merge distributor files.

The full loads replace the raw tables from every matching landing file and
fail on the first broken rule, leaving the previous tables readable. The
incremental and quarantine jobs never fail on a bad file or line; they set it
aside instead.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import marts as M
from starmart.plans.warehouse import DM_TABLES, DWH_TABLES, RAW_TABLES, stage_marts, stage_star_schema
from starmart.schemas import FEEDS, MAESTRO, STOCK, VENTAS, Feed
from starmart.session import ensure_checkpoint_dir
from starmart.sources import batches as B
from starmart.sources import landing as L
from starmart.sources import tables
from starmart.sources.csvfiles import landing_tree
from starmart.sources.warehouse import TableNotFound, Warehouse, read_published


def _raw_name(feed: Feed) -> str:
    return f"raw.{feed.table}"


def _load_one(spark: SparkSession, root: str, feed: Feed, strict: bool = False) -> DataFrame:
    wh = Warehouse(spark)
    out = wh.stage(_raw_name(feed), L.load_feed(tables.landing_files(spark, root), feed, strict))
    wh.publish()
    return out


def load_raw_maestro(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``raw.Maestro`` with every master landing file (combined loader rules)."""
    return _load_one(spark, root, MAESTRO)


def load_raw_ventas(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``raw.Ventas`` with every sales landing file (combined loader rules)."""
    return _load_one(spark, root, VENTAS)


def load_raw_stock(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``raw.Stock`` with every stock landing file (combined loader rules)."""
    return _load_one(spark, root, STOCK)


def load_feed_strict(spark: SparkSession, root: str, feed: str = "ventas") -> DataFrame:
    """Replace one raw table with the per-feed loader: listed distributors, '.csv', no short lines."""
    return _load_one(spark, root, FEEDS[feed], strict=True)


def load_raw_all(spark: SparkSession, root: str) -> DataFrame:
    """Load master, sales and stock in that order; report the rows written to each.

    Each table is published as soon as it is written, so a failure keeps the
    tables already replaced and leaves the failing and later ones as they were.
    """
    landing = tables.landing_files(spark, root)
    wh = Warehouse(spark)
    for feed in (MAESTRO, VENTAS, STOCK):
        wh.stage(_raw_name(feed), L.load_feed(landing, feed))
        wh.publish([_raw_name(feed)])
    return wh.report(RAW_TABLES)


def _rebuild(spark: SparkSession, landing: DataFrame, *window) -> Warehouse:
    """Write raw tables, star schema and marts of one run; commit them only when all 13 succeeded."""
    wh = Warehouse(spark)
    raw = {f.name: wh.stage(_raw_name(f), L.load_feed(landing, f)) for f in (MAESTRO, VENTAS, STOCK)}
    stage_marts(wh, stage_star_schema(wh, raw["maestro"], raw["ventas"], raw["stock"]), *window)
    wh.publish()
    return wh


def rebuild_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all 13 tables from the landing files and publish them together.

    A failed load leaves every published table as it was.
    """
    return _rebuild(spark, tables.landing_files(spark, root)).report(RAW_TABLES + DWH_TABLES + DM_TABLES)


def parse_landing_records(spark: SparkSession, root: str) -> DataFrame:
    """Records and fields of every '.csv' landing file, as text."""
    return L.parse_landing_records(tables.landing_files(spark, root))


def validate_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every landing file before loading."""
    return L.validate_landing_files(tables.landing_files(spark, root))


def infer_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column names and detected types of each feed's landing files."""
    return L.infer_feed_schema(tables.landing_files(spark, root))


def landing_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long after its business date each landing file arrived."""
    return L.landing_arrival_delay(tables.landing_files(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Load the good lines of each feed and set every bad line aside; never fails on a line.

    Writes ``raw.Maestro``, ``raw.Ventas``, ``raw.Stock`` and
    ``raw.quarantine``, published together, and returns the quarantined lines.
    """
    landing = tables.landing_files(spark, root)
    wh = Warehouse(spark)
    bads = []
    for feed in (MAESTRO, VENTAS, STOCK):
        good, bad = L.feed_good_and_bad(landing, feed)
        wh.stage(_raw_name(feed), good)
        bads.append(bad)
    out = wh.stage("raw.quarantine", bads[0].unionByName(bads[1]).unionByName(bads[2]))
    wh.publish()
    return out


def _loaded_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, root, name) for name in FEEDS}


def stage_batches(wh: Warehouse, batches: dict[int, DataFrame], loaded: dict[str, DataFrame],
                  log: DataFrame | None = None, rejected: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the raw tables with ``batches`` merged in, the log and the rejected files; return the raw tables.

    ``log`` and ``rejected`` hold the rows of batches merged earlier. Verdicts are
    written first, so every table follows the same ones.
    """
    def together(new: list[DataFrame], before: DataFrame | None) -> DataFrame:
        kept = [] if before is None else [before.where(~F.col("batch").isin(list(batches)))]
        return functools.reduce(DataFrame.unionByName, [*kept, *new])

    judged = wh.stage(B.LOG_TABLE, together([B.judge_batch(landing, n) for n, landing in batches.items()], log))
    aside = [B.rejected_files(landing, judged.where(F.col("batch") == n)) for n, landing in batches.items()]
    wh.stage(B.REJECTED_TABLE, together(aside, rejected))
    merged = B.merge_batches(loaded, batches, judged)
    return {feed.name: wh.stage(_raw_name(feed), merged[feed.name]) for feed in FEEDS.values()}


def land_batch(spark: SparkSession, landing: DataFrame, batch: int) -> dict[str, DataFrame]:
    """Merge a new batch into the published raw tables and its verdicts into the log; return the raw tables.

    Everything is published in one step. Landing the same batch again changes
    nothing, also after newer ones. Without a log, the raw tables are taken as they are.
    """
    wh = Warehouse(spark)
    loaded = {feed.name: read_published(spark, _raw_name(feed)) for feed in FEEDS.values()}
    try:
        before = read_published(spark, B.LOG_TABLE), read_published(spark, B.REJECTED_TABLE)
    except TableNotFound:
        before = None, None
    raw = stage_batches(wh, {batch: landing}, loaded, *before)
    wh.publish()
    return raw


def incremental_load_landing(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landing batch into the loaded raw tables; return the new sales table.

    The three raw tables, the log and the rejected files are published together,
    so a stopped run changes nothing and a rerun gives the same tables.
    """
    wh = Warehouse(spark)
    raw = stage_batches(wh, {1: tables.landing_files(spark, root)}, _loaded_feeds(spark, root))
    wh.publish()
    return raw["ventas"]


def _two_batches(spark: SparkSession, root: str) -> dict[int, DataFrame]:
    return {1: tables.landing_files(spark, root), 2: tables.read_table(spark, root, "landing_next")}


def apply_landing_batches(spark: SparkSession, root: str) -> DataFrame:
    """Merge two successive batches into the loaded raw tables; return the state of every file they hold.

    For each path: how many batches had it and how many had it accepted, its
    newest status, the batch whose version is in force, and its rows in the raw table.
    """
    wh = Warehouse(spark)
    raw = stage_batches(wh, _two_batches(spark, root), _loaded_feeds(spark, root))
    wh.publish()
    accepted = F.when(F.col("status") == "accepted", F.col("batch"))
    files = wh.staged(B.LOG_TABLE).groupBy("ruta", "feed").agg(
        F.count("batch").cast("int").alias("received"), F.count(accepted).cast("int").alias("accepted"),
        F.max_by("status", "batch").alias("status"), F.max(accepted).cast("int").alias("batch_in_force"))
    rows = functools.reduce(DataFrame.unionByName, [
        table.groupBy(F.col("archivo").alias("ruta")).agg(F.count(F.lit(1)).alias("rows_loaded")).withColumn("feed", F.lit(name))
        for name, table in raw.items()])
    return files.join(rows, ["ruta", "feed"], "left").select(
        "ruta", "feed", "received", "accepted", "status", "batch_in_force",
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"))


def append_feeds(wh: Warehouse, landing: DataFrame) -> dict[str, int]:
    """Add a batch's rows to the three raw tables without touching what is there; return the rows added to each.

    Files are selected and checked as in the full loads. The tables are those
    staged in this run, or else the published ones; nothing is visible before the run publishes.
    """
    return {_raw_name(feed): wh.append(_raw_name(feed), L.load_feed(landing, feed)) for feed in FEEDS.values()}


def append_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Add the next landing batch to the loaded feeds, repeats included; return the new sales table.

    A file that breaks a rule, or a feed without files, fails the job and
    leaves all three tables as they were.
    """
    wh = Warehouse(spark)
    for name, loaded in _loaded_feeds(spark, root).items():
        wh.stage(_raw_name(FEEDS[name]), loaded)
    append_feeds(wh, tables.read_table(spark, root, "landing_next"))
    wh.publish()
    return wh.staged(_raw_name(VENTAS))


def resent_file_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines that files sent again in the next batch add, drop or repeat against the loaded version."""
    first, second = _two_batches(spark, root).values()
    ensure_checkpoint_dir(spark)
    accepted = L.validate_landing_files(second).where("status = 'accepted' AND feed = 'ventas'").select("ruta").checkpoint()
    loaded = _loaded_feeds(spark, root)
    # The paths of one batch are few. Other files need no comparison, so their lines are left out where they are read.
    loaded["ventas"] = loaded["ventas"].join(F.broadcast(accepted.withColumnRenamed("ruta", "archivo")), "archivo", "left_semi")
    before = B.merge_batches(loaded, {1: first}, B.judge_batch(first, 1))["ventas"]
    resent, _ = L.feed_good_and_bad(second.join(accepted, "ruta", "left_semi"), VENTAS)
    return B.resent_lines(before, resent)


def daily_warehouse_update(spark: SparkSession, root: str) -> DataFrame:
    """Merge two waiting batches, rebuild star schema and marts from the result, and publish everything together.

    Rejected files are set aside and never stop the run. Reports the rows of all 13 tables.
    """
    wh = Warehouse(spark)
    raw = stage_batches(wh, _two_batches(spark, root), _loaded_feeds(spark, root))
    stage_marts(wh, stage_star_schema(wh, raw["maestro"], raw["ventas"], raw["stock"]))
    wh.publish()
    return wh.report(RAW_TABLES + DWH_TABLES + DM_TABLES)


def rebuild_from_folder(spark: SparkSession, folder: str, first=M.WINDOW_FIRST, last=M.WINDOW_LAST,
                        week_first: int = M.WEEK_FIRST, week_last: int = M.WEEK_LAST) -> DataFrame:
    """Rebuild all 13 tables from the CSV files below ``folder``; return the marketing mart.

    Dates and weeks limit the marts. A feed without files, or a file that breaks
    a rule, fails the run before anything is published.
    """
    wh = _rebuild(spark, landing_tree(spark, folder), first, last, week_first, week_last)
    return wh.staged("dm.marketing")
