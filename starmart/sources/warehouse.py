"""Warehouse tables with safe full replacement.

A failed ``mode("overwrite")`` on a Parquet path destroys the old data, so a
run never overwrites: each table of a run is written to a new folder
``<root>/<layer>/<table>/run=<run_id>``. Only after every table of the run is
written does :meth:`Warehouse.publish` commit one small manifest file under
``<root>/_commits/run=<run_id>``. Every reader, catalog views ``layer.table``
included, looks up there which folders make up the newest version of a table. So a
failed or stopped run leaves the previous tables readable and unchanged, and
tables published together become visible together.

A version can consist of several folders: :meth:`Warehouse.append` adds one to
those of the current version without rewriting them.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import warehouse_root

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("committed_at", T.StringType(), False),
])


# Manifests as read back: the commit folder's run id becomes a column.
_COMMITS_SCHEMA = T.StructType([*_MANIFEST_SCHEMA.fields, T.StructField("run", T.StringType())])


# Tables are written once and read often. Row numbers never repeat, so a dictionary of them would be built in vain.
_FILE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary#venta_id": "false"}


class TableNotFound(LookupError):
    """No committed run contains the requested table."""


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Stages tables of one run and publishes them together. One run at a time may write to a warehouse."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.run_id = new_run_id()
        self._staged: dict[str, list[tuple[str, int]]] = {}
        self._written = 0

    # -- writing -----------------------------------------------------------
    def _write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, int]:
        layer, table = name.split(".", 1)
        self._written += 1
        path = f"{self.root}/{layer}/{table}/run={self.run_id}-{self._written}"
        writer = df.write.mode("errorifexists").options(**_FILE_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path, self.spark.read.parquet(path).count()

    def stage(self, name: str, df: DataFrame, sort_by: list[str] | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` ('layer.table') of this run; return it read back.

        ``partition_by`` (for example ``["fecha_cierre"]`` on a large fact) lets
        readers prune whole folders by date; it is opt-in because on small
        data it only makes many tiny files. The row count comes from the
        written Parquet files, whose footers hold it, so counting needs no
        second pass over the data.
        """
        out = df
        if sort_by:
            out = out.orderBy(*[F.col(c).asc_nulls_first() for c in sort_by])
        self._staged[name] = [self._write(name, out, partition_by)]
        return self.staged(name)

    def append(self, name: str, df: DataFrame) -> int:
        """Add the rows of ``df`` to table ``name``, as staged in this run or else as published; return their number."""
        before = self._staged.get(name)
        if before is None:
            before = [(r["path"], r["row_count"]) for r in _newest_version(self.spark, name, self.root)]
        added = self._write(name, df)
        self._staged[name] = [*before, added]
        return added[1]

    def staged(self, name: str) -> DataFrame:
        """Table ``name`` as this run will publish it."""
        return _read_folders(self.spark, [path for path, _ in self._staged[name]])

    def staged_count(self, name: str) -> int:
        return sum(count for _, count in self._staged[name])

    def publish(self, names: list[str] | None = None) -> None:
        """Commit the staged tables (all, or ``names``) so that readers see them.

        The manifest is one file, so readers see all of it or nothing. Every call
        is a commit of its own, so one run can publish in steps.
        """
        names = list(self._staged) if names is None else names
        if not names:
            return
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        rows = [(n, path, count, stamp) for n in names for path, count in self._staged[n]]
        manifest = self.spark.createDataFrame(rows, _MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/run={new_run_id()}")
        for n in names:
            register_view(self.spark, n, self.root, self.staged(n).columns)

    def report(self, names: list[str] | None = None) -> DataFrame:
        """(table_name, row_count) for the staged tables, in staging order."""
        names = list(self._staged) if names is None else names
        return self.spark.createDataFrame([(n, self.staged_count(n)) for n in names], REPORT_SCHEMA)


def _read_folders(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows of all folders, without a column for the run that wrote them."""
    parts = [spark.read.parquet(path) for path in paths]
    return functools.reduce(DataFrame.unionByName, parts)


def register_view(spark: SparkSession, name: str, root: str, columns: list[str]) -> None:
    """Make catalog view ``layer.table``, which reads the newest committed version each time it is used.

    The view holds no folder of its own, so it never has to follow a publish:
    the commits are looked up when a query starts, and only folders of that version are read.
    """
    layer, table = name.split(".", 1)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"""
        CREATE OR REPLACE VIEW `{layer}`.`{table}` AS
        SELECT {listed} FROM parquet.`{root}/{layer}/{table}`
        WHERE array_contains((
            SELECT max_by(runs, commit) FROM (
                SELECT run AS commit, collect_list(regexp_extract(path, 'run=([^/]+)', 1)) AS runs
                FROM json.`{root}/_commits` WHERE table_name = '{name}' GROUP BY run)), run)""")


def _newest_version(spark: SparkSession, name: str, root: str) -> list[Row]:
    """Manifest rows of the newest commit that contains table ``name``: one for each of its folders."""
    try:
        commits = spark.read.schema(_COMMITS_SCHEMA).json(f"{root}/_commits")
    except AnalysisException as exc:
        raise TableNotFound(name) from exc
    rows = commits.where(F.col("table_name") == name)
    newest = rows.agg(F.max("run").alias("run"))
    found = rows.join(F.broadcast(newest), "run").orderBy("path").collect()
    if not found:
        raise TableNotFound(name)
    return found


def published_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Newest folder of the newest committed version of table ``name``."""
    return _newest_version(spark, name, (root or warehouse_root(spark)).rstrip("/"))[-1]["path"]


def read_published(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest committed version of table ``name``."""
    found = _newest_version(spark, name, (root or warehouse_root(spark)).rstrip("/"))
    return _read_folders(spark, [r["path"] for r in found])
