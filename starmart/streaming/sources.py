"""Streaming sources and per-job locations for Structured Streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from starmart.session import ensure_checkpoint_dir, warehouse_root


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root``.

    A table stored as a folder of files is read as files arrive in it; a
    table stored as a single file is picked out of ``root`` by name.
    """
    root = root.rstrip("/")
    path = f"{root}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


class StreamPaths:
    """Checkpoint and output folders of one streaming job over one input folder.

    Checkpoints live under the cluster's checkpoint folder and outputs under
    the warehouse root, both shared storage. The input folder is part of the
    key, so restarting over the same input resumes, while another input starts
    its own state.
    """

    def __init__(self, spark: SparkSession, job: str, root: str, state_dir: str | None = None):
        key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
        if state_dir:
            base_ck = base_out = state_dir.rstrip("/")
        else:
            base_ck = ensure_checkpoint_dir(spark).rstrip("/") + "/streams"
            base_out = warehouse_root(spark) + "/streams"
        self.checkpoint_root = f"{base_ck}/{job}/{key}/checkpoints"
        self.output_root = f"{base_out}/{job}/{key}/output"

    def checkpoint(self, query: str) -> str:
        return f"{self.checkpoint_root}/{query}"

    def output(self, name: str) -> str:
        return f"{self.output_root}/{name}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk) unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, default) == default:
        spark.conf.set(
            key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a job's output folder, or an empty frame if nothing was written yet."""
    if _is_directory(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
