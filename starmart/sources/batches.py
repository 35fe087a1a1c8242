"""Landing batches merged into the raw tables by file path, and the log of what was merged.

The log has one row for every batch and file in it. A file can come again in a
later batch; the version in force is the one of the newest batch that had it
accepted. Rejected, empty and ignored files never touch rows loaded earlier.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import FEEDS
from starmart.sources import landing as L

LOG_TABLE = "raw.landing_log"
REJECTED_TABLE = "raw.rejected_files"
LOG_COLUMNS = ("batch long, ruta string, feed string, status string, reason string, data_lines long, bad_lines long, "
               "content_hash string, recibido timestamp")
REJECTED_COLUMNS = "batch long, ruta string, feed string, reason string, contenido string"


def judge_batch(landing: DataFrame, batch: int) -> DataFrame:
    """Log rows of one batch: the verdict on every file, and a hash of its text."""
    texts = landing.select("ruta", F.sha2("contenido", 256).alias("content_hash"), "recibido")
    return (L.validate_landing_files(landing).join(texts, "ruta")
            .select(F.lit(batch).cast("long").alias("batch"), "ruta", "feed", "status", "reason", "data_lines",
                    "bad_lines", "content_hash", "recibido"))


def rejected_files(landing: DataFrame, log: DataFrame) -> DataFrame:
    """Reason and whole text of the files of one batch that its log rows reject."""
    bad = log.where(F.col("status") == "rejected").select("batch", "ruta", "feed", "reason")
    return bad.join(landing.select("ruta", "contenido"), "ruta").select("batch", "ruta", "feed", "reason", "contenido")


def files_in_force(log: DataFrame) -> DataFrame:
    """(ruta, feed, batch): the newest accepted version of every file."""
    return log.where(F.col("status") == "accepted").groupBy("ruta", "feed").agg(F.max("batch").alias("batch"))


def merge_batches(loaded: dict[str, DataFrame], batches: dict[int, DataFrame], log: DataFrame) -> dict[str, DataFrame]:
    """New raw tables: ``loaded`` with the batches' files in force in place of earlier versions.

    ``log`` holds the rows of these batches, and may hold others. A file that a
    batch outside of ``batches`` superseded is left alone, so applying an old batch again
    changes nothing. The result is the same as applying the batches one after the other.
    """
    current = files_in_force(log).where(F.col("batch").isin(list(batches)))
    merged = {}
    for feed in FEEDS.values():
        mine = current.where(F.col("feed") == feed.name)
        kept = loaded[feed.name].join(mine.select(F.col("ruta").alias("archivo")), "archivo", "left_anti")
        fresh = [L.feed_good_and_bad(landing.join(mine.where(F.col("batch") == number), "ruta", "left_semi"), feed)[0]
                 for number, landing in batches.items()]
        merged[feed.name] = functools.reduce(DataFrame.unionByName, fresh, kept.select(*feed.column_names, "archivo"))
    return merged


def resent_lines(loaded_sales: DataFrame, resent_sales: DataFrame) -> DataFrame:
    """Lines whose number differs between the loaded and the re-sent version of a file.

    Both are sales rows with ``archivo``; only files present in both are
    compared, as multisets: NULLs are equal, text is compared exactly, order doesn't matter.
    """
    both = loaded_sales.select("archivo").distinct().join(resent_sales.select("archivo").distinct(), "archivo", "left_semi")
    line = ["archivo", *FEEDS["ventas"].column_names]
    old, new = (sales.join(both, "archivo", "left_semi").select(*line, F.lit(a).alias("_old"), F.lit(b).alias("_new"))
                for sales, a, b in ((loaded_sales, 1, 0), (resent_sales, 0, 1)))
    return (old.unionByName(new).groupBy(*line)
            .agg(F.sum("_old").alias("old_copies"), F.sum("_new").alias("new_copies"))
            .where(F.col("old_copies") != F.col("new_copies")))
