"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is written as
Parquet and read back before the next stage, so that a lost executor never
repeats earlier stages. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality_model import fit_quality_model, quality_column
from starmart.llm.quality_rules import fit_quality_rules, passes_rules
from starmart.session import ensure_checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_column(model) >= 0.3)


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    The rules learn from all labelled documents of the folder, as earlier stages leave few bad examples.
    """
    every = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.where(passes_rules(fit_quality_rules(every, spark.read.parquet(f"{folder}/labels.parquet"))))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' ids in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    root = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
