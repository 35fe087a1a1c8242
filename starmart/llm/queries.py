"""Jobs over a folder of corpus tables: each reads its tables and applies one operator to all rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import encode_and_decode
from starmart.llm.fill_in_middle import fill_in_middle, restore_and_digest
from starmart.llm.labelled import held_out
from starmart.llm.masked_lm import score_texts
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality_model import fit_quality_model, score_quality
from starmart.llm.quality_rules import apply_quality_rules, fit_quality_rules
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.toxic_spans import fit_toxic_tagger, toxic_spans
from starmart.llm.weighted_fingerprints import compare_with_edits
from starmart.session import ensure_checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's text quality with a model fitted on part of the labels."""
    docs = _table(spark, folder, "documents")
    scored = score_quality(docs, fit_quality_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count statistics of every document and judge it by fixed limits and boosted trees."""
    docs = _table(spark, folder, "documents")
    return apply_quality_rules(docs, fit_quality_rules(docs, _table(spark, folder, "labels")))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again."""
    return encode_and_decode(_table(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files and list what the files hold."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4()}"
    write_token_files(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), path, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents linked by near-equal texts."""
    return near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=0)


def edited_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and an edited copy of each, with their likeness."""
    return compare_with_edits(_table(spark, folder, "documents"))


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by how well their words follow from both sides."""
    return score_texts(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a tagger fitted on part of the labels, and list its toxic spans."""
    docs = _table(spark, folder, "documents")
    tagged = toxic_spans(docs, fit_toxic_tagger(docs, _table(spark, folder, "labels"), parts=3, part=1))
    return tagged.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def fill_in_middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-middle training and restore it from the output."""
    return restore_and_digest(fill_in_middle(_table(spark, folder, "documents"), seed="1"))
