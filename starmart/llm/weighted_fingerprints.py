"""Document fingerprints by consistent weighted sampling, in DataFrame expressions only.

A document is a set of words weighted by how often they occur. For each of
``SAMPLES`` samples, every word draws two gamma variables and a uniform one from
a hash of the word, so that all documents draw alike. They turn the word's
weight into a rank, and the word of lowest rank, with its rounded weight, is the
sample. Two documents agree on a sample with a probability equal to their
generalised Jaccard similarity: summed smaller weights over summed larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

SAMPLES = 32
_PARTS = 1 << 21


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1 from 21 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(_PARTS - 1) + 0.5) / _PARTS


def _sample(word: Column, log_weight: Column, number: int) -> Column:
    """Rank and identity of a word in one sample as a long that orders by rank.

    The upper half is the logarithm of the rank in fixed point, the lower half
    identifies the word and its rounded weight.
    """
    one, two = F.xxhash64(word, F.lit(2 * number)), F.xxhash64(word, F.lit(2 * number + 1))
    scale = -F.log(_uniform(one, 0) * _uniform(one, 21))
    choice = -F.log(_uniform(two, 0) * _uniform(two, 21))
    step = F.floor(log_weight / scale + _uniform(one, 42))
    rank = F.log(choice) - scale * (step - _uniform(one, 42) + 1)
    identity = F.hash(word, step).cast("long").bitwiseAND(0xFFFFFFFF)
    return F.shiftleft(F.floor(F.greatest(rank, F.lit(-2000.0)) * (1 << 20)).cast("long"), 32).bitwiseOR(identity)


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys, fingerprint) of every text that has a word; the keys tell all rows apart.

    Counting words and taking minima need the rows of a text together. They are,
    without a further shuffle, where ``texts`` comes partitioned by one of the keys.
    """
    words = texts.select(*keys, F.explode(F.split(text, r"[\x20\x09-\x0D]+")).alias("word"))
    counted = (words.where("word != ''").groupBy(*keys, F.xxhash64("word").alias("word"))
               .agg(F.log(F.count(F.lit(1)).cast("double")).alias("log_weight")))
    samples = counted.groupBy(*keys).agg(*[
        F.min(_sample(F.col("word"), F.col("log_weight"), i)).alias(f"s{i}") for i in range(SAMPLES)])
    return samples.select(*keys, F.concat(*[
        F.lpad(F.lower(F.hex(F.col(f"s{i}").bitwiseAND(0xFFFFFFFF))), 8, "0") for i in range(SAMPLES)]).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of samples on which two fingerprints agree; two empty ones are alike.

    It estimates their similarity with a standard error of up to 0.09.
    """
    same = sum((F.substring(one, 8 * i + 1, 8) == F.substring(other, 8 * i + 1, 8)).cast("int") for i in range(SAMPLES))
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(same / F.lit(float(SAMPLES)))


def next_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id): the following doc_id in ascending order, and the first one after the last.

    Ids are cut into ranges of about equal numbers of rows, however they are spread.
    The successor is found within each range, and only the ends of the ranges, one
    row for each partition, are ordered in one task.
    """
    # The ranges come from a sample, so they are written once; a repeated task could cut them differently.
    ids = (docs.select("doc_id").repartitionByRange("doc_id")
           .select("doc_id", F.spark_partition_id().alias("range")).checkpoint())
    firsts = ids.groupBy("range").agg(F.min("doc_id").alias("first"))
    after = firsts.select("range", F.coalesce(F.lead("first").over(Window.orderBy("range")),
                                              F.min("first").over(Window.partitionBy())).alias("after"))
    inside = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return (ids.withColumn("next_id", inside).join(F.broadcast(after), "range")
            .select("doc_id", F.coalesce("next_id", "after").alias("next_id")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and measure how alike they are.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; a null text is
    empty. The edited copy has its last half (rounded down) replaced by as many
    characters from the start of the next document by doc_id. Returns doc_id,
    n_chars, edited_sha256, both fingerprints, near_edited (likeness of the two)
    and near_next (likeness to the next document's).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    # Each text goes to the document before it, already cut to the length wanted there.
    wanted = (next_ids(docs).join(texts.select("doc_id", half.alias("half")), "doc_id")
              .select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "half"))
    starts = texts.join(wanted, "doc_id").select(
        F.col("before").alias("doc_id"), F.col("doc_id").alias("next_id"), F.substring("text", F.lit(1), F.col("half")).alias("start"))
    both = texts.join(starts, "doc_id").withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), "start"))
    versions = both.select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("version")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("version")))).alias("v")).select("doc_id", "v.*")
    of = lambda edited: F.max(F.when(F.col("is_edited") == edited, F.col("fingerprint")))
    marks = (fingerprints(versions, ["doc_id", "is_edited"], "version").groupBy("doc_id")
             .agg(of(False).alias("fingerprint"), of(True).alias("edited_fingerprint")))
    marked = (both.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
                          F.sha2("edited", 256).alias("edited_sha256")).join(marks, "doc_id", "left")
              .fillna("", ["fingerprint", "edited_fingerprint"]).checkpoint())
    others = marked.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return marked.join(others, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
