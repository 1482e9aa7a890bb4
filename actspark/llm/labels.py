"""Labelled rows for classifiers: the held-out third and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of a key's decimal text modulo ``divisor``; a null key has remainder 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(0))


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training, to measure accuracy on."""
    return remainder(key, 3) == 1


def training_texts(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """``text``, ``label`` (0 or 1), ``rows`` (of that label in all) and ``part`` (a hash) of a training sample.

    At most ``rows_per_class`` labelled rows that aren't held out, picked by hash, are
    taken of each class. Rows without a label, text or key are left out. Of documents that
    share a key, the one whose text comes first is taken, so repeats don't exceed the bound.
    """
    known = labels.dropDuplicates(["doc_id"]).select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out())
    known = known.withColumn("part", F.xxhash64("doc_id", F.lit(label)))
    rows = known.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    picked = [known.where(F.col("label") == k).orderBy("part").limit(rows_per_class) for k in (0, 1)]
    picked = picked[0].unionByName(picked[1]).join(F.broadcast(rows), "label")
    # Two limits bound the picked rows, so they can go to every task.
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(picked), "doc_id")
    return texts.groupBy("doc_id", "label", "rows", "part").agg(F.min("text").alias("text"))
