"""From raw documents to an encoded training mix, in five stages.

Each stage takes all documents that the one before it kept. Low-quality and toxic
documents go, one document of each group of near copies stays, sources are mixed to
their weights, and the mix is encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actspark.llm import byte_pairs, jobs, mixing, quality, simhash, toxicity
from actspark.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    forest = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.score_column(spark, "text", forest) >= jobs.MIN_QUALITY)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity models reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.column(spark, "text") < jobs.MIN_TOXICITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near copies."""
    return simhash.one_per_group(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text as ``ids``, replacing a column of that name."""
    ranks = byte_pairs.read_ranks(jobs.tokenizer_file(jobs.RANK_FILE))
    return docs.withColumn("ids", byte_pairs.encode_column(spark, F.col("text"), ranks))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near copies", keep_one_copy),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded mix.

    Each stage's result is a table in a new folder under ``spark.checkpoint.dir``.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        table = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(table)
        docs = spark.read.parquet(table)
    return docs
