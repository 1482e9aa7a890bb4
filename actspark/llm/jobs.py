"""Jobs of ``(spark, data_dir)`` that apply the operators to whole tables.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label) as Parquet.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actspark.llm import byte_pairs, divergence, fill_middle, filter_audit, language_model, mixing, quality, rendezvous
from actspark.llm import embedding_links as links
from actspark.llm import simhash, token_counts, toxicity
from actspark.llm.columns import bind, words_of
from actspark.llm.labels import held_out, remainder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)
SHINGLE_WORDS = 3
MAX_BITS = 3
MIN_COSINE = 0.93
MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7
FILL_SEED = 7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both."""
    ranks = byte_pairs.read_ranks(tokenizer_file(RANK_FILE))
    docs = _table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", byte_pairs.encode_column(spark, "text", ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        byte_pairs.ids_digest("ids").alias("ids_sha256"),
        F.sha2(byte_pairs.decode_column(spark, "ids", ranks), 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of 16 equal shards by its id, and again with one more shard."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", size.cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    placed = rendezvous.assign_shards(rows, "doc_id", [1.0] * SHARDS, new_weight=1.0)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every text and mark those over the context limit."""
    model = token_counts.read_model(tokenizer_file(PIECE_MODEL))
    docs = _table(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_column(spark, "text", model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources to weights 1, 2, 3 and report the words each document gives."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints lie within three bits of each other."""
    return simhash.near_groups(_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-equal embeddings of the same label and mark one vector of each group to keep."""
    return links.link_embeddings(_table(spark, data_dir, "embeddings"), MIN_COSINE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with trees fitted on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    forest = quality.fit(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score_column(spark, "text", forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with models fitted on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.column(spark, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_TOXICITY).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under a language model of six sevenths of them."""
    return language_model.score_documents(_table(spark, data_dir, "documents"), remainder("doc_id", 7) == 2)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five filters in every order, for each language.

    A document fails A with under 100 words, B with under 80% distinct words, C with over
    10% capital letters, D with any of the signs ``#$%&*|``, and E as a copy of a document
    with a smaller id.
    """
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    counts = bind(words_of(text), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    rows = docs.select("doc_id", text.alias("text"), F.coalesce("lang", F.lit("")).alias("part"), counts.alias("words"))
    rows = rows.select(
        "doc_id",
        "text",
        "part",
        filter_audit.failed_filters(
            {
                "A": F.col("words.all") < 100,
                "B": 100 * F.col("words.distinct") < 80 * F.col("words.all"),
                "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.char_length("text"),
                "D": F.col("text").rlike("[#$%&*|]"),
            }
        ).alias("failed"),
    )
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good_lost"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic_lost")
    )
    marked = filter_audit.with_copies(rows).join(labels, "doc_id", "left")
    marked = marked.withColumn("failed", F.concat("failed", F.when(F.col("copy"), "E").otherwise("")))
    audit = filter_audit.audit_orders(marked, "ABCDE", "part", "failed", ["good_lost", "toxic_lost"])
    return audit.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every text for infilling, rebuild it, and return digests of both."""
    docs = _table(spark, data_dir, "documents")
    moved = docs.select("doc_id", fill_middle.rearrange(F.col("text"), F.col("doc_id"), FILL_SEED).alias("m"))
    return moved.select(
        "doc_id",
        "m.n",
        "m.form",
        "m.prefix_chars",
        "m.middle_chars",
        F.sha2("m.output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("m.output"), F.col("m.form")), 256).alias("restored_sha256"),
    )


def divergent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep documents that read like the rest of their language."""
    return divergence.judge(_table(spark, data_dir, "documents"))
