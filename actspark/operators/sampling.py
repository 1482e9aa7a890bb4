"""Seeded orderings, stratified splits and bootstrap weights.

Every random choice is a keyed draw (see ``actspark.functions.draws``), so results
depend only on the seed and the rows' keys, never on partitioning. Ranks by a
uniform draw are computed in equal-width ranges of the draw: the ranges are
balanced by construction, so no class or split is sorted in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actspark import SERIES_KEYS
from actspark.functions.draws import uniform
from actspark.operators.positions import exclusive_prefix
from actspark.session import checkpoint

# Ranges of the uniform draw ranked in separate tasks.
RANK_BUCKETS = 1 << 16


def random_rank(df: DataFrame, group_cols: list[str], score: str, keys: list[str], out: str) -> DataFrame:
    """Rank rows 1..n within each group by ascending ``score`` in (0, 1), ties by keys."""
    bucket = F.floor(F.col(score) * F.lit(RANK_BUCKETS)).cast("long")
    ranked = exclusive_prefix(df, group_cols, [score, *keys], bucket, out)
    return ranked.withColumn(out, F.col(out) + 1)


def shuffle_rows(windows: DataFrame, seed: int = 42, keys=SERIES_KEYS) -> DataFrame:
    """Add ``position``: a seeded permutation of 1..n fixed by the seed and the keys."""
    keys = list(keys)
    scored = windows.withColumn("_u", uniform(seed, "shuffle", *[F.col(k) for k in keys]))
    return random_rank(scored, [], "_u", keys, "position").drop("_u")


class SplitError(ValueError):
    """The rows can't be split as asked."""


def class_quotas(counts: DataFrame, test_size: float, label: str = "label") -> DataFrame:
    """``label, quota``: train places per class by largest remainder.

    ``counts`` has one row per class with its size ``n``. The test side gets
    ``ceil(test_size * total)`` rows. A class of size n gets ``floor(n * n_train /
    total)`` train places, and the places left go one each to the largest
    remainders, compared as whole numbers, ties to the smaller label.
    """
    if not 0.0 < test_size < 1.0:
        raise SplitError("test_size must lie strictly between 0 and 1")
    total, classes, least = counts.agg(F.sum("n"), F.count(F.lit(1)), F.min("n")).first()
    if not total:
        raise SplitError("cannot split an empty dataset")
    if least < 2:
        raise SplitError("every class needs at least two members for a stratified split")
    n_test = math.ceil(test_size * total)
    n_train = total - n_test
    if min(n_train, n_test) < classes:
        raise SplitError(f"train ({n_train}) and test ({n_test}) must each hold at least one row per class ({classes})")
    share = F.col("n").cast("decimal(38,0)") * F.lit(n_train).cast("decimal(19,0)")
    parts = counts.select(label, share.alias("_share")).select(
        label, F.expr(f"_share div {total}").alias("_floor"), F.expr(f"_share % {total}").alias("_rest")
    )
    place = F.row_number().over(Window.orderBy(F.col("_rest").desc(), F.col(label)))
    left = F.lit(n_train) - F.sum("_floor").over(Window.partitionBy())
    return parts.select(label, (F.col("_floor") + (place <= left).cast("long")).cast("long").alias("quota"))


def stratified_split(
    windows: DataFrame, test_size: float = 0.3, seed: int = 42, keys=SERIES_KEYS, label: str = "label"
) -> DataFrame:
    """Add ``role`` (train or test) with exact class quotas, chosen by seeded draws."""
    keys = list(keys)
    counts = checkpoint(windows.groupBy(label).agg(F.count(F.lit(1)).alias("n")))
    quotas = class_quotas(counts, test_size, label).withColumnRenamed("quota", "_quota")
    scored = windows.withColumn("_u", uniform(seed, "split", *[F.col(k) for k in keys]))
    ranked = random_rank(scored, [label], "_u", keys, "_r")
    return (
        ranked.join(quotas, label)
        .withColumn("role", F.when(F.col("_r") <= F.col("_quota"), "train").otherwise("test"))
        .drop("_u", "_r", "_quota")
    )


def dense_index(df: DataFrame, seed: int, keys: list[str], out: str = "idx") -> DataFrame:
    """Number rows 0..n-1 in a seeded order (a dense row index for sampling)."""
    scored = df.withColumn("_u", uniform(seed, "index", *[F.col(k) for k in keys]))
    return random_rank(scored, [], "_u", keys, out).withColumn(out, F.col(out) - 1).drop("_u")


def bootstrap_weights(
    rows: DataFrame, n_trees: int, seed: int, keys=SERIES_KEYS, bootstrap: bool = True
) -> DataFrame:
    """``tree_id, *keys, weight``: for each tree, n uniform draws with replacement.

    Draw j of tree t picks row ``floor(u(seed, t, j) * n)`` of a seeded dense index;
    the draws are counted per (tree, row) with map-side combining, so only drawn
    rows appear and weights of a tree sum to n. Without bootstrap every row has
    weight 1 in every tree.
    """
    keys = list(keys)
    spark = rows.sparkSession
    if n_trees < 1:
        raise ValueError("n_trees must be at least 1")
    if not bootstrap:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id")
        return rows.select(every, *keys).withColumn("weight", F.lit(1).cast("long"))
    n = rows.count()
    if n == 0:
        return rows.select(F.lit(0).alias("tree_id"), *keys, F.lit(0).cast("long").alias("weight")).limit(0)
    indexed = dense_index(rows.select(*keys), seed, keys)
    draws = spark.range(n_trees * n).select(
        (F.col("id") / F.lit(n)).cast("int").alias("tree_id"), (F.col("id") % F.lit(n)).alias("_j")
    )
    picked = draws.select(
        "tree_id",
        F.floor(uniform(seed, "bootstrap", F.col("tree_id"), F.col("_j")) * F.lit(n)).cast("long").alias("idx"),
    )
    counts = picked.groupBy("tree_id", "idx").agg(F.count(F.lit(1)).alias("weight"))
    return counts.join(indexed, "idx").select("tree_id", *keys, "weight")
