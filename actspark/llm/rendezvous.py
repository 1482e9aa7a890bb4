"""Sharding by rendezvous hashing over weighted shards.

Every shard draws a score for a record key and the highest score takes the record.
The draw depends on the key, the shard's number and its weight alone, so one more
shard only takes over the records that it wins, and no record moves between others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actspark.operators.positions import exclusive_prefix

RANGES = 10  # log2 of the hash ranges in which a shard's records are numbered
RUN = 100_000  # copies of one record that are written out together


def _score(key: Column, shard: int, weight: float) -> Column:
    """Grows with a uniform draw ``u`` as ``-weight / ln(u)``, so wins are proportional to weights."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
    return F.lit(-float(weight)) / F.ln(draw)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard (from 0) that ``key`` belongs to; null keys share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    tries = [F.struct(_score(key, s, w).alias("score"), F.lit(-s).alias("shard")) for s, w in enumerate(weights)]
    best = F.greatest(*tries) if len(tries) > 1 else tries[0]
    return -best["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], new_weight: float | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, 2 ... within the shard) and, with ``new_weight``,
    ``grown_shard``: the record's place if one more shard of that weight joined.

    Records that agree in every column are counted before they are shuffled and get
    neighbouring slots. Null keys are records like any other; columns named like
    those added are replaced. Columns must be comparable, so keep long payloads out.
    """
    # The row travels as one column, so its own columns may have any names.
    row = F.struct(*[F.col(c) for c in records.columns if c not in ("shard", "slot", "grown_shard")])
    counted = records.select(row.alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    added = [shard_of(F.col("row")[key], weights).alias("shard"), F.xxhash64("row").alias("order")]
    if new_weight is not None:
        added.append(shard_of(F.col("row")[key], [*weights, new_weight]).alias("grown_shard"))
    placed = counted.select("*", *added)
    numbered = exclusive_prefix(placed, ["shard"], ["order", "row"], F.shiftright("order", 64 - RANGES), "first", F.col("copies"))
    runs = numbered.withColumn("run", F.explode(F.expr(f"sequence(0L, (copies - 1) div {RUN})")))
    last = F.least(F.col("copies"), (F.col("run") + 1) * RUN) - 1
    slots = runs.withColumn("copy", F.explode(F.sequence(F.col("run") * RUN, last)))
    grown = [] if new_weight is None else ["grown_shard"]
    return slots.select("row.*", "shard", *grown, (F.col("first") + F.col("copy")).alias("slot"))
