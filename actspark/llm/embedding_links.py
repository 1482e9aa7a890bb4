"""Near-duplicate embeddings by iterative quantisation.

A rotation is learned on a bounded sample so that the signs of the rotated
coordinates are balanced bits close to the vectors. Substrings of these codes are
the keys of several Hamming tables; vectors that share a key in any table are
compared by the cosine of the original vectors. Buckets are compared in square
blocks, so a large one spreads over many tasks, and only the number of links and
one smallest partner per vector leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actspark.llm.components import connected_components
from actspark.session import checkpoint

SAMPLE_ROWS = 20_000  # vectors that the rotations are fitted on
KEY_BITS = 12  # bits of a table's key, at most
TABLES = 24
MISSED = 0.005  # greatest chance that two vectors at the threshold share no key
STEPS = 20  # of the alternation between codes and rotation
BLOCK = 1024  # vectors of a bucket that are compared at once


def fit_rotations(sample: np.ndarray, bits: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the sample and a matrix whose product with centred vectors gives ``bits`` codes.

    Each round finds the signs of the rotated sample, then the rotation that brings
    the sample closest to those signs. A rotation gives as many bits as the vectors
    have dimensions; more bits take further rotations from other starts.
    """
    mean = sample.mean(0)
    centred = sample - mean
    draw = np.random.default_rng(seed)
    found = []
    while sum(r.shape[1] for r in found) < bits:
        rotation = np.linalg.qr(draw.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(STEPS):
            codes = np.where(centred @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(centred.T @ codes)
            rotation = left @ right
        found.append(rotation)
    return mean, np.hstack(found)[:, :bits]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Coder:
    """Keys for vectors of one length.

    The more a sample leans one way, the further apart two close vectors lie once the
    mean is taken off, so the less bits a key may have to be shared often enough.
    """

    def __init__(self, sample: np.ndarray, threshold: float):
        self.mean, rotations = fit_rotations(sample, KEY_BITS * TABLES)
        spread = max(np.quantile(np.square(sample - self.mean).sum(1), 0.1), 1e-9)
        same_bit = 1 - np.arccos(np.clip(1 - (1 - threshold) / spread, -1, 1)) / np.pi
        wanted = 1 - MISSED ** (1 / TABLES)  # chance of a shared key in one table
        self.bits = int(np.clip(np.log(wanted) / np.log(np.clip(same_bit, 1e-9, 1 - 1e-9)), 1, KEY_BITS))
        self.rotations = rotations[:, : self.bits * TABLES]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Key of each vector in each table."""
        bits = (vectors - self.mean) @ self.rotations >= 0
        return bits.reshape(len(vectors), TABLES, self.bits) @ (1 << np.arange(self.bits))


def _directions(column: pd.Series) -> np.ndarray:
    """Vectors of length 1, one row each; shorter ones end in zeros."""
    lengths = column.map(len).to_numpy()
    vectors = np.zeros((len(column), lengths.max()))
    vectors[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(column.to_numpy())
    vectors /= np.abs(vectors).max(1, keepdims=True)  # keeps squares of extreme components in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _linked(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among rows of equal ``block``, each counted in the first table that both vectors share.

    Row ``i`` meets the row ``step`` places on for growing steps while any blocks are
    that long. ``lowest`` ties each vector to the smallest it can reach here.
    """
    block, side, cross = rows["block"].to_numpy(), rows["side"].to_numpy(), rows["cross"].to_numpy()
    table, node, copies = rows["table"].to_numpy(), rows["node"].to_numpy(), rows["copies"].to_numpy()
    keys = np.stack(rows["keys"].to_numpy())
    vectors = _directions(rows["embedding"])
    n_links, found = np.zeros(len(rows), np.int64), []
    left = np.arange(len(rows))
    for step in range(1, len(rows)):
        left = left[left + step < len(rows)]
        left = left[block[left] == block[left + step]]
        if not len(left):
            break
        a = left[~cross[left] | (side[left] != side[left + step])]
        a = a[(keys[a] == keys[a + step]).argmax(1) == table[a]]
        a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= threshold]
        np.add.at(n_links, a, copies[a + step])
        np.add.at(n_links, a + step, copies[a])
        found.append(np.stack([a, a + step]))
    a, b = np.hstack(found) if found else np.empty((2, 0), int)
    lowest = node.copy()
    while True:
        least = np.minimum(lowest[a], lowest[b])
        if (lowest[a] == least).all() and (lowest[b] == least).all():
            break
        np.minimum.at(lowest, a, least)
        np.minimum.at(lowest, b, least)
    out = pd.DataFrame({"node": node, "n_links": n_links, "lowest": lowest})
    return out[n_links > 0].groupby(["node", "lowest"], as_index=False).sum()


def _link_blocks(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Compare whole blocks; rows arrive sorted by block, which may reach over frames."""
    rest = None
    for frame in frames:
        rows = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = rows["block"].to_numpy() == rows["block"].iloc[-1]
        rest = rows[last].reset_index(drop=True)
        if not last.all():
            yield _linked(rows[~last].reset_index(drop=True), threshold)
    if rest is not None:
        yield _linked(rest, threshold)


def _fit(distinct: DataFrame, threshold: float) -> dict[int, Coder]:
    """A coder for each length of vectors in a bounded sample."""
    sample = distinct.orderBy(F.xxhash64("embedding"), "node").limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    return {size: Coder(_directions(part), threshold) for size, part in sample.groupby(sample.map(len))}


def link_embeddings(embeddings: DataFrame, threshold: float) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Returns per row
    ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (smallest
    ``vec_id`` it can reach, itself included) and ``kept`` (whether that is its own).
    Vectors without a label or a direction link with nothing, and no vector links with
    one of another length. Equal vectors are compared once and counted as often as they occur.
    """
    vectors = embeddings.select("vec_id", "embedding", "label")
    distinct = vectors.where(F.col("label").isNotNull() & usable(F.col("embedding")))
    distinct = checkpoint(distinct.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    coders = distinct.sparkSession.sparkContext.broadcast(_fit(distinct, threshold))

    @F.pandas_udf("array<int>")
    def table_keys(column: pd.Series) -> pd.Series:
        keys = pd.Series([None] * len(column), column.index, dtype=object)
        for size, part in column.groupby(column.map(len)):
            vectors = _directions(part)
            # A length so rare that the sample missed it gets one key per table for all its vectors.
            found = coders.value[size].keys(vectors) if size in coders.value else np.zeros((len(part), TABLES))
            keys[part.index] = [*found.astype(np.int32)]
        return keys

    coded = checkpoint(distinct.withColumn("keys", table_keys("embedding")).withColumn("size", F.size("embedding")))
    bucket = ["label", "size", "table", "key"]
    filled = coded.select("label", "size", F.posexplode("keys").alias("table", "key")).groupBy(*bucket).count().where("count > 1")
    rows = coded.select("*", F.posexplode("keys").alias("table", "key")).join(filled, bucket)
    # A bucket of several blocks compares every block with itself and with each other one.
    rows = rows.withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int"))
    rows = rows.withColumn("side", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64(*bucket, F.least("side", "other"), F.greatest("side", "other"))
    rows = rows.select(
        block.alias("block"), "side", (F.col("side") != F.col("other")).alias("cross"), "table", "node", "copies", "keys", "embedding"
    )
    rows = rows.repartition("block").sortWithinPartitions("block")
    links = checkpoint(
        rows.mapInPandas(lambda frames: _link_blocks(frames, threshold), "node long, n_links long, lowest long")
    )
    counted = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    known = distinct.join(counted, "node", "left").join(groups, "node", "left").select(
        "label",
        "embedding",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return vectors.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
