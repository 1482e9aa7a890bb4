"""How document filters interact: what each removes at each place of every order.

Finding exact copies is the only filter that looks at other documents. A counting
Bloom filter goes first: partial sketches of the texts' hashes are merged, and a text
with a counter below two occurs once for certain. Only the others are shuffled and
grouped by their full text, which gives the smallest id of each. All filters' verdicts
then become one set of failed filters per document. Documents are counted by that set,
and every order of the filters is a sum over those few counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 20  # log2 of the counters in a segment of the sketch
LOG_SEGMENTS = 7  # the merged sketch has one bit per counter: 16 MB, whatever the input
PROBES = 3  # counters per text
BUFFER = 1_000_000  # hashes that a task counts at once


def _slots(hashes: np.ndarray) -> np.ndarray:
    """``PROBES`` counters of each hash, one column each."""
    first = hashes.astype(np.int64).view(np.uint64)
    step = (first * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) | np.uint64(1)
    each = first[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (each * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SEGMENT_BITS - LOG_SEGMENTS)


def _partial_sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counters of a task's hashes by segment; a counter is named once or, if it is higher, twice."""

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        slot, count = np.unique(_slots(np.concatenate(held)), return_counts=True)
        slot = np.repeat(slot, np.minimum(count, 2)).astype(np.int64)
        segment, start = np.unique(slot >> SEGMENT_BITS, return_index=True)
        parts = np.split((slot & ((1 << SEGMENT_BITS) - 1)).astype(np.uint32), start[1:])
        return pd.DataFrame({"segment": segment.astype(np.int32), "slots": [p.tobytes() for p in parts]})

    held, n = [], 0
    for frame in frames:
        held.append(frame["hash"].to_numpy())
        n += len(frame)
        if n >= BUFFER:
            yield counted(held)
            held, n = [], 0
    if n:
        yield counted(held)


def _merged_sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One bit per counter of a segment, set from two on; rows arrive sorted by segment."""

    def finished(segment: int, counters: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"segment": [segment], "repeated": [np.packbits(counters >= 2).tobytes()]})

    now, counters = None, np.zeros(1 << SEGMENT_BITS, np.uint8)
    for frame in frames:
        for segment, slots in zip(frame["segment"], frame["slots"], strict=True):
            if segment != now:
                if now is not None:
                    yield finished(now, counters)
                now, counters = segment, np.zeros(1 << SEGMENT_BITS, np.uint8)
            slot, count = np.unique(np.frombuffer(slots, np.uint32), return_counts=True)
            counters[slot] = np.minimum(counters[slot] + count, 2)
    if now is not None:
        yield finished(now, counters)


def repeat_sketch(hashes: DataFrame) -> np.ndarray:
    """Packed bits of the counters that at least two of all ``hash`` values reach."""
    partial = hashes.mapInPandas(_partial_sketches, "segment int, slots binary")
    merged = partial.repartition("segment").sortWithinPartitions("segment")
    sketch = np.zeros((1 << LOG_SEGMENTS, (1 << SEGMENT_BITS) // 8), np.uint8)
    for segment, repeated in merged.mapInPandas(_merged_sketches, "segment int, repeated binary").collect():
        sketch[segment] = np.frombuffer(repeated, np.uint8)
    return sketch.reshape(-1)


def with_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``hash`` and ``copy`` (whether a document with a smaller key has the same text) beside all columns but the text.

    Null texts are empty ones. A null key is smaller than none and has no smaller one;
    repeated rows aren't copies of each other. The sketch has a fixed size: where a
    corpus fills it, more texts are grouped in full, and results stay the same.
    """
    texts = documents.withColumn(text, F.coalesce(text, F.lit(""))).withColumn("hash", F.xxhash64(text))
    sketch = documents.sparkSession.sparkContext.broadcast(repeat_sketch(texts.select("hash")))

    @F.pandas_udf("boolean")
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        slots = _slots(hashes.to_numpy()).astype(np.int64)
        bits = sketch.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1
        return pd.Series(bits.all(1))

    repeated = texts.select(key, text, "hash").where(maybe_repeated("hash"))
    first = repeated.groupBy(text).agg(F.min(key).alias("_first"), F.first("hash").alias("_hash"))
    first = first.where(F.col("_first").isNotNull()).select("_first", "_hash").withColumn("_least", F.lit(True))
    rows = texts.drop(text).withColumn("_maybe", maybe_repeated("hash"))
    joined = rows.join(first, (F.col(key) == F.col("_first")) & (F.col("hash") == F.col("_hash")), "left")
    copy = F.col("_maybe") & F.col("_least").isNull() & F.col(key).isNotNull()
    return joined.withColumn("copy", copy).drop("_maybe", "_first", "_hash", "_least")


def failed_filters(failures: Mapping[str, Column]) -> Column:
    """Letters of the filters that a document fails; a null verdict is no failure."""
    return F.concat(*[F.when(fails, F.lit(letter)).otherwise(F.lit("")) for letter, fails in failures.items()])


def audit_orders(documents: DataFrame, letters: str, part: str, failed: str, losses: Sequence[str]) -> DataFrame:
    """One row per value of ``part``, order of the filters and step.

    ``failed`` holds the letters of a document's failed filters. Counts documents
    ``kept`` after the step, ``removed`` in it, ``redundant`` (failing the step's filter
    but removed before), ``unique_fails`` (failing no other filter), removed ones with each
    0/1 column of ``losses``, and ``shapley``: what the filter removes, added up over all
    orders. An order in which nothing is removed has its rows, too.
    """
    sums = [F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in losses]]
    counts = documents.groupBy(part, F.col(failed).alias("_failed")).agg(*sums)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    steps = steps.withColumn("_filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    gone = F.expr("translate(_failed, substring(filter_order, 1, step - 1), '') != _failed")
    fails = F.contains("_failed", "_filter")

    def counted(which: Column, amount: str = "_n") -> Column:
        return F.sum(F.when(which, F.col(amount)).otherwise(0)).cast("long")

    rows = steps.groupBy(part, "filter_order", "step", "_filter").agg(
        counted(~gone & ~fails).alias("kept"),
        counted(~gone & fails).alias("removed"),
        counted(gone & fails).alias("redundant"),
        counted(F.col("_failed") == F.col("_filter")).alias("unique_fails"),
        *[counted(~gone & fails, c).alias(c) for c in losses],
    )
    total = rows.groupBy(F.col(part).alias("_part"), F.col("_filter").alias("_of")).agg(F.sum("removed").alias("shapley"))
    same = F.col(part).eqNullSafe(F.col("_part")) & (F.col("_filter") == F.col("_of"))
    return rows.join(total, same).drop("_filter", "_part", "_of")
