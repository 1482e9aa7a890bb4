"""SimHash near-duplicates with pigeonring filtering.

A fingerprint holds, for each of 64 bits, what most of a text's shingle hashes have
there. Two fingerprints within ``distance`` bits, cut into ``distance + 1`` segments
on a ring, have some segment from which every chain of consecutive segments differs
in no more than its proportional part of ``distance``. So the first segment is
equal and the first two differ in at most one bit: that makes a join key. Longer
chains are checked on what the join finds, and the whole distance last.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actspark.llm.components import connected_components
from actspark.session import checkpoint

SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text as an unsigned number; a text without words has zero."""
    words = (text or "").encode().lower().split()  # on bytes, both know only ASCII
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [*accumulate(len(w) + 1 for w in words)]
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :], strict=False)],
        np.uint64,
    )
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column | str, shingle_words: int) -> Column:
    """Fingerprint of a text column as a signed ``long`` with the same bits."""

    @F.arrow_udf("long")
    def fingerprint(batch: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(value.as_py(), shingle_words) for value in batch], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprint(text)


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``fingerprint``) within ``distance`` bits."""
    parts = max(2, distance + 1)
    edges = [64 * i // parts for i in range(parts + 1)]
    width = [edges[i + 1] - edges[i] for i in range(parts)]

    def segment(value: Column, i: int) -> Column:
        i %= parts
        return F.shiftrightunsigned(value, edges[i]).bitwiseAND((1 << width[i]) - 1)

    value = F.col("fingerprint")
    near_keys, keys = [], []
    for i in range(parts):
        two = [segment(value, i), segment(value, i + 1)]
        keys.append(F.struct(F.lit(i).alias("start"), two[0].alias("first"), two[1].alias("second")))
        flips = [0, *(1 << bit for bit in range(width[(i + 1) % parts]))]
        near_keys += [F.struct(F.lit(i).alias("start"), two[0].alias("first"), two[1].bitwiseXOR(F.lit(f).cast("long")).alias("second")) for f in flips]
    left = fingerprints.select(value.alias("a"), F.explode(F.array(*near_keys)).alias("key"))
    right = fingerprints.select(value.alias("b"), F.explode(F.array(*keys)).alias("key"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for i in range(parts):
        within = F.lit(True)
        total = F.lit(0)
        for length in range(1, parts):
            total = total + F.bit_count(segment(differing, i + length - 1))
            within = within & (total <= length * distance // parts)
        chains = chains | ((F.col("key.start") == i) & within)
    found = left.join(right, "key").where("a < b").where(chains).where(F.bit_count(differing) <= distance)
    return found.select("a", "b").distinct()


def near_groups(documents: DataFrame, shingle_words: int, distance: int, key: str = "doc_id") -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to the keys of all documents.

    Documents belong together when a chain of fingerprints, each within ``distance``
    bits of the next, joins them; ``component_id`` is the smallest key of the group.
    Null, empty and blank texts have fingerprint zero and are linked like any other;
    a group whose keys are all null has a null id. Copies share a fingerprint and are
    counted as one when links are searched.
    """
    prints = checkpoint(documents.select(key, fingerprint_column("text", shingle_words).alias("fingerprint")))
    first = checkpoint(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    groups = connected_components(near_links(first.select("fingerprint"), distance))
    group = F.coalesce("component", "fingerprint").alias("group")
    grouped = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first", group)
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = checkpoint(grouped.join(smallest, "group").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(documents: DataFrame, shingle_words: int, distance: int, key: str = "doc_id") -> DataFrame:
    """Keep the document of smallest key in each group of near copies, columns unchanged.

    Rows that share their key are one document. Rows without a key all stay.
    """
    keyed = documents.where(F.col(key).isNotNull())
    groups = near_groups(keyed, shingle_words, distance, key)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).unionByName(documents.where(F.col(key).isNull()))
