"""Activity code lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actspark.session import bounded_broadcast

# A code table larger than this is joined with a shuffle instead of a broadcast.
MAX_BROADCAST_CODES = 100_000


def code_names(codes: DataFrame) -> DataFrame:
    """``(label, activity)`` pairs, broadcast when the code table is provably small."""
    pairs = codes.select("label", F.col("name").alias("activity")).dropDuplicates(["activity"])
    return bounded_broadcast(pairs, MAX_BROADCAST_CODES)


def with_labels(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Keep rows whose ``activity`` equals a code name exactly and add its ``label``."""
    return df.join(code_names(codes), "activity", "inner")


def known_label_set(codes: DataFrame) -> DataFrame:
    return bounded_broadcast(codes.select("label").distinct(), MAX_BROADCAST_CODES)
