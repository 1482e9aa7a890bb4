"""Existing folders of CSV series: ``<split>/<activity>/Subject_<subject>.csv``.

The path names the series and the position of a line is its time. Each file's own
header says which column holds which channel, so files may order their columns
differently and hold further ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actspark import CHANNELS, SERIES_KEYS
from actspark.operators.windows import cut_windows
from actspark.session import bounded_broadcast, checkpoint
from actspark.sources.text_files import numbered_lines, path_part

# Files whose headers are sent to every task (about 200 bytes each).
MAX_HEADERS = 200_000
NAME = r"([^/]+)/([^/]+)/Subject_(\d+)\.csv$"


def read_series_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Samples of all files that have every channel, and the files that lack one.

    Samples have the series keys, ``row_no`` (from 1) and the channels. Files have the
    series keys. Empty fields are null; spaces around names and values don't count.
    """
    lines = numbered_lines(spark, f"{folder}/*/*/Subject_*.csv")
    names = F.transform(F.split("text", ","), lambda name: F.trim(name))
    headers = lines.where(F.col("line_no") == 1).select(
        "path",
        path_part(NAME, 1).alias("split"),
        path_part(NAME, 2).alias("activity"),
        path_part(NAME, 3).cast("long").alias("subject"),
        *[F.array_position(names, c).alias(f"_{c}") for c in CHANNELS],
    )
    # One row per file. Unless it is kept, every use reads all lines and looks for channels in each.
    headers = checkpoint(headers)
    complete = reduce(lambda a, b: a & b, [F.col(f"_{c}") > 0 for c in CHANNELS])
    fields = F.split("text", ",")
    values = [F.nullif(F.trim(F.get(fields, (F.col(f"_{c}") - 1).cast("int"))), F.lit("")).cast("double").alias(c) for c in CHANNELS]
    rows = lines.where(F.col("line_no") > 1).join(bounded_broadcast(headers.where(complete), MAX_HEADERS), "path")
    samples = rows.select(*SERIES_KEYS, (F.col("line_no") - 1).alias("row_no"), *values)
    return samples, headers.where(~complete).select(*SERIES_KEYS)


def windows_of_files(
    spark: SparkSession, folder: str, codes: DataFrame, window_size: int = 500, offset: int = 100
) -> tuple[DataFrame, DataFrame]:
    """One window per complete file, and the skipped files with ``reason``:
    ``missing_channel``, ``too_short`` or ``missing_reading``. Files of unknown activities are ignored."""
    samples, lacking = read_series_files(spark, folder)
    head = samples.where(F.col("row_no") <= offset + window_size).withColumn("sample_id", F.col("row_no"))
    cut = cut_windows(head, codes, window_size, offset, materialise=True)
    known = lacking.join(codes.select(F.col("name").alias("activity")), "activity", "left_semi")
    return cut.windows, cut.rejects().select(*SERIES_KEYS, "reason").unionByName(known.withColumn("reason", F.lit("missing_channel")))
