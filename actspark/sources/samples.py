"""Delivered sample rows to one clean series table.

Copies of a sample share its ``sample_id`` and are identical, so an upsert by
``sample_id`` is an insert of the ids the target does not hold yet. That makes
every merge idempotent: merging the same rows, or any subset, again writes
nothing, and a batch replayed after a crash cannot duplicate a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actspark.operators.labels import code_names
from actspark.session import path_exists
from actspark.sources.tables import SAMPLES_SCHEMA

MERGED_COLUMNS = [
    "sample_id",
    "split",
    "activity",
    "label",
    "subject",
    "row_no",
    "recorded_at",
    "loaded_at",
    "accx",
    "accy",
    "accz",
]

MERGED_SCHEMA = T.StructType(
    [
        SAMPLES_SCHEMA["sample_id"],
        SAMPLES_SCHEMA["split"],
        SAMPLES_SCHEMA["activity"],
        T.StructField("label", T.IntegerType()),
        *[SAMPLES_SCHEMA[c] for c in ("subject", "row_no", "recorded_at", "loaded_at", "accx", "accy", "accz")],
    ]
)


def split_known(rows: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a known activity (plus ``label``) and rows whose folder is unknown."""
    names = code_names(codes)
    known = rows.join(names, "activity", "inner").select(*MERGED_COLUMNS)
    unknown = rows.join(names, "activity", "left_anti").select(*SAMPLES_SCHEMA.names)
    return known, unknown


def _bounds(rows: DataFrame):
    """First and last arrival time (microseconds); both None without rows."""
    return rows.agg(F.min(F.unix_micros("loaded_at")).alias("lo"), F.max(F.unix_micros("loaded_at")).alias("hi")).first()


@contextmanager
def _timestamp_statistics(spark: SparkSession) -> Iterator[None]:
    """Parquet files written meanwhile hold each column's least and greatest timestamp; Spark's usual format has none."""
    name = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    spark.conf.set(name, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _insert_new(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType, bounds) -> None:
    """Append the rows whose ``sample_id`` the table at ``path`` does not hold.

    Copies are identical, so a held copy of an incoming row has the same
    ``loaded_at``. Only held rows inside the batch's ``loaded_at`` range are read:
    the range is pushed down to the Parquet scan, and since batches are appended
    in arrival order its statistics skip the files of other batches.
    """
    lo, hi = bounds
    if lo is not None and path_exists(spark, path):
        held = (
            spark.read.schema(schema)
            .parquet(path)
            .where(
                F.col("loaded_at").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi)))
            )
            .select("sample_id")
        )
        rows = rows.join(held, "sample_id", "left_anti")
    with _timestamp_statistics(spark):
        rows.write.mode("append").parquet(path)


def merge_samples(
    spark: SparkSession,
    rows: DataFrame,
    codes: DataFrame,
    target_path: str,
    rejects_path: str,
    bounds: tuple[int, int] | None = None,
) -> None:
    """Upsert ``rows`` by ``sample_id`` into the target; unknown folders go to rejects.

    Callers that selected ``rows`` by arrival time pass that range (microseconds) as
    ``bounds``. The distinct rows are kept on the executors' disks for the two writes.
    """
    bounds = bounds or _bounds(rows)
    distinct_rows = rows.dropDuplicates(["sample_id"]).persist(StorageLevel.DISK_ONLY)
    try:
        known, unknown = split_known(distinct_rows, codes)
        _insert_new(spark, known, target_path, MERGED_SCHEMA, bounds)
        _insert_new(spark, unknown, rejects_path, SAMPLES_SCHEMA, bounds)
    finally:
        distinct_rows.unpersist()


def read_merged(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.schema(MERGED_SCHEMA).parquet(target_path).select(*MERGED_COLUMNS)


PROGRESS_SCHEMA = "loaded_through bigint, width bigint"


def _progress(spark: SparkSession, progress_path: str):
    """Arrival time (microseconds) up to which all rows are merged, and the width of that batch."""
    if not path_exists(spark, progress_path):
        return None
    done = spark.read.schema(PROGRESS_SCHEMA).json(progress_path)
    return done.orderBy(F.col("loaded_through").desc()).first()


def resume_sample_load(
    spark: SparkSession,
    samples: DataFrame,
    codes: DataFrame,
    target_path: str,
    rejects_path: str,
    progress_path: str,
    n_batches: int = 8,
    stop_after: int | None = None,
) -> int:
    """Load ``samples`` in ``loaded_at`` order, one batch of arrival time at a time.

    A run covers all that has arrived since the last committed batch, in at most
    ``n_batches`` equal ranges no narrower than that batch, and records each range once
    it is merged. The last committed instant is read again, as rows may still have
    arrived in it; that, and a batch whose record was lost, merges to no change.
    ``stop_after`` ends the run after that many batches (used to exercise restarts).
    Returns the number of new ranges merged.
    """
    done = _progress(spark, progress_path)
    if done is not None:
        samples = samples.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(done["loaded_through"])))
    first, hi = _bounds(samples)
    if first is None:
        return 0
    before = first - 1 if done is None else done["loaded_through"]
    if hi == before:
        merge_samples(spark, samples, codes, target_path, rejects_path, (first, hi))
        return 0
    width = max(1, -(-(hi - before) // n_batches), done["width"] if done else 0)
    merged = 0
    for last in range(before + width, hi + width, width):
        if stop_after is not None and merged >= stop_after:
            break
        last = min(hi, last)
        batch = samples.where(
            F.col("loaded_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        )
        merge_samples(spark, batch, codes, target_path, rejects_path, (first, last))
        record = spark.createDataFrame([(last, width)], PROGRESS_SCHEMA)
        record.coalesce(1).write.mode("append").json(progress_path)
        first = last + 1
        merged += 1
    return merged
