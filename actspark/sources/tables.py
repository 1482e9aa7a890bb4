"""Explicit schemas for the delivered tables and their readers.

Every table is read with a fixed schema so that a file with extra, missing or
reordered columns cannot silently change meaning, and so that Catalyst can push
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("activity", T.StringType()),
        T.StructField("subject", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("accx", T.DoubleType()),
        T.StructField("accy", T.DoubleType()),
        T.StructField("accz", T.DoubleType()),
    ]
)

SIGNAL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("axis", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

META_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SCORED_WINDOWS_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("window_key", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

ACTIVITY_CODES_SCHEMA = T.StructType(
    [T.StructField("label", T.IntegerType()), T.StructField("name", T.StringType())]
)

RUN_CONFIGS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("criterion", T.StringType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_samples_split", T.IntegerType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_features", T.IntegerType()),
        T.StructField("window_size", T.IntegerType()),
        T.StructField("window_offset", T.IntegerType()),
        T.StructField("test_size", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("scaling", T.BooleanType()),
        T.StructField("augment", T.BooleanType()),
        T.StructField("n_copies", T.IntegerType()),
        T.StructField("jitter_sigma", T.DoubleType()),
        T.StructField("scaling_sigma", T.DoubleType()),
        T.StructField("warp_sigma", T.DoubleType()),
        T.StructField("feature_set", T.StringType()),
    ]
)

SCHEMAS = {
    "samples": SAMPLES_SCHEMA,
    "session_samples": SAMPLES_SCHEMA,
    "signal_lines": SIGNAL_LINES_SCHEMA,
    "meta_lines": META_LINES_SCHEMA,
    "scored_windows": SCORED_WINDOWS_SCHEMA,
    "activity_codes": ACTIVITY_CODES_SCHEMA,
    "run_configs": RUN_CONFIGS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the delivered tables in one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def samples(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "samples")

    def session_samples(self) -> DataFrame:
        """Samples of supervised sessions, whose windows are nearly all complete; models learn from them."""
        return read_table(self.spark, self.data_dir, "session_samples")

    def signal_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "signal_lines")

    def meta_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "meta_lines")

    def scored_windows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "scored_windows")

    def activity_codes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "activity_codes")

    def run_configs(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "run_configs")
