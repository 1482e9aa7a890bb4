"""Ingest jobs: raw frame files to series, and delivered sample rows to one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actspark.operators import explore as EX
from actspark.operators import recordings
from actspark.session import source_tag, table_path
from actspark.sources import frames as FR
from actspark.sources import samples as SM
from actspark.sources import series_files as SF
from actspark.sources.tables import Tables


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return table_path(spark, "ingest", source_tag(data_dir), *parts)


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered frames with parsed readings per split and axis."""
    return FR.read_frames(Tables(spark, data_dir).signal_lines())


def read_frame_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and label of every numbered frame."""
    return FR.read_frame_meta(Tables(spark, data_dir).meta_lines())


def align_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five raw files lined up by frame number."""
    t = Tables(spark, data_dir)
    return FR.align_frames(t.signal_lines(), t.meta_lines())


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames left out of the combined series, with the reason."""
    t = Tables(spark, data_dir)
    return FR.frame_rejects(FR.align_frames(t.signal_lines(), t.meta_lines()), t.activity_codes())


def series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame counts per split, subject and label."""
    return FR.series_groups(read_frame_meta(spark, data_dir))


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent label of each subject's frames."""
    return FR.majority_label(read_frame_meta(spark, data_dir))


def combine_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw frame files to the series table partitioned by split and activity."""
    t = Tables(spark, data_dir)
    series_path = _out(spark, data_dir, "combined_series")
    FR.combine_signals(t.signal_lines(), t.meta_lines(), t.activity_codes(), series_path, _out(spark, data_dir, "frame_rejects"))
    return FR.read_series(spark, series_path)


def combine_raw_files(spark: SparkSession, folder: str, codes: DataFrame) -> DataFrame:
    """Raw frame text files (see ``align_frame_files``) to the series table partitioned by split and activity."""
    series_path = _out(spark, folder, "series_of_files")
    FR.write_combined(FR.align_frame_files(spark, folder), codes, series_path, _out(spark, folder, "rejects_of_files"))
    return FR.read_series(spark, series_path)


def windows_from_series_files(spark: SparkSession, folder: str, codes: DataFrame) -> DataFrame:
    """Windows of per-person CSV series, with skipped files and their reasons written beside."""
    cut, rejects = SF.windows_of_files(spark, folder, codes)
    rejects.write.mode("overwrite").parquet(_out(spark, folder, "skipped_files"))
    return cut


def merge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered samples upserted by sample_id into the merged table."""
    t = Tables(spark, data_dir)
    target = _out(spark, data_dir, "merged_samples")
    SM.merge_samples(spark, t.samples(), t.activity_codes(), target, _out(spark, data_dir, "sample_rejects"))
    return SM.read_merged(spark, target)


def resume_sample_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples loaded in arrival-time batches with durable progress; the final table."""
    t = Tables(spark, data_dir)
    base = ["resumable_load"]
    target = _out(spark, data_dir, *base, "samples")
    SM.resume_sample_load(
        spark,
        t.samples(),
        t.activity_codes(),
        target,
        _out(spark, data_dir, *base, "rejects"),
        _out(spark, data_dir, *base, "progress"),
    )
    return SM.read_merged(spark, target)


def sample_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats and missing readings per series."""
    t = Tables(spark, data_dir)
    return EX.sample_quality(t.samples(), t.activity_codes())


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and samples per split and activity."""
    t = Tables(spark, data_dir)
    return EX.class_counts(t.samples(), t.activity_codes()).select(
        "split", "activity", "label", "n_series", "n_samples", "mean_len"
    )


def bout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recording bouts inside each series."""
    return EX.bout_sessions(Tables(spark, data_dir).samples())


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per activity and channel."""
    t = Tables(spark, data_dir)
    return EX.approx_reading_quantiles(t.samples(), t.activity_codes())


def approx_subject_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-count estimates and the heaviest subject per activity."""
    return EX.approx_subject_activity_counts(Tables(spark, data_dir).samples())


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight exact statistics of every whole series and channel."""
    return recordings.series_statistics(Tables(spark, data_dir).samples())
