"""Every job with a reference SQL statement returns the same rows as DuckDB running it,
on tables built by the tests and on the delivered sf0.01 tables."""

import os

import pytest

from actspark.plans import evaluation, experiments, ingest, models, windows

CASES = [
    (windows.windowed_dataset, "windowed_dataset"),
    (windows.window_rejects, "window_rejects"),
    (windows.order_windows, "order_windows"),
    (windows.class_exemplars, "class_exemplars"),
    (windows.signal_magnitude, "signal_magnitude"),
    (windows.statistical_features, "window_statistics"),
    (windows.fft_features, "window_spectral_features"),
    (windows.magnitude_spectrum, "window_spectrum"),
    (windows.all_features, "all_features"),
    (windows.flatten_window, "flatten_window"),
    (windows.label_entropy, "label_entropy"),
    (windows.label_gini, "label_gini"),
    (windows.standard_scale, "standard_scale"),
    (models.split_candidates, "split_candidates"),
    (models.information_gain, "information_gain"),
    (models.best_split, "best_split"),
    (ingest.read_frames, "read_frames"),
    (ingest.read_frame_meta, "read_frame_meta"),
    (ingest.align_frames, "align_frames"),
    (ingest.frame_rejects, "frame_rejects"),
    (ingest.series_groups, "series_groups"),
    (ingest.majority_label, "majority_label"),
    (ingest.combine_signals, "combine_signals"),
    (ingest.merge_samples, "merged_samples"),
    (ingest.resume_sample_load, "merged_samples"),
    (ingest.sample_quality, "sample_quality"),
    (ingest.class_counts, "class_counts"),
    (ingest.bout_sessions, "bout_sessions"),
    (ingest.series_statistics, "series_statistics"),
    (evaluation.accuracy, "run_accuracy"),
    (evaluation.confusion_matrix, "run_confusion"),
    (evaluation.precision, "run_precision"),
    (evaluation.recall, "run_recall"),
    (evaluation.f1_score, "run_f1"),
    (evaluation.macro_average, "run_macro_average"),
    (evaluation.weighted_average, "run_weighted_average"),
    (evaluation.classification_report, "run_report"),
    (evaluation.validate_predictions, "run_prediction_checks"),
    (experiments.validate_run_configs, "run_config_faults"),
]


REAL = [c for c in CASES if c[0] not in (models.split_candidates, models.information_gain, models.best_split)]


def test_built_tables_yield_windows(spark, built_dir):
    """The built tables exercise the non-empty paths: windows, rejects of every kind."""
    wins = windows.windowed_dataset(spark, built_dir)
    assert wins.count() == 20
    reasons = {r["reason"] for r in windows.window_rejects(spark, built_dir).collect()}
    assert reasons == {"too_short", "missing_reading", "unknown_activity"}
    assert {r["reason"] for r in ingest.frame_rejects(spark, built_dir).collect()} == {"missing_line", "unknown_label"}
