"""Scoring jobs over stored predictions of past runs (one row per scored window)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actspark.operators import metrics as M
from actspark.operators.labels import known_label_set
from actspark.sources.tables import Tables


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions taken once per score_id."""
    return Tables(spark, data_dir).scored_windows().select(
        "score_id", "run_id", "label", "prediction"
    ).dropDuplicates(["score_id"])


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(scored_pairs(spark, data_dir)).select("run_id", "n", "n_correct", "accuracy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(scored_pairs(spark, data_dir))


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.per_class_scores(scored_pairs(spark, data_dir)).select("run_id", "class", "tp", "predicted", "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.per_class_scores(scored_pairs(spark, data_dir)).select("run_id", "class", "tp", "support", "recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.per_class_scores(scored_pairs(spark, data_dir)).select("run_id", "class", "f1")


def macro_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.averaged_scores(scored_pairs(spark, data_dir), "macro")


def weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.averaged_scores(scored_pairs(spark, data_dir), "weighted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = Tables(spark, data_dir).activity_codes()
    return M.classification_report(scored_pairs(spark, data_dir), codes)


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, repeated deliveries, foreign predictions, and whether it is usable."""
    t = Tables(spark, data_dir)
    scored = t.scored_windows()
    known_labels = known_label_set(t.activity_codes()).select(F.col("label").alias("prediction")).withColumn(
        "_ok", F.lit(True)
    )
    per_score = scored.groupBy("run_id", "score_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("prediction").alias("prediction")
    )
    flagged = per_score.join(known_labels, "prediction", "left")
    per_run = flagged.groupBy("run_id").agg(
        F.sum("_rows").alias("n_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("n_repeated"),
        F.count_if(F.col("_ok").isNull()).alias("n_foreign"),
    )
    configs = t.run_configs().select("run_id").distinct().withColumn("known", F.lit(True))
    j = per_run.join(configs, "run_id", "full")
    return j.select(
        F.col("run_id").cast("int"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_repeated", F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("n_foreign", F.lit(0)).cast("long").alias("n_foreign"),
        F.coalesce("known", F.lit(False)).alias("known"),
        (F.coalesce("known", F.lit(False)) & (F.coalesce("n_rows", F.lit(0)) > 0)).alias("usable"),
    )
