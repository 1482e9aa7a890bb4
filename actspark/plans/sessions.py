"""Models trained on several windows per series: from raw frames, per recording bout,
across subjects, and as a diary of what each person did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actspark import SERIES_KEYS
from actspark.operators import features as FE
from actspark.operators import metrics as M
from actspark.operators import scaling as SC
from actspark.operators import tree as TR
from actspark.operators.sampling import stratified_split
from actspark.operators.windows import filled_windows_of_bouts, windows_of_bouts, windows_of_frames
from actspark.plans import ingest, models
from actspark.plans.windows import SEED, TEST_SIZE
from actspark.session import checkpoint, source_tag, table_path
from actspark.sources.tables import Tables

TREE = TR.TreeParams("entropy", 5, 2, None, SEED)
FOLDS = 5
BRIDGED_SECONDS = 20  # between starts of windows of one episode: one missing window


def train_from_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw frame lines to a scored tree: combine, window, split, extract, scale, fit, predict.

    Writes the combined series, the fitted tree with its scaling values, and run,
    report and confusion tables. Train windows have no prediction.
    """
    codes = Tables(spark, data_dir).activity_codes()
    keys = [*SERIES_KEYS, "window_no"]
    windows = checkpoint(windows_of_frames(ingest.combine_signals(spark, data_dir), codes))
    roles = stratified_split(windows, TEST_SIZE, SEED, keys)
    rows = checkpoint(FE.with_features(roles, "all").select(*keys, "label", "role", "features"))
    train = rows.where("role = 'train'")
    scaler = checkpoint(SC.fit_scaler(train))
    scaled = checkpoint(SC.apply_scaler(rows, scaler, "features", "features"))
    fitted = TR.fit_trees(scaled.where("role = 'train'"), TREE)
    scored = TR.predict_tree(scaled.where("role = 'test'"), fitted.nodes, fitted.n_features)
    scored = checkpoint(scored.select(*keys, "label", "role", "prediction"))
    pairs = scored.withColumn("run_id", F.lit(0))
    run = M.accuracy(pairs).withColumn("model", F.lit("tree"))
    tables = {
        "scaler": scaler,
        "nodes": fitted.nodes,
        "run": run,
        "report": M.classification_report(pairs, codes),
        "confusion": M.confusion_matrix(pairs),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(table_path(spark, "frame_model", source_tag(data_dir), name))
    return rows.where("role = 'train'").select(*keys, "label", "role", F.lit(None).cast("int").alias("prediction")).unionByName(scored)


def _bout_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    windows = windows_of_bouts(t.session_samples(), t.activity_codes())
    columns = [*SERIES_KEYS, "bout_no", "window_no", "label", "started_at", "ended_at", "features"]
    return checkpoint(FE.with_features(windows, "all").select(*columns))


def window_bout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 features of every full window inside each recording bout."""
    return _bout_windows(spark, data_dir).drop("ended_at")


def cross_subject_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 of trees on people they have not seen, holding out whole subjects in five folds."""
    windows = _bout_windows(spark, data_dir)
    numbered = windows.select("subject").distinct().withColumn("_n", F.row_number().over(Window.orderBy("subject")))
    folds = checkpoint(numbered.select("subject", ((F.col("_n") - 1) % FOLDS + 1).cast("int").alias("fold")))
    if folds.count() < 2:
        raise ValueError("holding out subjects needs at least two of them")
    rows = checkpoint(windows.join(folds, "subject").select("subject", "fold", "label", "features"))
    total = rows.count()
    scored = []
    for (fold,) in folds.select("fold").distinct().orderBy("fold").collect():
        fitted = TR.fit_trees(rows.where(F.col("fold") != fold), TREE)
        predicted = TR.predict_tree(rows.where(F.col("fold") == fold), fitted.nodes, fitted.n_features)
        scored.append(checkpoint(predicted.select("subject", F.col("fold").alias("run_id"), "label", "prediction")))
    pairs = scored[0]
    for part in scored[1:]:
        pairs = pairs.unionByName(part)
    sizes = pairs.groupBy("run_id").agg(
        F.countDistinct("subject").alias("n_subjects"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
    macro = M.averaged_scores(pairs, "macro").select("run_id", F.col("f1").alias("macro_f1"))
    return sizes.join(macro, "run_id").select(
        F.col("run_id").alias("fold"), "n_subjects", (F.lit(total) - F.col("n_test")).alias("n_train"), "n_test", "accuracy", "macro_f1"
    )


def score_new_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of every window of the delivered samples by the saved tree, with broken readings filled.

    The recorded activity may be unknown; it only keeps recordings apart. The predictions
    replace those of an earlier run over the same folder.
    """
    nodes, n_features = models.saved_tree(spark, data_dir)
    windows = FE.with_features(filled_windows_of_bouts(Tables(spark, data_dir).samples()), "all")
    columns = [*SERIES_KEYS, "bout_no", "window_no", "started_at", "n_filled"]
    scored = TR.predict_tree(checkpoint(windows.select(*columns, "features")), nodes, n_features)
    path = table_path(spark, "new_recordings", source_tag(data_dir))
    scored.select(*columns, "prediction").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def activity_diary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each person did from when to when, by a saved tree on the Test recordings.

    An episode goes on while the predicted activity stays the same and windows follow
    each other with at most one missing between them.
    """
    nodes, n_features = models.saved_tree(spark, data_dir)
    windows = _bout_windows(spark, data_dir).where(F.col("split") == "Test")
    scored = checkpoint(TR.predict_tree(windows, nodes, n_features).select("subject", "started_at", "ended_at", "prediction"))
    person = Window.partitionBy("subject").orderBy("started_at", "prediction")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("started_at").over(person))
    new = F.lag("prediction").over(person).eqNullSafe(F.col("prediction")) & (pause <= BRIDGED_SECONDS * 1_000_000)
    marked = scored.withColumn("_new", F.when(new, 0).otherwise(1)).withColumn("_episode", F.sum("_new").over(person))
    episodes = marked.groupBy("subject", "_episode", F.col("prediction").alias("label")).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.count(F.lit(1)).alias("n_windows")
    )
    names = Tables(spark, data_dir).activity_codes().withColumnRenamed("name", "activity")
    return episodes.join(names, "label").select("subject", "started_at", "label", "activity", "ended_at", "n_windows")
