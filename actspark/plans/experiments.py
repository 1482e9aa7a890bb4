"""End-to-end training runs and model comparisons.

A run windows the series, pools both splits and splits them again with exact
class quotas, optionally augments the training windows, extracts features,
standardises them with training statistics, fits a tree or forest, scores the
test windows and writes run, report, confusion and node tables keyed by
``run_id``. Requested runs are validated before any data is read.
"""

from __future__ import annotations

import time
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actspark import CHANNELS, SERIES_KEYS
from actspark.operators import augment as AUG
from actspark.operators import features as FE
from actspark.operators import forest as FO
from actspark.operators import metrics as M
from actspark.operators import scaling as SC
from actspark.operators import tree as TR
from actspark.operators.sampling import SplitError, stratified_split
from actspark.operators.windows import windowed_dataset
from actspark.session import checkpoint, path_exists, source_tag, table_path
from actspark.sources.tables import Tables

MODELS = ("tree", "forest")
EXACT_CRITERIA = ("entropy", "gini")
ROW_KEYS = [*SERIES_KEYS, "copy"]


@dataclass(frozen=True)
class RunSettings:
    model: str = "tree"
    criterion: str = "entropy"
    max_depth: int = 5
    min_samples_split: int = 2
    n_estimators: int | None = 100
    max_features: int | str | None = None  # None: all for a tree, their square root for a forest
    window_size: int = 500
    window_offset: int = 100
    test_size: float = 0.3
    seed: int = 42
    scaling: bool = True
    augment: bool = False
    n_copies: int | None = 2
    jitter_sigma: float | None = 0.05
    scaling_sigma: float | None = 0.1
    warp_sigma: float | None = 0.2
    feature_set: str = "all"

    def describe(self) -> str:
        if self.model == "forest":
            return (
                f"forest of {self.n_estimators} {self.criterion} trees, depth {self.max_depth}, "
                f"{self.max_features or 'all'} features per node"
            )
        return f"{self.criterion} tree, depth {self.max_depth}, min split {self.min_samples_split}"


def settings_fault(s: RunSettings) -> str | None:
    """First fault of a requested run, or None; the same rules as ``config_fault``."""
    if s.model not in MODELS:
        return "unknown_model"
    if s.criterion not in EXACT_CRITERIA:
        return "unknown_criterion"
    if s.max_depth is None or s.max_depth < 1:
        return "bad_depth"
    if s.min_samples_split is None or s.min_samples_split < 2:
        return "bad_split"
    if s.model == "forest" and (s.n_estimators is None or s.n_estimators < 1):
        return "bad_trees"
    if s.window_size is None or s.window_offset is None or s.window_size < 2 or s.window_offset < 0:
        return "bad_window"
    if s.test_size is None or not 0.0 < s.test_size < 1.0:
        return "bad_test_size"
    if s.augment and None in (s.n_copies, s.jitter_sigma, s.scaling_sigma, s.warp_sigma):
        return "missing_augmentation"
    return None


def config_fault() -> Column:
    """Column expression naming the first fault of a ``run_configs`` row."""
    c = F.col
    missing_aug = c("n_copies").isNull() | c("jitter_sigma").isNull() | c("scaling_sigma").isNull() | c("warp_sigma").isNull()
    return (
        F.when(~c("model").isin(*MODELS) | c("model").isNull(), "unknown_model")
        .when(~c("criterion").isin(*EXACT_CRITERIA) | c("criterion").isNull(), "unknown_criterion")
        .when(c("max_depth") < 1, "bad_depth")
        .when(c("min_samples_split") < 2, "bad_split")
        .when((c("model") == "forest") & (c("n_estimators").isNull() | (c("n_estimators") < 1)), "bad_trees")
        .when((c("window_size") < 2) | (c("window_offset") < 0), "bad_window")
        .when((c("test_size") <= 0) | (c("test_size") >= 1), "bad_test_size")
        .when(c("augment") & missing_aug, "missing_augmentation")
    )


def validate_configs(configs: DataFrame) -> DataFrame:
    return configs.select("run_id", config_fault().alias("fault")).withColumn("valid", F.col("fault").isNull())


@dataclass
class RunResult:
    report: DataFrame
    n_train: int
    n_test: int
    accuracy: float
    fit_seconds: float


def _features(df: DataFrame, feature_set: str) -> DataFrame:
    return FE.with_features(df, feature_set).select(*ROW_KEYS, "label", "features")


def _write_partition(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)


def labelled_windows(samples: DataFrame, codes: DataFrame, window_size: int, window_offset: int) -> DataFrame:
    """Materialised windows: splitting, augmenting and scoring then don't scan the samples again."""
    windows = windowed_dataset(samples, codes, window_size, window_offset)
    return checkpoint(windows.select(*SERIES_KEYS, "label", *CHANNELS))


def run_training(
    spark: SparkSession, windows: DataFrame, codes: DataFrame, settings: RunSettings, run_id: int, out_dir: str
) -> RunResult:
    """One training run on ``labelled_windows``; writes run, report, confusion and node tables under ``out_dir``."""
    fault = settings_fault(settings)
    if fault is not None:
        raise ValueError(f"run {run_id} is invalid: {fault}")
    s = settings
    roles = checkpoint(stratified_split(windows, s.test_size, s.seed))
    train_w = roles.where(F.col("role") == "train").drop("role")
    test_w = roles.where(F.col("role") == "test").drop("role").withColumn("copy", F.lit(0))
    if s.augment:
        train_w = AUG.augment_dataset(
            train_w, s.n_copies, s.jitter_sigma, s.scaling_sigma, s.warp_sigma, s.seed, s.window_size
        ).drop("recipe")
    else:
        train_w = train_w.withColumn("copy", F.lit(0))
    # Features are materialised before the scaler is fitted: augmentation and the
    # spectra then run once, and the scaler reads plain columns.
    train_f = checkpoint(_features(train_w, s.feature_set))
    test_f = checkpoint(_features(test_w, s.feature_set))
    if s.scaling:
        scaler = checkpoint(SC.fit_scaler(train_f))
        train_f = checkpoint(SC.apply_scaler(train_f, scaler, "features", "features"))
        test_f = checkpoint(SC.apply_scaler(test_f, scaler, "features", "features"))
    started = time.perf_counter()
    if s.model == "tree":
        tried = s.max_features and TR.max_features_for(len(train_f.first()["features"]), s.max_features)
        fitted = TR.fit_trees(train_f, TR.TreeParams(s.criterion, s.max_depth, s.min_samples_split, tried, s.seed))
        fit_seconds = time.perf_counter() - started
        predicted = TR.predict_tree(test_f, fitted.nodes, fitted.n_features)
    else:
        fitted = FO.fit_forest(
            train_f, ROW_KEYS, s.n_estimators, s.criterion, s.max_depth, s.min_samples_split,
            s.max_features or "sqrt", True, s.seed,
        )
        fit_seconds = time.perf_counter() - started
        votes = FO.forest_votes(test_f, fitted.nodes, s.n_estimators, fitted.n_features, ROW_KEYS)
        predicted = test_f.select(*ROW_KEYS, "label").join(votes, ROW_KEYS)
    pairs = checkpoint(predicted.select(F.lit(run_id).alias("run_id"), *SERIES_KEYS, "label", "prediction"))
    report = checkpoint(M.classification_report(pairs, codes))
    acc = M.accuracy(pairs).first()
    n_test = int(acc["n"]) if acc else 0
    accuracy_value = float(acc["accuracy"]) if acc else None
    n_train = train_f.count()
    _write_partition(report, f"{out_dir}/report")
    _write_partition(M.confusion_matrix(pairs), f"{out_dir}/confusion")
    _write_partition(fitted.nodes.withColumn("run_id", F.lit(run_id)), f"{out_dir}/nodes")
    run_row = spark.createDataFrame(
        [(run_id, s.model, s.describe(), n_train, n_test, accuracy_value, fit_seconds, str(asdict(s)))],
        "run_id int, model string, description string, n_train bigint, n_test bigint, accuracy double, "
        "fit_seconds double, settings string",
    )
    _write_partition(run_row, f"{out_dir}/run")
    return RunResult(report.drop("run_id"), n_train, n_test, accuracy_value, fit_seconds)


def _runs_dir(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, "runs", source_tag(data_dir))


def train_evaluate(spark: SparkSession, data_dir: str, settings: RunSettings | None = None, run_id: int = 0) -> DataFrame:
    """Default end-to-end run (entropy tree, depth 5); returns the test report."""
    settings = settings or RunSettings()
    fault = settings_fault(settings)
    if fault is not None:
        raise ValueError(f"invalid settings: {fault}")
    t = Tables(spark, data_dir)
    codes = t.activity_codes()
    windows = labelled_windows(t.session_samples(), codes, settings.window_size, settings.window_offset)
    result = run_training(spark, windows, codes, settings, run_id, _runs_dir(spark, data_dir))
    return result.report.select("position", "name", "precision", "recall", "f1", "support")


def validate_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First fault of every requested run, or null when it is valid."""
    return validate_configs(Tables(spark, data_dir).run_configs())


def _settings_from_row(row) -> RunSettings:
    return RunSettings(
        model=row["model"],
        criterion=row["criterion"],
        max_depth=row["max_depth"],
        min_samples_split=row["min_samples_split"],
        n_estimators=row["n_estimators"],
        max_features=row["max_features"],
        window_size=row["window_size"],
        window_offset=row["window_offset"],
        test_size=row["test_size"],
        seed=row["seed"],
        scaling=row["scaling"],
        augment=row["augment"],
        n_copies=row["n_copies"],
        jitter_sigma=row["jitter_sigma"],
        scaling_sigma=row["scaling_sigma"],
        warp_sigma=row["warp_sigma"],
        feature_set=row["feature_set"],
    )


RESULT_SCHEMA = "run_id int, status string, n_test bigint, accuracy double, detail string"


def train_from_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid requested configuration; one result row per run.

    Runs already written with status ok are skipped on a rerun. A valid run whose
    windows cannot be split is recorded as rejected with the reason.
    """
    t = Tables(spark, data_dir)
    out_dir = _runs_dir(spark, data_dir) + "/configured"
    results_path = out_dir + "/results"
    done = set()
    if path_exists(spark, results_path):
        done = {
            r["run_id"]
            for r in spark.read.schema(RESULT_SCHEMA).parquet(results_path).where(F.col("status") == "ok").collect()
        }
    samples, codes = t.session_samples(), t.activity_codes()
    cut: tuple | None = None
    windows = None
    # Runs of equal windows follow each other and share them.
    for row in t.run_configs().orderBy("window_size", "window_offset", "run_id").toLocalIterator():
        run_id = int(row["run_id"])
        if run_id in done:
            continue
        settings = _settings_from_row(row)
        fault = settings_fault(settings)
        if fault is not None:
            result = (run_id, "rejected", None, None, fault)
        else:
            if cut != (settings.window_size, settings.window_offset):
                cut = (settings.window_size, settings.window_offset)
                windows = labelled_windows(samples, codes, *cut)
            try:
                r = run_training(spark, windows, codes, settings, run_id, out_dir)
                result = (run_id, "ok", r.n_test, r.accuracy, None)
            except SplitError as err:
                result = (run_id, "rejected", None, None, str(err))
        _write_partition(spark.createDataFrame([result], RESULT_SCHEMA), results_path)
    return spark.read.schema(RESULT_SCHEMA).parquet(results_path).select("run_id", "status", "n_test", "accuracy")


def _pooled_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    windows = labelled_windows(t.session_samples(), t.activity_codes(), 500, 100)
    return checkpoint(stratified_split(windows, 0.3, 42))


def _set_features(roles: DataFrame, feature_set: str) -> tuple[DataFrame, DataFrame]:
    f = FE.with_features(roles, feature_set).select(*SERIES_KEYS, "label", "role", "features")
    f = checkpoint(f)
    return f.where(F.col("role") == "train"), f.where(F.col("role") == "test")


def _accuracy_of(pred: DataFrame) -> tuple[int, float | None]:
    r = pred.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")).first()
    return int(r["n"]), r["a"]


COMPARED_SETS = ("raw", "statistical")


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of a depth-5 Gini tree on raw against statistical features."""
    roles = _pooled_roles(spark, data_dir)
    rows = []
    for fs in COMPARED_SETS:
        train, test = _set_features(roles, fs)
        fitted = TR.fit_trees(train, TR.TreeParams("gini", 5, 2, None, 42))
        n, acc = _accuracy_of(TR.predict_tree(test, fitted.nodes, fitted.n_features))
        rows.append((fs, n, acc))
    return spark.createDataFrame(rows, "feature_set string, n_test bigint, accuracy double")


def depth_sweep(spark: SparkSession, data_dir: str, depths=range(2, 16)) -> DataFrame:
    """Accuracy, depth and leaves of Gini trees of depth 2 to 15 on both feature sets.

    One tree of the greatest depth is grown per feature set; each shallower tree is
    its truncation, so a test row's node at depth d is the ancestor of its leaf.
    """
    depths = list(depths)
    lo, hi = min(depths), max(depths)
    roles = _pooled_roles(spark, data_dir)
    parts = []
    for fs in COMPARED_SETS:
        train, test = _set_features(roles, fs)
        fitted = TR.fit_trees(train, TR.TreeParams("gini", hi, 2, None, 42))
        nodes = fitted.nodes
        leaf = TR.route(TR.check_vector_length(test, fitted.n_features).withColumn("tree_id", F.lit(0)), nodes)
        at = leaf.select(
            "label",
            "node_id",
            (F.length(F.bin("node_id")) - 1).alias("_k"),
            F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("max_depth"),
        ).withColumn(
            "node_id", F.expr("shiftright(node_id, cast(greatest(_k - max_depth, 0) AS INT))")
        )
        pred = at.join(nodes.select("node_id", "prediction"), "node_id")
        acc = pred.groupBy("max_depth").agg(
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
        )
        shape = nodes.select("depth", "is_leaf", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("max_depth")).where(
            F.col("depth") <= F.col("max_depth")
        ).withColumn("_leaf", F.col("is_leaf") | (F.col("depth") == F.col("max_depth"))).groupBy("max_depth").agg(
            F.max(F.when(F.col("_leaf"), F.col("depth"))).cast("int").alias("tree_depth"),
            F.count_if("_leaf").alias("n_leaves"),
        )
        parts.append(
            shape.join(acc, "max_depth", "left").select(
                F.lit(fs).alias("feature_set"), F.col("max_depth").cast("int"), "accuracy", "tree_depth", "n_leaves"
            )
        )
    return parts[0].unionByName(parts[1]).where(F.col("max_depth").isin(depths))


RESULT_MODELS = ("tree", "tree_augmented", "forest")


def results_table(spark: SparkSession, data_dir: str, n_trees: int = 100, seed: int = 42) -> DataFrame:
    """Tree, tree with augmentation and forest, fitted on split Train and scored on split Test.

    All models score the same unaugmented windows. Features are scaled by the rows a
    model is fitted on. Writes a report and a confusion table per model.
    """
    t = Tables(spark, data_dir)
    codes = t.activity_codes()
    windows = labelled_windows(t.session_samples(), codes, 500, 100)
    s = RunSettings(seed=seed)
    copies = AUG.augment_dataset(
        windows.where(F.col("split") == "Train"), s.n_copies, s.jitter_sigma, s.scaling_sigma, s.warp_sigma, seed, s.window_size
    )
    augmented = checkpoint(_features(copies, "all"))
    originals = augmented.where(F.col("copy") == 0)
    test = checkpoint(_features(windows.where(F.col("split") == "Test").withColumn("copy", F.lit(0)), "all"))
    scored, sizes = [], []
    for name in RESULT_MODELS:
        rows = augmented if name == "tree_augmented" else originals
        scaler = checkpoint(SC.fit_scaler(rows))
        train = checkpoint(SC.apply_scaler(rows, scaler, "features", "features"))
        held = SC.apply_scaler(test, scaler, "features", "features")
        if name == "forest":
            fitted = FO.fit_forest(train, ROW_KEYS, n_trees, s.criterion, s.max_depth, s.min_samples_split, "sqrt", True, seed)
            votes = FO.forest_votes(held, fitted.nodes, n_trees, fitted.n_features, ROW_KEYS)
            predicted = test.select(*ROW_KEYS, "label").join(votes, ROW_KEYS)
        else:
            fitted = TR.fit_trees(train, TR.TreeParams(s.criterion, s.max_depth, s.min_samples_split, None, seed))
            predicted = TR.predict_tree(held, fitted.nodes, fitted.n_features)
        scored.append(predicted.select(F.lit(name).alias("model"), "label", "prediction"))
        sizes.append((name, train.count()))
    pairs = checkpoint(scored[0].unionByName(scored[1]).unionByName(scored[2]))
    key = ("model",)
    tables = {"report": M.classification_report(pairs, codes, key), "confusion": M.confusion_matrix(pairs, keys=key)}
    for table, rows in tables.items():
        rows.write.mode("overwrite").partitionBy("model").parquet(f"{_runs_dir(spark, data_dir)}/results_table/{table}")
    scores = M.accuracy(pairs, key).withColumnRenamed("n", "n_test").join(M.averaged_scores(pairs, "macro", key), "model")
    fitted_on = spark.createDataFrame(sizes, "model string, n_train bigint")
    return fitted_on.join(scores, "model").select("model", "n_train", "n_test", "accuracy", "precision", "recall", "f1")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own entropy tree against MLlib's Gini tree on scaled statistical features."""
    roles = _pooled_roles(spark, data_dir)
    train, test = _set_features(roles, "statistical")
    scaler = checkpoint(SC.fit_scaler(train))
    train = checkpoint(SC.apply_scaler(train, scaler, "features", "features"))
    test = checkpoint(SC.apply_scaler(test, scaler, "features", "features"))
    timings = []
    started = time.perf_counter()
    fitted = TR.fit_trees(train, TR.TreeParams("entropy", 5, 2, None, 42))
    timings.append(("own", time.perf_counter() - started))
    n_own, acc_own = _accuracy_of(TR.predict_tree(test, fitted.nodes, fitted.n_features))
    shape = TR.tree_shape(fitted.nodes).first()
    started = time.perf_counter()
    lib = FO.baseline_tree(train, test, 5, "gini", 42)
    timings.append(("library", time.perf_counter() - started))
    n_lib, acc_lib = _accuracy_of(lib)
    spark.createDataFrame(timings, "model string, fit_seconds double").write.mode("overwrite").parquet(
        _runs_dir(spark, data_dir) + "/compare_models_timings"
    )
    return spark.createDataFrame(
        [("own", n_own, acc_own, int(shape["depth"]), int(shape["n_leaves"])), ("library", n_lib, acc_lib, None, None)],
        "model string, n_test bigint, accuracy double, depth int, n_leaves bigint",
    )
