"""Window, feature and augmentation jobs over the delivered sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actspark import CHANNELS, SERIES_KEYS
from actspark.functions.draws import normal
from actspark.operators import augment as AUG
from actspark.operators import features as FE
from actspark.operators import scaling as SC
from actspark.operators import windows as WIN
from actspark.operators.impurity import label_impurity
from actspark.operators.sampling import shuffle_rows as _shuffle, stratified_split
from actspark.session import checkpoint, source_tag, table_path
from actspark.sources.tables import Tables

WINDOW_SIZE = 500
WINDOW_OFFSET = 100
SEED = 42
TEST_SIZE = 0.3
WINDOW_COLUMNS = [*SERIES_KEYS, "label", *CHANNELS]


def load_windows(spark: SparkSession, data_dir: str, splits=None, sessions: bool = False) -> DataFrame:
    """One window per complete series of the delivered samples, or of supervised ``sessions``."""
    t = Tables(spark, data_dir)
    samples = t.session_samples() if sessions else t.samples()
    return WIN.windowed_dataset(samples, t.activity_codes(), WINDOW_SIZE, WINDOW_OFFSET, splits=splits)


def windowed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled 500-reading window (after skipping 100) per complete series.

    Series too short or with a missing reading go to the table ``rejects_path`` names.
    """
    t = Tables(spark, data_dir)
    cut = WIN.cut_windows(t.samples(), t.activity_codes(), WINDOW_SIZE, WINDOW_OFFSET, materialise=True)
    cut.rejects().write.mode("overwrite").parquet(rejects_path(spark, data_dir))
    return cut.windows.select(*WINDOW_COLUMNS)


def rejects_path(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, "windows", source_tag(data_dir), "rejects")


def window_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series that yield no window, with their length and the reason."""
    t = Tables(spark, data_dir)
    return WIN.window_rejects(t.samples(), t.activity_codes(), WINDOW_SIZE, WINDOW_OFFSET)


def order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows numbered per split by activity name, then file name as text."""
    return WIN.order_windows(load_windows(spark, data_dir))


def class_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 500 samples of each activity's first Train series."""
    t = Tables(spark, data_dir)
    return WIN.class_exemplars(t.samples(), t.activity_codes(), 500, "Train")


def signal_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean magnitude of every distinct sample."""
    return WIN.signal_magnitude(Tables(spark, data_dir).samples())


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows in a seeded random order (seed 42)."""
    shuffled = _shuffle(load_windows(spark, data_dir).select(*SERIES_KEYS, "label"), SEED)
    return shuffled.select("position", *SERIES_KEYS, "label")


def load_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session windows of both splits pooled and split again 70/30 with exact class quotas (seed 42)."""
    pooled = checkpoint(load_windows(spark, data_dir, sessions=True).select(*SERIES_KEYS, "label"))
    return stratified_split(pooled, TEST_SIZE, SEED).select(*SERIES_KEYS, "label", "role")


def statistical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight statistics per window and channel."""
    return FE.statistical_features(load_windows(spark, data_dir))


def fft_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectral energy and dominant bin per window and channel."""
    return FE.fft_features(load_windows(spark, data_dir))


def magnitude_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided DFT magnitudes per window, channel and bin."""
    return FE.magnitude_spectrum(load_windows(spark, data_dir))


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-value feature vector of every window."""
    return FE.all_features(load_windows(spark, data_dir)).select(*SERIES_KEYS, "label", "features")


def flatten_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw windows as 1,500-value time-major vectors."""
    return FE.flatten_window(load_windows(spark, data_dir)).select(*SERIES_KEYS, "label", "features")


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of window labels per split."""
    return label_impurity(load_windows(spark, data_dir), "split", "entropy")


def label_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini impurity of window labels per split."""
    return label_impurity(load_windows(spark, data_dir), "split", "gini")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of both splits standardised with Train statistics; the fitted
    scaler is stored for reuse."""
    feats = checkpoint(FE.all_features(load_windows(spark, data_dir)))
    scaler_path = table_path(spark, "models", source_tag(data_dir), "scaler")
    SC.fit_scaler(feats.where(F.col("split") == "Train")).write.mode("overwrite").parquet(scaler_path)
    scaled = SC.apply_scaler(feats, spark.read.parquet(scaler_path), "features", "scaled")
    return scaled.select(*SERIES_KEYS, "label", "scaled")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window mean vectors projected on their two leading principal components."""
    return SC.pca_projection(load_windows(spark, data_dir)).select(*SERIES_KEYS, "label", "pc1", "pc2")


def jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with N(0, 0.05) noise added to every reading."""
    return AUG.jitter(load_windows(spark, data_dir), 0.05, SEED).select(*WINDOW_COLUMNS)


def scale_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with one N(1, 0.1) gain per channel, floored at 0.01."""
    return AUG.scale_magnitude(load_windows(spark, data_dir), 0.1, SEED).select(*WINDOW_COLUMNS)


def time_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows resampled along one random smooth path (sigma 0.2, four interior knots)."""
    warped = AUG.time_warp(load_windows(spark, data_dir), 0.2, SEED, window_size=WINDOW_SIZE)
    return warped.select(*WINDOW_COLUMNS)


def _augmented_train(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load_windows(spark, data_dir, splits=["Train"])
    return AUG.augment_dataset(train, 2, 0.05, 0.1, 0.2, SEED, WINDOW_SIZE)


def augment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train windows plus two augmented copies, each from a random recipe."""
    return _augmented_train(spark, data_dir).select(
        *SERIES_KEYS, "copy", "recipe", "label", *CHANNELS
    )


def augmented_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-value features of every Train window copy after augmentation."""
    feats = FE.with_features(_augmented_train(spark, data_dir), "all")
    return feats.select(*SERIES_KEYS, "copy", "label", "features")


def noisy_replicate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means of 50 jittered replicas of each class exemplar."""
    ex = class_exemplars(spark, data_dir)
    broken = ex.where(WIN.missing_reading(*CHANNELS)).select("activity").distinct()
    clean = ex.join(broken, "activity", "left_anti")
    replicas = clean.select(
        "activity", "t", *CHANNELS, F.explode(F.sequence(F.lit(1), F.lit(50))).alias("replica")
    )
    noisy = replicas.select(
        "activity",
        "replica",
        *[
            (F.col(c) + F.lit(0.05) * normal(SEED, "replica", F.col("activity"), F.col("replica"), F.lit(c), F.col("t"))).alias(c)
            for c in CHANNELS
        ],
    )
    return noisy.groupBy("activity", "replica").agg(
        F.avg("accx").alias("mean_x"), F.avg("accy").alias("mean_y"), F.avg("accz").alias("mean_z")
    ).withColumn("replica", F.col("replica").cast("int"))
