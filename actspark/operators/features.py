"""Window feature extraction.

Statistics run as JVM higher-order array expressions; spectra go through one
Arrow-batched ``numpy.fft.rfft`` per batch. Neither needs a shuffle: every
feature is a projection of the window row.

Feature vector layout (``all``): for channel c (x = 0, y = 1, z = 2) and statistic
j in the order mean, std, min, max, median, energy, crossings, iqr, position
``8c + j``; then spectral energy at ``8C + 2c`` and dominant bin at ``8C + 2c + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actspark import CHANNEL_NAMES, CHANNELS, SERIES_KEYS
from actspark.functions.spectrum import magnitude_spectrum as _magnitudes
from actspark.functions.spectrum import spectral_summary
from actspark.functions.stats import STAT_NAMES, with_channel_stats

FEATURE_SETS = ("all", "statistical", "spectral", "raw")


def _long_channels(windows: DataFrame, keys) -> DataFrame:
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("channel"), F.col(c).alias("_a")) for n, c in zip(CHANNEL_NAMES, CHANNELS)])
    )
    return windows.select(*keys, stacked.alias("_c")).select(*keys, "_c.channel", "_c._a")


def statistical_features(windows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per window and channel with the eight statistics."""
    long = with_channel_stats(_long_channels(windows, keys), "_a", "s")
    return long.select(
        *keys,
        "channel",
        *[
            F.col(f"s_{n}").cast("long").alias(n) if n == "crossings" else F.col(f"s_{n}").alias(n)
            for n in STAT_NAMES
        ],
    )


def fft_features(windows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per window and channel: spectral energy and dominant frequency bin."""
    long = _long_channels(windows, keys).withColumn("_s", spectral_summary(F.col("_a")))
    return long.select(*keys, "channel", "_s.spectral_energy", "_s.dominant_bin")


def magnitude_spectrum(windows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per window, channel and bin 0 .. floor(N / 2) with the DFT magnitude."""
    long = _long_channels(windows, keys).withColumn("_m", _magnitudes(F.col("_a")))
    return long.select(
        *keys, "channel", F.posexplode("_m").alias("bin", "magnitude")
    ).withColumn("bin", F.col("bin").cast("int"))


def flatten_window(windows: DataFrame, channels=CHANNELS) -> DataFrame:
    """Raw window as one vector, time-major: x0, y0, z0, x1, y1, z1, ..."""
    zipped = F.arrays_zip(*[F.col(c) for c in channels])
    flat = F.flatten(F.transform(zipped, lambda s: F.array(*[s[c] for c in channels])))
    return windows.withColumn("features", flat)


def feature_names(feature_set: str = "all") -> list[str]:
    stats = [f"{n}_{s}" for n in CHANNEL_NAMES for s in STAT_NAMES]
    spec = [f"{n}_{s}" for n in CHANNEL_NAMES for s in ("spectral_energy", "dominant_bin")]
    if feature_set == "all":
        return stats + spec
    if feature_set == "statistical":
        return stats
    if feature_set == "spectral":
        return spec
    raise ValueError(f"unknown feature set: {feature_set!r}")


def with_features(windows: DataFrame, feature_set: str = "all") -> DataFrame:
    """Add ``features array<double>`` for ``feature_set`` (all, statistical, spectral or raw).

    Counts and bins are stored as doubles inside the vector.
    """
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"unknown feature set: {feature_set!r}")
    if feature_set == "raw":
        return flatten_window(windows)
    df = windows
    cols = []
    if feature_set in ("all", "statistical"):
        for n, c in zip(CHANNEL_NAMES, CHANNELS):
            df = with_channel_stats(df, c, f"_f{n}")
        cols += [F.col(f"_f{n}_{s}").cast("double") for n in CHANNEL_NAMES for s in STAT_NAMES]
    if feature_set in ("all", "spectral"):
        df = df.withColumns({f"_g{n}": spectral_summary(F.col(c)) for n, c in zip(CHANNEL_NAMES, CHANNELS)})
        for n in CHANNEL_NAMES:
            cols += [F.col(f"_g{n}.spectral_energy"), F.col(f"_g{n}.dominant_bin").cast("double")]
    helper = [c for c in df.columns if c.startswith("_f") or c.startswith("_g")]
    return df.withColumn("features", F.array(*cols)).drop(*helper)


def all_features(windows: DataFrame) -> DataFrame:
    """Window keys, label and the 30-value feature vector."""
    keep = [c for c in windows.columns if c not in CHANNELS]
    return with_features(windows, "all").select(*keep, "features")
