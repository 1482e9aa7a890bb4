"""Standardisation and principal components.

Both fit per-feature statistics with distributed aggregates and apply them as
plain column arithmetic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actspark import CHANNELS
from actspark.session import checkpoint


def fit_scaler(fitting: DataFrame, features: str = "features") -> DataFrame:
    """``position, mean, sd``: population mean and deviation per vector position.

    A deviation of 0 becomes 1, so a constant feature scales to 0. Pass a
    materialised fitting set (a checkpoint or a written table) when its features
    come from a pandas UDF over a union: the optimizer can otherwise fold the UDF
    into the explode below, where Spark cannot evaluate it.
    """
    long = fitting.select(F.posexplode(features).alias("position", "_v"))
    stats = long.groupBy("position").agg(F.avg("_v").alias("mean"), F.stddev_pop("_v").alias("_sd"))
    return stats.select(
        F.col("position").cast("int"),
        "mean",
        F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("sd"),
    )


def apply_scaler(df: DataFrame, scaler: DataFrame, features: str = "features", out: str = "scaled") -> DataFrame:
    """Add ``out[i] = (features[i] - mean_i) / sd_i`` using a fitted scaler table."""
    fitted = scaler.agg(F.array_sort(F.collect_list(F.struct("position", "mean", "sd"))).alias("_fit"))
    n = F.size("_fit")
    scaled = F.transform(features, lambda x, i: (x - F.col("_fit")[i]["mean"]) / F.col("_fit")[i]["sd"])
    checked = F.when(F.size(features) == n, scaled).otherwise(
        F.raise_error(F.concat(F.lit("feature vectors must hold "), n.cast("string"), F.lit(" values")))
    )
    # The fitted table is one row, as long as a feature vector.
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(fitted.withColumn("_one", F.lit(1))), "_one")
    return joined.withColumn(out, checked).drop("_one", "_fit")


def standard_scale(df: DataFrame, fitting: DataFrame, features: str = "features", out: str = "scaled"):
    """Fit on ``fitting`` and apply to ``df``; returns (scaled rows, scaler table)."""
    scaler = fit_scaler(fitting, features)
    return apply_scaler(df, scaler, features, out), scaler


def pca_projection(windows: DataFrame, k: int = 2) -> DataFrame:
    """Project per-window channel means onto the top ``k`` principal components.

    The 3 x 3 covariance of the centred mean vectors is an aggregate; its
    eigenvectors are solved on the driver and signed so that each component's entry
    of largest magnitude is positive.
    """
    # The mean vectors are materialised once: the covariance pass and the
    # projection both read them, and the windows need not be cut twice.
    means = checkpoint(
        windows.select(
            *[c for c in windows.columns if c not in CHANNELS],
            *[
                (F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x) / F.size(c)).alias(f"_m{i}")
                for i, c in enumerate(CHANNELS)
            ],
        )
    )
    d = len(CHANNELS)
    aggs = [F.avg(f"_m{i}").alias(f"mu{i}") for i in range(d)]
    aggs += [F.covar_pop(f"_m{i}", f"_m{j}").alias(f"c{i}{j}") for i in range(d) for j in range(i, d)]
    stats = means.agg(*aggs, F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return means.select(
            *[c for c in windows.columns if c not in CHANNELS],
            *[F.lit(None).cast("double").alias(f"pc{i + 1}") for i in range(k)],
        )
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = stats[f"c{i}{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    mu = [float(stats[f"mu{i}"]) for i in range(d)]
    proj = []
    for r, v in enumerate(comps):
        expr = F.lit(0.0)
        for i in range(d):
            expr = expr + (F.col(f"_m{i}") - F.lit(mu[i])) * F.lit(float(v[i]))
        proj.append(expr.alias(f"pc{r + 1}"))
    return means.select(*[c for c in windows.columns if c not in CHANNELS], *proj)
