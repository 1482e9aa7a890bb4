"""Per-window statistics of array columns, evaluated inside the JVM.

The statistics follow the window-feature definitions: population deviation,
median and interquartile range interpolated linearly at rank q x (N - 1) of the
sorted readings, energy as the plain sum of squares, and crossings as the count of
neighbouring readings whose signs (-1, 0 or +1) differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAT_NAMES = ["mean", "std", "min", "max", "median", "energy", "crossings", "iqr"]


def _sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def _sum_sq(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)


def sorted_quantile(sorted_a: Column, n: Column, q: float) -> Column:
    """Linearly interpolated ``q`` quantile of an ascending array of length ``n``."""
    idx = F.lit(q) * (n - 1).cast("double")
    lo = F.floor(idx).cast("int")
    frac = idx - lo.cast("double")
    a_lo = F.element_at(sorted_a, lo + 1)
    a_hi = F.element_at(sorted_a, F.least(lo + 2, n))
    return a_lo + frac * (a_hi - a_lo)


def crossings(a: Column, n: Column) -> Column:
    pairs = F.zip_with(
        F.slice(a, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(a, 2, F.greatest(n - 1, F.lit(0))),
        lambda p, q: F.when(F.signum(p) != F.signum(q), F.lit(1)).otherwise(F.lit(0)),
    )
    return F.when(n >= 2, F.aggregate(pairs, F.lit(0).cast("long"), lambda acc, v: acc + v)).otherwise(
        F.lit(0).cast("long")
    )


def with_channel_stats(df: DataFrame, channel: str, prefix: str) -> DataFrame:
    """Add the eight statistics of array column ``channel`` as ``<prefix>_<stat>`` columns.

    Sums and the sorted copy are projected once and referenced by name, so no
    higher-order lambda recomputes them per element.
    """
    a = F.col(channel)
    n = F.size(a)
    tmp = f"_{prefix}"
    df = df.withColumns(
        {
            f"{tmp}_n": n,
            f"{tmp}_sum": _sum(a),
            f"{tmp}_sorted": F.array_sort(a),
        }
    )
    n_c = F.col(f"{tmp}_n")
    mean = F.col(f"{tmp}_sum") / n_c.cast("double")
    df = df.withColumn(f"{prefix}_mean", mean)
    m = F.col(f"{prefix}_mean")
    var = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m)) / n_c.cast("double")
    s = F.col(f"{tmp}_sorted")
    df = df.withColumns(
        {
            f"{prefix}_std": F.sqrt(var),
            f"{prefix}_min": F.array_min(a),
            f"{prefix}_max": F.array_max(a),
            f"{prefix}_median": sorted_quantile(s, n_c, 0.5),
            f"{prefix}_energy": _sum_sq(a),
            f"{prefix}_crossings": crossings(a, n_c),
            f"{prefix}_iqr": sorted_quantile(s, n_c, 0.75) - sorted_quantile(s, n_c, 0.25),
        }
    )
    return df.drop(f"{tmp}_n", f"{tmp}_sum", f"{tmp}_sorted")
