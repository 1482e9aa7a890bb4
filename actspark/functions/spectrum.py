"""One-sided DFT magnitudes of window channels, batched through Arrow.

An expression DFT costs O(N^2) per window; here windows arrive in Arrow batches
and each is transformed with ``numpy.fft.rfft`` (O(N log N)) on the executor.
There is no taper, detrending, normalisation or bin doubling.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Executors need not have this package installed: the UDF bodies travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bins whose power lies within this share of the spectral energy of the best bin
# count as tied; the lowest such bin is the dominant one.
DOMINANT_TIE_TOLERANCE = 1e-12


def _power(a) -> np.ndarray | None:
    """|X_k|^2 for one window. Each window is transformed on its own: batched
    transforms may round differently depending on which rows share a batch."""
    if a is None:
        return None
    return np.abs(np.fft.rfft(np.asarray(a, dtype=np.float64))) ** 2 if len(a) else np.zeros(0)


@pandas_udf(T.ArrayType(T.DoubleType()))
def _magnitudes(values: pd.Series) -> pd.Series:
    out = []
    for a in values:
        if a is None:
            out.append(None)
        else:
            out.append(np.abs(np.fft.rfft(np.asarray(a, dtype=np.float64))) if len(a) else np.zeros(0))
    return pd.Series(out, dtype=object)


@pandas_udf(
    T.StructType(
        [T.StructField("spectral_energy", T.DoubleType()), T.StructField("dominant_bin", T.IntegerType())]
    )
)
def _summary(values: pd.Series) -> pd.DataFrame:
    energy = []
    dominant = []
    for a in values:
        p = _power(a)
        if p is None or len(p) == 0:
            energy.append(None)
            dominant.append(None)
            continue
        e = float(p.sum())
        energy.append(e)
        if len(a) >= 2:
            tail = p[1:]
            dominant.append(int(np.argmax(tail >= tail.max() - DOMINANT_TIE_TOLERANCE * e)) + 1)
        else:
            dominant.append(None)
    return pd.DataFrame(
        {"spectral_energy": pd.array(energy, dtype="Float64"), "dominant_bin": pd.array(dominant, dtype="Int32")}
    )


def magnitude_spectrum(a: Column) -> Column:
    """Array of |X_k| for bins k = 0 .. floor(N / 2)."""
    return _magnitudes(a)


def spectral_summary(a: Column) -> Column:
    """Struct of spectral energy (all bins, DC included) and dominant bin (DC excluded)."""
    return _summary(a)


def spectral_energy_closed_form(a: Column) -> Column:
    """Spectral energy from sums alone (Parseval), without a transform.

    (N sum x^2 + (sum x)^2 + e (sum (-1)^t x_t)^2) / 2, with e = 1 for even N.
    """
    n = F.size(a)
    s = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    s2 = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)
    alt = F.aggregate(
        F.transform(a, lambda x, i: F.when(i % 2 == 0, x).otherwise(-x)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    even = F.when(n % 2 == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return (n.cast("double") * s2 + s * s + even * alt * alt) / F.lit(2.0)
