"""Window augmentation: jitter, gain scaling and time warping.

Each technique is a projection over the windows table (no shuffle). Draws are
keyed by seed, window keys, copy number, channel and position, so an augmented
table is reproducible on any cluster layout.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actspark import CHANNELS, SERIES_KEYS
from actspark.functions.draws import normal
from actspark.functions.warp import basis_terms, coefficient_map

TECHNIQUES = ("jitter", "scaling", "time_warp")
# Smallest gain a scaled channel may receive.
MIN_GAIN = 0.01


def _keys(keys) -> list[Column]:
    return [F.col(k) for k in keys]


def jitter(windows: DataFrame, sigma: float = 0.05, seed: int = 42, copy: int = 0, keys=SERIES_KEYS) -> DataFrame:
    """Add independent N(0, sigma) noise to every reading."""
    def noisy(channel):
        return lambda v, i: v + F.lit(float(sigma)) * normal(
            seed, "jitter", F.lit(copy), *_keys(keys), F.lit(channel), i
        )

    return windows.withColumns({c: F.transform(c, noisy(c)) for c in CHANNELS})


def scale_magnitude(
    windows: DataFrame, sigma: float = 0.1, seed: int = 42, copy: int = 0, keys=SERIES_KEYS
) -> DataFrame:
    """Multiply each window channel by one gain drawn from N(1, sigma), floored at 0.01."""
    gains = {
        f"_g_{c}": F.greatest(
            F.lit(MIN_GAIN), F.lit(1.0) + F.lit(float(sigma)) * normal(seed, "gain", F.lit(copy), *_keys(keys), F.lit(c))
        )
        for c in CHANNELS
    }
    df = windows.withColumns(gains)
    df = df.withColumns({c: F.transform(c, _times(F.col(f"_g_{c}"))) for c in CHANNELS})
    return df.drop(*gains)


def _times(g: Column):
    return lambda v: v * g


def warp_knots(sigma: float, n_knots: int, seed: int, copy: int, keys) -> Column:
    """Sorted knot values of one random path per window: the knot positions plus
    N(0, sigma) noise, with the first set to 0 and the last to 1."""
    m = n_knots + 2
    values = []
    for j in range(m):
        if j == 0:
            values.append(F.lit(0.0))
        elif j == m - 1:
            values.append(F.lit(1.0))
        else:
            values.append(
                F.lit(j / (m - 1)) + F.lit(float(sigma)) * normal(seed, "warp", F.lit(copy), *_keys(keys), F.lit(j))
            )
    return F.array_sort(F.array(*values))


def warp_coefficients(knots: Column, n_knots: int) -> Column:
    """Basis coefficients of the not-a-knot spline through the knot values."""
    cmap = coefficient_map(n_knots)
    m = n_knots + 2
    coeffs = []
    for r in range(m):
        c = F.lit(0.0)
        for k in range(m):
            c = c + F.lit(float(cmap[r, k])) * F.element_at(knots, k + 1)
        coeffs.append(c)
    return F.array(*coeffs)


def warp_positions(coefficients: Column, n: int, n_knots: int) -> Column:
    """Sample positions along the path: the spline at ``n`` even steps of [0, 1],
    scaled to [0, n - 1] and clipped to it."""
    top = float(n - 1)

    def position(i):
        x = i.cast("double") / F.lit(top)
        s = F.lit(0.0)
        for j, term in enumerate(basis_terms(x, n_knots)):
            s = s + F.element_at(coefficients, j + 1) * term
        return F.least(F.greatest(s * F.lit(top), F.lit(0.0)), F.lit(top))

    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), position)


def _interpolate(a: str, n: int):
    def at(p):
        lo = F.floor(p).cast("int")
        x0 = F.element_at(F.col(a), lo + 1)
        x1 = F.element_at(F.col(a), F.least(lo + 2, F.lit(n)))
        return x0 + (p - lo.cast("double")) * (x1 - x0)

    return at


def time_warp(
    windows: DataFrame,
    sigma: float = 0.2,
    seed: int = 42,
    copy: int = 0,
    n_knots: int = 4,
    window_size: int = 500,
    keys=SERIES_KEYS,
) -> DataFrame:
    """Resample every channel at the positions of one random smooth path per window.

    All windows must hold ``window_size`` readings per channel.
    """
    if window_size < 2:
        raise ValueError("time warping needs windows of at least two readings")
    # Knots, coefficients and positions are separate columns so that each is
    # computed once per window, not once per use.
    with_path = windows.withColumn("_wk", warp_knots(sigma, n_knots, seed, copy, keys)).withColumn(
        "_wc", warp_coefficients(F.col("_wk"), n_knots)
    )
    checked = with_path.withColumn(
        "_wp",
        F.when(
            F.size(CHANNELS[0]) != F.lit(window_size),
            F.raise_error(F.lit(f"time_warp expects windows of {window_size} readings")),
        ).otherwise(warp_positions(F.col("_wc"), window_size, n_knots)),
    )
    out = checked.withColumns({c: F.transform("_wp", _interpolate(c, window_size)) for c in CHANNELS})
    return out.drop("_wk", "_wc", "_wp")


def draw_recipes(n_copies: int, seed: int) -> list[list[str]]:
    """One recipe per copy: 1 to 3 distinct techniques in random order.

    A recipe is a parameter of the whole copy, drawn on the driver from the seed
    and the copy number alone.
    """
    recipes = []
    for copy in range(1, n_copies + 1):
        rng = random.Random(f"{seed}:recipe:{copy}")
        k = rng.randint(1, len(TECHNIQUES))
        recipes.append(rng.sample(list(TECHNIQUES), k))
    return recipes


def augment_dataset(
    windows: DataFrame,
    n_copies: int = 2,
    jitter_sigma: float = 0.05,
    scaling_sigma: float = 0.1,
    warp_sigma: float = 0.2,
    seed: int = 42,
    window_size: int = 500,
    keys=SERIES_KEYS,
) -> DataFrame:
    """Originals (copy 0, recipe ``none``) followed by ``n_copies`` augmented copies.

    Labels and keys are inherited; ``copy`` and ``recipe`` name each variant.
    """
    if n_copies < 0:
        raise ValueError("n_copies must be non-negative")
    base = windows.withColumns({"copy": F.lit(0), "recipe": F.lit("none")})
    parts = [base]
    for copy, recipe in enumerate(draw_recipes(n_copies, seed), start=1):
        df = windows
        for step in recipe:
            if step == "jitter":
                df = jitter(df, jitter_sigma, seed, copy, keys)
            elif step == "scaling":
                df = scale_magnitude(df, scaling_sigma, seed, copy, keys)
            else:
                df = time_warp(df, warp_sigma, seed, copy, window_size=window_size, keys=keys)
        parts.append(df.withColumns({"copy": F.lit(copy), "recipe": F.lit("+".join(recipe))}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
