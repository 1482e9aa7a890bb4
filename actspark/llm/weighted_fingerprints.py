"""Document fingerprints by consistent weighted sampling.

The terms of a text are its pairs of neighbouring words, weighted by how often they
occur. For each sample a term draws two gamma variates and a uniform one from its hash
and turns them, with its weight, into a value; the term with the least value is the
sample. Two texts take the same sample with a probability equal to the generalised
Jaccard similarity of their weights, so the share of equal samples has a standard
error of at most 0.045.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLES = 128
LEVELS = 1 << 12  # of a gamma variate; small tables stay in a processor's cache
CELLS = 1 << 17  # draws that are held at once, so that a very long text takes no more memory than its words
KEPT_WORDS = 500_000  # whose hashes a worker keeps
MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)
NAME = np.uint64((1 << 16) - 1)
SALTS = np.arange(1, SAMPLES + 1, dtype=np.uint64) * MIX[2]


def gamma_levels() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, at the middles of ``LEVELS`` equal parts."""
    share = (np.arange(LEVELS) + 0.5) / LEVELS
    low, high = np.zeros(LEVELS), np.full(LEVELS, 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


GAMMA = gamma_levels().astype(np.float32)
LOG_GAMMA = np.log(gamma_levels()).astype(np.float32)
_words: dict[bytes, int] = {}  # lives as long as the Python worker


def weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct word pairs and their counts; a lone word, or none, is one term."""
    words = text.encode().split() or [b""]
    if len(_words) > KEPT_WORDS:
        _words.clear()
    for word in set(words).difference(_words):
        _words[word] = xxhash.xxh64_intdigest(word)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    if len(hashes) > 1:
        hashes = (hashes[:-1] * MIX[0] + hashes[1:]) * MIX[1]
    return np.unique(hashes, return_counts=True)


def sample(texts: Sequence[str]) -> np.ndarray:
    """``SAMPLES`` sample names of 16 bits for each text. Terms that texts share are drawn once."""
    terms = [weighted_terms(text) for text in texts]
    hashes, place = np.unique(np.concatenate([t[0] ^ (t[1].astype(np.uint64) - 1) * MIX[2] for t in terms]), return_inverse=True)
    counts = np.empty(len(hashes), np.int64)
    counts[place] = np.concatenate([t[1] for t in terms])
    hashes ^= (counts - 1).astype(np.uint64) * MIX[2]
    members = np.split(place, np.cumsum([len(t[0]) for t in terms])[:-1])
    heavy = np.flatnonzero(counts > 1)
    weights = np.log(counts[heavy]).astype(np.float32)
    names = np.empty((len(texts), SAMPLES), np.uint16)
    height = min(SAMPLES, max(1, CELLS // len(hashes)))
    for start in range(0, SAMPLES, height):
        drawn = hashes ^ SALTS[start : start + height, None]
        drawn *= MIX[0]
        drawn ^= drawn >> np.uint64(32)
        drawn *= MIX[1]
        drawn ^= drawn >> np.uint64(29)
        scale = GAMMA.take((drawn & np.uint64(LEVELS - 1)).view(np.int64), mode="clip")
        level = LOG_GAMMA.take((drawn >> np.uint64(52)).view(np.int64), mode="clip")
        offset = (drawn >> np.uint64(12) & NAME).astype(np.float32) * np.float32(1 / (1 << 16))
        value = level - scale * (1 - offset)
        # A weight of one has step 0.
        step = np.floor(weights / scale[:, heavy] + offset[:, heavy])
        value[:, heavy] -= scale[:, heavy] * step
        drawn[:, heavy] += step.astype(np.uint64) * MIX[2]
        for i, rows in enumerate(members):
            least = rows[value[:, rows].argmin(1)]
            names[i, start : start + height] = drawn[np.arange(len(drawn)), least] >> np.uint64(32) & NAME
    return names


def fingerprints(*texts: Column) -> Column:
    """Fingerprints of a row's texts as ``array<binary>``, two bytes per sample.

    Null, empty and blank texts have the same fingerprint. Case and punctuation count.
    """

    @F.pandas_udf("array<binary>")
    def drawn(*columns: pd.Series) -> pd.Series:
        return pd.Series([[row.tobytes() for row in sample(several)] for several in zip(*columns, strict=True)], dtype=object)

    return drawn(*[F.coalesce(t, F.lit("")) for t in texts])


def likeness(left: Column | str, right: Column | str) -> Column:
    """Share of equal samples of two fingerprints, an estimate of the texts' similarity."""

    @F.pandas_udf("double")
    def equal(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint16).reshape(-1, SAMPLES) for side in (left, right))
        return pd.Series((a == b).mean(1))

    return equal(left, right)
