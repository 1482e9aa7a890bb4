"""Keyed pseudo-random draws as column expressions.

Spark's ``rand(seed)`` depends on how rows are partitioned, so a rerun after an
executor loss or a repartition could give other numbers. Here every draw is a pure
function of a seed, a purpose tag and the row's own keys, hashed with ``xxhash64``:
the same input always gives the same draws, on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A draw from U(0, 1), open at both ends, fixed by ``seed``, ``purpose`` and ``keys``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, purpose: str, *keys: Column) -> Column:
    """A standard normal draw (Box-Muller over two keyed uniforms)."""
    u1 = uniform(seed, purpose + "#1", *keys)
    u2 = uniform(seed, purpose + "#2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
