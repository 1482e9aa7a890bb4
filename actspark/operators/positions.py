"""Exact running positions without one task per group.

Numbering rows inside a group (lines of a file, frames of a series) with a plain
``row_number()`` window sends the whole group to one task. Here the order column
is cut into fixed-width ranges: rows are ranked only inside a range, the ranges'
totals (a table with one row per range) give each range its starting offset, and
the two are added. Each task sorts at most one range; offsets come from a small
aggregate that adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    bucket: Column,
    out: str,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1) over earlier rows of the group.

    ``bucket`` must be non-decreasing in ``order_cols`` within a group.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    df = df.withColumns({"_pb": bucket, "_pw": w})
    local = Window.partitionBy(*group_cols, "_pb").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    df = df.withColumn("_pl", F.coalesce(F.sum("_pw").over(local), F.lit(0).cast("long")))
    totals = df.groupBy(*group_cols, "_pb").agg(F.sum("_pw").alias("_pt"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_po", F.coalesce(F.sum("_pt").over(earlier), F.lit(0).cast("long"))).drop("_pt")
    return (
        df.join(offsets, [*group_cols, "_pb"])
        .withColumn(out, F.col("_po") + F.col("_pl"))
        .drop("_pb", "_pw", "_pl", "_po")
    )


def number_rows(df: DataFrame, group_cols: list[str], order_col: str, tiebreak: str, out: str, width: int) -> DataFrame:
    """Number rows 1, 2, 3 within each group by ``order_col`` (then ``tiebreak``).

    ``width`` is the range of ``order_col`` values ranked together in one task.
    """
    bucket = F.floor(F.col(order_col) / F.lit(width)).cast("long")
    numbered = exclusive_prefix(df, group_cols, [order_col, tiebreak], bucket, out)
    return numbered.withColumn(out, F.col(out) + 1)
