"""Mixing sources to target weights by weighted fair queueing.

Each source offers its documents in a shuffled order, up to ``MAX_REPEATS`` times
over. A document is due when its middle word is: at the words its source has given by
then, divided by the source's target. Taking documents in order of that time
until the budget is spent gives every source its share at any moment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actspark.operators.positions import exclusive_prefix
from actspark.session import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3  # times that one document may enter the mix
RANGES = 12  # log2 of the hash ranges in which a source's documents are added up
TICKS = 41  # log2 of the ticks in the stretch of virtual time looked at; all targets are met at half of it
SORTED_ROWS = 10_000  # documents around the cut that are sorted at once


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """One row per source: ``source_size`` and ``target``, its part of all words.

    Sources in code-point order, null last, take the weights in turn. No target
    exceeds ``MAX_REPEATS`` times the source's size; what is cut off is shared again
    by weight. Sorted by size per weight, the sources at that limit come first, and
    the others get one common level times their weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = rows.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    limit = F.col("source_size") * F.lit(float(MAX_REPEATS))
    by_need = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rows = rows.withColumn("_limit", limit)
    rows = rows.withColumn("_capped", F.coalesce(F.sum("_limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    rows = rows.withColumn("_open", F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
    level = (F.sum("source_size").over(everything) - F.col("_capped")) / F.col("_open")
    rows = rows.withColumn("_level", F.when(level * F.col("_weight") <= F.col("_limit"), level))
    rows = rows.withColumn("_level", F.first("_level", ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit")))
    return rows.select("source", "source_size", target.alias("target"))


def _first_left_out(due: DataFrame, budget: int) -> tuple[int, int] | None:
    """``tick`` and ``order`` of the first document that the budget can't pay, if any.

    Ranges of virtual time are added up, and the range that holds the cut is divided
    again until it is small enough to sort. Only range totals come to the driver.
    """
    for shift in range(TICKS - 10, -1, -10):
        part = F.shiftright("tick", shift)
        totals = due.groupBy(part.alias("part")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        for r in sorted(totals.collect()):
            if r["words"] > budget:
                break
            budget -= r["words"]
        else:
            return None
        due = due.where(part == r["part"])
        if r["rows"] <= SORTED_ROWS:
            break
    running = F.sum("size").over(Window.orderBy("tick", "order"))
    row = due.withColumn("sum", running).where(F.col("sum") > budget).orderBy("tick", "order").first()
    return row["tick"], row["order"]


def mix(documents: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Choose how often each document enters a mix as large as all documents together.

    Returns one row per input row: the key, ``order`` (a hash of key and text),
    ``size`` (words; null and empty texts have none), ``source_size``, ``target`` of
    its source, and ``copies`` (0 to ``MAX_REPEATS``). A source's words come within
    about half a document of its target. Repeated rows count as documents of their
    own; documents without words enter once. The same rows always give the same mix.
    """
    rows = documents.select(key, "source", word_count(F.col("text")).alias("size"), F.xxhash64(key, "text").alias("order"))
    rows = checkpoint(rows)
    targets = source_targets(rows, weights).withColumn("_source", F.xxhash64(F.col("source").isNull(), "source"))
    targets = checkpoint(targets.drop("source"))
    rows = rows.withColumn("_source", F.xxhash64(F.col("source").isNull(), "source")).drop("source")
    queue = exclusive_prefix(rows, ["_source"], ["order"], F.shiftright("order", 64 - RANGES), "_earlier", F.col("size"))
    queue = queue.join(targets, "_source").drop("_source")
    # A document is due when its middle word is, which halves the error of whole documents.
    middle = F.col("_earlier") + F.col("size") / 2
    ticks = [
        F.floor((middle + F.col("source_size") * k) / F.col("target") * float(1 << (TICKS - 1))) for k in range(MAX_REPEATS)
    ]
    queue = checkpoint(queue.withColumn("_ticks", F.when(F.col("size") > 0, F.array(*ticks))).drop("_earlier"))
    due = queue.select("size", "order", F.explode("_ticks").alias("tick")).where(F.col("tick") < 1 << TICKS)
    cut = _first_left_out(due, targets.agg(F.sum("source_size")).first()[0] or 0)
    tick, order = cut or (1 << TICKS, 0)
    early = F.filter("_ticks", lambda t: (t < tick) | ((t == tick) & (F.col("order") < order)))
    return queue.withColumn("copies", F.when(F.col("size") > 0, F.size(early)).otherwise(1)).drop("_ticks")


def mixed_documents(documents: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """The documents of the mix, each as often as it was taken, with their columns unchanged.

    Rows that repeat key and text all enter as often as they do on average.
    """
    copies = mix(documents, weights, key).groupBy("order").agg(F.round(F.avg("copies")).cast("int").alias("copies"))
    # The row travels as one column, so its own columns may have any names.
    rows = documents.select(F.xxhash64(key, "text").alias("order"), F.struct("*").alias("row"))
    taken = rows.join(copies, "order").where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
