"""The eight statistics of whole recordings, whatever their length.

A recording is cut into ranges of row numbers, so a long one spreads over many tasks.
Each range is summed up in one row that later ranges can be added to: moments, extremes,
sign changes inside, and the signs at both ends, which tell whether the sign also changes
between ranges.

Quartiles are exact. Short recordings use Spark's exact percentile. In long ones every
wanted rank starts with all values, and a sketch of those still in question gives a narrow
interval around the rank; the values below it are counted, and this repeats until few
enough are left to sort. A value that fills most of a recording ends up as an interval's
edge, where counting decides, so ties never have to be sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actspark import CHANNEL_NAMES, CHANNELS, SERIES_KEYS
from actspark.session import bounded_broadcast, checkpoint

RANGE_ROWS = 1 << 16  # row numbers that are put in order together
MOST_SORTED = 100_000  # values of one recording and channel that are sorted together
TASK_READINGS = 500_000  # readings that a task groups by recording
MAX_SENT = 100_000  # long recordings, or ranks wanted in them, that are sent to every task
STEPS = 100  # intervals that a sketch offers; its rank error is a hundredth of one
QUARTILES = (0.25, 0.5, 0.75)
KEYS = [*SERIES_KEYS, "channel"]


def series_statistics(samples: DataFrame, range_rows: int = RANGE_ROWS, most_sorted: int = MOST_SORTED) -> DataFrame:
    """One row per series and channel: ``n`` finite readings and their eight statistics.

    Repeated deliveries of a sample count once. Null, NaN and infinite readings are left
    out; without any other reading, ``n`` is 0 and the statistics are null.
    """
    rows = checkpoint(_in_order(samples, range_rows))
    summed = checkpoint(_sum_ranges(_ranges(rows)))
    quartiles = _quartiles(rows.select(*SERIES_KEYS, *CHANNELS), summed.select(*KEYS, "n"), most_sorted)
    return summed.join(quartiles, KEYS, "left").select(
        *KEYS, "n", "mean", "std", "min", "max", F.col("_q")[1].alias("median"), "energy", "crossings",
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
    )


def _by_channel(columns: list[Column], name: str) -> Column:
    """One row per channel, with that channel's column as ``name``."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias("channel"), c.alias(name)) for n, c in zip(CHANNEL_NAMES, columns)]))


def _in_order(samples: DataFrame, range_rows: int) -> DataFrame:
    """Distinct samples with their ``_range``, their ``_place`` in it and whether a channel's sign turned.

    Copies of a sample are alike and so follow each other: the sort that puts readings in
    order also shows which to leave out.
    """
    rows = samples.select("sample_id", *SERIES_KEYS, "row_no", *[F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in CHANNELS])
    rows = rows.withColumn("_range", F.floor(F.col("row_no") / range_rows))
    order = Window.partitionBy(*SERIES_KEYS, "_range").orderBy("row_no", "sample_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = {f"_turn_{c}": F.last(F.signum(c), True).over(before) != F.signum(c) for c in CHANNELS}
    rows = rows.withColumns({"_place": F.row_number().over(order), "_last_id": F.lag("sample_id").over(order), **turns})
    return rows.where(~F.col("sample_id").eqNullSafe(F.col("_last_id"))).drop("sample_id", "row_no", "_last_id")


def _ranges(rows: DataFrame) -> DataFrame:
    """One row per series, range and channel that sums up its readings."""
    sums = []
    for name, c in zip(CHANNEL_NAMES, CHANNELS):
        place = F.when(F.col(c).isNotNull(), F.col("_place"))
        parts = {
            "channel": F.lit(name),
            "n": F.count(c),
            "mean": F.avg(c),
            "spread": F.var_pop(c) * F.count(c),
            "min": F.min(c),
            "max": F.max(c),
            "energy": F.sum(F.col(c) * F.col(c)),
            "turns": F.count_if(f"_turn_{c}"),
            "first": F.min_by(F.signum(c), place),
            "last": F.max_by(F.signum(c), place),
        }
        sums.append(F.struct(*[v.alias(k) for k, v in parts.items()]))
    found = rows.groupBy(*SERIES_KEYS, "_range").agg(F.array(*sums).alias("_s"))
    return found.select(*SERIES_KEYS, "_range", F.explode("_s").alias("_s")).select(*SERIES_KEYS, "_range", "_s.*")


def _sum_ranges(ranges: DataFrame) -> DataFrame:
    series = Window.partitionBy(*KEYS)
    before = series.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.sum(F.col("n") * F.col("mean")).over(series) / F.nullif(F.sum("n").over(series), F.lit(0))
    edge = F.coalesce((F.last("last", True).over(before) != F.col("first")).cast("long"), F.lit(0))
    marked = ranges.withColumns({"_mean": mean, "_edge": edge})
    away = F.col("spread") + F.col("n") * (F.col("mean") - F.col("_mean")) ** 2
    n = F.sum("n")
    return marked.groupBy(*KEYS).agg(
        n.alias("n"),
        F.max("_mean").alias("mean"),
        F.sqrt(F.sum(away) / F.nullif(n, F.lit(0))).alias("std"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("energy").alias("energy"),
        F.when(n > 0, F.sum(F.col("turns") + F.col("_edge"))).alias("crossings"),
    )


def _quartiles(rows: DataFrame, sizes: DataFrame, most_sorted: int) -> DataFrame:
    """Quartiles ``_q`` of each series and channel, interpolated between neighbouring ranks.

    A series is long if any of its channels has more than ``most_sorted`` readings.
    """
    longest = sizes.groupBy(*SERIES_KEYS).agg(F.max("n").alias("_most"), F.sum("n").alias("_all"))
    names = longest.where(F.col("_most") > most_sorted).select(*SERIES_KEYS)
    size = longest.agg(F.sum("_all").alias("readings"), F.count_if(F.col("_most") > most_sorted).alias("long")).first()
    names = bounded_broadcast(names, MAX_SENT, size["long"])
    short = rows.join(names, SERIES_KEYS, "left_anti") if size["long"] else rows
    # So many tasks that each holds few readings, however many there are.
    short = short.repartition(-(-(size["readings"] or 1) // TASK_READINGS), *SERIES_KEYS).groupBy(*SERIES_KEYS)
    short = short.agg(*[F.percentile(c, list(QUARTILES)).alias(c) for c in CHANNELS])
    short = short.select(*SERIES_KEYS, _by_channel([F.col(c) for c in CHANNELS], "_q").alias("_c")).select(*SERIES_KEYS, "_c.*")
    if not size["long"]:
        return short
    long = sizes.where("n > 0").join(names, SERIES_KEYS)
    values = rows.join(names, SERIES_KEYS).select(*SERIES_KEYS, _by_channel([F.col(c) for c in CHANNELS], "v").alias("_r"))
    values = values.select(*SERIES_KEYS, "_r.*").where("v is not null")
    place = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(q) * (F.col("n") - 1)).alias("at")) for i, q in enumerate(QUARTILES)]))
    places = long.select(*KEYS, place.alias("_p")).select(*KEYS, "_p.*")
    ranks = places.select(*KEYS, F.explode(F.array(F.floor("at"), F.ceil("at"))).alias("rank")).distinct()
    found = select_ranks(values, ranks, KEYS, most_sorted)
    low = found.withColumnsRenamed({"rank": "_low", "v": "_a"})
    high = found.withColumnsRenamed({"rank": "_high", "v": "_b"})
    places = places.withColumns({"_low": F.floor("at"), "_high": F.ceil("at")})
    between = F.col("_a") + (F.col("at") - F.col("_low")) * (F.col("_b") - F.col("_a"))
    exact = places.join(low, [*KEYS, "_low"]).join(high, [*KEYS, "_high"]).groupBy(*KEYS)
    exact = exact.agg(F.array_sort(F.collect_list(F.struct("i", between.alias("q")))).alias("_q"))
    return short.unionByName(exact.select(*KEYS, F.col("_q.q").alias("_q")))


def select_ranks(values: DataFrame, ranks: DataFrame, keys: list[str], most_sorted: int = MOST_SORTED) -> DataFrame:
    """The value ``v`` at each wanted ``rank`` (from 0) of its group, exactly.

    Every group in ``ranks`` holds more values than its ranks. No task sorts more than
    ``most_sorted`` values of a rank.
    """
    wanted = [*keys, "rank"]
    # ``low`` and ``high`` bound the values in question, themselves excluded; ``at`` is the rank among these.
    open_ranks = ranks.select(*wanted, F.col("rank").alias("at"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"))
    sizes = values.groupBy(*keys).agg(F.count("v").alias("size"))
    open_ranks = checkpoint(open_ranks.join(sizes, keys))
    done = []
    while not (large := open_ranks.where(F.col("size") > most_sorted)).isEmpty():
        inside = _inside(values, large, keys)
        steps = [i / STEPS for i in range(STEPS + 1)]
        sketches = inside.groupBy(*wanted).agg(F.percentile_approx("v", steps, STEPS * 100).alias("_s"))
        step = F.floor(F.col("at") * STEPS / F.col("size")).cast("int")
        edges = large.join(sketches, wanted).withColumns(
            {"_low": F.col("_s")[F.greatest(step - 1, F.lit(0))], "_high": F.col("_s")[F.least(step + 2, F.lit(STEPS))]}
        )
        edges = checkpoint(edges.drop("_s"))
        v = F.col("v")
        counted = _inside(values, edges, keys).groupBy(*wanted, "at", "_low", "_high").agg(
            F.count_if(v < F.col("_low")).alias("below"),
            F.count_if(v == F.col("_low")).alias("lowest"),
            F.count_if((v > F.col("_low")) & (v < F.col("_high"))).alias("size"),
        )
        counted = checkpoint(counted.withColumn("at", F.col("at") - F.col("below") - F.col("lowest")))
        on_edge = (F.col("at") < 0) | (F.col("at") >= F.col("size"))
        done.append(counted.where(on_edge).select(*wanted, F.when(F.col("at") < 0, F.col("_low")).otherwise(F.col("_high")).alias("v")))
        narrower = counted.where(~on_edge).select(*wanted, "at", F.col("_low").alias("low"), F.col("_high").alias("high"), "size")
        open_ranks = checkpoint(open_ranks.where(F.col("size") <= most_sorted).unionByName(narrower))
    few = _inside(values, open_ranks, keys).groupBy(*wanted, "at").agg(F.array_sort(F.collect_list("v")).alias("_v"))
    found = few.select(*wanted, F.col("_v")[F.col("at").cast("int")].alias("v"))
    for part in done:
        found = found.unionByName(part)
    return found


def _inside(values: DataFrame, open_ranks: DataFrame, keys: list[str]) -> DataFrame:
    def holds(edge: str, within: Column) -> Column:
        return F.col(edge).isNull() | within

    pairs = values.join(bounded_broadcast(open_ranks, MAX_SENT), keys)
    return pairs.where(holds("low", F.col("v") > F.col("low")) & holds("high", F.col("v") < F.col("high")))
