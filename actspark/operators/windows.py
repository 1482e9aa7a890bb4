"""Series to labelled windows.

A series is the ordered samples of one ``(split, activity, subject)``. Each series
yields at most one window: positions ``offset`` to ``offset + window_size - 1``
after ordering by ``row_no`` and dropping repeated deliveries. Nothing is padded.

Only the first ``offset + window_size`` samples of a series matter, so the rank
filter is written as ``dense_rank() <= k``: Spark then inserts a partial top-k
per series before the shuffle, and even a series holding a third of all rows
sends at most k rows per map task across the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actspark import CHANNELS, SERIES_KEYS
from actspark.operators.labels import code_names, with_labels
from actspark.session import checkpoint


def missing_reading(*cols: str):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull() | F.isnan(F.col(c))
    return cond


def _select_series(samples: DataFrame, splits=None, activities=None) -> DataFrame:
    if splits is not None:
        samples = samples.where(F.col("split").isin(list(splits)))
    if activities is not None:
        samples = samples.where(F.col("activity").isin(list(activities)))
    return samples


def _field(name):
    return lambda e: e[name]


def series_head(samples: DataFrame, n_head: int, order_cols=("row_no",)) -> DataFrame:
    """First ``n_head`` distinct samples of every series, numbered ``_rk`` from 1.

    Repeated deliveries share a rank and are dropped after the limit.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy(*order_cols, "sample_id")
    ranked = samples.withColumn("_rk", F.dense_rank().over(w)).where(F.col("_rk") <= n_head)
    return ranked.dropDuplicates([*SERIES_KEYS, "_rk"])


@dataclass
class WindowCut:
    """Windows of complete series plus the per-series status they came from."""

    windows: DataFrame
    status: DataFrame
    window_size: int
    offset: int

    def rejects(self) -> DataFrame:
        """Known series without a window: ``reason``, samples counted (up to the window's end) and missing readings in the window."""
        short = F.col("_n_head") < self.offset + self.window_size
        return self.status.where(short | (F.col("_n_missing") > 0)).select(
            *SERIES_KEYS,
            F.when(short, "too_short").otherwise("missing_reading").alias("reason"),
            F.col("_n_head").alias("n_samples"),
            F.col("_n_missing").alias("n_missing"),
        )


def cut_windows(
    samples: DataFrame,
    codes: DataFrame,
    window_size: int = 500,
    offset: int = 100,
    splits=None,
    activities=None,
    materialise: bool = False,
) -> WindowCut:
    """Cut each series once; with ``materialise``, windows and rejects then read the samples only once."""
    if window_size < 1 or offset < 0:
        raise ValueError("window_size must be positive and offset non-negative")
    need = offset + window_size
    s = _select_series(samples, splits, activities).select(
        *SERIES_KEYS, "row_no", "sample_id", *CHANNELS
    )
    head = series_head(with_labels(s, codes), need)
    in_window = F.col("_rk") > offset
    status = head.groupBy(*SERIES_KEYS, "label").agg(
        F.max("_rk").alias("_n_head"),
        F.count_if(in_window & missing_reading(*CHANNELS)).alias("_n_missing"),
        F.array_sort(F.collect_list(F.when(in_window, F.struct("_rk", *CHANNELS)))).alias("_w"),
    )
    if materialise:
        status = checkpoint(status)
    windows = status.where((F.col("_n_head") == need) & (F.col("_n_missing") == 0)).select(
        *SERIES_KEYS,
        "label",
        *[F.transform("_w", _field(c)).alias(c) for c in CHANNELS],
    )
    return WindowCut(windows, status.drop("_w"), window_size, offset)


def windowed_dataset(samples, codes, window_size=500, offset=100, splits=None, activities=None):
    """One labelled window per complete series: ``split, activity, subject, label, accx, accy, accz``."""
    return cut_windows(samples, codes, window_size, offset, splits, activities).windows


def window_rejects(
    samples: DataFrame, codes: DataFrame, window_size=500, offset=100, splits=None, activities=None
) -> DataFrame:
    """Series that yield no window, with their distinct sample count and the reason.

    Reasons, first that applies: ``unknown_activity``, ``too_short``, ``missing_reading``.
    """
    cut = cut_windows(samples, codes, window_size, offset, splits, activities)
    need = offset + window_size
    counts = (
        _select_series(samples, splits, activities)
        .groupBy(*SERIES_KEYS)
        .agg(F.countDistinct("sample_id").alias("n_samples"))
    )
    known = code_names(codes).select("activity").withColumn("_known", F.lit(True))
    joined = counts.join(known, "activity", "left").join(
        cut.status.select(*SERIES_KEYS, "_n_missing"), SERIES_KEYS, "left"
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_activity")
        .when(F.col("n_samples") < need, "too_short")
        .when(F.col("_n_missing") > 0, "missing_reading")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*SERIES_KEYS, "n_samples", "reason")
    )


def series_file_name(subject_col="subject"):
    return F.concat(F.lit("Subject_"), F.col(subject_col).cast("string"), F.lit(".csv"))


def order_windows(windows: DataFrame) -> DataFrame:
    """Listing order per split: activity name, then ``Subject_<id>.csv`` as text.

    Positions are numbered in two levels: window counts per (split, activity) give
    each activity's starting offset, and rows are ranked only within an activity,
    so no single task has to sort a whole split.
    """
    keyed = windows.select("split", "activity", "subject").withColumn("_file", series_file_name())
    per_class = keyed.groupBy("split", "activity").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_class.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("split").orderBy("activity").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    w = Window.partitionBy("split", "activity").orderBy(
        F.col("_file").cast("binary"), F.col("subject")
    )
    ranked = keyed.withColumn("_r", F.row_number().over(w))
    return ranked.join(offsets, ["split", "activity"]).select(
        "split", (F.col("_start") + F.col("_r")).cast("long").alias("position"), "activity", "subject"
    )


def class_exemplars(samples: DataFrame, codes: DataFrame, n: int = 500, split: str = "Train") -> DataFrame:
    """First ``n`` samples (no offset) of each activity's first series in ``split``.

    The first series is the one whose file name ``Subject_<id>.csv`` is least as text.
    """
    s = with_labels(samples.where(F.col("split") == split), codes)
    first = (
        s.select("activity", "subject")
        .distinct()
        .withColumn("_file", series_file_name())
        .groupBy("activity")
        .agg(F.min(F.struct(F.col("_file").cast("binary"), F.col("subject"))).alias("_f"))
        .select("activity", F.col("_f.subject").alias("subject"))
    )
    chosen = s.join(first, ["activity", "subject"], "left_semi")
    head = series_head(chosen, n)
    return head.select(
        "activity",
        "label",
        "subject",
        (F.col("_rk") - 1).cast("long").alias("t"),
        *CHANNELS,
    )


def signal_magnitude(samples: DataFrame) -> DataFrame:
    """Euclidean norm of the three readings of every distinct sample."""
    mag = F.sqrt(F.col("accx") * F.col("accx") + F.col("accy") * F.col("accy") + F.col("accz") * F.col("accz"))
    return (
        samples.select("sample_id", "subject", "activity", *CHANNELS)
        .dropDuplicates(["sample_id"])
        .select("sample_id", "subject", "activity", mag.alias("magnitude"))
    )


def windows_of_frames(series: DataFrame, codes: DataFrame, window_size: int = 500, offset: int = 100) -> DataFrame:
    """Every full window of a combined series after its first ``offset`` readings, without overlap.

    ``series`` numbers its readings from 0 as ``t``, so windows are found by division and
    a long series spreads over tasks. Adds ``window_no`` (0, 1, ...) to the columns of
    ``windowed_dataset``.
    """
    number = F.floor((F.col("t") - offset) / window_size).cast("int")
    rows = with_labels(series, codes).where(F.col("t") >= offset).withColumn("window_no", number)
    return _full_windows(rows, [*SERIES_KEYS, "label", "window_no"], "t", window_size)


def windows_of_bouts(
    samples: DataFrame, codes: DataFrame, window_size: int = 500, offset: int = 100, gap_seconds: float = 10.0
) -> DataFrame:
    """Every full window inside each recording bout, without overlap.

    A bout ends where the next sample of the series comes more than ``gap_seconds``
    later; the first ``offset`` samples of each are skipped. Windows with a missing or
    infinite reading are left out and the others keep their number. Adds ``bout_no``
    (from 1), ``window_no`` (from 0), ``started_at`` and ``ended_at``.
    """
    rows = _place_in_bouts(with_labels(samples, codes).dropDuplicates(["sample_id"]), gap_seconds)
    return _full_windows(*_number_windows(rows, ["label"], window_size, offset))


def filled_windows_of_bouts(
    samples: DataFrame, window_size: int = 500, offset: int = 100, gap_seconds: float = 10.0
) -> DataFrame:
    """Windows as in ``windows_of_bouts``, of recordings with any activity text and with broken readings filled.

    A null, NaN or infinite reading takes the value on the line between the nearest sound
    ones of its bout, by position, or that of the nearest where one side has none. A bout
    with a channel that has no sound reading gives no window. Adds ``n_filled``.
    """
    rows = _place_in_bouts(samples.dropDuplicates(["sample_id"]), gap_seconds)
    # Both frames begin at the first row, so each sample is looked at once, however long the bout.
    bout = Window.partitionBy(*SERIES_KEYS, "bout_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, after = bout.orderBy("_place"), bout.orderBy(F.desc("_place"))
    filled, broken = {}, F.lit(0)
    for c in CHANNELS:
        is_sound = F.coalesce(F.abs(c) < float("inf"), F.lit(False))
        sound = F.when(is_sound, F.struct("_place", F.col(c).alias("v")))
        filled[f"_before_{c}"], filled[f"_after_{c}"] = F.last(sound, True).over(before), F.last(sound, True).over(after)
        broken = broken + F.when(is_sound, 0).otherwise(1)
    rows = rows.withColumns({**filled, "_broken": broken})
    for c in CHANNELS:
        a, b = F.col(f"_before_{c}"), F.col(f"_after_{c}")
        share = (F.col("_place") - a["_place"]) / F.nullif(b["_place"] - a["_place"], F.lit(0))
        on_line = a["v"] * (1 - share) + b["v"] * share
        rows = rows.withColumn(c, F.coalesce(on_line, a["v"], b["v"]))
    return _full_windows(*_number_windows(rows, [], window_size, offset, [F.sum("_broken").alias("n_filled")]))


def _place_in_bouts(rows: DataFrame, gap_seconds: float) -> DataFrame:
    """Add ``bout_no`` (from 1) and the sample's ``_place`` in its bout (from 0)."""
    order = ["recorded_at", "row_no", "sample_id"]
    series = Window.partitionBy(*SERIES_KEYS).orderBy(*order)
    gap = F.unix_micros("recorded_at") - F.unix_micros(F.lag("recorded_at").over(series))
    starts = F.when(gap.isNull() | (gap > int(gap_seconds * 1e6)), 1).otherwise(0)
    rows = rows.withColumn("_start", starts).withColumn("bout_no", F.sum("_start").over(series).cast("int"))
    place = F.row_number().over(Window.partitionBy(*SERIES_KEYS, "bout_no").orderBy(*order)) - 1
    return rows.withColumn("_place", place)


def _number_windows(rows: DataFrame, more_keys: list[str], window_size: int, offset: int, more=()) -> tuple:
    """Arguments for ``_full_windows``: each bout's windows are numbered from 0 after its first ``offset`` samples."""
    rows = rows.where(F.col("_place") >= offset)
    rows = rows.withColumn("window_no", F.floor((F.col("_place") - offset) / window_size).cast("int"))
    keys = [*SERIES_KEYS, "bout_no", "window_no", *more_keys]
    times = [F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at")]
    return rows, keys, "_place", window_size, [*times, *more]


def _full_windows(rows: DataFrame, keys: list[str], order: str, window_size: int, more=()) -> DataFrame:
    bad = missing_reading(*CHANNELS)
    for c in CHANNELS:
        bad = bad | (F.abs(F.col(c)) == float("inf"))
    found = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(order, *CHANNELS))).alias("_w"), F.max(F.coalesce(bad, F.lit(True))).alias("_bad"), *more
    )
    kept = found.where((F.size("_w") == window_size) & ~F.col("_bad"))
    return kept.select("*", *[F.transform("_w", _field(c)).alias(c) for c in CHANNELS]).drop("_w", "_bad")
