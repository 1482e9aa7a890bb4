"""Live recognition: windows cut from a sample stream and classified as soon as they are final.

A sample may arrive up to an hour after it was recorded, so samples wait in order until
event time has moved on by that much. Then they join their recording bout for good, and
each window they fill is sent out once. What a series keeps is the last hour's samples
and the readings of one open window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from actspark import CHANNELS, SERIES_KEYS
from actspark.operators.features import with_features
from actspark.operators.labels import with_labels
from actspark.operators.tree import compiled_tree
from actspark.streaming.samples import MAX_DELAY, recent

WAITING = ["recorded", "row_no", "sample_id", *CHANNELS]
STATE = ", ".join(
    [f"{c} array<{'double' if c in CHANNELS else 'long'}>" for c in WAITING]
    + ["last long", "place long", "opened long"]
    + [f"open_{c} array<double>" for c in CHANNELS]
)
CUT = "split string, activity string, subject long, label int, started_at timestamp, accx array<double>, accy array<double>, accz array<double>"


class OpenBout:
    """Where the latest bout of a series stands: time of its last sample, samples so far and the open window."""

    def __init__(self, last: int | None = None, place: int = 0, opened: int | None = None, readings: np.ndarray | None = None):
        self.last, self.place, self.opened = last, place, opened
        self.readings = np.empty((0, len(CHANNELS))) if readings is None else readings

    def add(self, recorded: np.ndarray, readings: np.ndarray, window_size: int, offset: int, gap: int) -> list[tuple]:
        """Take further samples in order; returns start and readings of each window they complete."""
        if not len(recorded):
            return []
        breaks = np.flatnonzero(np.diff(recorded, prepend=recorded[0] if self.last is None else self.last) > gap)
        found = []
        for start, end in zip([0, *breaks], [*breaks, len(recorded)], strict=True):
            if start in breaks:
                self.place, self.opened, self.readings = 0, None, self.readings[:0]
            first = min(end, start + max(0, offset - self.place))
            self.place += end - start
            times = recorded[first:end]
            rows = np.concatenate([self.readings, readings[first:end]])
            held = len(self.readings)
            for at in range(0, len(rows), window_size):
                opened = self.opened if at < held else int(times[at - held])
                part = rows[at : at + window_size]
                if len(part) == window_size:
                    if np.isfinite(part).all():
                        found.append((opened, part))
                    opened, part = None, part[:0]
            if len(rows):
                self.opened, self.readings = opened, part
        self.last = int(recorded[-1])
        return found


def _cut(window_size: int, offset: int, gap: int):
    def cut(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bout, label = OpenBout(), None
        parts = []
        if state.exists:
            *waiting, last, place, opened, x, y, z, label = state.get
            parts.append(pd.DataFrame(dict(zip(WAITING, waiting, strict=True))))
            bout = OpenBout(last, place, opened, np.column_stack([x, y, z]).astype(float).reshape(-1, len(CHANNELS)))
        if not state.hasTimedOut:
            for frame in frames:
                label = int(frame["label"].iloc[0])
                parts.append(frame[WAITING])
        rows = pd.concat(parts, ignore_index=True).drop_duplicates("sample_id").sort_values(WAITING[:3])
        watermark = state.getCurrentWatermarkMs() * 1000
        final = rows["recorded"].to_numpy(np.int64) < watermark
        ready, rows = rows[final], rows[~final]
        windows = bout.add(ready["recorded"].to_numpy(np.int64), ready[CHANNELS].to_numpy(float), window_size, offset, gap)
        state.update((*[rows[c].tolist() for c in WAITING], bout.last, bout.place, bout.opened, *bout.readings.T.tolist(), label))
        if len(rows):
            state.setTimeoutTimestamp(max(int(rows["recorded"].iloc[0]) // 1000, watermark // 1000) + 1)
        yield pd.DataFrame(
            [(*key, label, pd.Timestamp(opened, unit="us", tz="UTC"), *part.T.tolist()) for opened, part in windows],
            columns=[*SERIES_KEYS, "label", "started_at", *CHANNELS],
        )

    return cut


def bout_windows(
    stream: DataFrame, codes: DataFrame, window_size: int = 500, offset: int = 100, gap_seconds: float = 10.0
) -> DataFrame:
    """The windows that ``windows_of_bouts`` cuts from samples loaded within an hour, each sent out once.

    Returns the series keys, ``label``, ``started_at`` and the channels. Windows with a
    missing or infinite reading are left out.
    """
    # The watermark comes before the label join, so that samples of unknown activities move time on, too.
    kept = with_labels(recent(stream).withWatermark("recorded_at", MAX_DELAY), codes)
    rows = kept.select(*SERIES_KEYS, "label", "recorded_at", F.unix_micros("recorded_at").alias("recorded"), "row_no", "sample_id", *CHANNELS)
    return rows.groupBy(*SERIES_KEYS).applyInPandasWithState(
        _cut(window_size, offset, int(gap_seconds * 1e6)),
        outputStructType=CUT,
        stateStructType=f"{STATE}, label int",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )


def recognised_activities(stream: DataFrame, codes: DataFrame, nodes: list) -> DataFrame:
    """Each window of the stream with the activity that a saved tree (its node rows) predicts."""
    scored = with_features(bout_windows(stream, codes), "all").withColumn("prediction", compiled_tree(nodes))
    return scored.select(*SERIES_KEYS, "started_at", "label", "prediction")
