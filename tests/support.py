"""Small tables built for the tests, and comparison helpers.

Every row here is made up for the tests: learnable accelerometer-like series with
repeated deliveries, missing and NaN readings, short series, an unknown activity
folder and late arrivals, plus raw frame lines in the same spirit.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

ACTIVITIES = ["WALKING", "WALKING_UPSTAIRS", "WALKING_DOWNSTAIRS", "SITTING", "STANDING", "LAYING"]
BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
TABLES = ["samples", "session_samples", "activity_codes", "signal_lines", "meta_lines", "scored_windows", "run_configs"]


def activity_codes() -> pd.DataFrame:
    return pd.DataFrame({"label": pd.array(range(1, 7), dtype="int32"), "name": ACTIVITIES})


def _series(rng, sample_id, split, activity, subject, label, length, start_s, late=()):
    t = np.arange(length)
    phase = rng.uniform(0, 2 * np.pi)
    x = np.sin(2 * np.pi * (label + 1) * t / 50.0 + phase) * 0.3 + 0.1 * label + rng.normal(0, 0.05, length)
    y = np.cos(2 * np.pi * t / (20.0 + 5 * label)) * 0.2 + rng.normal(0, 0.05, length) - 0.05 * label
    z = rng.normal(0, 0.1, length) + (0.4 if label >= 4 else -0.2)
    gap = np.where(t >= length // 2, 300.0, 0.0) if length > 300 else np.zeros(length)
    rec = [BASE + dt.timedelta(seconds=start_s + 0.02 * i + gap[i]) for i in range(length)]
    load = [r + dt.timedelta(seconds=2) for r in rec]
    for i in late:
        load[i] = rec[i] + dt.timedelta(hours=5)
    row_no = 1 + t * 3 + rng.integers(0, 2, length)
    return pd.DataFrame(
        {
            "sample_id": np.arange(sample_id, sample_id + length, dtype=np.int64),
            "split": split,
            "activity": activity,
            "subject": np.int64(subject),
            "row_no": row_no.astype(np.int64),
            "recorded_at": rec,
            "loaded_at": load,
            "accx": x,
            "accy": y,
            "accz": z,
        }
    )


def built_samples(seed: int = 7) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    parts = []
    next_id = 1
    start = 0.0
    for label in (1, 2, 4):
        for k in range(6):
            split = "Train" if k < 4 else "Test"
            length = 640 + 7 * k
            late = (5, 250) if k == 1 else ()
            parts.append(_series(rng, next_id, split, ACTIVITIES[label - 1], 10 + k, label, length, start, late))
            next_id += length
            start += 3600
    # Odd series: exactly 600 samples (kept), 599 (too short), a null inside the
    # window, a NaN before the window (kept), and an unknown activity folder.
    odd = [
        ("Train", ACTIVITIES[0], 40, 1, 600),
        ("Train", ACTIVITIES[1], 41, 2, 599),
        ("Test", ACTIVITIES[3], 42, 4, 650),
        ("Train", ACTIVITIES[3], 43, 4, 650),
        ("Train", "RUNNING", 44, 3, 650),
    ]
    for split, act, subject, label, length in odd:
        parts.append(_series(rng, next_id, split, act, subject, label, length, start))
        next_id += length
        start += 3600
    df = pd.concat(parts, ignore_index=True)
    null_at = df.index[(df.subject == 42)][300]
    df.loc[null_at, "accy"] = None
    nan_at = df.index[(df.subject == 43)][20]
    df.loc[nan_at, "accx"] = float("nan")
    copies = df.sample(n=40, random_state=seed)
    df = pd.concat([df, copies], ignore_index=True)
    return df.sample(frac=1.0, random_state=seed).reset_index(drop=True)


def built_lines(seed: int = 3) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Raw frame lines of two splits: x, y, z files plus subject and label files."""
    rng = np.random.default_rng(seed)
    signal, meta = [], []
    line_id = 1
    for split, n_frames in (("train", 9), ("test", 6)):
        frames = rng.normal(1.0, 0.2, size=(3, n_frames, 128))
        subjects = [1] * 4 + [2] * (n_frames - 4)
        labels = [1, 1, 2, 2, 2, 1, 7, 3, 3][:n_frames]
        for a, axis in enumerate(("total_acc_x", "total_acc_y", "total_acc_z")):
            line_no = 1
            for f in range(n_frames):
                if split == "test" and axis == "total_acc_z" and f == 5:
                    continue
                if f == 2:
                    signal.append((line_id, split, axis, line_no, " \t "))
                    line_id += 1
                    line_no += 1
                vals = frames[a, f]
                text = "  " + " ".join(f"{v:.7e}" if f % 2 else f"{v:.6f}" for v in vals)
                signal.append((line_id, split, axis, line_no, text))
                if f == 1:
                    signal.append((line_id, split, axis, line_no, text))
                line_id += 1
                line_no += 1 + (f % 3)
        for file, values in (("subject", subjects), ("y", labels)):
            line_no = 1
            for f, v in enumerate(values):
                if file == "y" and f == 4:
                    meta.append((line_id, split, file, line_no, ""))
                    line_id += 1
                    line_no += 1
                meta.append((line_id, split, file, line_no, f" {v}"))
                line_id += 1
                line_no += 2
    sig = pd.DataFrame(signal, columns=["line_id", "split", "axis", "line_no", "text"])
    met = pd.DataFrame(meta, columns=["line_id", "split", "file", "line_no", "text"])
    return sig, met


def scored_windows(seed: int = 5) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = []
    sid = 1
    for run in (1, 2, 3):
        for i in range(40):
            label = int(rng.integers(1, 7))
            pred = label if rng.random() < 0.6 else int(rng.integers(0, 8))
            rows.append((sid, run, f"Test/WALKING/Subject_{i}/0", label, pred, BASE))
            sid += 1
    df = pd.DataFrame(rows, columns=["score_id", "run_id", "window_key", "label", "prediction", "scored_at"])
    df = pd.concat([df, df.iloc[:5]], ignore_index=True)
    df["run_id"] = df["run_id"].astype("int32")
    df["label"] = df["label"].astype("int32")
    df["prediction"] = df["prediction"].astype("int32")
    return df


def run_configs() -> pd.DataFrame:
    rows = [
        (1, "tree", "entropy", 3, 2, None, None, 500, 100, 0.3, 42, True, False, 2, 0.05, 0.1, 0.2, "all"),
        (2, "forest", "gini", 3, 2, 5, 3, 500, 100, 0.3, 7, True, True, 1, 0.05, 0.1, 0.2, "statistical"),
        (3, "tree", "Entropy ", 3, 2, None, None, 500, 100, 0.3, 42, True, False, 2, 0.05, 0.1, 0.2, "all"),
        (4, "svm", "gini", 3, 2, None, None, 500, 100, 0.3, 42, True, False, 2, 0.05, 0.1, 0.2, "all"),
        (5, "forest", "gini", 3, 2, None, None, 500, 100, 0.3, 42, True, False, 2, 0.05, 0.1, 0.2, "all"),
        (6, "tree", "gini", 0, 2, None, None, 500, 100, 0.3, 42, True, False, 2, 0.05, 0.1, 0.2, "all"),
        (7, "tree", "gini", 3, 1, None, None, 500, 100, 0.3, 42, True, False, 2, 0.05, 0.1, 0.2, "all"),
        (8, "tree", "gini", 3, 2, None, None, 1, 100, 0.3, 42, True, False, 2, 0.05, 0.1, 0.2, "all"),
        (9, "tree", "gini", 3, 2, None, None, 500, 100, 1.0, 42, True, False, 2, 0.05, 0.1, 0.2, "all"),
        (10, "tree", "gini", 3, 2, None, None, 500, 100, 0.3, 42, True, True, None, 0.05, None, 0.2, "all"),
    ]
    cols = [
        "run_id", "model", "criterion", "max_depth", "min_samples_split", "n_estimators", "max_features",
        "window_size", "window_offset", "test_size", "seed", "scaling", "augment", "n_copies", "jitter_sigma",
        "scaling_sigma", "warp_sigma", "feature_set",
    ]
    df = pd.DataFrame(rows, columns=cols)
    for c in ("run_id", "max_depth", "min_samples_split", "n_estimators", "max_features", "window_size",
              "window_offset", "n_copies"):
        df[c] = df[c].astype("Int32")
    df["seed"] = df["seed"].astype("int64")
    return df


def save(df: pd.DataFrame, path: str) -> None:
    """Write Parquet with microsecond timestamps, as Spark reads them."""
    df.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def write_built_tables(path: str) -> None:
    save(built_samples(), f"{path}/samples.parquet")
    save(built_samples(), f"{path}/session_samples.parquet")
    save(activity_codes(), f"{path}/activity_codes.parquet")
    sig, met = built_lines()
    save(sig, f"{path}/signal_lines.parquet")
    save(met, f"{path}/meta_lines.parquet")
    save(scored_windows(), f"{path}/scored_windows.parquet")
    save(run_configs(), f"{path}/run_configs.parquet")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        return float(round(float(v), digits)) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None) if v.tzinfo else pd.Timestamp(v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in pdf.itertuples(index=False, name=None))


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got, digits), rows(expected, digits)
    if a != b:
        only_a = list((a - b).elements())[:3]
        only_b = list((b - a).elements())[:3]
        raise AssertionError(f"rows differ: spark only {only_a}; expected only {only_b}")
