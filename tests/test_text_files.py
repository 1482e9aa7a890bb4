"""Text files read in many pieces: exact line numbers, raw frames and CSV series."""

import os

import numpy as np
import pandas as pd
import pytest
from support import activity_codes, built_lines, built_samples

from actspark.operators.windows import windowed_dataset
from actspark.plans import ingest
from actspark.sources.series_files import windows_of_files


@pytest.fixture(params=["128m", "9000"])
def pieces(spark, request):
    """Read files whole, then in pieces of 9000 bytes."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


def _rows(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_raw_frames_equal_delivered_lines(spark, pieces, built_dir, tmp_path):
    signal, meta = built_lines()
    signal, meta = (pd.DataFrame(t).drop_duplicates("line_id").sort_values(["line_no", "line_id"]) for t in (signal, meta))
    for (split, axis), lines in signal.groupby(["split", "axis"]):
        os.makedirs(tmp_path / split / "Inertial Signals", exist_ok=True)
        (tmp_path / split / "Inertial Signals" / f"{axis}_{split}.txt").write_text("\n".join(lines.text))
    for (split, file), lines in meta.groupby(["split", "file"]):
        (tmp_path / split / f"{file}_{split}.txt").write_text("\n".join(lines.text))
    keys = ["split", "activity", "subject", "t"]
    expected = _rows(ingest.combine_signals(spark, built_dir), keys)
    codes = spark.createDataFrame(activity_codes())
    found = _rows(ingest.combine_raw_files(spark, str(tmp_path), codes), keys)
    assert len(found) and found.equals(expected)


def test_series_files_bind_columns_by_header(spark, pieces, tmp_path):
    samples = built_samples()
    layouts = [["accx", "accy", "accz"], ["accz", "note", "accx", "accy"], [" accy ", "accz", "accx"]]
    lacking = ("Train", "WALKING", 11)
    for number, (key, rows) in enumerate(samples.groupby(["split", "activity", "subject"])):
        split, activity, subject = key
        rows = rows.drop_duplicates("sample_id").sort_values(["row_no", "sample_id"]).assign(note="a b")
        columns = ["accx", "accz"] if key == lacking else layouts[number % 3]
        os.makedirs(tmp_path / split / activity, exist_ok=True)
        values = [["" if v is None or v is pd.NA else str(v) for v in rows[c.strip()]] for c in columns]
        lines = [",".join(columns), *[",".join(line) for line in zip(*values, strict=True)]]
        (tmp_path / split / activity / f"Subject_{subject}.csv").write_text("\n".join(lines) + "\n")
    codes = spark.createDataFrame(activity_codes())
    found, skipped = windows_of_files(spark, str(tmp_path), codes)
    reasons = {(r.split, r.activity, r.subject): r.reason for r in skipped.collect()}
    assert reasons.pop(lacking) == "missing_channel"
    assert sorted(reasons.values()) == ["missing_reading", "too_short"]
    keys = ["split", "activity", "subject"]
    whole = _rows(windowed_dataset(spark.createDataFrame(samples), codes), keys)
    expected = whole[~whole[keys].apply(tuple, axis=1).isin([lacking])].reset_index(drop=True)
    found = _rows(found, keys)
    assert found[keys].equals(expected[keys])
    for c in ("accx", "accy", "accz"):
        assert np.array_equal(np.stack(found[c]), np.stack(expected[c]))


def test_headers_are_read_once(spark, tmp_path):
    """Skipped files come from the kept headers; files without lines or readings are in neither result."""
    files = {
        "WALKING/Subject_1": "",
        "WALKING/Subject_2": "accx,accy,accz\n",
        "WALKING/Subject_3": "\naccx,accz\n1,2\n",
        "WALKING/Subject_4": "accz,accy,accx\n1,2,3\n",
        "RUNNING/Subject_5": "accx,accz\n1,2\n",
    }
    for name, text in files.items():
        path = tmp_path / "Train" / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    found, skipped = windows_of_files(spark, str(tmp_path), spark.createDataFrame(activity_codes()))
    assert not skipped.inputFiles()
    assert found.isEmpty()
    assert sorted((r.subject, r.reason) for r in skipped.collect()) == [(3, "missing_channel"), (4, "too_short")]
