"""Windows per bout and per raw-frame series against plain Python, and small numeric jobs against NumPy."""

import numpy as np
import pandas as pd
import pytest
from support import ACTIVITIES, _series, activity_codes, built_samples, save

from actspark import CHANNELS, SERIES_KEYS
from actspark.operators import scaling
from actspark.operators.windows import windows_of_bouts, windows_of_frames, windowed_dataset
from actspark.plans import sessions, windows
from actspark.sources.tables import Tables


def _plain_bout_windows(pdf, size, offset):
    found = {}
    pdf = pdf[pdf.activity.isin(activity_codes().name)].drop_duplicates("sample_id")
    for key, rows in pdf.groupby(SERIES_KEYS):
        rows = rows.sort_values(["recorded_at", "row_no", "sample_id"])
        bouts = (rows.recorded_at.diff() > pd.Timedelta(seconds=10)).cumsum() + 1
        for bout, part in rows.groupby(bouts):
            for k in range((len(part) - offset) // size if len(part) > offset else 0):
                window = part.iloc[offset + k * size : offset + (k + 1) * size]
                if np.isfinite(window[CHANNELS].to_numpy(float)).all():
                    found[(*key, bout, k)] = window.accx.tolist()
    return found


def test_bout_windows(spark, built_dir):
    t = Tables(spark, built_dir)
    got = windows_of_bouts(t.session_samples(), t.activity_codes(), 60, 20).collect()
    want = _plain_bout_windows(built_samples(), 60, 20)
    assert len(want) > 100
    assert {(*(r[k] for k in SERIES_KEYS), r["bout_no"], r["window_no"]): r["accx"] for r in got} == want


def test_frame_windows(spark):
    series = spark.range(1610).selectExpr(
        "'Train' AS split", "'SITTING' AS activity", "1L AS subject", "id AS t", "double(id) AS accx", "0D AS accy", "1D AS accz"
    )
    got = {r["window_no"]: r for r in windows_of_frames(series, spark.createDataFrame(activity_codes())).collect()}
    assert set(got) == {0, 1, 2} and all(r["label"] == 4 for r in got.values())
    assert got[1]["accx"] == [float(x) for x in range(600, 1100)]


def test_projection_matches_numpy(spark, built_dir):
    t = Tables(spark, built_dir)
    rows = windowed_dataset(t.samples(), t.activity_codes()).toPandas()
    means = np.array([[np.mean(r[c]) for c in CHANNELS] for _, r in rows.iterrows()])
    centred = means - means.mean(0)
    axes = np.linalg.eigh(np.cov(centred.T))[1][:, ::-1][:, :2]
    want = dict(zip(rows[SERIES_KEYS].itertuples(index=False, name=None), np.abs(centred @ axes), strict=True))
    got = scaling.pca_projection(windowed_dataset(t.samples(), t.activity_codes())).collect()
    assert len(got) == len(want)
    for r in got:
        assert np.allclose(np.abs([r["pc1"], r["pc2"]]), want[tuple(r[k] for k in SERIES_KEYS)], atol=1e-6)


def test_noisy_replicates_stay_near_their_exemplar(spark, built_dir):
    exemplar = windows.class_exemplars(spark, built_dir).toPandas().groupby("activity")[CHANNELS].mean()
    got = windows.noisy_replicate_means(spark, built_dir).toPandas()
    assert (got.groupby("activity").replica.nunique() == 50).all() and len(got)
    for activity, rows in got.groupby("activity"):
        means = rows[["mean_x", "mean_y", "mean_z"]].to_numpy()
        spread = 0.05 / np.sqrt(500)
        assert np.abs(means - exemplar.loc[activity].to_numpy()).max() < 6 * spread
        assert means.std(0).min() > spread / 3


@pytest.fixture(scope="module")
def session_dir(tmp_path_factory):
    """Made-up sessions of three activities, each with two bouts long enough for two windows."""
    rng, parts = np.random.default_rng(9), []
    for number in range(18):
        label = (1, 2, 4)[number % 3]
        split = "Test" if number >= 12 else "Train"
        parts.append(_series(rng, 1 + 2500 * number, split, ACTIVITIES[label - 1], 50 + number // 3, label, 2400, 7200.0 * number))
    path = str(tmp_path_factory.mktemp("sessions"))
    save(pd.concat(parts), f"{path}/session_samples.parquet")
    save(activity_codes(), f"{path}/activity_codes.parquet")
    return path


def test_subjects_are_held_out_whole(spark, session_dir):
    folds = sessions.cross_subject_validation(spark, session_dir).toPandas().sort_values("fold")
    assert list(folds.fold) == [1, 2, 3, 4, 5] and list(folds.n_subjects) == [2, 1, 1, 1, 1]
    assert folds.n_test.sum() == 18 * 4 and (folds.n_train + folds.n_test == 18 * 4).all()
    assert folds.accuracy.mean() > 0.6 and folds.macro_f1.between(0, 1).all()


def test_diary_covers_all_test_windows(spark, session_dir):
    diary = sessions.activity_diary(spark, session_dir).toPandas()
    assert diary.n_windows.sum() == 6 * 4
    assert (diary.started_at < diary.ended_at).all()
    assert diary.activity.eq(diary.label.map(dict(activity_codes().itertuples(index=False, name=None)))).all()
    again = sessions.activity_diary(spark, session_dir).toPandas()
    order = ["subject", "started_at"]
    assert diary.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
