"""Broken readings are filled along a bout as a plain interpolation fills them."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from support import activity_codes, built_samples, save

from actspark.operators.windows import filled_windows_of_bouts
from actspark.plans import sessions


def test_filled_readings(spark):
    """Made-up recordings: gaps inside and at both ends, two bouts, and one channel without a sound reading."""
    draw = np.random.default_rng(8)
    n, broken = 40, [None, float("nan"), float("inf")]
    want, rows = {}, []
    for subject in (1, 2):
        for bout in (1, 2):
            values = draw.normal(size=(3, n))
            bad = draw.random((3, n)) < 0.4
            bad[:, [0, 1, n - 1]] = True
            if (subject, bout) == (2, 2):
                bad[1] = True
            else:
                at = np.arange(n)
                full = np.array([np.interp(at, at[~b], v[~b]) for v, b in zip(values, bad)])
                for w in range(3):
                    cut = slice(5 + 10 * w, 15 + 10 * w)
                    want[subject, bout, w] = (full[:, cut], bad[:, cut].sum())
            for i in range(n):
                readings = [broken[i % 3] if b[i] else float(v[i]) for v, b in zip(values, bad)]
                number = (subject * 2 + bout) * 100 + i
                rows.append((number, "New", "no such activity", subject, i, bout * 1000 + i, *readings))
    names = "sample_id long, split string, activity string, subject long, row_no long, s long, accx double, accy double, accz double"
    samples = spark.createDataFrame(rows, names).withColumn("recorded_at", F.timestamp_seconds("s"))
    got = filled_windows_of_bouts(samples.unionByName(samples).orderBy(F.rand(1)), 10, 5).collect()
    assert {(r["subject"], r["bout_no"], r["window_no"]) for r in got} == want.keys()
    for r in got:
        readings, n_filled = want[r["subject"], r["bout_no"], r["window_no"]]
        assert r["n_filled"] == n_filled
        assert np.allclose([r["accx"], r["accy"], r["accz"]], readings)


def test_no_sample_looks_through_the_rest_of_its_bout(spark, capsys):
    """A frame open towards the end is summed up anew for every row, which takes hours on a long recording."""
    n = 50_000
    number = F.col("id")
    sound = F.when(number % 1000 == 0, number.cast("double"))  # made up: one sound reading in a thousand, on a line
    samples = spark.range(n).select(
        number.alias("sample_id"), F.lit("New").alias("split"), F.lit("any").alias("activity"), F.lit(1).cast("long").alias("subject"),
        number.alias("row_no"), F.timestamp_millis(number * 20).alias("recorded_at"), *[sound.alias(c) for c in ("accx", "accy", "accz")],
    )
    found = filled_windows_of_bouts(samples)
    found.explain()
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()
    rows = found.select("window_no", "accx").collect()
    assert len(rows) == (n - 100) // 500
    for r in rows:
        first = 100 + 500 * r["window_no"]
        assert np.allclose(r["accx"], np.minimum(np.arange(first, first + 500), n - 1000))


def test_scoring_again_gives_the_same_rows(spark, tmp_path):
    """The built recordings without their pause, so that each is one bout with a full window."""
    folder, samples = str(tmp_path), built_samples()
    save(samples, f"{folder}/session_samples.parquet")
    save(activity_codes(), f"{folder}/activity_codes.parquet")
    samples["recorded_at"] = pd.Timestamp("2024-01-01") + pd.to_timedelta(samples.row_no * 10, unit="ms")
    save(samples, f"{folder}/samples.parquet")
    first = sorted(sessions.score_new_recordings(spark, folder).collect(), key=str)
    again = sorted(sessions.score_new_recordings(spark, folder).collect(), key=str)
    assert first == again and first
    sizes = samples.drop_duplicates("sample_id").groupby(["activity", "subject"]).size()
    assert {(r["activity"], r["subject"]) for r in first} == set(sizes.index[sizes >= 600])
    assert sum(r["n_filled"] for r in first) == 1 and all(r["prediction"] is not None for r in first)
