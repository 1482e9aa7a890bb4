"""Seeded orderings and splits, and augmentation laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from actspark import CHANNELS, SERIES_KEYS
from actspark.functions.warp import coefficient_map, spline_matrix
from actspark.operators import augment as AUG
from actspark.operators.sampling import SplitError, class_quotas, shuffle_rows, stratified_split
from actspark.plans import windows


def keyed_rows(spark, labels):
    return spark.createDataFrame(
        [("Train", f"A{lab}", i, lab) for i, lab in enumerate(labels)], "split string, activity string, subject long, label int"
    )


def quotas_of(spark, sizes, test_size=0.3):
    counts = spark.createDataFrame(list(sizes.items()), "label int, n long")
    return {r["label"]: r["quota"] for r in class_quotas(counts, test_size).collect()}


def test_class_quotas(spark):
    assert quotas_of(spark, {1: 8, 2: 5, 3: 2}) == {1: 6, 2: 3, 3: 1}
    assert quotas_of(spark, {1: 5, 2: 3, 3: 2}) == {1: 4, 2: 2, 3: 1}
    assert quotas_of(spark, {1: 4, 2: 4, 3: 4, 4: 4}) == {1: 3, 2: 3, 3: 3, 4: 2}
    for sizes, test_size in (({1: 1, 2: 5}, 0.3), ({1: 2, 2: 2, 3: 2}, 0.1), ({1: 5, 2: 5}, 1.0), ({}, 0.3)):
        with pytest.raises(SplitError):
            quotas_of(spark, sizes, test_size)


def test_stratified_split_exact_and_stable(spark):
    labels = [1] * 37 + [2] * 21 + [3] * 9 + [4] * 2
    rows = keyed_rows(spark, labels)
    out = stratified_split(rows, 0.3, 42).toPandas()
    quotas = quotas_of(spark, {1: 37, 2: 21, 3: 9, 4: 2})
    assert (out.role == "test").sum() == math.ceil(0.3 * len(labels))
    for lab, q in quotas.items():
        assert ((out.label == lab) & (out.role == "train")).sum() == q
    again = stratified_split(rows.repartition(7), 0.3, 42).toPandas()
    key = lambda df: sorted(zip(df.subject, df.role))
    assert key(out) == key(again)
    other = stratified_split(rows, 0.3, 43).toPandas()
    assert key(out) != key(other)


def test_shuffle_is_a_seeded_permutation(spark):
    rows = keyed_rows(spark, [1, 2, 3] * 40)
    a = shuffle_rows(rows, 42).toPandas()
    assert sorted(a.position) == list(range(1, 121))
    b = shuffle_rows(rows.repartition(9), 42).toPandas()
    assert sorted(zip(a.subject, a.position)) == sorted(zip(b.subject, b.position))
    assert list(a.sort_values("subject").position) != list(range(1, 121))


@pytest.fixture(scope="module")
def wins(spark, built_dir):
    return windows.load_windows(spark, built_dir).cache()


def flat(df, col):
    return np.concatenate([np.asarray(r[col]) for r in df.orderBy(*SERIES_KEYS).collect()])


def test_jitter_moments_and_identity(wins):
    out = AUG.jitter(wins, 0.05, 1)
    d = np.concatenate([flat(out, c) - flat(wins, c) for c in CHANNELS])
    assert abs(d.mean()) < 0.002 and abs(d.std() - 0.05) < 0.05 * 0.02 and np.abs(d).max() < 6 * 0.05
    same = AUG.jitter(wins, 0.0, 1)
    assert np.array_equal(flat(same, "accx"), flat(wins, "accx"))
    assert np.array_equal(flat(out, "accy"), flat(AUG.jitter(wins.repartition(3), 0.05, 1), "accy"))


def test_gain_is_one_constant_per_channel(wins):
    out = AUG.scale_magnitude(wins, 0.1, 2).orderBy(*SERIES_KEYS).collect()
    base = wins.orderBy(*SERIES_KEYS).collect()
    gains = []
    for o, b in zip(out, base):
        for c in CHANNELS:
            ratio = np.asarray(o[c]) / np.asarray(b[c])
            assert np.allclose(ratio, ratio[0]) and ratio[0] >= 0.01
            gains.append(ratio[0])
    assert abs(np.mean(gains) - 1) < 0.05


def test_gain_floor(spark):
    df = spark.createDataFrame([("Train", "A", i, 1, [1.0], [1.0], [1.0]) for i in range(200)],
                               "split string, activity string, subject long, label int, accx array<double>, accy array<double>, accz array<double>")
    g = [r["accx"][0] for r in AUG.scale_magnitude(df, 5.0, 1).collect()]
    assert min(g) == pytest.approx(0.01)


def test_spline_basis_reproduces_cubics():
    B = spline_matrix(50, 4)
    knots = np.linspace(0, 1, 6)
    grid = np.linspace(0, 1, 50)
    for coef in ([1, 0, 0, 0], [0, 1, 0, 0], [0.3, -1, 2, 0.5]):
        poly = lambda x: coef[0] + coef[1] * x + coef[2] * x**2 + coef[3] * x**3
        assert np.allclose(B @ poly(knots), poly(grid), atol=1e-12)


def test_path_from_coefficients_equals_spline_matrix(spark):
    values = np.array([0.0, 0.31, 0.35, 0.72, 0.69, 1.0])
    coefficients = coefficient_map(4) @ values
    expected = np.clip(spline_matrix(500, 4) @ values * 499, 0, 499)
    col = F.array(*[F.lit(float(c)) for c in coefficients])
    got = spark.range(1).select(AUG.warp_positions(col, 500, 4).alias("p")).first()["p"]
    assert np.allclose(got, expected, atol=1e-9)


def test_time_warp_stays_in_range_and_shares_path(spark, wins):
    same = wins.withColumns({"accy": F.col("accx"), "accz": F.col("accx")})
    out = AUG.time_warp(same, 0.2, 5, window_size=500).collect()
    src = {tuple(r[k] for k in SERIES_KEYS): r for r in same.collect()}
    for r in out:
        x = np.asarray(src[tuple(r[k] for k in SERIES_KEYS)]["accx"])
        w = np.asarray(r["accx"])
        assert len(w) == 500 and w.min() >= x.min() - 1e-12 and w.max() <= x.max() + 1e-12
        assert r["accx"] == r["accy"] == r["accz"]
    ramp = spark.createDataFrame([("T", "A", 1, 1, [float(i) for i in range(500)])] ,
                                 "split string, activity string, subject long, label int, accx array<double>")
    ramp = ramp.withColumns({"accy": F.col("accx"), "accz": F.col("accx")})
    still = AUG.time_warp(ramp, 0.0, 5, window_size=500).first()["accx"]
    assert np.allclose(still, np.arange(500), atol=1e-9)


def test_augment_dataset_laws(wins):
    n = wins.count()
    out = AUG.augment_dataset(wins, 2, 0.05, 0.1, 0.2, 42, 500)
    assert out.count() == 3 * n
    recipes = {r["copy"]: r["recipe"] for r in out.select("copy", "recipe").distinct().collect()}
    assert recipes[0] == "none"
    for c in (1, 2):
        steps = recipes[c].split("+")
        assert 1 <= len(steps) <= 3 and len(set(steps)) == len(steps) and set(steps) <= set(AUG.TECHNIQUES)
    orig = out.where("copy = 0").drop("copy", "recipe")
    assert sorted(map(tuple, orig.collect())) == sorted(map(tuple, wins.collect()))
    labels = {(r["subject"], r["activity"], r["label"]) for r in out.collect()}
    assert len(labels) == n


def test_augmented_features_copy_zero_equals_features(spark, built_dir):
    aug = windows.augmented_features(spark, built_dir).where("copy = 0").drop("copy")
    base = windows.all_features(spark, built_dir).where("split = 'Train'")
    assert sorted(map(tuple, aug.collect())) == sorted(map(tuple, base.collect()))
