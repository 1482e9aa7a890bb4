"""Hand-checked answers for window features and classification metrics."""

import pytest
from pyspark.sql import functions as F

from actspark.operators import features as FE
from actspark.operators import metrics as M

WINDOWS = {
    "a": [1, 2, 4, 8],
    "b": [1, 0, -1, 0, 1, 0, -1, 0],
    "c": [1, -1, 1, -1],
    "d": [2, 2, 2, 2],
    "e": [1, 2, 3],
}
# mean, std, min, max, median, energy, crossings, iqr, spectral energy, dominant bin
EXPECTED = {
    "a": (3.75, 2.680951, 1, 8, 3, 85, 0, 3.25, 295, 1),
    "b": (0, 0.707107, -1, 1, 0, 4, 7, 0.5, 16, 2),
    "c": (0, 1, -1, 1, 0, 4, 3, 2, 16, 2),
    "d": (2, 0, 2, 2, 2, 16, 0, 0, 64, 1),
    "e": (2, 0.816497, 1, 3, 2, 14, 0, 1, 39, 1),
}


@pytest.fixture(scope="module")
def windows(spark):
    rows = [(k, [float(v) for v in a]) for k, a in WINDOWS.items()]
    df = spark.createDataFrame(rows, "subject string, a array<double>")
    return df.select("subject", F.col("a").alias("accx"), F.col("a").alias("accy"), F.col("a").alias("accz"))


def test_statistics_and_spectrum(windows):
    stats = {r["subject"]: r for r in FE.statistical_features(windows, ["subject"]).where("channel = 'y'").collect()}
    spec = {r["subject"]: r for r in FE.fft_features(windows, ["subject"]).where("channel = 'z'").collect()}
    for k, exp in EXPECTED.items():
        s, p = stats[k], spec[k]
        got = (s["mean"], s["std"], s["min"], s["max"], s["median"], s["energy"], s["crossings"], s["iqr"],
               p["spectral_energy"], p["dominant_bin"])
        assert got == pytest.approx(exp, abs=1e-6), k


def test_feature_vector_layout(windows):
    row = FE.with_features(windows, "all").where("subject = 'a'").first()
    f = row["features"]
    assert len(f) == 30
    assert f[0:8] == pytest.approx([3.75, 2.680951, 1, 8, 3, 85, 0, 3.25], abs=1e-6)
    assert f[24:30] == pytest.approx([295, 1, 295, 1, 295, 1])
    assert len(FE.with_features(windows, "statistical").first()["features"]) == 24
    assert len(FE.with_features(windows, "spectral").first()["features"]) == 6


def test_closed_form_energy_equals_transform(spark):
    import numpy as np

    from actspark.functions.spectrum import spectral_energy_closed_form, spectral_summary

    rng = np.random.default_rng(0)
    rows = [(i, [float(v) for v in rng.normal(size=n)]) for i, n in enumerate([2, 3, 50, 51, 500])]
    df = spark.createDataFrame(rows, "id int, a array<double>")
    out = df.select(spectral_energy_closed_form(F.col("a")).alias("c"), spectral_summary(F.col("a")).alias("s")).collect()
    for r in out:
        assert r["c"] == pytest.approx(r["s"]["spectral_energy"], rel=1e-12)


def test_flatten_is_time_major(windows):
    f = FE.flatten_window(windows).where("subject = 'e'").first()["features"]
    assert f == [1.0, 1.0, 1.0, 2.0, 2.0, 2.0, 3.0, 3.0, 3.0]


def pairs(spark, labels, preds):
    return spark.createDataFrame(
        [(1, i, a, b) for i, (a, b) in enumerate(zip(labels, preds))], "run_id int, id int, label int, prediction int"
    )


def by_class(df, col):
    return {r["class"]: r[col] for r in df.collect()}


def test_class_that_is_never_predicted(spark):
    """Every miss lands in class 5, so 4 keeps its precision, 5 its recall and 6 nothing."""
    p = pairs(spark, [4, 4, 4, 5, 5, 6], [4, 4, 5, 5, 5, 5])
    cells = {(r["label"], r["prediction"]): r["n"] for r in M.confusion_matrix(p).collect()}
    assert [[cells[(a, b)] for b in (4, 5, 6)] for a in (4, 5, 6)] == [[2, 1, 0], [0, 2, 0], [0, 1, 0]]
    s = M.per_class_scores(p)
    assert by_class(s, "precision") == pytest.approx({4: 1.0, 5: 1 / 2, 6: 0.0})
    assert by_class(s, "recall") == pytest.approx({4: 2 / 3, 5: 1.0, 6: 0.0})
    macro, weighted = (M.averaged_scores(p, avg).first() for avg in ("macro", "weighted"))
    assert (macro["precision"], macro["recall"], macro["f1"]) == pytest.approx((1 / 2, 5 / 9, 22 / 45))
    assert (weighted["precision"], weighted["recall"], weighted["f1"]) == pytest.approx((2 / 3, 2 / 3, 28 / 45))


def test_skewed_pairs(spark):
    p = pairs(spark, [1, 1, 1, 2], [1, 2, 3, 2])
    cells = {(r["label"], r["prediction"]): r["n"] for r in M.confusion_matrix(p).collect()}
    assert [[cells[(a, b)] for b in (1, 2, 3)] for a in (1, 2, 3)] == [[1, 1, 1], [0, 1, 0], [0, 0, 0]]
    s = M.per_class_scores(p)
    assert by_class(s, "precision") == pytest.approx({1: 1.0, 2: 0.5, 3: 0.0})
    assert by_class(s, "recall") == pytest.approx({1: 1 / 3, 2: 1.0, 3: 0.0})
    assert by_class(s, "f1") == pytest.approx({1: 0.5, 2: 2 / 3, 3: 0.0})
    macro = M.averaged_scores(p, "macro").first()
    weighted = M.averaged_scores(p, "weighted").first()
    assert (macro["precision"], macro["recall"], macro["f1"]) == pytest.approx((1 / 2, 4 / 9, 7 / 18))
    assert (weighted["precision"], weighted["recall"], weighted["f1"]) == pytest.approx((7 / 8, 1 / 2, 13 / 24))
    assert M.accuracy(p).first()["accuracy"] == 0.5


def test_report_rows_and_names(spark):
    p = pairs(spark, [1, 1, 1, 2], [1, 2, 3, 2])
    names3 = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "label int, name string")
    rep = {r["position"]: r for r in M.classification_report(p, names3).collect()}
    assert [rep[i]["name"] for i in range(1, 7)] == ["a", "b", "c", "accuracy", "macro avg", "weighted avg"]
    assert rep[4]["f1"] == 0.5 and rep[4]["precision"] is None and rep[4]["support"] == 4
    assert rep[6]["recall"] == pytest.approx(0.5)
    names2 = spark.createDataFrame([(1, "a"), (2, "b")], "label int, name string")
    rep2 = {r["position"]: r["name"] for r in M.classification_report(p, names2).collect()}
    assert [rep2[i] for i in (1, 2, 3)] == ["1", "2", "3"]


def test_weighted_recall_equals_accuracy(spark):
    import random

    rnd = random.Random(3)
    labels = [rnd.randint(1, 5) for _ in range(300)]
    preds = [x if rnd.random() < 0.5 else rnd.randint(0, 6) for x in labels]
    p = pairs(spark, labels, preds)
    assert M.averaged_scores(p, "weighted").first()["recall"] == pytest.approx(M.accuracy(p).first()["accuracy"])


def test_metric_errors_and_empty_input(spark):
    p = pairs(spark, [1], [1])
    with pytest.raises(ValueError):
        M.averaged_scores(p, "micro")
    empty = p.limit(0)
    assert M.accuracy(empty).count() == 0
    assert M.confusion_matrix(empty).count() == 0
    assert M.classification_report(empty).count() == 0
