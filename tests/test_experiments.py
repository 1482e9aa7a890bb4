"""End-to-end jobs on the tables the tests build: pooled split, training runs,
feature-set and depth comparisons, checked against the laws they must keep."""

import math

import pandas as pd

from actspark.plans import experiments, windows
from actspark.plans.experiments import RunSettings


def _test_quotas(roles: pd.DataFrame) -> dict[int, int]:
    return roles[roles.role == "test"].groupby("label").size().to_dict()


def test_pooled_split_has_exact_quotas(spark, built_dir):
    roles = windows.load_and_split(spark, built_dir).toPandas()
    n = len(roles)
    assert n == windows.windowed_dataset(spark, built_dir).count()
    n_test = math.ceil(0.3 * n)
    assert (roles.role == "test").sum() == n_test
    n_train = n - n_test
    per_class = roles.groupby("label").size()
    train = roles[roles.role == "train"].groupby("label").size()
    floors = {c: (k * n_train) // n for c, k in per_class.items()}
    assert sum(floors.values()) <= n_train
    for c in per_class.index:
        assert train[c] - floors[c] in (0, 1)
    again = windows.load_and_split(spark, built_dir).toPandas()
    key = ["split", "activity", "subject"]
    assert roles.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_train_evaluate_report_laws(spark, built_dir):
    report = experiments.train_evaluate(spark, built_dir, run_id=11).toPandas().sort_values("position")
    roles = windows.load_and_split(spark, built_dir).toPandas()
    quotas = _test_quotas(roles)
    classes = report[report.position <= len(quotas)]
    assert list(classes.support) == [quotas[c] for c in sorted(quotas)]
    summary = report[report.position > len(quotas)]
    assert list(summary.name) == ["accuracy", "macro avg", "weighted avg"]
    n_test = sum(quotas.values())
    assert (summary.support == n_test).all()
    accuracy = summary[summary.name == "accuracy"].f1.iloc[0]
    assert accuracy > 1 / 6
    recall = classes.recall.fillna(0.0)
    weighted_recall = (recall * classes.support).sum() / classes.support.sum()
    assert abs(weighted_recall - accuracy) < 1e-9


def test_forest_run_with_augmentation(spark, built_dir):
    settings = RunSettings(model="forest", n_estimators=5, max_features=5, augment=True, n_copies=1)
    report = experiments.train_evaluate(spark, built_dir, settings, run_id=12).toPandas()
    accuracy = report[report.name == "accuracy"].f1.iloc[0]
    assert 0.0 <= accuracy <= 1.0


def test_feature_sets_share_test_windows(spark, built_dir):
    rows = {r["feature_set"]: r for r in experiments.compare_feature_sets(spark, built_dir).collect()}
    assert set(rows) == {"raw", "statistical"}
    assert rows["raw"]["n_test"] == rows["statistical"]["n_test"] > 0
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in rows.values())


def test_depth_sweep_laws(spark, built_dir):
    sweep = experiments.depth_sweep(spark, built_dir).toPandas()
    assert len(sweep) == 28
    assert (sweep.tree_depth <= sweep.max_depth).all()
    for _, g in sweep.groupby("feature_set"):
        leaves = g.sort_values("max_depth").n_leaves.tolist()
        assert leaves == sorted(leaves)
        assert g.accuracy.between(0.0, 1.0).all()


def test_compare_models_rows(spark, built_dir):
    rows = {r["model"]: r for r in experiments.compare_models(spark, built_dir).collect()}
    assert len(rows) == 2
    own = [r for r in rows.values() if r["depth"] is not None]
    library = [r for r in rows.values() if r["depth"] is None]
    assert len(own) == 1 and len(library) == 1
    assert own[0]["n_test"] == library[0]["n_test"] > 0
    assert 1 <= own[0]["depth"] <= 5 and own[0]["n_leaves"] >= 2


def test_results_table_laws(spark, built_dir):
    table = experiments.results_table(spark, built_dir, n_trees=5).toPandas().set_index("model")
    split = windows.load_windows(spark, built_dir, sessions=True).groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in split}
    assert (table.n_test == sizes["Test"]).all()
    assert table.n_train.to_dict() == {"tree": sizes["Train"], "tree_augmented": 3 * sizes["Train"], "forest": sizes["Train"]}
    assert table[["accuracy", "precision", "recall", "f1"]].stack().between(0, 1).all()
    assert table.accuracy["tree"] > 1 / 3
    confusion = spark.read.parquet(f"{experiments._runs_dir(spark, built_dir)}/results_table/confusion")
    assert {r["s"] for r in confusion.groupBy("model").agg({"n": "sum"}).toDF("model", "s").collect()} == {sizes["Test"]}


def test_configured_runs_and_their_rerun(spark, built_dir, monkeypatch):
    first = {r["run_id"]: r for r in experiments.train_from_configs(spark, built_dir).collect()}
    faults = {r["run_id"] for r in experiments.validate_run_configs(spark, built_dir).where("not valid").collect()}
    assert len(first) == 10 and faults == {k for k, r in first.items() if r["status"] == "rejected"}
    assert {k for k, r in first.items() if r["status"] == "ok"} == {1, 2}
    assert all(r["n_test"] > 0 and 1 / 6 < r["accuracy"] <= 1 for r in first.values() if r["status"] == "ok")
    monkeypatch.setattr(experiments, "run_training", None)  # a finished run must not be trained again
    assert {r["run_id"]: r for r in experiments.train_from_configs(spark, built_dir).collect()} == first


def test_windowed_dataset_writes_its_rejects(spark, built_dir):
    assert windows.windowed_dataset(spark, built_dir).count() == 20
    written = {r["subject"]: r for r in spark.read.parquet(windows.rejects_path(spark, built_dir)).collect()}
    assert (written[41]["reason"], written[41]["n_samples"]) == ("too_short", 599)
    assert (written[42]["reason"], written[42]["n_missing"]) == ("missing_reading", 1)
    assert set(written) == {41, 42}
