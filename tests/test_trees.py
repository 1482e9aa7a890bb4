"""Trees and forests: hand-checked cases, a brute-force reference grower, and laws."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from actspark import SERIES_KEYS
from actspark.operators import forest as FO
from actspark.operators import tree as TR
from actspark.operators.sampling import bootstrap_weights
from actspark.plans import models


def frame(spark, X, y):
    rows = [(i, [float(v) for v in x], int(lab)) for i, (x, lab) in enumerate(zip(X, y))]
    return spark.createDataFrame(rows, "id long, features array<double>, label int")


def nodes_by_id(fitted):
    return {r["node_id"]: r for r in fitted.nodes.collect()}


def test_hand_checked_trees(spark):
    for crit, gain in (("entropy", 1.0), ("gini", 0.5)):
        fitted = TR.fit_trees(frame(spark, [[1], [2], [3], [4]], [1, 1, 2, 2]), TR.TreeParams(crit))
        n = nodes_by_id(fitted)
        assert n[1]["threshold"] == 2.5 and n[1]["gain"] == pytest.approx(gain)
        shape = TR.tree_shape(fitted.nodes).first()
        assert (shape["depth"], shape["n_leaves"]) == (1, 2)
        pred = TR.predict_tree(frame(spark, [[2.5]], [0]), fitted.nodes, 1).first()["prediction"]
        assert pred == 1
    twice = TR.fit_trees(frame(spark, [[1, 1], [2, 2], [3, 3], [4, 4]], [1, 1, 2, 2]), TR.TreeParams())
    imp = {r["feature"]: r["importance"] for r in TR.tree_importances(twice.nodes, 2).collect()}
    assert imp == {0: 1.0, 1: 0.0}
    tie = nodes_by_id(TR.fit_trees(frame(spark, [[1], [2], [3]], [1, 2, 1]), TR.TreeParams()))
    assert tie[1]["threshold"] == 1.5
    xor = TR.fit_trees(frame(spark, [[0, 0], [0, 1], [1, 0], [1, 1]], [1, 2, 2, 1]), TR.TreeParams())
    assert [(r["is_leaf"], r["prediction"]) for r in xor.nodes.collect()] == [(True, 1)]
    assert {r["importance"] for r in TR.tree_importances(xor.nodes, 2).collect()} == {0.0}
    const = TR.fit_trees(frame(spark, [[5], [5]], [-3, 7]), TR.TreeParams())
    assert [r["prediction"] for r in const.nodes.collect()] == [-3]


def _impurity(counts, criterion):
    n = sum(counts)
    if n == 0:
        return 0.0
    ps = [c / n for c in counts if c > 0]
    return -sum(p * math.log2(p) for p in ps) if criterion == "entropy" else 1 - sum(p * p for p in ps)


def brute_tree(X, y, max_depth, min_split, criterion, tried=None):
    """Reference grower: every midpoint of every feature, rescanning the node each time.

    ``tried`` maps nodes to the features to look at; without it, all are.
    """
    labels = sorted(set(y))
    out = {}

    def grow(idx, node, depth):
        ys = [y[i] for i in idx]
        counts = [ys.count(c) for c in labels]
        pred = labels[max(range(len(labels)), key=lambda k: (counts[k], -labels[k]))]
        parent = _impurity(counts, criterion)
        best = None
        if depth < max_depth and len(idx) >= min_split and len(set(ys)) > 1:
            for f in sorted(tried[node]) if tried else range(len(X[0])):
                vals = sorted({X[i][f] for i in idx})
                for a, b in zip(vals, vals[1:]):
                    thr = (a + b) / 2
                    thr = a if thr >= b else thr
                    left = [i for i in idx if X[i][f] <= thr]
                    right = [i for i in idx if X[i][f] > thr]
                    lc = [[y[i] for i in left].count(c) for c in labels]
                    rc = [[y[i] for i in right].count(c) for c in labels]
                    n = len(idx)
                    gain = parent - len(left) / n * _impurity(lc, criterion) - len(right) / n * _impurity(rc, criterion)
                    key = (-round(gain, 12), f, thr)
                    if round(gain, 12) > 0 and (best is None or key < best[0]):
                        best = (key, f, thr, gain, left, right)
        if best is None:
            out[node] = (True, None, None, pred, len(idx))
            return
        _, f, thr, gain, left, right = best
        out[node] = (False, f, thr, pred, len(idx))
        grow(left, 2 * node, depth + 1)
        grow(right, 2 * node + 1, depth + 1)

    grow(list(range(len(y))), 1, 0)
    return out


@pytest.fixture(scope="module")
def random_set():
    rng = np.random.default_rng(11)
    X = np.round(rng.normal(size=(90, 4)), 1)
    y = (X[:, 0] > 0).astype(int) + (X[:, 1] + X[:, 2] > 0.3).astype(int) + 1
    flip = rng.random(90) < 0.15
    y[flip] = rng.integers(1, 4, flip.sum())
    return X.tolist(), [int(v) for v in y]


@pytest.mark.parametrize("criterion", ["entropy", "gini"])
def test_matches_brute_force(spark, random_set, criterion):
    X, y = random_set
    expected = brute_tree(X, y, 4, 2, criterion)
    got = {
        r["node_id"]: (r["is_leaf"], r["feature"], r["threshold"], r["prediction"], r["n_samples"])
        for r in TR.fit_trees(frame(spark, X, y), TR.TreeParams(criterion, 4)).nodes.collect()
    }
    assert got == expected


def test_quantile_ranges_give_the_same_tree(spark, random_set, monkeypatch):
    X, y = random_set
    plain = TR.fit_trees(frame(spark, X, y), TR.TreeParams("entropy", 3)).nodes.orderBy("node_id").collect()
    monkeypatch.setattr(TR, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(TR, "VALUE_RANGES", 4)
    ranged = TR.fit_trees(frame(spark, X, y), TR.TreeParams("entropy", 3)).nodes.orderBy("node_id").collect()
    assert [tuple(r) for r in plain] == [tuple(r) for r in ranged]
    scores_plain = TR.candidate_scores(frame(spark, X, y), [1, 2, 3])
    assert scores_plain.count() > 0


@pytest.mark.parametrize("tried", [None, 2])
def test_blocks_of_features_give_the_same_tree(spark, random_set, monkeypatch, tried):
    """Rows travel once per block of features; blocks of 3 and 1 cut the four features, or two drawn ones, apart."""
    X, y = random_set
    params = TR.TreeParams("entropy", 3, 2, tried)
    monkeypatch.setattr(TR, "BLOCK_FEATURES", 1 if tried else 3)
    blocks = TR.fit_trees(frame(spark, X, y), params).nodes.orderBy("node_id").collect()
    monkeypatch.setattr(TR, "MAX_WINDOW_ROWS", 0)
    ranged = TR.fit_trees(frame(spark, X, y), params).nodes.orderBy("node_id").collect()
    assert [tuple(r) for r in blocks] == [tuple(r) for r in ranged]


def test_truncation_equals_shallower_growth(spark, random_set):
    X, y = random_set
    deep = TR.fit_trees(frame(spark, X, y), TR.TreeParams("gini", 4)).nodes
    shallow = TR.fit_trees(frame(spark, X, y), TR.TreeParams("gini", 2)).nodes
    assert sorted(tuple(r) for r in TR.truncate(deep, 2).collect()) == sorted(tuple(r) for r in shallow.collect())


def test_null_and_nan_go_right(spark):
    fitted = TR.fit_trees(frame(spark, [[1], [2], [3], [4]], [1, 1, 2, 2]), TR.TreeParams())
    rows = spark.createDataFrame([(0, [float("nan")]), (1, [None]), (2, [1.0])], "id long, features array<double>")
    got = {r["id"]: r["prediction"] for r in TR.predict_tree(rows, fitted.nodes, 1).collect()}
    assert got == {0: 2, 1: 2, 2: 1}


def test_invalid_input(spark):
    good = frame(spark, [[1], [2]], [1, 2])
    with pytest.raises(ValueError):
        TR.fit_trees(good, TR.TreeParams("log_loss"))
    with pytest.raises(ValueError):
        TR.fit_trees(good.limit(0), TR.TreeParams())
    with pytest.raises(ValueError):
        TR.fit_trees(frame(spark, [[1], [2, 3]], [1, 2]), TR.TreeParams())
    with pytest.raises(ValueError):
        TR.fit_trees(frame(spark, [[1.0], [float("nan")]], [1, 2]), TR.TreeParams())
    empty_nodes = spark.createDataFrame([], TR.NODE_SCHEMA)
    with pytest.raises(RuntimeError):
        TR.predict_tree(good, empty_nodes, 1).collect()
    fitted = TR.fit_trees(good, TR.TreeParams())
    with pytest.raises(Exception):
        TR.predict_tree(frame(spark, [[1, 2]], [1]), fitted.nodes, 1).collect()


def keyed(spark, X, y):
    rows = [("Train", "A", i, [float(v) for v in x], int(lab)) for i, (x, lab) in enumerate(zip(X, y))]
    return spark.createDataFrame(rows, "split string, activity string, subject long, features array<double>, label int")


def test_one_tree_without_bagging_is_the_tree(spark, random_set):
    X, y = random_set
    single = TR.fit_trees(frame(spark, X, y), TR.TreeParams("entropy", 3)).nodes
    forest = FO.fit_forest(keyed(spark, X, y), SERIES_KEYS, 1, "entropy", 3, 2, None, False, 5).nodes
    assert sorted(tuple(r) for r in single.collect()) == sorted(tuple(r) for r in forest.collect())


def test_bootstrap_and_subsample_laws(spark, random_set):
    X, y = random_set
    rows = keyed(spark, X, y)
    w = bootstrap_weights(rows.select(*SERIES_KEYS), 7, 3, SERIES_KEYS)
    sums = {r["tree_id"]: r["s"] for r in w.groupBy("tree_id").agg(F.sum("weight").alias("s")).collect()}
    assert sums == {t: len(y) for t in range(7)}
    again = bootstrap_weights(rows.select(*SERIES_KEYS).repartition(5), 7, 3, SERIES_KEYS)
    assert sorted(map(tuple, w.collect())) == sorted(map(tuple, again.collect()))
    off = bootstrap_weights(rows.select(*SERIES_KEYS), 2, 3, SERIES_KEYS, bootstrap=False)
    assert off.count() == 2 * len(y) and {r["weight"] for r in off.collect()} == {1}
    fitted = FO.fit_forest(rows, SERIES_KEYS, 6, "entropy", 3, 2, "sqrt", True, 3)
    per_node = fitted.subsample.groupBy("tree_id", "node_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("feature").alias("d"), F.max("draw").alias("m")
    ).collect()
    assert per_node and all(r["n"] == r["d"] == r["m"] == 2 for r in per_node)
    roots = fitted.nodes.where("node_id = 1").collect()
    assert len(roots) == 6 and all(r["n_samples"] == len(y) for r in roots)
    imp = FO.forest_importances(fitted.nodes, 4).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    nodes = {(r["tree_id"], r["node_id"]): r["n_samples"] for r in fitted.nodes.collect()}
    for (t, n), size in nodes.items():
        if (t, 2 * n) in nodes:
            assert nodes[(t, 2 * n)] + nodes[(t, 2 * n + 1)] == size


def test_forest_matches_brute_force(spark, random_set):
    X, y = random_set
    rows = keyed(spark, X, y)
    fitted = FO.fit_forest(rows, SERIES_KEYS, 5, "entropy", 4, 2, "sqrt", True, 3)
    drawn = fitted.subsample.collect()
    weights = bootstrap_weights(rows.select(*SERIES_KEYS), 5, 3, SERIES_KEYS).collect()
    nodes = fitted.nodes.collect()
    for tree in range(5):
        picked = [r["subject"] for r in weights if r["tree_id"] == tree for _ in range(r["weight"])]
        tried = {r["node_id"]: {d["feature"] for d in drawn if (d["tree_id"], d["node_id"]) == (tree, r["node_id"])} for r in drawn}
        expected = brute_tree([X[i] for i in picked], [y[i] for i in picked], 4, 2, "entropy", tried)
        got = {r["node_id"]: (r["is_leaf"], r["feature"], r["threshold"], r["prediction"], r["n_samples"]) for r in nodes if r["tree_id"] == tree}
        assert got == expected


def test_rows_walk_down_large_trees_without_carrying_them(spark):
    def split(tree, node):
        return TR.Node(tree, node, (1, 1), node % 3, node * 7 % 11 / 11) if node < 2**11 else TR.Node(tree, node, (1, 0))

    def reached(tree, x, node=1):
        at = split(tree, node)
        return node if at.feature is None else reached(tree, x, 2 * node + (x[at.feature] > at.threshold))

    grown = {t: [split(t, n) for n in range(1, 2**12)] for t in (0, *range(2, 101))}
    rng = np.random.default_rng(1)
    points = rng.random((1000, 3)).tolist()
    drawn = [(t, t + 1) for t in grown]
    rows = spark.createDataFrame(
        [(1, x, drawn) for x in points], "label int, features array<double>, drawn_by array<struct<tree_id: int, weight: long>>"
    )
    began = time.monotonic()
    placed = TR._placed(rows, grown, 3).where("tree_id in (0, 100)").collect()
    assert time.monotonic() - began < 20  # copying the trees beside every row takes minutes
    got = {(r["tree_id"], tuple(r["features"])): (r["node_id"], r["weight"]) for r in placed}
    assert got == {(t, tuple(x)): (reached(t, x), t + 1) for t in (0, 100) for x in points}


def test_equal_features_give_way_to_the_first_drawn_by_position(spark, random_set):
    X, y = random_set
    fitted = FO.fit_forest(keyed(spark, [[x[0]] * 6 for x in X], y), SERIES_KEYS, 12, "entropy", 1, 2, 3, True, 3)
    first = {r["tree_id"]: r["f"] for r in fitted.subsample.groupBy("tree_id").agg(F.min("feature").alias("f")).collect()}
    roots = fitted.nodes.where("node_id = 1 and not is_leaf").collect()
    assert len(roots) == 12 and all(r["feature"] == first[r["tree_id"]] for r in roots)


def test_hard_vote_smallest_label_wins_ties(spark):
    leaves = spark.createDataFrame(
        [(t, 1, 0, True, None, None, p, 1, 0.0, 0.0) for t, p in enumerate([3, 3, 1, 1, 2])], TR.NODE_SCHEMA
    )
    rows = spark.createDataFrame([("s", "a", 1, [0.0])], "split string, activity string, subject long, features array<double>")
    r = FO.forest_votes(rows, leaves, 5, 1, SERIES_KEYS).first()
    assert (r["prediction"], r["votes"]) == (1, 2)


def test_models_score_held_out_windows(spark, built_dir):
    for job in (models.tree_predict, models.forest_predict, models.baseline_tree):
        pred = job(spark, built_dir).toPandas()
        assert len(pred) == 6
        assert (pred["label"] == pred["prediction"]).mean() > 1 / 3
    shape = models.tree_shape(spark, built_dir).first()
    assert 1 <= shape["depth"] <= 5 and shape["n_nodes"] == 2 * shape["n_leaves"] - 1
    imp = models.tree_importances(spark, built_dir).collect()
    assert len(imp) == 30 and sum(r["importance"] for r in imp) == pytest.approx(1.0)
