"""Saved trees as expressions, and live recognition against batch windows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import activity_codes

from actspark.operators import tree as TR
from actspark.operators.features import with_features
from actspark.plans import models
from actspark.streaming import recognition

KEYS = ["split", "activity", "subject", "started_at"]


def test_compiled_tree_matches_joins(spark):
    draw = np.random.default_rng(2)
    rows = [(i, int(draw.integers(1, 4)), draw.normal(size=3).round(1).tolist()) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, label int, features array<double>")
    fitted = TR.fit_trees(df, TR.TreeParams("gini", 6))
    odd = spark.createDataFrame([(-1, None, [None, float("nan"), 0.0])], df.schema)
    compiled = TR.predict_tree(df.union(odd), fitted.nodes, 3).select("id", "prediction").collect()
    joined = TR.route(df.union(odd).withColumn("tree_id", F.lit(0)), fitted.nodes).select("id", "prediction").collect()
    assert sorted(compiled) == sorted(joined)
    with pytest.raises(RuntimeError):
        TR.compiled_tree([])


def test_saved_tree_is_not_fitted_again(spark, built_dir, monkeypatch):
    models.tree_fit(spark, built_dir)
    monkeypatch.setattr(TR, "fit_trees", None)
    assert models.tree_predict(spark, built_dir).count() > 0
    assert models.tree_shape(spark, built_dir).first()["n_leaves"] > 1


def test_open_bout_in_any_pieces():
    draw = np.random.default_rng(4)
    recorded = np.cumsum(np.where(draw.random(900) < 0.02, 60, 1))
    readings = draw.normal(size=(900, 3))
    readings[300, 1] = np.nan
    whole = recognition.OpenBout().add(recorded, readings, 10, 4, 5)
    assert 50 < len(whole) < 90
    for pieces in (2, 37, 900):
        bout, found = recognition.OpenBout(), []
        for part in np.array_split(np.arange(900), pieces):
            found += bout.add(recorded[part], readings[part], 10, 4, 5)
        assert [s for s, _ in found] == [s for s, _ in whole]
        assert all(np.array_equal(a, b) for (_, a), (_, b) in zip(found, whole, strict=True))
