"""Statistics of whole recordings do not depend on how these are cut or narrowed down."""

import numpy as np
from pyspark.sql import functions as F
from support import assert_same, duck

from actspark.operators import recordings
from actspark.plans.reference_sql import load
from actspark.session import checkpoint
from actspark.sources.tables import Tables


def test_cuts_and_narrowing_change_nothing(spark, built_dir):
    samples = Tables(spark, built_dir).samples()
    got = recordings.series_statistics(samples.unionByName(samples), range_rows=37, most_sorted=20)
    assert_same(got, duck(load("series_statistics"), built_dir))


def test_channels_of_unlike_length(spark):
    """Made-up recording: many sound readings of x, few of y, none of z; each sample is delivered twice."""
    draw = np.random.default_rng(3).normal(size=200)
    rows = [
        (i, "Train", "WALKING", 1, i // 2, float(v), float(v) if i % 20 == 0 else None, [None, float("nan"), float("inf")][i % 3])
        for i, v in enumerate(draw)
    ]
    samples = spark.createDataFrame(rows * 2, "sample_id long, split string, activity string, subject long, row_no long, accx double, accy double, accz double")
    found = {r["channel"]: r for r in recordings.series_statistics(samples, range_rows=30, most_sorted=50).collect()}
    for channel, v in (("x", draw), ("y", draw[::20])):
        low, middle, high = np.percentile(v, [25, 50, 75])
        expected = [len(v), v.mean(), v.std(), middle, (v * v).sum(), (np.diff(np.sign(v)) != 0).sum(), high - low]
        assert np.allclose([found[channel][c] for c in ("n", "mean", "std", "median", "energy", "crossings", "iqr")], expected)
    assert found["z"]["n"] == 0 and found["z"]["median"] is None and found["z"]["crossings"] is None


def test_readings_are_sorted_once(spark, built_dir, capsys, monkeypatch):
    """Readings are put in order and freed of repeats by one sort, and joined to nothing by sorting."""
    kept = []
    monkeypatch.setattr(recordings, "checkpoint", lambda df: kept.append(df) or checkpoint(df))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = recordings.series_statistics(Tables(spark, built_dir).samples())
        kept[0].explain()
        assert capsys.readouterr().out.split("Initial Plan")[0].count("Sort [") == 1
        result.explain()
        assert capsys.readouterr().out.count("SortMergeJoin") == 1  # of the finished statistics
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_ranks_of_odd_groups(spark):
    """Made-up groups: spread over 600 powers of ten, nearly constant, and of two values."""
    draw = np.random.default_rng(5)
    groups = {
        "wide": 10 ** draw.uniform(-300, 300, 3000),
        "constant": np.where(np.arange(3000) < 2900, 1.5, draw.normal(size=3000)),
        "two": np.where(np.arange(3000) < 1500, -1.0, 1.0),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    values = spark.createDataFrame(rows, "g string, v double")
    wanted = [0, 1, 749, 1499, 1500, 2250, 2999]
    ranks = values.select("g").distinct().select("g", F.explode(F.lit(wanted).cast("array<long>")).alias("rank"))
    found = {(r["g"], r["rank"]): r["v"] for r in recordings.select_ranks(values, ranks, ["g"], 10).collect()}
    assert found == {(g, k): np.sort(values)[k] for g, values in groups.items() for k in wanted}
