"""Idempotent merges, resumable loads, series writes, sketches and streaming jobs."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from support import activity_codes, assert_same, built_samples, duck, save
from actspark.plans import ingest
from actspark.plans.reference_sql import load
from actspark.sources import samples as SM
from actspark.sources.tables import SAMPLES_SCHEMA, Tables


def test_merge_is_idempotent(spark, built_dir, tmp_path):
    t = Tables(spark, built_dir)
    target, rejects = str(tmp_path / "target"), str(tmp_path / "rejects")
    SM.merge_samples(spark, t.samples(), t.activity_codes(), target, rejects)
    first = sorted(map(tuple, SM.read_merged(spark, target).collect()))
    SM.merge_samples(spark, t.samples(), t.activity_codes(), target, rejects)
    SM.merge_samples(spark, t.samples().sample(fraction=0.3, seed=1), t.activity_codes(), target, rejects)
    assert sorted(map(tuple, SM.read_merged(spark, target).collect())) == first
    assert_same(SM.read_merged(spark, target), duck(load("merged_samples"), built_dir))
    rejected = spark.read.parquet(rejects)
    assert {r["activity"] for r in rejected.select("activity").distinct().collect()} == {"RUNNING"}
    assert rejected.count() == rejected.select("sample_id").distinct().count()


def test_resume_after_stops_equals_one_merge(spark, built_dir, tmp_path):
    t = Tables(spark, built_dir)
    paths = [str(tmp_path / p) for p in ("target", "rejects", "progress")]
    assert SM.resume_sample_load(spark, t.samples(), t.activity_codes(), *paths, n_batches=5, stop_after=2) == 2
    assert SM.resume_sample_load(spark, t.samples(), t.activity_codes(), *paths, n_batches=5, stop_after=1) == 1
    assert SM.resume_sample_load(spark, t.samples(), t.activity_codes(), *paths, n_batches=5) == 2
    assert SM.resume_sample_load(spark, t.samples(), t.activity_codes(), *paths, n_batches=5) == 0
    assert_same(SM.read_merged(spark, paths[0]), duck(load("merged_samples"), built_dir))


def test_load_reads_each_batch_once(spark, built_dir, tmp_path):
    """Made-up rows with repeats, a null and an unknown activity, a null arrival time and a range without arrivals."""
    start = dt.datetime(2026, 3, 1)
    names = ["WALKING", "RUNNING", None, "SITTING"]
    rows = [
        (i, "Train", names[i % 4], 1, i, start, start + dt.timedelta(minutes=i + 100 * (i >= 20)), None if i == 7 else 0.5, 0.0, 1.0)
        for i in range(40)
    ]
    rows += [*rows[3:9], (90, "Train", "WALKING", 1, 90, start, None, 0.0, 0.0, 0.0)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    fields = [T.StructField(f.name, f.dataType) for f in SAMPLES_SCHEMA]
    samples = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), T.StructType(fields))
    paths = [str(tmp_path / name) for name in ("target", "rejects", "progress")]
    assert SM.resume_sample_load(spark, samples, Tables(spark, built_dir).activity_codes(), *paths, n_batches=4) == 4
    assert read.value == (1 + 4) * len(rows)  # once for the arrival times, then once a batch
    assert sorted(r["sample_id"] for r in SM.read_merged(spark, paths[0]).collect()) == [i for i in range(40) if i % 4 in (0, 3)]
    assert sorted(r["sample_id"] for r in spark.read.parquet(paths[1]).collect()) == [i for i in range(40) if i % 4 in (1, 2)]


def test_merged_files_can_be_skipped_by_arrival(spark, built_dir, tmp_path):
    """Without a range of ``loaded_at`` in its files, each batch would read all rows merged before it."""
    t = Tables(spark, built_dir)
    target, rejects = str(tmp_path / "target"), str(tmp_path / "rejects")
    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    t.samples().dropDuplicates(["sample_id"]).limit(100).write.parquet(target)  # files with Spark's usual timestamps stay readable beside the new ones
    held = SM.read_merged(spark, target).select("sample_id", "loaded_at").collect()
    SM.merge_samples(spark, t.samples(), t.activity_codes(), target, rejects)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == before
    merged = SM.read_merged(spark, target)
    assert set(held) <= set(merged.select("sample_id", "loaded_at").collect())
    assert merged.count() == merged.select("sample_id").distinct().count()
    kinds = set()
    for path in [*(tmp_path / "target").glob("*.parquet"), *(tmp_path / "rejects").glob("*.parquet")]:
        file = pq.ParquetFile(path)
        column = file.schema_arrow.names.index("loaded_at")
        kinds |= {(path.parent.name, file.metadata.row_group(i).column(column).statistics.has_min_max) for i in range(file.num_row_groups)}
    assert {("target", True), ("rejects", True)} <= kinds


def _arrivals(spark, root):
    """Built samples as arrival files in loaded_at order, plus a punctuation row
    (made up for the test) a day after the data that flushes event-time state."""
    pdf = built_samples()
    data, flush = os.path.join(root, "landing", "data"), os.path.join(root, "landing", "flush")
    os.makedirs(data)
    os.makedirs(flush)
    edges = np.linspace(0, len(pdf), 5).astype(int)
    ordered = pdf.sort_values("loaded_at").reset_index(drop=True)
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        save(ordered.iloc[a:b], os.path.join(data, f"part-{i:03d}.parquet"))
        stamp = 1_700_000_000 + i
        os.utime(os.path.join(data, f"part-{i:03d}.parquet"), (stamp, stamp))
    later = pdf.recorded_at.max() + pd.Timedelta(days=2)
    punct = pd.DataFrame(
        {"sample_id": [-1], "split": ["~"], "activity": ["~"], "subject": [-1], "row_no": [-1],
         "recorded_at": [later], "loaded_at": [later], "accx": [None], "accy": [None], "accz": [None]}
    ).astype({"accx": float, "accy": float, "accz": float})
    save(punct, os.path.join(flush, "part-999.parquet"))
    os.utime(os.path.join(flush, "part-999.parquet"), (1_800_000_000, 1_800_000_000))
    return data, os.path.join(root, "landing", "*")


def _stream(spark, path):
    return spark.readStream.schema(SAMPLES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    return root, *_arrivals(spark, root)


def test_load_resumes_with_rows_that_arrived_meanwhile(spark, built_dir, tmp_path):
    samples, codes = Tables(spark, built_dir).samples(), Tables(spark, built_dir).activity_codes()
    middle = samples.selectExpr("timestamp_micros(cast(percentile(unix_micros(loaded_at), 0.5) AS bigint)) AS t").first()["t"]
    paths = [str(tmp_path / name) for name in ("target", "rejects", "progress")]
    os.makedirs(paths[2] + "/_temporary")  # as left by a stop during the first progress write
    early = samples.where(F.col("loaded_at") <= F.lit(middle))
    SM.resume_sample_load(spark, early, codes, *paths, n_batches=3, stop_after=2)
    SM.resume_sample_load(spark, early, codes, *paths, n_batches=3)
    SM.resume_sample_load(spark, samples, codes, *paths, n_batches=3)
    assert_same(SM.read_merged(spark, paths[0]), duck(load("merged_samples"), built_dir))
