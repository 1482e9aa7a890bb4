"""Links, counts and groups against all pairs."""

import numpy as np

from actspark.llm import embedding_links

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def _brute_force(rows, threshold):
    unit = {}
    for vec_id, vector, label, _ in rows:
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and np.any(vector):
            v = np.array(vector, np.float32).astype(float)
            unit[vec_id] = ((label, len(v)), v / np.linalg.norm(v))
    near = {i: {j for j in unit if j != i and unit[i][0] == unit[j][0] and unit[i][1] @ unit[j][1] >= threshold} for i in unit}
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for i, others in near.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    return {r[0]: (len(near.get(r[0], ())), group[r[0]]) for r in rows}


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 16)
    draw = np.random.default_rng(2)
    rows = []
    for _ in range(25):
        centre = draw.normal(size=32)
        for _ in range(12):
            rows.append((len(rows), (centre + draw.normal(size=32) * 0.15).tolist(), int(draw.integers(3)), "x"))
    for _ in range(10):
        centre = draw.normal(size=20)
        for _ in range(8):
            rows.append((len(rows), (centre + draw.normal(size=20) * 0.15).tolist(), int(draw.integers(3)), "short"))
    rows += [(1000 + i, rows[5][1], rows[5][2], None) for i in range(40)]
    rows += [(2000, None, 1, None), (2001, [0.0] * 32, 1, None), (2002, [float("nan")] * 32, 1, None)]
    rows += [(2003, rows[0][1], None, None), (2004, [None] * 32, 1, None), (2005, [], 1, None), (2006, [1.0, 2.0], 1, None)]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    want = _brute_force(rows, 0.93)
    assert len(got) == len(rows)
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in got)
    found, there = sum(r["n_links"] for r in got), sum(n for n, _ in want.values())
    assert 0.99 * there <= found <= there  # tables may miss a pair close to the threshold, and never add one
    assert np.mean([want[r["vec_id"]] == (r["n_links"], r["component_id"]) for r in got]) > 0.97


def test_vectors_that_lean_one_way(spark):
    """Pairs exactly at the threshold, around a mean of length 0.8."""
    draw = np.random.default_rng(8)
    lean = np.zeros(48)
    lean[0] = 4 / 3
    rows = []
    for i in range(1500):
        first = lean + (v := draw.normal(size=48)) / np.linalg.norm(v)
        first /= np.linalg.norm(first)
        away = lean + (v := draw.normal(size=48)) / np.linalg.norm(v)
        away -= away @ first * first
        second = 0.9301 * first + np.sqrt(1 - 0.9301**2) * away / np.linalg.norm(away)
        rows += [(2 * i, first.tolist(), 1, None), (2 * i + 1, second.tolist(), 1, None)]
    got = {r["vec_id"]: r["n_links"] for r in embedding_links.link_embeddings(spark.createDataFrame(rows, SCHEMA), 0.93).collect()}
    unit = np.array([r[1] for r in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    there = (unit @ unit.T >= 0.93).sum() - len(rows)
    assert there >= 2900 and 0.97 * there <= sum(got.values()) <= there


def test_no_usable_vector(spark):
    rows = [(1, None, 1, None), (2, [0.0], None, None)]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, SCHEMA), 0.9).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in got} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert embedding_links.link_embeddings(spark.createDataFrame([], SCHEMA), 0.9).count() == 0
