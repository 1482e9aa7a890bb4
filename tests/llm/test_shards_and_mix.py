"""Rendezvous shards and weighted source mixes."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from actspark.llm import mixing, rendezvous


def test_one_more_shard_only_takes(spark):
    keys = spark.range(4000).withColumnRenamed("id", "key")
    rows = rendezvous.assign_shards(keys, "key", [1.0, 1.0, 2.0], new_weight=1.0).collect()
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    sizes = Counter(r["shard"] for r in rows)
    assert 0.9 < sizes[2] / (sizes[0] + sizes[1]) < 1.1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))


def test_repeated_and_null_keys_get_slots(spark):
    rows = [(1, "x")] * 50 + [(None, "y")] * 3 + [(2, None)]
    placed = rendezvous.assign_shards(spark.createDataFrame(rows, "key long, shard string"), "key", [1.0, 1.0]).collect()
    assert len(placed) == len(rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def _fair_targets(sizes, weights):
    """Share by weight, cut at three times the size, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = left / sum(w for s, w in weight.items() if s not in full) if len(full) < len(names) else 0
        target = {s: 3 * sizes[s] if s in full else level * weight[s] for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_mix_meets_targets(spark, make_documents):
    texts = [" ".join(["word"] * (1 + i * 7 % 40)) for i in range(1500)]
    sources = ["a"] * 20 + ["b", "c", None, "e", "é"] + ["f"] * 6
    rows = mixing.mix(make_documents(texts, sources), (1, 2, 3)).collect()
    assert len(rows) == len(texts)
    by_source = defaultdict(list)
    for r in rows:
        by_source[sources[r["doc_id"] % len(sources)]].append(r)
    sizes = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()}
    target = _fair_targets(sizes, (1, 2, 3))
    for s, rs in by_source.items():
        assert all(abs(r["target"] - target[s]) < 1e-6 * target[s] and r["source_size"] == sizes[s] for r in rs)
        assert abs(sum(r["size"] * r["copies"] for r in rs) - target[s]) <= 45
        assert {r["copies"] for r in rs} <= {0, 1, 2, 3}


def test_mix_of_odd_rows_keeps_columns(odd_documents, no_documents):
    rows = mixing.mix(odd_documents, (1, 2, 3)).collect()
    assert sum(r["size"] * r["copies"] for r in rows) <= sum(r["size"] for r in rows)
    assert all(r["copies"] == 1 for r in rows if r["size"] == 0)
    mixed = mixing.mixed_documents(odd_documents, (1, 2, 3))
    assert mixed.columns == odd_documents.columns
    taken = Counter(r["doc_id"] for r in mixed.collect())
    assert taken == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})
    assert mixing.mixed_documents(no_documents, (1, 2, 3)).count() == 0


def test_columns_with_any_names(spark, odd_documents):
    """Extra columns named like the operators' own come through unchanged."""
    names = ["order", "copies", "copy", "first", "run", "row", "_pb", "tick", "size"]
    docs = odd_documents.select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    placed = rendezvous.assign_shards(docs, "doc_id", [1.0, 2.0], 1.0)
    mixed = mixing.mixed_documents(docs, (1, 2, 3))
    assert placed.count() == docs.count() and mixed.columns == docs.columns
    for rows in (placed, mixed):
        assert all(r[n] == f"own {n}" for r in rows.collect() for n in names)
