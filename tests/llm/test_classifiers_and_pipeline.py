"""Classifiers on held-out rows, fingerprints against true similarity, and the whole pipeline."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from actspark.llm import quality, toxicity, weighted_fingerprints
from actspark.llm.labels import held_out, training_texts

# Made up for the tests: harmless filler, and nonsense stems that stand for insults.
SYLLABLES = ["ta", "ri", "mo", "len", "su", "ka", "ver", "no", "pi", "dal"]
INSULTS = ["zogwix", "bruffnak", "yelqot"]


def _corpus(n, seed=9):
    """Texts with quality and toxicity labels: bad ones shout or repeat, toxic ones hold an insult with a random ending."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(SYLLABLES, k=draw.randrange(1, 4))) for _ in range(draw.randrange(20, 200))]
        good, toxic = int(draw.random() < 0.75), int(draw.random() < 0.25)
        if toxic:
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice(INSULTS) + draw.choice(SYLLABLES)
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else words[:3] * (len(words) // 3)
        rows.append((" ".join(words), good, toxic))
    return rows


@pytest.fixture(scope="module")
def labelled(spark, make_documents):
    rows = _corpus(900)
    docs = make_documents([r[0] for r in rows] + [None, ""])
    labels = [(i, q, t) for i, (_, q, t) in enumerate(rows)] + [(5000, 1, 1), (900, None, 1), (901, 1, None)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def _accuracy(docs, labels, score, label, threshold):
    rows = docs.select("doc_id", held_out().alias("held"), score.alias("score")).join(labels, "doc_id").where("held").collect()
    rows = [r for r in rows if r[label] is not None]
    assert len(rows) > 200 and all(0 <= r["score"] <= 1 for r in rows)
    return np.mean([(r["score"] >= threshold) == bool(r[label]) for r in rows])


def test_quality_of_held_out_rows(spark, labelled):
    docs, labels = labelled
    assert _accuracy(docs, labels, quality.score_column(spark, "text", quality.fit(docs, labels)), "quality", 0.5) > 0.97


def test_toxicity_of_held_out_rows(spark, labelled):
    docs, labels = labelled
    assert _accuracy(docs, labels, toxicity.fit(docs, labels).column(spark, "text"), "toxic", 0.7) > 0.95


def test_classifiers_without_labels(spark, odd_documents, labelled):
    none = labelled[1].where("doc_id < 0")
    rows = odd_documents.select(
        quality.score_column(spark, "text", quality.fit(odd_documents, none)).alias("quality"),
        toxicity.fit(odd_documents, none).column(spark, "text").alias("toxicity"),
    ).collect()
    assert all(r["quality"] == 0.5 and r["toxicity"] < 1e-6 for r in rows)


def test_toxicity_learns_from_twelve_thousand_of_each_class(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"), (F.col("id") % 2).alias("toxic"))
    sample = training_texts(rows.drop("toxic"), rows.drop("text"), "toxic", toxicity.ROWS_PER_CLASS)
    assert dict(sample.groupBy("label").count().collect()) == {0: 12_000, 1: 12_000}


def test_fingerprints_estimate_similarity(spark, odd_documents):
    draw = random.Random(1)
    texts = []
    for pair in range(200):
        words = [f"{letter}{pair}" for letter in "abcdefgh"]
        text = draw.choices(words, k=200)
        texts += [text, text[:100] + draw.choices(words, k=100)]
    pairs = [Counter(zip(t, t[1:])) for t in texts]
    true = [(a & b).total() / (a | b).total() for a, b in zip(pairs[::2], pairs[1::2])]
    rows = [(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(zip(texts[::2], texts[1::2]))]
    both = spark.createDataFrame(rows, "key long, a string, b string").select("key", weighted_fingerprints.fingerprints(F.col("a"), F.col("b")).alias("f"))
    near = dict(both.select("key", weighted_fingerprints.likeness(F.col("f")[0], F.col("f")[1])).collect())
    errors = np.array([near[i] - t for i, t in enumerate(true)])
    assert abs(errors.mean()) < 0.01
    assert np.sqrt(np.mean(errors**2)) < 0.05 and np.abs(errors).max() < 0.2
    odd = odd_documents.select("doc_id", weighted_fingerprints.fingerprints(F.col("text"))[0].alias("f")).collect()
    by_text = {r["doc_id"]: bytes(r["f"]) for r in odd}
    assert len(by_text) == odd_documents.count()
    assert by_text[0] == by_text[1] == by_text[2] != by_text[3] and by_text[5] == by_text[6]


def test_fingerprints_are_the_same_alone_and_together():
    texts = ["a b a b a b c", "a b c d e", "", "a b " * 90_000]
    together = weighted_fingerprints.sample(texts)
    assert all((weighted_fingerprints.sample([t])[0] == row).all() for t, row in zip(texts, together, strict=True))


def test_pipeline(spark, labelled, make_documents, tmp_path):
    docs, labels = labelled
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    copies = make_documents([texts[i % 40] for i in range(80)]).withColumn("doc_id", F.col("doc_id") + 2000)
    docs.unionByName(copies).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = kept.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == columns
        seen[name] = {r["doc_id"] for r in kept.select("doc_id").collect()}
    label = {r["doc_id"]: r for r in labels.collect()}
    assert np.mean([label[i]["quality"] for i in seen["quality"] if i < 900]) > 0.97
    assert np.mean([label[i]["toxic"] for i in seen["toxicity"] if i < 900]) < 0.03
    assert not any(i >= 2000 for i in seen["near copies"])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*columns, "ids"]
    assert {r["doc_id"] for r in result.collect()} == seen["mix"]


def test_repeated_rows_keep_the_training_bound(make_documents, spark):
    docs = make_documents([f"text {i % 7}" for i in range(3000)]).withColumn("doc_id", F.when(F.col("doc_id") < 2000, 3).otherwise(F.col("doc_id")))
    labels = spark.range(3000).selectExpr("id doc_id", "int(id % 2) quality")
    taken = training_texts(docs, labels.union(labels), "quality", 200).groupBy("label").count().collect()
    assert taken and all(r["count"] <= 200 for r in taken)
