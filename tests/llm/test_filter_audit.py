"""The filter audit against a plain replay of every order, and the copy search against a dictionary."""

import re
from itertools import permutations

import pytest

from actspark.llm import filter_audit, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i}" for i in range(120))


def _failed(doc_id, text, texts):
    words = WORD.findall(text)
    out = "A" if len(words) < 100 else ""
    out += "B" if 100 * len(set(words)) < 80 * len(words) else ""
    out += "C" if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else ""
    out += "D" if re.search(r"[#$%&*|]", text) else ""
    return out + ("E" if any(t == text and i < doc_id for i, t in texts) else "")


def test_every_order_is_replayed(spark, tmp_path):
    texts = [LONG, LONG, LONG.upper(), LONG + " #", "a b", "a b", None, "", "la " * 200, LONG, LONG + " é\n"]
    rows = [(i, t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(0, 1, 0), (1, 1, 1), (3, 0, 1), (9, 1, 1), (9, 1, 1), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r.part, r.filter_order, r.step): r for r in jobs.filter_interactions(spark, str(tmp_path)).collect()}
    pairs = [(i, t or "") for i, t, _ in rows]
    failed = {i: _failed(i, t, pairs) for i, t in pairs}
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    assert len(found) == 3 * 120 * 5
    for part in ("", "en", "de"):
        members = [i for i, _, lang in rows if (lang or "") == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(members)
            for step, letter in enumerate(order, 1):
                fails = {i for i in members if letter in failed[i]}
                gone = left & fails
                r = found[part, "".join(order), step]
                assert r.removed == len(gone) and r.redundant == len(fails - left)
                assert r.unique_fails == sum(failed[i] == letter for i in members)
                assert (r.good_lost, r.toxic_lost) == (len(gone & good), len(gone & toxic))
                left -= gone
                assert r.kept == len(left)
                totals[letter] += len(gone)
        assert all(found[part, "ABCDE", k].shapley == totals[c] for k, c in enumerate("ABCDE", 1))


def test_copies_with_odd_keys(spark):
    rows = [(None, "x", 0), (3, "x", 1), (3, "x", 2), (5, "x", 3), (5, "y", 4), (2, None, 5), (1, "", 6), (7, "z", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int")
    found = filter_audit.with_copies(docs.withColumnRenamed("hash", "at")).collect()
    assert {r["at"] for r in found if r["copy"]} == {3, 5} and len(found) == len(rows)


def test_empty_table(spark, no_documents):
    assert filter_audit.with_copies(no_documents).collect() == []


@pytest.mark.parametrize("copies", [1, 2, 5000])
def test_sketch_misses_no_repeat(spark, copies):
    docs = spark.range(20000).selectExpr("id doc_id", f"concat('text ', id - id % {copies}) text").repartition(7)
    found = filter_audit.with_copies(docs).where("copy").count()
    assert found == 20000 - 20000 // copies
