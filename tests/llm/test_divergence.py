"""Counts and verdicts of the distribution rules against plain Python."""

import random
import re
from collections import Counter

from actspark.llm import divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def _prose(draw, n):
    common = ["the"] * 6 + ["of"] * 4 + ["and"] * 3 + ["to"] * 2 + ["a", "in", "is"]
    return " ".join(draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("aeioustrn", k=6)) for _ in range(n)) + "."


def test_documents_that_stray_are_dropped(spark, odd_documents):
    draw = random.Random(3)
    good = [_prose(draw, draw.choice((60, 150, 400))) for _ in range(240)]
    marked = [re.sub(" ", "### ", _prose(draw, 300)) for _ in range(5)]
    loud = [_prose(draw, 300).upper() for _ in range(5)]
    listed = [" | ".join("".join(draw.choices("aeioustrn", k=6)) for _ in range(200)) for _ in range(5)]
    half = _prose(draw, 90)
    repeating = ["la la la " * 60, half + " " + half, "one two\n" * 90]
    texts = good + marked + loud + listed + repeating
    made = spark.createDataFrame([(100 + i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs = made.union(odd_documents.select("doc_id", "text", "lang")).union(spark.createDataFrame([(None, good[0], None)], made.schema))
    texts_of = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = divergence.judge(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        counts = _counts(texts_of[r["doc_id"]])
        assert tuple(r)[1:6] == counts, texts_of[r["doc_id"]][:80]
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r["kept"] and r["base_failed"])
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert kept >= set(range(100, 100 + len(good)))
    assert not kept & set(range(100 + len(good), 100 + len(texts)))


def test_empty_table(no_documents):
    assert divergence.judge(no_documents).collect() == []
