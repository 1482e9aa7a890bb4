"""Rearranged texts against plain line cutting, and back again."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from actspark.llm import fill_middle


def _plain(text, key, seed):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", text, None, None
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < 50
    output = f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"
    return len(lines), "spm" if spm else "psm", output, len(p), len(m)


def _texts():
    draw = random.Random(5)
    shared = "".join(draw.choice("ab é東😀\n.") for _ in range(5000))
    odd = ["", "\n", "\n\n\n", "x", "x\n", "a<P>b", "<\nP>", "x" * 70000, "ends with <S", "\r\n\x85  y\n", shared * 3]
    return odd + [shared[: draw.randrange(5000)] + "".join(draw.choice("cd\n") for _ in range(draw.randrange(900))) for _ in range(150)]


def test_texts_match_plain_cutting():
    small = fill_middle.ChunkCounts(kept_bytes=3000)
    for key, text in enumerate(_texts()):
        for known in (small, fill_middle.ChunkCounts()):
            assert fill_middle.rearrange_text(text, str(key), 7, known=known) == _plain(text, key, 7)
    assert small.held <= 3000


def test_chunks_of_a_shared_passage_are_shared():
    passage = random.Random(1).randbytes(20000)
    first, second = (set(fill_middle.chunks(start + passage)) for start in (b"one beginning ", b"another one, longer"))
    assert len(first & second) > 0.8 * len(first)


def test_round_trip_in_spark(spark, odd_documents):
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(_texts())] + [(None, "a\nb\n")], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").union(extra)
    moved = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), fill_middle.rearrange(F.col("text"), F.col("doc_id"), 7).alias("m"))
    rows = moved.select("*", fill_middle.restore(F.col("m.output"), F.col("m.form")).alias("back")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["back"] == r["text"]
        assert tuple(r["m"]) == _plain(r["text"], "" if r["doc_id"] is None else r["doc_id"], 7)


def test_share_of_rearranged_texts(spark, no_documents):
    forms = [fill_middle.rearrange_text("a\nb\n", str(i), 7, percent=40, suffix_first=0)[1] for i in range(2000)]
    assert 700 < forms.count("psm") < 900 and "spm" not in forms
    assert no_documents.select(fill_middle.rearrange(F.col("text"), F.col("doc_id"), 7)).collect() == []
