"""Encoding and counting agree with the libraries that own the vocabularies."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from actspark.llm import byte_pairs, token_counts


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return byte_pairs.read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return token_counts.read_model(f"{tokenizer_dir}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={}
    )


def _invented_texts():
    draw = random.Random(5)
    parts = ["the", "in", "g", "er", " ", "1", "23", "ß", "日本", "'ll", "é", "́", "😀", "\n", "aaaa", "▁"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(300))) for _ in range(300)]
    every = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    return texts + ["".join(every[i : i + 200]) for i in range(0, len(every), 200)]


def test_encoder_matches_library(ranks, library):
    texts = _invented_texts()
    encoder = byte_pairs.Encoder(ranks)
    assert encoder.encode(texts) == [np.array(library.encode_ordinary(t), "<u4").tobytes() for t in texts]


def test_ascii_texts_match_library(ranks, library):
    draw = random.Random(6)
    parts = [*map(chr, range(128)), *"   \n\n\t", "'s", "'ll", "'re", "the", "12"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(2000)]
    assert byte_pairs.Encoder(ranks).encode(texts) == [np.array(library.encode_ordinary(t), "<u4").tobytes() for t in texts]


def test_pieces_in_use_are_merged_once(ranks, monkeypatch):
    merged = []
    replay = byte_pairs.replay_merges
    monkeypatch.setattr(byte_pairs, "KNOWN_PIECES", 10)
    monkeypatch.setattr(byte_pairs, "replay_merges", lambda pieces, data: merged.extend(pieces) or replay(pieces, data))
    encoder = byte_pairs.Encoder(ranks)
    found = [encoder.encode([f"everywhere x{i} y{i} z{i}"])[0] for i in range(20)]
    assert merged.count(b"everywhere") == 1
    assert len(encoder.known) <= 10 and len(encoder.older) <= 10
    assert found == [byte_pairs.Encoder(ranks).encode([f"everywhere x{i} y{i} z{i}"])[0] for i in range(20)]


def test_lower_rank_opened_by_a_merge_goes_first():
    tokens = [b"a", b"b", b"c", b"abc", b"bc"]  # joining b and c opens a + bc, which ranks before it
    single = [bytes((i,)) for i in range(256) if bytes((i,)) not in tokens]
    data = b"\n".join(
        byte_pairs.base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens + single)
    )
    library = tiktoken.Encoding(
        "small", pat_str=r"[\s\S]+", mergeable_ranks=byte_pairs.parse_ranks(data), special_tokens={}
    )
    for piece in ("abcabc", "bcabcbcab", "aabcbc"):
        assert byte_pairs.replay_merges([piece.encode()], data) == [library.encode_ordinary(piece)]


def test_round_trip_of_odd_rows(spark, odd_documents, no_documents, ranks, library):
    def encoded(df):
        ids = df.select("doc_id", "text", byte_pairs.encode_column(spark, "text", ranks).alias("ids"))
        return ids.select("*", byte_pairs.decode_column(spark, "ids", ranks).alias("raw"), byte_pairs.ids_digest("ids").alias("sha"))

    rows = encoded(odd_documents).collect()
    for r in rows:
        text = r["text"] or ""
        assert r["ids"] == library.encode_ordinary(text)
        assert bytes(r["raw"]).decode() == text
        assert r["sha"] == hashlib.sha256(np.array(r["ids"], "<u4").tobytes()).hexdigest()
    assert encoded(no_documents).count() == 0


def test_counts_match_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = token_counts.TokenCounter(model)
    texts = _invented_texts()
    assert [counter.count(t) for t in texts] == [len(x) for x in library.encode(texts)]


def test_counts_of_odd_rows(spark, odd_documents, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = odd_documents.select("text", token_counts.count_column(spark, F.col("text"), model).alias("n")).collect()
    assert [r["n"] for r in rows] == [len(library.encode(r["text"] or "")) for r in rows]
