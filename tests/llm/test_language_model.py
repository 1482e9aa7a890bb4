"""Trie levels by round trip, and scores against a plain model of the same counts."""

import tracemalloc
from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from actspark.llm import language_model
from actspark.llm.elias_fano import TrieLevel, pack, probability, unpack


def test_packed_values_come_back():
    draw = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (5, 3), (1000, 2**60), (3000, 500)):
        values = np.sort(draw.integers(0, top, n).astype(np.uint64))
        size, bits, low, high = pack(values)
        assert (unpack(size, bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)) == values).all()


def test_sorted_hashes_travel_in_fewer_octets():
    draw = np.random.default_rng(3)
    words = np.sort(draw.integers(0, 2**64, 20_000, np.uint64))
    for values, rising in ((words, True), (words[::-1].copy(), True), (words[:0], True), (draw.integers(0, 9, 99).astype(np.uint32), False)):
        packed = language_model.pack_octets(values, rising)
        assert (language_model.unpack_octets(packed, values.dtype.type, rising) == values).all()
    assert len(language_model.pack_octets(words, True)) < 0.9 * len(language_model.pack_numbers(words))


def test_words_that_come_again_travel_in_fewer_bytes():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 2**32, 5000, np.uint32)
    second, third = (words[np.minimum(rng.zipf(1.3, n), 5000) - 1] for n in (30_000, 40_000))
    continued = np.repeat(np.array([2, 1], np.uint32), [10_000, 20_000])
    asked = [np.sort(words).astype(np.uint64), words, words, second, continued + 1, continued, third, np.ones(40_000, np.uint32)]
    for parts in (asked, [a[:0] for a in asked]):
        packed = language_model.pack_asked(parts)
        assert all((a == b).all() for a, b in zip(language_model.unpack_asked(packed), parts, strict=True))
    packed = language_model.pack_asked(asked)
    plain = len(language_model.pack_octets(second, True)) + len(language_model.pack_octets(third, False))
    assert len(packed[3]) + len(packed[6]) + len(packed[8]) < 0.6 * plain


def test_packing_takes_little_memory():
    values = np.arange(500_000, dtype=np.uint64) * np.uint64(1001)
    tracemalloc.start()
    size, bits, low, high = pack(values)
    back = unpack(size, bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (back == values).all() and most < 50 * len(values)


def test_level_finds_successors(monkeypatch):
    monkeypatch.setattr(TrieLevel, "PAGE", 50)
    draw = np.random.default_rng(2)
    keys = np.unique(draw.integers(0, 40, 900).astype(np.uint64) ** 2 << np.uint64(32) | draw.integers(0, 2**32, 900).astype(np.uint64))
    contexts, successors = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
    chances = 10 ** draw.uniform(-15, 0, len(keys))
    level = TrieLevel(contexts, successors, chances, 1600, 1e-20)
    found = probability(level.find(contexts, successors), 1e-20)
    assert np.allclose(np.log10(found), np.log10(chances), atol=0.001)
    assert not level.find(contexts, successors + np.uint32(1)).any()
    assert not TrieLevel(contexts[:0], successors[:0], chances[:0], 3, 0.1).find(np.array([0, 2]), np.array([1, 1], np.uint32)).any()


def test_rare_pairs_after_a_frequent_word():
    """Made-up counts: one word four billion times, nearly always before itself."""
    n = 4_000_000_000
    second = np.arange(1000, dtype=np.uint32)
    pair_counts = np.array([n - 999 - 499, *[1, 2] * 499, 1], np.uint32)
    asked = [np.array([7], np.uint64), np.array([n], np.uint32), np.array([1000], np.uint32), second, pair_counts]
    asked += [np.zeros(1000, np.uint32), second[:0], second[:0]]
    ((_, rest, codes, _, _),) = language_model.answer([asked], n)
    found = probability(codes, language_model.least_probability(n))
    discount = 501 / 1500
    assert np.allclose(found[1:], (pair_counts[1:] - discount) / n, rtol=1e-3)
    assert isclose(rest[0], discount * 1000 / n, rel_tol=1e-3)


def _tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w.decode() for w in lower.encode().split()] + [None]


def _plain_scores(texts, held):
    words, pairs, after = Counter(), Counter(), defaultdict(set)
    triples, after_pair = Counter(), defaultdict(set)
    for k, text in texts.items():
        if k not in held:
            own = _tokens(text)
            words.update(own)
            for pair in zip([None, *own], own):
                pairs[pair] += 1
                after[pair[0]].add(pair[1])
            for triple in zip([None, *own], own, own[1:]):
                triples[triple] += 1
                after_pair[triple[:2]].add(triple[2])
    total, kinds = sum(words.values()), len(words)

    def discount(counts):
        seen = Counter(counts.values())
        return (seen[1] + 1) / (seen[1] + 2 * seen[2] + 2)

    d1, d2, d3 = discount(words), discount(pairs), discount(triples)
    begun = Counter()
    for (first, _), n in pairs.items():
        begun[first] += n
    out = {}
    for k, text in texts.items():
        own = _tokens(text)
        base = sum(log10((words[w] + 1) / (total + kinds + 1)) for w in own)
        score = 0.0
        for i, (first, w) in enumerate(zip([None, *own], own)):
            single = (words[w] - d1) / total if words[w] else d1 * kinds / total
            rest = d2 * len(after[first]) / begun[first] if begun[first] else 1.0
            pair = (pairs[first, w] - d2) / begun[first] if pairs[first, w] else 0.0
            likely = pair + rest * single
            context = ([None, *own][i - 1], first)
            if i and pairs[context]:
                triple = max(triples[*context, w] - d3, 0) if triples[*context, w] else 0
                likely = (triple + d3 * len(after_pair[context]) * likely) / pairs[context]
            score += log10(likely)
        out[k] = (len(own), sum(words[w] > 0 for w in own), total, base, score)
    return out


def test_scores_match_plain_model(make_documents):
    draw = np.random.default_rng(3)
    texts = [" ".join(f"W{min(int(x), 400)}" for x in draw.zipf(1.3, draw.integers(1, 80))) for _ in range(300)]
    texts += [None, "", " \n ", "new words only", "É é\x85x\xa0y A a", texts[0], texts[0]]
    docs = make_documents(texts)
    held = {i for i in range(len(texts)) if i % 5 == 1}
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") % 5 == 1).collect()}
    want = _plain_scores(dict(enumerate(texts)), held)
    assert got.keys() == want.keys()
    for k, (n, known, total, base, score) in want.items():
        r = got[k]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (k in held, n, known, total)
        assert isclose(r["base_score"], base, rel_tol=1e-9)
        assert abs(r["score"] - score) < 0.02 * n


def test_several_blocks_and_shards_agree(make_documents, monkeypatch):
    texts = [f"the cat {i % 7} sat on mat {i % 11} and the dog {i}" for i in range(200)]
    one = {r["doc_id"]: r for r in language_model.score_documents(make_documents(texts), F.lit(False)).collect()}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 1500)
    many = language_model.score_documents(make_documents(texts), F.lit(False)).collect()
    assert len(many) == len(one)
    for r in many:
        assert isclose(r["base_score"], one[r["doc_id"]]["base_score"], rel_tol=1e-9)
        assert abs(r["score"] - one[r["doc_id"]]["score"]) < 0.1 * r["n_tokens"]  # shards estimate their own discounts


def test_common_word_is_spread_over_shards(make_documents, monkeypatch):
    draw = np.random.default_rng(4)
    texts = [" ".join(f"the w{x}" for x in draw.integers(0, 900, 50)) for _ in range(60)]
    monkeypatch.setattr(language_model, "SHARD_BYTES", 6000)
    totals, common = language_model.count_words(make_documents(texts).withColumn("training", F.lit(True)))
    the = xxhash.xxh64_intdigest("the")
    assert totals[0] == 6060 and common == {the: 3}
    shards, held, total = language_model.Shards(8, common), [], 0.0
    for _, asked in language_model.ask(pa.array(texts), np.ones(60, bool), shards):
        ((_, rest, codes, _, _),) = language_model.answer([asked], totals[0])
        begins = np.repeat(asked[0], asked[2]) == the
        held.append(begins.sum())
        total += rest[asked[0] == the].sum() + probability(codes[begins], language_model.least_probability(totals[0])).sum()
    assert max(held) < 0.4 * sum(held)
    assert isclose(total, 1, rel_tol=1e-3)


def test_nothing_to_learn_from(make_documents, no_documents):
    rows = language_model.score_documents(make_documents(["a b", None]), F.lit(True)).collect()
    assert all(r["train_tokens"] == 0 and r["n_known"] == 0 and np.isfinite(r["score"]) for r in rows)
    assert language_model.score_documents(no_documents, F.lit(True)).count() == 0


def test_longer_contexts_tell_orders_apart(make_documents):
    """Both made-up texts hold the same word pairs; only one order occurs in training."""
    seen, other = "a b a c a b d", "a c a b a b d"
    rows = language_model.score_documents(make_documents([seen] * 30 + [seen, other, "a b a c", "b a b a"]), F.col("doc_id") >= 30)
    scores = {r["doc_id"]: r["score"] for r in rows.collect()}
    assert scores[30] > scores[31] + 0.3
