"""Fingerprints by their definition, and groups against all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from actspark.llm import simhash
from actspark.llm.components import connected_components


def _fingerprint(text):
    words = ("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")).split(" ")
    words = [w for part in words for w in part.replace("\t", "\n").replace("\x0b", "\n").replace("\x0c", "\n").replace("\r", "\n").split("\n") if w]
    if not words:
        return 0
    k = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes, linked):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_links_match_all_pairs(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(6))) for c in centres for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for distance in (0, 1, 3, 5):
        got = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance).collect()
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        assert {(r["a"], r["b"]) for r in got} == want


def test_groups_match_definition(make_documents, odd_documents):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base = [[draw.choice(words) for _ in range(300)] for _ in range(15)]
    texts = []
    for text in base:
        for _ in range(4):
            copy = list(text)
            copy[draw.randrange(300)] = "Changed"
            texts.append(" ".join(copy))
    for docs in (make_documents(texts), odd_documents):
        text_of = {r["doc_id"]: r["text"] for r in docs.collect()}
        prints = {k: _fingerprint(t) for k, t in text_of.items()}
        linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
        want = _groups(prints, linked)
        got = simhash.near_groups(docs, 3, 3).collect()
        assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
            k: (f"{p:016x}", want[k]) for k, p in prints.items()
        }
        kept = simhash.one_per_group(docs, 3, 3)
        assert kept.columns == docs.columns
        assert {r["doc_id"] for r in kept.collect()} == set(want.values())


def test_no_documents(no_documents):
    assert simhash.near_groups(no_documents, 3, 3).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 90)] + [(5, 5), (None, 3), (301, 300)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 0 for i in range(1, 201)} | {1000 + i: 1000 for i in range(1, 90)} | {301: 300}
    assert {r["node"]: r["component"] for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long").where(F.lit(True))).count() == 0
