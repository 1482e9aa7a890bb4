"""Byte-level BPE encoding and decoding.

A text is cut into pieces by a split pattern. The distinct pieces of many texts
form a small corpus, and every merge is replayed over that corpus at once, in rank
order: an inverted index leads from a mergeable pair to the positions where it
stands, so a merge touches only those positions and their neighbours.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for ASCII texts, in terms of the standard library, which is twice as fast.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
CORPUS_CHARS = 300_000  # texts whose pieces are merged together
KNOWN_PIECES = 200_000  # encoded pieces after which a Python worker drops those not met since as many before


def read_ranks(path: str) -> bytes:
    """Read a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@functools.lru_cache(maxsize=2)
def merge_table(data: bytes) -> tuple[dict[bytes, int], dict[int, int], np.ndarray]:
    """Ranks of a rank file, the id that each pair of ids merges into, and that of each pair of bytes.

    A pair of ids is one number: the left id times 2**32 plus the right one.
    """
    ranks = parse_ranks(data)
    merged = {
        (left << 32) + right: rank
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
    }
    of_bytes = np.array([[ranks.get(bytes((a, b)), -1) for b in range(256)] for a in range(256)])
    return ranks, merged, of_bytes


def replay_merges(pieces: list[bytes], data: bytes) -> list[list[int]]:
    """Encode each non-empty piece by applying all merges in rank order.

    Pairs that spell the same token share a rank and are merged from left to right.
    A merge may open a pair of lower rank; the positions still waiting then go back
    into the index until that pair is done.
    """
    ranks, merged, of_bytes = merge_table(data)
    find = merged.get
    out = [[ranks[p]] if p in ranks else [] for p in pieces]
    rest = [k for k, ids in enumerate(out) if not ids]
    if not rest:
        return out
    # All pieces stand in one row of tokens, each followed by an end mark.
    end = 1 << 31
    raw = np.frombuffer(b"\0".join([pieces[k] for k in rest] + [b""]), np.uint8)
    ends = np.cumsum([len(pieces[k]) + 1 for k in rest]) - 1
    row = np.array([ranks[bytes((b,))] for b in range(256)])[raw]
    row[ends] = end
    first = np.append(of_bytes[raw[:-1], raw[1:]], -1)
    first[ends] = -1
    first[ends - 1] = -1
    token, pair = row.tolist(), first.tolist()
    after = list(range(1, len(token) + 1))
    before = list(range(-1, len(token) - 1))
    order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0) :]
    found, cuts = np.unique(first[order], return_index=True)
    index = {r: x.tolist() for r, x in zip(found.tolist(), np.split(order, cuts[1:]), strict=True)} if len(found) else {}
    queue = list(index)
    heapify(queue)
    while queue:
        rank = heappop(queue)
        places = index.pop(rank)
        places.sort()
        for n, i in enumerate(places):
            if pair[i] != rank:
                continue
            j = after[i]
            pair[j] = -1
            token[i] = rank
            after[i] = k = after[j]
            before[k] = i
            pair[i] = right = find((rank << 32) + token[k], -1)
            if right >= 0:
                if right in index:
                    index[right].append(i)
                else:
                    index[right] = [i]
                    heappush(queue, right)
            left = -1
            h = before[i]
            if h >= 0:
                pair[h] = left = find((token[h] << 32) + rank, -1)
                if left >= 0:
                    if left in index:
                        index[left].append(h)
                    else:
                        index[left] = [h]
                        heappush(queue, left)
            if 0 <= left < rank or 0 <= right < rank:
                if rank not in index:
                    index[rank] = []
                    heappush(queue, rank)
                index[rank] += places[n + 1 :]
                break
    i = 0
    for k in rest:
        ids = out[k]
        while (t := token[i]) != end:
            ids.append(t)
            i = after[i]
        i += 1
    return out


class Encoder:
    """Encodes lists of texts, remembering the pieces it has met."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.split_ascii = re.compile(ASCII_PATTERN).findall if pattern == SPLIT_PATTERN else self.split
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.split_ascii(t) if t.isascii() else self.split(t) for t in texts]
        self._learn(set().union(*cut))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def _learn(self, pieces: set[str]) -> None:
        """Make all pieces known; those met again since the last change of dictionaries aren't merged anew."""
        missing = pieces.difference(self.known)
        if len(self.known) + len(missing) > KNOWN_PIECES:
            self.older, self.known, missing = self.known, {}, pieces
        older = self.older
        self.known.update((p, older[p]) for p in missing if p in older)
        new = [p for p in missing if p not in older]
        ids = replay_merges([p.encode() for p in new], self.ranks)
        packed = np.fromiter(itertools.chain.from_iterable(ids), "<u4").tobytes()
        ends = itertools.accumulate((4 * len(x) for x in ids), initial=0)
        self.known.update((p, packed[a:b]) for p, (a, b) in zip(new, itertools.pairwise(ends), strict=True))


@functools.lru_cache(maxsize=1)
def worker_encoder(ranks: bytes) -> Encoder:
    """The encoder that all tasks of a Python worker share, with the pieces it knows."""
    return Encoder(ranks)


def groups_of_texts(texts: pa.Array, chars: int = CORPUS_CHARS) -> Iterator[list[str]]:
    """Cut a column into runs of whole texts of about ``chars`` characters; null reads as empty."""
    group: list[str] = []
    size = 0
    for value in texts:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_column(spark: SparkSession, text: Column | str, ranks: bytes) -> Column:
    """Ids (``array<int>``) of a text column; null and empty texts give an empty array."""
    shared: Broadcast[bytes] = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for group in groups_of_texts(batch):
                ids = encoder.encode(group)
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


@functools.lru_cache(maxsize=1)
def token_table(data: bytes) -> dict[int, bytes]:
    return {rank: piece for piece, rank in parse_ranks(data).items()}


def decode_column(spark: SparkSession, ids: Column | str, ranks: bytes) -> Column:
    """Bytes (``binary``) that an ``array<int>`` column of ids spells; null reads as empty.

    Takes single batches, as ``ids_digest`` does, so that one Python worker serves both.
    """
    shared: Broadcast[bytes] = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        token = token_table(shared.value).__getitem__
        rows = (row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else () for row in batch)
        return pa.array([b"".join(map(token, row)) for row in rows], pa.binary())

    return decode(ids)


def ids_digest(ids: Column | str) -> Column:
    """SHA-256 (lowercase hex) of ids written as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(batch: pa.Array) -> pa.Array:
        rows = (row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0) for row in batch)
        return pa.array([hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows], pa.string())

    return digest(ids)
