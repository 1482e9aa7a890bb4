"""Language model of words, pairs and triples over all documents, and the documents' scores under it.

The model is spread over shards by the hash of a pair's first word; the pairs that a
common word begins are spread over several, by the hash of the second word. Documents are
taken in blocks. Each block asks every shard once for its distinct words and pairs
and says how often it has them in training documents; the shard adds up what all
blocks say, builds its part of the trie, and answers each block. So neither the model
nor a common word ever has to fit one machine, and repeated words travel once a block.
Triples are kept with the pair that begins them: the pair's place in its trie level is
the context under which the next level lists third words.

A word's probability after two others is its discounted frequency there plus the
discounted rest times its probability after the nearer one alone. That is made up alike
from the word's own probability, which is discounted too in favour of words not seen in
training. A text's first word has only the text's start before it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actspark.llm.elias_fano import TrieLevel, probability

BLOCK_BYTES = 12_000_000  # of text that asks together
SHARD_BYTES = 12_000_000  # of text for each shard of the model
TOKEN_BYTES = 6  # of text for each token, about; a word with more tokens than a shard's text is common
END = xxhash.xxh64_intdigest(b"\n")  # no word holds a line feed


@dataclass
class Block:
    """Texts as numbers of their distinct words; words are sorted by hash."""

    words: np.ndarray  # hashes
    tokens: np.ndarray  # place in ``words`` of every token, an end after each text
    text: np.ndarray  # number of the text that each token is from

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs (first word times 2**32 plus second), and where each token's pair is among them.

        The first word of a text follows an end.
        """
        before = np.roll(self.tokens, 1).astype(np.uint64)
        return _distinct((before << np.uint64(32)) | self.tokens.astype(np.uint64))

    def triples(self, pair_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct triples (pair times 2**32 plus third word), each one's place among them, and the tokens that end one.

        ``pair_of`` is each token's pair. All tokens but a text's first end a triple.
        """
        inner = self.text == np.roll(self.text, 1)
        inner[:1] = False
        before = np.roll(pair_of, 1)[inner].astype(np.uint64)
        return *_distinct((before << np.uint64(32)) | self.tokens[inner].astype(np.uint64)), inner


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, and each value's place among them; a block has far fewer than 2**31."""
    found, place = np.unique(values, return_inverse=True)
    return found, place.astype(np.int32)


def read_block(texts: pa.Array) -> Block:
    """Lower-case A to Z and split at ASCII white space; null reads as empty."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    split = pc.ascii_split_whitespace(texts)
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    words = split.flatten().dictionary_encode()
    del texts, split
    names = words.dictionary.to_pylist()
    hashes = np.fromiter(itertools.chain([END], (xxhash.xxh64_intdigest(w) if w else END for w in names)), np.uint64)
    sorted_words, place = _distinct(hashes)
    tokens = place[words.indices.to_numpy(zero_copy_only=False) + 1]
    del words, names
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    blank = tokens == place[0]  # a text without words splits into one empty string
    tokens, text = tokens[~blank], text[~blank]
    ends = np.searchsorted(text, np.arange(len(sizes)), "right")
    return Block(sorted_words, np.insert(tokens, ends, place[0]), np.insert(text, ends, np.arange(len(sizes))))


def count_words(documents: DataFrame) -> tuple[tuple[int, int, int, int], dict[int, int]]:
    """Tokens, distinct words, and words seen once and twice in the training documents; and common words.

    These are the words of all documents that begin more pairs than one shard should
    hold, by hash, with the number of shards that they need. There are at most a few
    for each shard.
    """
    most = max(1, SHARD_BYTES // TOKEN_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = read_block(batch.column(0))
            learn = batch.column(1).to_numpy(zero_copy_only=False)[block.text]
            taught, held = (np.bincount(block.tokens[part], minlength=len(block.words)) for part in (learn, ~learn))
            columns = [pa.array(block.words.view(np.int64)), pa.array(taught), pa.array(held)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "held"])

    words = documents.select("text", "training").mapInArrow(count, "word long, n long, held long")
    words = words.groupBy("word").agg(F.sum("n").alias("n"), (F.sum("n") + F.sum("held")).alias("seen"))
    known, once, twice = (F.coalesce(F.sum(c.cast("long")), F.lit(0)) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))
    common = F.collect_list(F.when(F.col("seen") > most, F.struct("word", F.ceil(F.col("seen") / most))))
    *totals, common = words.agg(F.coalesce(F.sum("n"), F.lit(0)), known, once, twice, common).first()
    return tuple(totals), {word % 2**64: parts for word, parts in common}


def pack_numbers(values: np.ndarray) -> bytes:
    """Answers repeat a lot, so they travel well compressed."""
    return zstandard.compress(values.tobytes(), 9)


def unpack_numbers(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def pack_octets(values: np.ndarray, rising: bool) -> bytes:
    """Compress unsigned numbers with their first octets together, then their second ones, and so on.

    The high octets of counts are nearly all zero; so are those of the steps between
    hashes that stand mostly in ``rising`` order.
    """
    if rising:
        values = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack_octets(packed: bytes, kind: type, rising: bool) -> np.ndarray:
    octets = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    values = np.ascontiguousarray(octets.T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if rising else values


def _followed(continued: np.ndarray, triple_counts: np.ndarray) -> np.ndarray:
    """How often training texts go on after each pair."""
    pairs = np.repeat(np.arange(len(continued)), continued)
    return np.bincount(pairs, triple_counts, len(continued)).astype(np.uint32)


def pack_asked(parts: list[np.ndarray]) -> list[bytes]:
    """Compress what a block sends to a shard.

    The same second and third words come again and again. So each is listed once, the most
    frequent first, and its place in that list stands for it; small places take few bytes.
    The list comes last; words that are equally frequent rise in it. Of a pair's count only
    what its triples don't tell is sent, which is nearly always nothing.
    """
    words, word_counts, begun, second, pair_counts, continued, third, triple_counts = parts
    listed, where, times = np.unique(np.concatenate([second, third]), return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    second, third = np.split(place[where], [len(second)])
    ended = pair_counts - _followed(continued, triple_counts)
    numbers = [word_counts, begun, second, ended, continued, third, triple_counts]
    return [pack_octets(words, True), *(pack_octets(n, False) for n in numbers), pack_octets(listed[order], True)]


def unpack_asked(packed: Iterable[bytes]) -> list[np.ndarray]:
    words, *numbers, listed = packed
    parts = [unpack_octets(words, np.uint64, True), *(unpack_octets(n, np.uint32, False) for n in numbers)]
    listed = unpack_octets(listed, np.uint32, True)
    parts[3], parts[6] = listed[parts[3]], listed[parts[6]]
    parts[4] = parts[4] + _followed(parts[5], parts[7])
    return parts


def _discount(once: int, twice: int) -> float:
    """What is taken off every count, by how many counts are one and two; between 0 and 1."""
    return (once + 1) / (once + 2 * twice + 2)


def least_probability(n_tokens: int) -> float:
    """No pair seen in so many training tokens is less likely than this after its first word.

    At worst every pair but one is seen once, which leaves 1 / (n_tokens + 2) of each
    count after the discount, and the first word makes up all tokens.
    """
    return 1 / (max(n_tokens, 1) * (n_tokens + 2.0))


@dataclass
class Shards:
    """Which shards hold a word's pairs: one, or for a common word as many as it needs."""

    number: int
    common: dict[int, int]  # hash of a word, and number of its shards

    def deal(self, block: Block, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Order in which a block's words and pairs go to the shards.

        Returns words and their shards, a common word once for each of its own, then
        pairs and their shards. Both rise by shard, then by (first) word.
        """
        spread = np.ones(len(block.words), np.int64)
        for word, parts in self.common.items():
            at = np.searchsorted(block.words, np.uint64(word))
            if at < len(spread) and block.words[at] == word:
                spread[at] = min(parts, self.number)
        home = shard_of(block.words, self.number).astype(np.int64)
        words = np.repeat(np.arange(len(spread)), spread)
        part = np.arange(len(words)) - np.repeat(np.cumsum(spread) - spread, spread)
        word_shards = (home[words] + part) % self.number
        first = (pairs >> np.uint64(32)).astype(np.int64)
        second = block.words[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)].astype(np.uint32)
        pair_shards = (home[first] + ((second.astype(np.int64) * spread[first]) >> 32)) % self.number
        w, p = np.argsort(word_shards, kind="stable"), np.argsort(pair_shards, kind="stable")
        return words[w], word_shards[w], p, pair_shards[p]


def by_pair(triples: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order in which triples follow their pairs, and how many each pair, in ``order``, begins."""
    pair = (triples >> np.uint64(32)).astype(np.int64)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return np.argsort(rank[pair], kind="stable"), np.bincount(pair, minlength=len(order))[order].astype(np.uint32)


def ask(texts: pa.Array, training: np.ndarray, shards: Shards) -> Iterator[tuple[int, list[np.ndarray]]]:
    """What a block sends to each shard.

    Distinct words, how often training texts have each, how many of the shard's pairs each
    begins, the second words of these pairs (half of their hash), and how often training
    texts have the pair; then how many triples each pair begins, their third words and
    how often training texts have the triple. A common word goes to all its shards, also
    without a pair there.
    """
    block = read_block(texts)
    pairs, place = block.pairs()
    words, word_shards, order, pair_shards = shards.deal(block, pairs)
    learn = training[block.text]
    word_counts = np.bincount(block.tokens[learn], minlength=len(block.words)).astype(np.uint32)
    pair_counts = np.bincount(place[learn], minlength=len(pairs)).astype(np.uint32)
    first = (pairs >> np.uint64(32)).astype(np.int64)[order]
    halves = (block.words >> np.uint64(32)).astype(np.uint32)  # they rise with the words
    second = halves[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)][order]
    pair_counts = pair_counts[order]
    triples, triple_place, inner = block.triples(place)
    triple_order, continued = by_pair(triples, order)
    third = halves[(triples & np.uint64(0xFFFFFFFF)).astype(np.int64)][triple_order]
    triple_counts = np.bincount(triple_place[learn[inner]], minlength=len(triples)).astype(np.uint32)[triple_order]
    triple_edges = np.concatenate([[0], np.cumsum(continued, dtype=np.int64)])
    asked_words, asked_pairs = (s * len(block.words) + w for s, w in ((word_shards, words), (pair_shards, first)))
    begun = np.diff(np.searchsorted(asked_pairs, asked_words), append=len(pairs)).astype(np.uint32)
    edges, pair_edges = (np.searchsorted(s, np.arange(shards.number + 1)) for s in (word_shards, pair_shards))
    for shard in range(shards.number):
        w, p = slice(edges[shard], edges[shard + 1]), slice(pair_edges[shard], pair_edges[shard + 1])
        t = slice(triple_edges[p.start], triple_edges[p.stop])
        if w.stop > w.start:
            of_words = [block.words[words[w]], word_counts[words[w]], begun[w]]
            yield shard, [*of_words, second[p], pair_counts[p], continued[p], third[t], triple_counts[t]]


def shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of the hash, so sorted words have rising shards."""
    return ((words >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def answer(asked: list[list[np.ndarray]], n_tokens: int) -> Iterator[list[np.ndarray]]:
    """Build one shard's trie from all blocks' counts and answer each block.

    The answer gives each word's count and the weight of the second word's own
    probability after it, each pair's code in the trie and the weight it leaves to shorter
    contexts, and each triple's code. Of a common word's weight it
    gives what this shard's pairs leave; the weights of all its shards add up. A word
    begins as many pairs as it has tokens, so every shard knows that total; a pair begins
    as many triples as it occurs, unless it ends a text.
    """
    sizes = [(len(block[0]), len(block[3]), len(block[6])) for block in asked]  # words, pairs and triples
    words, word_counts, begun, second, pair_counts, continued, third, triple_counts = (np.concatenate(x) for x in zip(*asked, strict=True))
    del asked
    known, place = _distinct(words)
    counts = np.bincount(place, word_counts, len(known))
    first = np.repeat(place, begun)
    level, totals, rest = _build_level(first, second, pair_counts, counts, n_tokens)
    pair_place = level.locate(first, second).astype(np.int32)
    codes = level.codes_at(pair_place)
    del words, word_counts, begun, first, second, pair_counts, level
    pairs = np.repeat(pair_place, continued)
    level, _, pair_rest = _build_level(pairs, third, triple_counts, totals, n_tokens)
    triple_codes, seen = np.zeros(len(pairs), np.uint16), pairs >= 0
    triple_codes[seen] = level.find(pairs[seen], third[seen])
    pair_rest = np.where(pair_place >= 0, np.append(pair_rest, 1)[pair_place], 1).astype(np.float32)
    word_at = pair_at = triple_at = 0
    for n_words, n_pairs, n_triples in sizes:
        w, p = slice(word_at, word_at + n_words), slice(pair_at, pair_at + n_pairs)
        t = slice(triple_at, triple_at + n_triples)
        of_words = [counts[place[w]].astype(np.uint64), rest[place[w]].astype(np.float32)]
        yield [*of_words, codes[p], pair_rest[p], triple_codes[t]]
        word_at, pair_at, triple_at = w.stop, p.stop, t.stop


def _build_level(
    contexts: np.ndarray, successors: np.ndarray, times: np.ndarray, context_totals: np.ndarray, n_tokens: int
) -> tuple[TrieLevel, np.ndarray, np.ndarray]:
    """The trie level of successors that training texts have, by how many ``times`` each block has them.

    Returns the level, how often training texts have each of its successors, and the
    weight that each context leaves to shorter ones.
    """
    taught = times > 0
    keys, where = _distinct((contexts[taught].astype(np.uint64) << np.uint64(32)) | successors[taught])
    totals = np.bincount(where, times[taught], len(keys))
    del taught, where
    context = (keys >> np.uint64(32)).astype(np.int32)
    discount = _discount(np.count_nonzero(totals == 1), np.count_nonzero(totals == 2))
    rest = discount * np.bincount(context, minlength=len(context_totals)) / np.maximum(context_totals, 1)
    chances = (totals - discount) / context_totals[context]
    return TrieLevel(context, keys.astype(np.uint32), chances, len(context_totals), least_probability(n_tokens)), totals, rest


def score_texts(
    texts: pa.Array, answers: list[list[np.ndarray]], totals: tuple[int, int, int, int], shards: Shards
) -> dict[str, np.ndarray]:
    """Scores of a block's texts from the shards' answers, which come in the order of the shards."""
    n_tokens, n_words, once, twice = totals
    block = read_block(texts)
    pairs, place = block.pairs()
    words, _, order, _ = shards.deal(block, pairs)
    triples, triple_place, inner = block.triples(place)
    triple_order, _ = by_pair(triples, order)
    told_counts, told_rest, told_codes, told_pair_rest, told_triples = (np.concatenate(x) for x in zip(*answers, strict=True))
    counts, codes = np.empty(len(block.words)), np.empty(len(pairs), np.uint16)
    counts[words], codes[order] = told_counts, told_codes
    pair_rest, triple_codes = np.empty(len(pairs)), np.empty(len(triples), np.uint16)
    pair_rest[order], triple_codes[triple_order] = told_pair_rest, told_triples
    rest = np.where(counts > 0, np.bincount(words, told_rest, len(counts)), 1.0)
    discount = _discount(once, twice)
    unseen = discount * n_words / n_tokens if n_tokens else 1.0
    own = np.where(counts > 0, (counts - discount) / max(n_tokens, 1), unseen)
    before = np.roll(block.tokens, 1)
    least = least_probability(n_tokens)
    likely = probability(codes[place], least) + rest[before] * own[block.tokens]
    likely[inner] = probability(triple_codes[triple_place], least) + pair_rest[np.roll(place, 1)[inner]] * likely[inner]
    base = np.log10((counts + 1) / (n_tokens + n_words + 1))

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.text, values)

    return {
        "n_tokens": np.bincount(block.text),
        "n_known": total(counts[block.tokens] > 0).astype(np.int64),
        "base_score": total(base[block.tokens]),
        "score": total(np.log10(likely)),
    }


def score_documents(documents: DataFrame, held_out: Column, key: str = "doc_id") -> DataFrame:
    """Learn from all documents but those held out, and score every one.

    Returns per row the key, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (of them seen in training), ``train_tokens``, ``base_score`` (single words with one
    added to each count) and ``score`` (the model), both log10 probabilities. Null and
    empty texts hold only the end. Repeated rows count and are scored each.
    """
    rows = documents.select(F.col(key), "text", F.coalesce(~held_out, F.lit(True)).alias("training"))
    totals, common = count_words(rows)
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, shards = 1 + size // BLOCK_BYTES, Shards(1 + size // SHARD_BYTES, common)
    rows = rows.withColumn("block", F.pmod(F.xxhash64(key, "text"), F.lit(blocks)))
    columns = ["a", "b", "c", "d", "e", "f", "g", "h", "i"]
    answer_kinds = [np.uint64, np.float32, np.uint16, np.float32, np.uint16]
    answer_columns = columns[: len(answer_kinds)]

    def ask_shards(table: pa.Table) -> pa.Table:
        training = table["training"].to_numpy()
        parts = [(s, *pack_asked(p)) for s, p in ask(table["text"].combine_chunks(), training, shards)]
        asked = dict(zip(["shard", *columns], map(list, zip(*parts, strict=True)), strict=True))
        return pa.table({"shard": asked.pop("shard"), "block": [table["block"][0].as_py()] * len(parts)} | asked)

    def answer_blocks(frame: pd.DataFrame) -> pd.DataFrame:
        asked = map(unpack_asked, frame[columns].itertuples(index=False))
        answers = [[pack_numbers(x) for x in parts] for parts in answer(list(asked), totals[0])]
        return frame[["shard", "block"]].assign(**{c: [p[i] for p in answers] for i, c in enumerate(answer_columns)})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard").select(answer_columns).to_pylist()
        parts = [[unpack_numbers(v, k) for v, k in zip(a.values(), answer_kinds, strict=True)] for a in answers]
        scores = score_texts(table["text"].combine_chunks(), parts, totals, shards)
        return pa.table({key: table[key], "held_out": pc.invert(table["training"])} | scores)

    key_type = documents.schema[key].dataType.simpleString()
    payload, answer_payload = (", ".join(f"{c} binary" for c in names) for names in (columns, answer_columns))
    asked = rows.groupBy("block").applyInArrow(ask_shards, f"shard long, block long, {payload}")
    answers = asked.groupBy("shard").applyInPandas(answer_blocks, f"shard long, block long, {answer_payload}")
    schema = f"`{key}` {key_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumn("train_tokens", F.lit(totals[0]).cast("long"))
