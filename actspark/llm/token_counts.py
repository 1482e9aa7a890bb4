"""Token counts by heap-and-linked-list byte-pair merging.

The count of a text is its number of initial symbols minus the merges made: the
symbols form a linked list, a heap yields the adjacent pair of lowest rank, and no
token ids are produced. Characters outside the vocabulary count one token a byte.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank inside pieces
KNOWN_WORDS = 1_000_000  # counted words that a Python worker keeps before it starts afresh


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class TokenCounter:
    """Counts the tokens that a sentencepiece BPE model gives a text.

    The model must keep texts as they are but for a blank put in front, and have no
    piece that continues past a blank or holds a line feed; both are checked.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        pieces = {library.id_to_piece(i): library.get_score(i) for i in ids if i not in special}
        if library.normalize("a  Åﬁ ") != SPACE + f"a{SPACE}{SPACE}Åﬁ{SPACE}":
            raise ValueError("models that normalise texts are not supported")
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("models whose pieces span words or lines are not supported")
        # Merges pop by falling score; ranks turn that into a rising order.
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in pieces.items()}
        self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = self.words(SPACE + text.replace(" ", SPACE))
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.count_word(word)
        return sum(map(known.__getitem__, words))

    def count_word(self, word: str) -> int:
        ranks = self.ranks
        if word in ranks and len(word) == 1:
            return 1
        symbols = [*word]
        size = len(symbols)
        total = sum(1 if s in ranks else len(s.encode()) for s in symbols)
        after = [*range(1, size), -1]
        before = [*range(-1, size - 1)]
        heap = [(ranks[p], i, p) for i in range(size - 1) if (p := symbols[i] + symbols[i + 1]) in ranks]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if not symbols[i] or j < 0 or len(symbols[i]) + len(symbols[j]) != len(pair) or symbols[i] + symbols[j] != pair:
                continue
            total -= 1
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (p := pair + symbols[k]) in ranks:
                    heappush(heap, (ranks[p], i, p))
            h = before[i]
            if h >= 0 and (p := symbols[h] + pair) in ranks:
                heappush(heap, (ranks[p], h, p))
        return total


@functools.lru_cache(maxsize=1)
def worker_counter(model: bytes) -> TokenCounter:
    """The counter that all tasks of a Python worker share, with the words it knows."""
    return TokenCounter(model)


def count_column(spark: SparkSession, text: Column | str, model: bytes) -> Column:
    """Number of tokens (``long``) of a text column; null and empty texts have none."""
    shared: Broadcast[bytes] = spark.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = worker_counter(shared.value)
        for batch in batches:
            yield pa.array([counter.count(value.as_py() or "") for value in batch], pa.int64())

    return count(text)
