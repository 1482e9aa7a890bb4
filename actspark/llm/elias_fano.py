"""A level of an n-gram trie in Elias-Fano form, memory-mapped.

Contexts are numbered. Their successors stand one context after the other, sorted
within each, and a pointer tells where each context begins. Pointers never fall, and
neither do successors once their context's number is put in front; such a sequence is
stored as packed low bits and a bitmap of high bits, in about two bits more per value
than the gaps need. Each successor has a probability in two bytes, in equal steps of its logarithm
from the least one that can occur.
"""

from __future__ import annotations

import tempfile

import numpy as np

STEP = 1 << 16  # values whose bits are spread out at once, a byte each; a multiple of 8
LEVELS = 65534  # steps between the least probability and one; code 0 means absent


def pack(values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Elias-Fano form of a rising sequence of unsigned 64-bit values: length, low bits, and both parts."""
    n = len(values)
    if not n:
        return 0, 0, b"", b""
    low_bits = max(0, int(values[-1]) // n).bit_length()
    octets = (values & np.uint64((1 << low_bits) - 1)).astype("<u8").view(np.uint8).reshape(n, 8)
    parts = (np.unpackbits(octets[i : i + STEP], axis=1, bitorder="little")[:, :low_bits] for i in range(0, n, STEP))
    low = b"".join(np.packbits(part, bitorder="little").tobytes() for part in parts)
    places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, np.uint8)
    high[places] = 1
    return n, low_bits, low, np.packbits(high, bitorder="little").tobytes()


def unpack(n: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    if not n:
        return np.empty(0, np.uint64)
    places = np.flatnonzero(np.unpackbits(high, bitorder="little"))
    values = (places - np.arange(n)).astype(np.uint64) << np.uint64(low_bits)
    for start in range(0, n, STEP):
        size = min(STEP, n - start)
        bits = np.zeros((size, 64), np.uint8)
        part = low[start * low_bits // 8 :]
        bits[:, :low_bits] = np.unpackbits(part, count=size * low_bits, bitorder="little").reshape(size, low_bits)
        values[start : start + size] |= np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return values


class TrieLevel:
    """Successors of numbered contexts, kept in a file that vanishes with the level."""

    PAGE = 1 << 16  # successors that are packed together, so that a search reads few at a time

    def __init__(
        self, contexts: np.ndarray, successors: np.ndarray, probabilities: np.ndarray, n_contexts: int, least: float
    ):
        """Rows are sorted by context, then successor; successors are unsigned 32-bit.

        No probability is below ``least``, which is below one.
        """
        pointers = np.searchsorted(contexts, np.arange(n_contexts + 1)).astype(np.uint64)
        codes = (1 + np.rint((1 - np.log(probabilities) / np.log(least)) * LEVELS)).astype("<u2")
        self.file = tempfile.TemporaryFile()
        self.parts: list[tuple[int, int, int, int, int]] = []
        self._add(pointers)
        for start in range(0, len(contexts), self.PAGE):
            page = slice(start, start + self.PAGE)
            above = (contexts[page] - contexts[start]).astype(np.uint64)
            self._add((above << np.uint64(32)) | successors[page].astype(np.uint64))
        codes_at = self.file.tell()
        self.file.write(codes.tobytes() + b"\0")
        self.file.flush()
        self.map = np.memmap(self.file, np.uint8, "r")
        self.codes = self.map[codes_at : codes_at + codes.nbytes].view("<u2")

    def _add(self, values: np.ndarray) -> None:
        n, low_bits, low, high = pack(values)
        self.parts.append((n, low_bits, self.file.tell(), len(low), len(high)))
        self.file.write(low + high)

    def _read(self, part: int) -> np.ndarray:
        n, low_bits, at, low, high = self.parts[part]
        return unpack(n, low_bits, self.map[at : at + low], self.map[at + low : at + low + high])

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Code of each successor after its context, 0 if absent."""
        return self.codes_at(self.locate(contexts, successors))

    def codes_at(self, places: np.ndarray) -> np.ndarray:
        found = np.zeros(len(places), np.uint16)
        found[places >= 0] = self.codes[places[places >= 0]]
        return found

    def locate(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Place of each successor after its context, -1 if absent; it is the successor's number as a context of the next level.

        A search is confined to the stretch between its context's pointers; the page
        by page reading serves all searches that end there together.
        """
        pointers = self._read(0).astype(np.int64)
        low, high = pointers[contexts], pointers[contexts + 1]
        found = np.full(len(contexts), -1)
        order = np.argsort(low, kind="stable")
        starts, ends = low[order], np.maximum.accumulate(high[order]) if len(order) else high
        for part in range(1, len(self.parts)):
            first = (part - 1) * self.PAGE
            page = self._read(part)
            here = order[np.searchsorted(ends, first, "right") : np.searchsorted(starts, first + len(page))]
            if not len(here):
                continue
            base = np.searchsorted(pointers, first, "right") - 1
            here = here[contexts[here] >= base]
            wanted = ((contexts[here] - base).astype(np.uint64) << np.uint64(32)) | successors[here].astype(np.uint64)
            at = np.minimum(np.searchsorted(page, wanted), len(page) - 1)
            hit = page[at] == wanted
            found[here[hit]] = first + at[hit]
        return found


def probability(codes: np.ndarray, least: float) -> np.ndarray:
    """Probability that a code stands for in a level with this least one; code 0 stands for zero."""
    return np.where(codes > 0, least ** (1 - (codes.astype(float) - 1) / LEVELS), 0.0)
