"""Fill-in-the-middle: texts cut at two line ends and put in another order.

To find the line ends, a text is divided into chunks where a rolling hash of the last
bytes is small, so that passages shared by many texts give the same chunks. A chunk's
lines and characters are counted once and kept by its content. Adding up the chunks'
counts shows which chunk holds a cut, and only that one is searched.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ROLLED = (1, 2, 4, 8)  # doublings of the rolling hash's window, up to 16 bytes
CHUNK_BYTES = 512  # between ends of chunks, on average
LEAST_BYTES = 32  # between candidates; keeps runs of one character in few chunks
KEPT_BYTES = 32 << 20  # of chunks that a worker keeps counts for
BYTE_VALUES = np.frombuffer(hashlib.shake_128(b"chunk ends").digest(512), np.uint16)
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that don't begin a character


def characters(raw: bytes) -> int:
    return len(raw.translate(None, INSIDE_CHARACTER))


def chunks(raw: bytes) -> list[bytes]:
    """Divide a text at ends that depend on the 16 bytes before them alone."""
    rolled = BYTE_VALUES[np.frombuffer(raw, np.uint8)]
    for width in ROLLED:
        rolled[width:] += rolled[:-width] << np.uint16(width)
    ends = np.flatnonzero(rolled < (1 << 16) // CHUNK_BYTES) + 1
    ends = ends[np.diff(ends, prepend=-LEAST_BYTES) >= LEAST_BYTES].tolist()
    return [raw[a:b] for a, b in zip([0, *ends], [*ends, len(raw)], strict=True) if a < b]


class ChunkCounts:
    """Line ends and characters of chunks, kept by content within a bound of bytes."""

    def __init__(self, kept_bytes: int = KEPT_BYTES):
        self.kept_bytes = kept_bytes
        self.held = 0
        self.counts: dict[bytes, tuple[int, int]] = {}

    def __getitem__(self, chunk: bytes) -> tuple[int, int]:
        found = self.counts.get(chunk)
        if found is None:
            found = chunk.count(b"\n"), characters(chunk)
            if self.held + len(chunk) > self.kept_bytes:
                self.counts.clear()
                self.held = 0
            if len(chunk) <= self.kept_bytes:
                self.counts[chunk] = found
                self.held += len(chunk)
        return found


class Lines:
    """Line ends of one text, found through the counts of its chunks."""

    def __init__(self, raw: bytes, known: ChunkCounts):
        self.parts = chunks(raw)
        counted = [known[part] for part in self.parts]
        self.ends = list(accumulate((n for n, _ in counted), initial=0))
        self.chars = list(accumulate((c for _, c in counted), initial=0))
        self.bytes = list(accumulate(map(len, self.parts), initial=0))
        self.n = self.ends[-1] + (raw != b"" and not raw.endswith(b"\n"))

    def after(self, line: int) -> tuple[int, int]:
        """Bytes and characters up to the end of the ``line``-th line; 0 is the text's start."""
        if line == 0:
            return 0, 0
        if line > self.ends[-1]:
            return self.bytes[-1], self.chars[-1]
        at = bisect_left(self.ends, line) - 1
        part, place = self.parts[at], 0
        for _ in range(line - self.ends[at]):
            place = part.index(b"\n", place) + 1
        return self.bytes[at] + place, self.chars[at] + characters(part[:place])


_known = ChunkCounts()  # lives as long as the Python worker


def _draws(key: str, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange_text(
    text: str, key: str, seed: int, percent: int = 100, suffix_first: int = 50, known: ChunkCounts = _known
) -> tuple:
    """Lines, form, output, and characters of the prefix and the middle of one text.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these as ``spm``:
    suffix, prefix, middle; the others as ``psm``. Empty texts, and those that contain a
    marker already, stay ``plain``. The key and the seed decide.
    """
    raw = text.encode()
    lines = Lines(raw, known)
    first, second, taken, form = _draws(key, seed)
    if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or taken % 100 >= percent:
        return lines.n, "plain", text, None, None
    start, end = sorted((first % (lines.n + 1), second % (lines.n + 1)))
    (a, before), (b, through) = lines.after(start), lines.after(end)
    prefix, middle, suffix = raw[:a].decode(), raw[a:b].decode(), raw[b:].decode()
    if form % 100 < suffix_first:
        return lines.n, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", before, through - before
    return lines.n, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", before, through - before


RESULT = pa.struct(
    [("n", pa.int64()), ("form", pa.string()), ("output", pa.large_string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
)


def rearrange(text: Column, key: Column, seed: int, percent: int = 100, suffix_first: int = 50) -> Column:
    """A struct of ``n`` (lines), ``form``, ``output``, ``prefix_chars`` and ``middle_chars``; see ``rearrange_text``.

    Null texts are empty ones; a null key counts as an empty one. Repeated rows give equal results.
    """

    @F.arrow_udf("n long, form string, output string, prefix_chars long, middle_chars long")
    def moved(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = [
            rearrange_text(t.as_py(), k.as_py(), seed, percent, suffix_first) for t, k in zip(texts, keys, strict=True)
        ]
        columns = list(zip(*rows, strict=True)) or [()] * len(RESULT)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT, strict=True)], fields=list(RESULT))

    return moved(F.coalesce(text, F.lit("")), F.coalesce(key.cast("string"), F.lit("")))


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. Markers never occur in rearranged texts, so they part it."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
