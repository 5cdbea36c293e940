"""Array helpers for texts in Arrow batches: words, rolling hashes, minimizers.

A batch is cut into chunks of a few megabytes, so the arrays a task holds do
not depend on how many rows Spark puts in a batch.  One text longer than a
chunk forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: Bytes outside words when words are runs without white space.
WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
#: Bytes outside words when words are letters and digits; all non-ASCII counts as letters.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def word_bytes(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


class Chunk(NamedTuple):
    """Texts first to last-1 of a batch: their bytes and each text's offset in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks; null texts count as empty."""
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words of a chunk: byte spans, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words(chunk: Chunk, inside: np.ndarray) -> Words:
    """Maximal runs of word bytes; no word spans two texts."""
    mask = inside[chunk.data]
    edges = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < len(mask))]
    begins, stops = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    begins[edges] = mask[edges]
    stops[:-1] &= ~mask[1:]
    stops[edges - 1] = mask[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, chunk.offsets))


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """For each element, the text it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def windows_inside(offsets: np.ndarray, width: int) -> np.ndarray:
    """Starts of all runs of ``width`` elements that lie within one text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    skipped = np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(counts.sum()) + skipped


def runs_inside(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The same starts, and where each text's begin among them."""
    return windows_inside(offsets, width), np.append(0, np.cumsum(np.maximum(np.diff(offsets) - width + 1, 0)))


def covered(length: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``length`` elements lie in a run of ``width`` beginning at one of ``starts``."""
    marks = np.zeros(length + 1, np.int32)
    marks[starts] += 1
    marks[starts + width] -= 1
    return np.cumsum(marks[:-1]) > 0


def within(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` elements lie in one of the given disjoint, sorted spans."""
    marks = np.zeros(length + 1, np.int8)
    marks[starts] += 1
    marks[ends] -= 1
    return np.cumsum(marks[:-1], dtype=np.int8) > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """64-bit polynomial hashes of many spans at once, by differences of one running sum."""

    def __init__(self, seed: int = 0) -> None:
        self.seed = seed
        random = np.random.default_rng(seed)
        self.table = random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(random.integers(1 << 60, 1 << 61)) * 8 + 5
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __reduce__(self):
        return RollingHash, (self.seed,)

    def spans(self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair; equal sequences get equal hashes."""
        if len(self.powers) <= len(values):
            size = max(CHUNK_BYTES + 1, 2 * len(values))
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base % (1 << 64), np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.inverses[: len(total)][starts])

    def of_bytes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte span."""
        return self.spans(self.table[data], starts, ends)

    def runs(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hash of every run of ``width`` neighbouring values."""
        if len(values) < width:
            return np.zeros(0, np.uint64)
        last = len(values) - width + 1
        return self.spans(values, slice(0, last), slice(width, width + last))


def minima(keys: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` keys, the position of its smallest key, the first of equals.

    The choice depends on the keys alone, so equal runs choose the same place.
    """
    if len(keys) < width:
        return np.zeros(0, np.int64)
    least = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
