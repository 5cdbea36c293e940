"""A count-min sketch of a whole corpus that tells which hashes may occur twice.

Every task sketches its own rows, Spark adds the partition sketches slice by
slice, and the driver gets one bit per cell: "at least two".  Counts are never
too low, so a hash that occurs twice is always reported; a rare single one is
reported as well, which costs work but no correctness.

The bits take at most ``2 * 2**MAX_CELL_BITS / 8`` bytes (128 MB).  Past that
size more single hashes get through, and callers sort them out exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BITS = 16
MAX_CELL_BITS = 29
_FLUSH = 1 << 21


class RepeatSketch:
    """Two rows of cells, each holding whether two or more hashes fell into it."""

    def __init__(self, bits, cell_bits: int) -> None:
        self.bits, self.cell_bits = bits, cell_bits

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may occur at least twice in the corpus."""
        bits = self.bits.value
        found = np.ones(len(hashes), bool)
        for cell in _cells(hashes, self.cell_bits):
            found &= (bits[cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1
        return found


def _cells(hashes: np.ndarray, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash's cell in either row; the second row's cells follow the first's."""
    shift = np.uint64(64 - cell_bits)
    second = (hashes * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes << np.uint64(32))
    return hashes >> shift, (second >> shift) + np.uint64(1 << cell_bits)


def build_sketch(
    rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], expected: int
) -> RepeatSketch:
    """Sketch the hashes that ``hashes`` yields for the batches of ``rows``.

    ``expected`` is about how many there are; it sets the number of cells.
    """
    cell_bits = min(MAX_CELL_BITS, max(SLICE_BITS, int(np.ceil(np.log2(4 * max(expected, 1))))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            for cells in _cells(np.concatenate(held), cell_bits):
                cells = np.sort(cells)
                third = np.zeros(len(cells), bool)
                third[2:] = cells[2:] == cells[:-2]
                cells = cells[~third]
                slices = cells >> np.uint64(SLICE_BITS)
                firsts = np.flatnonzero(np.diff(slices, prepend=np.uint64(1 << 63)))
                steps, offsets = _pack((cells & np.uint64((1 << SLICE_BITS) - 1)).astype(np.int64), firsts)
                packed = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(steps)])
                yield pa.record_batch([pa.array(slices[firsts].astype(np.int32)), packed], ["slice", "cells"])
            held.clear()

        for found in hashes(batches):
            if len(found):
                held.append(found)
            if sum(map(len, held)) >= _FLUSH:
                yield from flush()
        if held:
            yield from flush()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch["slice"].to_pylist(), batch["cells"], strict=True):
                counts = np.bincount(_unpack(cells.as_buffer()), minlength=1 << SLICE_BITS)
                seen = np.packbits(counts > 0)
                if k not in once:
                    once[k], twice[k] = np.zeros_like(seen), np.zeros_like(seen)
                twice[k] |= np.packbits(counts > 1) | (once[k] & seen)
                once[k] |= seen
        for k, bits in twice.items():
            if bits.any():
                yield pa.record_batch([pa.array([k], pa.int32()), pa.array([bits.tobytes()], pa.binary())], ["slice", "bits"])

    slices = rows.mapInArrow(count, "slice int, cells binary").repartition("slice").mapInArrow(add, "slice int, bits binary")
    bits = np.zeros((2 << cell_bits) // 8, np.uint8)
    step = (1 << SLICE_BITS) // 8
    for k, part in slices.collect():
        bits[k * step : (k + 1) * step] = np.frombuffer(part, np.uint8)
    return RepeatSketch(rows.sparkSession.sparkContext.broadcast(bits), cell_bits)


def _pack(cells: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps between the sorted cells of each slice in bytes; 255 means a step goes on in the next byte."""
    steps = np.diff(cells, prepend=0)
    steps[firsts] = cells[firsts]
    ends = np.cumsum(steps // 255 + 1)
    packed = np.full(ends[-1], 255, np.uint8)
    packed[ends - 1] = steps % 255
    return packed, np.append(0, ends[np.append(firsts[1:], len(cells)) - 1]).astype(np.int32)


def _unpack(packed) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]
