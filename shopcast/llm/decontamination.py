"""Find test items inside long documents by MinHash containment search.

A short item has hardly any resemblance to a whole long document, so items are
split by size, and for each size class documents are seen as overlapping
segments of about twice that size.  Items and segments that agree in one of
``HASHES`` minimum hashes are candidates, and each candidate is verified by the
exact share of the item's shingles that the document contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.tables import KEY, keyed, matching
from shopcast.llm.text import NOT_ALPHANUMERIC, RollingHash, chunks, lower_ascii, runs_inside, word_bytes, words

#: An item with 80 % of its shingles in a segment is missed with a chance below 1 in 20,000.
HASHES = 48
#: Items are compared in blocks of about this many bytes, each with one pass over the documents.
BLOCK_BYTES = 16 << 20
FOUND = "doc_id long, text_hash int, item_id long, n_shingles long, n_found long"


def _multipliers() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 62, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: pa.Array, size: int) -> Iterator[tuple]:
    """Chunks with the hashes of all shingles and where each text's begin."""
    inside, rolling = word_bytes(NOT_ALPHANUMERIC), RollingHash(5)
    for chunk in chunks(texts):
        data = lower_ascii(chunk.data)
        found = words(chunk._replace(data=data), inside)
        hashes = rolling.runs(rolling.of_bytes(data, found.starts, found.ends), size)
        places, offsets = runs_inside(found.offsets, size)
        yield chunk, hashes[places], offsets


class Items:
    """Test items with their shingles, and each size class's minimum hashes."""

    def __init__(self, rows: list[tuple[int | None, str | None]], size: int) -> None:
        self.ids, self.shingles = [], []
        ids = [i for i, _ in rows]
        for chunk, hashes, offsets in _shingles(pa.array([text for _, text in rows], pa.string()), size):
            for i in range(chunk.last - chunk.first):
                if len(own := np.unique(hashes[offsets[i] : offsets[i + 1]])):
                    self.ids.append(ids[chunk.first + i])
                    self.shingles.append(own)
        sizes = np.array([len(x) for x in self.shingles], np.int64)
        levels = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        self.levels = {}
        for level in np.unique(levels):
            own = np.flatnonzero(levels == level)
            least = np.array([[(self.shingles[i] * m).min() for m in _multipliers()] for i in own])
            self.levels[int(level)] = [(values := np.sort(column), own[np.argsort(column)], _filter(values)) for column in least.T]


def _filter(values: np.ndarray) -> np.ndarray:
    """Which leading 16 bits the values have."""
    found = np.zeros(1 << 16, bool)
    found[values >> np.uint64(48)] = True
    return found


def find_test_items(documents: DataFrame, items: DataFrame, least: float = 0.8, shingle: int = 5) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    An item (``item_id``, ``text``) counts as contained when the document has at
    least ``least`` of its distinct shingles of ``shingle`` words; the case
    of A-Z and punctuation do not matter.  Returns ``doc_id``, ``text_hash``, ``item_id``, ``n_shingles``
    (of the item) and ``n_found``, once per pair of rows.  Items and documents
    with fewer than ``shingle`` words, null or empty ones included, never match.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    rows = keyed(documents)
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        part = _search(rows, part.selectExpr("cast(item_id as long)", "cast(text as string)").collect(), least, shingle)
        found = part if found is None else found.unionByName(part)
    return found


def _search(documents: DataFrame, items: list, least: float, shingle: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(vars(Items([tuple(r) for r in items], shingle)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = SimpleNamespace(**shared.value)
        multipliers = _multipliers()
        for batch in batches:
            for chunk, hashes, offsets in _shingles(batch["text"], shingle):
                pairs = candidates(items, multipliers, hashes, offsets) if len(hashes) and items.ids else []
                out, last, own = [], -1, None
                for row, item in pairs:
                    if row != last:
                        last, own = row, np.sort(hashes[offsets[row] : offsets[row + 1]])
                    wanted = items.shingles[item]
                    at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    n = int((own[at] == wanted).sum())
                    if n >= least * len(wanted) - 1e-9:
                        out.append((chunk.first + row, items.ids[item], len(wanted), n))
                if out:
                    rows, ids, sizes, counts = zip(*out, strict=True)
                    columns = [*batch.select(list(KEY)).take(pa.array(rows)).columns, *(pa.array(x, pa.int64()) for x in (ids, sizes, counts))]
                    yield pa.record_batch(columns, [*KEY, "item_id", "n_shingles", "n_found"])

    return documents.mapInArrow(search, FOUND)


def candidates(items: Items | SimpleNamespace, multipliers: np.ndarray, hashes: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """Sorted pairs of a text and an item of which some segment shares a minimum hash."""
    found = set()
    for level in items.levels:
        width = 1 << level
        counts = -(-np.diff(offsets) // width)
        row = np.repeat(np.arange(len(counts)), counts)
        blocks = offsets[row] + width * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
        joined = np.flatnonzero(row[1:] == row[:-1])
        for multiplier, (values, owners, leading) in zip(multipliers, items.levels[level], strict=True):
            least = np.minimum.reduceat(hashes * multiplier, blocks)
            pairs = least.copy()
            pairs[joined] = np.minimum(least[joined], least[joined + 1])
            maybe = np.flatnonzero(leading[pairs >> np.uint64(48)])
            low, high = np.searchsorted(values, pairs[maybe]), np.searchsorted(values, pairs[maybe], "right")
            for k in np.flatnonzero(high > low):
                found.update((int(row[maybe[k]]), int(item)) for item in owners[low[k] : high[k]])
    return sorted(found)


def without_test_items(documents: DataFrame, items: DataFrame, least: float = 0.8, shingle: int = 5) -> DataFrame:
    """The documents, all columns kept, whose text contains no test item."""
    return matching(documents, find_test_items(documents, items, least, shingle), "left_anti")
