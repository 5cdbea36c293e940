"""Remove passages of repeated words, keeping the first copy of each.

A count-min sketch of the corpus overestimates how often each window of words
occurs; only windows that it calls repeated are then grouped exactly.  The
sketch counts one short run of words per window, the window's minimizer: equal
windows choose the same run, so a window is never rarer than the sketch says,
and neighbouring windows mostly share one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.sketch import build_sketch
from shopcast.llm.tables import attach, keyed, text_bytes
from shopcast.llm.text import (
    WHITE_SPACE, RollingHash, chunks, covered, minima, rows_of, windows_inside, within, word_bytes, words,
)


def remove_repeated_windows(documents: DataFrame, window: int = 20) -> DataFrame:
    """Drop each word that lies in a window whose words also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one.  Words are runs without white space, compared as they are; windows are
    judged on the input.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the kept words joined by single spaces.

    Null and empty texts have no words.  A null id comes before all others.
    Rows that repeat in full keep the same words; rows that share an id but not
    the text are ordered by a hash of the text.
    """
    inside = word_bytes(WHITE_SPACE)
    run = max(1, window // 2)
    first_hash, second_hash = RollingHash(1), RollingHash(2)

    def parts(texts: pa.Array):
        """Chunks with their words, word hashes, run hashes, windows and the run each window chose."""
        for chunk in chunks(texts):
            found = words(chunk, inside)
            hashes = first_hash.of_bytes(chunk.data, found.starts, found.ends)
            runs = first_hash.runs(hashes, run)
            windows = windows_inside(found.offsets, window)
            yield chunk, found, hashes, runs, windows, minima(runs, window - run + 1)[windows]

    def chosen_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for *_, runs, _, chosen in parts(batch["text"]):
                yield runs[np.unique(chosen)]

    texts = keyed(documents)
    sketch = build_sketch(texts.select("text"), chosen_runs, text_bytes(texts) // 30)

    # A place is the text hash and, in the lower half, the window's first word.
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, found, hashes, runs, windows, chosen in parts(batch["text"]):
                repeated = sketch.repeated(runs[chosen])
                windows = windows[repeated]
                if not len(windows):
                    continue
                row = rows_of(found.offsets)[windows]
                key = batch.slice(chunk.first, chunk.last - chunk.first)
                text_hash = np.asarray(key["text_hash"]).astype(np.int64)[row]
                yield pa.record_batch(
                    [
                        pa.array(first_hash.runs(hashes, window)[windows].view(np.int64)),
                        pa.array((second_hash.runs(hashes, window)[windows] >> np.uint64(32)).astype(np.int32)),
                        key["doc_id"].take(pa.array(row)),
                        pa.array((text_hash << 32) + windows - found.offsets[row]),
                    ],
                    ["a", "b", "doc_id", "place"],
                )

    firsts = (
        texts.mapInArrow(candidates, "a long, b int, doc_id long, place long")
        .groupBy("a", "b")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"))
        .groupBy(F.col("first.doc_id"), F.shiftright("first.place", 32).cast("int").alias("text_hash"))
        .agg(F.collect_list(F.col("first.place").bitwiseAND(0x7FFFFFFF).cast("int")).alias("firsts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, found, _, runs, windows, chosen in parts(batch["text"]):
                n = chunk.last - chunk.first
                firsts = batch["firsts"].slice(chunk.first, n)
                first = np.asarray(firsts.flatten()) + np.repeat(found.offsets[:-1], np.asarray(firsts.value_lengths().fill_null(0)))
                repeated = np.zeros(len(found.starts) + 1, bool)
                repeated[windows[sketch.repeated(runs[chosen])]] = True
                repeated[first.astype(np.int64)] = False
                removed = covered(len(found.starts), np.flatnonzero(repeated), window)
                kept = np.diff(np.searchsorted(np.flatnonzero(~removed), found.offsets))
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(chunk.first, n),
                        pa.array(np.diff(found.offsets)),
                        pa.array(np.diff(found.offsets) - kept),
                        joined(chunk, found.starts[~removed], found.ends[~removed]),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return attach(texts, firsts).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def joined(chunk, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given words of each text, joined by single spaces."""
    offsets = np.searchsorted(starts, chunk.offsets)
    spaced = np.cumsum(np.append(0, ends - starts + 1))
    out = np.full(spaced[-1], 0x20, np.uint8)
    out[~_at(len(out), spaced[1:] - 1)] = chunk.data[within(len(chunk.data), starts, ends)]
    lows, highs = spaced[offsets[:-1]], spaced[offsets[1:]]
    full = highs > lows
    last = np.zeros(len(out), bool)
    last[highs[full] - 1] = True
    bounds = np.append(0, np.cumsum(highs - lows - full)).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_string(), len(full), [None, pa.py_buffer(bounds), pa.py_buffer(out[~last])]
    ).cast(pa.string())


def _at(length: int, places: np.ndarray) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[places] = True
    return mask
