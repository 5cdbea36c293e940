"""Ranked word search: the documents that best match each of many short texts.

A term's weight grows with its rarity, and its part of a document's score
levels off as it repeats, sooner in short documents (BM25 in whole numbers).

Every task keeps, for its own documents, one list per query term with the
documents sorted by that part.  An item's lists are read from the top, and each
document met is looked up directly in the other lists, which marks its places
there as seen.  Up to a list's best position all places are seen, so a document
not met yet scores no more than the parts at the best positions add up to.  Once
that sum is below the last score that would be returned, reading stops.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm.text import NOT_ALPHANUMERIC, RollingHash, chunks, lower_ascii, word_bytes, words

#: Items are searched for in blocks of at most this many bytes of text; each block reads the documents once more.
BLOCK_BYTES = 1 << 24
#: List entries a task gathers before it searches them.
HELD_ENTRIES = 1 << 22
#: Entries read from the top of each list in the first step; every further step doubles them.
FIRST_STEP = 16
RESULT = "item_id long, rank int, doc_id long, score long"


class Query(NamedTuple):
    """An item and its terms, as places in the block's sorted term list, with their numbers of occurrences."""

    item: int | None
    terms: np.ndarray
    repeats: np.ndarray


def term_hashes(texts: pa.Array) -> Iterator[tuple]:
    """Chunks with the hashes of their terms, and where each text's terms begin."""
    inside, rolling = word_bytes(NOT_ALPHANUMERIC), RollingHash(21)
    for chunk in chunks(texts):
        data = lower_ascii(chunk.data)
        found = words(chunk._replace(data=data), inside)
        yield chunk, rolling.of_bytes(data, found.starts, found.ends), found.offsets


def queries_of(items: list[tuple[int | None, str | None]]) -> tuple[np.ndarray, list[Query]]:
    """The sorted distinct terms of all items, and each item's own."""
    per_item = []
    for _, hashes, offsets in term_hashes(pa.array([text for _, text in items], pa.large_string())):
        per_item += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in per_item)]))
    found = [Query(item, np.searchsorted(terms, own), counts) for (item, _), (own, counts) in zip(items, per_item, strict=True)]
    return terms, found


def _occurrences(hashes: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a text and a query term in it, with the number of occurrences."""
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[place] == hashes)
    text = np.searchsorted(offsets, hit, "right") - 1
    pairs, counts = np.unique(text * len(terms) + place[hit], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts


class ImpactLists:
    """For each term, the documents that hold it, by falling part of the score, then by id."""

    def __init__(self, term: np.ndarray, document: np.ndarray, part: np.ndarray, terms: int) -> None:
        order = np.lexsort((document, -part, term))
        self.documents, self.parts = document[order], part[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))
        #: The same entries by document, to find a document's place in a list directly.
        self.by_document = np.lexsort((self.documents, term[order]))
        self.sorted = self.documents[self.by_document]

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` documents with the highest scores above 0, as (score, document)."""
        lists = [(a, b, n) for a, b, n in zip(self.bounds[terms], self.bounds[terms + 1], repeats, strict=True) if b > a]
        seen = [np.zeros(b - a + 1, bool) for a, b, _ in lists]
        positions = [0] * len(lists)
        met, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, FIRST_STEP
        while lists:
            fresh = np.unique(np.concatenate([self.documents[a + depth : min(a + depth + step, b)] for a, b, _ in lists]))
            fresh = fresh[~np.isin(fresh, met)]
            depth, step = depth + step, 2 * step
            total, limit = np.zeros(len(fresh), np.int64), 0
            for i, (a, b, n) in enumerate(lists):
                at = a + np.searchsorted(self.sorted[a:b], fresh)
                held = np.flatnonzero(self.sorted[np.minimum(at, b - 1)] == fresh)
                place = self.by_document[at[held]]
                total[held] += self.parts[place] * n
                seen[i][place - a] = True
                positions[i] += int(np.argmin(seen[i][positions[i] :]))
                limit += int(self.parts[a + positions[i]] * n) if a + positions[i] < b else 0
            met, scores = np.concatenate([met, fresh]), np.concatenate([scores, total])
            order = np.lexsort((met, -scores))[:k]
            if not limit or (len(order) == k and scores[order[-1]] > limit):
                return [(int(scores[j]), int(met[j])) for j in order if scores[j] > 0]
        return []


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``documents`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    rank by the smaller doc_id.  Terms are runs of letters and digits, with A-Z
    in lower case.  Null or empty texts match nothing.  Repeated items count
    once; an id with several texts gets one ranking for each.  Repeated
    documents are documents of their own.
    """
    documents = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    items = items.selectExpr("cast(item_id as long) item_id", "cast(text as string) text").distinct()
    found, block, size = [], [], 0
    for item in items.toLocalIterator():
        block.append((item.item_id, item.text))
        size += len(item.text or "")
        if size >= BLOCK_BYTES:
            found.append(_search_block(documents, block, k))
            block, size = [], 0
    if block or not found:
        found.append(_search_block(documents, block, k))
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result


def _search_block(documents: DataFrame, items: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    spark = documents.sparkSession
    terms, queries = queries_of(items)
    if not len(terms):
        return spark.createDataFrame([], RESULT)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents with each term; under -1 those with any term at all, under -2 all terms."""
        holders, filled, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, hashes, offsets in term_hashes(batch["text"]):
                holders += np.bincount(_occurrences(hashes, offsets, terms)[1], minlength=len(terms))
                filled, total = filled + int((np.diff(offsets) > 0).sum()), total + len(hashes)
        places = np.flatnonzero(holders)
        yield pa.record_batch([pa.array([-1, -2, *places], pa.int64()), pa.array([filled, total, *holders[places]], pa.int64())], ["place", "n"])

    counts = dict(documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    n_documents, n_terms = counts.get(-1, 0), counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(terms))]
    sent = spark.sparkContext.broadcast((terms, np.array(weights, np.int64), queries))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, queries = sent.value
        held: list[tuple] = []

        def flush() -> Iterator[pa.RecordBatch]:
            ids = np.concatenate([x[0] for x in held])
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            starts = np.append(0, np.cumsum([len(x[0]) for x in held]))
            document = np.concatenate([x[1] + start for x, start in zip(held, starts[:-1], strict=True)])
            lists = ImpactLists(np.concatenate([x[2] for x in held]), place[document], np.concatenate([x[3] for x in held]), len(terms))
            rows = [(i, ids[order[d]], s) for i, q in enumerate(queries) for s, d in lists.best(q.terms, q.repeats, k)]
            held.clear()
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch([pa.array(list(c), pa.int64()) for c in columns], ["query", "doc_id", "score"])

        for batch in batches:
            ids = batch["doc_id"].fill_null(-1).to_numpy()
            for chunk, hashes, offsets in term_hashes(batch["text"]):
                text, term, times = _occurrences(hashes, offsets, terms)
                m = 100 - 75 + (75 * np.diff(offsets) * n_documents) // max(n_terms, 1)
                held.append((ids[chunk.first : chunk.last], text, term, weights[term] * ((1000000000 * times) // (1000 * times + 8 * m[text]))))
                if sum(len(x[1]) for x in held) >= HELD_ENTRIES:
                    yield from flush()
        if held:
            yield from flush()

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = documents.mapInArrow(rank, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(best))
    names = spark.createDataFrame([(i, q.item) for i, q in enumerate(queries)], "query long, item_id long")
    return ranked.where(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
