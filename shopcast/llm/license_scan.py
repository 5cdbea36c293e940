"""Find licence notices in documents, whole or in part.

All notices form one generalised suffix automaton over words.  Reading a
document through it gives, at every word, the longest run of words ending there
that occurs in some notice.  Long runs that follow each other in one notice are
chained into a span, and a span that covers enough of its notice labels the
document.  Licences share many sentences, so of overlapping spans only the one
with most words of its notice counts.  Words that no notice has break every run, so whole arrays of words
are skipped without entering the automaton.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopcast.llm.license_texts import NOTICES, PHRASES
from shopcast.llm.text import NOT_ALPHANUMERIC, RollingHash, chunks, lower_ascii, rows_of, word_bytes, words

RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label:string,first:long,last:long,share:double>>"
)


class SuffixAutomaton:
    """All runs of words of several texts; each state knows where its runs end."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        places: list[set[tuple[int, int]]] = [set()]
        for number, text in enumerate(texts):
            last = 0
            for position, word in enumerate(text, 1):
                last = self._extend(last, word)
                places += [set() for _ in range(len(self.next) - len(places))]
                places[last].add((number, position))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            places[self.link[state]] |= places[state]
        self.places = [sorted(x) for x in places]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` whose longest run is one longer than that of ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, text: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest run that ends there."""
        state = length = 0
        for word in text:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: list[tuple[str, str]] | None = None,
    least_run: int = 4,
    least_share: float = 0.6,
    gap: int = 20,
) -> DataFrame:
    """Label each document with the licences that it names or quotes.

    Words are runs of letters and digits, A-Z in lower case.  Returns
    ``doc_id``, ``n_words``; ``n_base``, ``first_word``, ``last_word`` (places
    of ``phrases`` and their first and last start, counted from 0, null without
    any); ``base_labels`` (of phrases) and ``labels`` (of notices as well),
    sorted and joined by commas; ``score``, the largest share of a phrase or
    notice found; and the ``spans`` of notices.

    A notice counts when runs of at least ``least_run`` of its words, in its
    order and no more than ``gap`` words apart, cover ``least_share`` of it, and
    no overlapping notice has more words there.  Of equals the larger share
    counts, then the licence with more words in the whole document.
    Null texts count as empty and have no labels.
    """
    inside, rolling = word_bytes(NOT_ALPHANUMERIC), RollingHash(4)
    known = [*(phrases or PHRASES).items()]
    sources = [(label, text, True) for text, label in known] + [(label, text, False) for label, text in notices or NOTICES]
    hashed = []
    for chunk in chunks(pa.array([text for _, text, _ in sources]), 1):
        data = lower_ascii(chunk.data)
        found = words(chunk._replace(data=data), inside)
        hashed.append(rolling.of_bytes(data, found.starts, found.ends))
    vocabulary = np.unique(np.concatenate(hashed))
    texts = [np.searchsorted(vocabulary, x).tolist() for x in hashed]
    automaton = SuffixAutomaton(texts)
    shortest = min(least_run, *(len(t) for t, (*_, whole) in zip(texts, sources, strict=True) if whole))
    wholes: list[list[tuple[int, int]]] = [[] for _ in automaton.next]
    for state in sorted(range(1, len(wholes)), key=automaton.length.__getitem__):
        own = {(end, n) for n, end in automaton.places[state] if sources[n][2] and end == len(texts[n]) <= automaton.length[state]}
        wholes[state] = sorted(own.union(wholes[automaton.link[state]]))
    ends_in: list[dict[int, list[int]]] = [{} for _ in automaton.next]
    for state, places in enumerate(automaton.places):
        for n, end in places if automaton.length[state] >= least_run else ():
            if not sources[n][2]:
                ends_in[state].setdefault(n, []).append(end)
    del automaton.places

    def judge(runs: list[tuple[int, list[int]]]) -> tuple:
        """Result fields of one document from its runs of known words, each with its first word's number."""
        starts, labels, score = [], set(), 0.0
        chains: dict[int, list[int]] = {}
        spans = []

        def close(n: int) -> None:
            first, last, _, count = chains.pop(n)
            spans.append({"label": sources[n][0], "first": first, "last": last, "share": min(1.0, count / len(texts[n])), "count": count})

        for first, run in runs:
            steps = [*automaton.matches(run), (0, 0)]
            for i, (state, length) in enumerate(steps[:-1]):
                for size, n in wholes[state]:
                    if size <= length:
                        starts.append(first + i - size + 1)
                        labels.add(sources[n][0])
                if length < least_run or steps[i + 1][1] > length:
                    continue
                last = first + i
                for n, ends in ends_in[state].items():
                    end = next((e for e in ends if n in chains and e > chains[n][2]), ends[0])
                    if n in chains and (last - length - chains[n][1] > gap or end <= chains[n][2]):
                        if end <= chains[n][2] and last - length < chains[n][1]:
                            continue
                        close(n)
                        end = ends[0]
                    if n in chains:
                        fresh = min(length, end - chains[n][2], last - chains[n][1])
                        chains[n][1:] = [last, end, chains[n][3] + fresh]
                    else:
                        chains[n] = [last - length + 1, last, end, length]
        for n in [*chains]:
            close(n)
        base = ",".join(sorted(labels))
        score = max([1.0 if starts else 0.0, *(s["share"] for s in spans)])
        spans = _best([s for s in spans if s["share"] >= least_share])
        every = ",".join(sorted(labels | {s["label"] for s in spans}))
        return len(starts), min(starts, default=None), max(starts, default=None), base, every, score, spans

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                data = lower_ascii(chunk.data)
                found = words(chunk._replace(data=data), inside)
                hashes = rolling.of_bytes(data, found.starts, found.ends)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                is_known = vocabulary[place] == hashes
                row = rows_of(found.offsets)
                breaks = np.flatnonzero((np.diff(is_known, prepend=False) != 0) | (np.diff(row, prepend=-1) != 0))
                ends = np.append(breaks[1:], len(row))
                long = is_known[breaks] & (ends - breaks >= shortest) if len(breaks) else np.zeros(0, bool)
                runs: dict[int, list[tuple[int, list[int]]]] = {}
                for low, high in zip(breaks[long].tolist(), ends[long].tolist(), strict=True):
                    r = int(row[low])
                    runs.setdefault(r, []).append((low - int(found.offsets[r]), place[low:high].tolist()))
                n = chunk.last - chunk.first
                nothing = 0, None, None, "", "", 0.0, []
                columns = zip(*(judge(runs[i]) if i in runs else nothing for i in range(n)), strict=True)
                spans = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), spans]
                yield pa.record_batch(
                    [batch["doc_id"].slice(chunk.first, n), pa.array(np.diff(found.offsets))]
                    + [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"],
                )

    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(scan, RESULT)


def _best(spans: list[dict]) -> list[dict]:
    """The spans, in order, that overlap none with more words of its notice."""
    words_of = Counter()
    for span in spans:
        words_of[span["label"]] += span["count"]
    taken: list[dict] = []
    for span in sorted(spans, key=lambda s: (-s["count"], -s["share"], -words_of[s["label"]])):
        at = bisect(taken, span["first"], key=lambda s: s["first"])
        if (not at or taken[at - 1]["last"] < span["first"]) and (at == len(taken) or taken[at]["first"] > span["last"]):
            taken.insert(at, span)
    return [{k: v for k, v in span.items() if k != "count"} for span in taken]
