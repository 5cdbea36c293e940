"""Group documents whose sets of word shingles are nearly equal, without missing a link.

Signatures follow the PartEnum scheme.  Two sets of at most ``u`` elements with
a Jaccard similarity of ``s`` differ in at most ``k = 2u(1-s)/(1+s)`` elements.
The domain of shingles is cut into more than ``k/2`` parts, so some part has at
most one difference, and each part into a few pieces, of which all but one then
agree.  A signature stands for a part without one of its pieces; enumerating
the left-out piece makes similar sets share one signature for certain.

Equal sets are joined first and count as one.  In each group of equal
signatures the sets are compared where the group's smallest set is, so the many
groups that one family of texts shares are handled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm.components import connected_components
from shopcast.llm.sketch import build_sketch
from shopcast.llm.tables import KEY, keyed, matching, text_bytes
from shopcast.llm.text import WHITE_SPACE, RollingHash, chunks, lower_ascii, mix, runs_inside, word_bytes, words
from shopcast.plans.workspace import shared_root


#: Stars of more sets than this are compared in several tasks.
STAR_SETS = 1000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple]:
    """Chunks with the sorted distinct shingle hashes of each text, and where each text's begin.

    A text with fewer words than ``size`` has one shingle, all its words.
    """
    inside, rolling = word_bytes(WHITE_SPACE), RollingHash(7)
    for chunk in chunks(texts):
        data = lower_ascii(chunk.data)
        found = words(chunk._replace(data=data), inside)
        hashes = rolling.of_bytes(data, found.starts, found.ends)
        starts, offsets = runs_inside(found.offsets, size)
        short = np.flatnonzero((np.diff(found.offsets) > 0) & (np.diff(found.offsets) < size))
        whole = rolling.spans(hashes, found.offsets[short], found.offsets[short + 1])
        values, bounds = rolling.runs(hashes, size)[starts], offsets.copy()
        if len(short):
            values = np.insert(values, offsets[short], whole)
            bounds[1:] += np.cumsum(np.isin(np.arange(len(offsets) - 1), short))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            values[low:high].sort()
        fresh = np.ones(len(values), bool)
        fresh[1:] = values[1:] != values[:-1]
        fresh[bounds[:-1][np.diff(bounds) > 0]] = True
        yield chunk, values[fresh], np.append(0, np.cumsum(fresh))[bounds]


class Signatures:
    """Signatures of sets for one similarity."""

    def __init__(self, least: float) -> None:
        self.least, self.plans = least, {}
        self.uppers = [1]

    def band(self, size: int) -> int:
        """The size band of a set; a similar set is in the same or a neighbouring one."""
        while self.uppers[-1] < size:
            self.uppers.append(max(self.uppers[-1] + 1, int(self.uppers[-1] / self.least + 1e-9)))
        return int(np.searchsorted(self.uppers, size))

    def plan(self, band: int) -> tuple[int, int, np.ndarray, np.ndarray] | None:
        """Differences allowed in a band, pieces per part, lower edges of all pieces, and a salt for each signature."""
        if band not in self.plans:
            self.band(self.uppers[-1] + 1) if band >= len(self.uppers) else None
            differ = int(2 * self.uppers[band] * (1 - self.least) / (1 + self.least) + 1e-9)
            pieces = 3 if self.uppers[band] > 60 else 6
            parts = int(1.1 * (differ + 1) / 2) + 1
            edges = np.array([(i << 64) // (parts * pieces) for i in range(parts * pieces)], np.uint64)
            salts = mix(np.arange(parts * pieces, dtype=np.uint64) + np.uint64((band + 1) << 32))
            self.plans[band] = (differ, pieces, edges, salts) if differ else None
        return self.plans[band]

    def of(self, values: np.ndarray, running: np.ndarray) -> np.ndarray:
        """All signatures of a sorted set; ``running`` has the running sum of its mixed values, from 0."""
        band, found = self.band(len(values)), []
        for plan in (self.plan(band), self.plan(band + 1)):
            if plan is None:
                continue
            differ, pieces, edges, salts = plan
            at = np.append(np.searchsorted(values, edges), len(values))
            sums, counts = np.diff(running[at]).reshape(-1, pieces), np.diff(at).reshape(-1, pieces)
            rest = counts.sum(1, keepdims=True) - counts
            signatures = mix((sums.sum(1, keepdims=True) - sums).ravel() + salts)
            if 2 * int((rest > 0).all(1).sum()) > differ:
                signatures = signatures[rest.ravel() > 0]
            found.append(signatures)
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def near_duplicates(documents: DataFrame, shingle: int = 4, least: float = 0.85) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``least`` or more.

    The sets hold distinct shingles of ``shingle`` words; A-Z count as lower
    case.  Returns ``doc_id``, ``text_hash``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to.

    Documents without words, null texts included, have no shingles and are
    linked with nothing.  Repeated rows are equal sets and form one group.  A
    null id is a group's id only if no other is there.
    """
    spark = documents.sparkSession
    shared_root(spark)
    texts = keyed(documents)

    def name(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A hash of each set, the same in any order."""
        total = np.append(np.uint64(0), np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5))))
        return (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, values, offsets in shingle_sets(batch["text"], shingle):
                rows = batch.select(["doc_id", "text_hash"]).slice(chunk.first, chunk.last - chunk.first)
                yield pa.record_batch(
                    [*rows.columns, pa.array(np.diff(offsets)), pa.array(name(values, offsets))],
                    ["doc_id", "text_hash", "n_shingles", "node"],
                )

    nodes = texts.mapInArrow(describe, "doc_id long, text_hash int, n_shingles long, node long").checkpoint()

    def signed(texts: pa.Array, sign: bool = True) -> Iterator[tuple]:
        """Each non-empty text's set, its node and, if wanted, its signatures."""
        signatures = Signatures(least)
        for _, values, offsets in shingle_sets(texts, shingle):
            names, mixed = name(values, offsets), np.append(np.uint64(0), np.cumsum(mix(values)))
            for i in np.flatnonzero(np.diff(offsets)):
                low, high = offsets[i], offsets[i + 1]
                yield values[low:high], names[i], signatures.of(values[low:high], mixed[low : high + 1]) if sign else None

    def all_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, _, signatures in signed(batch["text"]):
                yield signatures

    once = texts.select("text")
    sketch = build_sketch(once, all_signatures, text_bytes(texts) // 20)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's signatures that may occur in two texts; of equal texts in a task only the first's."""
        sent = set()
        for batch in batches:
            names, found, size = [], [], 0
            for _, node, signatures in signed(batch["text"]):
                if node in sent:
                    continue
                sent.add(node)
                found.append(signatures[sketch.repeated(signatures)])
                names.append(np.full(len(found[-1]), node))
                size += len(found[-1])
                if size > 1 << 18:
                    yield _columns(found, names)
                    names, found, size = [], [], 0
            if size:
                yield _columns(found, names)

    every = Window.partitionBy("signature")
    groups = (
        once.mapInArrow(shared, "signature long, node long")
        .withColumns({"least": F.min("node").over(every), "most": F.max("node").over(every)})
        .where("least < most")
        .select("signature", "node", "least")
        .checkpoint()
    )
    sets = _sets(once, groups.select("node").distinct(), lambda texts: (x[:2] for x in signed(texts, False)))
    stars = groups.select(F.col("least").alias("centre"), "node").distinct()
    parts = connected_components(links_within(stars, sets, least))

    own = F.coalesce("component", "node")
    placed = nodes.where("n_shingles > 0").join(parts, "node", "left").withColumn("component", own)
    ids = placed.groupBy("component").agg(F.min("doc_id").alias("component_id")).checkpoint()
    linked = placed.join(ids, "component").select("doc_id", "text_hash", "n_shingles", "component_id")
    return linked.union(nodes.where("n_shingles = 0").select("doc_id", "text_hash", "n_shingles", "doc_id"))


def keep_one_of_each(documents: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns kept.

    Repeated rows leave one.  Rows that share the smallest id but not the text both stay.
    """
    groups = near_duplicates(documents, shingle, least).select(*KEY, "component_id").checkpoint()
    leave = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(*KEY)
    repeat = groups.groupBy(*KEY).count().where("count > 1").select(*KEY)
    concerned = _may_be_in(leave.union(repeat))(F.xxhash64(F.col("doc_id").cast("long"), F.hash("text")))
    kept = matching(documents.where(concerned), groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
    kept = kept.withColumn("_text_hash", F.hash("text")).dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
    return documents.where(~concerned).union(kept)


def _may_be_in(keys: DataFrame) -> Callable:
    """A column function that is true for the hashes of all given KEYs and of few others.

    With it, texts that certainly stay as they are need no shuffle.
    """
    keys = keys.select(F.xxhash64(*KEY).alias("node"))
    among = build_sketch(keys, _twice, 2 * keys.count())

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        return pa.array(among.repeated(mix(hashes.to_numpy(zero_copy_only=False).view(np.uint64))))

    return test


def _columns(signatures: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
    signatures = np.concatenate(signatures).view(np.int64)
    return pa.record_batch([pa.array(signatures), pa.array(np.concatenate(nodes))], ["signature", "node"])


def _twice(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Each node two times, so that a sketch of what repeats holds it."""
    for batch in batches:
        yield np.repeat(mix(batch["node"].to_numpy().view(np.uint64)), 2)


def _sets(texts: DataFrame, nodes: DataFrame, describe: Callable) -> DataFrame:
    """The elements of the given nodes' sets, and of a few others, dealt by node.

    A sketch of the nodes tells each task which of its texts to send.
    """
    wanted = build_sketch(nodes, _twice, 2 * nodes.count())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values, node in describe(batch["text"]):
                if wanted.repeated(mix(np.array([node]).view(np.uint64)))[0]:
                    yield pa.record_batch([pa.array([node]), pa.array([_packed(values)], pa.binary())], ["node", "elements"])

    return texts.mapInArrow(send, "node long, elements binary").groupBy("node").agg(F.first("elements").alias("elements"))


def links_within(stars: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all similar sets of each star (centre, node).

    Sets that share a signature are in one star, that of the smallest of them.
    A star of more than ``STAR_SETS`` is dealt into blocks, and every two
    blocks meet in one task.  A task returns no more links than it has sets.
    """
    size = F.count("*").over(Window.partitionBy("centre"))
    dealt = (
        stars.withColumn("blocks", F.ceil(size / STAR_SETS).cast("int"))
        .withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or block != other")
        .select("centre", "node", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("task"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, nodes, held = None, [], []
        for batch in batches:
            found = []
            keys = zip(batch["centre"].to_pylist(), batch["task"].to_pylist(), strict=True)
            for key, node, elements in zip(keys, batch["node"].to_pylist(), batch["elements"].to_pylist(), strict=True):
                if key != now:
                    found += [(nodes[i], nodes[j]) for i, j in similar_sets(held, least)]
                    now, nodes, held = key, [], []
                nodes.append(node)
                held.append(_unpacked(elements))
            yield _links(found)
        yield _links([(nodes[i], nodes[j]) for i, j in similar_sets(held, least)])

    rows = dealt.join(sets.hint("shuffle_merge"), "node").select("centre", "task", "node", "elements")
    return rows.repartition("centre", "task").sortWithinPartitions("centre", "task").mapInArrow(link, "a long, b long")


def _packed(elements: np.ndarray) -> bytes:
    """Hashes shortened to their first 40 bits.

    Sets are what takes most space on the way to their comparison.  Two
    different elements of two sets of a thousand become equal once in a million
    pairs, and then the pair counts as more alike by one element, never as less.
    """
    return np.unique(elements >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(elements: bytes) -> np.ndarray:
    found = np.zeros((len(elements) // 5, 8), np.uint8)
    found[:, :5] = np.frombuffer(elements, np.uint8).reshape(-1, 5)
    return found.view("<u8").ravel()


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])


def similar_sets(sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links by which all similar sets hang together.

    Sets similar to the first need no comparison with each other.  Each of the
    rest is compared with all at once, by counting who has its elements.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders, bounds = owners[order], np.append(0, np.cumsum(np.bincount(codes)))
    edges = np.append(0, np.cumsum(sizes))

    def similar(i: int) -> np.ndarray:
        own = codes[edges[i] : edges[i + 1]]
        counts = bounds[own + 1] - bounds[own]
        places = np.arange(counts.sum()) + np.repeat(bounds[own] - (np.cumsum(counts) - counts), counts)
        both = np.bincount(holders[places], minlength=len(sets))
        return both >= least * (sizes + sizes[i] - both) - 1e-9

    near_first = similar(0)
    links = [(0, int(j)) for j in np.flatnonzero(near_first) if j]
    root = np.where(near_first, 0, np.arange(len(sets)))
    for i in np.flatnonzero(~near_first):
        for other in np.unique(root[similar(i)]):
            if other != root[i]:
                links.append((int(i), int(other)))
                root[root == other] = root[i]
    return links
