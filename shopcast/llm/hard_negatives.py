"""Hard negatives: vectors of other labels that lie nearly as close to an anchor as its positives.

Anchors are grouped by the nearest of a few centres.  For a group, the rows of
a block are sorted once by the highest score that any member's direction could
give them: a row at angle t from the centre is at least t - b from a member,
with b the widest angle between the centre and a member.  All members read that
one list from the top, and each is done when no later row can change its result.

The rows are dealt into blocks, each held by one task, and the anchors go to
every block.  What the blocks find is merged by score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task holds, and anchors it compares with them at once.
BLOCK_ROWS, ANCHORS_AT_ONCE = 1 << 17, 256
#: Anchors that serve as centres of groups.
CENTRES = 64
#: A negative's score must lie between these hundredths of the positive's.
LOW, HIGH = 30, 90
#: Rows of a list read in one step.
STEP = 4096
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_NONE = np.iinfo(np.int64).min
#: Stands for the score of a positive where any row will do.
_ALL = 1 << 62


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    found = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    inside = np.arange(found.shape[1]) < lengths[:, None]
    found[inside] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found


def _widen(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) if matrix.shape[1] < width else matrix


class Block:
    """Rows that are compared with groups of anchors; ids that repeat count once."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        firsts = np.unique(ids, return_index=True)[1]
        self.ids, self.labels, self.vectors = ids[firsts], labels[firsts], vectors[firsts]
        self.lengths = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.id_bits = np.uint64(max(len(firsts), 1)).item().bit_length()

    def best(self, anchors: dict[str, np.ndarray], centre: np.ndarray, same: bool, k: int) -> list[tuple[int, int, int]]:
        """The ``k`` best rows of each query of each anchor, as (query, row, score).

        A query takes rows of the anchor's label (``same``) or of others, with
        ``low <= 100 * score <= high``.
        """
        width = max(self.vectors.shape[1], anchors["vectors"].shape[1], len(centre))
        rows, members = _widen(self.vectors, width), _widen(anchors["vectors"], width)
        centre = np.pad(centre.astype(float), (0, width - len(centre)))
        # Whole numbers are exact in floats as long as their sums stay below the mantissa.
        most = float(np.abs(rows).max(initial=0)) * float(np.abs(members).max(initial=0)) * width
        kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
        member_lengths = np.linalg.norm(members.astype(float), axis=1)

        def angles(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            size = np.maximum(lengths * np.linalg.norm(centre), 1e-300)
            return np.arccos(np.clip(vectors @ centre / size, -1, 1))

        nearest = np.maximum(angles(rows, self.lengths) - angles(members, member_lengths).max() - 1e-6, 0)
        bounds = self.lengths * np.cos(nearest)
        order = np.argsort(-bounds, kind="stable")
        rows, bounds = rows[order].astype(kind), np.append(bounds[order], -np.inf)
        members = members.astype(kind)
        # A score and the row's place by id in one number, so that equal scores prefer the smaller id.
        by_id = (1 << self.id_bits) - 1 - order

        owner, low, high = anchors["owner"], anchors["low"], anchors["high"]
        kept, active, at = np.full((len(owner), k), _NONE), np.arange(len(owner)), 0
        while len(active) and at < len(rows):
            block = slice(at, at + STEP)
            used, which = np.unique(owner[active], return_inverse=True)
            scores = (members[used] @ rows[block].T).astype(np.int64)[which]
            fits = (self.labels[order[block]] == anchors["labels"][owner[active], None]) == same
            fits &= self.ids[order[block]] != anchors["ids"][owner[active], None]
            fits &= (100 * scores >= low[active, None]) & (100 * scores <= high[active, None])
            keys = np.where(fits, (scores << self.id_bits) | by_id[block], _NONE)
            keys = np.concatenate([kept[active], keys], axis=1)
            kept[active] = np.partition(keys, -k, axis=1)[:, -k:]
            at += STEP
            reach = member_lengths[owner[active]] * bounds[min(at, len(rows))]
            reach = reach + 1e-6 * np.abs(reach) + 1e-6 if at < len(rows) else np.full(len(active), -np.inf)
            last = kept[active].min(axis=1)
            needed = np.where(last == _NONE, -np.inf, (last >> self.id_bits).astype(float))
            active = active[reach >= np.maximum(needed, low[active] / 100)]
        query, column = np.nonzero(kept != _NONE)
        found = kept[query, column]
        place = (1 << self.id_bits) - 1 - (found & ((1 << self.id_bits) - 1))
        return list(zip(query.tolist(), self.ids[place].tolist(), (found >> self.id_bits).tolist(), strict=True))



def _walk(rows: DataFrame, anchors: DataFrame, centres: list[np.ndarray], blocks: int, same: bool, k: int) -> DataFrame:
    """The best rows for each anchor in every block: anchor, wanted (the positive's score or null), id and score."""
    dealt = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(-1).alias("centre"),
        "id", "label", "vector", F.lit(None).cast("array<long>").alias("wanted"),
    )
    sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "centre", "id", "label", "vector", "wanted")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now, block = [], None, None

        def gather() -> Block:
            width = max(v.shape[1] for _, _, v in held)
            made = Block(*(np.concatenate(x) for x in zip(*((i, n, _widen(v, width)) for i, n, v in held), strict=True)))
            held.clear()
            return made

        for batch in batches:
            keys = np.stack([batch["block"].to_numpy(), batch["centre"].to_numpy()])
            edges = np.append(np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))), len(batch))
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                part, (number, centre) = batch.slice(low, high - low), keys[:, low]
                if number != now:
                    now, block = number, None
                    held.clear()
                ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
                if centre < 0:
                    held.append((ids, labels, _matrix(part["vector"])))
                    continue
                block = gather() if held else block
                if block is None:
                    continue
                for first in range(0, len(part), ANCHORS_AT_ONCE):
                    some = slice(first, first + ANCHORS_AT_ONCE)
                    wanted = part["wanted"][some.start : some.stop]
                    owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
                    scores = wanted.flatten().to_numpy(zero_copy_only=False)
                    free = scores == _ALL
                    anchor = {
                        "ids": ids[some], "labels": labels[some], "vectors": _matrix(part["vector"][some.start : some.stop]), "owner": owner,
                        "low": np.where(free, -_ALL, LOW * np.where(free, 0, scores)), "high": np.where(free, _ALL, HIGH * np.where(free, 0, scores)),
                    }
                    found = block.best(anchor, centres[centre], same, k)
                    query = np.array([q for q, _, _ in found], np.int64)
                    columns = [ids[some][owner[query]], scores[query], [i for _, i, _ in found], [s for _, _, s in found]]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor", "wanted", "id", "score"])

    together = dealt.union(sent).repartition(blocks, "block").sortWithinPartitions("block", "centre", "id", "label", "vector")
    return together.mapInArrow(compare, "anchor long, wanted long, id long, score long")


def mine(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10) -> DataFrame:
    """Hard negatives for the anchors among ``rows`` (id, label, vector of whole numbers).

    ``is_anchor`` is a SQL condition on these columns.  A score is the inner
    product with the anchor; shorter vectors end in zeros.  An anchor's
    positives are its ``positives`` best other rows of the same label, and each
    gets the ``negatives`` best rows of other labels that score from 30 to 90 %
    of its own score.  Equal scores prefer the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null take no part;
    rows that repeat an id count once, the one with the smallest label and vector.
    """
    spark = rows.sparkSession
    rows = rows.selectExpr("cast(id as long) id", "cast(label as int) label", "cast(vector as array<long>) vector")
    rows = rows.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    centres = [np.array(r.vector, np.int64) for r in anchors.orderBy(F.xxhash64("id"), "id").limit(CENTRES).collect()]
    if not centres:
        return spark.createDataFrame([], RESULT)
    blocks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // BLOCK_ROWS))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor with the centre nearest by angle."""
        width = max(map(len, centres))
        middle = np.array([np.pad(c, (0, width - len(c))) for c in centres], float)
        middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-300)
        for batch in batches:
            vectors = _matrix(batch["vector"])[:, :width]
            near = (vectors @ middle[:, : vectors.shape[1]].T).argmax(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(near, pa.int32())], [*batch.schema.names, "centre"])

    anchors = anchors.select("id", "label", "vector").mapInArrow(group, "id long, label int, vector array<long>, centre int").checkpoint()
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = _walk(rows, anchors.withColumn("wanted", F.array(F.lit(_ALL))), centres, blocks, True, positives)
    near = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives).drop("wanted", "place").checkpoint()
    wanted = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("wanted"))
    far = _walk(rows, anchors.join(wanted, "id"), centres, blocks, False, negatives)
    best = Window.partitionBy("anchor", "wanted").orderBy(F.desc("score"), "id")
    far = far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    far = far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    pairs = near.selectExpr("anchor", "id positive_id", "score wanted").join(far, ["anchor", "wanted"])
    return pairs.selectExpr("anchor anchor_id", "positive_id", "rank", "negative_id", "wanted positive_score", "negative_score")
