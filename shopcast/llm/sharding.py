"""Spread documents over shards of nearly equal bytes, keeping equal texts together.

Longest-processing-time scheduling: the items go in falling size to whichever
shard has the least, which a heap names.  An item is either one large group of
equal texts or a bin of many small groups.  A group is large when it holds more
than one ``bins``-th of all bytes, so there are at most ``bins`` of them, and
the heap's work does not grow with the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.plans.workspace import shared_root

SLOT_ROWS = 20_000


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: the largest first, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, chosen[item] = heap[0]
        heapq.heapreplace(heap, (load + sizes[item], chosen[item]))
    return chosen


def assign_shards(documents: DataFrame, shards: int = 8, bins: int = 4096) -> DataFrame:
    """Give each row a shard and a place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2 ...
    without gaps in each shard).  Rows of equal text share a shard; null texts
    count as empty ones.  Repeated rows each get a slot of their own.
    """
    spark = documents.sparkSession
    shared_root(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("group"),
    ).withColumn("bin", F.pmod(F.xxhash64("group"), F.lit(bins)).cast("int"))
    groups = rows.groupBy("group", "bin").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).checkpoint()
    total, count = groups.agg(F.sum("bytes"), F.sum("rows")).first()

    is_large = F.col("bytes") * bins > (total or 0)
    items = [(r.group, None, r.bytes) for r in groups.where(is_large).collect()]
    items += [(None, r.bin, r.bytes) for r in groups.where(~is_large).groupBy("bin").agg(F.sum("bytes").alias("bytes")).collect()]
    chosen = least_loaded([size for *_, size in items], shards)
    large = [(group, shard) for (group, _, _), shard in zip(items, chosen, strict=True) if group is not None]
    small = [(bin_, shard) for (_, bin_, _), shard in zip(items, chosen, strict=True) if bin_ is not None]
    large = spark.createDataFrame(large, "group binary, large_shard int")
    small = spark.createDataFrame(small, "bin int, small_shard int")

    part = F.pmod(F.xxhash64("doc_id", "group", F.lit("slot")), F.lit((count or 0) // (shards * SLOT_ROWS) + 1 << 4))
    placed = (
        rows.join(F.broadcast(large), "group", "left")
        .join(F.broadcast(small), "bin", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("large_shard", "small_shard").alias("shard"), part.alias("part"))
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return placed.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(within) - 1).alias("slot")
    )
