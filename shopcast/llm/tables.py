"""Reading text tables, and the key by which results find their rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Identifies a row by its id and text: rows that share an id but not a text stay apart.
KEY = ("doc_id", "text_hash")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


KEYED = ("cast(doc_id as long) doc_id", "hash(text) text_hash", "cast(text as string) text")


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and text of each row; other columns are left out."""
    return documents.selectExpr(*KEYED)


def attach(rows: DataFrame, notes: DataFrame) -> DataFrame:
    """Left join of ``notes``, unique by KEY, to ``rows``; a null id equals a null id."""
    notes = notes.withColumnsRenamed({c: f"_{c}" for c in KEY})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return rows.join(notes, same, "left").drop("_doc_id", "_text_hash")


def text_bytes(documents: DataFrame) -> int:
    """Total UTF-8 bytes of the texts, to size sketches by."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def matching(documents: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``documents``, all columns kept, whose KEY is (or, with ``left_anti``, is not) in ``keys``."""
    keys = keys.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = documents["doc_id"].cast("long").eqNullSafe(keys["_id"]) & (F.hash(documents["text"]) == keys["_hash"])
    return documents.join(keys, same, how)
