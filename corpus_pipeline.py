"""From raw documents to token ids, in five stages.

Each stage takes the documents that the stage before kept and returns documents
with the same columns; the last returns token ids.  ``run`` writes every
stage's result as a table under the session's checkpoint folder and reads it
again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm import bpe, decontamination, quality, set_join, suffix_dedup
from shopcast.llm.tables import read
from shopcast.plans.workspace import run_folder

#: Copied passages shorter than this many bytes stay.
REPEATED_BYTES = 100


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out short, repetitive and unlikely documents."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return set_join.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that earlier documents hold; documents with nothing left go."""
    cut = suffix_dedup.remove_repeated_strings(docs, REPEATED_BYTES, whole_characters=True)
    others = [F.col(f"rest.{c}").alias(c) for c in docs.columns if c not in ("doc_id", "text")]
    cut = cut.select("doc_id", F.decode("kept", "UTF-8").alias("text"), *others).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.without_test_items(docs, read(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(docs, tokenizer).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("test_items", test_items),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
