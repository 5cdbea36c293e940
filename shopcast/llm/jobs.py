"""Jobs that apply each operator to the tables of a folder.

A job returns one row per input row with digests of the operator's output, so
two runs can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm import (
    bpe, decontamination, hard_negatives, license_scan, quality, ranked_search, set_join, sharding, suffix_dedup, toxicity, warc,
    window_dedup,
)
from shopcast.llm.tables import read
from shopcast.plans.workspace import run_folder


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-byte strings that earlier documents hold."""
    done = suffix_dedup.remove_repeated_strings(read(spark, folder, "documents"))
    return done.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept", "rest")


def repeated_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 20-word windows that start earlier in the corpus."""
    done = window_dedup.remove_repeated_windows(read(spark, folder, "documents"))
    return done.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def documents_encoded(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of all documents and the texts decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    done = bpe.encode_documents(read(spark, folder, "documents"), tokenizer)
    return done.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pages_archived(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back by their index."""
    archives = run_folder(spark, "pages_archived")
    index = warc.write_archives(read(spark, folder, "pages"), archives)
    return warc.read_records(index, archives).drop("payload", "url")


def documents_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    done = sharding.assign_shards(read(spark, folder, "documents"), shards=8)
    return done.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def test_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.find_test_items(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("text_hash")


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def documents_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of all documents and whether each is kept."""
    judged = quality.judge(read(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in (*first, "text_hash")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return set_join.near_duplicates(read(spark, folder, "documents")).drop("text_hash")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents by a model that learns from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read(spark, folder, "labels").where(~held_out))
    scores = toxicity.score(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def hard_negatives_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh label is moved on, so that close vectors differ in label."""
    rows = read(spark, folder, "embeddings").where(
        "vec_id is not null and label is not null and embedding is not null"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) != double('infinity'))"
    )
    rows = rows.selectExpr(
        "vec_id id",
        "if(vec_id % 7 = 0, (label + 1) % 10, label) label",
        "transform(embedding, x -> cast(floor(256 * cast(x as double)) as long)) vector",
    )
    return hard_negatives.mine(rows, "id % 100 = 0")


def documents_ranked_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
