"""Continuous ingest of landed CSV order-line files.

The landing folder receives Parquet files of line rows (file_name, line_no,
line_text, arrived_at); each landed CSV file arrives whole in one of them, so
its header travels with its data lines.  Each micro-batch is parsed with
``sources.line_files.parse_line_files`` and its typed lines and quarantined
lines are written under ``batch=<id>``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopcast.sources.line_files import parse_line_files

LINE_FILE_SCHEMA = "file_name string, line_no int, line_text string, arrived_at timestamp"


def run_line_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process every file landed so far, resuming from the checkpoint; return all typed lines."""
    stream = (
        spark.readStream.schema(LINE_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines, bad = parse_line_files(batch)
        lines.write.mode("overwrite").parquet(os.path.join(output_dir, "lines", f"batch={batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine", f"batch={batch_id}"))

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_ingested(spark, output_dir)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """All typed lines written so far."""
    return spark.read.parquet(os.path.join(output_dir, "lines")).drop("batch")
