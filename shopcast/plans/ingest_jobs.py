"""Named jobs that parse, curate and merge order-line deliveries into tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import curation
from shopcast.operators.deliveries import delivery_quality
from shopcast.plans.workspace import run_folder
from shopcast.sources.line_files import parse_line_files
from shopcast.sources.tables import read_order_lines, read_table


def ingest_line_files(spark: SparkSession, base: str) -> DataFrame:
    """Parse landed CSV files by their own headers; write typed lines and quarantine."""
    out = run_folder(spark, "ingest_line_files")
    lines, bad = parse_line_files(read_table(spark, base, "line_files"))
    lines.write.mode("overwrite").parquet(os.path.join(out, "lines"))
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "lines"))


def curate_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Validate and collapse raw lines; write the curated table by purchase month."""
    out = run_folder(spark, "curate_order_lines")
    good, bad = curation.curate_lines(read_order_lines(spark, base))
    table = os.path.join(out, "curated")
    curation.write_curated(good, bad, table, os.path.join(out, "quarantine"))
    return spark.read.parquet(table).select(
        "contact_id", "order_id", "product_id", "purchase_date", "quantity", "sales_amount", "channel", "loaded_at"
    )


def merge_later_lines(spark: SparkSession, base: str) -> DataFrame:
    """Start a versioned history table from order_lines and upsert later_lines into it."""
    table = os.path.join(run_folder(spark, "merge_later_lines"), "history")
    curation.write_next_version(spark, curation.start_history(read_order_lines(spark, base)), table)
    merged = curation.upsert_into(spark, table, read_order_lines(spark, base, "later_lines"))
    return merged.select(*curation.RAW_KEY, "loaded_at", "source")


def delivery_quality_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Lines, repeats, unusable and late lines of both exports per load day, to spot broken or missing deliveries."""
    exports = {"history": "order_lines", "later": "later_lines"}
    history, later = (read_order_lines(spark, base, table).withColumn("source", F.lit(source)) for source, table in exports.items())
    return delivery_quality(history.unionByName(later))
