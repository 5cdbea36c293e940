"""Curated tables: validated, de-duplicated order lines and the merged line history.

Writes go to folders the caller names.  A rerun replaces its own output
(overwrite), so a job can be retried after a failure without doubling rows.
Table versions are partitions ``version=N`` of one Parquet folder; the current
version is the highest committed one.  A merge reads the current version and
writes the next, so it never overwrites the files it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shopcast.functions.dates import parse_day

RAW_KEY = ("contact_id", "order_id", "product_id", "purchase_date", "quantity", "sales_amount", "channel")


def curate_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid, collapsed order lines and the quarantined rows.

    A row is valid with a contact_id and a purchase_date that is a real day in
    one of the accepted layouts.  Valid rows collapse per (line columns, typed
    day): repeats, re-deliveries and re-spelled dates count once, keeping the
    earliest load time.  Values are otherwise kept as delivered.
    """
    typed = raw.withColumn("_day", parse_day("purchase_date"))
    reason = (
        F.when(F.col("contact_id").isNull(), F.lit("contact_id is missing"))
        .when(F.col("_day").isNull(), F.lit("purchase_date is not a real date"))
    )
    checked = typed.withColumn("reason", reason)
    good = (
        checked.where(F.col("reason").isNull())
        .groupBy("contact_id", "order_id", "product_id", F.col("_day").alias("purchase_date"), "quantity", "sales_amount", "channel")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    bad = checked.where(F.col("reason").isNotNull()).drop("_day")
    return good, bad


def write_curated(good: DataFrame, bad: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write curated lines partitioned by purchase month, and the quarantine; reruns replace both.

    Lines are rebalanced by month first: a small month becomes one file, and a
    large one is split over several tasks.
    """
    (
        good.withColumn("purchase_month", F.date_format("purchase_date", "yyyy-MM"))
        .hint("rebalance", "purchase_month")
        .write.mode("overwrite")
        .partitionBy("purchase_month")
        .parquet(table_dir)
    )
    bad.write.mode("overwrite").parquet(quarantine_dir)


def start_history(raw: DataFrame) -> DataFrame:
    """First version of a line history: each distinct line once, earliest load time."""
    return raw.groupBy(*RAW_KEY).agg(F.min("loaded_at").alias("loaded_at")).withColumn("source", F.lit("history"))


def merge_lines(history: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` lines into ``history``: every distinct line once.

    Lines compare on all columns but the load time, as stored (text exactly,
    nulls equal).  The earliest load time wins; ``source`` is 'history' if any
    copy was in the history.  Merging the same lines again changes nothing.
    """
    hist = history.select(*RAW_KEY, "loaded_at", (F.col("source") if "source" in history.columns else F.lit("history")).alias("source"))
    fresh = new.select(*RAW_KEY, "loaded_at", F.lit("later").alias("source"))
    return hist.unionByName(fresh).groupBy(*RAW_KEY).agg(
        F.min("loaded_at").alias("loaded_at"),
        F.min("source").alias("source"),
    )


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the table's current (highest committed) version, or None if there is none."""
    try:
        row = spark.read.parquet(table_dir).agg(F.max("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row[0] is None else int(row[0])


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current version of a versioned table."""
    v = current_version(spark, table_dir)
    if v is None:
        raise FileNotFoundError(f"no table at {table_dir}")
    return spark.read.parquet(os.path.join(table_dir, f"version={v}"))


def write_next_version(spark: SparkSession, df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as the next version.

    A version becomes visible only when its write commits, so a failed write
    leaves the previous version current.
    """
    v = current_version(spark, table_dir)
    nxt = 0 if v is None else v + 1
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"version={nxt}"))
    return nxt


def upsert_into(spark: SparkSession, table_dir: str, new: DataFrame) -> DataFrame:
    """Merge ``new`` into the versioned history table at ``table_dir`` and return the result."""
    history = read_versioned(spark, table_dir)
    write_next_version(spark, merge_lines(history, new), table_dir)
    return read_versioned(spark, table_dir)
