"""Table readers.

Each table is one Parquet dataset under a base folder, named after the table.
Readers return lazy DataFrames, so column pruning and filter pushdown reach the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_LINE_COLUMNS = (
    "contact_id",
    "order_id",
    "product_id",
    "purchase_date",
    "quantity",
    "sales_amount",
    "channel",
    "loaded_at",
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table by name."""
    return spark.read.parquet(table_path(base, name))


def read_order_lines(spark: SparkSession, base: str, name: str = "order_lines") -> DataFrame:
    """Raw order lines (history export or a later export) with their export columns."""
    return read_table(spark, base, name).select(*ORDER_LINE_COLUMNS)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order lines from a CSV export with a header row, typed by column name.

    The purchase day stays text: ``operators.lines.valid_lines`` types it.
    ``channel`` is null if the file has no such column.
    """
    raw = spark.read.option("header", True).csv(path)
    return raw.selectExpr(
        "try_cast(contact_id as bigint) as contact_id",
        "try_cast(order_id as bigint) as order_id",
        "try_cast(product_id as bigint) as product_id",
        "purchase_date",
        "try_cast(quantity as double) as quantity",
        "try_cast(sales_amount as decimal(18,2)) as sales_amount",
        "channel" if "channel" in raw.columns else "cast(null as string) as channel",
    )
