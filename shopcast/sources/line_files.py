"""Landed CSV order-line files, delivered as one table row per text line.

Each file's first line is a header that names the seven export columns in its
own order and case.  Data lines are typed by their file's header; lines that
do not parse are quarantined with their file, line number and a reason, never
silently dropped.  Empty lines are skipped.  A file with a bad header sends all
of its data lines to quarantine.

Everything is column expressions: ``from_csv`` splits fields (double quotes may
hold commas, with ``""`` for a quote) and the header table, one row per file,
is joined by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import parse_day

EXPORT_COLUMNS = ("contact_id", "order_id", "product_id", "purchase_date", "quantity", "sales_amount", "channel")
FIELDS = len(EXPORT_COLUMNS)
_POS_SCHEMA = ", ".join(f"f{i} string" for i in range(FIELDS))
_CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
AMOUNT_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"

LINE_SCHEMA = (
    "file_name string, line_no int, contact_id bigint, order_id bigint, product_id bigint, "
    "purchase_date date, quantity double, sales_amount decimal(18,2), channel string"
)


def _field_count(text):
    unquoted = F.regexp_replace(text, r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _headers(files: DataFrame) -> DataFrame:
    head = files.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(
            F.split(F.col("line_text"), ",", -1),
            lambda s: F.lower(F.trim(F.regexp_replace(s, '"', ""))),
        ).alias("header"),
    )
    valid = F.array_sort(F.col("header")) == F.array_sort(F.array(*[F.lit(c) for c in EXPORT_COLUMNS]))
    return head.withColumn("header_ok", valid)


def _as_integer(s):
    t = F.trim(s)
    return F.when(t.rlike(INTEGER_TEXT), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def _typed(fields):
    """The texts of a line's fields, null for empty ones, and their typed values; ``fields`` maps names to texts."""
    text = {c: F.when(fields[c] != "", fields[c]) for c in EXPORT_COLUMNS}
    quantity, amount = F.trim(text["quantity"]), F.trim(text["sales_amount"])
    return F.struct(
        *[text[c].alias(f"_{c}") for c in EXPORT_COLUMNS],
        *[_as_integer(text[c]).alias(c) for c in ("contact_id", "order_id", "product_id")],
        parse_day(text["purchase_date"]).alias("purchase_date"),
        F.when(quantity.rlike(NUMBER_TEXT), quantity.try_cast("double")).alias("quantity"),
        F.when(amount.rlike(AMOUNT_TEXT), amount.try_cast("decimal(18,2)")).alias("sales_amount"),
        text["channel"].alias("channel"),
    )


def parse_line_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split line rows into typed order lines and quarantined lines.

    Returns (lines, quarantine).  ``lines`` has file_name, line_no and the
    seven typed columns; ``quarantine`` has file_name, line_no, line_text and
    reason.  Repeated (file_name, line_no) rows are copies and count once.
    """
    files = files.dropDuplicates(["file_name", "line_no"])
    headers = _headers(files)
    data = files.where((F.col("line_no") > 1) & (F.trim(F.col("line_text")) != ""))
    # Parse below the header join: the join keeps the parse from being inlined
    # into every field reference above it, so each line is parsed once.
    split = data.select(
        "file_name", "line_no", "line_text",
        _field_count(F.col("line_text")).alias("_n"),
        F.from_csv(F.col("line_text"), _POS_SCHEMA, _CSV_OPTIONS).alias("_f"),
    )
    parsed = split.join(headers, "file_name", "left")
    fields = F.map_from_arrays("header", F.array(*[F.col("_f")[f"f{i}"] for i in range(FIELDS)]))
    # Typed inside an array, each line is typed once: conditions on typed columns stay above it, and the
    # generated code stays small enough for the JVM to compile.
    typed = parsed.select(
        "file_name", "line_no", "line_text", "header_ok", "_n", F.inline(F.transform(F.array(F.when(F.col("header_ok"), fields)), _typed))
    )

    def bad_optional(name):
        return F.col(f"_{name}").isNotNull() & F.col(name).isNull()

    reason = (
        F.when(F.col("header_ok").isNull(), F.lit("file has no header line"))
        .when(~F.col("header_ok"), F.lit("header does not name the seven export columns"))
        .when(F.col("_n") != FIELDS, F.concat(F.lit("expected 7 fields, found "), F.col("_n").cast("string")))
        .when(F.col("order_id").isNull(), F.lit("order_id is missing or not an integer"))
        .when(F.col("purchase_date").isNull(), F.lit("purchase_date is missing or not a real date"))
        .when(bad_optional("contact_id"), F.lit("contact_id is not an integer"))
        .when(bad_optional("product_id"), F.lit("product_id is not an integer"))
        .when(bad_optional("quantity"), F.lit("quantity is not a number"))
        .when(bad_optional("sales_amount"), F.lit("sales_amount is not a number with at most two decimals"))
    )
    checked = typed.withColumn("reason", reason)
    lines = checked.where(F.col("reason").isNull()).select("file_name", "line_no", *EXPORT_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line_text", "reason")
    return lines, quarantine
