"""Landed CSV files, curation and the merged history: brute-force and rerun checks."""

import csv
import datetime as dt
import decimal
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from shopcast.operators import curation
from shopcast.sources.line_files import EXPORT_COLUMNS, parse_line_files
from shopcast.sources.tables import read_order_lines, read_table
from tests.compare import largest_method

SCHEMA = "file_name string, line_no int, line_text string, arrived_at timestamp"
T0 = dt.datetime(2014, 7, 9, 8, 0, 0)


def _day(text):
    t = text.strip()
    for fmt in ("%Y-%m-%d", "%Y%m%d", "%Y/%m/%d"):
        try:
            if fmt == "%Y%m%d" and not re.fullmatch(r"\d{8}", t):
                continue
            if fmt != "%Y%m%d" and not re.fullmatch(r"\d{4}[-/]\d{2}[-/]\d{2}", t):
                continue
            return dt.datetime.strptime(t, fmt).date()
        except ValueError:
            pass
    return None


def _int(text):
    t = text.strip()
    return int(t.split(".")[0]) if re.fullmatch(r"[+-]?\d+(\.0*)?", t) else "bad"


def brute_force(rows):
    """Parse (file_name, line_no, line_text) rows with the csv module."""
    by_file = {}
    for f, n, text, _ in rows:
        by_file.setdefault(f, {})[n] = text
    out = []
    for f, lines in by_file.items():
        if 1 not in lines:
            continue
        header = [h.strip().strip('"').strip().lower() for h in lines[1].split(",")]
        if sorted(header) != sorted(EXPORT_COLUMNS):
            continue
        for n, text in sorted(lines.items()):
            if n == 1 or not text.strip():
                continue
            fields = next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True))
            if len(fields) != 7:
                continue
            rec = dict(zip(header, [v if v != "" else None for v in fields]))
            oid = _int(rec["order_id"]) if rec["order_id"] is not None else None
            day = _day(rec["purchase_date"]) if rec["purchase_date"] is not None else None
            if oid in (None, "bad") or day is None:
                continue
            cid = _int(rec["contact_id"]) if rec["contact_id"] is not None else None
            pid = _int(rec["product_id"]) if rec["product_id"] is not None else None
            q = rec["quantity"]
            try:
                qv = float(q.strip()) if q is not None else None
            except ValueError:
                qv = "bad"
            a = rec["sales_amount"]
            av = None
            if a is not None:
                av = decimal.Decimal(a.strip()) if re.fullmatch(r"[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})", a.strip()) else "bad"
            if "bad" in (cid, pid, qv, av):
                continue
            out.append((f, n, cid, oid, pid, day, qv, av, rec["channel"]))
    return out


# Made-up landed files: reordered and upper-case headers, quoted fields with
# commas and quotes, a comment line, a short line, an empty line, a header-only
# file, a bad header, bad dates and numbers, and a repeated line row.
ODD_FILES = [
    ("a.csv", 1, "contact_id,order_id,product_id,purchase_date,quantity,sales_amount,channel"),
    ("a.csv", 2, "1,10,100,2014-07-01,1,15.83,web"),
    ("a.csv", 3, '"2","11","101","20140702","2.0","7.5","App"'),
    ("a.csv", 4, "#export interrupted, resend pending"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "3,12,102,2014-07-03,1"),
    ("a.csv", 7, ",13,,2014/07/04,,,"),
    ("a.csv", 8, "4,14.0,103, 2014-07-05 ,1.5,-3.10,"),
    ("a.csv", 9, "5,15,104,2014-02-30,1,1.00,web"),
    ("a.csv", 10, "6,16,105,2014-07-06,1,1.005,web"),
    ("a.csv", 11, "7,x,106,2014-07-06,1,1.00,web"),
    ("a.csv", 11, "7,x,106,2014-07-06,1,1.00,web"),
    ("b.csv", 1, " CHANNEL , Sales_Amount,quantity,purchase_date,product_id,order_id,contact_id"),
    ("b.csv", 2, '"web, mobile",12.00,3,2014-07-08,200,20,9'),
    ("b.csv", 3, '"say ""hi""",1,1,20140709,201,21,999'),
    ("b.csv", 4, "web,1,abc,2014-07-09,202,22,10"),
    ("c.csv", 1, "contact_id,order_id,product_id,purchase_date,quantity,sales_amount,channel"),
    ("d.csv", 1, "contact_id,order_id,product_id,purchase_date,quantity,amount,channel"),
    ("d.csv", 2, "1,30,300,2014-07-01,1,1.00,web"),
]


def _compare(got, want):
    def norm(r):
        return tuple(float(v) if isinstance(v, decimal.Decimal) else v for v in r)

    assert sorted(map(norm, got), key=repr) == sorted(map(norm, want), key=repr)


def test_odd_files_match_brute_force(spark):
    rows = [(f, n, t, T0) for f, n, t in ODD_FILES]
    lines, bad = parse_line_files(spark.createDataFrame(rows, SCHEMA))
    got = [tuple(r) for r in lines.collect()]
    want = brute_force([r for i, r in enumerate(rows) if rows.index(r) == i])
    _compare(got, want)
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in bad.collect()}
    assert ("a.csv", 4) in reasons and ("a.csv", 6) in reasons and ("d.csv", 2) in reasons
    assert ("a.csv", 5) not in reasons
    assert not any(k[0] == "c.csv" for k in reasons)
    assert len(got) + len(reasons) == 13


def test_landed_files_match_brute_force(spark, sf001):
    files = read_table(spark, sf001, "line_files")
    lines, bad = parse_line_files(files)
    rows = [tuple(r) for r in files.dropDuplicates(["file_name", "line_no"]).collect()]
    _compare([tuple(r) for r in lines.collect()], brute_force(rows))
    data_lines = sum(1 for r in rows if r[1] > 1 and r[2].strip())
    assert lines.count() + bad.count() == data_lines


def test_parsing_stays_small_enough_to_be_compiled(spark, sf001):
    for table in parse_line_files(read_table(spark, sf001, "line_files")):
        assert largest_method(table) < 8000


def test_curation_rerun_replaces_output(spark, sf001, scratch_dir):
    good, bad = curation.curate_lines(read_order_lines(spark, sf001))
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    curation.write_curated(good, bad, table, quarantine)
    first = spark.read.parquet(table).count()
    curation.write_curated(good, bad, table, quarantine)
    assert spark.read.parquet(table).count() == first == good.count()
    assert spark.read.parquet(quarantine).where(F.col("reason").isNull()).count() == 0


def test_merge_is_idempotent(spark, sf001, scratch_dir):
    table = os.path.join(scratch_dir, "history")
    curation.write_next_version(spark, curation.start_history(read_order_lines(spark, sf001)), table)
    later = read_order_lines(spark, sf001, "later_lines")
    once = curation.upsert_into(spark, table, later)
    n1 = once.count()
    twice = curation.upsert_into(spark, table, later)
    assert twice.count() == n1
    assert curation.current_version(spark, table) == 2
    again = curation.upsert_into(spark, table, read_order_lines(spark, sf001))
    assert again.where(F.col("source") == "history").count() == once.where(F.col("source") == "history").count()


def test_csv_export_round_trip(spark, sf001, scratch_dir):
    from shopcast.operators.lines import valid_lines
    from shopcast.sources.tables import read_transactions_csv

    raw = read_order_lines(spark, sf001).drop("loaded_at")
    path = os.path.join(scratch_dir, "export")
    raw.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    back = read_transactions_csv(spark, path)
    assert back.schema == raw.schema
    assert valid_lines(back).exceptAll(valid_lines(raw.withColumn("loaded_at", F.current_timestamp()))).count() == 0
    assert valid_lines(back).count() == valid_lines(raw.withColumn("loaded_at", F.current_timestamp())).count()
