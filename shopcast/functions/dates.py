"""Date expressions for exported order lines.

The exports write the purchase day as text in several spellings.  A day is read
after trimming outer white space, in one of three layouts; any other text, or a
layout naming no real calendar day, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parts of yyyy-MM-dd, yyyyMMdd or yyyy/MM/dd, with a year other than 0000, between white space; any other text has none.
DAY_TEXT = r"(?s)^\s*(?!0000)(\d{4})([-/]?)(\d\d)\2(\d\d)\s*$|^.*$"


def parse_day(col: Column | str) -> Column:
    """Type a text purchase day; unreadable text becomes null.

    One replacement brings all layouts to the one that a cast reads: a date
    format that does not fit costs an exception per row, and every further
    expression on the text is a large share of the time that reading lines takes.
    """
    return F.regexp_replace(col, DAY_TEXT, "$1-$3-$4").try_cast("date")


def month_index(col: Column | str) -> Column:
    """Whole-month counter: ``year * 12 + month``, so differences are calendar months."""
    day = F.col(col) if isinstance(col, str) else col
    return (F.year(day) * 12 + F.month(day)).cast("bigint")


def period_index(col: Column | str, period: str = "month") -> Column:
    """A counter of days, weeks (Monday to Sunday) or calendar months, so differences count whole periods."""
    if period == "month":
        return month_index(col)
    days = F.date_diff(F.col(col) if isinstance(col, str) else col, F.lit("1970-01-05").cast("date")).cast("bigint")
    return {"day": days, "week": F.floor(days / 7)}[period]
