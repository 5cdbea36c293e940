"""SQL statements of what the named jobs compute, where plain SQL can state it.

Each ``sql/NAME.sql`` file is a DuckDB query over the tables registered as
views under their own names; it computes what job ``NAME`` returns and serves
as an independent check of the Spark plan.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_statements() -> dict[str, str]:
    """Map of job name to the SQL text of what it computes."""
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f)) as fh:
                out[f[:-4]] = fh.read()
    return out
