"""Attaching small per-group values to a large table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_values(df: DataFrame, values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Append the columns of ``values`` to every row of ``df``.

    ``values`` holds one row, or one row per ``by`` group: an aggregate such as
    cut-offs, end days or model parameters, whose size is bounded by the number
    of groups and not by the data.  It is broadcast, so ``df`` keeps its
    partitioning and is not shuffled; with no groups the join has no condition
    and pairs each row of ``df`` with the single row of ``values``.

    Group keys are compared null-safe.  That adds no filter to either side, so
    where ``values`` come from ``df`` itself, Spark makes their common part once.
    """
    by = list(by)
    if not by:
        return df.crossJoin(F.broadcast(values))
    small = F.broadcast(values.withColumnsRenamed({k: f"{k}_of_group" for k in by}))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{k}_of_group")) for k in by])
    added = [c for c in values.columns if c not in by]
    return df.join(small, same).select(*by, *[c for c in df.columns if c not in by], *added)
