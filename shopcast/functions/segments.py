"""Channel segments: the sales channel normalised for grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_SEGMENT = "all"
UNKNOWN_SEGMENT = "unknown"


def segment_of(channel: Column | str) -> Column:
    """Trimmed, lower-cased channel; a missing channel is 'unknown'."""
    c = F.col(channel) if isinstance(channel, str) else channel
    norm = F.lower(F.trim(c))
    return F.when(c.isNull(), F.lit(UNKNOWN_SEGMENT)).otherwise(norm)
