"""Join helpers: broadcast a dimension only behind a checked size bound."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Dimension tables of the study are hours, dates, zones and categories: well below this.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# Rows can be wide, so their size as JSON text is bounded too.
DEFAULT_MAX_BROADCAST_BYTES = 512 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast when it holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check reads at most ``max_rows + 1`` rows of the (small) dimension side.
    Beyond a bound the side is returned unhinted, and Spark plans a shuffle join
    (with adaptive execution re-planning it at run time).
    """
    width = F.octet_length(F.to_json(F.struct("*"))).cast("long")
    n, size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum("width"), F.lit(0))).first()
    if n <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    log.warning("dimension of %d rows or more and %d bytes; not broadcast", n, size)
    return df
