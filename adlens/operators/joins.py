"""Join helpers that bound what is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import stage_table

# Largest lookup table (rows) that is shipped to every task.  A dictionary of
# app ids stays far below this; anything larger is joined by shuffle, where
# adaptive execution splits skewed partitions.  A session can change the
# bound with the setting below.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_ROWS_SETTING = "spark.adlens.maxBroadcastRows"
# Rows alone do not bound memory, so the text of all values is measured too.
MAX_BROADCAST_BYTES = 256 << 20


def bounded_broadcast(lookup: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``lookup`` for broadcast only when its measured rows and bytes are few.

    The reduced lookup table is written once, so that measuring and joining it do not
    compute it twice.  Above a bound the table is returned unhinted, so the join falls back to a shuffle join, which
    adaptive execution may still convert at runtime.
    """
    if max_rows is None:
        setting = lookup.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, None)
        max_rows = int(setting) if setting else MAX_BROADCAST_ROWS
    lookup = stage_table(lookup, "lookup")
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in lookup.columns), F.lit(0))
    size = lookup.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return F.broadcast(lookup) if size["rows"] <= max_rows and size["bytes"] <= MAX_BROADCAST_BYTES else lookup
