"""Distinct device counts, exact and approximate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers per sketch: a standard error of 0.8%, and small groups are exact.
SKETCH_SIZE = 14


def device_id(col: str = "uuid") -> Column:
    """The device of a row: its uuid unless NULL or ''."""
    return F.nullif(F.col(col), F.lit(""))


def distinct_devices(log: DataFrame, keys: Sequence[str], with_rows: bool = False) -> DataFrame:
    """Exact distinct devices per key (and the row count when ``with_rows``).

    Spark plans a single distinct aggregate as: partial aggregate on
    (keys, device) -> shuffle on (keys, device) -> shuffle on keys.  A hot
    key is spread over its devices in the first shuffle and collapsed before
    the second, so no task receives all rows of one key.
    """
    aggs = [F.count_distinct(device_id()).alias("devices")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return log.groupBy(*keys).agg(*aggs)


def approx_distinct_devices(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct devices per key, estimated with a HyperLogLog sketch per group.

    Each task sends one sketch per group it saw, which takes a few bytes while
    the group is small and at most some 8 KB, whatever the number of devices.
    """
    sketch = F.hll_sketch_agg(device_id(), SKETCH_SIZE)
    return log.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0).cast("long")).alias("devices"))
