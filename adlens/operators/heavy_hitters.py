"""Heavy hitters: keys holding at least a given share of all rows.

Uses the mergeable Misra-Gries frequent-items summary.  Each task keeps at
most ``counters`` keys for its partition (memory is bounded however many
distinct keys there are); summing the per-partition counters undercounts a
key by at most N / (counters + 1), where N is the number of rows.  With the
default of 20 / share counters the error is below a twentieth of the
threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import cut_lineage

COUNTERS_PER_SHARE = 20


def _reduce(counts: dict, counters: int) -> dict:
    """Misra-Gries reduction: subtract the (counters+1)-th largest count, drop <= 0."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return {k: v - cut for k, v in counts.items() if v > cut}


def _summarise(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for batch in batches:
            keys = batch["key"]
            total += len(keys)
            for k, v in keys.value_counts(dropna=True).items():
                counts[k] = counts.get(k, 0) + int(v)
            counts = _reduce(counts, counters)
        rows = [(k, v, False) for k, v in counts.items()] + [(None, total, True)]
        yield pd.DataFrame(rows, columns=["key", "cnt", "is_total"])
    return run


def heavy_hitters(log: DataFrame, key: str, share: float = 0.01,
                  counters: int | None = None) -> DataFrame:
    """Keys of ``key`` (NULL never reported) with an estimated count >= ``share`` * N.

    One pass over the log: every partition emits its bounded summary and its
    row count; the summaries (at most ``counters`` rows per partition) are
    checkpointed, and the estimates are their per-key sums.
    """
    counters = counters or math.ceil(COUNTERS_PER_SHARE / share)
    summaries = log.select(F.col(key).cast("string").alias("key")).mapInPandas(
        _summarise(counters), schema="key string, cnt long, is_total boolean")
    summaries = cut_lineage(summaries)
    n = summaries.where("is_total").agg(F.sum("cnt")).first()[0] or 0
    estimates = (summaries.where(~F.col("is_total"))
                 .groupBy("key").agg(F.sum("cnt").alias("est_rows")))
    return (estimates.where(F.col("est_rows") >= F.lit(share * n))
            .select(F.col("key").alias(key), F.col("est_rows").cast("bigint")))
