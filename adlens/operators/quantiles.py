"""Winning-price quantiles per group: exact and approximate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.kpi import win
from adlens.session import cut_lineage

QUANTILES = {"p50": (1, 2), "p90": (9, 10), "p99": (99, 100)}


def winning_prices(log: DataFrame) -> DataFrame:
    """WIN rows with a winprice that is neither NULL nor NaN."""
    price = F.col("winprice")
    return log.where(win() & price.isNotNull() & ~F.isnan(price))


def _rank_at(n: Column, num: int, den: int) -> Column:
    """ceil(num/den * n) in exact integer arithmetic."""
    return F.floor((n * num + (den - 1)) / den).cast("bigint")


def exact_quantiles(prices: DataFrame, keys: Sequence[str], value: str = "winprice") -> DataFrame:
    """Per group, ``n`` and the value at ascending rank ceil(q * n) for each quantile.

    A distributed prefix sum, so that no task holds a whole group:

    1. rows are counted per (keys, value), collapsing repeated prices on
       the map side;
    2. those counts are range-partitioned on (keys, value), so every task
       holds one contiguous slice of the sorted order (a large group spans
       several tasks), and checkpointed with their slice number;
    3. each slice's total per group gives, through a window over the small
       table of slice totals, the number of rows before the slice;
    4. a running count inside each slice plus that offset is the rank of
       each value, and the answer is the first value whose rank reaches
       ceil(q * n), computed in exact integer arithmetic.
    """
    counted = prices.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    # Materialised once, so both uses below see the same slice numbers.
    ranged = cut_lineage(counted.repartitionByRange(*keys, value)
                         .withColumn("__slice", F.spark_partition_id()))
    slice_totals = ranged.groupBy("__slice", *keys).agg(F.sum("__c").alias("__s"))
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    offsets = (slice_totals
               .withColumn("__off", F.coalesce(F.sum("__s").over(before), F.lit(0)))
               .withColumn("n", F.sum("__s").over(group))
               .drop("__s"))
    inside = Window.partitionBy("__slice", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    running = ranged.withColumn("__run", F.sum("__c").over(inside)).alias("r")
    offs = offsets.alias("o")
    # NULL is a group of its own, so keys are matched null-safely.
    cond = [F.col("r.__slice") == F.col("o.__slice")]
    cond += [F.col(f"r.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    ranked = (running.join(offs, cond)
              .select(*[F.col(f"r.{k}").alias(k) for k in keys], F.col(f"r.{value}").alias(value),
                      "o.n", (F.col("o.__off") + F.col("r.__run")).alias("__cum")))
    picks = []
    for name, (num, den) in QUANTILES.items():
        target = _rank_at(F.col("n"), num, den)
        picks.append(F.min_by(F.col(value), F.when(F.col("__cum") >= target, F.col("__cum")))
                     .alias(name))
    return ranked.groupBy(*keys).agg(F.first("n").alias("n"), *picks)


def approx_quantiles(prices: DataFrame, keys: Sequence[str], value: str = "winprice",
                     accuracy: int = 1_000) -> DataFrame:
    """Per group, exact ``n`` and approximate quantiles from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and returns
    observed values whose rank error is at most ``n / accuracy``.  Every
    map task ships one summary per group it saw, and the summary grows
    with ``accuracy``; 1,000 keeps the error ten times inside a tolerance
    of 1% of the ranks while keeping the summaries small.
    """
    qs = [num / den for num, den in QUANTILES.values()]
    approx = F.percentile_approx(F.col(value), qs, accuracy)
    grouped = prices.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), approx.alias("__q"))
    return grouped.select(*keys, "n", *[F.col("__q")[i].alias(name)
                                        for i, name in enumerate(QUANTILES)])
