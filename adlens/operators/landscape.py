"""Share of auctions that a bid would win, with lost auctions as censored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.kpi import bid
from adlens.session import stage_table


def _with_running_sum(sliced: DataFrame, column: str, name: str, descending: bool) -> DataFrame:
    """Add the sum of ``column`` over a group's rows up to each price, or from it on.

    Rows lie in slices of consecutive prices.  Only the totals of slices are added up per
    group, so no task holds one.
    """
    sign = -1 if descending else 1
    outside = Window.partitionBy("group").orderBy(sign * F.col("slice")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("group", "slice").orderBy(sign * F.col("price")).rowsBetween(Window.unboundedPreceding, 0)
    totals = sliced.groupBy("group", "slice").agg(F.sum(column).alias("total"))
    before = totals.select("group", "slice", F.coalesce(F.sum("total").over(outside), F.lit(0)).alias("before"))
    return (sliced.withColumn("within", F.sum(column).over(inside)).join(before, ["group", "slice"])
            .withColumn(name, F.col("before") + F.col("within")).drop("before", "within"))


def bid_landscape(log: DataFrame) -> DataFrame:
    """Per ad space type and winning price, the estimated share of auctions that a bid of that price wins.

    A lost auction only says that its price was no lower than the bid, so it counts as at
    risk up to there (the Kaplan-Meier estimator).  Bids without a finite amount are left out.
    """
    won = F.coalesce(F.col("iswin") == 1, F.lit(False))
    bids = log.where(bid()).select(F.struct(F.col("adspacetype").isNull().alias("none"), F.coalesce("adspacetype", F.lit(0)).alias("type")).alias("group"),
                                   F.when(won, F.col("winprice")).otherwise(F.col("bidprice")).alias("price"), won.alias("won"))
    finite = F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") != float("inf"))
    levels = bids.where(finite).groupBy("group", "price").agg(F.count(F.lit(1)).alias("rows"), F.count_if("won").alias("wins"))
    # Written down, so that both sums see the same slices.
    sliced = stage_table(levels.repartitionByRange("group", "price").withColumn("slice", F.spark_partition_id()), "bid_landscape")
    prices = _with_running_sum(sliced, "rows", "at_risk", descending=True).where("wins > 0")
    # Sums of logarithms stand for the product; where every auction at risk is won, nothing is left to lose.
    all_won = F.col("wins") == F.col("at_risk")
    prices = prices.withColumn("kept", F.when(all_won, 0.0).otherwise(F.log1p(-F.col("wins") / F.col("at_risk"))))
    shares = _with_running_sum(prices, "kept", "log_lost", descending=False)
    return shares.select(F.when(~F.col("group.none"), F.col("group.type")).alias("adspacetype"), "price", "wins", "at_risk",
                         F.when(all_won, 1.0).otherwise(-F.expm1("log_lost")).alias("win_share"))
