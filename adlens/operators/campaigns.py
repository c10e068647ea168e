"""Campaign measures over single devices: reach and frequency, and click attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.times import event_time

IMPRESSION, CLICK = 2, 3


def reach_frequency(log: DataFrame) -> DataFrame:
    """Per ad order, how many devices saw it once, twice and so on.

    Impressions collapse to one count per (order, device), then to one row per
    (order, frequency).  Only those rows reach the window: an order with n
    impressions has fewer than the square root of 2n of them.
    """
    seen = log.where((F.col("requestmode") == IMPRESSION) & (F.col("iseffective") == 1)
                     & (F.col("adorderid") != 0) & (F.col("uuid") != ""))
    per_device = seen.groupBy("adorderid", "uuid").agg(F.count(F.lit(1)).alias("frequency"))
    devices = per_device.groupBy("adorderid", "frequency").agg(F.count(F.lit(1)).alias("devices"))
    from_here_up = Window.partitionBy("adorderid").orderBy(F.desc("frequency"))
    return devices.select("adorderid", "frequency", "devices",
                          F.sum("devices").over(from_here_up).alias("devices_at_least"),
                          (F.col("frequency") * F.col("devices")).alias("impressions"))


def attribute_clicks(log: DataFrame) -> DataFrame:
    """Each valid click with the last impression of its order on its device.

    Of equally late impressions, the one with the smallest session id counts.
    A click without a device, an order or a time is kept and matches nothing.

    The search runs per hour, and each hour passes only its last impression on
    to the later ones.  So an id that many devices share does not bring all of
    its events into one task.
    """
    events = log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(IMPRESSION, CLICK)).select(
        "sessionid", "uuid", "adorderid", event_time(F.col("requestdate")).alias("time"),
        (F.col("requestmode") == CLICK).alias("is_click"))
    can_match = F.coalesce((F.col("uuid") != "") & (F.col("adorderid") != 0) & F.col("time").isNotNull(), F.lit(False))

    pair = ["uuid", "adorderid"]
    shown = (events.where(can_match & ~F.col("is_click")).groupBy(*pair, "time")
             .agg(F.min("sessionid").alias("shown_id"))
             .select(*pair, "time", F.lit(False).alias("is_click"), F.lit(None).cast("string").alias("sessionid"),
                     F.struct("time", "shown_id").alias("shown")))
    clicks = events.where(can_match & F.col("is_click"))
    timeline = (shown.unionByName(clicks, allowMissingColumns=True)
                .withColumn("hour", F.date_format("time", "yyyyMMddHH")))

    so_far = (Window.partitionBy(*pair, "hour").orderBy("time", "is_click")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = timeline.withColumn("shown", F.last("shown", ignorenulls=True).over(so_far)).where("is_click")
    before = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (timeline.groupBy(*pair, "hour").agg(F.max("shown").alias("last_shown"))
               .select(*pair, "hour", F.last("last_shown", ignorenulls=True).over(before).alias("earlier")))

    matched = within.join(earlier, [*pair, "hour"]).withColumn("shown", F.coalesce("shown", "earlier"))
    unmatched = events.where(~can_match & F.col("is_click"))
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "sessionid", "adorderid", F.col("time").alias("click_time"),
        F.col("shown.shown_id").alias("impression_sessionid"), F.col("shown.time").alias("impression_time"))
