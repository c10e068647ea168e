"""Campaign control while the log arrives: click credits and daily frequency caps."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from adlens.functions.times import epoch_seconds, event_time, file_hour
from adlens.operators import ingest
from adlens.operators.campaigns import CLICK, IMPRESSION

DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def _instant(time: Column) -> Column:
    """A zone-less time as the instant that a watermark needs, read as UTC."""
    return F.timestamp_seconds(epoch_seconds(time))


def click_credits(log: DataFrame, within_hours: int = 24, late_hours: int = 48) -> DataFrame:
    """Every click at once, and again with each impression that could have led to it.

    ``log`` is a stream of log files with their ``_metadata``.  Clicks and impressions of one
    device and ad order meet in a stream-stream join, so a credit appears as soon as both rows
    are there, in either order.  Rows may come ``late_hours`` after newer ones.  The watermark
    then lets the join forget clicks and impressions that nothing to come can match.
    """
    events = log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(IMPRESSION, CLICK)).select(
        F.struct("_metadata.file_path", "_metadata.row_index").alias("row"), "sessionid", "uuid", "adorderid", "requestmode",
        event_time(F.col("requestdate")).alias("time"))
    clicks = events.where(F.col("requestmode") == CLICK).select("row", "sessionid", "adorderid", F.col("time").alias("click_time"))
    # A row that is exactly late_hours late still counts, so the watermark stays an hour behind.
    timed = (events.where((F.col("uuid") != "") & (F.col("adorderid") != 0) & F.col("time").isNotNull())
             .withColumn("at", _instant(F.col("time"))).withWatermark("at", f"{late_hours + 1} hours"))
    shown = timed.where(F.col("requestmode") == IMPRESSION).select(
        F.col("uuid").alias("shown_to"), F.col("adorderid").alias("shown_order"), F.col("at").alias("shown_at"),
        F.col("sessionid").alias("impression_sessionid"), F.col("time").alias("impression_time"))
    pairs = timed.where(F.col("requestmode") == CLICK).join(shown, F.expr(
        "uuid = shown_to AND adorderid = shown_order "
        f"AND shown_at <= at AND shown_at >= at - INTERVAL {within_hours} HOURS"))
    return clicks.select("*", F.lit(None).cast("string").alias("impression_sessionid"),
                         F.lit(None).cast("timestamp_ntz").alias("impression_time")).unionByName(
        pairs.select("row", "sessionid", "adorderid", F.col("time").alias("click_time"), "impression_sessionid", "impression_time"))


def start_click_attribution(log: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None,
                            within_hours: int = 24, late_hours: int = 48) -> StreamingQuery:
    """Append click credits to a Parquet folder; ``read_click_credits`` gives the credits so far."""
    return (click_credits(log, within_hours, late_hours).writeStream.format("parquet").outputMode("append")
            .option("path", output_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_click_credits(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per click so far, with its latest impression; of equally late ones, that with the smallest session id."""
    credit = F.when(F.col("impression_time").isNotNull(), F.struct(
        (-epoch_seconds(F.col("impression_time"))).alias("order"), "impression_sessionid", "impression_time"))
    best = (spark.read.parquet(output_path).groupBy("row", "sessionid", "adorderid", "click_time")
            .agg(F.min(credit).alias("credit")))
    return best.select("sessionid", "adorderid", "click_time", "credit.impression_sessionid", "credit.impression_time")


def _daily_cap(cap: int, keep_hours: int) -> Callable[..., Iterator[pd.DataFrame]]:
    """The counter below.  It is made here so that it travels to Python processes that can't import this library."""
    def number(key, rows, state) -> Iterator[pd.DataFrame]:
        """Numbers the impressions of each device and ad order on one date in order of arrival, for one share of them."""
        if state.hasTimedOut:
            state.remove()
            return
        arrived = pd.concat(rows).sort_values(["file_name", "line_no"], ignore_index=True)
        counts = json.loads(state.get[0]) if state.exists else {}
        shown = []
        for uuid, order in zip(arrived["uuid"], arrived["adorderid"], strict=True):
            counted = f"{order} {uuid}"
            counts[counted] = counts.get(counted, 0) + 1
            shown.append(counts[counted])
        state.update((json.dumps(counts),))
        end = pd.Timestamp(key[0]) + pd.Timedelta(days=1, hours=keep_hours)
        state.setTimeoutTimestamp(int(end.timestamp() * 1000))
        arrived["shown"] = shown
        arrived["over_cap"] = arrived["shown"] > cap
        yield arrived[["file_name", "line_no", "uuid", "adorderid", "event_date", "shown", "over_cap"]]

    return number


def capped_impressions(lines: DataFrame, cap: int = 3, clock_hours: int = 48, shares: int = 1_024) -> DataFrame:
    """Every impression with its number among those of its device, ad order and date, and whether it exceeds the cap.

    ``lines`` is a stream of raw log lines whose files arrive in order.  Impressions more than
    ``clock_hours`` before or after their file's hour are left out: their clock is wrong.  So
    the count of a day can be forgotten once the files are that far past it.  Each call of the
    counter costs far more than a row, so devices and orders are dealt into ``shares`` a day that are
    counted together.  A task holds a share's counts and its impressions of one micro-batch;
    more shares make it hold less.
    """
    typed = ingest.parse_log(lines, mode="lenient", keep=("file_name", "line_no"))
    time, hour = event_time(F.col("requestdate")), file_hour(F.col("file_name"))
    off = F.abs(epoch_seconds(time) - epoch_seconds(hour))
    shown = typed.where((F.col("requestmode") == IMPRESSION) & (F.col("iseffective") == 1) & (F.col("adorderid") != 0)
                        & (F.col("uuid") != "") & (off <= clock_hours * 3600))
    # Several files share an hour, and rows at the watermark would count as late.
    timed = shown.select("file_name", "line_no", "uuid", "adorderid", F.to_date(time).alias("event_date"),
                         _instant(hour).alias("arrived")).withWatermark("arrived", "1 hour")
    return timed.withColumn("share", F.pmod(F.xxhash64("uuid", "adorderid"), F.lit(shares))).groupBy("event_date", "share").applyInPandasWithState(
        _daily_cap(cap, clock_hours), "file_name string, line_no long, uuid string, adorderid int, event_date date, shown long, over_cap boolean",
        "counts string", "append", GroupStateTimeout.EventTimeTimeout)


def start_frequency_cap(lines: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None,
                        cap: int = 3) -> StreamingQuery:
    """Append every impression with its number and flag to a Parquet folder."""
    return (capped_impressions(lines, cap).writeStream.format("parquet").outputMode("append")
            .option("path", output_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())
