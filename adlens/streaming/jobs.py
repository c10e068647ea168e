"""Streaming jobs.  Each ``start_*`` function starts a query and returns it.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to process what has arrived and stop, or
``{"processingTime": "1 minute"}``).  Every query writes its progress to
``checkpoint`` and resumes from it after a stop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.kpi import kpi_aggregates
from adlens.functions.times import event_time, file_hour, hour_start
from adlens.operators import ingest
from adlens.operators.apps import (
    clean_entries,
    identified_rows,
    resolve_app_names,
)
from adlens.schema import KPI_COLUMNS, STORE_SCHEMA
from adlens.session import keep_newest
from adlens.sources.app_dict import dict_entries

DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def start_ingest(lines: DataFrame, output_path: str, checkpoint: str,
                 trigger: dict | None = None, codec: str = "snappy") -> StreamingQuery:
    """Append every kept line, typed leniently (all 85 columns), to a Parquet folder.

    The file sink commits each micro-batch in its metadata log together
    with the source offsets, so after a restart no line is lost or written
    twice; readers of ``output_path`` see only committed files.
    """
    typed = ingest.parse_log(lines.select("value"), mode="lenient")
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint)
              .option("compression", codec))
    return _start(writer, trigger)


STORE_VERSION_SCHEMA = "appid string, appname string, batch int, line_id long"


def _drop_partition_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the first copy of each line within one partition of a micro-batch, by its digest."""
    seen: set = set()
    for batch in batches:
        fresh = batch[~batch["digest"].isin(seen)].drop_duplicates("digest")
        seen.update(fresh["digest"])
        yield fresh


def start_dedup_ingest(lines: DataFrame, output_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Ingest only the first arrival of each distinct kept line text.

    The set of seen lines lives in the query's state store (checkpointed),
    keyed by the SHA-256 digest of the line text so that state holds 32
    bytes per distinct line rather than the line itself; lines differing in
    any byte, a trailing carriage return included, have different digests.
    Streaming de-duplication has no map-side combine, so copies are first
    dropped within each partition of a micro-batch (a stateless step):
    however many copies of one line arrive, at most one per partition
    reaches the state store's shuffle.
    """
    kept = ingest.kept(ingest.with_fields(lines.select("value"))).select(
        "value", F.unhex(F.sha2("value", 256)).alias("digest"))
    keyed = (kept.mapInPandas(_drop_partition_copies, schema="value string, digest binary")
             .dropDuplicates(["digest"]))
    typed = ingest.parse_log(keyed.select("value"), mode="lenient")
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def _publish_version(path: str):
    """foreachBatch sink that writes the whole current report as a new version.

    Used with complete output mode.  Versions live in ``path/v=<batch id>``, so
    readers always find a finished report, and a replayed batch only rewrites
    its own version.  Of the versions that this run wrote, the last few are kept
    for readers that have just opened one.
    """
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        written.append(f"{path}/v={epoch_id}")
        batch.write.mode("overwrite").parquet(written[-1])
        keep_newest(batch.sparkSession, written)
    return write


def read_current_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of a running report."""
    return spark.read.parquet(_latest_version(spark, path) or path)


def running_area_kpis(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: KPIs per region over all ingested lines so far."""
    typed = ingest.parse_log(lines.select("value"), mode="lenient")
    return typed.groupBy("provincename", "cityname").agg(*kpi_aggregates("independent"))


def start_area_kpis(lines: DataFrame, table_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the area KPI report table current after each batch of arrivals."""
    writer = (running_area_kpis(lines).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_publish_version(table_path)))
    return _start(writer, trigger)


def running_region_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: kept rows per province and city so far."""
    typed = ingest.parse_log(lines.select("value"), mode="lenient")
    return (typed.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))
            .select("ct", "provincename", "cityname"))


def start_region_counts(lines: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep a running count of ingested rows per province and city."""
    writer = (running_region_counts(lines).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_publish_version(table_path)))
    return _start(writer, trigger)


def running_media_kpis(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Streaming aggregate: KPIs per app name, names backfilled from a static store.

    The stream-static join runs per micro-batch; the store is broadcast when
    its measured size is small.
    """
    typed = identified_rows(ingest.parse_log(lines.select("value"), mode="lenient"))
    named = resolve_app_names(typed, store, on_miss="null", output="appName")
    return named.groupBy("appName").agg(*kpi_aggregates("independent"))


def start_media_kpis(lines: DataFrame, store: DataFrame, table_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the media KPI report table (stored dictionary names) current."""
    writer = (running_media_kpis(lines, store).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_publish_version(table_path)))
    return _start(writer, trigger)


def late_flags(lines: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Kept lines with their event time text and lateness flag."""
    return ingest.late_line_flags(lines, max_delay_seconds)


def _split_by_lateness(output_path: str):
    """foreachBatch sink writing late and on-time lines to separate folders.

    Each micro-batch goes to its own ``batch=<id>`` folder, overwritten on
    replay, so a batch re-run after a failure never duplicates lines.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            late = F.coalesce(F.col("is_late"), F.lit(False))
            batch.where(late).write.mode("overwrite").parquet(f"{output_path}/late/batch={epoch_id}")
            batch.where(~late).write.mode("overwrite").parquet(
                f"{output_path}/on_time/batch={epoch_id}")
        finally:
            batch.unpersist()
    return write


def start_late_line_split(lines: DataFrame, output_path: str, checkpoint: str,
                          trigger: dict | None = None,
                          max_delay_seconds: int = 3600) -> StreamingQuery:
    """Route kept lines to ``late`` or ``on_time`` outputs by event time vs file hour.

    A line is late when its event time is more than ``max_delay_seconds``
    before the hour of the file it arrived in; lines without a valid event
    time (``is_late`` NULL) go to the on-time output.
    """
    writer = (late_flags(lines, max_delay_seconds).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_split_by_lateness(output_path)))
    return _start(writer, trigger)


def read_late_line_split(spark: SparkSession, output_path: str) -> DataFrame:
    """Read both outputs of the late-line router back as one table."""
    cols = ["file_name", "line_no", "sessionid", "requestdate", "is_late"]
    parts = []
    for name in ("late", "on_time"):
        parts.append(spark.read.option("basePath", f"{output_path}/{name}")
                     .parquet(f"{output_path}/{name}/batch=*").select(*cols))
    return parts[0].unionByName(parts[1])


def _upsert_store_versions(store_root: str, initial_store: str):
    """foreachBatch sink applying arriving dictionary lines to the store.

    Store versions live in ``store_root/v=<batch id>`` and keep the dictionary
    batch and line that each name comes from.  A name gives way only to one from
    a later line, so lines may arrive again, or in any order, without effect.
    Of the versions that this run wrote, the last few are kept.
    """
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        previous = _latest_version(spark, store_root, before=epoch_id)
        if previous:
            base = spark.read.schema(STORE_VERSION_SCHEMA).parquet(previous)
        else:
            base = spark.read.schema(STORE_SCHEMA).parquet(initial_store).select(
                "appid", "appname", F.lit(0).alias("batch"), F.lit(0).cast("long").alias("line_id"))
        names = base.unionByName(clean_entries(dict_entries(batch)))
        at = F.struct("batch", "line_id")
        latest = names.groupBy("appid").agg(F.max_by("appname", at).alias("appname"), F.max(at).alias("at"))
        written.append(f"{store_root}/v={epoch_id}")
        latest.select("appid", "appname", "at.batch", "at.line_id").write.mode("overwrite").parquet(written[-1])
        keep_newest(spark, written)
    return write


def _latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest committed version of a table (optionally older than ``before``).

    Versions are discovered as the partition column ``v`` of ``root``;
    a version whose write failed holds no committed file and is not seen.
    """
    try:
        versions = spark.read.schema("v long").parquet(root)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("v") < before)
    best = versions.agg(F.max("v")).first()[0]
    return None if best is None else f"{root.rstrip('/')}/v={best}"


def start_dict_updates(dict_lines: DataFrame, store_root: str, initial_store: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply arriving dictionary batches to the app name store as idempotent upserts."""
    writer = (dict_lines.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_store_versions(store_root, initial_store)))
    return _start(writer, trigger)


def read_current_store(spark: SparkSession, store_root: str, initial_store: str) -> DataFrame:
    """The newest store version, or the initial store before any batch."""
    latest = _latest_version(spark, store_root)
    return spark.read.schema(STORE_SCHEMA).parquet(latest or initial_store)


def hourly_kpis_with_watermark(lines: DataFrame, lateness: str = "2 hours", max_ahead_hours: int = 24) -> DataFrame:
    """Area KPIs per event hour, each hour closed once the watermark passes it.

    Event time comes from the line's requestdate; lines without a valid
    time are skipped, and lines arriving after their hour has closed
    (event time older than the newest event time minus ``lateness``) are
    dropped by the watermark.  A time more than ``max_ahead_hours`` after the
    start of the file's hour is a wrong clock and is skipped as well: it would
    close every hour before it.
    """
    typed = ingest.parse_log(lines, mode="lenient", keep=("file_name",))
    t = event_time(F.col("requestdate"))
    ahead = F.timestamp_diff("SECOND", file_hour(F.col("file_name")), t) > max_ahead_hours * 3600
    # The watermark needs an instant: read the zone-less event time as UTC,
    # so hour windows line up with the event's wall-clock hours in any
    # session time zone.
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                 F.lit(0).cast("decimal(16,6)"))
    timed = (typed.withColumn("event_ts", F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, t)))
             .withColumn("event_hour", hour_start(t))
             .where(F.col("event_ts").isNotNull() & ~F.coalesce(ahead, F.lit(False)))
             .withWatermark("event_ts", lateness))
    agg = timed.groupBy(F.window("event_ts", "1 hour"), "event_hour", "provincename", "cityname") \
        .agg(*kpi_aggregates("independent"))
    return agg.select("event_hour", "provincename", "cityname", *KPI_COLUMNS)


def start_hourly_kpis(lines: DataFrame, output_path: str, checkpoint: str,
                      trigger: dict | None = None, lateness: str = "2 hours") -> StreamingQuery:
    """Append each closed hour's area KPIs to a Parquet folder."""
    writer = (hourly_kpis_with_watermark(lines, lateness).writeStream.format("parquet")
              .outputMode("append").option("path", output_path)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)
