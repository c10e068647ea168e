"""End-to-end jobs with their sinks: ingest, dictionary publishing and reports.

Report jobs write to a JDBC database when a ``JdbcTarget`` is given (the
report tables are overwritten with at most ``writers`` connections) and to
files otherwise.  A report with several sinks is computed once: it is
checkpointed to the shared folder and every sink reads that copy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import tables
from adlens.functions.times import event_date
from adlens.functions.kpi import PARTIAL_COLUMNS, kpi_partial_aggregates
from adlens.operators.apps import media_kpis, media_kpis_from_partials
from adlens.operators.kpis import finish_partial_report
from adlens.plans import area_reports
from adlens.plans.dictionary import published_store
from adlens.plans.ingest_jobs import write_typed_log
from adlens.schema import (
    AMOUNT_KPIS,
    AREA_REPORT_TABLE,
    KPI_COLUMNS,
    MEDIA_REPORT_TABLE,
    REGION_REPORT_TABLE,
)
from adlens.session import cut_lineage, new_job_dir
from adlens.sources.app_dict import read_store, write_store_snapshot
from adlens.sources.log import read_log
from adlens.sources.sinks import write_jdbc, write_json_lines, write_parquet


REGION = ["provincename", "cityname"]


@dataclass
class JdbcTarget:
    """Where report tables are written: a JDBC URL and connection properties."""
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    writers: int = 2


def _sink(report: DataFrame, table: str, jdbc: JdbcTarget | None, path: str | None) -> DataFrame:
    """Write a report; returns the written table where there is one to read."""
    if jdbc is not None and path is not None:
        report = cut_lineage(report)
    if jdbc is not None:
        write_jdbc(report, jdbc.url, table, jdbc.properties, writers=jdbc.writers)
    if path is None:
        return report
    write_parquet(report, path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def region_report_job(spark: SparkSession, log: DataFrame, json_path: str,
                      jdbc: JdbcTarget | None = None) -> DataFrame:
    """Region counts in SQL over the view ``log``, published as one JSON-lines file and a table."""
    area_reports.register_log_view(spark, log)
    report = cut_lineage(spark.sql(area_reports.REGION_COUNTS_SQL))
    write_json_lines(report, json_path, files=1)
    if jdbc is not None:
        write_jdbc(report, jdbc.url, REGION_REPORT_TABLE, jdbc.properties, writers=jdbc.writers)
    return report


def region_report_keys_first_job(log: DataFrame, jdbc: JdbcTarget | None = None,
                                 path: str | None = None) -> DataFrame:
    """Keys-first region counts written to the region report table."""
    report = area_reports.region_counts_keys_first(log)
    return _sink(report, REGION_REPORT_TABLE, jdbc, path)


def area_report_job(log: DataFrame, rules: str = "independent", jdbc: JdbcTarget | None = None,
                    path: str | None = None) -> DataFrame:
    """Area KPI report under ``rules`` written to the area report table."""
    report = area_reports.area_kpis(log, rules)
    if rules == "exclusive":
        report = report.withColumnsRenamed({"provincename": "provinceName", "cityname": "cityName"})
    return _sink(report, AREA_REPORT_TABLE, jdbc, path)


def media_report_job(log: DataFrame, names: DataFrame, on_miss: str = "null",
                     rules: str = "independent", jdbc: JdbcTarget | None = None,
                     path: str | None = None) -> DataFrame:
    """Media KPI report written to the media report table."""
    report = media_kpis(log, names, on_miss=on_miss, rules=rules)
    return _sink(report, MEDIA_REPORT_TABLE, jdbc, path)


def ingest_then_area_report_job(spark: SparkSession, lines: DataFrame, log_path: str,
                                jdbc: JdbcTarget | None = None,
                                report_path: str | None = None) -> DataFrame:
    """Lenient ingest to Parquet, then the area report over the written log.

    The report reads back only the 11 columns it needs from the Parquet
    just written, instead of re-typing the raw text.
    """
    write_typed_log(lines.select("value"), log_path)
    return area_report_job(read_log(spark, log_path), "independent", jdbc, report_path)


def ingest_then_media_report_job(spark: SparkSession, lines: DataFrame, dict_lines: DataFrame,
                                 store_path: str, log_path: str, snapshot_path: str,
                                 jdbc: JdbcTarget | None = None,
                                 report_path: str | None = None) -> DataFrame:
    """Ingest, publish the dictionary as a new store snapshot, then the media report."""
    write_typed_log(lines.select("value"), log_path)
    write_store_snapshot(published_store(read_store(spark, store_path), dict_lines), snapshot_path)
    return media_report_job(read_log(spark, log_path), read_store(spark, snapshot_path),
                            on_miss="null", rules="independent", jdbc=jdbc, path=report_path)


def merge_daily_area_report(log: DataFrame, table_path: str) -> None:
    """Upsert the daily area KPIs of ``log``'s dates into the table at ``table_path``.

    The table is partitioned by ``event_date``; dynamic partition overwrite
    replaces exactly the dates present in ``log`` and leaves every other
    day untouched, so re-merging a day replaces (never adds to) its rows.
    """
    report = area_reports.daily_area_kpis(log)
    (report.hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table_path))


def read_daily_area_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily area table with its key columns first; a table without any day has no rows."""
    kpis = [f"{c} {'double' if c in AMOUNT_KPIS else 'long'}" for c in KPI_COLUMNS]
    schema = ", ".join(["provincename string", "cityname string", *kpis, "event_date date"])
    df = spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
    return df.select("event_date", "provincename", "cityname", *KPI_COLUMNS)


# --- Registered jobs --------------------------------------------------------

def region_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per province and city, also published as one JSON-lines file."""
    out = f"{new_job_dir(spark, 'region_count_report')}/report"
    return region_report_job(spark, tables.ad_log(spark, tables_dir), out)


def ingest_then_area_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines -> typed Parquet log -> area KPI report."""
    root = new_job_dir(spark, "ingest_then_area_report")
    return ingest_then_area_report_job(spark, tables.raw_log_lines(spark, tables_dir),
                                       f"{root}/log", report_path=f"{root}/report")


def ingest_then_media_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines and dictionary batches -> typed log, new store -> media report."""
    root = new_job_dir(spark, "ingest_then_media_report")
    return ingest_then_media_report_job(
        spark, tables.raw_log_lines(spark, tables_dir), tables.app_dict_lines(spark, tables_dir),
        tables.table_path(tables_dir, "app_dict_store"), f"{root}/log", f"{root}/store",
        report_path=f"{root}/report")


def daily_area_report_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the log into the daily area table one day at a time, the first day twice.

    The repeated day replaces its rows, so it leaves the table unchanged.
    """
    table_path = f"{new_job_dir(spark, 'daily_area_report')}/table"
    log = tables.ad_log(spark, tables_dir)
    day = event_date(F.col("requestdate"))
    days = [r[0] for r in log.select(day.alias("day")).distinct().orderBy("day").collect()]
    merge_daily_area_report(log.limit(0), table_path)  # the table exists even if the log is empty
    for merged in [*days, *days[:1]]:
        merge_daily_area_report(log.where(day.eqNullSafe(F.lit(merged))), table_path)
    return read_daily_area_report(spark, table_path)


def daily_batch_run_job(spark: SparkSession, raw_lines: DataFrame, history: DataFrame,
                        dict_lines: DataFrame, store_path: str, out_root: str,
                        jdbc: JdbcTarget | None = None) -> DataFrame:
    """The nightly run: ingest the day's lines, publish the dictionary, then the reports.

    Outputs under ``out_root``: the day's typed log (``log_day``), the new
    store snapshot (``app_dict_store``), the region counts as JSON lines
    (``region_counts``), and the area and media reports (``area_kpis``,
    ``media_kpis``), each also written to its database table when ``jdbc``
    is given.  Reports cover the history log plus the newly ingested day;
    the log is scanned and shuffled once for all three of them.  Returns
    one row per output with its row count.
    """
    day_path = f"{out_root}/log_day"
    write_typed_log(raw_lines.select("value"), day_path)
    store_snapshot = f"{out_root}/app_dict_store"
    write_store_snapshot(published_store(read_store(spark, store_path), dict_lines), store_snapshot)
    log = history.unionByName(read_log(spark, day_path))
    # One pass over the log: counts and partial KPIs per region and app,
    # from which all three reports are finished.
    keys = ["provincename", "cityname", "appid", "appname"]
    partial = cut_lineage(log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ct"), *kpi_partial_aggregates("independent")))
    region = (partial.groupBy(*REGION).agg(F.sum("ct").alias("ct"))
              .select("ct", *REGION))
    write_json_lines(region, f"{out_root}/region_counts", files=1)
    area = finish_partial_report(partial.select(*REGION, *PARTIAL_COLUMNS), REGION)
    media = media_kpis_from_partials(partial.select("appid", "appname", *PARTIAL_COLUMNS),
                                     read_store(spark, store_snapshot), on_miss="null")
    write_parquet(area, f"{out_root}/area_kpis")
    write_parquet(media, f"{out_root}/media_kpis")
    if jdbc is not None:
        write_jdbc(region, jdbc.url, REGION_REPORT_TABLE, jdbc.properties, writers=jdbc.writers)
        write_jdbc(spark.read.parquet(f"{out_root}/area_kpis"), jdbc.url, AREA_REPORT_TABLE,
                   jdbc.properties, writers=jdbc.writers)
        write_jdbc(spark.read.parquet(f"{out_root}/media_kpis"), jdbc.url, MEDIA_REPORT_TABLE,
                   jdbc.properties, writers=jdbc.writers)
    outputs = [("log_day", spark.read.parquet(day_path)),
               ("app_dict_store", spark.read.parquet(store_snapshot)),
               ("region_counts", spark.read.json(f"{out_root}/region_counts")),
               ("area_kpis", spark.read.parquet(f"{out_root}/area_kpis")),
               ("media_kpis", spark.read.parquet(f"{out_root}/media_kpis"))]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
              for name, df in outputs]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary


def daily_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly run over the given raw lines, history log, dictionary batches and store."""
    root = new_job_dir(spark, "daily_batch_run")
    return daily_batch_run_job(
        spark, tables.raw_log_lines(spark, tables_dir), tables.ad_log(spark, tables_dir),
        tables.app_dict_lines(spark, tables_dir), tables.table_path(tables_dir, "app_dict_store"),
        root)

