"""Region, area and other keyed KPI reports over the typed ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import tables
from adlens.functions.kpi import KPI_INPUT_COLUMNS, kpi_finish_columns, kpi_merge_aggregates
from adlens.functions.times import event_date, event_hour
from adlens.operators.dedup import distinct_rows_projected
from adlens.operators.kpis import (
    kpi_partial_report,
    kpi_report,
    win_rule_diff,
    with_kpi_values,
)
from adlens.operators.kpis import kpi_totals as _kpi_totals
from adlens.schema import KPI_COLUMNS

REGION = ["provincename", "cityname"]

# Region row counts as SQL over the log registered as the view ``log``.
REGION_COUNTS_SQL = """
SELECT count(*) AS ct, provincename, cityname
FROM log
GROUP BY provincename, cityname
"""


def register_log_view(spark: SparkSession, log: DataFrame, name: str = "log") -> None:
    """Expose the typed log to SQL under ``name``."""
    log.createOrReplaceTempView(name)


def region_counts(log: DataFrame) -> DataFrame:
    """Rows per (provincename, cityname): columns ct, provincename, cityname."""
    return (log.groupBy(*REGION).agg(F.count(F.lit(1)).alias("ct"))
            .select("ct", *REGION))


def region_counts_keys_first(log: DataFrame) -> DataFrame:
    """Region counts in the keys-first layout: provinceName, cityName, ct."""
    return region_counts(log).select(
        F.col("provincename").alias("provinceName"),
        F.col("cityname").alias("cityName"), "ct")


def area_kpis(log: DataFrame, rules: str = "independent") -> DataFrame:
    """Nine KPIs per province and city under ``rules``."""
    return kpi_report(log, REGION, rules)


# --- Registered reports -----------------------------------------------------

def area_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per province and city, independent rules."""
    return area_kpis(tables.ad_log(spark, tables_dir), "independent")


def area_kpi_report_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per region under the exclusive rules, keys named provinceName, cityName."""
    report = area_kpis(tables.ad_log(spark, tables_dir), "exclusive")
    return report.select(F.col("provincename").alias("provinceName"),
                         F.col("cityname").alias("cityName"), *KPI_COLUMNS)


def area_kpi_report_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per region under the narrow rules."""
    return area_kpis(tables.ad_log(spark, tables_dir), "narrow")


def area_kpi_report_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per region after removing exact repeated rows (all 85 columns compared).

    Repeats are removed by row digest, carrying only the region keys and the
    KPI inputs through the shuffle rather than all 85 columns.
    """
    log = tables.ad_log(spark, tables_dir)
    unique = distinct_rows_projected(log, [*REGION, *KPI_INPUT_COLUMNS])
    return area_kpis(unique, "independent")


def region_count_report_keys_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region counts in the keys-first layout."""
    return region_counts_keys_first(tables.ad_log(spark, tables_dir))


def sql_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region counts written as SQL text over the view ``log``."""
    register_log_view(spark, tables.ad_log(spark, tables_dir))
    return spark.sql(REGION_COUNTS_SQL)


def event_kpi_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row's contribution to the nine KPIs (independent rules)."""
    return with_kpi_values(tables.ad_log(spark, tables_dir), "independent")


def kpi_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals over the whole log, with the row count."""
    return _kpi_totals(tables.ad_log(spark, tables_dir), "independent")


def area_rule_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, wins under the independent and exclusive rules side by side."""
    return win_rule_diff(tables.ad_log(spark, tables_dir), REGION)


def hourly_area_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per event hour, province and city."""
    log = tables.ad_log(spark, tables_dir)
    keyed = log.withColumn("event_hour", event_hour(F.col("requestdate")))
    return kpi_report(keyed, ["event_hour", *REGION])


def adspace_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per ad space type code and its label."""
    return kpi_report(tables.ad_log(spark, tables_dir), ["adspacetype", "adspacetypename"])


def device_os_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per client operating system code and device type."""
    return kpi_report(tables.ad_log(spark, tables_dir), ["client", "devicetype"])


def isp_network_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per carrier name and network type name."""
    return kpi_report(tables.ad_log(spark, tables_dir), ["ispname", "networkmannername"])


def app_region_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per raw app id and province, without name resolution."""
    return kpi_report(tables.ad_log(spark, tables_dir), ["appid", "provincename"])


def daily_area_kpis(log: DataFrame, rules: str = "independent") -> DataFrame:
    """KPIs per event date, province and city."""
    keyed = log.withColumn("event_date", event_date(F.col("requestdate")))
    return kpi_report(keyed, ["event_date", *REGION], rules)


def area_kpis_with_subtotals(log: DataFrame, rules: str = "independent") -> DataFrame:
    """City rows, province subtotals and a grand total of the nine KPIs.

    ``level`` is 'city', 'province' or 'total'.  NULL is a real province or
    city value in the log, so the level (not a NULL key) marks subtotal rows.
    The rollup runs on the per-city partial report, not on the log: the log
    is aggregated once (partial and final, one shuffle), and the subtotals
    are sums over a table with one row per city.
    """
    partial = kpi_partial_report(log, REGION, rules)
    rolled = (partial.rollup(*REGION)
              .agg(F.grouping_id().alias("__gid"), *kpi_merge_aggregates()))
    level = (F.when(F.col("__gid") == 0, F.lit("city"))
             .when(F.col("__gid") == 1, F.lit("province")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), *REGION, *kpi_finish_columns())


def province_kpi_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area KPIs with province subtotals and a grand total."""
    return area_kpis_with_subtotals(tables.ad_log(spark, tables_dir))


def channel_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per traffic channel and ad platform provider, to compare traffic sources."""
    return kpi_report(tables.ad_log(spark, tables_dir), ["channelid", "adplatformproviderid"])
