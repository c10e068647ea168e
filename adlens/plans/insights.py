"""Device, price, ranking, billing and data-quality reports over the typed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens import tables
from adlens.operators import landscape
from adlens.functions.kpi import kpi_conditions, win
from adlens.operators import devices, quantiles
from adlens.operators.dedup import session_duplicates
from adlens.operators.heavy_hitters import heavy_hitters
from adlens.operators.profile import column_profile, schema_check, stored_log
from adlens.operators.kpis import kpi_report

REGION = ["provincename", "cityname"]


def distinct_devices_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct devices (non-empty uuid) and rows per app id."""
    return devices.distinct_devices(tables.ad_log(spark, tables_dir), ["appid"], with_rows=True)


def distinct_devices_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct devices per province and city."""
    return devices.distinct_devices(tables.ad_log(spark, tables_dir), REGION)


def approx_distinct_devices_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per app id (HyperLogLog sketches)."""
    return devices.approx_distinct_devices(tables.ad_log(spark, tables_dir), ["appid"])


def approx_distinct_devices_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per province and city (HyperLogLog sketches)."""
    return devices.approx_distinct_devices(tables.ad_log(spark, tables_dir), REGION)


def exact_winprice_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of winning prices per province."""
    prices = quantiles.winning_prices(tables.ad_log(spark, tables_dir))
    return quantiles.exact_quantiles(prices, ["provincename"])


def approx_winprice_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate winning-price quantiles per province from a mergeable sketch."""
    prices = quantiles.winning_prices(tables.ad_log(spark, tables_dir))
    return quantiles.approx_quantiles(prices, ["provincename"])


def approx_heavy_hitter_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids carrying at least 1% of all log rows."""
    return heavy_hitters(tables.ad_log(spark, tables_dir), "appid", share=0.01)


def advertiser_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids, wins and money per advertiser and ad order."""
    log = tables.ad_log(spark, tables_dir)
    report = kpi_report(log, ["advertisersid", "adorderid"])
    return report.select("advertisersid", "adorderid", "rtbReq", "winReq", "adCost", "adPayment")


def media_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app id: bids, wins, impressions, clicks, win rate and click-through rate."""
    conds = kpi_conditions("independent")
    counts = tables.ad_log(spark, tables_dir).groupBy("appid").agg(
        *[F.count_if(conds[k]).alias(k) for k in ("rtbReq", "winReq", "adShow", "adClick")])
    return counts.select(
        "appid", "rtbReq", "winReq", "adShow", "adClick",
        (F.col("winReq") / F.nullif(F.col("rtbReq"), F.lit(0))).alias("win_rate"),
        (F.col("adClick") / F.nullif(F.col("adShow"), F.lit(0))).alias("ctr"))


def top_apps_by_payment(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` app ids with the highest advertiser payment (ties by app id).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so no task sorts all app ids.
    """
    log = tables.ad_log(spark, tables_dir).where(F.col("appid").isNotNull() & (F.col("appid") != ""))
    per_app = log.groupBy("appid").agg(
        (F.coalesce(F.sum(F.when(win(), F.coalesce("adpayment", F.lit(0.0))).otherwise(0.0)),
                    F.lit(0.0)) / 1000.0).alias("adPayment"),
        F.count_if(win()).alias("winReq"))
    top = per_app.orderBy(F.desc("adPayment"), F.asc("appid")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("adPayment"), F.asc("appid"))))
    return ranked.select(F.col("rank").cast("int"), "appid", "adPayment", "winReq")


def top_cities_per_province(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each province, the ``k`` cities with the most raw requests.

    The ranking window runs over the per-city aggregate (one row per city),
    never over raw log rows.
    """
    raw = kpi_conditions("independent")["rawReq"]
    per_city = tables.ad_log(spark, tables_dir).groupBy(*REGION).agg(F.count_if(raw).alias("rawReq"))
    w = Window.partitionBy("provincename").orderBy(F.desc("rawReq"), F.asc_nulls_last("cityname"))
    ranked = per_city.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("provincename", F.col("rank").cast("int"), "cityname", "rawReq")


def duplicate_session_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session ids on two or more rows, with their number of distinct rows."""
    return session_duplicates(tables.ad_log(spark, tables_dir), "sessionid")


def bid_landscape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of auctions won at each winning price, per ad space type."""
    return landscape.bid_landscape(tables.ad_log(spark, tables_dir))


def log_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty and distinct counts of every log column."""
    return column_profile(tables.ad_log(spark, tables_dir))


def log_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table's columns compared with the expected 85-column schema."""
    return schema_check(spark, stored_log(spark, tables.table_path(tables_dir, "ad_log")))

