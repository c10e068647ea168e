"""Media (per app) reports with app names backfilled from a dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import tables
from adlens.functions.times import event_date
from adlens.operators.apps import identified_rows, media_kpis, resolve_app_names
from adlens.plans.dictionary import file_dictionary
from adlens.schema import KPI_COLUMNS, LOG_PREVIEW_COLUMNS

# The stored-dictionary media report in SQL.  ``app_name_of`` is a SQL
# function (defined by ``register_app_name_function``) used in both SELECT
# and GROUP BY; the log is the view ``log`` and the store the view
# ``app_store``.
MEDIA_KPIS_SQL = """
SELECT app_name_of(appid, appname) AS appName,
  sum(rawReq) AS rawReq, sum(effReq) AS effReq, sum(adReq) AS adReq,
  sum(rtbReq) AS rtbReq, sum(winReq) AS winReq, sum(adShow) AS adShow, sum(adClick) AS adClick,
  sum(cost) / 1000 AS adCost, sum(payment) / 1000 AS adPayment
FROM (
  SELECT appid, appname,
    count_if(requestmode = 1 AND processnode >= 1) AS rawReq,
    count_if(requestmode = 1 AND processnode >= 2) AS effReq,
    count_if(requestmode = 1 AND processnode = 3) AS adReq,
    count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS rtbReq,
    count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1) AS winReq,
    count_if(iseffective = 1 AND requestmode = 2) AS adShow,
    count_if(iseffective = 1 AND requestmode = 3) AS adClick,
    sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
             THEN coalesce(winprice, 0) ELSE 0 END) AS cost,
    sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
             THEN coalesce(adpayment, 0) ELSE 0 END) AS payment
  FROM log
  WHERE appid <> '' OR appname <> ''
  GROUP BY appid, appname)
GROUP BY app_name_of(appid, appname)
"""

APP_NAME_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION app_name_of(id STRING, name STRING)
RETURNS STRING
RETURN coalesce(nullif(name, ''),
                (SELECT max(s.appname) FROM app_store s WHERE s.appid = id))
"""


def register_app_name_function(spark: SparkSession, store: DataFrame) -> None:
    """Expose the store as view ``app_store`` and define ``app_name_of(appid, appname)``.

    The function's lookup is a correlated subquery, which Catalyst rewrites
    into a join, so no per-row call reaches an external store.
    """
    store.createOrReplaceTempView("app_store")
    spark.sql(APP_NAME_FUNCTION_SQL)


def media_kpi_report_file_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive-rule KPIs per app name; names from the dictionary file, else the id."""
    names = file_dictionary(tables.app_dict_lines(spark, tables_dir))
    return media_kpis(tables.ad_log(spark, tables_dir), names, on_miss="id", rules="exclusive")


def media_kpi_report_stored_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent-rule KPIs per app name; names from the store, else one NULL group."""
    store = tables.app_dict_store(spark, tables_dir)
    return media_kpis(tables.ad_log(spark, tables_dir), store, on_miss="null", rules="independent")


def media_kpis_sql_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored-dictionary media report written in SQL with a name function."""
    tables.ad_log(spark, tables_dir).createOrReplaceTempView("log")
    register_app_name_function(spark, tables.app_dict_store(spark, tables_dir))
    return spark.sql(MEDIA_KPIS_SQL)


def media_kpis_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent-rule KPIs per province and resolved app name (store, NULL fallback)."""
    store = tables.app_dict_store(spark, tables_dir)
    report = media_kpis(tables.ad_log(spark, tables_dir), store, on_miss="null",
                        rules="independent", keys=["provincename"])
    return report.select("provincename", "appName", *KPI_COLUMNS)


def daily_media_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent-rule KPIs per event date and resolved app name (store, NULL fallback)."""
    log = tables.ad_log(spark, tables_dir).withColumn("event_date", event_date(F.col("requestdate")))
    store = tables.app_dict_store(spark, tables_dir)
    return media_kpis(log, store, on_miss="null", rules="independent", keys=["event_date"])


def app_name_or_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row's app name: own, else dictionary file, else the app id."""
    names = file_dictionary(tables.app_dict_lines(spark, tables_dir))
    log = tables.ad_log(spark, tables_dir).select("sessionid", "appid", "appname")
    return resolve_app_names(log, names, on_miss="id").select(
        "sessionid", "appid", "appname", "app_name")


def app_name_or_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row's app name: own, else the store, else NULL."""
    store = tables.app_dict_store(spark, tables_dir)
    log = tables.ad_log(spark, tables_dir).select("sessionid", "appid", "appname")
    return resolve_app_names(log, store, on_miss="null").select(
        "sessionid", "appid", "appname", "app_name")


def identified_app_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows that identify an app by a non-empty id or name (preview columns)."""
    return identified_rows(tables.ad_log(spark, tables_dir)).select(*LOG_PREVIEW_COLUMNS)
