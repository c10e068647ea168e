"""Sinks: JSON lines, Parquet codecs, partitioned round trips and JDBC (in-process Derby)."""

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from adlens.plans.area_reports import area_kpis, region_counts
from adlens.plans.jobs import JdbcTarget, area_report_job, merge_daily_area_report, read_daily_area_report, region_report_job
from adlens.sources.sinks import write_jdbc
from tests.fixtures import golden_log, log_rows
from tests.helpers import multiset


def test_json_report_is_one_file_and_replaced(spark, tmp_path):
    out = str(tmp_path / "json")
    log = golden_log(spark)
    region_report_job(spark, log, out)
    region_report_job(spark, log, out)
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    back = spark.read.json(out)
    assert back.count() == 5
    assert {r.ct for r in back.collect()} == {3, 1}


def test_daily_merge_is_idempotent_per_day(spark, tmp_path):
    rows = [{"sessionid": str(i), "provincename": "P", "cityname": "C", "requestmode": 1,
             "processnode": 1, "requestdate": f"2026-11-0{1 + i % 2} 01:00:00"} for i in range(6)]
    log = log_rows(spark, rows)
    table = str(tmp_path / "daily")
    merge_daily_area_report(log, table)
    first = multiset(read_daily_area_report(spark, table).collect())
    day1 = log.where(F.col("requestdate").startswith("2026-11-01"))
    merge_daily_area_report(day1, table)
    merge_daily_area_report(day1, table)
    assert multiset(read_daily_area_report(spark, table).collect()) == first


def _derby_url():
    return f"jdbc:derby:memory:adlens{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_overwrite_round_trip(spark):
    url = _derby_url()
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "pushDownPredicate": "false"}
    clean = golden_log(spark).where(F.col("provincename").isNotNull())
    target = JdbcTarget(url, props, writers=2)
    area_report_job(clean, "independent", jdbc=target)
    area_report_job(clean, "independent", jdbc=target)
    back = spark.read.jdbc(url, "rpt_area_analysis", properties=props)
    assert multiset(back.collect()) == multiset(area_kpis(clean).collect())
    write_jdbc(region_counts(clean), url, "rpt_provinceCity_analysis", props, writers=1)
    assert spark.read.jdbc(url, "rpt_provinceCity_analysis", properties=props).count() == 4


def test_store_snapshot_never_overwrites(spark, tmp_path):
    from adlens.plans.dictionary import publish_app_dict_job
    from tests.fixtures import dict_lines
    store = str(tmp_path / "store0")
    spark.createDataFrame([("a1", "Old"), ("z", "Zed")], "appid string, appname string").write.parquet(store)
    with pytest.raises(ValueError):
        publish_app_dict_job(spark, store, dict_lines(spark), store)
    out = publish_app_dict_job(spark, store, dict_lines(spark), str(tmp_path / "store1"))
    assert {r.appid: r.appname for r in out.collect()} == {"a1": "Alpha", "a2": "Beta", "a3": "Gamma", "z": "Zed"}
    assert os.path.isdir(store)
