"""The command-line jobs, run in-process on files the test writes.

All log lines, dictionary files and store rows here are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from adlens import cli
from tests.fixtures import log_rows, raw_line


def test_cli_daily_run(spark, tmp_path, capsys):
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "node00.log").write_text("\n".join([
        raw_line({24: "P1", 25: "C1", 13: "a1", 14: ""}),
        raw_line({24: "P2", 25: "C1", 13: "a2", 14: ""}), "short"]) + "\n", encoding="utf-8")
    history = str(tmp_path / "history")
    cli.main(["ingest", str(raw), "snappy", history])
    store0 = str(tmp_path / "store0")
    spark.createDataFrame([("a1", "Old")], "appid string, appname string").write.parquet(store0)
    (tmp_path / "b1.txt").write_text("x\tAlpha\tx\tx\ta1\n", encoding="utf-8")
    (tmp_path / "b2.txt").write_text("x\tBeta\tx\tx\ta2\n", encoding="utf-8")
    capsys.readouterr()
    cli.main(["daily-run", str(raw), history, store0, str(tmp_path / "day"),
              "--dict", str(tmp_path / "b1.txt"), "--dict", str(tmp_path / "b2.txt")])
    lines = dict(x.split("\t") for x in capsys.readouterr().out.strip().splitlines())
    assert lines == {"log_day": "2", "app_dict_store": "2", "region_counts": "2",
                     "area_kpis": "2", "media_kpis": "2"}
    media = {r.appName: r.rawReq for r in spark.read.parquet(str(tmp_path / "day/media_kpis")).collect()}
    assert media == {"Alpha": 2, "Beta": 2}


def test_cli_reports_on_a_partitioned_log(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "node00.log").write_text("\n".join([
        raw_line({24: "P1", 25: "", 8: "1", 35: "1"}), raw_line({24: "P1", 25: "C2"})]) + "\n",
        encoding="utf-8")
    log_dir = str(tmp_path / "log")
    cli.main(["ingest", str(raw), "snappy", log_dir, "--partition-by", "provincename,cityname"])
    cli.main(["area-report", log_dir, "--partitioned", "--out", str(tmp_path / "area")])
    got = {(r.provincename, r.cityname): r.rawReq for r in spark.read.parquet(str(tmp_path / "area")).collect()}
    assert got == {("P1", ""): 1, ("P1", "C2"): 1}
    with pytest.raises(ValueError, match="expected schema"):
        cli.main(["area-report", log_dir, "--out", str(tmp_path / "area2")])


def test_one_file_with_other_types_stops_every_report(spark, tmp_path):
    log_dir, store = str(tmp_path / "log"), str(tmp_path / "store")
    log = log_rows(spark, [{"appid": "a1"}])
    log.write.parquet(log_dir)
    log.withColumn("iswin", F.col("iswin").cast("string")).write.mode("append").parquet(log_dir)
    spark.createDataFrame([("a1", "Stored")], "appid string, appname string").write.parquet(store)
    (tmp_path / "raw.log").write_text(raw_line() + "\n", encoding="utf-8")
    out = str(tmp_path / "out")
    for args in (["region-report", log_dir, out], ["area-report", log_dir, "--out", out],
                 ["media-report", log_dir, "--store", store, "--out", out],
                 ["daily-run", str(tmp_path / "raw.log"), log_dir, store, out]):
        with pytest.raises(Exception, match="(?i)merge|iswin"):
            cli.main(args)
    assert not (tmp_path / "out").exists()


def test_a_report_without_a_place_to_go_is_an_argument_error(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["area-report", str(tmp_path)])
    with pytest.raises(SystemExit):
        cli.main(["media-report", str(tmp_path), "--store", str(tmp_path)])
