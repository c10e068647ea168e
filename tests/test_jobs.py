"""End-to-end jobs on the smallest table folder, checked against DuckDB."""

from adlens.plans import duckdb_sql as q
from adlens.plans.jobs import daily_area_report_merge, daily_batch_run
from adlens.schema import LOG_SCHEMA
from tests.conftest import tables_dir
from tests.helpers import duckdb_rows


def _count(folder, sql):
    return duckdb_rows(folder, f"SELECT count(*) FROM ({sql})")[1][0][0]


def test_nightly_run_outputs(spark):
    folder = tables_dir("sf0.001")
    summary = {r.output: r.rows for r in daily_batch_run(spark, folder).collect()}
    assert summary["log_day"] == _count(folder, q.LENIENT_INGEST_PREVIEW_SQL)
    assert summary["app_dict_store"] == _count(folder, q.PUBLISHED_STORE_SQL)
    both = f"SELECT provincename, cityname FROM ad_log UNION ALL SELECT provincename, cityname FROM ({q.LENIENT_INGEST_PREVIEW_SQL})"
    regions = _count(folder, f"SELECT DISTINCT provincename, cityname FROM ({both})")
    assert summary["region_counts"] == regions
    assert summary["area_kpis"] == regions
    apps = (f"SELECT appid, appname FROM ad_log UNION ALL "
            f"SELECT appid, appname FROM ({q.LENIENT_INGEST_PREVIEW_SQL})")
    names = (f"WITH s AS ({q.PUBLISHED_STORE_SQL}) "
             f"SELECT coalesce(nullif(l.appname, ''), s.appname) FROM ({apps}) l "
             f"LEFT JOIN s ON l.appid = s.appid WHERE l.appid <> '' OR l.appname <> '' GROUP BY 1")
    assert summary["media_kpis"] == _count(folder, names)


def test_nightly_run_matches_its_duckdb_statement(spark):
    from tests.helpers import assert_same
    folder = tables_dir("odd")
    assert_same(daily_batch_run(spark, folder), folder, q.NIGHTLY_OUTPUT_ROWS_SQL)


def test_daily_merge_of_an_empty_log_gives_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{tmp_path}/ad_log.parquet")
    assert daily_area_report_merge(spark, str(tmp_path)).collect() == []
