"""Physical plan checks: pruning, pushdown, shuffles and no Python evaluation."""

import contextlib
import io
import re

from adlens import tables
from adlens.operators import ingest
from adlens.plans import area_reports, insights, media_reports
from tests.conftest import tables_dir

PY_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_area_report_reads_eleven_columns_and_shuffles_once(spark):
    plan = _plan(area_reports.area_kpi_report(spark, tables_dir("sf0.01")))
    assert not any(p in plan for p in PY_EVAL)
    (schema,) = _read_schemas(plan)
    assert len(schema.split(",")) == 11 and "title" not in schema
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange (") >= 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) == 2


def test_media_report_pushes_the_app_filter_and_joins_after_aggregating(spark):
    plan = _plan(media_reports.media_kpi_report_stored_dict(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [Or(Not(EqualTo(appid,))" in plan
    assert "BroadcastHashJoin" in plan
    assert not any(p in plan for p in PY_EVAL)
    ops = {name: int(n) for n, name in reversed(re.findall(r"^\((\d+)\) (\w+)", plan, re.M))}
    assert ops["HashAggregate"] < ops["BroadcastHashJoin"]


def test_sql_name_function_is_planned_as_a_join(spark):
    plan = _plan(media_reports.media_kpis_sql_function(spark, tables_dir("sf0.01")))
    assert "Join" in plan and not any(p in plan for p in PY_EVAL)


def test_ingest_is_one_narrow_stage(spark):
    lines = tables.raw_log_lines(spark, tables_dir("sf0.01"))
    plan = _plan(ingest.parse_log(lines.select("value")))
    assert "Exchange" not in plan and not any(p in plan for p in PY_EVAL)
    assert "* Project" in plan and "* Filter" in plan


def test_ranking_windows_run_on_aggregates(spark):
    plan = _plan(insights.top_cities_per_province(spark, tables_dir("sf0.01")))
    ops = {name: int(n) for n, name in reversed(re.findall(r"^\((\d+)\) (\w+)", plan, re.M))}
    assert ops["HashAggregate"] < ops["Window"]


def test_lookup_is_broadcast_only_under_the_bound(spark):
    from adlens.plans import media_reports
    folder = tables_dir("sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(media_reports.app_name_or_null(spark, folder))
        spark.conf.set("spark.adlens.maxBroadcastRows", "10")
        assert "BroadcastHashJoin" not in _plan(media_reports.app_name_or_null(spark, folder))
    finally:
        spark.conf.unset("spark.adlens.maxBroadcastRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
