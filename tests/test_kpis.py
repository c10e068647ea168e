"""KPI rule sets and the media reports on the hand-built golden events."""

import pytest
from pyspark.sql import functions as F

from adlens.operators.apps import clean_entries, latest_per_id, media_kpis, upsert_store
from adlens.operators.kpis import kpi_report, kpi_totals, with_kpi_values
from adlens.plans.area_reports import region_counts
from adlens.plans.dictionary import file_dictionary, published_store
from adlens.schema import KPI_COLUMNS
from adlens.sources.app_dict import dict_entries
from tests.fixtures import dict_lines, golden_log

INDEPENDENT = {
    ("P1", "C1"): (3, 2, 1, 1, 0, 0, 0, 0.0, 0.0),
    ("P1", "C2"): (1, 1, 0, 1, 1, 1, 0, 2.0, 1.5),
    ("P2", "C1"): (0, 0, 0, 0, 2, 1, 1, 1.5, 0.75),
    ("", ""): (0, 0, 0, 0, 0, 1, 0, 0.0, 0.0),
    (None, None): (0, 0, 0, 0, 1, 0, 0, 0.25, 0.0),
}
CHANGED = {
    "exclusive": (1, 1, 0, 1, 0, 1, 0, 2.0, 1.5),
    "narrow": (0, 0, 0, 1, 0, 1, 0, 0.0, 0.0),
}


def _area(df):
    return {(r[0], r[1]): tuple(r[2:]) for r in df.collect()}


@pytest.mark.parametrize("rules", ["independent", "exclusive", "narrow"])
def test_area_kpis_per_rule_set(spark, rules):
    got = _area(kpi_report(golden_log(spark), ["provincename", "cityname"], rules))
    expected = dict(INDEPENDENT)
    if rules in CHANGED:
        expected[("P1", "C2")] = CHANGED[rules]
    assert got == expected


def test_kpi_columns_and_types(spark):
    df = kpi_report(golden_log(spark), ["provincename", "cityname"])
    types = dict(df.dtypes)
    assert df.columns == ["provincename", "cityname", *KPI_COLUMNS]
    assert [types[c] for c in KPI_COLUMNS] == ["bigint"] * 7 + ["double"] * 2


def test_region_counts_keep_null_and_empty_groups(spark):
    got = {(r.provincename, r.cityname): r.ct for r in region_counts(golden_log(spark)).collect()}
    assert got == {("P1", "C1"): 3, ("P1", "C2"): 3, ("P2", "C1"): 3, ("", ""): 1, (None, None): 1}


def test_event_values_sum_to_the_report(spark):
    log = golden_log(spark)
    per_row = with_kpi_values(log, keep=("provincename", "cityname"))
    summed = per_row.groupBy("provincename", "cityname").agg(*[F.sum(c).alias(c) for c in KPI_COLUMNS])
    assert _area(summed) == INDEPENDENT


def test_totals(spark):
    row = kpi_totals(golden_log(spark)).first()
    assert row.log_rows == 11
    assert (row.rawReq, row.effReq, row.adReq, row.rtbReq, row.winReq) == (4, 3, 1, 2, 4)
    assert row.adCost == pytest.approx(3.75) and row.adPayment == pytest.approx(2.25)


def test_file_dictionary_keeps_empty_entries_and_last_line(spark):
    got = {r.appid: r.appname for r in file_dictionary(dict_lines(spark)).collect()}
    assert got == {"a1": "Alpha", "a2": "Beta", "a3": "", "": "NoId"}


def test_cleaned_dictionary_and_upsert(spark):
    entries = clean_entries(dict_entries(dict_lines(spark)))
    store = latest_per_id(entries)
    assert {r.appid: r.appname for r in store.collect()} == {"a1": "Alpha", "a2": "Beta", "a3": "Gamma"}
    batch = spark.createDataFrame([("a1", ""), ("a2", "Beta2"), ("a4", "Delta")], "appid string, appname string")
    updated = upsert_store(store, clean_entries(batch))
    expected = {"a1": "Alpha", "a2": "Beta2", "a3": "Gamma", "a4": "Delta"}
    assert {r.appid: r.appname for r in updated.collect()} == expected
    again = upsert_store(updated, clean_entries(batch))
    assert {r.appid: r.appname for r in again.collect()} == expected


def test_published_store_applies_batches_in_order(spark):
    first = dict_lines(spark)
    second = dict_lines(spark, ["x\tBeta2\tx\tx\ta2", "x\t\tx\tx\ta1", "x\tDelta\tx\tx\ta4"],
                        batch=2, first_id=100)
    empty = spark.createDataFrame([], "appid string, appname string")
    got = {r.appid: r.appname for r in published_store(empty, first.unionByName(second)).collect()}
    assert got == {"a1": "Alpha", "a2": "Beta2", "a3": "Gamma", "a4": "Delta"}


A5 = {
    "Alpha": (2, 1, 0, 0, 1, 1, 0, 1.0, 0.5), "Beta": (1, 1, 1, 1, 0, 0, 0, 0.0, 0.0),
    "": (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0), "a9": (0,) * 7 + (0.0, 0.0),
    "a8": (0, 0, 0, 0, 1, 0, 1, 0.5, 0.25), "Own": (0, 0, 0, 1, 0, 1, 0, 2.0, 1.5),
    " ": (0, 0, 0, 0, 0, 1, 0, 0.0, 0.0),
}
A6 = {
    "Alpha": (2, 1, 0, 0, 1, 1, 0, 1.0, 0.5), "Beta": (1, 1, 1, 1, 0, 0, 0, 0.0, 0.0),
    "Gamma": (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0), None: (0, 0, 0, 0, 1, 0, 1, 0.5, 0.25),
    "Own": (0, 0, 0, 1, 1, 1, 0, 2.0, 1.5), " ": (0, 0, 0, 0, 0, 1, 0, 0.0, 0.0),
}


def test_media_report_file_dictionary(spark):
    names = file_dictionary(dict_lines(spark))
    df = media_kpis(golden_log(spark), names, on_miss="id", rules="exclusive")
    assert df.columns == ["appName", *KPI_COLUMNS]
    assert {r[0]: tuple(r[1:]) for r in df.collect()} == A5


def test_media_report_stored_dictionary(spark):
    store = latest_per_id(clean_entries(dict_entries(dict_lines(spark))))
    df = media_kpis(golden_log(spark), store, on_miss="null", rules="independent")
    assert {r[0]: tuple(r[1:]) for r in df.collect()} == A6


def test_named_kpi_parts_equal_the_full_vector(spark):
    from adlens.operators.kpis import auction, request_funnel, show_click, spend
    log = golden_log(spark)
    keep = ("provincename", "cityname", "appid", "appname")
    full = sorted(map(tuple, with_kpi_values(log, keep=keep).collect()), key=repr)
    parts = [request_funnel(log, keep=keep), auction(log, keep=keep), show_click(log, keep=keep),
             spend(log, keep=keep)]
    rows = [p.collect() for p in parts]
    joined = sorted([tuple(a[:4]) + tuple(a[4:]) + tuple(b[4:]) + tuple(c[4:]) + tuple(d[4:])
                     for a, b, c, d in zip(*rows)], key=repr)
    assert joined == full


def test_sql_registration_supports_select_and_group_by(spark):
    from adlens.plans.sql_views import register
    store = latest_per_id(clean_entries(dict_entries(dict_lines(spark))))
    register(spark, golden_log(spark), store)
    got = {r.appName: r.n for r in spark.sql(
        "SELECT app_name_of(appid, appname) AS appName, count(*) AS n FROM log "
        "WHERE appid <> '' OR appname <> '' GROUP BY app_name_of(appid, appname)").collect()}
    assert got == {"Alpha": 3, "Beta": 1, "Gamma": 1, None: 2, "Own": 1, " ": 1}


def test_last_dictionary_line_wins_across_file_splits(spark, tmp_path):
    from adlens.sources.app_dict import read_dict_files
    lines = [f"c\tname{i}\tpkg\tv\tapp{i % 7}" for i in range(2000)]
    path = tmp_path / "dict.txt"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_dict_files(spark, str(path))
        assert read.rdd.getNumPartitions() > 5
        got = {r.appid: r.appname for r in file_dictionary(read).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {}
    for i in range(2000):
        expected[f"app{i % 7}"] = f"name{i}"
    assert got == expected


def test_schema_check_flags_type_order_and_missing_columns(spark):
    import pytest as _pytest

    from adlens.operators.profile import require_log_schema, schema_check
    log = golden_log(spark)
    assert all(r.ok for r in schema_check(spark, log).collect())
    require_log_schema(spark, log)
    broken = (log.withColumn("adorderid", F.col("adorderid").cast("string"))
              .withColumnRenamed("title", "TITLE").drop("mediatype"))
    bad = {r.column_name: (r.found_type, r.ok) for r in schema_check(spark, broken).collect()
           if not r.ok}
    assert bad == {"adorderid": ("string", False), "mediatype": (None, False)}
    with _pytest.raises(ValueError, match="adorderid"):
        require_log_schema(spark, broken)
