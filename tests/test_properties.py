"""Laws of the reports on generated logs (Hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlens.operators.apps import clean_entries, latest_per_id, upsert_store
from adlens.operators.kpis import kpi_report, kpi_totals
from adlens.plans.area_reports import region_counts
from adlens.schema import KPI_COLUMNS
from tests.fixtures import KEYS, log_rows

small_text = st.sampled_from(["P1", "P2", "", " ", None])
flag = st.sampled_from([0, 1, 2, None])
event = st.tuples(small_text, small_text, st.sampled_from(["a1", "a2", "", None]),
                  st.sampled_from(["n1", "", None]), st.sampled_from([0, 1, 2, 3, 4, None]),
                  st.sampled_from([0, 1, 2, 3, 4, None]), flag, flag, flag, flag,
                  st.sampled_from([0, 7, None]), st.sampled_from([0.0, 1000.0, 250.0, None]),
                  st.sampled_from([0.0, 800.0, None]))
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(event, min_size=0, max_size=25))
def test_report_laws(spark, events):
    log = log_rows(spark, [dict(zip(KEYS, e)) for e in events])
    report = kpi_report(log, ["provincename", "cityname"]).collect()
    for r in report:
        assert r.rawReq >= r.effReq >= r.adReq
    counts = region_counts(log).collect()
    assert sum(r.ct for r in counts) == len(events)
    totals = kpi_totals(log).first()
    assert totals.log_rows == len(events)
    for c in KPI_COLUMNS[:7]:
        assert sum(r[c] for r in report) == totals[c]
    again = kpi_report(log.repartition(3), ["provincename", "cityname"]).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, report), key=repr)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=20), st.integers(0, 19))
def test_adding_a_row_changes_only_its_group(spark, events, pick):
    extra = events[pick % len(events)]
    log = log_rows(spark, [dict(zip(KEYS, e)) for e in events])
    bigger = log_rows(spark, [dict(zip(KEYS, e)) for e in events + [extra]])
    before = {(r[0], r[1]): tuple(r[2:]) for r in kpi_report(log, ["provincename", "cityname"]).collect()}
    after = {(r[0], r[1]): tuple(r[2:]) for r in kpi_report(bigger, ["provincename", "cityname"]).collect()}
    changed = {k for k in after if before.get(k) != after[k]}
    assert changed <= {(extra[0], extra[1])}


names = st.sampled_from(["A", "B", "", " "])
entries = st.lists(st.tuples(st.sampled_from(["a1", "a2", "a3", ""]), names), max_size=12)


@SETTINGS
@given(entries, entries)
def test_upsert_is_idempotent_and_keeps_absent_ids(spark, old, new):
    schema = "line_id bigint, appid string, appname string"
    old_df = latest_per_id(clean_entries(spark.createDataFrame(
        [(i, a, n) for i, (a, n) in enumerate(old)], schema)))
    upd = latest_per_id(clean_entries(spark.createDataFrame(
        [(i, a, n) for i, (a, n) in enumerate(new)], schema)))
    once = {r.appid: r.appname for r in upsert_store(old_df, upd).collect()}
    twice = {r.appid: r.appname for r in upsert_store(upsert_store(old_df, upd), upd).collect()}
    assert once == twice
    kept = {r.appid: r.appname for r in old_df.collect()}
    for k, v in {r.appid: r.appname for r in upd.collect()}.items():
        kept[k] = v
    assert once == kept
    assert "" not in once.values()


ids = st.sampled_from(["a1", "a2", " a1", "", None])


@SETTINGS
@given(st.lists(st.tuples(ids, st.sampled_from(["n", "", " ", None])), max_size=20),
       st.lists(st.tuples(st.sampled_from(["a1", "a2", "", " a1"]), names), max_size=10),
       st.sampled_from(["id", "null"]))
def test_name_backfill_keeps_every_row(spark, rows, dictionary, on_miss):
    from adlens.operators.apps import resolve_app_names
    log = spark.createDataFrame(rows, "appid string, appname string")
    lookup = latest_per_id(spark.createDataFrame(
        [(i, a, n) for i, (a, n) in enumerate(dictionary)], "line_id bigint, appid string, appname string"))
    out = resolve_app_names(log, lookup, on_miss=on_miss).collect()
    assert len(out) == len(rows)
    table = {r.appid: r.appname for r in lookup.collect()}
    for r in out:
        own = r.appname if r.appname not in (None, "") else None
        fallback = r.appid if on_miss == "id" else None
        expected = own if own is not None else table.get(r.appid, fallback) if r.appid is not None else fallback
        assert r.app_name == expected
