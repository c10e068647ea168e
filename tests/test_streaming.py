"""Streaming jobs over small landed files, with stops and restarts between arrivals.

The landed lines and dictionary batches are made up for the tests.
"""

from adlens.operators import ingest
from adlens.plans.area_reports import area_kpis
from adlens.schema import LOG_SCHEMA
from adlens.streaming import jobs, sources
from tests.fixtures import raw_line
from tests.helpers import multiset

ONCE = {"availableNow": True}


def _files(spark):
    a = raw_line({0: "s1", 24: "P1", 25: "C1", 8: "1", 35: "3", 11: "2026-11-01 00:10:00"})
    b = raw_line({0: "s2", 24: "P1", 25: "C2", 8: "2", 30: "1", 11: "2026-10-31 20:00:00"})
    c = raw_line({0: "s3", 24: "", 25: "", 13: "A1", 14: "", 11: "bad"})
    return [
        [("ad/2026-11-01/00/node00.log", 1, a), ("ad/2026-11-01/00/node00.log", 2, "short"),
         ("ad/2026-11-01/00/node00.log", 3, a)],
        [("ad/2026-11-01/01/node00.log", 1, b), ("ad/2026-11-01/01/node00.log", 2, a)],
        [("ad/2026-11-01/02/node01.log", 1, c), ("ad/2026-11-01/02/node01.log", 2, c + "\r")],
    ]


def _run(spark, tmp_path, start):
    tmp_path.mkdir(parents=True, exist_ok=True)
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    everything = []
    for i, rows in enumerate(_files(spark)):
        df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
        df.repartition(1).write.parquet(f"{landing}/arrival_{i}")
        everything += rows
        start(sources.raw_line_stream(spark, f"{landing}/*"), ckpt).awaitTermination()
    start(sources.raw_line_stream(spark, f"{landing}/*"), ckpt).awaitTermination()
    return spark.createDataFrame(everything, "file_name string, line_no bigint, value string")


def test_stream_ingest_writes_each_line_once(spark, tmp_path):
    out = str(tmp_path / "out")
    lines = _run(spark, tmp_path, lambda s, c: jobs.start_ingest(s, out, c, ONCE))
    got = spark.read.schema(LOG_SCHEMA).parquet(out)
    assert multiset(got.collect()) == multiset(ingest.parse_log(lines).collect())
    assert got.count() == 6


def test_stream_dedup_keeps_first_of_each_text(spark, tmp_path):
    out = str(tmp_path / "out")
    lines = _run(spark, tmp_path, lambda s, c: jobs.start_dedup_ingest(s, out, c, ONCE))
    got = spark.read.schema(LOG_SCHEMA).parquet(out)
    expected = ingest.parse_log(lines.select("value").distinct())
    assert multiset(got.collect()) == multiset(expected.collect())
    assert got.count() == 4


def test_stream_area_report_equals_batch_report(spark, tmp_path):
    out = str(tmp_path / "out")
    lines = _run(spark, tmp_path, lambda s, c: jobs.start_area_kpis(s, out, c, ONCE))
    expected = area_kpis(ingest.parse_log(lines))
    assert multiset(jobs.read_current_report(spark, out).collect()) == multiset(expected.collect())


def test_stream_late_split(spark, tmp_path):
    out = str(tmp_path / "out")
    _run(spark, tmp_path, lambda s, c: jobs.start_late_line_split(s, out, c, ONCE))
    got = {(r.file_name.split("/")[2], r.line_no): r.is_late
           for r in jobs.read_late_line_split(spark, out).collect()}
    assert got == {("00", 1): False, ("00", 3): False, ("01", 1): True, ("01", 2): False,
                   ("02", 1): None, ("02", 2): None}
    late = spark.read.parquet(f"{out}/late/batch=*")
    assert [r.sessionid for r in late.collect()] == ["s2"]
    on_time = spark.read.parquet(f"{out}/on_time/batch=*")
    assert on_time.count() == 5


def test_stream_dict_updates_ignore_replays_in_any_order(spark, tmp_path):
    landing, ckpt, root = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "store")
    initial = str(tmp_path / "initial")
    spark.createDataFrame([("a1", "Old"), ("z", "Zed")], "appid string, appname string").write.parquet(initial)
    batches = [[(1, 1, "x\tAlpha\tx\tx\ta1"), (2, 1, "x\tBeta\tx\tx\ta2")],
               [(3, 2, "x\t\tx\tx\ta1"), (4, 2, "x\tBeta2\tx\tx\ta2"), (5, 2, "x\tGamma\tx\tx\ta3")]]
    for i, rows in enumerate(batches + batches[::-1]):
        df = spark.createDataFrame(rows, "line_id bigint, batch int, value string")
        df.repartition(1).write.parquet(f"{landing}/arrival_{i}")
        jobs.start_dict_updates(sources.dict_line_stream(spark, f"{landing}/*", 1), root, initial,
                                ckpt, ONCE).awaitTermination()
    got = {r.appid: r.appname for r in jobs.read_current_store(spark, root, initial).collect()}
    assert got == {"a1": "Alpha", "a2": "Beta2", "a3": "Gamma", "z": "Zed"}


def test_hourly_watermark_closes_hours_and_drops_late_lines(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    def line(sid, t):
        return raw_line({0: sid, 24: "P", 25: "C", 8: "1", 35: "1", 11: t})
    arrivals = [[line("a", "2026-11-01 00:10:00"), line("b", "2026-11-01 01:10:00")],
                [line("c", "2026-11-01 05:00:00")],
                [line("wrong clock", "2031-01-01 00:00:00")],
                [line("late", "2026-11-01 00:20:00"), line("in time", "2026-11-01 04:00:00"), line("d", "2026-11-01 09:00:00")]]
    for i, values in enumerate(arrivals):
        rows = [(f"ad/2026-11-01/0{i}/node00.log", j + 1, v) for j, v in enumerate(values)]
        spark.createDataFrame(rows, "file_name string, line_no bigint, value string") \
            .repartition(1).write.parquet(f"{landing}/arrival_{i}")
        jobs.start_hourly_kpis(sources.raw_line_stream(spark, f"{landing}/*"), out, ckpt, ONCE,
                               lateness="2 hours").awaitTermination()
    got = {str(r.event_hour)[11:13]: r.rawReq for r in spark.read.parquet(out).collect()}
    assert got["00"] == 1
    assert got["01"] == 1
    assert got["04"] == 1
    assert "09" not in got


def test_text_file_stream_ingest_resumes(spark, tmp_path):
    landing = tmp_path / "text"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [raw_line({0: "t1"}), "short", raw_line({0: "t2"})]
    (landing / "node00.log").write_text("\n".join(first) + "\n", encoding="utf-8")
    jobs.start_ingest(sources.raw_text_stream(spark, str(landing)), out, ckpt, ONCE).awaitTermination()
    (landing / "node01.log").write_text(raw_line({0: "t3"}) + "\n", encoding="utf-8")
    jobs.start_ingest(sources.raw_text_stream(spark, str(landing)), out, ckpt, ONCE).awaitTermination()
    jobs.start_ingest(sources.raw_text_stream(spark, str(landing)), out, ckpt, ONCE).awaitTermination()
    got = sorted(r.sessionid for r in spark.read.schema(LOG_SCHEMA).parquet(out).collect())
    assert got == ["t1", "t2", "t3"]


def test_copies_are_dropped_within_a_partition_before_the_state_shuffle():
    import pandas as pd

    from adlens.streaming.jobs import _drop_partition_copies
    # a made-up hot line arriving thousands of times across batches of one partition
    texts = [["hot"] * 1000 + ["a", "b"], ["hot"] * 2000 + ["a", "c", "c\r"]]
    batches = [pd.DataFrame({"value": t, "digest": [v.encode() for v in t]}) for t in texts]
    out = pd.concat(list(_drop_partition_copies(iter(batches))))
    assert sorted(out["value"]) == ["a", "b", "c", "c\r", "hot"]


def test_stream_region_counts_and_media_report(spark, tmp_path):
    from adlens.operators.apps import media_kpis
    from adlens.plans.area_reports import region_counts
    out_r, out_m = str(tmp_path / "regions"), str(tmp_path / "media")
    store = spark.createDataFrame([("A1", "Alpha")], "appid string, appname string")
    lines = _run(spark, tmp_path / "r",
                 lambda s, c: jobs.start_region_counts(s, out_r, c, ONCE))
    typed = ingest.parse_log(lines)
    assert multiset(jobs.read_current_report(spark, out_r).collect()) == multiset(region_counts(typed).collect())
    _run(spark, tmp_path / "m", lambda s, c: jobs.start_media_kpis(s, store, out_m, c, ONCE))
    expected = media_kpis(typed, store, on_miss="null", rules="independent")
    assert multiset(jobs.read_current_report(spark, out_m).collect()) == multiset(expected.collect())
