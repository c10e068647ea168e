"""Click credits and frequency caps while rows arrive, over restarts.  All rows are made up for the tests."""

import pytest

from adlens.session import RECOMMENDED_CONF
from adlens.streaming import campaigns, sources
from tests.fixtures import log_rows, raw_line

ONCE = {"availableNow": True}
STORE = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def rocksdb(spark):
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, RECOMMENDED_CONF[STORE])
    yield
    spark.conf.set(STORE, before)


def _event(session, mode, time, uuid="u", order=7):
    return {"sessionid": session, "requestmode": mode, "requestdate": f"2026-01-{time}", "uuid": uuid, "adorderid": order, "iseffective": 1}


def test_credits_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    out, ckpt, landing = (str(tmp_path / x) for x in ("out", "ckpt", "landing"))
    rounds = [
        [_event("early click", 3, "01 10:00:00"), _event("i1", 2, "01 08:00:00"), _event("no device", 3, "01 10:00:00", uuid="")],
        [_event("i2", 2, "01 09:00:00"), _event("i3", 2, "01 09:00:00"), _event("twice", 3, "02 09:00:00"), _event("twice", 3, "02 09:00:00"),
         _event("a second too late", 3, "02 09:00:01"), _event("no time", 3, "xx")],
        [_event("i0", 2, "01 10:00:00"), _event("next", 3, "03 09:00:00")],
        [_event("two days late", 2, "03 08:00:00"), _event("now", 2, "05 08:00:00", uuid="v")],
        [_event("i9", 2, "20 08:00:00"), _event("other order", 3, "20 08:00:00", order=8)], []]
    kept = []
    for i, rows in enumerate(rounds):
        if rows:
            log_rows(spark, rows).repartition(1).write.parquet(f"{landing}/{i}")
        query = campaigns.start_click_attribution(sources.log_stream(spark, f"{landing}/*"), out, ckpt, ONCE)
        query.awaitTermination()
        kept += [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress]
    got = sorted((r["sessionid"], r["impression_sessionid"]) for r in campaigns.read_click_credits(spark, out).collect())
    assert got == sorted([("early click", "i0"), ("no device", None), ("twice", "i0"), ("twice", "i0"), ("a second too late", "i0"),
                          ("no time", None), ("next", "two days late"), ("other order", None)])
    assert kept[-1] < max(kept)  # what can no longer match is forgotten


def test_impressions_are_numbered_in_order_of_arrival(spark, tmp_path, rocksdb):
    out, ckpt, landing = (str(tmp_path / x) for x in ("out", "ckpt", "landing"))

    def line(time, uuid="u", mode="2"):
        return raw_line({2: "7", 8: mode, 11: f"2026-01-{time}", 15: uuid, 30: "1"})

    files = [[("01/10/node01", [line("01 10:00:00"), line("01 09:00:00"), line("01 10:00:00", "v"), line("01 10:00:00", mode="3")]),
              ("01/10/node00", [line("01 10:30:00"), line("01 10:00:00", ""), line("09 10:00:00"), "short"])],
             [("01/10/node02", [line("01 10:00:00")]), ("02/00/node00", [line("01 23:00:00"), line("02 00:00:00")])],
             [("09/00/node00", [line("09 00:00:00")])], []]
    kept = []
    for i, arrived in enumerate(files):
        rows = [(f"ad/2026-01-{name}.log", n, text) for name, lines in arrived for n, text in enumerate(lines, 1)]
        if rows:
            spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(f"{landing}/{i}")
        query = campaigns.start_frequency_cap(sources.raw_line_stream(spark, f"{landing}/*"), out, ckpt, ONCE, cap=3)
        query.awaitTermination()
        kept += [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress]
    got = {(r["file_name"][11:-4], r["line_no"]): (r["uuid"], r["event_date"].day, r["shown"], r["over_cap"])
           for r in spark.read.parquet(out).collect()}
    assert got == {("01/10/node00", 1): ("u", 1, 1, False), ("01/10/node01", 1): ("u", 1, 2, False), ("01/10/node01", 2): ("u", 1, 3, False),
                   ("01/10/node01", 3): ("v", 1, 1, False), ("01/10/node02", 1): ("u", 1, 4, True), ("02/00/node00", 1): ("u", 1, 5, True),
                   ("02/00/node00", 2): ("u", 2, 1, False), ("09/00/node00", 1): ("u", 9, 1, False)}
    assert kept[-1] < max(kept)  # past days are forgotten


def test_impressions_are_numbered_with_any_state_store(spark, tmp_path):
    out, ckpt, landing = (str(tmp_path / x) for x in ("out", "ckpt", "landing"))
    for hour in (10, 11):  # made-up devices, each seen twice an hour
        rows = [(f"ad/2026-01-01/{hour}/node.log", n, raw_line({2: "7", 8: "2", 11: f"2026-01-01 {hour}:00:00", 15: f"u{n % 50}", 30: "1"}))
                for n in range(100)]
        spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(f"{landing}/{hour}")
        campaigns.start_frequency_cap(sources.raw_line_stream(spark, f"{landing}/*"), out, ckpt, ONCE).awaitTermination()
    got = {(r["file_name"][14:16], r["line_no"]): (r["shown"], r["over_cap"]) for r in spark.read.parquet(out).collect()}
    assert got == {(hour, n): (before + n // 50, before + n // 50 > 3) for hour, before in (("10", 1), ("11", 3)) for n in range(100)}
