"""Click attribution, reach and hashed identifiers on made-up log rows with hand-worked results."""

import hashlib

from adlens.operators.campaigns import attribute_clicks, reach_frequency
from adlens.operators.hashed_ids import resolve_hashed_ids
from adlens.operators.identity_graph import tag_profiles
from tests.fixtures import log_rows


def _event(session, mode, time, uuid="u", order=7):
    return {"sessionid": session, "requestmode": mode, "requestdate": f"2026-01-{time}", "uuid": uuid,
            "adorderid": order, "iseffective": 1}


def test_click_goes_to_the_last_impression_before_it(spark):
    rows = [_event("i1", 2, "01 10:00:00"), _event("i3", 2, "02 10:30:00"), _event("i2", 2, "02 10:30:00"),
            _event("early", 3, "01 09:59:59"), _event("same second", 3, "01 10:00:00"),
            _event("next day", 3, "02 10:00:00"), _event("tie", 3, "02 10:59:59"), _event("weeks later", 3, "30 00:00:00"),
            _event("tie", 3, "02 10:59:59"), _event("other order", 3, "03 00:00:00", order=8),
            _event("no device", 3, "03 00:00:00", uuid=None), _event("no order", 3, "03 00:00:00", order=None),
            _event("no time", 3, "99 00:00:00")]
    got = sorted((r["sessionid"], r["impression_sessionid"]) for r in attribute_clicks(log_rows(spark, rows)).collect())
    assert got == sorted([("early", None), ("same second", "i1"), ("next day", "i1"), ("tie", "i2"), ("tie", "i2"),
                          ("weeks later", "i2"), ("other order", None), ("no device", None), ("no order", None),
                          ("no time", None)])


def test_reach_counts_devices_at_or_above_a_frequency(spark):
    rows = [_event("s", 2, "01 10:00:00", uuid) for uuid in ["a", "b", "b", "c", "c", "d", "d", "d", "", None]]
    got = sorted(tuple(r) for r in reach_frequency(log_rows(spark, rows)).collect())
    assert got == [(7, 1, 1, 4, 1), (7, 2, 2, 3, 4), (7, 3, 1, 1, 3)]


def test_hashes_find_their_identifier_in_any_case(spark):
    md5 = hashlib.md5("356é".encode()).hexdigest()
    sha1 = hashlib.sha1(b"aa:bb").hexdigest()
    rows = [{"imei": "356é"}, {"imeimd5": md5}, {"imeimd5": md5.upper(), "macsha1": sha1}, {"imeimd5": md5},
            {"mac": "aa:bb", "macmd5": sha1, "imeisha1": None}]
    got = {tuple(r) for r in resolve_hashed_ids(log_rows(spark, rows)).collect()}
    assert got == {("imei", "md5", md5, "356é", 2), ("imei", "md5", md5.upper(), "356é", 1),
                   ("mac", "sha1", sha1, "aa:bb", 1), ("mac", "md5", sha1, None, 1)}


def test_tags_add_up_over_the_identifiers_of_a_device(spark):
    rows = [{"imei": "1", "mac": "m", "appid": "a", "keywords": "x|x||y"}, {"mac": "m", "appid": "a", "keywords": "x"},
            {"imei": "000", "appid": "a"}, {"idfa": "q", "keywords": None}]
    got = {tuple(r) for r in tag_profiles(log_rows(spark, rows)).collect()}
    assert got == {("imei:1", "appid", "a", 2), ("imei:1", "keywords", "x", 2), ("imei:1", "keywords", "y", 1)}
