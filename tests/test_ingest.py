"""Ingest of raw lines: widths, number syntax, strict failures, quarantine and audits."""

import glob
import math

import pytest
from pyspark.sql import functions as F

from adlens.operators import ingest
from adlens.schema import LOG_COLUMNS
from adlens.session import stage_table
from tests.conftest import tables_dir
from tests.fixtures import raw_line

ADORDERID, WINPRICE, MEDIATYPE = 2, 41, 84


def _lines(spark, values):
    rows = [("ad/2026-11-01/00/node00.log", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


INT_CASES = [("12", 12), ("+5", 5), ("007", 7), (" 12", 0), ("12 ", 0), ("1.0", 0), ("", 0),
             ("abc", 0), ("1_000", 0), ("2147483647", 2147483647), ("2147483648", 0),
             ("-2147483648", -2147483648), ("1.5d", 0), ("NaN", 0), ("１２", 0)]
DOUBLE_CASES = [("12", 12.0), (" 12", 12.0), ("12 ", 12.0), ("1.5", 1.5), ("1e3", 1000.0),
                (".5", 0.5), ("5.", 5.0), ("", 0.0), ("abc", 0.0), ("1_000", 0.0),
                ("1.5d", 1.5), ("1.5f", 1.5), ("0x1p3", 8.0), ("NaN", math.nan),
                ("Infinity", math.inf), ("-Infinity", -math.inf), ("nan", 0.0),
                ("inf", 0.0), ("infinity", 0.0), ("１２", 0.0)]


def test_int_field_syntax(spark):
    lines = _lines(spark, [raw_line({ADORDERID: t}) for t, _ in INT_CASES])
    got = [r.adorderid for r in ingest.parse_log(lines, keep=("line_no",)).orderBy("line_no").collect()]
    assert got == [v for _, v in INT_CASES]


def test_double_field_syntax(spark):
    lines = _lines(spark, [raw_line({WINPRICE: t}) for t, _ in DOUBLE_CASES])
    got = [r.winprice for r in ingest.parse_log(lines, keep=("line_no",)).orderBy("line_no").collect()]
    for value, (text, expected) in zip(got, DOUBLE_CASES):
        if isinstance(expected, float) and math.isnan(expected):
            assert math.isnan(value), text
        else:
            assert value == expected, text


def test_widths_quotes_and_trailing_fields(spark):
    quoted = raw_line({14: '"a,b"'})  # a comma inside quotes shifts later fields
    values = ["", raw_line(width=84), raw_line(), raw_line(width=86), ",".join([""] * 85), quoted,
              raw_line({MEDIATYPE: "3\r"}), raw_line({14: "测试"})]
    lines = _lines(spark, values)
    out = ingest.parse_log(lines, keep=("line_no",)).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [3, 4, 5, 6, 7, 8]
    empty = out[2]
    assert empty.sessionid == "" and empty.adorderid == 0 and empty.winprice == 0.0
    assert out[3].appname == '"a' and out[3].uuid == 'b"'
    assert out[4].mediatype == 0
    assert out[5].appname == "测试"
    widths = {r.line_no: (r.n_fields, r.kept) for r in ingest.line_widths(lines).collect()}
    assert widths[1] == (1, False) and widths[2] == (84, False) and widths[4] == (86, True)
    assert widths[6] == (86, True)


def test_no_value_is_null_after_lenient_ingest(spark):
    lines = _lines(spark, [",".join([""] * 85), raw_line({5: "abc", 9: "x"})])
    typed = ingest.parse_log(lines)
    nulls = typed.select([F.count_if(F.col(c).isNull()).alias(c) for c in LOG_COLUMNS]).first()
    assert sum(nulls) == 0


def test_quarantine_reasons_and_counts(spark):
    header = ",".join(LOG_COLUMNS)
    lines = _lines(spark, [raw_line(), "", raw_line(width=80), header,
                           raw_line({ADORDERID: "x", WINPRICE: "nan"})])
    typed = stage_table(ingest.typed_or_null(lines), "typed")
    got = {r.line_no: (r.reason, r.bad_fields) for r in ingest.rejected(typed).collect()}
    assert got == {2: ("short", 0), 3: ("short", 0), 4: ("bad_number", 37), 5: ("bad_number", 2)}
    good = ingest.parse_log(lines.where("line_no = 1"), mode="strict").collect()
    assert ingest.accepted(typed).collect() == good and len(good) == 1


def test_file_audit_counts_repeats_per_file(spark):
    a, b = raw_line(), raw_line({ADORDERID: "q"})
    rows = [("f1", 1, a), ("f1", 2, a), ("f1", 3, ""), ("f1", 4, b), ("f1", 5, a), ("f2", 1, a)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {r.file_name: tuple(r[1:]) for r in ingest.file_audit(lines).collect()}
    assert got == {"f1": (5, 4, 1, 1, 2), "f2": (1, 1, 0, 0, 0)}


def test_late_line_audit(spark):
    rows = [("ad/2026-11-02/05/node01.log", 1, raw_line({11: "2026-11-02 05:10:00"})),
            ("ad/2026-11-02/05/node01.log", 2, raw_line({11: "2026-11-02 04:59:59"})),
            ("ad/2026-11-02/05/node01.log", 3, raw_line({11: "2026-11-01 02:30:00"})),
            ("ad/2026-11-02/05/node01.log", 4, raw_line({11: "2026/11/01 02:30:00"})),
            ("ad/2026-11-02/05/node01.log", 5, "short")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    r = ingest.late_line_audit(lines).first()
    assert (r.kept_lines, r.undated, r.late_lines, r.max_late_hours) == (4, 1, 2, 27)
    flags = {x.line_no: x.is_late for x in ingest.late_line_flags(lines).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: None}


def test_raw_reader_takes_gzip_and_globs(spark, tmp_path):
    import gzip

    from adlens.sources.raw_log import read_raw_log
    for hour in ("00", "01"):
        folder = tmp_path / "ad" / "2026-11-01" / hour
        folder.mkdir(parents=True)
        (folder / "node00.log.gz").write_bytes(gzip.compress((raw_line() + "\n").encode()))
        (folder / "node01.log").write_text(raw_line() + "\nshort\n", encoding="utf-8")
    lines = read_raw_log(spark, str(tmp_path / "ad" / "2026-11-01" / "*" / "*.log*"))
    got = sorted((r.file_name.split("/")[-2] + "/" + r.file_name.split("/")[-1], r.value == "short")
                 for r in lines.collect())
    assert got == [("00/node00.log.gz", False), ("00/node01.log", False), ("00/node01.log", True),
                   ("01/node00.log.gz", False), ("01/node01.log", False), ("01/node01.log", True)]
    assert ingest.parse_log(lines).count() == 4


def test_column_profile_scans_the_log_once(spark):
    from adlens.operators.profile import column_profile
    from adlens.tables import ad_log
    plan = column_profile(ad_log(spark, tables_dir("odd")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
