"""Small hand-built inputs for exact tests."""

from __future__ import annotations

from adlens.schema import LOG_FIELD_CODES, LOG_SCHEMA

_DEFAULT = {"s": "", "i": 0, "d": 0.0}


def log_rows(spark, rows: list[dict]):
    """A typed log DataFrame; unspecified columns are '' or 0."""
    full = []
    for r in rows:
        full.append(tuple(r.get(n, _DEFAULT[c]) for n, c in LOG_FIELD_CODES))
    return spark.createDataFrame(full, LOG_SCHEMA)


def raw_line(overrides: dict[int, str] | None = None, width: int = 85) -> str:
    """An ingestible raw line: valid text in every field unless overridden.

    Lines built here, including the deliberately corrupted ones the tests
    make with ``overrides``, are made up for the tests.
    """
    sample = {"s": "x", "i": "1", "d": "1.5"}
    fields = [sample[c] for _, c in LOG_FIELD_CODES]
    fields = (fields + ["extra"] * max(0, width - 85))[:width]
    for pos, text in (overrides or {}).items():
        fields[pos] = text
    return ",".join(fields)


KEYS = ["provincename", "cityname", "appid", "appname", "requestmode", "processnode",
        "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"]

# Eleven made-up events covering every KPI branch and lookup case; the last
# row has NULLs, which only Parquet written by other tools can hold.
GOLDEN = [
    ("P1", "C1", "a1", "Alpha", 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    ("P1", "C1", "a1", "", 1, 2, 0, 0, 0, 0, 0, 0.0, 0.0),
    ("P1", "C1", "a2", "", 1, 3, 1, 1, 1, 0, 7, 900.0, 800.0),
    ("P1", "C2", "a3", "", 1, 4, 0, 0, 0, 0, 0, 0.0, 0.0),
    ("P1", "C2", "a9", "", 1, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    ("P1", "C2", "a1", "Own", 2, 0, 1, 1, 1, 1, 7, 2000.0, 1500.0),
    ("P2", "C1", "", "Alpha", 2, 0, 1, 1, 1, 1, 0, 1000.0, 500.0),
    ("P2", "C1", "a8", "", 3, 0, 1, 1, 0, 1, 7, 500.0, 250.0),
    ("P2", "C1", "", "", 3, 0, 0, 1, 1, 1, 7, 4000.0, 3000.0),
    ("", "", "a1", " ", 2, 0, 1, 0, 1, 1, 7, 4000.0, 3000.0),
    (None, None, None, None, None, None, 1, 1, 1, 1, None, 250.0, None),
]


def golden_log(spark):
    return log_rows(spark, [dict(zip(KEYS, r)) for r in GOLDEN])


# Made-up dictionary file lines (tab separated): repeats, an empty name, an
# empty id in the last field and a four-field line that must be ignored.
DICT_LINES = [
    "x\tAlpha\tx\tx\ta1",
    "x\tBetaOld\tx\tx\ta2",
    "x\tBeta\tx\tx\ta2\textra",
    "x\tGamma\tx\tx\ta3",
    "x\t\tx\tx\ta3",
    "x\tNoId\tx\tx\t",
    "x\tShort\tx\ta8",
]


def dict_lines(spark, lines=DICT_LINES, batch: int = 1, first_id: int = 1):
    rows = [(first_id + i, batch, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, batch int, value string")
