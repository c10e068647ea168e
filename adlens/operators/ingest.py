"""Typing raw ad log lines into the 85-column log, and auditing the lines.

A line is split at every comma - no quoting, no trimming, empty trailing
fields kept.  Lines with fewer than 85 fields are dropped; fields after the
85th are ignored.  Field ``i`` fills the ``i``-th log column.  Strings are
kept as they are; numbers are parsed with the JVM syntax (see
``adlens.functions.numbers``): in lenient mode an unparseable number
becomes 0, in strict mode it fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import numbers
from adlens.functions.times import event_time, file_hour, hour_start
from adlens.schema import DOUBLE_COLUMNS, INT_COLUMNS, LOG_COLUMNS, LOG_FIELD_CODES, LOG_WIDTH, TYPE_NAMES

FIELDS = "__fields"
MODES = ("lenient", "strict")


def field_count(value: Column) -> Column:
    """Number of comma-separated fields: commas plus one (a blank line has 1)."""
    return F.size(F.split(value, ",", -1))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the split fields of ``value`` as an array column."""
    return lines.withColumn(FIELDS, F.split(F.col("value"), ",", -1))


def kept(lines_with_fields: DataFrame) -> DataFrame:
    """Lines wide enough to be ingested."""
    return lines_with_fields.where(F.size(FIELDS) >= LOG_WIDTH)


def _field(i: int) -> Column:
    return F.get(F.col(FIELDS), i)


def typed_columns(mode: str = "lenient") -> list[Column]:
    """The 85 log columns typed from the split fields."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    cols = []
    for i, (name, code) in enumerate(LOG_FIELD_CODES):
        type_name = TYPE_NAMES[code]
        if mode == "lenient":
            expr = numbers.lenient(_field(i), type_name)
        else:
            expr = numbers.strict(_field(i), type_name, name)
        cols.append(expr.alias(name))
    return cols


def bad_field_count() -> Column:
    """How many of the first 85 fields are numbers that do not parse.

    Written as one higher-order expression over the split array, so that
    the array is referenced once: when Catalyst pushes a filter on this
    count below the projection that splits the line, the split is still
    computed once per row rather than once per numeric field.
    """
    codes = F.array(*[F.lit(code) for _, code in LOG_FIELD_CODES])

    def bad(text: Column, pos: Column) -> Column:
        code = F.element_at(codes, pos + 1)
        int_ok = text.rlike(numbers.INT_SYNTAX) & text.try_cast("int").isNotNull()
        double_ok = text.rlike(numbers.DOUBLE_SYNTAX)
        ok = (F.when(code == "i", int_ok).when(code == "d", double_ok)
              .otherwise(F.lit(True)))
        return F.when(F.coalesce(ok, F.lit(False)), 0).otherwise(1)

    flags = F.transform(F.slice(F.col(FIELDS), 1, LOG_WIDTH), bad)
    return F.aggregate(flags, F.lit(0), lambda acc, x: acc + x)


def parse_log(lines: DataFrame, mode: str = "lenient", keep: Sequence[str] = ()) -> DataFrame:
    """Type raw lines (a ``value`` column) into log rows, with ``keep`` columns first.

    One narrow stage: split, width filter and typing run inside whole-stage
    code generation with no shuffle.  Strict typing raises only when the
    rows are computed, so run it through a write.
    """
    return kept(with_fields(lines)).select(*keep, *typed_columns(mode))


SHORT = "__short"


def typed_or_null(lines: DataFrame, keys: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Every line typed once, dropped ones too: a number that does not parse is NULL.

    Store the result before ``rejected`` and ``accepted`` read it, so that the
    text is split and parsed a single time.
    """
    columns = [numbers.parsed(_field(i), TYPE_NAMES[code]).alias(name) for i, (name, code) in enumerate(LOG_FIELD_CODES)]
    return with_fields(lines).select(*keys, (F.size(FIELDS) < LOG_WIDTH).alias(SHORT), *columns)


def _null_numbers() -> Column:
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in INT_COLUMNS + DOUBLE_COLUMNS))


def rejected(typed: DataFrame, keys: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Lines that ingest drops ('short') or cannot type strictly ('bad_number')."""
    bad = F.when(F.col(SHORT), 0).otherwise(_null_numbers())
    return (typed.where(F.col(SHORT) | (_null_numbers() > 0))
            .select(*keys, F.when(F.col(SHORT), "short").otherwise("bad_number").alias("reason"), bad.alias("bad_fields")))


def accepted(typed: DataFrame) -> DataFrame:
    """The log rows of the lines that type strictly: wide enough and every number parses."""
    return typed.where(~F.col(SHORT) & (_null_numbers() == 0)).select(*LOG_COLUMNS)


def line_widths(lines: DataFrame, keys: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Field count of every line and whether ingest keeps it."""
    n = field_count(F.col("value"))
    return lines.select(*keys, n.cast("int").alias("n_fields"), (n >= LOG_WIDTH).alias("kept"))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines read, kept, dropped, kept with a bad number, and kept repeats.

    A repeat is a kept line whose text equals an earlier line of the same
    file, so per file it is ``kept - distinct kept texts``.  Texts are counted by
    digest, so none is shuffled.
    """
    split = with_fields(lines)
    is_kept = F.size(FIELDS) >= LOG_WIDTH
    flagged = split.select(
        "file_name", is_kept.alias("kept"),
        F.when(is_kept, F.unhex(F.sha2("value", 256))).alias("digest"),
        (is_kept & (bad_field_count() > 0)).alias("bad"))
    return (flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("kept").alias("kept"),
        F.count_if(~F.col("kept")).alias("dropped"),
        F.count_if("bad").alias("bad_number"),
        (F.count_if("kept") - F.count_distinct("digest"))
        .alias("repeated")))


REQUESTDATE_FIELD = 11
SESSIONID_FIELD = 0


def late_line_audit(lines: DataFrame) -> DataFrame:
    """Per file with a kept line: undated and late lines, and the largest delay in hours."""
    split = kept(with_fields(lines))
    t = event_time(_field(REQUESTDATE_FIELD))
    fh = file_hour(F.col("file_name"))
    late = t < fh
    hours = F.timestamp_diff("HOUR", hour_start(t), fh)
    flagged = split.select("file_name", t.isNull().alias("undated"),
                           F.coalesce(late, F.lit(False)).alias("late"),
                           F.when(late, hours).alias("late_hours"))
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("kept_lines"),
        F.count_if("undated").alias("undated"),
        F.count_if("late").alias("late_lines"),
        F.max("late_hours").cast("int").alias("max_late_hours"))


def late_line_flags(lines: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Kept lines with their event time text and whether they trail their file's hour.

    ``is_late`` is true when the event time is more than ``max_delay_seconds``
    before the file's hour, false when not, NULL when the text is no time.
    """
    split = kept(with_fields(lines))
    t = event_time(_field(REQUESTDATE_FIELD))
    fh = file_hour(F.col("file_name"))
    delay = F.timestamp_diff("SECOND", t, fh)
    return split.select("file_name", "line_no",
                        _field(SESSIONID_FIELD).alias("sessionid"),
                        _field(REQUESTDATE_FIELD).alias("requestdate"),
                        (delay > max_delay_seconds).alias("is_late"))
