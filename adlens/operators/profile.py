"""Data-quality checks on the typed log: column profile and schema check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.schema import LOG_COLUMNS, LOG_FIELD_CODES, TYPE_NAMES

# Bytes of text up to which the profile compares the text itself.
SHORT_TEXT = 40


def _type_name(dt: T.DataType) -> str:
    return {T.StringType(): "string", T.IntegerType(): "int",
            T.DoubleType(): "double"}.get(dt, dt.simpleString())


def column_profile(log: DataFrame) -> DataFrame:
    """One row per column: NULLs, empty values ('' or 0) and distinct non-NULL values.

    The log is scanned once.  Each row becomes one cell per column: its position and its
    value, as a number or as text.  Long text travels as a SHA-256 digest.  Equal cells
    collapse before the single shuffle.  Doubles compare by value: all NaNs are equal,
    and so are 0.0 and -0.0.
    """
    fields = log.schema.fields

    def cell(i: int, f: T.StructField) -> Column:
        c, no_text, no_number = F.col(f"`{f.name}`"), F.lit(None).cast("binary"), F.lit(None).cast("double")
        is_text = isinstance(f.dataType, T.StringType)
        # No text starts with the byte FF, so digests are told apart from short text.
        text = F.when(F.octet_length(c) <= SHORT_TEXT, c.cast("binary")).otherwise(
            F.concat(F.lit(b"\xff"), F.unhex(F.sha2(c.cast("binary"), 256)))) if is_text else no_text
        return F.struct(F.lit(i).alias("pos"), text.alias("text"), (no_number if is_text else c.cast("double")).alias("number"))

    cells = log.select(F.explode(F.array(*(cell(i, f) for i, f in enumerate(fields)))).alias("c")).select("c.*")
    counted = cells.groupBy("pos", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("text").isNull() & F.col("number").isNull()
    is_empty = F.coalesce((F.octet_length("text") == 0) | (F.col("number") == 0), F.lit(False))
    per_column = counted.groupBy("pos").agg(
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(is_empty, F.col("n")).otherwise(0)).alias("empty_count"),
        F.count_if(~is_null).alias("distinct_count"))
    names = log.sparkSession.createDataFrame(
        [(i, f.name) for i, f in enumerate(fields)], "pos int, column_name string")
    return (F.broadcast(names).join(per_column, "pos", "left")
            .select("column_name", F.col("pos").cast("int").alias("position"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("null_count", "empty_count", "distinct_count")]))


def schema_check(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Compare a table's columns with the 85 expected log columns.

    ``found_type`` is the type of the column with the expected name (matched
    case-insensitively) and ``ok`` requires the same type at the same
    position.  Only the schema is inspected; no data is read.
    """
    found = {f.name.lower(): (i, _type_name(f.dataType)) for i, f in enumerate(log.schema.fields)}
    rows = []
    for pos, (name, code) in enumerate(LOG_FIELD_CODES):
        expected = TYPE_NAMES[code]
        at, ftype = found.get(name.lower(), (None, None))
        rows.append((pos, name, expected, ftype, ftype == expected and at == pos))
    schema = "position int, column_name string, expected_type string, found_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


def stored_log(spark: SparkSession, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """A written log with the columns and types that its files really have.

    The schemas of all files are merged, so one file with another type for a
    column fails here, with an error that names the column.  Partition keys are
    strings in folder names; they are put back in their place.
    """
    found = spark.read.option("mergeSchema", "true").parquet(path)
    names = [c for c in found.columns if c not in partition_by]
    for key in sorted(partition_by, key=LOG_COLUMNS.index):
        names.insert(LOG_COLUMNS.index(key), key)
    return found.select(*(F.col(c).cast("string") if c in partition_by else F.col(c) for c in names))


def require_log_schema(spark: SparkSession, log: DataFrame) -> None:
    """Stop a report job when the log does not have the expected schema."""
    problems = [r for r in schema_check(spark, log).collect() if not r.ok]
    if problems:
        listed = ", ".join(f"{r.column_name}@{r.position} ({r.found_type})" for r in problems)
        raise ValueError(f"the log does not match the expected schema: {listed}")
