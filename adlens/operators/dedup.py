"""Row identity for de-duplication: exact repeats compared on all columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.joins import MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS_SETTING
from adlens.session import stage_table


def _with_plain_zeros(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """The columns ``names``, with -0.0 as 0.0, as in SQL grouping."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    fields = []
    for name in names:
        c = F.col(f"`{name}`")
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(types[name])).otherwise(c)
        fields.append(c.alias(name))
    return fields


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """SHA-256 of an unambiguous encoding of the row, as 32 binary bytes.

    The encoding is the row as JSON with NULL fields kept, so NULL, '' and
    text containing separators all encode differently; doubles are
    normalised first so that -0.0 equals 0.0 and every NaN is the same, as
    in SQL grouping.  Two rows have the same digest exactly when they are
    equal column by column (a SHA-256 collision is not a practical
    concern), so shuffles can carry the 32-byte digest instead of the row.
    """
    fields = _with_plain_zeros(df, list(columns or df.columns))
    encoded = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(encoded, 256))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns, NULLs equal).

    A first pass counts the rows per hash, which shuffles short numbers, not rows.  A row whose
    hash occurs once has no copy and stays where it is read; only the others are shuffled
    and compared whole.  Where more hashes repeat than may be broadcast, all rows are.
    Each pass reads ``df`` again, so it should be a stored table.
    """
    hashed = df.select(*_with_plain_zeros(df, df.columns), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("__hash"))
    repeated = stage_table(hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash"), "repeated_rows")
    if repeated.count() > int(df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, None) or MAX_BROADCAST_ROWS):
        return df.distinct()
    single, copies = (hashed.join(F.broadcast(repeated), "__hash", how).drop("__hash") for how in ("left_anti", "left_semi"))
    return single.union(copies.distinct())


def distinct_rows_projected(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns of the distinct rows of ``df``, shuffling digests, not rows.

    Rows are grouped by their digest with map-side partial aggregation, and
    only the ``keep`` columns travel with it, so the shuffle is as narrow as
    the report that follows needs.
    """
    keyed = df.select(row_digest(df).alias("__row"), *[F.col(f"`{k}`") for k in keep])
    return keyed.groupBy("__row").agg(*[F.first(k).alias(k) for k in keep]).drop("__row")


def session_duplicates(df: DataFrame, key: str = "sessionid") -> DataFrame:
    """Per ``key`` value on two or more rows: rows, distinct rows, and whether they conflict.

    One aggregate with a single distinct: Spark shuffles on (key, digest)
    and then on key, each after map-side partial aggregation, so a key
    repeated on a large share of the log is never gathered row by row.
    """
    keyed = df.select(F.col(key), row_digest(df).alias("__row"))
    per_key = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("__row").alias("distinct_rows"))
    return (per_key.where(F.col("rows") >= 2)
            .select(key, "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")))
