"""Raw comma-delimited ad log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_raw_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw log text from files, folders or globs as ``(file_name, value)`` lines.

    Compressed files (``.bz2``, ``.gz``, ...) are decompressed by extension.
    Splittable inputs are read in parallel splits; the line's file is kept
    for lineage.  No CSV parsing is applied: quoting is not honoured and
    empty fields stay empty strings, as the log format requires.  Only a line
    feed ends a line, so a carriage return stays in its field.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return (spark.read.text(paths, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("file_name"), "value"))
