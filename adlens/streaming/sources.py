"""Streaming sources: arriving raw log lines and dictionary batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schema import DICT_LINE_SCHEMA, LOG_SCHEMA, RAW_LINE_SCHEMA


def raw_line_stream(spark: SparkSession, landing_path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw log lines landed as Parquet ``(file_name, line_no, value)`` files.

    The file source lists the landing folder, remembers which files it has
    processed in the query's checkpoint, and picks up only new ones.
    """
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def log_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving typed log rows landed as Parquet files."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def raw_text_stream(spark: SparkSession, landing_path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw log text files as ``(file_name, value)`` lines (no line numbers)."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_path).select(
        F.col("_metadata.file_path").alias("file_name"), "value")


def dict_line_stream(spark: SparkSession, landing_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving dictionary batches landed as Parquet ``(line_id, batch, value)`` files."""
    reader = spark.readStream.schema(DICT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)
