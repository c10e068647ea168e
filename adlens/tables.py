"""Access to a folder of input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import DICT_LINE_SCHEMA, LOG_SCHEMA, RAW_LINE_SCHEMA, STORE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad log, read with the fixed log schema (no inference)."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(tables_dir, "ad_log"))


def raw_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines with the file they arrived in and their 1-based position."""
    return (spark.read.parquet(table_path(tables_dir, "raw_log_lines"))
            .select(*[f.name for f in RAW_LINE_SCHEMA]))


def app_dict_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary file lines: ``line_id`` orders lines across all batches."""
    return (spark.read.parquet(table_path(tables_dir, "app_dict_lines"))
            .select(*[f.name for f in DICT_LINE_SCHEMA]))


def app_dict_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The persistent app id to name store."""
    return (spark.read.parquet(table_path(tables_dir, "app_dict_store"))
            .select(*[f.name for f in STORE_SCHEMA]))
