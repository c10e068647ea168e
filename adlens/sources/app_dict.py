"""App dictionary sources: tab-separated files and the id -> name store.

A dictionary line holds, by 0-based tab-separated field: 0 category, 1 app
name, 2 package, 3 version, 4 app id, 5+ optional description.  Lines with
fewer than five fields are ignored; fields are not trimmed, so a carriage
return stays on the last field and a header line counts as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schema import STORE_SCHEMA

DICT_MIN_FIELDS = 5
DICT_NAME_FIELD = 1
DICT_ID_FIELD = 4


def read_dict_files(spark: SparkSession, path: str, batch: int = 1) -> DataFrame:
    """Read dictionary text files into ``(line_id, batch, value)`` lines.

    ``line_id`` orders lines as they appear: by file, by split and by
    position within the split, so that "last line wins" is well defined.
    """
    lines = spark.read.text(path, lineSep="\n")
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    return lines.select(order.alias("line_id"), F.lit(batch).alias("batch"), "value")


def dict_entries(lines: DataFrame) -> DataFrame:
    """Parse dictionary lines into ``(line_id, batch, appid, appname)`` entries."""
    fields = F.split(F.col("value"), "\t", -1)
    return (lines.select("line_id", "batch", fields.alias("f"))
            .where(F.size("f") >= DICT_MIN_FIELDS)
            .select("line_id", "batch",
                    F.get("f", DICT_ID_FIELD).alias("appid"),
                    F.get("f", DICT_NAME_FIELD).alias("appname")))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot of the app id -> name store."""
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def write_store_snapshot(store: DataFrame, path: str) -> None:
    """Write a new store snapshot.  ``path`` must not be the snapshot read."""
    store.write.mode("errorifexists").parquet(path)
