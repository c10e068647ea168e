"""App dictionary jobs: reduce, clean, publish and audit dictionary batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens import tables
from adlens.operators.apps import (
    batch_changes,
    clean_entries,
    identified_rows,
    latest_over_batches,
    latest_per_id,
    name_conflicts,
    upsert_store,
)
from adlens.session import new_job_dir
from adlens.sources.app_dict import dict_entries, read_store, write_store_snapshot

FILE_BATCH = 1


def file_dictionary(lines: DataFrame) -> DataFrame:
    """The full dictionary file (batch 1) reduced to one uncleaned name per id."""
    return latest_per_id(dict_entries(lines.where(F.col("batch") == FILE_BATCH)))


def published_store(store: DataFrame, lines: DataFrame) -> DataFrame:
    """The store after applying every dictionary batch as a cleaned upsert."""
    return upsert_store(store, latest_over_batches(dict_entries(lines)))


def publish_app_dict_job(spark: SparkSession, store_path: str, lines: DataFrame,
                         snapshot_path: str) -> DataFrame:
    """Apply dictionary batches to the store at ``store_path``.

    Writes the result as a new snapshot at ``snapshot_path`` (which must not
    exist, so the snapshot being read is never overwritten) and returns it.
    """
    if snapshot_path.rstrip("/") == store_path.rstrip("/"):
        raise ValueError("the new snapshot must not replace the store it reads")
    write_store_snapshot(published_store(read_store(spark, store_path), lines), snapshot_path)
    return read_store(spark, snapshot_path)


# --- Registered reports -----------------------------------------------------

def app_dict_file_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 1 reduced to its last name per id, no cleaning."""
    return file_dictionary(tables.app_dict_lines(spark, tables_dir))


def app_dict_latest_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All batches, empty ids and names dropped first, then the latest name per id."""
    entries = clean_entries(dict_entries(tables.app_dict_lines(spark, tables_dir)))
    return latest_per_id(entries)


def publish_app_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply batches 1-4 to the store and return the new snapshot read back."""
    snapshot = new_job_dir(spark, "app_dict_store")
    return publish_app_dict_job(spark, tables.table_path(tables_dir, "app_dict_store"),
                                tables.app_dict_lines(spark, tables_dir), snapshot)


def app_dict_batch_changes(spark: SparkSession, tables_dir: str, batch: int = 2) -> DataFrame:
    """Ids that dictionary batch ``batch`` would add to or rename in the store."""
    lines = tables.app_dict_lines(spark, tables_dir).where(F.col("batch") == batch)
    updates = latest_per_id(clean_entries(dict_entries(lines)))
    return batch_changes(tables.app_dict_store(spark, tables_dir), updates)


def app_dict_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids given more than one distinct name across all batches."""
    return name_conflicts(dict_entries(tables.app_dict_lines(spark, tables_dir)))


def app_dict_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How identified log rows get their name: own, dictionary file or id fallback.

    Rows are first counted per (appid, has own name) - map-side partial
    aggregation collapses hot apps - and only those counts meet the
    dictionary ids.
    """
    log = identified_rows(tables.ad_log(spark, tables_dir))
    own = F.coalesce(F.col("appname") != "", F.lit(False))
    per_id = log.groupBy("appid", own.alias("own")).agg(F.count(F.lit(1)).alias("rows"))
    ids = (dict_entries(tables.app_dict_lines(spark, tables_dir)
                        .where(F.col("batch") == FILE_BATCH))
           .select("appid").distinct().withColumn("known", F.lit(True)))
    joined = per_id.join(ids, "appid", "left")
    outcome = (F.when(F.col("own"), F.lit("own"))
               .when(F.col("known").isNotNull(), F.lit("dictionary"))
               .otherwise(F.lit("id")))
    return joined.groupBy(outcome.alias("outcome")).agg(F.sum("rows").alias("rows"))


def unknown_app_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log app ids known to neither the dictionary file nor the store, with row counts."""
    log = tables.ad_log(spark, tables_dir)
    counts = (log.where(F.col("appid").isNotNull() & (F.col("appid") != ""))
              .groupBy("appid").agg(F.count(F.lit(1)).alias("rows")))
    file_ids = dict_entries(tables.app_dict_lines(spark, tables_dir)
                            .where(F.col("batch") == FILE_BATCH)).select("appid")
    known = file_ids.unionByName(tables.app_dict_store(spark, tables_dir).select("appid")).distinct()
    return counts.join(known, "appid", "left_anti")


def name_history(store: DataFrame, entries: DataFrame) -> DataFrame:
    """Valid-from / valid-to batches of every app name the store has held.

    Batch 0 is the initial store.  Each later batch sets the names of the
    ids it mentions (cleaned, last line winning); a row is emitted whenever
    an id's name changes, with ``to_batch`` the last batch it was current
    in (NULL while it still is).  The window runs per id over its few
    batches, never over the dictionary lines themselves.
    """
    per_batch = (clean_entries(entries).groupBy("appid", "batch")
                 .agg(F.max_by("appname", "line_id").alias("appname")))
    initial = store.select("appid", F.lit(0).alias("batch"), "appname")
    states = initial.unionByName(per_batch)
    w = Window.partitionBy("appid").orderBy("batch")
    changes = (states.withColumn("__prev", F.lag("appname").over(w))
               .withColumn("__first", F.row_number().over(w) == 1)
               .where(F.col("__first") | ~F.col("appname").eqNullSafe(F.col("__prev"))))
    return changes.select(
        "appid", "appname", F.col("batch").alias("from_batch"),
        (F.lead("batch").over(w) - 1).alias("to_batch"))


def app_dict_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's name history across the dictionary batches."""
    return name_history(tables.app_dict_store(spark, tables_dir),
                        dict_entries(tables.app_dict_lines(spark, tables_dir)))
