"""App dictionary maintenance and app name resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.kpi import PARTIAL_COLUMNS
from adlens.operators.joins import bounded_broadcast
from adlens.operators.kpis import finish_partial_report, kpi_partial_report


def clean_entries(entries: DataFrame) -> DataFrame:
    """Drop entries whose id or name is exactly ''; a name of spaces stays."""
    return entries.where((F.col("appid") != "") & (F.col("appname") != ""))


def latest_per_id(entries: DataFrame, order: Sequence[str] = ("line_id",)) -> DataFrame:
    """One name per app id: the name on the entry that sorts last by ``order``.

    ``max_by`` is aggregated partially on the map side, so an id repeated on
    many lines never gathers its lines in one task.
    """
    key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return entries.groupBy("appid").agg(F.max_by("appname", key).alias("appname"))


def latest_over_batches(entries: DataFrame) -> DataFrame:
    """Apply cleaned batches in batch order, later lines of a batch winning.

    Equivalent to upserting batch 1, then 2, and so on: the surviving name of
    an id is the one from the last batch that mentions it, and within that
    batch the one on its highest line.
    """
    return latest_per_id(clean_entries(entries), order=("batch", "line_id"))


def upsert_store(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Set ``updates`` ids to their new names; ids absent from the update keep theirs.

    Nothing is deleted and applying the same update twice changes nothing.
    """
    updates = updates.select("appid", "appname")
    kept = store.select("appid", "appname").join(bounded_broadcast(updates.select("appid")),
                                                 "appid", "left_anti")
    return kept.unionByName(updates)


def batch_changes(store: DataFrame, updates: DataFrame) -> DataFrame:
    """What an update would change: ids it adds and ids it renames."""
    old = store.select("appid", F.col("appname").alias("old_name"), F.lit(True).alias("__stored"))
    joined = updates.select("appid", F.col("appname").alias("new_name")).join(old, "appid", "left")
    change = (F.when(F.col("__stored").isNull(), F.lit("added"))
              .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed")))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("appid", "change", "old_name", "new_name"))


def name_conflicts(entries: DataFrame) -> DataFrame:
    """Ids that the dictionary gives two or more distinct names."""
    return (entries.where(F.col("appid") != "")
            .groupBy("appid")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("appname").alias("n_names"),
                 F.max_by("appname", "line_id").alias("last_name"))
            .where(F.col("n_names") >= 2))


def identified_rows(log: DataFrame) -> DataFrame:
    """Rows that identify an app: ``appid <> '' OR appname <> ''`` (NULL is unknown)."""
    return log.where((F.col("appid") != "") | (F.col("appname") != ""))


def _own_name() -> Column:
    return F.nullif(F.col("appname"), F.lit(""))


def resolve_app_names(log: DataFrame, names: DataFrame, on_miss: str = "id",
                      output: str = "app_name") -> DataFrame:
    """Add ``output``: own name unless NULL or '', else the looked-up name.

    ``names`` is a unique-key ``(appid, appname)`` lookup.  On a miss the
    result is the app id (``on_miss='id'``) or NULL (``on_miss='null'``).
    The lookup is broadcast when its measured size is small.
    """
    if on_miss not in ("id", "null"):
        raise ValueError("on_miss must be 'id' or 'null'")
    lookup = names.select("appid", F.col("appname").alias("__dict_name"))
    joined = log.join(bounded_broadcast(lookup), "appid", "left")
    fallback = [F.col("appid")] if on_miss == "id" else []
    resolved = F.coalesce(_own_name(), F.col("__dict_name"), *fallback)
    return joined.withColumn(output, resolved).drop("__dict_name")


def media_kpis(log: DataFrame, names: DataFrame, on_miss: str, rules: str,
               keys: Sequence[str] = (), name_col: str = "appName") -> DataFrame:
    """KPIs per resolved app name (and optional extra keys) over identified rows.

    Planned in two phases so that the dictionary join never sees the full
    log: KPIs are first aggregated per (keys, appid, appname) - partial
    aggregation collapses a hot app on the map side - then names are
    resolved on those few rows and the partial sums are added up per name.
    Amounts stay undivided until the end, so the result is exact.
    """
    keys = list(keys)
    partial = kpi_partial_report(identified_rows(log), [*keys, "appid", "appname"], rules)
    return media_kpis_from_partials(partial, names, on_miss, keys, name_col)


def media_kpis_from_partials(partial: DataFrame, names: DataFrame, on_miss: str,
                             keys: Sequence[str] = (), name_col: str = "appName") -> DataFrame:
    """Finish a media report from partial KPI rows keyed by (keys, appid, appname)."""
    keys = list(keys)
    named = resolve_app_names(identified_rows(partial), names, on_miss=on_miss, output=name_col)
    return finish_partial_report(named.select(*keys, name_col, *PARTIAL_COLUMNS),
                                 [*keys, name_col])
