"""Device identity stitching: connected components of co-occurring identifiers.

Identifiers are the non-empty values of ``imei``, ``androidid``, ``mac``,
``idfa`` and ``openudid``.  Placeholder values made only of ``0``, ``:``
and ``-`` characters, and the mac ``02:00:00:00:00:00``, are ignored: they
recur across unrelated devices and would merge them.  A node is
``id_kind:id_value``; identifiers on the same log row are linked, and each
connected group is one stitched device, labelled by its smallest node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.components import connected_components

ID_KINDS = ("imei", "androidid", "mac", "idfa", "openudid")
# Placeholder identifiers: only 0, ':' and '-' characters, or the fixed mac
# that mobile systems report instead of the real one.
PLACEHOLDER_ID = r"\A[0:\-]+\z"
PLACEHOLDER_MAC = "02:00:00:00:00:00"
# Columns whose value is a tag of the row's device; each keyword is one as well.
TAG_COLUMNS = ("appid", "provincename", "cityname", "adspacetypename", "networkmannername", "channelid")


def _node(kind: str) -> Column:
    value = F.col(kind)
    valid = value.isNotNull() & (value != "") & ~value.rlike(PLACEHOLDER_ID)
    if kind == "mac":
        valid = valid & (value != PLACEHOLDER_MAC)
    return F.when(valid, F.concat(F.lit(kind + ":"), value))


def row_nodes(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row's identifier nodes as an array (placeholders removed)."""
    nodes = F.filter(F.array(*[_node(k) for k in ID_KINDS]), lambda x: x.isNotNull())
    return log.select(*keep, nodes.alias("nodes"))


def _edges(rows: DataFrame) -> DataFrame:
    """Star edges from each row's smallest node to its other nodes (no pairs)."""
    anchored = rows.where(F.size("nodes") >= 2).select(
        F.array_min("nodes").alias("v"), F.explode("nodes").alias("u"))
    return anchored.where(F.col("u") != F.col("v")).distinct()


def components(rows: DataFrame) -> DataFrame:
    """Map every node to its component label: ``(node, component)``."""
    parent = connected_components(_edges(rows))
    nodes = rows.select(F.explode("nodes").alias("node")).distinct()
    return (nodes.join(parent, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def identity_graph(log: DataFrame) -> DataFrame:
    """One row per identifier: kind, value, stitched device label and its size."""
    mapping = components(row_nodes(log))
    sizes = mapping.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = mapping.join(sizes, "component")
    return out.select(F.substring_index("node", ":", 1).alias("id_kind"),
                      F.expr("substring(node, instr(node, ':') + 1)").alias("id_value"),
                      "component", "component_size")


def stitched_devices(log: DataFrame, key: str = "appid") -> DataFrame:
    """Distinct stitched devices and rows with a device, per ``key``.

    Rows are first reduced to counts per (key, anchor node) - map-side
    partial aggregation collapses hot apps and devices - and only those
    counts are joined to the node -> device table.
    """
    rows = row_nodes(log, keep=(key,))
    mapping = components(rows)
    anchored = (rows.where(F.size("nodes") >= 1)
                .groupBy(key, F.array_min("nodes").alias("node"))
                .agg(F.count(F.lit(1)).alias("rows")))
    joined = anchored.join(mapping, "node")
    return joined.groupBy(key).agg(F.count_distinct("component").alias("devices"),
                                   F.sum("rows").alias("rows"))


def tag_profiles(log: DataFrame) -> DataFrame:
    """Interest and context tags of every stitched device, with the number of its rows that carry them.

    NULL and '' are no tags, and a keyword counts once per row.  Rows collapse
    to counts per (anchor node, tag) before they meet the node -> device table.
    """
    plain = [F.struct(F.lit(c).alias("tag_kind"), F.col(c).alias("tag")) for c in TAG_COLUMNS]
    keywords = F.transform(F.array_distinct(F.split(F.coalesce("keywords", F.lit("")), r"\|", -1)),
                           lambda word: F.struct(F.lit("keywords").alias("tag_kind"), word.alias("tag")))
    rows = row_nodes(log, keep=(*TAG_COLUMNS, "keywords"))
    tagged = (rows.where(F.size("nodes") >= 1)
              .select(F.array_min("nodes").alias("node"), F.inline(F.concat(F.array(*plain), keywords)))
              .where(F.col("tag") != "")
              .groupBy("node", "tag_kind", "tag").agg(F.count(F.lit(1)).alias("rows")))
    return (tagged.join(components(rows), "node")
            .groupBy("component", "tag_kind", "tag").agg(F.sum("rows").alias("weight")))
