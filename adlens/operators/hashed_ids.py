"""The raw device identifiers behind hashed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.identity_graph import ID_KINDS

HASHES = {"md5": F.md5, "sha1": F.sha1}


def resolve_hashed_ids(log: DataFrame) -> DataFrame:
    """Every hashed identifier of the log with the raw value that has this hash, or NULL.

    Hashes compare without regard to the case of their hexadecimal digits.
    Both sides are reduced to distinct values before they meet, so a
    placeholder on a large share of the rows is one row in the join.
    """
    written = F.array(*[F.struct(F.lit(i).alias("id_kind"), F.lit(h).alias("hash_kind"), F.col(i + h).alias("hash_value"))
                        for i in ID_KINDS for h in HASHES])
    hashed = (log.select(F.inline(written)).where(F.col("hash_value") != "")
              .groupBy("id_kind", "hash_kind", "hash_value").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("digest", F.translate("hash_value", "ABCDEF", "abcdef")))

    raw = F.array(*[F.struct(F.lit(i).alias("id_kind"), F.col(i).alias("raw_value")) for i in ID_KINDS])
    digests = F.array(*[F.struct(F.lit(name).alias("hash_kind"), hash_of(F.col("raw_value")).alias("digest"))
                        for name, hash_of in HASHES.items()])
    known = (log.select(F.inline(raw)).where(F.col("raw_value") != "").distinct()
             .select("id_kind", "raw_value", F.inline(digests))
             .groupBy("id_kind", "hash_kind", "digest").agg(F.min("raw_value").alias("raw_value")))
    return (hashed.join(known, ["id_kind", "hash_kind", "digest"], "left")
            .select("id_kind", "hash_kind", "hash_value", "raw_value", "rows"))
