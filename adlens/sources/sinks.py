"""Report and log sinks: Parquet, partitioned Parquet, JSON lines and JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

PARQUET_CODECS = ("snappy", "gzip", "zstd", "lz4", "lzo", "brotli", "uncompressed", "none")


def check_codec(codec: str) -> str:
    """Normalise a Parquet codec name; unknown names are an error."""
    codec = (codec or "snappy").lower()
    if codec not in PARQUET_CODECS:
        raise ValueError(f"unknown Parquet codec {codec!r}; expected one of {PARQUET_CODECS}")
    return codec


def write_parquet(df: DataFrame, path: str, codec: str = "snappy",
                  partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing ``path`` (overwrite) by default.

    With ``partition_by`` the rows are first rebalanced on the partition
    keys so that a skewed key (a province holding a large share of rows)
    is split into several evenly sized files instead of one huge task,
    then written as one folder per key value.  Overwrite always replaces
    the whole folder here (static mode, whatever the session default);
    jobs that replace only some partitions say so explicitly.
    """
    codec = check_codec(codec)
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", *partition_by)
    writer = (writer_df.write.mode(mode).option("compression", codec)
              .option("partitionOverwriteMode", "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, files: int = 1) -> None:
    """Replace ``path`` with ``files`` JSON-lines part files (NULL fields omitted).

    ``repartition`` (not ``coalesce``) keeps the upstream aggregate parallel;
    only the finished report rows move to the writer tasks.
    """
    df.repartition(files).write.mode("overwrite").json(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               writers: int = 2, mode: str = "overwrite") -> None:
    """Overwrite a database table with the report using at most ``writers`` connections."""
    props = dict(properties or {})
    props.setdefault("numPartitions", str(writers))
    df.repartition(writers).write.jdbc(url, table, mode=mode, properties=props)
