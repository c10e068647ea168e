"""Session settings and shared storage locations.

Jobs never create their own ``SparkSession``; the caller owns it.  This
module offers a builder with settings that suit the reports (adaptive query
execution, skew handling, UTC session time) and resolves the shared folder
in which jobs keep checkpoints and intermediate tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every adlens job relies on.  Adaptive execution re-plans joins
# and coalesces shuffle partitions from runtime sizes, and splits skewed
# partitions (one app id can carry a large share of all rows).  The web UI
# is off: batch jobs report through logs and event logs instead.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    # Iterative jobs checkpoint every round; let Spark remove the files of
    # rounds that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen lines, running reports) kept on local disk with
    # RocksDB instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "adlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Read from the session: the checkpoint folder set on the SparkContext,
    else the ``spark.checkpoint.dir`` setting.  Only when neither is set,
    a folder under the session's warehouse directory (the cluster's table
    storage) is used and registered as the checkpoint folder.  Jobs that
    cut lineage or stage intermediate tables write there, never to a
    machine-local temporary folder, so the data survives the loss of an
    executor.
    """
    found = _context_checkpoint_dir(spark)
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
            if not warehouse:
                raise RuntimeError(
                    "No shared folder: set spark.checkpoint.dir (or call "
                    "SparkContext.setCheckpointDir) to a folder every executor can reach")
            found = f"{warehouse.rstrip('/')}/adlens_checkpoints"
        _set_context_checkpoint_dir(spark, found)
    return found.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _set_context_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    try:
        spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        pass


# Folders made by this process, which alone it may remove, and the tables staged in each open block.
_made: set[str] = set()
_open_blocks: list[list[str]] = []


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    folder = f"{shared_dir(spark)}/adlens/{job}/{uuid.uuid4().hex}"
    _made.add(folder)
    return folder


def keep_newest(spark: SparkSession, versions: list[str], newest: int = 3) -> None:
    """Remove all but the last few of the folders that a running job has written, oldest first."""
    versions[:] = [v for i, v in enumerate(versions) if v not in versions[i + 1:]]  # a repeated write counts once
    while len(versions) > newest:
        _made.add(versions[0])
        remove_job_dir(spark, versions.pop(0))


def remove_job_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``new_job_dir`` gave out in this process."""
    if folder not in _made:
        raise ValueError(f"not a folder of this run: {folder}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _made.discard(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged inside the block when it ends.

    For jobs that write their result inside the block: what they return must not
    read a staged table any more.
    """
    staged: list[str] = []
    _open_blocks.append(staged)
    try:
        yield
    finally:
        _open_blocks.remove(staged)
        for folder in staged:
            remove_job_dir(spark, folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder.

    Used by iterative jobs so that the plan does not grow with every round
    and a lost executor does not force recomputation from the start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later plans start from the written files: nothing is computed twice, the
    table survives lost executors, and its size is known to the optimizer.
    """
    folder = new_job_dir(df.sparkSession, job)
    if _open_blocks:
        _open_blocks[-1].append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
