"""Prepare a training corpus: filter, deduplicate, mix and tokenise documents.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and
returns what it keeps of ``docs``, with the same columns; the last one returns
piece ids and each document's place in the mix.  ``run`` applies them to the table ``documents``.  It writes
each result to the shared folder before the next step reads it, and then removes what that step read.

Filters decide on each row by a key of its own, so a ``doc_id`` may be missing or
stand for several texts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.exact_dedup import exact_duplicates
from adlens.llm.mixing import Part, mix_sources, plan_sources
from adlens.llm.piece_codec import encode_texts, read_vocabulary
from adlens.llm.simhash import near_duplicates
from adlens.llm.toxicity import toxicity_scores
from adlens.session import new_job_dir, remove_job_dir, scratch_tables, stage_table
from adlens.tables import read_table

# Blocks of documents in a part of the mixed result.
FILE_SLOTS = 1024


def _with_key(docs: DataFrame) -> DataFrame:
    """Add a unique ``_key`` that sorts by ``doc_id``, missing ones last.

    Rows are told apart by their place in their file, which every read finds again, so no
    text is copied.  Rows that come from no file are written down first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        placed = docs.withColumn("_place", place)
    except AnalysisException:
        placed = stage_table(docs, "corpus_pipeline").withColumn("_place", place)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_place.file", "_place.row")
    return placed.withColumn("_key", key).drop("_place")


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    rows = stage_table(rejected.select(F.col("_key.file").alias("_file"), F.col("_key.row").alias("_row")), "corpus_pipeline")
    same_row = (F.col("_key.file") == F.col("_file")) & (F.col("_key.row") == F.col("_row"))
    return keyed.join(rows, same_row, "left_anti").drop("_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents whose clauses score as toxic."""
    keyed = _with_key(docs)
    labels = read_table(spark, tables_dir, "labels")
    return _without(keyed, toxicity_scores(keyed, labels, F.lit(True), keep=("_key",)).where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, up to white space."""
    keyed = _with_key(docs)
    return _without(keyed, exact_duplicates(keyed, id_col="_key").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of SimHash near-duplicates."""
    keyed = _with_key(docs)
    return _without(keyed, near_duplicates(keyed, shingle=3, distance=3, id_col="_key").where("_key <> component_id"))


def _placed(docs: DataFrame, plan: list[Part] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``slot`` and ``place`` in a mix of the sources."""
    return mix_sources(docs.select("doc_id", "source", F.struct(*docs.columns).alias("row")), keep=("row",), plan=plan)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put all documents in the order of a mix of their sources."""
    # The first part of the result takes the first FILE_SLOTS slots, and so on.
    plan = plan_sources(docs)
    slots = sum(len(part.frame) * part.times for part in plan)
    part = F.floor(F.col("slot") / FILE_SLOTS).cast("int")
    return (_placed(docs, plan).repartitionById(slots // FILE_SLOTS + 1, part)
            .sortWithinPartitions("slot", "place").select("row.*"))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text to SentencePiece ids, with its ``slot`` and ``place`` in the mix.

    Files may be read in any order, so the order of rows alone would not last.
    The same documents always get the same slots.
    """
    placed = _placed(docs).select(F.struct("doc_id", "slot", "place").alias("at"), "row.text")
    encoded = encode_texts(placed, read_vocabulary(), id_col="at")
    return encoded.select("at.doc_id", *encoded.columns[1:], "at.slot", "at.place")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix),
    ("SentencePiece", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, previous = read_table(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        folder = new_job_dir(spark, "corpus_pipeline")
        with scratch_tables(spark):
            stage(spark, docs, tables_dir).write.parquet(folder)
        if previous:
            remove_job_dir(spark, previous)
        docs, previous = spark.read.parquet(folder), folder
    return docs
