"""Corpus reports over a folder of tables: one function of (spark, tables_dir) per operator."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import top_k
from adlens.llm.common import id_remainder
from adlens.llm.exact_dedup import exact_duplicates
from adlens.llm.html_text import extract_text
from adlens.llm.lattice_lm import lattice_scores
from adlens.llm.mixing import mix_sources
from adlens.llm.piece_codec import encode_texts, read_vocabulary
from adlens.llm.pii import pseudonymise
from adlens.llm.quality import quality_scores
from adlens.llm.simhash import near_duplicates
from adlens.llm.toxicity import toxicity_scores
from adlens.tables import read_table


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the row that stays of all rows with the same text up to white space."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash over 3-word shingles and its group at 3 or fewer differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score per document; a third of the documents is held out of learning."""
    held_out = id_remainder("doc_id", 3) == 1
    scores = quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score per document; a fifth of the documents is held out of learning."""
    held_out = id_remainder("doc_id", 5) == 0
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return top_k.exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, notices and comments."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot of every document in a mix where large sources are toned down."""
    return mix_sources(read_table(spark, tables_dir, "documents"), smoothing=0.5)


def sentencepiece_codec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return encode_texts(read_table(spark, tables_dir, "documents"), read_vocabulary())


def lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out of learning."""
    held_out = id_remainder("doc_id", 7) == 2
    scores = lattice_scores(read_table(spark, tables_dir, "documents"), read_vocabulary(), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pii_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal numbers, dates and addresses.

    The key comes from the session setting ``spark.adlens.pseudonymKey``.  Without it, a
    random one is drawn, so pseudonyms link values within this result only.
    """
    key = spark.conf.get("spark.adlens.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, tables_dir, "documents"), key)
