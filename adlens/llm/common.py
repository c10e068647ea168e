"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import stage_table

# Text handed to one step of a Python task, so that memory follows this size
# and not the number or length of the documents in an Arrow batch.
SLICE_BYTES = 8 << 20

# Limits of a 64-bit score.
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of rows as 64-bit integers; what lies beyond them counts as their limit."""
    if left.shape[1] * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 2.0 ** 53:
        return (left @ right.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right).T, LEAST + 1, MOST).astype(np.int64)


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``: a fixed, even split of documents."""
    return F.crc32(F.col(id_col).cast("string")) % divisor


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """(ids, texts as bytes) of at most about SLICE_BYTES; the columns are id and binary text."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            base = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, base + SLICE_BYTES, "right")))
            yield ids.slice(start, end - start), texts.slice(start, end - start).to_pylist()
            start = end


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and the text as bytes; a missing text counts as empty."""
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column,
                    max_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``max_rows`` labelled documents for fitting a classifier: id, text, label.

    The rows are those with the smallest hash of their id, so a rerun takes
    the same ones.  Rows without a label, and rows outside ``learn_from``, are
    not taken.  ``max_rows`` also bounds the ids that are broadcast.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & learn_from)
              .select(id_col, F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    return stage_table(docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                       .join(F.broadcast(chosen), id_col), "labelled_sample")


def logistic(coefficients, intercept: float, features: list[str]) -> Column:
    """The probability of a fitted logistic regression as a column expression."""
    total = F.lit(float(intercept))
    for name, weight in zip(features, coefficients, strict=True):
        if weight:
            total = total + F.col(name) * F.lit(float(weight))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
