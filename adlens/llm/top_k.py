"""Exact top-k inner products by norm-bucketed retrieval.

Queries and candidates are dealt into blocks, and every query block meets every
candidate block in one task of bounded size.  There the candidates are grouped
by length, longest first.  A query's k-th best score so far, divided by its
length and the longest length of a group, is the cosine that a candidate of the
group must reach.  Above 1 the whole group is skipped.  A high cosine makes a
few coordinates enough to rule out most candidates; a low one leaves length as
the only test.  All that remain get their exact product.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import inner_products

# Rows of a block of candidates and of queries, and of a group by length.
CANDIDATE_BLOCK, QUERY_BLOCK, GROUP = 2048, 2048, 256
# Coordinates that are tried first, and the cosine from which that pays.
FOCUS, FOCUS_COSINE = 16, 0.5


def _matrix(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    """floor(scale * component) as whole numbers; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _same_width(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, width - x.shape[1])))


def _ranked(products: np.ndarray, query_ids: np.ndarray, vector_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, product) of the k largest products of each query with another id."""
    order = np.lexsort((np.broadcast_to(vector_ids, products.shape), -products), axis=1)
    q, v = np.repeat(np.arange(len(products)), order.shape[1]), order.ravel()
    other = query_ids[q] != vector_ids[v]
    q, v = q[other], v[other]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], v[best], products[q[best], v[best]]


def _without_repeats(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows, and a number that tells the vectors of one id apart (0 if it has only one)."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors, np.zeros(len(ids), np.int64)
    _, rows = np.unique(np.column_stack([ids.astype(np.int64).view(np.float64), vectors]).view(np.int64), axis=0, return_index=True)
    rows.sort()
    ids, vectors = ids[rows], vectors[rows]
    _, of, times = np.unique(ids, return_inverse=True, return_counts=True)
    variant = np.array([crc32(v.tobytes()) if n > 1 else 0 for v, n in zip(vectors, times[of], strict=True)], np.int64)
    return ids, vectors, variant


def top_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, product) of each query's k best vectors with another id."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = _same_width(queries, width), _same_width(vectors, width)
    if width * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) >= 2.0 ** 53:
        return _ranked(inner_products(queries, vectors), query_ids, vector_ids, k)
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    found = []
    for start in range(0, len(order), GROUP):
        group = order[start:start + GROUP]
        bound = query_lengths * lengths[group[0]] * (1 + 1e-9) + 1e-6
        least = best[:, 0]
        live = np.flatnonzero(bound >= least)
        if not len(live):
            continue
        part, limit = vectors[group], least[live, None]
        # A score below 0 can only be ruled out by products, so it counts as a low cosine.
        cosine = np.median(np.where(np.isfinite(least[live]), least[live] / bound[live], -1.0))
        if cosine >= FOCUS_COSINE and width > FOCUS:
            focus = np.argsort(-np.square(part).sum(axis=0))[:FOCUS]
            rest = np.setdiff1d(np.arange(width), focus)
            most = (queries[live][:, focus] @ part[:, focus].T
                    + np.linalg.norm(queries[live][:, rest], axis=1)[:, None] * np.linalg.norm(part[:, rest], axis=1))
            q, v = np.nonzero(most * (1 + 1e-9) + 1e-6 >= limit)
            products = np.full((len(live), len(group)), -np.inf)
            products[q, v] = np.einsum("ij,ij->i", queries[live[q]], part[v])
        else:
            products = queries[live] @ part.T
        products[query_ids[live][:, None] == vector_ids[group]] = -np.inf
        q, v = np.nonzero((products >= limit) & (products > -np.inf))
        found.append((live[q], group[v], products[q, v]))
        best[live] = np.partition(np.concatenate([best[live], products], axis=1), -k, axis=1)[:, -k:]
        best[live, 0] = best[live].min(axis=1)
    if not found:
        return (np.empty(0, np.int64),) * 3
    q, v, score = map(np.concatenate, zip(*found))
    order = np.lexsort((vector_ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], v[place < k], score[place < k].astype(np.int64)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that satisfies ``is_query``.

    Components count as floor(scale * x).  Candidates are all rows but those
    with the query's own id.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id, and a query with fewer candidates
    has fewer rows.  Vectors that are NULL or hold a NULL or non-finite
    component, and rows without an id, take no part.  Vectors of unequal size
    are compared as if zeros followed the shorter one.  Rows that repeat an id and its
    vector count once; different vectors of one query id have ranks of their own.
    Scores beyond 64 bits count as the largest or smallest such number.
    """
    bad = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
    sizes = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = (max(1, -(-n // size)) for n, size in zip(sizes, (CANDIDATE_BLOCK, QUERY_BLOCK)))

    def deal(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    candidates = deal(usable, "block", blocks, "query_block", query_blocks)
    queries = deal(usable.where("is_query"), "query_block", query_blocks, "block", blocks)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, queries, variant = _without_repeats(left["id"].to_numpy(), _matrix(left["vector"], scale))
        vector_ids, found, _ = _without_repeats(right["id"].to_numpy(), _matrix(right["vector"], scale))
        q, v, score = top_products(queries, query_ids, found, vector_ids, k)
        return pa.table({"query_id": pa.array(query_ids[q], pa.int64()), "variant": pa.array(variant[q], pa.int64()),
                         "vec_id": pa.array(vector_ids[v], pa.int64()),
                         "score": pa.array(score, pa.int64())})

    key = ["query_block", "block"]
    found = (queries.groupBy(*key).cogroup(candidates.groupBy(*key))
             .applyInArrow(search, "query_id long, variant long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
