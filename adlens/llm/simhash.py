"""Near-duplicates by SimHash fingerprints compared at the anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most
one bit of their left or of their right half.  The codewords of the Hamming
code of length 31 are the anchors of a half: every half lies within one bit of
exactly one anchor (the covering radius).  A fingerprint is sent to every
anchor within radius + 1 = 2 bits, at most 16 per half, so two linked
fingerprints always meet at the anchor nearest to either of them.  There the
full 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import id_and_text, text_slices
from adlens.operators.components import connected_components
from adlens.session import stage_table

SEED = 42
MAX_DISTANCE = 3
# Shingles hashed at once, and fingerprints compared in one task at an anchor.
SHINGLE_BLOCK = 1 << 16
ANCHOR_BLOCK = 1 << 16
# Groups up to this size are compared side by side, larger ones one by one.
SMALL_GROUP = 24


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of a text, as a signed 64-bit number (0 without words).

    Words are separated by ASCII white space and A-Z counts as a-z.  A bit is
    set if more than half of the shingles' XXH64 values have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, SHINGLE_BLOCK):
        part = words[start:min(start + SHINGLE_BLOCK, total) + width - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(width))))
        digests = b"".join(map(xxhash.xxh64_digest, grams, repeat(SEED)))
        # One byte per bit; up to 255 of them add up within their byte.
        lanes = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``simhash``."""
    source = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([simhash(t, shingle) for t in texts], pa.int64())], [id_col, "simhash"])

    return source.mapInArrow(run, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, simhash long")


def _anchors(half: Column) -> Column:
    """Codewords within two bits of a half's low 31 bits.

    Bit positions count from 1.  The XOR of the positions of the set bits is 0
    for a codeword; otherwise flipping positions i and j with i XOR j equal to
    it (0: no flip) gives one.
    """
    word = half.bitwiseAND(F.lit(0x7FFFFFFF))
    check = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)
        check = check.bitwiseOR(F.shiftleft(F.bit_count(word.bitwiseAND(F.lit(mask))) % 2, k))

    def flip(i: Column) -> Column:
        return F.when(i == 0, F.lit(0).cast("long")).otherwise(
            F.call_function("shiftleft", F.lit(1).cast("long"), (i - 1).cast("int")))

    some = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: i < i.bitwiseXOR(check)),
        lambda i: word.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(check))))
    return F.when(check == 0, F.array(word)).otherwise(some)


def _at_anchors(prints: DataFrame, block: int) -> DataFrame:
    """Rows (anchor, part, simhash): each fingerprint at each of its anchors.

    The members of an anchor with over ``block`` of them are dealt into blocks,
    and each pair of blocks is a part of its own, so that any two still meet.
    """
    left = F.transform(_anchors(F.shiftrightunsigned("simhash", 32)), lambda a: a.bitwiseOR(F.lit(1 << 31)))
    right = _anchors(F.col("simhash"))
    members = prints.select("simhash", F.explode(F.concat(left, right)).alias("anchor"))
    crowded = stage_table(members.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block),
                          "simhash")
    if crowded.isEmpty():
        return members.withColumn("part", F.lit(0).cast("long"))
    blocks = F.coalesce(F.ceil(F.col("n") / block), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("simhash"), blocks)
    parts = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    return (members.join(crowded, "anchor", "left")
            .select("simhash", "anchor", F.explode(parts).alias("part")))


def _near(x: np.ndarray, y: np.ndarray, distance: int) -> np.ndarray:
    # As unsigned numbers: bitwise_count takes the absolute value of signed ones.
    return np.bitwise_count((x ^ y).view(np.uint64)) <= distance


def _links_in_group(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all values within ``distance`` bits, at most one per value.

    Each value that is reached leaves the rest, so a dense group takes few steps.
    """
    rest = values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = _near(rest, value, distance)
            if near.any():
                found = rest[near]
                yield np.full(len(found), value), found
                reached.extend(found)
                rest = rest[~near]


def _links_in_run(group: np.ndarray, values: np.ndarray, distance: int):
    """Links within each run of equal ``group`` numbers."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        yield from _links_in_group(values[starts[k]:starts[k] + sizes[k]], distance)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    group, values = group[small], values[small]
    for step in range(1, SMALL_GROUP):
        same = group[step:] == group[:-step]
        if not same.any():
            break
        near = same & _near(values[step:], values[:-step], distance)
        if near.any():
            yield values[:-step][near], values[step:][near]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, block: int = ANCHOR_BLOCK) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct ``simhash`` values within ``distance`` bits."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors cover distances from 0 to {MAX_DISTANCE}, not {distance}")
    dealt = _at_anchors(prints, block).repartition("anchor", "part").sortWithinPartitions("anchor", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), dtype=np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                new = np.stack([batch.column(c).to_numpy() for c in ("anchor", "part", "simhash")])
                held = np.concatenate([held, new], axis=1)
            change = np.any(held[:2, 1:] != held[:2, :-1], axis=0)
            ready = held.shape[1] if batch is None else (int(np.flatnonzero(change)[-1]) + 1 if change.any() else 0)
            if ready:
                group = np.r_[0, np.cumsum(change)][:ready]
                for u, v in _links_in_run(group, held[2, :ready], distance):
                    yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])
                held = held[:, ready:]

    return dealt.select("anchor", "part", "simhash").mapInArrow(run, "u long, v long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents by chains of fingerprints within ``distance`` bits.

    Returns one row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group.  A NULL text counts as
    empty; texts without words have fingerprint zero and are linked like any
    other.  NULL ids join a group but never name it, unless it has no other.
    """
    prints = stage_table(fingerprints(docs, shingle, id_col, text_col), "simhash")
    distinct = stage_table(prints.groupBy("simhash").agg(F.min(id_col).alias("first_id")), "simhash")
    groups = stage_table(connected_components(near_links(distinct.select("simhash"), distance)), "simhash")
    rooted = stage_table(distinct.join(groups, F.col("simhash") == F.col("node"), "left")
                         .select("simhash", "first_id", F.coalesce("component", "simhash").alias("root")), "simhash")
    named = stage_table(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash")
    members = stage_table(rooted.join(named, "root").select("simhash", "component_id"), "simhash")
    return prints.join(members, "simhash").select(
        id_col, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
