"""Exact duplicates by composable polynomial fingerprints.

The bytes of a text are the digits of a number, taken modulo two primes.  Such
fingerprints compose: for texts a and b, f(ab) = f(a) * base^len(b) + f(b).  So
a huge document is hashed in chunks, one after the other in the task that reads it,
as the SHA-256 of its text needs all bytes in order too.
Texts with equal fingerprints are then compared chunk by chunk: equal chunks
collapse within each task before the shuffle, so thousands of copies of one
text cost one copy per task, and no task holds a group.  Texts that share no
fingerprint stay where they are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import id_and_text, text_slices
from adlens.session import stage_table

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 69_069_069)
CHUNK = 1 << 16
MAX_BITS = 1 << 29
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def normalise(text: bytes) -> bytes:
    """Replace each run of ASCII white space by one space."""
    text = text.translate(_SPACES)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


class Fingerprinter:
    """Fingerprints ``(residues, length)`` of byte strings that can be joined."""

    def __init__(self, primes: tuple[int, int] = PRIMES):
        self.primes = primes
        powers = [[1], [1]]
        for row, base, prime in zip(powers, BASES, primes, strict=True):
            for _ in range(CHUNK - 1):
                row.append(row[-1] * base % prime)
        self.powers = np.array(powers, dtype=np.int64).T[::-1].copy()

    def chunk(self, data: bytes) -> tuple[tuple[int, int], int]:
        """Fingerprint of at most CHUNK bytes."""
        digits = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
        sums = digits @ self.powers[CHUNK - len(data):]
        return tuple(int(s) % p for s, p in zip(sums, self.primes, strict=True)), len(data)

    def join(self, left, right):
        """Fingerprint of two byte strings in a row."""
        (a, n), (b, m) = left, right
        return tuple((x * pow(base, m, p) + y) % p
                     for x, y, base, p in zip(a, b, BASES, self.primes, strict=True)), n + m

    def text(self, data: bytes):
        whole = self.chunk(data[:CHUNK])
        for start in range(CHUNK, len(data), CHUNK):
            whole = self.join(whole, self.chunk(data[start:start + CHUNK]))
        return whole


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, primes: tuple[int, int]) -> DataFrame:
    source = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprinter(primes)
        for ids, texts in text_slices(batches):
            hashes, sizes, digests = [], [], []
            for text in map(normalise, texts):
                (a, b), n = prints.text(text)
                hashes.append(a << 31 | b)
                sizes.append(n)
                digests.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(hashes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                [id_col, "hash", "n_bytes", "text_sha256"])

    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, hash long, n_bytes long, text_sha256 string")


def _shared_bits(shared: DataFrame) -> tuple[int, dict[int, bytes]]:
    """A bitmap of the shared fingerprints: its size, and its parts that have a bit set.

    It has some 16 bits per fingerprint but never over MAX_BITS.  A fuller
    bitmap only lets more texts through to the comparison.
    """
    size = 1 << 15
    while size < min(MAX_BITS, 16 * shared.count()):
        size *= 2
    bit = F.pmod("hash", F.lit(size)) + 1  # Spark's bitmaps count from 1
    parts = shared.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    return size, {r["part"]: bytes(r["bits"]) for r in parts}


def _shared_chunks(docs: DataFrame, shared: DataFrame, id_col: str, text_col: str, primes: tuple[int, int]) -> DataFrame:
    """Numbered chunks of the texts whose fingerprint others may share."""
    source = id_and_text(docs, id_col, text_col).toDF("id", "text")
    bitmap = docs.sparkSession.sparkContext.broadcast(_shared_bits(shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, (size, parts) = Fingerprinter(primes), bitmap.value
        for ids, texts in text_slices(batches):
            rows = []
            for row, text in enumerate(map(normalise, texts)):
                (a, b), n = prints.text(text)
                value = a << 31 | b
                bit = value % size
                bits = parts.get((bit >> 15) + 1)
                if bits and bits[(bit & 32767) >> 3] >> (bit & 7) & 1:
                    rows += [(row, value, n, i, text[i:i + CHUNK]) for i in range(0, max(1, n), CHUNK)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(columns[0], pa.int32())), *(pa.array(c, pa.int64()) for c in columns[1:4]),
                 pa.array(columns[4], pa.binary())], ["id", "hash", "n_bytes", "chunk_at", "chunk"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, hash long, n_bytes long, chunk_at long, chunk binary")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Group documents whose texts are equal up to the length of white space.

    Returns one row per document: its id, ``keep_id`` (smallest id of its
    group), ``group_size``, ``kept`` (true for the row that stays) and
    ``text_sha256`` of the normalised text.  A NULL text counts as empty.  Rows
    that repeat an id and its text share one decision.  A NULL id is never the
    smallest unless its group has no other, and is kept only then.
    """
    prints = stage_table(_fingerprints(docs, id_col, text_col, primes), "exact_dedup")
    shared = stage_table(prints.groupBy("hash", "n_bytes").agg(F.count(F.lit(1)).alias("n"))
                         .where("n > 1").drop("n"), "exact_dedup")
    chunks = _shared_chunks(docs, shared, id_col, text_col, primes)
    key = ["hash", "n_bytes", "chunk_at"]
    variants = stage_table(chunks.select(*key, "chunk").distinct().groupBy(*key)
                           .agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "exact_dedup")
    keyed = prints.withColumn("variant", F.lit(""))
    if not variants.isEmpty():
        # Different texts share a fingerprint: tell them apart by the texts themselves.
        unequal = variants.select("hash", "n_bytes").distinct()
        clashing = chunks.join(unequal, ["hash", "n_bytes"])
        first = clashing.groupBy(*key, "chunk").agg(F.min("id").alias("first_id"))
        marks = (clashing.join(first, [*key, "chunk"]).groupBy("id")
                 .agg(F.to_json(F.array_sort(F.collect_set(F.struct("chunk_at", "first_id")))).alias("mark")))
        keyed = (prints.join(marks.withColumnRenamed("id", id_col), id_col, "left")
                 .withColumn("variant", F.coalesce("mark", F.lit(""))).drop("mark"))
    group = ["hash", "n_bytes", "variant"]
    groups = stage_table(keyed.groupBy(*group).agg(F.min(id_col).alias("keep_id"),
                                                   F.count(F.lit(1)).alias("group_size")), "exact_dedup")
    return keyed.join(groups, group).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
