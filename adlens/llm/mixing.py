"""Mix sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks.  With a share of p blocks in a frame of L
slots, block j of a source may be placed from slot floor((j - 1) * L / p) on and has to
be placed before slot ceil(j * L / p).  Placing the released block with the earliest
deadline meets all deadlines, so after any number of slots every source is less than
one block away from its target.

Frames repeat, so a plan is short however long the mix is.  Targets rarely are whole
blocks in a frame.  A source therefore fills its blocks only as far as its exact target
of documents asks for, and no error adds up from frame to frame.

When a source runs out, the others share the slots from then on in proportion to their
targets, in a frame of their own.  Every document is placed once.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import stage_table

# Most documents in a block.
BLOCK_ROWS = 16
# Slots in the frames of a plan together, about.  They are planned on Spark's driver.
PLAN_SLOTS = 1 << 18
# Most parts of a plan.  With more sources than this, those that run out at almost the same time do so together.
PLAN_PARTS = 512
# Documents are numbered in ranges of about this many rows.
RANGE_ROWS, LEAST_RANGES = 50_000, 256


class Part(NamedTuple):
    """A stretch of the mix in which no source runs out: a frame that is repeated."""

    frame: list[str]  # the source of each slot
    times: int
    documents: dict[str, tuple[int, int]]  # of each source: number of the first, and of the first after this part


def earliest_deadline_first(blocks: dict[str, int]) -> list[str]:
    """The source of each slot of a frame that holds these numbers of blocks."""
    length = sum(blocks.values())
    waiting = [(0, s, 1) for s in sorted(blocks) if blocks[s]]
    ready: list[tuple[int, str, int]] = []
    slots = []
    for now in range(length):
        while waiting and waiting[0][0] <= now:
            _, s, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-j * length // blocks[s]), s, j))
        _, s, j = heapq.heappop(ready)
        slots.append(s)
        if j < blocks[s]:
            heapq.heappush(waiting, (j * length // blocks[s], s, j + 1))
    return slots


def mixing_plan(counts: dict[str, int], weights: dict[str, float], block_rows: int = BLOCK_ROWS) -> list[Part]:
    """The parts of a mix of ``counts`` documents of each source, in order.

    Sources that ``weights`` leaves out follow the others, in proportion to their size.
    """
    listed = {s: n for s, n in counts.items() if n and weights.get(s, 0) > 0}
    others = {s: n for s, n in counts.items() if n and s not in listed}
    return [part for group, shares in ((listed, weights), (others, others)) if group
            for part in _parts(group, shares, block_rows)]


def _parts(counts: dict[str, int], weights: dict[str, float], block_rows: int) -> list[Part]:
    names = sorted(counts)
    total, weight = np.array([counts[s] for s in names]), np.array([float(weights[s]) for s in names])
    runs_out = total / weight
    ends = np.unique(runs_out)
    ends = ends[np.unique(np.linspace(0, len(ends) - 1, PLAN_PARTS).round().astype(int))]
    parts, done = [], np.zeros_like(total)
    for end in ends:
        until = np.where(runs_out <= end, total, np.minimum(total, np.rint(weight * end).astype(np.int64)))
        rows = until - done
        if not rows.any():
            continue
        # Of the numbers of frames that are short enough, the one that leaves the fewest places in blocks empty.
        least = -(-int(rows.sum()) * len(ends) // (block_rows * PLAN_SLOTS))
        times = np.arange(least, least + min(3 * least, 4096) + 1)
        slots = sum(-(-int(n) // (block_rows * times)) for n in rows)
        times = int(times[(slots * times).argmin()])
        frame = earliest_deadline_first({s: -(-int(n) // (block_rows * times)) for s, n in zip(names, rows, strict=True)})
        parts.append(Part(frame, times, {s: (int(a), int(b)) for s, a, b in zip(names, done, until, strict=True) if b > a}))
        done = until
    return parts


def source_key(source_col: str = "source") -> Column:
    """The name of a document's source in a plan; a missing source is one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def plan_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.5,
                 block_rows: int = BLOCK_ROWS, source_col: str = "source") -> list[Part]:
    """The plan that ``mix_sources`` follows for these documents."""
    counts = {r["s"]: r["count"] for r in docs.groupBy(source_key(source_col).alias("s")).count().collect()}
    if weights is None:
        return mixing_plan(counts, {s: n ** smoothing for s, n in counts.items()}, block_rows)
    return mixing_plan(counts, {"" if s is None else f"={s}": w for s, w in weights.items()}, block_rows)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.5,
                block_rows: int = BLOCK_ROWS, id_col: str = "doc_id", source_col: str = "source",
                keep: tuple[str, ...] = (), plan: list[Part] | None = None) -> DataFrame:
    """Place every document in a mix of its sources.

    ``weights`` maps sources (None: documents without one) to target shares of
    any sum.  By default a source with n documents weighs n ** smoothing, which
    tones large sources down.  A source that ``weights`` leaves out gets no
    slots until all others have run out.  Blocks hold up to ``block_rows`` documents.
    ``plan`` is what ``plan_sources`` returned for the same documents, if it is known already.

    Returns one row per document: its id, source and columns ``keep``, ``slot`` (place of its
    block in the mix) and ``place`` (order within the block).  Within a source
    the documents come in a fixed random order.  A NULL source is a source of
    its own; rows that repeat an id are placed one by one.
    """
    if plan is None:
        plan = plan_sources(docs, weights, smoothing, block_rows, source_col)
    rows = docs.select(F.col(id_col), F.col(source_col), *keep, source_key(source_col).alias("_source"),
                       F.xxhash64(id_col).alias("_order"))
    total = sum(end - first for part in plan for first, end in part.documents.values())
    ranges = max(LEAST_RANGES, -(-total // RANGE_ROWS))

    # Number the documents of a source without gathering them: count per range, then within it.
    ranged = rows.withColumn("_range", F.pmod("_order", F.lit(ranges)))
    sizes = stage_table(ranged.groupBy("_source", "_range").agg(F.count(F.lit(1)).alias("_n")), "mixing")
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("_source").orderBy("_range")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_source", "_range", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range", "_source").orderBy("_order", id_col)) - 1
    number = F.col("_before") + F.col("_within")
    spans, slots = _plan_tables(plan)
    spans = docs.sparkSession.createDataFrame(
        spans, "_of string, _part int, _first long, _end long, _blocks long, _times long, _start long, _length long")
    slots = docs.sparkSession.createDataFrame(slots, "_source string, _part int, _nth long, _slot long")

    # Repetition r of a frame takes the documents from r / times of the part's documents on, and its
    # blocks share them in the same way.
    rows_in_part = F.col("_end") - F.col("_first")
    since = F.col("_number") - F.col("_first")
    frame_start = _share_start(F.col("_frame"), rows_in_part, F.col("_times"))
    frame_rows = _share_start(F.col("_frame") + 1, rows_in_part, F.col("_times")) - frame_start
    return (ranged.repartition("_range").withColumn("_within", within)
            .join(offsets, ["_source", "_range"]).withColumn("_number", number)
            .join(F.broadcast(spans),
                  (F.col("_source") == F.col("_of")) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end")))
            .withColumn("_frame", _quotient(since * F.col("_times"), rows_in_part))
            .withColumn("_rest", since - frame_start).withColumn("_rows", frame_rows)
            .withColumn("_nth", _quotient(F.col("_rest") * F.col("_blocks"), F.col("_rows")))
            .withColumn("place", F.col("_rest") - _share_start(F.col("_nth"), F.col("_rows"), F.col("_blocks")))
            .join(F.broadcast(slots), ["_source", "_part", "_nth"])
            .select(id_col, source_col, *keep,
                    (F.col("_start") + F.col("_frame") * F.col("_length") + F.col("_slot")).alias("slot"), "place"))


def _plan_tables(plan: list[Part]) -> tuple[list[tuple], list[tuple]]:
    """The documents of each source in each part of a plan, and the slots of the blocks in each part's frame."""
    spans, slots, start = [], [], 0
    for number, part in enumerate(plan):
        blocks = dict.fromkeys(part.documents, 0)
        for slot, s in enumerate(part.frame):
            slots.append((s, number, blocks[s], slot))
            blocks[s] += 1
        spans += [(s, number, first, end, blocks[s], part.times, start, len(part.frame))
                  for s, (first, end) in part.documents.items()]
        start += len(part.frame) * part.times
    return spans, slots


def _quotient(number: Column, divisor: Column) -> Column:
    """Whole part of a quotient of whole numbers, exact beyond the precision of doubles."""
    return F.call_function("div", number, divisor)


def _share_start(nth: Column, rows: Column, shares: Column) -> Column:
    """Number of the first row of the nth of equal shares."""
    return _quotient(nth * rows + shares - 1, shares)
