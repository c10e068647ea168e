"""Language-model scores from a lattice of subwords.

The pieces of an existing vocabulary are the arcs of a lattice over a word.  A
forward recursion in log space adds up all segmentations, so a word that was
never seen still has a probability.  A piece with a word mark ends the word before it,
so these probabilities add up to one.  The vocabulary's own ranks give the first weights
of the pieces.  New words resemble the rarest words of a corpus, so those seen twice and
then those seen once re-weight the pieces by their expected number over all segmentations.

Seen words add an arc of their own, weighted by their count.  Counts are kept
per class of documents (their language), and the probability of a text is the
marginal over the classes, so a text needs no label when it is scored.

A corpus has too many words to send to every task.  The most frequent ones,
whose number is fixed, are added up where the text is read.  All others are
joined by a shuffle that those hot words no longer skew.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import compress
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import text_slices
from adlens.session import stage_table

# Words whose scores are sent to every task, and words that a task counts before it passes them on.
HOT_WORDS, COUNTED = 50_000, 300_000
# Weight of the vocabulary's own ranks, as a number of pieces.
PRIOR_PIECES = 10_000
# Weight of the counts of all classes beside those of a class, for each different word of the class.
SHARED_COUNTS = 0.1
_BYTE = re.compile(r"<0x[0-9A-F]{2}>")
SPELLED_BYTE = math.log(1e-3 / 256)


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z as a-z."""
    return text.lower().split()


class Lattice:
    """Log probability of a marked word over all its segmentations."""

    def __init__(self, weights: dict[str, float]):
        total = sum(weights.values())
        self.arcs = {p: math.log(w / total) for p, w in weights.items()}
        self.endings = {p[i:] for p in self.arcs for i in range(len(p))}

    @classmethod
    def from_vocabulary(cls, vocabulary: tuple[tuple[str, float], ...]) -> Lattice:
        """Weights fall with the piece's rank by score, as word frequencies do."""
        pieces = sorted((p for i, (p, _) in enumerate(vocabulary) if i > 2 and not _BYTE.fullmatch(p)),
                        key=dict(vocabulary).__getitem__, reverse=True)
        return cls({p: 1 / (rank + 10) for rank, p in enumerate(pieces)})

    def _ending_at(self, word: str, end: int) -> Iterator[tuple[int, float]]:
        """(start, log weight) of the pieces that end here; a letter without one is spelled in bytes."""
        start = end - 1
        letter = word[start:end]
        yield start, self.arcs[letter] if letter in self.arcs else SPELLED_BYTE * len(letter.encode())
        while start and word[start - 1:end] in self.endings:
            start -= 1
            if word[start:end] in self.arcs:
                yield start, self.arcs[word[start:end]]

    def log_likelihoods(self, words: Iterable[str]) -> Iterator[float]:
        """Of each word; sorted words share the sums of their common beginnings."""
        before, forward = "", [0.0]
        for word in words:
            shared = len(commonprefix((before, word)))
            del forward[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                ways = [forward[start] + weight for start, weight in self._ending_at(word, end)]
                most = max(ways)
                forward.append(most if len(ways) == 1 else most + math.log(sum([math.exp(w - most) for w in ways])))
            before = word
            yield forward[-1]

    def expected_pieces(self, words: Iterable[str]) -> Counter:
        """How often the segmentations of the words use each piece, each weighted by its probability."""
        used: Counter = Counter()
        before, forward, arcs = "", [0.0], [[]]
        for word in words:
            shared = len(commonprefix((before, word)))
            del forward[shared + 1:], arcs[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                ways = [(start, forward[start] + weight) for start, weight in self._ending_at(word, end)]
                most = max(w for _, w in ways)
                forward.append(most + math.log(sum([math.exp(w - most) for _, w in ways])))
                arcs.append([(start, math.exp(w - forward[end])) for start, w in ways])
            before, reached = word, [0.0] * len(word) + [1.0]
            for end in range(len(word), 0, -1):
                for start, share in arcs[end]:
                    used[word[start:end]] += share * reached[end]
                    reached[start] += share * reached[end]
        return used


def _marked(words: pa.Array) -> list[str]:
    return ["▁" + w.decode("utf-8", "replace") for w in words.to_pylist()]


def _word_counts(source: DataFrame) -> DataFrame:
    """(word, class, n) over rows (class, text); rows without a class count 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for number, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), pa.array([number] * len(found), pa.int32()),
                     pa.array(found.values(), pa.int64())], ["word", "class", "n"])
            counts.clear()

        for classes, texts in text_slices(batches):
            for number, text in zip(classes.to_pylist(), texts, strict=True):
                counts.setdefault(number, Counter()).update(words_of(text))
            if sum(map(len, counts.values())) > COUNTED:
                yield from flush()
        yield from flush()

    n = F.when(F.col("class") >= 0, F.col("n")).otherwise(0)
    return source.select("class", "text").mapInArrow(run, "word binary, class int, n long").groupBy("word", "class").agg(
        F.sum(n).alias("n"))


def _size_class(count: str) -> Column:
    """Words of about the same count share a class; there are under 1,100 of them."""
    return F.floor(F.log2(F.col(count) + 1) * 16)


def _last_class_outside(words: DataFrame, most: int) -> int:
    """The largest size class that no longer fits if at most ``most`` of the most frequent words are taken."""
    taken = 0
    for row in sorted(words.groupBy(_size_class("n").alias("c")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            return row["c"]
    return -1


def _piece_counts(lattice: Lattice) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = lattice.expected_pieces(_marked(batch.column("word")))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.string()), pa.array(used.values(), pa.float64())], ["piece", "n"])

    return run


def lattice_scores(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...], learn_from: Column,
                   class_col: str | None = "lang", id_col: str = "doc_id", text_col: str = "text",
                   hot_words: int = HOT_WORDS) -> DataFrame:
    """Score every text with a model of the texts that satisfy ``learn_from``.

    Returns one row per text: its id, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in learning), ``train_tokens``, ``base_score`` (words by add-one
    counts) and ``score``, both log10 probabilities of the whole text.  A NULL
    text counts as empty and consists of its end.  Rows that repeat an id, or have
    none, are scored one by one.  ``class_col`` is read only where the model learns.
    """
    label = F.lit("") if class_col is None else F.coalesce(F.col(class_col).cast("string"), F.lit(""))
    learned = F.coalesce(learn_from, F.lit(False))
    ends = {r["c"]: r["count"] for r in docs.where(learned).groupBy(label.alias("c")).count().collect()} or {"": 0}
    classes = sorted(ends)
    number = F.when(learned, F.array_position(F.array(*map(F.lit, classes)), label).cast("int") - 1).otherwise(-1)
    source = docs.select(F.col(id_col), number.alias("class"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    by_class = [F.sum(F.when(F.col("class") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(classes))]
    counts = stage_table(_word_counts(source).groupBy("word").agg(F.sum("n").alias("n"), *by_class), "lattice_lm")
    names = ["n", *(f"n{k}" for k in range(len(classes)))]
    sums = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names),
                      *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in names),
                      F.count_if(F.col("n") == 1).alias("once")).first()
    end_counts = [sum(ends.values()), *(ends[c] for c in classes)]
    tokens = [sums[c] + e for c, e in zip(names, end_counts)]
    kinds = [sums[f"{c}_kinds"] + (e > 0) for c, e in zip(names, end_counts)]
    # Share of new words to expect: that of the words seen only once (Good and Turing).
    new = (sums["once"] + 1) / (tokens[0] + 1)

    lattice = Lattice.from_vocabulary(vocabulary)
    in_order = counts.repartition("word").sortWithinPartitions("word")

    prior = {p: PRIOR_PIECES * math.exp(w) for p, w in lattice.arcs.items()}
    # No larger than the vocabulary: letters outside it are left out.
    pieces = docs.sparkSession.createDataFrame([(p,) for p in prior], "piece string")
    for times in (2, 1):
        used = (in_order.where(F.col("n") == times).select("word").mapInArrow(_piece_counts(lattice), "piece string, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")).join(F.broadcast(pieces), "piece").collect())
        lattice = Lattice(prior | {r["piece"]: r["n"] + prior[r["piece"]] for r in used})

    def values(seen: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """known, base, then one log10 probability per class, for rows of counts."""
        overall = seen[0] / max(1, tokens[0])
        scores = [np.log10((1 - new) * (s + SHARED_COUNTS * k * overall) / max(1, t + SHARED_COUNTS * k) + new * spelled + 1e-300)
                  for s, k, t in zip(seen[1:], kinds[1:], tokens[1:])]
        return np.stack([seen[0] > 0, np.log10((seen[0] + 1) / (tokens[0] + kinds[0] + 1)), *scores])

    parts = ["known", "base", *(f"s{k}" for k in range(len(classes)))]
    part_schema = ", ".join(f"{p} double" for p in parts)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = np.exp(np.fromiter(lattice.log_likelihoods(_marked(batch.column("word"))), float))
            seen = np.stack([batch.column(c).to_numpy() for c in names])
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), *map(pa.array, values(seen, spelled))],
                                             ["word", "n", *parts])

    scored = stage_table(in_order.mapInArrow(score_words, f"word binary, n long, {part_schema}"), "lattice_lm")
    top = scored.where(_size_class("n") > _last_class_outside(scored, hot_words)).select("word", *parts).collect()
    hot = ({bytes(r[0]): i for i, r in enumerate(top)}, np.array([r[1:] for r in top]).reshape(-1, len(parts)))
    shared = docs.sparkSession.sparkContext.broadcast(hot)
    end = tuple(values(np.array(end_counts, float)[:, None], np.zeros(1))[:, 0])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text a row with the sums of its end and hot words, and a row for each other word."""
        places, table = shared.value
        # Ids may repeat or be missing, so each text gets a number of its own.
        number = TaskContext.get().partitionId() << 40
        for ids, texts in text_slices(batches):
            rows, words, times, totals = [], [], [], []
            for row, text in enumerate(texts):
                found = Counter(words_of(text))
                counts = np.fromiter(found.values(), np.int64, len(found))
                place = np.fromiter([places.get(w, -1) for w in found], np.int64, len(found))
                known = place >= 0
                rare = ~known
                rows += [row] * (1 + int(rare.sum()))
                words.append(None)
                words += compress(found, rare)
                times += [np.array([1 + counts[known].sum()]), counts[rare]]
                totals.append(np.array(end) + counts[known] @ table[place[known]])
            columns = np.zeros((len(parts), len(rows)))
            columns[:, np.flatnonzero(np.diff(rows, prepend=-1))] = np.array(totals).T
            rows = np.array(rows)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(number + rows), pa.array(words, pa.binary()),
                                              pa.array(np.concatenate(times)), *map(pa.array, columns)],
                                             ["id", "text", "word", "times", *parts])
            number += len(texts)

    kind = source.schema[id_col].dataType.simpleString()
    found = source.select(id_col, "text").mapInArrow(read, f"id {kind}, text long, word binary, times long, {part_schema}")
    found = stage_table(found, "lattice_lm")
    rare = (found.where(F.col("word").isNotNull()).select("text", "word", "times").join(scored.drop("n"), "word")
            .select("text", "times", *((F.col(p) * F.col("times")).alias(p) for p in parts)))
    sums = found.where(F.col("word").isNull()).drop("word").unionByName(rare, allowMissingColumns=True).groupBy("text").agg(
        F.any_value("id", F.lit(True)).alias(id_col), F.sum("times").alias("n_tokens"), *(F.sum(p).alias(p) for p in parts))
    # The marginal over the classes, weighted by their share of the learned documents.
    logs = [F.col(f"s{k}") + math.log10(max(ends[c], 1e-9) / max(1, sum(ends.values()))) for k, c in enumerate(classes)]
    most = F.greatest(*logs) if len(logs) > 1 else logs[0]
    marginal = most + F.log10(sum((F.pow(F.lit(10.0), x - most) for x in logs), F.lit(0.0)))
    return sums.select(id_col, "n_tokens", F.col("known").cast("long").alias("n_known"),
                       F.lit(tokens[0]).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
                       marginal.alias("score"))
