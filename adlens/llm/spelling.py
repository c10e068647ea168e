"""Group spelling variants of words by reduced-alphabet generation.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Generating all such neighbours over the full alphabet would give thousands
per word, most of which are no words.  So letters are first hashed to a few symbols.
The one-edit neighbourhood of such a reduced word is small, and near words always
meet in it.  Neighbourhoods are joined with the reduced vocabulary, and pairs that
only look alike in symbols go when the words themselves are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import id_and_text, text_slices
from adlens.session import stage_table

# Symbols of the reduced alphabet: fewer give smaller neighbourhoods but more false pairs.
SYMBOLS = 8
# Words that a task counts before it passes them on, and letters that it reduces at once.
COUNTED, LETTER_BLOCK = 400_000, 1 << 18
# Words of more letters than this are passed around by a digest, as each has thousands of neighbours.
LONG = 64
# Odd, so that dividing by it is exact modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def letter_runs(least: int) -> re.Pattern[str]:
    """Maximal runs of at least ``least`` letters in text whose A-Z are lower case."""
    return re.compile(rf"[a-zÀ-ÿ]{{{least},}}")


def count_words(docs: DataFrame, least_letters: int = 7, text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each run of at least ``least_letters`` Latin letters occurs.

    Only A-Z are lower-cased.  Every text counts whole; a NULL text has no words.
    """
    runs = letter_runs(least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                counts.update(runs.findall(text.lower().decode()))
            if len(counts) > COUNTED:
                yield _columns(word=list(counts), n=list(counts.values()))
                counts.clear()
        if counts:
            yield _columns(word=list(counts), n=list(counts.values()))

    texts = id_and_text(docs.select(F.lit(0).alias("id"), text_col), "id", text_col)
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _columns(**columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _same_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in ``words``, code points as rows) of words of one length, in blocks of bounded size."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        rows = max(1, LETTER_BLOCK // max(1, length))
        for start in range(0, len(places), rows):
            part = places[start:start + rows]
            text = "".join(words[i] for i in part).encode("utf-32-le")
            yield part, np.frombuffer(text, np.uint32).reshape(len(part), length)


def reduce_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, powers, keys) of words of one length.

    A key is a polynomial of the symbols modulo 2**64.  Equal reduced words have
    equal keys; the rare other pairs go when the words are compared.
    """
    symbols = (codes.astype(np.uint64) * np.uint64(2654435761) >> np.uint64(15)) % np.uint64(SYMBOLS)
    powers = np.full(codes.shape[1], _BASE, np.uint64)
    powers[:1] = 1
    powers = np.multiply.accumulate(powers)
    return symbols, powers, ((symbols + np.uint64(1)) * powers).sum(axis=1, dtype=np.uint64)


def neighbour_keys(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the reduced neighbours of words of one length, each once per word.

    These are the reduced word itself, those with one symbol less, and those with one
    symbol replaced by a higher one.  The longer word, or the one with the lower
    symbol, finds the other, so the remaining neighbours need no rows.
    """
    symbols, powers, keys = reduce_words(codes)
    terms = (symbols + np.uint64(1)) * powers
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    shorter = upto - terms + (keys[:, None] - upto) * np.uint64(_BASE_INVERSE)
    rows, found = [np.arange(len(codes)), np.repeat(np.arange(len(codes)), codes.shape[1])], [keys, shorter.ravel()]
    for step in range(1, SYMBOLS):
        row, place = np.nonzero(symbols + np.uint64(step) < SYMBOLS)
        rows.append(row)
        found.append(keys[row] + powers[place] * np.uint64(step))
    row, key = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (key[1:] != key[:-1])]
    return row[new], key[new]


def _keyed(words: DataFrame, neighbours: bool) -> DataFrame:
    """Names of words with the ``key`` of their reduced form, or with one row for each reduced neighbour.

    ``turn`` orders words so that the earlier of two near words has the later one
    among its neighbours: longer words first, then those with lower symbols.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, codes in _same_length(batch.column("word").to_pylist()):
                symbols, _, own = reduce_words(codes)
                turn = symbols.sum(axis=1).astype(np.int64) - (codes.shape[1] << 32)
                row, key = neighbour_keys(codes) if neighbours else (np.arange(len(own)), own)
                part = batch.select(["name", "n"]).take(pa.array(places[row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(turn[row]), part["name"], part["n"]], ["key", "turn", "word", "n"])

    return words.select("word", "name", "n").mapInArrow(run, "key long, turn long, word string, n long")


def _candidates(words: DataFrame) -> DataFrame:
    """Pairs ``(word, n, near, near_n)`` of names of words that look near in symbols; truly near ones come once."""
    generated = _keyed(words, neighbours=True)
    vocabulary = _keyed(words, neighbours=False).select(
        "key", F.col("turn").alias("near_turn"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The vocabulary is a small part of the generated rows, so each task can hold its share in a hash table.
    return (generated.join(vocabulary.hint("shuffle_hash"), "key")
            .where(F.struct("turn", "word") < F.struct("near_turn", "near"))
            .select("word", "n", "near", "near_n"))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or short == long:
        return False
    low, high = 0, len(short)
    while low < high:  # the length of the common prefix
        middle = (low + high + 1) // 2
        low, high = (middle, high) if short[low:middle] == long[low:middle] else (low, middle - 1)
    return short[low + (len(short) == len(long)):] == long[low + 1:]


def _truly_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(map(one_edit_apart, batch["word"].to_pylist(), batch["near"].to_pylist()), pa.bool_()))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``(word, n, near, near_n)`` of words that differ by exactly one edit, each pair once.

    ``words`` holds distinct non-empty words and their counts ``n``.
    """
    length = F.char_length("word")
    short = _candidates(words.where(length <= LONG).withColumn("name", F.col("word"))).where(F.levenshtein("word", "near", 1) == 1)
    long = words.where(length >= LONG).withColumn("name", F.sha2("word", 256))
    named = long.select(F.col("name"), F.col("word").alias("text"))
    pairs = _candidates(long)
    for column in ("word", "near"):
        pairs = pairs.withColumnRenamed(column, "name").join(named, "name").drop("name").withColumnRenamed("text", column)
    both_short = (length <= LONG) & (F.char_length("near") <= LONG)
    # The built-in distance takes quadratic time, which only short words can bear.
    return short.unionByName(pairs.where(~both_short).select("word", "n", "near", "near_n").mapInArrow(
        _truly_near, "word string, n long, near string, near_n long"))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of every word, and the last one that forms of forms lead to.

    ``words`` holds distinct non-empty words and their counts ``n``.  The form is the
    near word with the largest count (of equal ones the first in code-point order),
    if that is at least ``ratio`` times the word's own.  Returns one row per word:
    ``word``, ``form`` (NULL if there is none), ``root`` (the word itself without a
    form), ``n``, ``n_near`` (number of near words) and ``form_n``.
    """
    if ratio < 2:
        raise ValueError("a ratio below 2 could lead forms in a circle")
    words = stage_table(words.select("word", "n"), "spelling")
    pairs = stage_table(near_words(words), "spelling")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))
    degrees = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"))
    best = both.where(F.col("near_n") >= ratio * F.col("n")).groupBy("word").agg(
        F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    forms = stage_table(best.select("word", "best.form", (-F.col("best.order")).alias("form_n")), "spelling")
    # Counts grow by ``ratio`` with each form, which bounds the longest chain; each step doubles what is followed.
    most = forms.agg(F.max("form_n")).first()[0] or 1
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)))) + 1 if most > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage_table(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            "spelling")
    return (words.join(degrees, "word", "left").join(forms, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
