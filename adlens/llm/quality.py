"""Text quality by a sparse ensemble of readable rules.

A small random forest over text statistics proposes rules: each path from a
root to a node is a conjunction such as ``upper_share > 0.4 AND n_words > 20``.
A logistic regression with an L1 penalty gives most rules weight zero.  The
rest become one Spark column expression, which scores every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import id_and_text, labelled_sample, text_slices
from adlens.session import stage_table

STATISTICS = ("log_bytes", "log_words", "word_bytes", "distinct_share", "upper_share", "digit_share",
              "point_share", "symbol_share", "line_words", "repeated_lines", "endings_share")
# Labelled documents used for fitting, at most.
MAX_LABELLED = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002

_UPPER, _LOWER, _DIGITS = (np.frombuffer(s, np.uint8) for s in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"))
_POINTS = np.frombuffer(b".,;:!?'\"()-", np.uint8)
_SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def statistics(text: bytes) -> tuple[float, ...]:
    """The STATISTICS of one text; shares of an empty text are 0."""
    size = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower = counts[_UPPER].sum(), counts[_LOWER].sum()
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return (float(np.log1p(len(text))), float(np.log1p(len(words))), (size - counts[32]) / n, len(set(words)) / n,
            upper / max(1, upper + lower), counts[_DIGITS].sum() / size, counts[_POINTS].sum() / size,
            counts[_SYMBOLS].sum() / size, n / len(lines), 1 - len(set(lines)) / len(lines), len({w[-2:] for w in words}) / n)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, the columns in ``keep`` and the STATISTICS of its whole text."""
    source = id_and_text(docs.withColumn("_head", F.struct(id_col, *keep)), "_head", text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for heads, texts in text_slices(batches):
            columns = np.array([statistics(t) for t in texts]).T
            yield pa.RecordBatch.from_arrays([heads, *map(pa.array, columns)], ["_head", *STATISTICS])

    schema = ", ".join([f"_head {source.schema['_head'].dataType.simpleString()}",
                        *(f"{s} double" for s in STATISTICS)])
    return source.mapInArrow(run, schema).select("_head.*", *STATISTICS)


def tree_rules(description: str, features: tuple[str, ...]) -> list[tuple[tuple[str, str, float], ...]]:
    """All conjunctions on the paths of a printed tree ensemble, without repeats.

    A line holds the test of one branch, and its indentation the depth.
    """
    rules: dict[tuple[tuple[str, str, float], ...], None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        while path and path[-1][0] >= depth:
            path.pop()
        if test := re.search(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path.append((depth, (features[int(test[1])], test[2], float(test[3]))))
            rules[tuple(t for _, t in path)] = None
    return list(rules)


def _holds(rule: tuple[tuple[str, str, float], ...]) -> Column:
    tests = [F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in rule]
    return reduce(Column.__and__, tests).cast("double")


class RuleEnsemble:
    """Weighted rules over text statistics; ``score`` is a column expression."""

    def __init__(self, rules, weights, intercept: float):
        self.rules = [(r, float(w)) for r, w in zip(rules, weights, strict=True) if w]
        self.intercept = float(intercept)

    def score(self) -> Column:
        total = reduce(Column.__add__, (_holds(r) * w for r, w in self.rules), F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_rules(sample: DataFrame, seed: int = 17) -> RuleEnsemble:
    """Fit on rows with the STATISTICS and a ``label`` of 0.0 or 1.0.

    With labels of one kind only, or none, the ensemble has no rules and
    scores every text as that kind, or 0.5.  If the statistics do not tell the labels
    apart, every text gets the share of label 1.
    """
    seen = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble([], [], {0.0: -3.0, 1.0: 3.0}[next(iter(seen))] if seen else 0.0)
    points = sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="all",
                                    subsamplingRate=0.7).fit(points)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleEnsemble([], [], float(np.log(seen[1.0] / seen[0.0])))
    fired = sample.select("label", array_to_vector(F.array(*map(_holds, rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(fired)
    return RuleEnsemble(rules, lasso.coefficients, lasso.intercept)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, label_col: str = "quality",
                   max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: its id, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    Labels are learned from at most ``max_labelled`` rows that satisfy
    ``learn_from``.  A NULL text counts as empty and is scored like one.
    """
    sample = labelled_sample(docs, labels, label_col, learn_from, max_labelled, id_col, text_col)
    ensemble = fit_rules(stage_table(text_statistics(sample, id_col, keep=("label",)), "quality"))
    return (text_statistics(docs, id_col, text_col).select(id_col, ensemble.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
