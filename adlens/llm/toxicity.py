"""Toxicity by a weighted finite-state grammar over clauses.

Each word is read as a symbol: an insult, a threat, a target ("you"), a
negation ("not"), a verb of reported speech ("said") or a plain word.  Small
transducers for negation, reported speech and targets are composed into one,
which turns every insult and threat of a clause into a match: denied, quoted,
aimed at somebody, or plain.  A word by itself is not scored; its match is.

The insults of other languages and circles are learned from labelled texts,
and so are the weights of the words and of the kinds of match.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import id_and_text, labelled_sample, logistic, text_slices
from adlens.session import stage_table

# Words of the grammar.
INSULTS = frozenset("idiot moron stupid loser scum trash clown worthless pathetic disgusting imbecile dumb "
                    "vermin filth cretin".split())
THREATS = frozenset("kill hurt murder destroy strangle stab shoot burn crush punish".split())
# Targets, negations and verbs of reported speech in English, French, German and Spanish.
TARGETS = frozenset("you your yours yourself u he she they him her them his their these those "
                    "tu toi te ton vous votre il elle ils elles lui eux "
                    "du dich dir dein deine ihr euch euer sie er ihn ihm ihnen "
                    "tú ti usted ustedes vosotros él ella ellos ellas".split())
NEGATIONS = frozenset("not no never neither nor isn't aren't wasn't don't doesn't didn't won't without "
                      "pas jamais aucun aucune ni sans non n'est n'es n'a "
                      "nicht kein keine keinen keiner nie niemals weder ohne "
                      "nunca jamás ningún ninguna tampoco sin".split())
REPORTS = frozenset("said says wrote called claimed reported quoted told shouted allegedly "
                    "dit disait écrit affirme affirmé déclaré prétend appelé crié "
                    "sagte sagt schrieb behauptet behauptete nannte rief angeblich "
                    "dijo dice escribió llamó afirmó gritó dijeron supuestamente".split())

HARMS = ("insult", "threat")
MATCHES = ("insult", "threat", "insult_aimed", "threat_aimed", "denied", "quoted")
FEATURES = tuple(f"{m}_{kind}" for m in MATCHES for kind in ("total", "rate"))
# Labelled documents used for learning, at most; they also bound the words learned.
MAX_LABELLED = 20_000
MIN_TEXTS, MIN_LOG_ODDS, MIN_DEVIATIONS = 3, 1.8, 3.5
STEMS = (5, 6, 7)
GIVEN_WEIGHT = 3.0

_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.;:!?\n]")

Steps = dict[tuple[int, str], tuple[int, str]]


def _negation() -> Steps:
    """A harm within three words of a negation is denied."""
    steps = {(s, "word"): (max(0, s - 1), "word") for s in range(4)} | {(s, "negation"): (3, "word") for s in range(4)}
    return steps | {(s, h): (s - 1, "denied") for s in range(1, 4) for h in HARMS}


def _reported() -> Steps:
    """Any harm after a verb of reported speech is quoted."""
    return {(0, "report"): (1, "word"), (1, "report"): (1, "word")} | {(1, h): (1, "quoted") for h in HARMS}


def _aimed() -> Steps:
    """A harm after a target, or the next target after a harm, is aimed."""
    return ({(0, h): (1 + k, h) for k, h in enumerate(HARMS)} | {(3, h): (3, f"{h}_aimed") for h in HARMS}
            | {(s, "target"): (3, out) for s, out in enumerate(("word", "insult_aimed", "threat_aimed", "word"))})


def compose(first: Steps, second: Steps, symbols: set[str]) -> Steps:
    """Feed the output of one transducer to the next; a missing step copies its symbol."""
    table, numbers, queue = {}, {(0, 0): 0}, [(0, 0)]
    while queue:
        a, b = state = queue.pop()
        for symbol in symbols:
            a2, middle = first.get((a, symbol), (a, symbol))
            b2, out = second.get((b, middle), (b, middle))
            if (a2, b2) not in numbers:
                numbers[a2, b2] = len(numbers)
                queue.append((a2, b2))
            table[numbers[state], symbol] = numbers[a2, b2], out
    return table


SYMBOLS = {"word", "negation", "report", "target", *HARMS}
GRAMMAR = compose(compose(_negation(), _reported(), SYMBOLS), _aimed(), SYMBOLS)


def word_reader(learned: dict[str, float]):
    """A function from a word to its symbol and weight; None for a word without meaning here.

    ``learned`` holds whole words, and beginnings marked by a trailing ``*``.
    """

    @lru_cache(maxsize=1 << 18)
    def read(word: str) -> tuple[str, float] | None:
        if word in THREATS:
            return "threat", learned.get(word, GIVEN_WEIGHT)
        if word in TARGETS:
            return "target", 0.0
        if word in NEGATIONS:
            return "negation", 0.0
        if word in REPORTS:
            return "report", 0.0
        if len(word) == 1 and word in ".;:!?\n":
            return "end", 0.0
        weight = max([learned.get(word, 0.0), *(learned.get(word[:n] + "*", 0.0) for n in STEMS)])
        if word in INSULTS:
            weight = weight or GIVEN_WEIGHT
        return ("insult", weight) if weight else None

    return read


def clause_matches(text: str, read) -> tuple[Counter, int]:
    """Weight of each kind of match over all clauses of a text, and its number of words."""
    tokens = _TOKEN.findall(text.lower())
    symbols = list(map(read, tokens))
    found: Counter = Counter()
    if any(s is not None and s[0] in HARMS for s in set(symbols)):
        state, weight = 0, 0.0
        for symbol in symbols:
            name, own = symbol or ("word", 0.0)
            if name == "end":
                state, weight = 0, 0.0
                continue
            weight = own or weight
            state, out = GRAMMAR[state, name]
            if out != "word" and out in MATCHES:
                found[out] += weight
    return found, len(tokens)


def _lexicon(sample: DataFrame, id_col: str) -> dict[str, float]:
    """Words and beginnings that mark toxic texts, with their log odds."""
    source = id_and_text(sample.withColumn("_label", F.col("label")), "_label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in text_slices(batches):
            counts: Counter = Counter()
            for label, text in zip(labels.to_pylist(), texts, strict=True):
                words = set(_TOKEN.findall(text.decode("utf-8", "replace").lower()))
                terms = {w for w in words if len(w) > 2} | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}
                counts.update((t, label) for t in [*terms, ""])
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in counts]), pa.array([n * lab for (_, lab), n in counts.items()], pa.float64()),
                 pa.array([n * (1 - lab) for (_, lab), n in counts.items()], pa.float64())], ["term", "toxic", "clean"])

    counts = stage_table(source.mapInArrow(run, "term string, toxic double, clean double")
                         .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                         .where((F.col("toxic") >= MIN_TEXTS) | (F.col("term") == "")), "toxicity")
    totals = counts.where("term = ''").first()
    if not totals or not totals["toxic"] or not totals["clean"]:
        return {}
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (totals["toxic"] + 1)) - F.log(clean / (totals["clean"] + 1))
    terms = (counts.where("term <> ''").withColumn("odds", odds)
             .where((F.col("odds") >= MIN_LOG_ODDS) & (F.col("odds") / F.sqrt(1 / toxic + 1 / clean) >= MIN_DEVIATIONS)))
    return {r["term"]: r["odds"] for r in terms.select("term", "odds").collect()}


def clause_features(docs: DataFrame, learned: dict[str, float], id_col: str = "doc_id", text_col: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, the columns in ``keep`` and the FEATURES of its clauses."""
    source = id_and_text(docs.withColumn("_head", F.struct(id_col, *keep)), "_head", text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = word_reader(learned)
        for heads, texts in text_slices(batches):
            rows = []
            for text in texts:
                found, n = clause_matches(text.decode("utf-8", "replace"), read)
                rows.append([x for m in MATCHES for x in (math.log1p(found[m]), math.log1p(100 * found[m] / max(n, 20)))])
            yield pa.RecordBatch.from_arrays([heads, *(pa.array(c, pa.float64()) for c in zip(*rows))],
                                             ["_head", *FEATURES])

    schema = ", ".join([f"_head {source.schema['_head'].dataType.simpleString()}", *(f"{f} double" for f in FEATURES)])
    return source.mapInArrow(run, schema).select("_head.*", *FEATURES)


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, label_col: str = "toxic",
                    max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every text: its id, the columns in ``keep``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from 0.5 on).

    Labels are learned from at most ``max_labelled`` rows that satisfy
    ``learn_from``.  A NULL text counts as empty.  Without labels of both kinds
    the given words decide alone: any clause that insults or threatens is toxic.
    """
    sample = labelled_sample(docs, labels, label_col, learn_from, max_labelled, id_col, text_col)
    learned = _lexicon(sample, id_col)
    if learned or sample.select("label").distinct().count() == 2:
        seen = stage_table(clause_features(sample, learned, id_col, keep=("label",)), "toxicity")
        fit = LogisticRegression(regParam=0.001).fit(
            seen.select("label", array_to_vector(F.array(*FEATURES)).alias("features")))
        score = logistic(fit.coefficients, fit.intercept, FEATURES)
    else:
        score = logistic([2.0, 0.0] * 4 + [0.0] * 4, -1.0, FEATURES)
    return (clause_features(docs, learned, id_col, text_col, keep).select(id_col, *keep, score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
