"""Find credentials in texts, with a random forest that removes false positives.

Candidates are long strings of letters, digits and a few signs that hold a
digit.  Most are hashes, ids or placeholders.  A random forest trained on
labelled findings tells them apart by length, changes between kinds of
characters, how much of the string common words cover, the path of the text, and
the neighbouring words.

Candidates and features are column expressions and the forest runs in Spark ML,
so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import stage_table

SHORTEST = 16
CANDIDATE = r"[A-Za-z0-9][A-Za-z0-9+/_.~-]{14,}[A-Za-z0-9]=*"
# The words before a candidate's own, and how many of their last letters count:
# each candidate of a word gets a copy.
NEIGHBOURS, NEARBY_LETTERS = 3, 200
# Labelled findings used for training, at most.
MAX_FINDINGS = 20_000

# Common words inside placeholders, file names and identifiers.
WORDS = ("example sample test dummy fake placeholder change your insert here secret token password user name key value "
         "data file index image version build release config default service client server module package python "
         "java http www com org html json the and for with this that from tion ing").split()
CREDENTIAL = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential)"
DIGEST = r"(?i)(commit|sha\d*|md5|checksum|digest|hash|uuid|guid|etag|revision|fingerprint|\bid\b)"
HARMLESS_PATH = r"(?i)(test|spec|example|sample|fixture|docs?/|mock|\.lock$|\.sum$|\.min\.)"
FEATURES = ("length", "letter_digit_changes", "case_changes", "digit_share", "distinct_share", "is_hex", "word_share",
            "harmless_path", "credential_before", "digest_before", "assigned")


def candidates(texts: DataFrame, id_col: str, text_col: str, path: Column) -> DataFrame:
    """One row per candidate: id, ``word_no`` from 1, ``secret``, ``before`` (nearby text) and ``path``.

    A word without white space can hold several, as in minified JSON.  The text
    before a later one starts with the match ahead of it, which may be its name.
    """
    words = texts.select(F.col(id_col), path.alias("_path"), F.split(text_col, r"\s+").alias("_words"))

    def read(word: Column, i: Column) -> Column:
        found = F.when(F.length(word) >= SHORTEST, F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)))
        return F.struct((i + 1).alias("word_no"), word.alias("word"), found.alias("matches"))

    def match(secret: Column, i: Column) -> Column:
        ahead = F.when(i > 0, F.get("_w.matches", i - 1)).otherwise("")
        return F.struct(secret.alias("secret"), F.concat(ahead, F.get("_between", i)).alias("own"))

    with_any = F.filter(F.transform("_words", read), lambda w: F.exists(w.matches, lambda m: m.rlike(r"\d")))
    first = F.greatest(F.lit(1), F.col("_w.word_no") - NEIGHBOURS)
    nearby = F.right(F.array_join(F.slice("_words", first, F.col("_w.word_no") - first), " "), F.lit(NEARBY_LETTERS))
    return (words.select(id_col, "_path", "_words", F.explode(with_any).alias("_w"))
            .select(id_col, "_path", "_w", nearby.alias("_nearby"), F.split("_w.word", CANDIDATE, -1).alias("_between"))
            .select(id_col, "_path", "_w.word_no", "_nearby", F.explode(F.transform("_w.matches", match)).alias("_c"))
            .where(F.col("_c.secret").rlike(r"\d"))
            .select(id_col, "word_no", "_c.secret", F.concat_ws(" ", "_nearby", "_c.own").alias("before"),
                    F.coalesce("_path", F.lit("")).alias("path")))


def with_features(found: DataFrame) -> DataFrame:
    """Add ``features``, a vector of FEATURES."""
    secret, before, n = F.col("secret"), F.col("before"), F.length("secret")

    def share(pattern: str) -> Column:
        return F.regexp_count(secret, F.lit(pattern)) / n

    uncovered = F.length(F.regexp_replace(F.lower(secret), "|".join(sorted(WORDS, key=len, reverse=True)), ""))
    values = (n, share(r"(?<=[A-Za-z])(?=\d)|(?<=\d)(?=[A-Za-z])"), share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
              share(r"\d"), F.size(F.array_distinct(F.split(secret, ""))) / n, secret.rlike("^[0-9a-fA-F-]+$"),
              1 - uncovered / n, F.col("path").rlike(HARMLESS_PATH), before.rlike(CREDENTIAL), before.rlike(DIGEST),
              before.rlike(r"[=:]\s*[\"']?\s*$"))
    return found.withColumn("features", array_to_vector(F.array(*(v.cast("double") for v in values))))


def train_filter(findings: DataFrame, seed: int = 11, text_col: str = "text", path_col: str = "path",
                 secret_col: str = "secret", label_col: str = "is_secret") -> RandomForestClassificationModel | float:
    """Train on labelled findings: a text around one finding, its path, the string, and whether it is a secret.

    At most MAX_FINDINGS rows are used, those with the smallest hash.  Rows
    without a label, or whose string is no candidate, are left out.  Findings of one
    kind only teach no forest: the result is then that kind's score, or 0.5 without findings.
    """
    chosen = (findings.where(F.col(label_col).isNotNull())
              .select(F.struct(F.col(secret_col).alias("s"), F.col(label_col).cast("double").alias("label")).alias("known"),
                      F.col(text_col).alias("text"), F.col(path_col).alias("path"))
              .orderBy(F.xxhash64("known", "text")).limit(MAX_FINDINGS))
    rows = candidates(chosen, "known", "text", F.col("path")).where(F.col("secret") == F.col("known.s"))
    points = stage_table(with_features(rows).select("features", F.col("known.label").alias("label")), "secret_scan")
    kinds = [r["label"] for r in points.select("label").distinct().collect()]
    if len(kinds) < 2:
        return kinds[0] if kinds else 0.5
    return RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed).fit(points)


def scan_secrets(docs: DataFrame, model: RandomForestClassificationModel | float, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str | None = None) -> DataFrame:
    """Every candidate in every text, with the forest's verdict.

    Returns the id, ``word_no`` (place of the word that holds it, from 1;
    candidates of one word share it), the ``secret`` itself, ``score`` (probability of a real credential) and
    ``is_secret``.  NULL and empty texts have no candidates, and a NULL path
    counts as empty.
    """
    path = F.lit("") if path_col is None else F.col(path_col).cast("string")
    found = candidates(docs, id_col, text_col, path)
    if isinstance(model, float):
        scored, score = found, F.lit(model)
    else:
        scored, score = model.transform(with_features(found)), vector_to_array("probability")[1]
    return scored.select(id_col, "word_no", "secret", score.alias("score"), (score >= 0.5).alias("is_secret"))
