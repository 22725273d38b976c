"""Detect credentials in documents and filter out false positives with a random forest.

Regular expressions extract candidate secrets. The forest classifies each one by its length, character
class transitions, dictionary word coverage, document path and surrounding words. Everything runs in
the JVM, and only the candidates are shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.sampling import bounded_sample

MIN_PROBABILITY = 0.5
SAMPLE_FINDINGS = 20_000
CONTEXT_CHARACTERS = 40

# Words that are common in identifiers and placeholders but not in random keys.
DICTIONARY = tuple(
    """access account action admin api application array auth base buffer build cache change check class client code
    config connection content context controller count create data default delete demo description document dummy
    element enter environment error event example factory fake field file filter format from function get group
    handler header here host image index info input insert instance item key length list load local manager message
    method model module name network none null number object option page password path placeholder private process
    project property provider public query read redacted release replace request required resource response result
    sample secret server service session set setting size source state status store stream string system table test
    text the this time token type update user util value variable version view with write your""".split()
)

# Keyword patterns matched against a candidate's surrounding text and document path.
_CREDENTIAL_WORDS = "secret|token|passw|pwd|key|auth|bearer|credential"
_IDENTIFIER_WORDS = r"sha\d|md5|hash|checksum|digest|commit|revision|uuid|etag|integrity|(?<![a-z])id\b|version"
_EXAMPLE_WORDS = "example|sample|dummy|fake|mock|placeholder|fixture|test|demo"
_PATH_HINTS = (
    _EXAMPLE_WORDS,
    r"docs?/|readme|\.(md|rst|txt)$",
    r"lock|\.sum$|vendor",
    r"\.env|conf|settings|secret|deploy",
)

# A candidate is a long token with both letters and digits, or a value assigned to a name like "password".
_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_LONG_TOKEN_PATTERN = rf"(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}{{20}})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z]){_TOKEN_CHAR_CLASS}++={{0,2}}"
_CREDENTIAL_NAME_PATTERN = "(?i:secret|token|password|passwd|pwd|key|credentials)"
_ASSIGNED_VALUE_PATTERN = rf"""(?<=["'=: ])(?<=[=:] ?["']?)(?<={_CREDENTIAL_NAME_PATTERN}["']? ?[=:] ?["']?)[^\s"'`,;]{{8,}}+"""
CANDIDATE_PATTERN = f"{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN}"


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and the dictionary used to build its features."""

    forest: RandomForestClassificationModel
    dictionary: tuple[str, ...]


def _build_features(dictionary: Sequence[str]) -> Column:
    """Build the feature vector from the columns ``candidate, before, after, path``."""
    candidate = F.col("candidate")
    length = F.length("candidate")
    before, after, path = (
        F.lower(F.coalesce(name, F.lit(""))) for name in ("before", "after", "path")
    )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    dictionary_pattern = "|".join(
        map(re.escape, sorted(map(str.lower, dictionary), key=len, reverse=True))
    )
    features = [
        length,
        match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"(.)(?=\1)"),
        *map(match_ratio, ("[0-9]", "[0-9a-fA-F]", "[^a-zA-Z0-9]")),
        1
        - F.length(F.regexp_replace(F.lower(candidate), dictionary_pattern, ""))
        / length,
        *(path.rlike(hint) for hint in _PATH_HINTS),
        before.rlike(rf"({_CREDENTIAL_WORDS})\w*\W*$"),
        before.rlike(rf"({_IDENTIFIER_WORDS})\w*\W*$"),
        before.rlike(r"""[=:] ?["']?$"""),
        *(
            F.concat_ws(" ", before, after).rlike(keywords)
            for keywords in (_CREDENTIAL_WORDS, _EXAMPLE_WORDS)
        ),
    ]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets as ``doc_id, path, start, candidate, before, after``.

    ``start`` is a zero-based code point offset. ``before`` and ``after`` hold the surrounding context,
    truncated at adjacent candidates. Once labelled, these rows are the training data for :func:`fit_secret_model`.
    """
    pattern = F.lit(CANDIDATE_PATTERN)
    context_chars = F.lit(CONTEXT_CHARACTERS)
    texts = docs.select("doc_id", F.col(path_col).cast("string").alias("path"), "text")
    # Cheap prefilter: every candidate contains a digit or follows an assignment operator.
    split_texts = texts.filter(
        F.col("text").rlike("[0-9=:]") & F.col("text").rlike(CANDIDATE_PATTERN)
    ).select(
        "doc_id",
        "path",
        F.xxhash64("text").alias("content"),
        F.regexp_extract_all("text", pattern, 0).alias("candidate"),
        F.split("text", pattern).alias("gaps"),
    )
    gap_cols = {
        "gap": F.slice("gaps", 1, F.size("candidate")),
        "next_gap": F.slice("gaps", 2, F.size("candidate")),
    }
    exploded = split_texts.withColumns(gap_cols).select(
        "doc_id",
        "path",
        "content",
        F.posexplode(F.arrays_zip("gap", "candidate", "next_gap")).alias(
            "place", "piece"
        ),
    )
    candidates = exploded.select(
        "doc_id",
        "path",
        "content",
        "place",
        "piece.candidate",
        (F.length("piece.gap") + F.length("piece.candidate")).alias("advance"),
        F.right("piece.gap", context_chars).alias("before"),
        F.left("piece.next_gap", context_chars).alias("after"),
    )
    stop = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "content").orderBy("place")
    )
    start = (stop - F.length("candidate")).alias("start")
    return candidates.distinct().select(
        "doc_id", "path", start, "candidate", "before", "after"
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    sample_findings: int = SAMPLE_FINDINGS,
) -> SecretModel:
    """Train on reviewed findings with columns ``candidate, before, after, path`` and the label ``is_secret``.

    Uses at most ``sample_findings`` distinct rows, sampled by hash. Rows missing a candidate or label are
    ignored, and a null context or path is treated as empty. Raises ``ValueError`` unless both classes are present.
    """
    columns = ["candidate", "before", "after", "path"]
    labelled = findings.select(
        *columns, F.col("is_secret").cast("boolean").cast("double").alias("label")
    )
    labelled = labelled.filter(
        (F.col("candidate") != "") & F.col("label").isNotNull()
    ).distinct()
    sample = bounded_sample(labelled, sample_findings, *labelled.columns)
    training_data = sample.select(
        _build_features(dictionary).alias("features"), "label"
    ).persist()
    try:
        if training_data.agg(F.max("label") - F.min("label")).first()[0] != 1:
            raise ValueError(
                "the findings must include both real secrets and false alarms"
            )
        return SecretModel(
            RandomForestClassifier(numTrees=40, maxDepth=8, seed=0).fit(training_data),
            tuple(dictionary),
        )
    finally:
        training_data.unpersist()


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Scan the full texts for secrets and return ``doc_id, path, start, stop, fingerprint, probability``.

    Spans are zero-based, half-open ranges of code points. The secret itself is not returned; its
    SHA-256 ``fingerprint`` can be used to trace a leak across the corpus.

    Null and empty texts produce no findings. Null ids and paths are preserved. ``min_probability`` is
    inclusive. Duplicate rows are reported once. Empty input returns an empty DataFrame.
    """
    predictions = model.forest.transform(
        find_candidates(docs, path_col).withColumn(
            "features", _build_features(model.dictionary)
        )
    )
    return predictions.select(
        "doc_id",
        "path",
        "start",
        (F.col("start") + F.length("candidate")).alias("stop"),
        F.sha2("candidate", 256).alias("fingerprint"),
        vector_to_array("probability")[1].alias("probability"),
    ).filter(F.col("probability") >= min_probability)
