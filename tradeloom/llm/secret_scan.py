"""Scanning for leaked credentials, with a random forest to filter out false positives.

A broad regex finds candidates. The forest classifies each by its length, character class transitions, dictionary
word coverage, path words and context words. It is trained with Spark ML on a bounded sample of labelled
findings. Scanning uses only built-in expressions and requires no shuffle.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    from_json,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tradeloom.llm.spans import let, find_matches
from tradeloom.workspace import checkpoint

# Whitespace and opening quote after an assignment operator. Part of the match, since lookbehinds must be bounded.
_PADDING = r"[\x20\t]*+[\"']?"
_ASSIGNED_VALUE = rf"(?<=[=:]){_PADDING}(?!//)[^\s\"',;]{{8,}}+"
_ASSIGNED_NAME = r"[A-Za-z]*+[_-][A-Za-z_-]*+[\"']?[\x20\t]*+[=:]"
_LONG_RUN = r"[A-Za-z0-9+/_-]{20,}+={0,2}"
# An assigned value of at least eight characters, or a long hex or base64 string that is not an assignment target.
CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9+/_-])(?:{_ASSIGNED_VALUE}|(?!{_ASSIGNED_NAME}){_LONG_RUN})"
)

_MIN_WORD, _MAX_WORD = 4, 12
# Patterns counted relative to candidate length: class transitions, repeated characters, then character classes.
_TRANSITIONS = (
    "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])",
    r"(.)(?=\1)",
    "[0-9]",
    "[A-Z]",
    "[0-9A-Fa-f]",
    "[^A-Za-z0-9]",
)
_WORDS_BEFORE, _WORDS_AFTER = 3, 2
_TREE_NODES_SCHEMA = (
    "array<struct<feature:int,threshold:double,left:int,right:int,vote:double>>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Training uses at most ``max_findings`` labelled findings, sampled by hash.

    The sample's most frequent ``n_context_words`` context words and ``n_path_words`` path words are used as
    features.
    """

    n_trees: int = 32
    max_depth: int = 10
    max_findings: int = 5_000
    n_context_words: int = 64
    n_path_words: int = 32
    seed: int = 1


@dataclass(frozen=True)
class SecretModel:
    """Feature vocabularies and fitted trees. Each tree is a list of nodes in which leaves point to themselves."""

    dictionary: Sequence[str]
    context_words: Sequence[str]
    path_words: Sequence[str]
    trees: Sequence[Sequence[dict]] = ()
    depth: int = 0


def build_dictionary(docs: DataFrame, size: int = 5_000) -> list[str]:
    """Return the top ``size`` lowercase words of 4 to 12 letters by document frequency, breaking ties alphabetically."""
    words = regexp_extract_all(
        "text", lit(rf"(?<![A-Za-z])[a-z]{{{_MIN_WORD},{_MAX_WORD}}}+(?![A-Za-z])"), 0
    )
    return _most_frequent_words(docs, words, size)


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return a row per candidate with ``doc_id``, ``path``, ``value``, ``start``, ``end``, ``before`` and ``after``.

    Offsets are in code points and ``end`` is exclusive. Add an ``is_secret`` label to use the rows as training data.
    Assignment padding is appended to ``before`` on top of the context window, so the assigned name stays in context.
    """
    matches = docs.select(
        "doc_id",
        col(path_col).alias("path"),
        inline(find_matches(col("text"), CANDIDATE_PATTERN)),
    )
    padding = regexp_extract("value", f"^{_PADDING}", 0)
    return matches.drop("byte_start", "byte_end").withColumns(
        {
            "value": substr("value", F.length(padding) + 1),
            "start": col("start") + F.length(padding),
            "before": concat("before", padding),
        }
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> SecretModel:
    """Train the random forest on findings with ``path``, ``value``, ``before``, ``after`` and ``is_secret`` columns.

    Findings without a value or label are ignored. If none remain, the model has no trees and flags every candidate.
    """
    labelled = findings.select(
        "path",
        "value",
        "before",
        "after",
        col("is_secret").cast("double").alias("label"),
    )
    labelled = labelled.where(
        (F.length("value") > 0) & col("label").isNotNull()
    ).withColumn("draw", xxhash64("*"))
    n_labelled = labelled.count()
    words = sorted(
        {word for word in map(str.lower, dictionary) if re.fullmatch("[a-z]+", word)}
    )
    if not n_labelled:
        return SecretModel(words, (), ())
    # Prefilter by hash to slightly more rows than needed, to keep the sort small.
    sample_fraction = min(1.0, (1.1 * settings.max_findings + 100) / n_labelled)
    prefiltered = labelled.where(col("draw") <= (2 * sample_fraction - 1) * 2.0**63)
    sample = checkpoint(prefiltered.orderBy("draw").limit(settings.max_findings))

    context_words = _most_frequent_words(
        sample, _context_words(), settings.n_context_words
    )
    model = SecretModel(
        words,
        context_words,
        _most_frequent_words(sample, _split_words("path"), settings.n_path_words),
    )
    examples = checkpoint(
        sample.select(
            array_to_vector(_build_features(model)).alias("features"), "label"
        )
    )
    estimator = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy="onethird",
        seed=settings.seed,
    )
    trees = [
        _parse_tree_nodes(tree.toDebugString) for tree in estimator.fit(examples).trees
    ]
    return replace(model, trees=trees, depth=settings.max_depth)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Classify every candidate secret in the full text of each document.

    Returns a row per candidate: ``doc_id``, ``start``, ``end``, a four-character ``preview``, the value's
    ``sha256``, ``score`` (the fraction of trees predicting a secret) and ``is_secret`` (``score >= min_score``).
    Null or empty text yields no rows, duplicate rows yield duplicate results, and a null path has no path words.
    """
    score = (
        let(_build_features(model), lambda features: _mean_tree_vote(features, model))
        if model.trees
        else lit(1.0)
    )
    scored = find_candidates(docs, path_col).select(
        "doc_id",
        "start",
        "end",
        substring("value", 1, 4).alias("preview"),
        sha2("value", 256).alias("sha256"),
        score.alias("score"),
    )
    return scored.withColumn("is_secret", col("score") >= min_score)


def _most_frequent_words(df: DataFrame, words: Column, size: int) -> list[str]:
    counts = (
        df.select(explode(array_distinct(words)).alias("word")).groupBy("word").count()
    )
    return [
        row.word
        for row in checkpoint(
            counts.orderBy(desc("count"), "word").limit(size)
        ).collect()
    ]


def _split_words(column: str) -> Column:
    """Split a column into lowercase words, including at camelCase and snake_case boundaries."""
    words = regexp_extract_all(
        coalesce(column, lit("")), lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0
    )
    return transform(words, lambda word: lower(word))


def _context_words() -> Column:
    preceding_words = reverse(_split_words("before"))
    return concat(
        F.slice(preceding_words, 1, _WORDS_BEFORE),
        F.slice(_split_words("after"), 1, _WORDS_AFTER),
    )


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` covered by dictionary words, using one bitmask per run of letters."""
    quoted_words = ", ".join(f"'{word}'" for word in dictionary) or "''"
    return expr(f"""
        aggregate(regexp_extract_all(lower(value), '[a-z]{{{_MIN_WORD},62}}', 0), 0, (total, run) -> total + bit_count(
            aggregate(sequence({_MIN_WORD}, least({_MAX_WORD}, length(run))), 0L, (marks, width) ->
                aggregate(sequence(0, length(run) - width), marks, (marked, start) ->
                    IF(substr(run, start + 1, width) IN ({quoted_words}),
                       marked | shiftleft(shiftleft(1L, width) - 1, start),
                       marked)))))
        """)


def _build_features(model: SecretModel) -> Column:
    def multi_hot_encode(vocabulary: Sequence[str], words: Column) -> Column:
        vocab_array = from_json(lit(json.dumps(list(vocabulary))), "array<string>")
        return let(
            words,
            lambda row_words: transform(
                vocab_array, lambda word: array_contains(row_words, word).cast("double")
            ),
        )

    length = F.length("value")
    before = coalesce("before", lit(""))
    scalar_features = [
        length,
        *(regexp_count("value", lit(pattern)) / length for pattern in _TRANSITIONS),
        _count_dictionary_chars(model.dictionary) / length,
        before.rlike(rf"[=:]{_PADDING}\z"),
        before.rlike(r"[\"']\z"),
    ]
    return concat(
        array(*(feature.cast("double") for feature in scalar_features)),
        multi_hot_encode(model.context_words, _context_words()),
        multi_hot_encode(model.path_words, _split_words("path")),
    )


def _parse_tree_nodes(debug_string: str) -> list[dict]:
    """Parse a fitted tree's ``toDebugString`` output, which lists nodes in preorder."""
    nodes, pending_splits = [], []
    for match in re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)|Else", debug_string
    ):
        feature, threshold, vote = match.groups()
        if feature:
            nodes.append(
                {
                    "feature": int(feature),
                    "threshold": float(threshold),
                    "left": len(nodes) + 1,
                }
            )
            pending_splits.append(nodes[-1])
        elif vote:
            nodes.append(
                {
                    "feature": 0,
                    "threshold": 0,
                    "left": len(nodes),
                    "right": len(nodes),
                    "vote": float(vote),
                }
            )
        else:
            pending_splits.pop()["right"] = len(nodes)
    return nodes


def _mean_tree_vote(features: Column, model: SecretModel) -> Column:
    def predict(tree: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            goes_left = features[node["feature"]] <= node["threshold"]
            return tree[when(goes_left, node["left"]).otherwise(node["right"])]

        return aggregate(array_repeat(lit(0), model.depth), tree[0], descend)["vote"]

    trees = from_json(lit(json.dumps(model.trees)), f"array<{_TREE_NODES_SCHEMA}>")
    return aggregate(trees, lit(0.0), lambda acc, tree: acc + predict(tree)) / len(
        model.trees
    )
