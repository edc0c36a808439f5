"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams. A document is split into short segments, each
assumed to be monolingual. Expectation-maximisation (EM) estimates the language proportions, and a language is
selected only if it improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic
detection and language identification of multilingual documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    create_map,
    inline,
    lit,
    struct,
    when,
)

from tradeloom.llm.texts import (
    Ragged,
    between,
    byte_ngrams,
    fold_case,
    iter_text_chunks,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_SEGMENT_BYTES = 32
_EM_STEPS = 12
# Smoothing weight of the average distribution across languages, so an unseen n-gram can't rule a language out.
_BACKGROUND_SHARE = 0.02
# Cap on the log-likelihood ratio that one segment, such as a name or a quotation, can contribute against a language.
_MAX_SEGMENT_EVIDENCE = 10.0
_RESULT_SCHEMA = "struct<lang_pred:string,score:double,proportions:map<string,double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels, their log-likelihoods per n-gram bucket, and a mask of the buckets seen in training."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    is_seen: np.ndarray


def train_language_profiles(
    docs: DataFrame, max_languages: int = 200
) -> LanguageProfiles:
    """Train n-gram profiles on the rows with a non-null ``text`` and ``lang``. Rows are not deduplicated.

    Each profile takes 512 KiB regardless of corpus size. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").isNotNull())
    languages = tuple(
        sorted(
            row.lang
            for row in labelled.select("lang").distinct().take(max_languages + 1)
        )
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    n_cells = len(languages) << _BUCKET_BITS

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            for rows, text in iter_text_chunks(batch["text"]):
                ngrams = _letter_ngrams(text)
                language_offsets = np.repeat(
                    batch["language"][rows].to_numpy() << _BUCKET_BITS, ngrams.lengths
                )
                for buckets in _hash_to_buckets(ngrams):
                    np.add.at(counts, language_offsets + buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    lang_index = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    )
    partial_counts = labelled.select("text", lang_index.alias("language")).mapInArrow(
        count_ngrams, "cell long, count long"
    )
    cells, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell").sum("count").toArrow().columns
    )
    frequencies = (
        np.bincount(cells, totals, n_cells)
        .reshape(len(languages), 1 << _BUCKET_BITS)
        .astype(float)
    )
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 0.5**_BUCKET_BITS) / (len(languages) + 1)
    likelihoods = (1 - _BACKGROUND_SHARE) * frequencies + _BACKGROUND_SHARE * background
    return LanguageProfiles(
        languages, np.log(likelihoods).astype(np.float32), frequencies.any(axis=0)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 8.0
) -> DataFrame:
    """Add language predictions based only on each row's full text, without a shuffle.

    ``proportions`` maps each selected language to its fraction of the text, and ``lang_pred`` is the dominant one,
    with ties broken by name. ``score`` is the product of its proportion, its probability against the unselected
    languages and the fraction of the text's n-grams seen in training, so an unknown script scores low. Each extra
    language must improve the log-likelihood by more than ``penalty`` plus half the log of the segment count.

    No rows are dropped. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    ``profiles`` has no languages.
    """
    undetermined = struct(lit(UNDETERMINED), lit(0.0), create_map()).cast(
        _RESULT_SCHEMA
    )

    @arrow_udf(_RESULT_SCHEMA)
    def infer(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(text, profiles, penalty)
                for _, text in iter_text_chunks(texts)
            ]
        )

    result = undetermined
    if profiles.languages:
        result = when(col("text").rlike(r"\p{L}"), infer("text")).otherwise(
            undetermined
        )
    return docs.drop("lang_pred", "score", "proportions").select(
        "*", inline(array(result))
    )


def _letter_ngrams(text: Ragged) -> Ragged:
    """Extract highest-order byte n-grams after lower-casing and collapsing runs of ASCII non-letters to one space."""
    lowercased = fold_case(text.values)
    is_letter = between(lowercased, "a", "z") | (lowercased >= 0x80)
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[text.offsets] = False
    words = text.like(np.where(is_letter, lowercased, np.uint8(0x20))).where(
        is_letter | follows_letter[:-1]
    )
    return byte_ngrams(words, max(_NGRAM_ORDERS), 0x20)


def _hash_to_buckets(ngrams: Ragged) -> list[np.ndarray]:
    """Map the n-grams of each order to buckets using Fibonacci (golden ratio) hashing."""
    packed = ngrams.values.astype(np.uint32)
    hashes = (
        (packed & np.uint32(256**order - 1)) * np.uint32(0x9E3779B1)
        for order in _NGRAM_ORDERS
    )
    return [
        (order_hashes >> (32 - _BUCKET_BITS)).astype(np.intp) for order_hashes in hashes
    ]


def _segment_likelihoods(
    ngrams: Ragged, buckets: list[np.ndarray], profiles: LanguageProfiles
) -> Ragged:
    """Compute each segment's likelihood under every language, relative to its most likely language."""
    n_segments = np.maximum(ngrams.lengths // _SEGMENT_BYTES, 1)
    segments = Ragged.of_lengths(np.arange(n_segments.sum()), n_segments)
    starts = (
        ngrams.offsets[segments.owners]
        + (segments.values - segments.offsets[segments.owners]) * _SEGMENT_BYTES
    )
    sums = [
        np.add.reduceat(sum(map(profile.take, buckets)), starts)
        for profile in profiles.log_likelihoods
    ]
    # All n-gram orders cover the same bytes, so average them to avoid overcounting.
    evidence = np.stack(sums, axis=1).astype(float) / len(_NGRAM_ORDERS)
    return segments.like(
        np.exp(
            np.maximum(
                evidence - evidence.max(axis=1, keepdims=True), -_MAX_SEGMENT_EVIDENCE
            )
        )
    )


def _fit_mixture(
    segments: Ragged, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages enabled in ``language_mask`` and return each text's proportions and log-likelihood."""
    proportions = language_mask / language_mask.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        joint = segments.values * np.repeat(proportions, segments.lengths, axis=0)
        likelihoods = np.einsum("sl->s", joint)
        proportions = (
            segments.sums(joint / likelihoods[:, None]) / segments.lengths[:, None]
        )
    return proportions, segments.sums(np.log(likelihoods))


def _select_languages(segments: Ragged, penalty: float) -> np.ndarray:
    """Greedily add languages by descending unrestricted proportion while the log-likelihood gain exceeds the penalty."""
    n_languages = segments.values.shape[1]
    unrestricted, _ = _fit_mixture(segments, np.ones((len(segments), n_languages)))
    ranks = np.argsort(np.argsort(-unrestricted, axis=1, kind="stable"), axis=1)
    proportions = (ranks == 0).astype(float)
    best_loglik = segments.sums(np.log(segments.values))[ranks == 0]
    active = np.ones(len(segments), bool)
    for size in range(2, n_languages + 1):
        rows = np.flatnonzero(active)
        if not len(rows):
            break
        active_segments = Ragged.of_lengths(
            segments.values[np.repeat(active, segments.lengths)], segments.lengths[rows]
        )
        mixture, loglik = _fit_mixture(active_segments, ranks[rows] < size)
        accept = (
            loglik - best_loglik[rows] > penalty + np.log(active_segments.lengths) / 2
        )
        proportions[rows[accept]], best_loglik[rows[accept]], active[rows] = (
            mixture[accept],
            loglik[accept],
            accept,
        )
    return proportions


def _predict_languages(
    text: Ragged, profiles: LanguageProfiles, penalty: float
) -> pa.StructArray:
    ngrams = _letter_ngrams(text)
    buckets = _hash_to_buckets(ngrams)
    segments = _segment_likelihoods(ngrams, buckets, profiles)
    languages = pa.array(profiles.languages)
    seen_ratio = (
        ngrams.sums(sum(map(profiles.is_seen.take, buckets), np.uint8(0)))
        / ngrams.lengths
        / len(_NGRAM_ORDERS)
    )
    proportions = _select_languages(segments, penalty)
    selected = proportions > 0
    top_lang = proportions.argmax(axis=1)
    lang_loglik = segments.sums(np.log(segments.values))
    other_odds = (
        np.exp(
            np.minimum(
                lang_loglik - lang_loglik[np.arange(len(top_lang)), top_lang, None], 0
            )
        )
        * ~selected
    )
    score = np.minimum(
        seen_ratio * proportions.max(axis=1) / (1 + other_odds.sum(axis=1)), 1
    )
    offsets = np.concatenate([[0], np.cumsum(selected.sum(axis=1))])
    lang_map = pa.MapArray.from_arrays(
        offsets, languages.take(np.nonzero(selected)[1]), proportions[selected]
    )
    return pa.StructArray.from_arrays(
        [languages.take(top_lang), score, lang_map],
        ["lang_pred", "score", "proportions"],
    )
