"""Score texts by code length under a context tree model, with a word unigram baseline.

Both models are tables that grow with the corpus, so neither is broadcast. Documents are hash-partitioned into
blocks of bounded size. Each block's distinct words and byte n-grams are joined to the model tables, and the block
is scored against the joined values. Even the most frequent word therefore adds only one row per block.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from tradeloom.llm.context_tree import DEPTHS, ContextTree, context_grams
from tradeloom.llm.texts import Ragged, sorted_distinct, iter_text_chunks, word_hashes
from tradeloom.operators.joins import join_summary
from tradeloom.workspace import checkpoint

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.1

_WORD, _GRAM = 0, 1
_END_TOKEN = 0
_MAX_BUFFERED_COUNTS = 1 << 21
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, n_bytes long, score double"

_KeyExtractors = Mapping[int, Callable[[Ragged], Ragged]]


@dataclass(frozen=True)
class TextModel:
    """A context tree and unigram statistics: a ``count`` per 64-bit token ``key``, plus total and distinct counts."""

    tree: ContextTree
    token_counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_text_model(docs: DataFrame, depth: int = 3) -> TextModel:
    """Count the tokens and byte contexts of all texts in one pass. ``depth`` is the maximum context length in bytes.

    Tokens are ASCII-lowercased words followed by one end token. The tree is trained on the raw bytes.
    Null text is treated as empty, and rows are not deduplicated. With empty input, every bit has probability 0.5.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be one of {DEPTHS}, not {depth}")
    counts = checkpoint(_count_keys(docs, _key_extractors(depth)))
    tokens, grams = (
        counts.where(col("kind") == kind).drop("kind") for kind in (_WORD, _GRAM)
    )
    n_tokens, n_distinct = tokens.agg(F.sum("count"), count("*")).first()
    return TextModel(ContextTree(grams, depth), tokens, n_tokens or 0, n_distinct)


def score_texts(
    docs: DataFrame, model: TextModel, block_bytes: int = 16 << 20
) -> DataFrame:
    """Score the full text of each row without updating the model.

    Returns ``doc_id``; ``score``, the tree's log10 probability of the ``n_bytes`` bytes plus the end-of-text marker;
    ``bits_per_byte``, their mean code length; and the baseline columns ``n_tokens``, ``n_known`` (tokens seen in
    training) and ``base_score``. Null text is treated as empty, and rows with a duplicate or null id are scored
    independently. ``block_bytes`` sets how much text a task holds in memory and does not affect the result.
    """
    extractors = _key_extractors(model.tree.depth)
    grams = _count_keys(docs, {_GRAM: extractors[_GRAM]})
    values = model.tree.log10_probabilities(grams).withColumn("kind", lit(_GRAM))
    values = values.union(
        model.token_counts.select("key", col("count").cast("double"), lit(_WORD))
    )

    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(
        math.ceil(n_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block")
    blocks = docs.select(block, col("doc_id").cast("long"), "text").groupBy("block")
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))

    def extract_keys(texts: pa.Table) -> pa.Table:
        return _distinct_keys(texts, extractors)

    def score(texts: pa.Table, block_values: pa.Table) -> pa.Table:
        return _score_block(texts, block_values, extractors, log_total)

    block_keys = blocks.applyInArrow(extract_keys, "block long, kind int, key long")
    block_values = join_summary(block_keys, values, ["kind", "key"])
    scores = blocks.cogroup(block_values.groupBy("block")).applyInArrow(
        score, _SCORES_SCHEMA
    )
    return scores.withColumn(
        "bits_per_byte", -col("score") * math.log2(10) / (col("n_bytes") + 1)
    )


def _tokens(text: Ragged) -> Ragged:
    tokens = word_hashes(text).closed_by(_END_TOKEN)
    return tokens.like(tokens.values.view(np.int64))


def _key_extractors(depth: int) -> _KeyExtractors:
    return {_WORD: _tokens, _GRAM: partial(context_grams, depth=depth)}


def _count_keys(docs: DataFrame, extractors: _KeyExtractors) -> DataFrame:
    """Count keys of each kind, pre-aggregating within each task in bounded memory."""

    def merge_counts(
        kind: int, parts: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        keys, counts = map(np.concatenate, zip(*parts))
        codes, keys = pd.factorize(keys)
        counts = np.bincount(codes, counts).astype(np.int64)
        return pa.record_batch(
            {"kind": np.full(len(keys), kind, np.int32), "key": keys, "count": counts}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {kind: [] for kind in extractors}
        for _, text in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            for kind, parts in buffers.items():
                parts.append(
                    np.unique(extractors[kind](text).values, return_counts=True)
                )
                if sum(len(keys) for keys, _ in parts) > _MAX_BUFFERED_COUNTS:
                    yield merge_counts(kind, parts)
                    parts.clear()
        yield from (
            merge_counts(kind, parts) for kind, parts in buffers.items() if parts
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "kind int, key long, count long"
    )
    return partial_counts.groupBy("kind", "key").agg(F.sum("count").alias("count"))


def _distinct_keys(texts: pa.Table, extractors: _KeyExtractors) -> pa.Table:
    tables = []
    for kind, extractor in extractors.items():
        parts = [
            sorted_distinct(extractor(text).values)
            for _, text in iter_text_chunks(texts["text"])
        ]
        keys = sorted_distinct(np.concatenate(parts))
        kinds = np.full(len(keys), kind, np.int32)
        tables.append(
            pa.table(
                {
                    "block": pa.repeat(texts["block"][0], len(keys)),
                    "kind": kinds,
                    "key": keys,
                }
            )
        )
    return pa.concat_tables(tables)


def _score_block(
    texts: pa.Table,
    block_values: pa.Table,
    extractors: _KeyExtractors,
    log_total: float,
) -> pa.Table:
    kinds, keys, values = (
        block_values[name].to_numpy() for name in ("kind", "key", "value")
    )

    def build_lookup(kind: int) -> Callable[[Ragged], Ragged]:
        # get_indexer returns -1 for a missing key, which selects the appended zero.
        index = pd.Index(keys[kinds == kind])
        lookup = np.append(values[kinds == kind], 0)
        return lambda text: (text_keys := extractors[kind](text)).like(
            lookup[index.get_indexer(text_keys.values)]
        )

    get_counts = build_lookup(_WORD)
    get_log_probs = build_lookup(_GRAM)
    parts = []
    for rows, text in iter_text_chunks(texts["text"]):
        counts = get_counts(text)
        log_probs = get_log_probs(text)
        scores = {
            "doc_id": texts["doc_id"][rows],
            "n_tokens": counts.lengths,
            "n_known": counts.sums(counts.values > 0).astype(np.int64),
            "base_score": counts.sums(np.log10(counts.values + SMOOTHING) - log_total),
            "n_bytes": text.lengths,
            "score": log_probs.sums(log_probs.values),
        }
        parts.append(pa.table(scores))
    return pa.concat_tables(parts)
