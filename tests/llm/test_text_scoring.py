"""Test context-tree weighting (CTW) scores against the standard sequential algorithm, which updates bit by bit."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, avg, posexplode, reverse

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tradeloom.llm import queries
from tradeloom.llm.text_scoring import score_texts, train_text_model


class SequentialTree:
    """Reference CTW implementation.

    Each node stores its bit counts and three log probabilities: its Krichevsky-Trofimov (KT) estimate,
    the joint estimate of its children, and the weighted mixture of the two.
    """

    def __init__(self, texts, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))
        for text in texts:
            for decision in self.decisions(text):
                self.nodes.update(self.path_after(*decision))

    def decisions(self, text):
        data = b"\xff" * self.depth + (text or "").encode() + b"\xff"
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            yield from (
                (data[offset - self.depth : offset], bits[:n], int(bits[n]))
                for n in range(8)
            )

    def path_after(self, context, bit_prefix, bit):
        path, delta = {}, 0.0
        for start in range(self.depth + 1):
            counts, log_kt, log_children, prev_log_weighted = self.nodes[
                context[start:], bit_prefix
            ]
            log_kt = log_kt + math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children = log_children + delta
            log_mixture = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            log_weighted = log_mixture if start else log_kt
            path[context[start:], bit_prefix] = (
                (counts[0] + 1 - bit, counts[1] + bit),
                log_kt,
                log_children,
                log_weighted,
            )
            delta = log_weighted - prev_log_weighted
        return path

    def score(self, text):
        """Return the log10 likelihood of the text without updating the tree.

        Each bit's probability is the factor by which it would change the root's weighted probability.
        """
        decision_counts = Counter(self.decisions(text))
        log_probs = (
            n
            * (
                self.path_after(*decision)[b"", decision[1]][3]
                - self.nodes[b"", decision[1]][3]
            )
            for decision, n in decision_counts.items()
        )
        return sum(log_probs) / math.log(10)


def reference_baseline(text, train_texts):
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*split_words(train_text, lower=True), None]
    )
    tokens = [*split_words(text, lower=True), None]
    total = counts.total() + 0.1 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), counts.total(), score


@pytest.mark.parametrize("depth", [2, 4])
def test_blockwise_scores_match_sequential_reference(spark, depth):
    train_texts = [
        *EDGE_CASE_TEXTS[:5],
        "abracadabra " * 20,
        "abracadabra " * 20,
        *(random_text(n, 25, "abcAB") for n in range(12)),
    ]
    texts = [
        *train_texts[3:8],
        *EDGE_CASE_TEXTS,
        "unseen ÿ bytes",
        random_text(99, 40, "abcd"),
    ]
    model = train_text_model(documents(spark, train_texts), depth)
    tree = SequentialTree(train_texts, depth)
    ids = [None, None, 0, 0, *range(1, len(texts) - 3)]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids), "block", "key", "kind", "score", "count"
    )
    scores = score_texts(docs, model, block_bytes=4000)
    assert_same_rows(scores.select("doc_id", "score"), zip(ids, map(tree.score, texts)))


def test_query_trains_on_90_percent_split_and_scores_all_documents(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices(["a", "A", "b", "É", "é", f"rare{n}"], k=n % 9))
        for n in range(60)
    ] + EDGE_CASE_TEXTS[:5]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = [zlib.crc32(str(n).encode()) % 10 == 0 for n in range(len(texts))]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    tree = SequentialTree(train_texts, 3)
    assert_same_rows(
        queries.text_likelihood(spark, str(tmp_path)).drop("bits_per_byte"),
        [
            (n, held_out[n], *reference_baseline(text, train_texts), tree.score(text))
            for n, text in enumerate(texts)
        ],
    )


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    text_variants = posexplode(array("text", reverse("text"))).alias("doc_id", "text")
    held_out_docs = docs.where("doc_id % 5 = 0").select(text_variants)
    scores = score_texts(held_out_docs, train_text_model(docs.where("doc_id % 5 > 0")))
    (_, forward_bpb), (_, reversed_bpb) = collect_sorted_rows(
        scores.groupBy("doc_id").agg(avg("bits_per_byte"))
    )
    assert forward_bpb < 3 and reversed_bpb > 2 * forward_bpb


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_docs = documents(spark, [])
    model = train_text_model(empty_docs)
    assert_same_rows(
        score_texts(documents(spark, ["é b"]), model),
        [(0, 3, 0, 0.0, 4, -40 * math.log10(2), 8.0)],
    )
    assert collect_sorted_rows(score_texts(empty_docs, model)) == []
