"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), built from n-gram counts.

Each byte is encoded as eight binary decisions, with one node per decision and context depth. A node gives equal
weight to its own Krichevsky-Trofimov (KT) estimate and the product of its children's probabilities, so the root
mixes all depths. Both terms depend only on counts, not on symbol order, so the tree can be built by aggregation.

The tree stays on the executors, partitioned into subtrees by the last two bytes of context. Only the levels above
the subtrees, at most 65,535 nodes, are collected to the driver.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import shiftright

from tradeloom.llm.texts import Ragged, byte_ngrams

# This byte never occurs in valid UTF-8. It marks the end of a text and pads the context before the first byte.
BOUNDARY_BYTE = 0xFF
# A subtree holds at most 256 ** (depth - 1) n-grams.
DEPTHS = (2, 3, 4)

_SUBTREE_DEPTH = 2
_TOP_LEVEL_DEPTHS = (1, 0)


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth, sorted by id.

    An id is the context followed by one byte that holds a leading 1 bit and the bits decided so far.
    """

    depth: int
    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray


def context_grams(text: Ragged, depth: int) -> Ragged:
    """Return an n-gram for each byte and end-of-text marker, with the preceding ``depth`` bytes as context."""
    return byte_ngrams(text, depth + 1, BOUNDARY_BYTE)


class ContextTree:
    """A weighted context tree built from a DataFrame with a ``count`` for each :func:`context_grams` ``key``."""

    def __init__(self, ngram_counts: DataFrame, depth: int):
        self.depth = depth
        self._gram_counts = ngram_counts.select("key", "count")

        def compute_subtree_roots(subtree_counts: pa.Table) -> pa.Table:
            roots = _build_subtree(subtree_counts, depth)[-1]
            parents = roots.nodes & _id_mask(_SUBTREE_DEPTH - 1)
            return pa.table(
                [parents, *roots.counts, roots.log_weighted],
                ["node", "zeros", "ones", "log_weighted"],
            )

        schema = "node long, zeros double, ones double, log_weighted double"
        roots_df = _group_by_subtree(self._gram_counts).applyInArrow(
            compute_subtree_roots, schema
        )
        node_totals = (
            roots_df.groupBy("node").sum("zeros", "ones", "log_weighted").toArrow()
        )
        nodes, zeros, ones, log_weighted = (
            column.to_numpy() for column in node_totals.columns
        )
        self._crown = _weighted_levels(
            nodes, np.stack([zeros, ones]), log_weighted, _TOP_LEVEL_DEPTHS
        )

    def log10_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``key`` with the log10 probability of its last byte as ``value``, including unseen n-grams."""
        depth, top_levels = self.depth, self._crown

        def predict(queries: pa.Table, subtree_counts: pa.Table) -> pa.Table:
            nodes, bits = _binary_decisions(queries["key"].to_numpy())
            probs = _predict(
                [*_build_subtree(subtree_counts, depth), *top_levels], nodes, bits
            )
            return pa.table(
                {
                    "key": queries["key"],
                    "value": np.log10(probs).reshape(-1, 8).sum(axis=1),
                }
            )

        subtrees = _group_by_subtree(ngrams.select("key")).cogroup(
            _group_by_subtree(self._gram_counts)
        )
        return subtrees.applyInArrow(predict, "key long, value double")


def _group_by_subtree(ngrams: DataFrame) -> GroupedData:
    return ngrams.withColumn(
        "subtree", shiftright("key", 8) % 256**_SUBTREE_DEPTH
    ).groupBy("subtree")


def _id_mask(depth: int) -> int:
    return 256 ** (depth + 1) - 1


def _binary_decisions(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decompose each n-gram's last byte into eight leaf nodes and the bit observed at each."""
    last_byte = ngrams[:, None] & 0xFF
    remaining_bits = np.arange(8, 0, -1)
    nodes = ngrams[:, None] - last_byte + ((0x100 + last_byte) >> remaining_bits)
    return nodes.ravel(), ((last_byte >> (remaining_bits - 1)) & 1).ravel()


def _build_subtree(subtree_counts: pa.Table, depth: int) -> list[_Level]:
    nodes, bits = _binary_decisions(subtree_counts["key"].to_numpy())
    counts = np.repeat(subtree_counts["count"].to_numpy(), 8) * np.stack(
        [1 - bits, bits]
    )
    return _weighted_levels(nodes, counts, None, range(depth, _SUBTREE_DEPTH - 1, -1))


def _kt_log_estimates(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    lgamma_zeros, lgamma_ones, lgamma_total = (
        np.fromiter(map(math.lgamma, values.tolist()), float)
        for values in (*(counts + 0.5), counts.sum(axis=0) + 1)
    )
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)


def _weighted_levels(
    nodes: np.ndarray,
    counts: np.ndarray,
    log_weighted: np.ndarray | None,
    depths: Iterable[int],
) -> list[_Level]:
    """Build weighted levels bottom-up from ``nodes``, for ``depths`` given in descending order.

    If ``log_weighted`` is None, the first level is the leaf level.
    """
    levels = []
    for depth in depths:
        nodes, parents = np.unique(nodes & _id_mask(depth), return_inverse=True)
        counts = np.stack([np.bincount(parents, bit_counts) for bit_counts in counts])
        log_kt = _kt_log_estimates(counts)
        if log_weighted is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(nodes))
        else:
            log_sum = np.logaddexp(log_kt, np.bincount(parents, log_weighted))
            log_weighted = log_sum - math.log(2)
            kt_weight = np.exp(log_kt - log_sum)
        levels.append(_Level(depth, nodes, counts, log_weighted, kt_weight))
    return levels


def _predict(levels: list[_Level], leaves: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Mix the KT estimates along each leaf-to-root path. Unseen nodes assign probability 0.5 to either bit."""
    probs = np.full(len(leaves), 0.5)
    for level in (level for level in levels if len(level.nodes)):
        nodes = leaves & _id_mask(level.depth)
        idx = np.minimum(np.searchsorted(level.nodes, nodes), len(level.nodes) - 1)
        estimates = (level.counts[bits, idx] + 0.5) / (
            level.counts[0, idx] + level.counts[1, idx] + 1
        )
        weights = level.own_weight[idx] * (level.nodes[idx] == nodes)
        probs = weights * estimates + (1 - weights) * probs
    return probs
