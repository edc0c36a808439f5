"""Pairwise partner comparisons: export basket similarity, market clustering and correlation.

A self-join on the goods code would emit every pair once per good, and nearly all partners buy
the largest goods. Instead, partners are hash-partitioned into blocks of bounded size. Each task
multiplies the matrices of two blocks (a tile) and emits only the rows needed downstream: the top-k
neighbours or one edge per partner. Results are exact for any number of partners.
"""

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.operators.baskets import export_baskets
from tradeloom.operators.components import connected_components
from tradeloom.operators.series import quarterly_differences
from tradeloom.workspace import checkpoint

# Pickle the tile functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 512
# Four blocks give ten tiles, so even with few partners no single task runs the whole comparison.
_MIN_BLOCKS = 4
# Similarities are rounded to this many decimals for comparison, so summation order cannot affect ties.
SIMILARITY_DECIMALS = 9
_FEATURES_PER_SLAB = 2048


@dataclass(frozen=True)
class Tile:
    """Sparse feature vectors for the partners in one or two blocks, with partners sorted by code point."""

    partners: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    amounts: np.ndarray
    # Mask of the partner pairs assigned to this tile; each pair belongs to exactly one tile.
    owns_pair: np.ndarray

    @classmethod
    def from_arrow(cls, entries: pa.Table, same_block: bool) -> "Tile":
        """Build a tile from an Arrow table, mapping partners and features to matrix indices."""
        partners = pc.unique(entries["country_code"]).sort()
        rows = pc.index_in(entries["country_code"], partners).to_numpy()
        features = pc.index_in(
            entries["feature"], pc.unique(entries["feature"]).sort()
        ).to_numpy()
        blocks = np.empty(len(partners), dtype=np.int64)
        blocks[rows] = entries["block"].to_numpy()
        owns_pair = (
            ~np.eye(len(partners), dtype=bool)
            if same_block
            else blocks[:, None] != blocks
        )
        country_codes = np.array(partners.to_pylist(), dtype=object)
        return cls(
            country_codes, rows, features, entries["amount"].to_numpy(), owns_pair
        )

    def dense(self, start: int, width: int, absent: float) -> np.ndarray:
        """Return a dense partner matrix of ``width`` features from ``start``, with missing values set to ``absent``."""
        matrix = np.full((len(self.partners), width), absent)
        in_range = (self.features >= start) & (self.features < start + width)
        matrix[self.rows[in_range], self.features[in_range] - start] = self.amounts[
            in_range
        ]
        return matrix

    def cosines(self) -> np.ndarray:
        """Compute the pairwise cosine similarity matrix, processing features in batches to bound memory."""
        n_features = self.features.max() + 1
        dot_products = np.zeros(self.owns_pair.shape)
        for start in range(0, n_features, _FEATURES_PER_SLAB):
            batch = self.dense(
                start, min(_FEATURES_PER_SLAB, n_features - start), absent=0.0
            )
            dot_products += batch @ batch.T
        norms = np.sqrt(dot_products.diagonal())
        return np.minimum(dot_products / np.outer(norms, norms), 1.0)


def similar_partners(
    trade: DataFrame, k: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``k`` nearest neighbours for each partner and year, by cosine similarity of export baskets.

    Only partners that share a good qualify, and ties are broken by country code.
    """
    entries = export_baskets(trade).withColumnsRenamed(
        {"code": "feature", "total": "amount"}
    )
    columns = (
        "country_code string, other_country string, similarity double, score double"
    )
    candidates = _map_tiles(
        entries, ["year"], partial(_nearest_in_tile, k=k), columns, block_size
    )
    rank_window = Window.partitionBy("year", "country_code").orderBy(
        desc("score"), "other_country"
    )
    return (
        candidates.withColumn("pos", row_number().over(rank_window))
        .where(col("pos") <= k)
        .select("year", "country_code", "pos", "other_country", "similarity")
    )


def partner_groups(
    trade: DataFrame, min_similarity: float = 0.8, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster each year's partners into markets: the connected components of the basket similarity graph.

    Each group is labelled with its smallest country code in code point order.
    """
    entries = export_baskets(trade).withColumnsRenamed(
        {"code": "feature", "total": "amount"}
    )
    find_edges = partial(_links_in_tile, min_similarity=min_similarity)
    edges = checkpoint(
        _map_tiles(
            entries, ["year"], find_edges, "node string, root string", block_size
        )
    )
    return (
        edges.union(connected_components(edges, ["year"]))
        .groupBy("year", col("node").alias("country_code"))
        .agg(F.min("root").alias("group_code"))
        .withColumn(
            "group_size", count("*").over(Window.partitionBy("year", "group_code"))
        )
    )


def partner_correlation(
    trade: DataFrame, min_quarters: int = 8, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Correlate quarterly differences for partner pairs that have at least ``min_quarters`` of them in common.

    The result has one row per pair, so filter ``trade`` to a subset of partners first. For all partners, use
    :func:`tradeloom.operators.series.leader_correlation`.
    """
    entries = quarterly_differences(trade).withColumnsRenamed(
        {"quarter_no": "feature", "diff": "amount"}
    )
    columns = "country_a string, country_b string, n_quarters bigint, n_same bigint, correlation double"
    return _map_tiles(
        entries,
        [],
        partial(_correlations_in_tile, min_quarters=min_quarters),
        columns,
        block_size,
    )


def _map_tiles(
    entries: DataFrame,
    group_cols: Sequence[str],
    tile_func: Callable[[Tile], Sequence[np.ndarray]],
    columns: str,
    block_size: int,
) -> DataFrame:
    """Apply ``tile_func`` to every tile of each group; it must return one array per field in the ``columns`` DDL.

    ``entries`` has one row per ``country_code`` and ``feature`` with its ``amount``.
    """
    entries = checkpoint(entries.withColumn("amount", col("amount").cast("double")))
    n_blocks = max(
        _MIN_BLOCKS,
        math.ceil(entries.agg(count_distinct("country_code")).first()[0] / block_size),
    )
    tiled = (
        entries.withColumn("block", pmod(xxhash64("country_code"), lit(n_blocks)))
        .withColumn("other_block", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns(
            {
                "low": least("block", "other_block"),
                "high": greatest("block", "other_block"),
            }
        )
        .drop("other_block")
    )
    schema = StructType(
        [entries.schema[name] for name in group_cols]
        + StructType.fromDDL(columns).fields
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_tile(key, table):
        *group_values, low, high = key
        results = tile_func(Tile.from_arrow(table, same_block=low == high))
        arrays = [pa.repeat(value, len(results[0])) for value in group_values]
        arrays += [pa.array(result, from_pandas=True) for result in results]
        return pa.table(arrays, schema=arrow_schema)

    return tiled.groupBy(*group_cols, "low", "high").applyInArrow(process_tile, schema)


def _nearest_in_tile(tile: Tile, k: int) -> Sequence[np.ndarray]:
    similarities = tile.cosines()
    scores = np.where(
        tile.owns_pair & (similarities > 0),
        similarities.round(SIMILARITY_DECIMALS),
        -1.0,
    )
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    rows, ranks = np.nonzero(np.take_along_axis(scores, top_k, axis=1) >= 0)
    neighbours = top_k[rows, ranks]
    return (
        tile.partners[rows],
        tile.partners[neighbours],
        similarities[rows, neighbours],
        scores[rows, neighbours],
    )


def _links_in_tile(tile: Tile, min_similarity: float) -> Sequence[np.ndarray]:
    """Link each partner to the smallest member of its connected component within the tile, possibly itself."""
    adjacency = tile.cosines().round(SIMILARITY_DECIMALS) >= min_similarity
    roots = np.arange(len(tile.partners))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return tile.partners, tile.partners[roots]
        roots = min_roots[min_roots]


def _correlations_in_tile(tile: Tile, min_quarters: int) -> Sequence[np.ndarray]:
    diffs = tile.dense(0, tile.features.max() + 1, absent=np.nan)
    present, increased = ~np.isnan(diffs), diffs > 0

    def count_cooccurrences(mask: np.ndarray) -> np.ndarray:
        return (mask.astype(float) @ mask.T).astype(np.int64)

    n_quarters = count_cooccurrences(present)
    n_same = count_cooccurrences(increased) + count_cooccurrences(present & ~increased)
    eligible_pairs = np.triu(tile.owns_pair & (n_quarters >= max(min_quarters, 1)))
    correlations = np.full(eligible_pairs.shape, np.nan)
    for row in np.flatnonzero(eligible_pairs.any(axis=1)):
        others = eligible_pairs[row]
        overlap = present[row] & present[others]
        correlations[row, others] = (
            _centre_and_normalise(diffs[row], overlap)
            * _centre_and_normalise(diffs[others], overlap)
        ).sum(axis=1)
    a, b = np.nonzero(eligible_pairs)
    return (
        tile.partners[a],
        tile.partners[b],
        n_quarters[a, b],
        n_same[a, b],
        correlations[a, b].clip(-1, 1),
    )


def _centre_and_normalise(series: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """Mean-centre and L2-normalise each row over the quarters in ``overlap``; rows constant over them become NaN."""
    values = np.where(overlap, series, np.nan)
    # Subtract the minimum first so that a constant row becomes exactly zero.
    values -= np.nanmin(values, axis=1, keepdims=True)
    centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    with np.errstate(invalid="ignore"):
        return centred / np.linalg.norm(centred, axis=1, keepdims=True)
