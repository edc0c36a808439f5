"""Near-duplicate detection with bottom-k MinHash sketches.

A single hash function orders all shingles, and a document's sketch holds its k smallest hashes (Broder, "On the
resemblance and containment of documents", 1997).

1. Documents with identical shingle sets are deduplicated, so exact copies add no further work.
2. Sketch values go into an inverted index. Similar sketches share many values, so only the rarest are indexed
   (prefix filtering), and common boilerplate generates no candidates.
3. Oversized posting lists, e.g. from documents dominated by one passage, are split by prefix filtering on the full
   shingle sets. This is exact, and keeps only members that can reach the similarity threshold with another.
4. Documents that share a posting list are compared in tiles of bounded size. The union sketch estimates their
   similarity, and the full sets verify it. Each tile emits a spanning forest instead of all matching pairs.
5. The edges are merged into connected components. List members that remain unconnected are compared in more tiles.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tradeloom.llm.texts import (
    Ragged,
    sorted_distinct,
    iter_text_chunks,
    window_hashes,
    word_hashes,
)
from tradeloom.operators.components import connected_components
from tradeloom.operators.joins import join_summary
from tradeloom.workspace import checkpoint, session_settings

# A text's weight towards the block size grows by one for every this many bytes.
_BYTES_PER_PLACE = 16_384


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    ``miss_chance`` bounds the false-negative probability for a pair exactly at the threshold; it drops sharply for
    more similar pairs. ``block_size`` is the approximate number of documents per block and never affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 64
    miss_chance: float = 1e-5
    block_size: int = 256

    @property
    def min_shared(self) -> int:
        """Minimum number of shared values in a full union sketch for a pair to proceed to verification."""
        k = self.sketch_size
        threshold = self.min_percent / 100
        pmf = (
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k)
        )
        return max(1, sum(cdf <= self.miss_chance for cdf in itertools.accumulate(pmf)))


def near_duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``settings.min_percent``.

    Each document is represented as a set of 64-bit shingle hashes, with ASCII letters lower-cased. A text shorter
    than a shingle forms a single shingle. A text that is null or has no words has an empty set and never matches.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and
    ``kept`` (whether the document has that id). Rows with the same id form one document with the edges of all their
    texts. A row with a null id never matches, has a null component and is kept.
    """
    # Every step ends in a checkpoint, so its shuffle files can be deleted immediately instead of accumulating on disk.
    with session_settings(
        docs.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        clusters = _cluster_documents(
            docs.select(col("doc_id").cast("long"), col("text").cast("string")),
            settings,
        )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep only the documents that :func:`near_duplicate_classes` marks as ``kept``, preserving the input schema."""
    duplicate_ids = (
        near_duplicate_classes(docs, settings).where(~col("kept")).select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").to(docs.schema)


def _cluster_documents(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    sketches = _build_sketches(texts, settings.shingle_words, settings.sketch_size)
    eligible = sketches.where(col("fingerprint").isNotNull())
    representatives = checkpoint(
        eligible.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    distinct_sets = eligible.join(
        representatives, ["fingerprint", "doc_id"], "left_semi"
    )
    pools = _build_candidate_pools(
        _build_postings(distinct_sets, eligible, settings, are_full=False), settings
    )
    texts = checkpoint(texts.join(pools, "doc_id", "left_semi").distinct())

    is_large = col("n_blocks") > 1
    if n_large := pools.where(is_large).count():
        full_sets = _build_sketches(
            texts.join(pools.where(is_large), "doc_id", "left_semi"),
            settings.shingle_words,
        )
        split_pools = _build_candidate_pools(
            _build_postings(full_sets, full_sets, settings, are_full=True), settings
        )
        pools = pools.where(~is_large).union(split_pools)
    roots = connected_components(
        _find_component_edges(_build_initial_tiles(pools), texts, settings)
    )

    clusters = sketches.join(
        representatives.withColumnRenamed("doc_id", "component_id"),
        "fingerprint",
        "left",
    )
    clusters = _relabel_components(
        clusters.withColumn("component_id", coalesce("component_id", "doc_id")), roots
    )
    if (
        n_large
        and (
            remaining_tiles := _build_remaining_tiles(
                _relabel_components(pools.where(is_large), roots), settings
            )
        ).count()
    ):
        clusters = _relabel_components(
            clusters,
            connected_components(
                _find_component_edges(remaining_tiles, texts, settings)
            ),
        )
    return clusters


def _shingle_sets(text: Ragged, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, so that a sketch is a prefix of the set."""
    words = word_hashes(text)
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles = window_hashes(
        Ragged.of_lengths(padded, words.lengths + pad_lengths), width
    )
    return [sorted_distinct(row.view(np.int64)) for row in shingles]


def _build_sketches(texts: DataFrame, width: int, k: int | None = None) -> DataFrame:
    """Checkpoint each set's size, ``k`` smallest hashes (all if None) and fingerprint (null if it can never match)."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in iter_text_chunks(batch["text"]):
                sets = _shingle_sets(text, width)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_bytes": text.lengths,
                        "n_shingles": [len(shingles) for shingles in sets],
                        "fingerprint": [
                            hashlib.blake2b(shingles, digest_size=16).digest()
                            for shingles in sets
                        ],
                        "sketch": [shingles[:k] for shingles in sets],
                    }
                )

    schema = "doc_id long, n_bytes long, n_shingles long, fingerprint binary, sketch array<long>"
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sketches = texts.mapInArrow(compute_sketches, schema)
    return checkpoint(
        sketches.withColumn("fingerprint", when(is_eligible, col("fingerprint")))
    )


def _build_postings(
    sketches: DataFrame, corpus: DataFrame, settings: MinHashSettings, are_full: bool
) -> DataFrame:
    """Build an inverted index over each sketch's rarest values, ranked by their frequency in ``corpus``.

    Sketches that share ``n`` values still share one after each drops its ``n - 1`` most frequent. ``reach`` is
    the maximum size of a matching set, assuming the indexed value is the rarest one they share.
    """
    value = explode("sketch").alias("value")
    frequencies = corpus.select(value).groupBy("value").count().where(col("count") > 1)
    shared_values = join_summary(
        sketches.select("doc_id", "n_bytes", "n_shingles", value),
        frequencies,
        ["value"],
    )
    rarest_first = sort_array(collect_set(struct("count", "value")))["value"]
    ranked = shared_values.groupBy("doc_id", "n_bytes", "n_shingles").agg(
        rarest_first.alias("values")
    )

    size = col("n_shingles")
    k = settings.sketch_size
    percent = settings.min_percent
    # Any match for a small set fits entirely in a sketch, so small sets need no margin for sampling error either.
    is_exact = lit(are_full) | (100 * size <= percent * k)
    min_overlap = when(is_exact, size * percent / 100).otherwise(
        least(size, lit(k)) * settings.min_shared / k
    )
    prefix = F.slice(
        "values",
        1,
        greatest(F.size("values") - ceil(min_overlap).cast("int") + 1, lit(0)),
    )
    postings = ranked.select(
        "*",
        F.size("values").alias("n_values"),
        posexplode(prefix).alias("rank", "value"),
    )
    max_overlap = when(is_exact, col("n_values") - col("rank")).otherwise(size)
    max_match_size = floor(max_overlap * (100 + percent) / percent) - size
    weight = (
        least(floor(col("n_bytes") / _BYTES_PER_PLACE), lit(settings.block_size // 4))
        + 1
    )
    return checkpoint(
        postings.select(
            "value",
            "doc_id",
            size,
            max_match_size.alias("reach"),
            weight.alias("places"),
        )
    )


def _build_candidate_pools(postings: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Filter posting lists to members of compatible size, and merge lists with the same pivot into candidate pools.

    The pivot is the member with the largest ``reach``, and its id is the pool id. Near duplicates share dozens of
    lists, so merging avoids comparing them once per list.
    """
    list_stats = postings.groupBy("value").agg(
        min_by("doc_id", struct(-col("reach"), "doc_id")).alias("pool"),
        F.max("reach").alias("widest"),
        F.min("n_shingles").alias("smallest"),
        count("*").alias("n_members"),
    )
    members = join_summary(postings, list_stats.where(col("n_members") > 1), ["value"])
    members = members.where(
        (col("reach") >= col("smallest")) & (col("n_shingles") <= col("widest"))
    )
    members = checkpoint(members.select("pool", "doc_id", "places").distinct())
    pool_sizes = members.groupBy("pool").agg(
        ceil(F.sum("places") / settings.block_size).alias("n_blocks")
    )
    return checkpoint(
        join_summary(members, pool_sizes, ["pool"]).withColumn(
            "component_id", col("doc_id")
        )
    )


def _block_id(n_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("pool", "doc_id", lit(seed)), n_blocks)


def _build_initial_tiles(pools: DataFrame) -> DataFrame:
    """Use one tile per small pool. In large pools, hash each member to two tiles and replicate the pivot to all.

    The overlapping tiles connect a near-duplicate cluster of any size with linear work.
    """
    n_tiles = when(col("n_blocks") > 1, 2 * col("n_blocks")).otherwise(1)
    member_tiles = array_distinct(array(_block_id(n_tiles, 1), _block_id(n_tiles, 2)))
    tiles = when(col("doc_id") == col("pool"), sequence(lit(0), n_tiles - 1)).otherwise(
        member_tiles
    )
    return pools.select("pool", explode(tiles).alias("tile"), "doc_id", "component_id")


def _build_remaining_tiles(pools: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Build tiles that cover every pair in a large pool that is not yet connected.

    The pool's largest component gets its own blocks, which are paired with the other blocks but not with each other.
    """
    pools = checkpoint(pools)
    components = pools.groupBy("pool", "component_id").agg(
        F.sum("places").alias("places")
    )
    layout = components.groupBy("pool").agg(
        F.max(struct("places", "component_id"))["component_id"].alias("main"),
        ceil(F.max("places") / settings.block_size).alias("n_main"),
        ceil((F.sum("places") - F.max("places")) / settings.block_size).alias(
            "n_other"
        ),
    )
    members = join_summary(pools, layout.where(col("n_other") > 0), ["pool"])
    is_main = col("component_id") == col("main")
    n_main = col("n_main")
    n_other = col("n_other")
    block = when(is_main, n_other + _block_id(n_main)).otherwise(_block_id(n_other))
    paired_blocks = sequence(
        lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    tiles = transform(
        paired_blocks,
        lambda other: greatest(block, other) * n_other + least(block, other),
    )
    return checkpoint(
        members.select("pool", explode(tiles).alias("tile"), "doc_id", "component_id")
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("node", "component_id"), "component_id", "left"
    )
    return joined.withColumn("component_id", coalesce("root", "component_id")).drop(
        "root"
    )


def _find_component_edges(
    tiles: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges that connect the components containing similar documents within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        chunk_sets = (
            _shingle_sets(text, settings.shingle_words)
            for _, text in iter_text_chunks(tile["text"])
        )
        old_ids = tile["component_id"].to_numpy()
        new_ids = _merge_similar(
            list(itertools.chain.from_iterable(chunk_sets)), old_ids, settings
        )
        return pa.table(
            {"node": old_ids[old_ids != new_ids], "root": new_ids[old_ids != new_ids]}
        )

    return (
        tiles.join(texts, "doc_id")
        .groupBy("pool", "tile")
        .applyInArrow(find_tile_edges, "node long, root long")
    )


def _merge_similar(
    sets: list[np.ndarray], components: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Merge the components connected by verified matches, labelling each with its smallest component id."""
    k = settings.sketch_size
    min_shared = settings.min_shared
    percent = settings.min_percent
    sizes = np.array([len(shingles) for shingles in sets])
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = list(Ragged.of_lengths(shingle_ids, sizes))
    sketches = np.full((len(sets), k), len(vocabulary))
    for sketch, shingles in zip(sketches, sets):
        sketch[: len(shingles)] = shingles[:k]

    components = components.copy()
    query_positions = np.full(len(vocabulary) + 1, -1, np.int32)
    for query in np.flatnonzero(sizes[:-1]):
        size_compatible = 100 * np.minimum(sizes, sizes[query]) >= percent * np.maximum(
            sizes, sizes[query]
        )
        candidates = query + np.flatnonzero(
            (size_compatible & (components != components[query]))[query:]
        )
        if not len(candidates):
            continue
        query_positions[sets[query]] = np.arange(sizes[query])
        n_shared, union_size = _union_sketches(
            query_positions[sketches[candidates]], sizes[query] + sizes[candidates]
        )
        candidates = candidates[n_shared * k >= min_shared * union_size]
        if len(candidates):
            candidate_sets = Ragged.of_lengths(
                np.concatenate([sets[i] for i in candidates]), sizes[candidates]
            )
            overlap = candidate_sets.sums(query_positions[candidate_sets.values] >= 0)
            verified = candidates[
                100 * overlap >= percent * (sizes[query] + sizes[candidates] - overlap)
            ]
            merged_ids = components[np.append(verified, query)]
            components[np.isin(components, merged_ids)] = merged_ids.min()
        query_positions[sets[query]] = -1
    return components


def _union_sketches(
    positions: np.ndarray, summed_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared and total value counts in the union sketch of a query set and each candidate.

    ``positions`` holds the index of each candidate sketch value in the query set, or -1 if it is absent.
    """
    k = positions.shape[1]
    is_shared = positions >= 0
    union_positions = positions + np.arange(k) - (np.cumsum(is_shared, axis=1) - 1)
    n_shared = (is_shared & (union_positions < k)).sum(axis=1)
    return n_shared, np.minimum(summed_sizes - n_shared, k)
