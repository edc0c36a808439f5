"""Detect benchmark contamination in documents, including copies with changed numbers, names or units.

Documents and benchmark items are normalised to templates, and their token windows are joined on hash. Matches
that share a document-to-item offset form an alignment, which is valid if it fills the item's slots consistently.
A size-capped Bloom filter drops nearly all non-matching windows before the shuffle, so the benchmark can be any
size. Text shared by many items, such as an instruction, is scored once for all of them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tradeloom.llm.templates import LITERAL, NAME, Templates, build_template_variants
from tradeloom.llm.texts import sliding_hashes, iter_text_chunks
from tradeloom.operators.joins import join_summary
from tradeloom.workspace import checkpoint

_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 29
_PROBE_SHIFTS = (0, 32)
_WINDOWS_SCHEMA = "id long, reading long, n_tokens long, place long, window long, spellings array<long>, kinds array<int>"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a benchmark item in a document.

    Windows span ``window_tokens`` tokens. Shorter items use windows of ``min_item_tokens``, and items shorter than
    that never match. Matched windows must cover ``min_tokens`` of the item, or the whole item if it is shorter.
    An alignment needs at least half a window of literal tokens, at any positions, and may have conflicts in at most
    ``max_conflict_percent`` of its slots. Each of a text's three template variants (the ``reading`` column) is scored
    independently, so a verbatim copy matches regardless of its slots.

    A window is common if it occurs in more than ``common_items`` items. Items with identical common text form an
    equivalence class, and one representative is scored for all members that match a document only on that text.
    This threshold affects performance only, never the results.
    """

    window_tokens: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    max_conflict_percent: int = 10
    common_items: int = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) contained in each document.

    Returns one row per matching pair, using the template variant with the highest coverage: ``doc_id``, ``item_id``,
    ``n_matched`` (matched item tokens), ``coverage`` (their fraction of the item) and ``reparameterised`` (whether
    any slot matched only with a different value). Case, punctuation and whitespace are ignored. Null and empty texts
    never match, rows with a null id are skipped, and rows with the same id count as one document or item.
    """
    pairs, _ = _pairs(docs, benchmark, rules, list_all=True)
    return pairs


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the number of matched items for every input row.

    ``item_id``, ``coverage`` and ``reparameterised`` describe the item with the highest coverage, with ties broken
    by smallest id. For a clean document they are null, 0 and false.
    """
    best_match = F.min(
        struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    ).alias("best")
    pairs, omitted_counts = _pairs(docs, benchmark, rules, list_all=False)
    summary = pairs.groupBy("doc_id").agg(count("*").alias("n_items"), best_match)
    if omitted_counts is not None:
        summary = summary.unionByName(omitted_counts, allowMissingColumns=True)
        summary = summary.groupBy("doc_id").agg(
            F.sum("n_items").alias("n_items"), F.min("best").alias("best")
        )
    return join_summary(docs.select("doc_id"), summary, ["doc_id"], "left").select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the documents that contain a benchmark item, preserving the input schema."""
    pairs, _ = _pairs(docs, benchmark, rules, list_all=False)
    return join_summary(docs, pairs.select("doc_id"), ["doc_id"], "left_anti").to(
        docs.schema
    )


def _pairs(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules, list_all: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return matching pairs and, if there are equivalence classes, the omitted ``n_items`` per document and class.

    A pair that shares an uncommon window is scored individually, since that window may extend the match or conflict
    with it. All other members of a class share one result. Without ``list_all``, only the members that could have
    the highest coverage are returned as pairs, and the rest are counted.
    """
    items = checkpoint(_item_windows(benchmark, rules))
    n_windows, widths = items.agg(count("*"), collect_set(size("kinds"))).first()
    doc_windows = _document_windows(
        docs, _build_bloom_filter(items, n_windows), sorted(widths)
    )
    window_counts = items.groupBy("window").agg(
        count_distinct("item_id").alias("n_items")
    )
    common_hashes = checkpoint(window_counts.where(col("n_items") > rules.common_items))
    if common_hashes.isEmpty():
        return (
            _select_best_matches(
                _score_matches(doc_windows.join(items, "window"), rules)
            ),
            None,
        )

    # An id with multiple texts has no single layout or length, so it gets no class and is joined on all its windows.
    multi_text_items = (
        items.groupBy("item_id", "reading", "place").count().where(col("count") > 1)
    )
    shared = checkpoint(
        items.join(common_hashes, "window", "left_semi").join(
            multi_text_items, "item_id", "left_anti"
        )
    )
    members = checkpoint(_group_equivalent_items(shared, rules))
    doc_windows = checkpoint(doc_windows)
    classes = members.select("item_id", "class_id").distinct()
    representatives = shared.join(
        classes.where("item_id = class_id"), "item_id", "left_semi"
    )
    class_matches = _score_matches(
        join_summary(doc_windows, representatives, ["window"]), rules
    )
    class_matches = checkpoint(
        class_matches.select("doc_id", col("item_id").alias("class_id"), "reading")
    )
    hits = join_summary(
        doc_windows, items.join(shared, ["item_id", "window"], "left_anti"), ["window"]
    )
    direct_pairs = checkpoint(hits.select("doc_id", "item_id").distinct())

    def count_per_class(pairs: DataFrame) -> DataFrame:
        counts = pairs.join(classes, "item_id").groupBy("doc_id", "class_id").count()
        return class_matches.join(counts, ["doc_id", "class_id"], "left").fillna(
            0, "count"
        )

    if list_all:
        selected_members = class_matches.join(members, ["class_id", "reading"])
    else:
        # With n members paired directly, the top n + 1 include the shortest of the remaining members.
        ranks = count_per_class(direct_pairs).withColumn(
            "rank", explode(sequence(lit(1), col("count") + 1))
        )
        selected_members = ranks.join(members, ["class_id", "reading", "rank"])
    candidate_pairs = checkpoint(
        direct_pairs.union(selected_members.select("doc_id", "item_id")).distinct()
    )
    hits = hits.unionByName(
        doc_windows.join(candidate_pairs.join(shared, "item_id"), ["doc_id", "window"])
    )

    class_sizes = classes.groupBy("class_id").agg(count("*").alias("n_members"))
    class_counts = (
        count_per_class(candidate_pairs)
        .drop("reading")
        .distinct()
        .join(class_sizes, "class_id")
    )
    n_omitted = (col("n_members") - col("count")).alias("n_items")
    return _select_best_matches(_score_matches(hits, rules)), class_counts.select(
        "doc_id", n_omitted
    )


def _group_equivalent_items(shared: DataFrame, rules: MatchRules) -> DataFrame:
    """Group items with the same common-window layout, pattern of repeated values and required match length.

    Returns one row per item and template variant, with the smallest id in its class as ``class_id`` and its ``rank``
    within the class, ordered by ``n_tokens`` and then id.
    """
    item_keys = ["item_id", "reading", "n_tokens"]
    rebased = shared.withColumn(
        "place", col("place") - F.min("place").over(Window.partitionBy(*item_keys))
    )
    tokens = rebased.select(
        *item_keys, "window", "place", posexplode("expected").alias("step", "spelling")
    ).distinct()
    values = tokens.groupBy(*item_keys, "spelling").agg(
        bit_xor(xxhash64("window", "place", "step")).alias("uses")
    )
    required_tokens = least("n_tokens", lit(rules.min_tokens))
    signatures = values.groupBy(*item_keys).agg(
        bit_xor(xxhash64("uses", required_tokens)).alias("wording")
    )
    signatures = signatures.withColumn(
        "wording", bit_xor("wording").over(Window.partitionBy("item_id"))
    )
    by_class = Window.partitionBy("wording", "reading")
    rank = row_number().over(by_class.orderBy("n_tokens", "item_id"))
    return signatures.select(
        *item_keys,
        F.min("item_id").over(by_class).alias("class_id"),
        rank.alias("rank"),
    )


def _score_matches(hits: DataFrame, rules: MatchRules) -> DataFrame:
    """Aggregate window hits into one row per document, item and template variant with enough matched tokens."""
    keys = ["doc_id", "item_id", "reading"]
    tokens = hits.select(
        *keys,
        "n_tokens",
        "place",
        (col("doc_place") - col("place")).alias("alignment"),
        posexplode(arrays_zip(col("kinds").alias("kind"), "expected", "found")).alias(
            "step", "token"
        ),
    )
    aligned = tokens.select(
        *keys,
        "n_tokens",
        "alignment",
        (col("place") + col("step")).alias("place"),
        "token.*",
    )

    matched = _filter_consistent_alignments(aligned.distinct(), rules).groupBy(
        *keys, "n_tokens", "place"
    )
    matched = matched.agg(bool_and(col("found") != col("expected")).alias("is_changed"))
    scores = matched.groupBy(*keys).agg(
        count_distinct("place").alias("n_matched"),
        F.max("n_tokens").alias("n_tokens"),
        bool_or("is_changed").alias("reparameterised"),
    )
    return scores.where(col("n_matched") >= least("n_tokens", lit(rules.min_tokens)))


def _select_best_matches(scores: DataFrame) -> DataFrame:
    coverage = (col("n_matched") / col("n_tokens")).alias("coverage")
    best_match = F.max(
        struct(coverage, ~col("reparameterised"), "n_matched", "reparameterised")
    ).alias("best")
    pairs = scores.groupBy("doc_id", "item_id").agg(best_match)
    return pairs.select(
        "doc_id", "item_id", "best.n_matched", "best.coverage", "best.reparameterised"
    )


def _filter_consistent_alignments(aligned: DataFrame, rules: MatchRules) -> DataFrame:
    """Keep the tokens that belong to a consistent alignment.

    A slot conflicts if its item value was first mapped to a different document value or, for names, vice versa.
    Alignments made up almost entirely of slots are dropped, because they would match any list.
    """
    by_alignment = Window.partitionBy("doc_id", "item_id", "reading", "alignment")

    def differs_from_first(value_col: str, key_col: str) -> Column:
        by_key = Window.partitionBy(
            "doc_id", "item_id", "reading", "alignment", "kind", key_col
        )
        return (
            col(value_col) != F.min(struct("place", value_col)).over(by_key)[value_col]
        )

    conflicts = differs_from_first("found", "expected")
    conflicts |= (col("kind") == NAME) & differs_from_first("expected", "found")
    flagged = aligned.repartition("doc_id", "item_id").withColumn(
        "conflicts", conflicts
    )
    n_conflicts, n_slots = (
        count_if(flag).over(by_alignment)
        for flag in ("conflicts", col("kind") != LITERAL)
    )
    flagged = flagged.withColumn(
        "is_consistent", 100 * n_conflicts <= rules.max_conflict_percent * n_slots
    )
    by_item_text = Window.partitionBy(
        "doc_id", "item_id", "reading", "alignment", "n_tokens"
    )
    width = when(col("n_tokens") >= rules.window_tokens, rules.window_tokens).otherwise(
        rules.min_item_tokens
    )
    flagged = flagged.withColumn(
        "is_worded", 2 * count_if(col("kind") == LITERAL).over(by_item_text) >= width
    )
    return flagged.where("is_consistent AND is_worded")


def _build_window_batch(
    ids: pa.Array,
    variant: int,
    templates: Templates,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build a batch of the windows at the flat token offsets ``starts``, skipping any that cross a text boundary."""
    spellings = templates.spellings
    row_indices = np.searchsorted(spellings.offsets, starts, side="right") - 1
    in_bounds = starts + width <= spellings.offsets[row_indices + 1]
    starts = starts[in_bounds]
    row_indices = row_indices[in_bounds]
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1) * width
    return pa.record_batch(
        {
            "id": ids.take(row_indices),
            "reading": np.full(len(starts), variant),
            "n_tokens": spellings.lengths[row_indices],
            "place": starts - spellings.offsets[row_indices],
            "window": hashes[starts].view(np.int64),
            "spellings": pa.ListArray.from_arrays(
                offsets, spellings.values[token_indices].view(np.int64)
            ),
            "kinds": pa.ListArray.from_arrays(
                offsets, templates.kinds[token_indices].astype(np.int32)
            ),
        }
    )


def _iter_template_variants(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, int, Templates]]:
    for batch in batches:
        for rows, text in iter_text_chunks(batch["text"]):
            yield from (
                (batch["id"][rows], *entry)
                for entry in enumerate(build_template_variants(text))
            )


def _window_hashes(variant: int, templates: Templates, width: int) -> np.ndarray:
    """Hash every sliding window, adding the variant index so that different variants never share a join key."""
    return sliding_hashes(templates.canonical, width) + np.uint64(variant)


def _select_id_and_text(texts: DataFrame, id_column: str) -> DataFrame:
    return texts.where(col(id_column).isNotNull()).select(
        col(id_column).cast("long").alias("id"), "text"
    )


def _item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, variant, templates in _iter_template_variants(batches):
            lengths = templates.spellings.lengths
            widths = np.where(
                lengths >= rules.window_tokens,
                rules.window_tokens,
                rules.min_item_tokens,
            )
            literal_prefix_sums = np.concatenate(
                [[0], np.cumsum(templates.kinds == LITERAL)]
            )
            # Prune early: an alignment cannot have more literal tokens than its item.
            has_enough_literals = (
                2 * np.diff(literal_prefix_sums[templates.spellings.offsets]) >= widths
            )
            for width in np.unique(widths).tolist():
                hashes = _window_hashes(variant, templates, width)
                starts = np.flatnonzero(
                    np.repeat(has_enough_literals & (widths == width), lengths)[
                        : len(hashes)
                    ]
                )
                yield _build_window_batch(
                    ids, variant, templates, starts, hashes, width
                )

    windows = _select_id_and_text(benchmark, "item_id").mapInArrow(
        extract_windows, _WINDOWS_SCHEMA
    )
    return windows.withColumnsRenamed(
        {"id": "item_id", "spellings": "expected"}
    ).distinct()


def _build_bloom_filter(items: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, setting two bits per window. The 64 MiB cap only adds false positives."""
    n_bits = min(
        1 << (_FILTER_BITS_PER_WINDOW * (n_windows + 1)).bit_length(), _MAX_FILTER_BITS
    )
    probes = [
        shiftrightunsigned("window", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    bits = items.select(explode(array(*probes)).alias("bit"))
    word_masks = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bitset.view(np.uint64)


def _document_windows(
    docs: DataFrame, bloom_filter: np.ndarray, widths: Sequence[int]
) -> DataFrame:
    def probe_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        positions = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bits = (hashes[positions] >> shift) & (64 * len(bloom_filter) - 1)
            positions = positions[(bloom_filter[bits >> 6] >> (bits & 63)) & 1 == 1]
        return positions

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, variant, templates in _iter_template_variants(batches):
            for width in widths:
                hashes = _window_hashes(variant, templates, width)
                yield _build_window_batch(
                    ids, variant, templates, probe_bloom_filter(hashes), hashes, width
                )

    windows = _select_id_and_text(docs, "doc_id").mapInArrow(
        extract_windows, _WINDOWS_SCHEMA
    )
    return windows.select("id", "window", "place", "spellings").toDF(
        "doc_id", "window", "doc_place", "found"
    )
