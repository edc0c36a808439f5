"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random
from functools import partial

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, count_materialised_rows, collect_sorted_rows
from tradeloom.llm import queries
from tradeloom.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)


def brute_force_clusters(texts):
    words_per_doc = [split_words(text, lower=True) for text in texts]
    shingles = [
        (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in words_per_doc
    ]
    component_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def mixed_corpus():
    """Build duplicates, edits on both sides of the similarity threshold, a long chain and boilerplate-heavy texts."""
    rng = random.Random(7)
    chain_words = random_text("chain", 700).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "two one",
        "É b c d e",
        "é b c d e",
    ]
    texts += [
        apply_random_edits(random_text(group, 300), rng.randrange(8), rng)
        for group in range(12)
        for _ in range(6)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [
        f"{random_text('passage', 100)} {random_text(f'own {n}', rng.randrange(8, 60))}"
        for n in range(90)
    ]
    texts += [
        random_text("long", 30_000),
        apply_random_edits(random_text("long", 30_000), 500, rng),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_size", [256, 6])
def test_clusters_match_brute_force(spark, block_size):
    texts = mixed_corpus()
    clusters = near_duplicate_classes(
        documents(spark, texts), MinHashSettings(block_size=block_size)
    )
    assert_same_rows(clusters, brute_force_clusters(texts))


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for n_shingles in [*range(4, 400, 4), 4000]:
        for n_shared in (3 * n_shingles // 4, 3 * n_shingles // 4 - 1):
            words = random_text((n_shingles, n_shared), n_shingles + 4).split()
            texts += [" ".join(words), " ".join(words[: n_shared + 4])]
    actual = collect_sorted_rows(
        near_duplicate_classes(documents(spark, texts)), "doc_id", "kept"
    )
    assert actual == [(n, n % 4 != 1) for n in range(len(texts))]


def test_handles_duplicate_clusters_containing_most_rows(spark):
    texts = [
        text
        for n in range(700)
        for text in (
            random_text("a", 60),
            f"{random_text('b', 60)} {n}",
            random_text(n, 60),
        )
    ]
    clusters = collect_sorted_rows(
        near_duplicate_classes(documents(spark, texts)), "doc_id", "component_id"
    )
    assert clusters == [(n, n if n % 3 == 2 else n % 3) for n in range(len(texts))]


def test_scales_linearly_on_boilerplate_heavy_texts(spark, configure, tmp_path):
    def measure_materialised_rows(n_texts):
        texts = [
            random_text("passage", 30) + "".join(f" {n}.{i}" for i in range(1 + n % 12))
            for n in range(n_texts)
        ]
        build_clusters = partial(
            near_duplicate_classes,
            documents(spark, texts),
            MinHashSettings(block_size=4),
        )
        return count_materialised_rows(spark, build_clusters, tmp_path / str(n_texts))

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert measure_materialised_rows(2400) < 1.1 * 8 * measure_materialised_rows(300)


def test_finds_pairs_missed_by_representative_of_oversized_bucket(spark):
    # Every text has eight of the same twelve passages, so no shingle is rare and few pairs are similar.
    combinations = random.Random(3).sample(
        list(itertools.combinations(range(12), 8)), 40
    )
    texts = [
        " - - - - ".join(
            ["", *(random_text(passage_id, 12) for passage_id in combination), ""]
        )
        for combination in combinations
    ]
    clusters = near_duplicate_classes(
        documents(spark, texts), MinHashSettings(block_size=2)
    )
    assert_same_rows(clusters, brute_force_clusters(texts))


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    a, b = random_text("a", 50), random_text("b", 50)
    docs = documents(spark, [a, a, b, b, a, None], doc_id=[1, 1, 1, 2, None, 3])
    docs = (
        with_conflicting_columns(docs, "kept", "component_id", "value", "pool")
        .select("pool", "*")
        .drop("lang")
    )
    docs = docs.toDF("first", *docs.columns[1:])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, docs.where("doc_id IS DISTINCT FROM 2"))


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(near_duplicate_classes(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, larger_dir):
    assert_matches_corpus_sql(
        queries.near_duplicates(spark, larger_dir),
        larger_dir,
        queries.NEAR_DUPLICATES_SQL,
    )
