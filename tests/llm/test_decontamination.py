"""Tests for template matching, using worked examples and a naive n-gram search. The questions are synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame_of, collect_sorted_rows
from tradeloom.llm import decontamination, queries
from tradeloom.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tradeloom.llm.templates import build_template_variants
from tradeloom.llm.texts import iter_text_chunks

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} to visit {1}, and then {4} walks {5} back with {3}. How far does {6} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "Ben", "3 miles", "Anna", "Ben", "3 miles", "Anna"
)
SHORT_QUESTION = "Who wrote the second letter to Oslo?"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, random_text("item", 40)),
        (4, "too short"),
        (5, None),
        (6, ""),
    ]
    return with_conflicting_columns(
        frame_of(spark, [*items, (None, random_text("no id", 40))], BENCHMARK_SCHEMA),
        "id",
        "window",
        "doc_id",
    )


@pytest.fixture
def found_in(spark, benchmark):
    def find_matches(*passages):
        texts = [
            f"{random_text(n, 30)} {passage} {random_text(-n - 1, 30)}"
            for n, passage in enumerate(passages)
        ]
        pairs = find_contamination(documents(spark, texts), benchmark)
        return collect_sorted_rows(pairs, "doc_id", "item_id", "reparameterised")

    return find_matches


def test_matching_ignores_case_and_punctuation(found_in):
    copies = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.title(),
        f"“{ORIGINAL_QUESTION}”".replace(" ", "***\n"),
    ]
    assert found_in(*copies, SHORT_QUESTION, "too short") == [
        *[(n, 1, False) for n in range(5)],
        (5, 2, False),
    ]


def test_matches_questions_with_substituted_names_numbers_and_units(found_in):
    assert found_in(
        QUESTION_TEMPLATE.format(
            "Élodie", "Жора", "1,250.5km", "Élodie", "Жора", "1,250.5km", "Élodie"
        ),
        QUESTION_TEMPLATE.format(
            "Ben", "Anna", "twenty-five feet", "Ben", "Anna", "twenty-five feet", "Ben"
        ),
        SHORT_QUESTION.replace("Oslo", "Lima"),
    ) == [(0, 1, True), (1, 1, True), (2, 2, True)]


def test_inconsistent_slot_values_do_not_match(found_in):
    all_distinct_values = QUESTION_TEMPLATE.format(
        "Cleo", "Dan", "4 km", "Eve", "Finn", "9 yards", "Gus"
    )
    merged_names = QUESTION_TEMPLATE.format(
        "Cleo", "Cleo", "4 km", "Cleo", "Cleo", "4 km", "Cleo"
    )
    wrong_types = QUESTION_TEMPLATE.format(
        "7", "8", "Far Away", "7", "8", "Far Away", "7"
    )
    assert found_in(all_distinct_values, merged_names, wrong_types) == []


def test_match_requires_minimum_overlap_and_allows_gaps(found_in):
    words = random_text("item", 40).split()
    passages = [
        words[5:18],
        words[5:17],
        [*words[:8], "interruption", *words[8:16]],
        random_text("no id", 40).split(),
    ]
    assert found_in(*map(" ".join, passages)) == [(0, 3, False), (2, 3, False)]


def test_shared_text_matches_every_item_containing_it(spark):
    prefix = random_text("lead-in", 10)
    suffix = random_text("closing", 15)
    items = [f"{prefix} {random_text(n, 20)}" for n in range(30)] + [
        f"{random_text(n, n)} {suffix}" for n in range(30, 60)
    ]
    items += [ORIGINAL_QUESTION.replace("3", str(n)) for n in range(60, 90)] + [
        ORIGINAL_QUESTION.replace("3", "4", 1)
    ]
    distinct_numbers = QUESTION_TEMPLATE.format(
        "Cleo", "Dan", "1 km", "Cleo", "Dan", "2 km", "Cleo"
    )
    texts = [
        prefix,
        f"{prefix} {random_text(17, 3)}",
        suffix,
        items[45],
        items[77],
        distinct_numbers,
    ]
    docs = documents(spark, texts)
    benchmark = frame_of(spark, enumerate(items), BENCHMARK_SCHEMA)
    low_limit_pairs, high_limit_pairs = (
        collect_sorted_rows(
            find_contamination(
                docs, benchmark, MatchRules(max_conflict_percent=0, common_items=limit)
            )
        )
        for limit in (8, len(items))
    )
    assert low_limit_pairs == high_limit_pairs and len(high_limit_pairs) > 90
    assert (
        {pair[0] for pair in low_limit_pairs}
        == {pair[0] for pair in high_limit_pairs}
        == {1, 2, 3, 4, 5}
    )
    assert {(1, 17), (2, 30), (3, 45), (4, 77), (5, 90)} <= {
        pair[:2] for pair in low_limit_pairs
    }


def test_counts_template_variants_without_materialising_all_pairs(spark):
    benchmark = frame_of(
        spark,
        [(n, ORIGINAL_QUESTION.replace("3", str(n))) for n in range(10, 1010)],
        BENCHMARK_SCHEMA,
    )
    docs = documents(spark, [ORIGINAL_QUESTION])
    assert collect_sorted_rows(flag_contamination(docs, benchmark)) == [
        (0, True, 1000, 10, 1.0, True)
    ]
    pairs, _ = decontamination._pairs(docs, benchmark, MatchRules(), list_all=False)
    assert pairs.count() < 10


def test_match_count_and_best_item_are_independent_of_common_items_limit(spark):
    suffix = random_text("closing", 15)
    story_template = (
        "{} " + random_text("story", 8) + " {} " + random_text("goes on", 6)
    )
    price_template = random_text("price", 6) + " {} " + random_text("of it", 6)
    items = [(n, f"{random_text(n, 20 - n)} {suffix}") for n in range(10)]
    items += [
        (n, f"{story_template.format(n, n + 100)} {random_text(n, n - 9)} {n}")
        for n in range(10, 20)
    ]
    items += [
        (n, price_template.format(f"Mary {random_text(n, 1).title()}"))
        for n in range(20, 30)
    ]
    items += [
        (30, f"{random_text(30, 25)} {suffix}"),
        (30, f"{suffix} {random_text(31, 60)}"),
    ]
    shortest_item_conflict = f"{story_template.format(1, 2)} {random_text(10, 1)} 3"
    texts = [
        suffix,
        shortest_item_conflict,
        price_template.format(random_text(20, 1).title()),
        items[3][1],
    ]
    docs = documents(spark, texts)
    benchmark = frame_of(spark, items, BENCHMARK_SCHEMA)
    for limit in (1, 8, len(items)):
        assert collect_sorted_rows(
            flag_contamination(docs, benchmark, MatchRules(common_items=limit))
        ) == [
            (0, True, 11, 9, 15 / 26, False),
            (1, True, 9, 11, 16 / 19, True),
            (2, True, 10, 20, 1.0, False),
            (3, True, 11, 3, 1.0, False),
        ]


def test_items_without_spaces_are_matched_by_character(spark):
    benchmark = frame_of(
        spark, [(1, "小狗有3个苹果，吃了1个以后还剩下几个苹果？")], BENCHMARK_SCHEMA
    )
    docs = documents(spark, ["今天的题目是小狗有25个苹果。吃了7个以后还剩下几个苹果呢"])
    assert collect_sorted_rows(
        find_contamination(docs, benchmark), "item_id", "coverage", "reparameterised"
    ) == [(1, 1.0, True)]


def test_number_tokens_do_not_cross_text_boundaries():
    ((_, chunk),) = iter_text_chunks(pa.array(["1.", "1", ",1"]))
    assert (
        len(
            {
                tuple(spellings)
                for variant in build_template_variants(chunk)
                for spellings in variant.spellings
            }
        )
        == 1
    )


def test_tokenization_is_independent_of_adjacent_texts():
    def tokenize(texts):
        ((_, chunk),) = iter_text_chunks(pa.array(texts))
        rows = [
            zip(variant.spellings, variant.spellings.like(variant.kinds))
            for variant in build_template_variants(chunk)
        ]
        return [
            [(list(spellings), list(kinds)) for spellings, kinds in text_variants]
            for text_variants in zip(*rows)
        ]

    texts = [
        "pay $",
        "5",
        "% off",
        "Mary ",
        "Jane",
        "",
        "$3",
        "€4 5%",
        "km",
        "2",
        "miles",
    ]
    assert tokenize(texts) == [tokenize([text, "end"])[0] for text in texts]


def test_matches_verbatim_copy_when_item_is_mostly_slots(spark):
    items = [
        "Add 3 m, 4 cm, 5 km, 7 mm, 9 ft, 2 yd and 8 mi.",
        "Sort: 14, 3, 99, 27, 8, 51, 60, 2, 77, 35, 41, 19, 86",
    ]
    variants = [
        "Add 1 m, 1 cm, 2 km, 3 mm, 5 ft, 8 yd and 13 mi.",
        "Sort: 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13",
    ]
    docs = documents(
        spark,
        [
            f"{random_text(1, 20)} {passage} {random_text(2, 20)}"
            for passage in items + variants
        ],
    )
    pairs = find_contamination(
        docs, frame_of(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(
        pairs, "doc_id", "item_id", "coverage", "reparameterised"
    ) == [(n, n, 1.0, False) for n in (0, 1)]


def test_matches_questions_with_adjacent_slots(spark):
    short_template = "{} paid {} ${} for {} apples, so what does each cost?"
    dense_template = "{} gave {} ${}, {} ${} and {} ${}, so who has most?"
    items = [
        short_template.format("Tom", "Anna", 5, 3),
        dense_template.format("Tom", "Anna", 5, "Ben", 6, "Cleo", 7),
    ]
    variants = [
        short_template.format("Max", "Lena", 8, 4),
        dense_template.format("Max", "Lena", 1, "Dan", 2, "Eve", 3),
    ]
    docs = documents(spark, [*variants, short_template.format("Max", "Max", 8, 4)])
    benchmark = frame_of(spark, enumerate(items), BENCHMARK_SCHEMA)
    pairs = find_contamination(docs, benchmark)
    assert collect_sorted_rows(
        pairs, "doc_id", "item_id", "coverage", "reparameterised"
    ) == [(n, n, 1.0, True) for n in (0, 1)]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark), "doc_id") == [(2,)]


def test_matches_questions_with_multiword_names_and_unit_symbols(found_in):
    assert found_in(
        QUESTION_TEMPLATE.format(
            "Mary Jane",
            "Jean-Luc",
            "4 km",
            "Mary Jane",
            "Jean-Luc",
            "4 km",
            "Mary Jane",
        ),
        QUESTION_TEMPLATE.format(
            "Question Cleo", "Dan", "€7", "Cleo", "Dan", "7€", "Cleo"
        ),
        QUESTION_TEMPLATE.format(
            "cleo", "dan", "$2 million", "cleo", "dan", "$2 million", "cleo"
        ),
        QUESTION_TEMPLATE.format(
            "anna", "ben", "$2 million", "anna", "ben", "$2 million", "anna"
        ),
    ) == [(0, 1, True), (1, 1, True), (3, 1, True)]


def test_keeps_edge_case_rows_and_drops_all_rows_of_contaminated_ids(spark, benchmark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(1, 200_000)} {ORIGINAL_QUESTION}",
        "clean",
        f"{ORIGINAL_QUESTION} " * 50,
        ORIGINAL_QUESTION,
    ]
    docs = documents(
        spark, texts, doc_id=[*range(len(EDGE_CASE_TEXTS)), 50, 50, 60, None]
    )
    docs = with_conflicting_columns(docs, "id", "item_id", "window", "contaminated")
    assert_same_rows(
        drop_contaminated(docs, benchmark), docs.where("doc_id IS NULL OR doc_id < 50")
    )


def test_ties_and_empty_tables(spark, benchmark):
    docs = documents(spark, [ORIGINAL_QUESTION])
    duplicate_items = frame_of(
        spark, [(9, ORIGINAL_QUESTION), (8, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA
    )
    assert collect_sorted_rows(flag_contamination(docs, duplicate_items)) == [
        (0, True, 2, 8, 1.0, False)
    ]
    assert collect_sorted_rows(flag_contamination(docs, duplicate_items.limit(0))) == [
        (0, False, 0, None, 0.0, False)
    ]
    assert (
        collect_sorted_rows(flag_contamination(documents(spark, []), benchmark)) == []
    )


def test_query_matches_naive_ngram_search(spark, larger_dir):
    def iter_ngram_sets(table):
        for row_id, text in zip(
            *pq.read_table(f"{larger_dir}/{table}.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        ):
            words = re.findall(r"\w+", text.lower())
            yield row_id, {
                tuple(words[start : start + 13]) for start in range(len(words) - 12)
            }

    benchmark_ngrams = set().union(*dict(iter_ngram_sets("benchmark")).values())
    expected = [
        (doc_id, bool(ngrams & benchmark_ngrams))
        for doc_id, ngrams in iter_ngram_sets("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, larger_dir).select("doc_id", "contaminated"),
        expected,
    )
