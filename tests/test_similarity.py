"""Tests for blockwise partner similarity and connected components."""

import itertools
import random

import pytest

from tests.datasets import QUARTERS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_export_row,
    frame_of,
    collect_sorted_rows,
)
from tradeloom.operators import series, similarity
from tradeloom.operators.components import connected_components
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import load_trade
from tradeloom.queries.similarity import (
    CORRELATIONS_CTES,
    PARTNER_GROUPS_SQL,
    SIMILAR_PARTNERS_SQL,
)

SQL = {
    "similar_partners": SIMILAR_PARTNERS_SQL,
    "partner_groups": PARTNER_GROUPS_SQL,
    "partner_correlation": f"WITH {CORRELATIONS_CTES} FROM correlations WHERE country_a < country_b",
}


@pytest.mark.parametrize("name", SQL)
def test_small_block_size_matches_all_pairs_sql(spark, sample_dir, name):
    result_df = getattr(similarity, name)(load_trade(spark, sample_dir), block_size=40)
    assert_matches_sql(cast_numeric_for_output(result_df), sample_dir, SQL[name])


def test_similar_partners_breaks_ties_by_code_point_and_excludes_disjoint_baskets(
    trade_of,
):
    tied_rows = [
        make_export_row(202003, partner, value)
        for value, partner in enumerate(["😀", "\uffee", "b", "B", "A"], 1)
    ]
    neighbours_df = similarity.similar_partners(
        trade_of([*tied_rows, make_export_row(202003, "0", 1, "9901")]),
        k=4,
        block_size=2,
    )
    neighbours_of_a = collect_sorted_rows(
        neighbours_df.where("country_code = 'A'"), "pos", "other_country"
    )
    assert neighbours_of_a == [(1, "B"), (2, "b"), (3, "\uffee"), (4, "😀")]
    assert neighbours_df.where("'0' IN (country_code, other_country)").isEmpty()


def test_similar_partners_handles_baskets_spanning_multiple_column_chunks(trade_of):
    rows = [make_export_row(202003, "A", 1, f"C{n:05}") for n in range(6000)]
    rows += [make_export_row(202003, "B", 1, f"C{n:05}") for n in range(0, 6000, 4)]
    assert_same_rows(
        similarity.similar_partners(trade_of(rows)),
        [(2020, "A", 1, "B", 0.5), (2020, "B", 1, "A", 0.5)],
    )


def test_partner_groups_are_transitive(trade_of):
    # Each partner buys ten goods, nine of them in common with the next partner.
    partner_codes = random.Random(1).sample([f"P{n:02}" for n in range(30)], 30)
    rows = [
        make_export_row(202003, partner, 1, f"{start + n:02}")
        for start, partner in enumerate(partner_codes)
        for n in range(10)
    ]
    groups_df = similarity.partner_groups(
        trade_of([*rows, make_export_row(202003, "ZZ", 1, "99")]), 0.85, block_size=4
    )
    assert collect_sorted_rows(groups_df) == [
        *[(2020, partner, "P00", 30) for partner in sorted(partner_codes)],
        (2020, "ZZ", "ZZ", 1),
    ]


def test_correlation_is_null_when_changes_have_zero_variance(trade_of):
    totals = {
        "UP": [f"0.{n}" for n in range(9)],
        "A": [n * n for n in range(9)],
        "B": [-n * n for n in range(9)],
    }
    trade_df = trade_of(
        [
            make_export_row(period, partner, value)
            for partner in totals
            for period, value in zip(QUARTERS, totals[partner])
        ]
    )
    expected = [
        ("A", "B", 8, 0, -1.0),
        ("A", "UP", 8, 8, None),
        ("B", "UP", 8, 0, None),
    ]
    assert_same_rows(similarity.partner_correlation(trade_df), expected)
    assert_same_rows(
        series.leader_correlation(trade_df, n_leaders=1),
        [("B", "A", 8, 0, -1.0), ("UP", "A", 8, 8, None)],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    graphs = {
        "chain": list(itertools.pairwise(rng.sample(range(64), 64))),
        "star": [(99, leaf) for leaf in range(50)],
        "random": [(rng.randrange(120), rng.randrange(120)) for _ in range(80)],
    }
    expected = []
    for name, edges in graphs.items():
        component_by_node = {node: {node} for edge in edges for node in edge}
        for src, dst in edges:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(nodes))
            for node, nodes in component_by_node.items()
            if node != min(nodes)
        ]
    rows = [(name, *edge) for name in graphs for edge in graphs[name]]
    assert_same_rows(
        connected_components(
            frame_of(spark, rows, "graph string, node int, root int"), ["graph"]
        ),
        expected,
    )
