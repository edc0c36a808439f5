"""Test scans and shuffles in the physical plans of the main queries."""

import re

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from tests.datasets import EXAMPLE_GOODS
from tests.support import (
    make_export_row,
    frame_of,
    get_physical_plan,
    count_materialised_rows,
    collect_sorted_rows,
)
from tradeloom import schemas
from tradeloom.operators import exports, partners
from tradeloom.operators.cleaning import clean_goods, clean_trade
from tradeloom.queries.catalog import all_queries
from tradeloom.queries.common import load_trade
from tradeloom.streaming.inbox import arriving_facts
from tradeloom.streaming.reports import TopExportJob


@pytest.fixture
def plan(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: get_physical_plan(all_queries()[name].run(spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "clean_trade",
        "labelled_facts",
        "export_outliers",
        "csv_scan",
        "csv_load_by_header",
    ],
)
def test_row_level_queries_do_not_shuffle(plan, name):
    assert not re.search(r"\bExchange\b", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "top_partners",
        "format_measures",
        "period_change",
        "partner_side_by_side",
        "top_export_by_annual_sum",
        "cleaning_audit",
        "totals_reconciliation",
        "distinct_rows",
        "partner_rank_movement",
        "trade_subtotals",
        "top_markets_per_good",
        "rolling_annual_totals",
        "seasonal_factors",
        "trend_streaks",
        "growth_contribution",
        "export_concentration",
    ],
)
def test_facts_are_scanned_once_and_aggregated_before_any_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert "HashAggregate" in plan_text[plan_text.rindex("Exchange") :]


@pytest.mark.parametrize("name", ["preview_rows", "top_partners", "format_measures"])
def test_top_n_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_ranking_uses_partial_window_group_limit(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_export_by_annual_sum"))


def test_unused_columns_are_pruned(plan):
    assert "ReadSchema: struct<country_code:string,value:decimal(18,2)>" in plan(
        "top_partners"
    )


def test_filters_are_pushed_down_to_scan(plan):
    pushed_filters = plan("top_export_by_annual_sum").split("PushedFilters")[1]
    assert (
        "EqualTo(account,Exports)" in pushed_filters
        and "EqualTo(product_type,Goods)" in pushed_filters
    )


def test_fanout_pushes_down_partner_filter_and_avoids_joins(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plan_text = get_physical_plan(
        partners.partner_trend(load_trade(spark, sample_dir), ("CN", "AU"), fanout=True)
    )
    assert "Join" not in plan_text
    assert "In(country_code, [AU,CN])" in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "category_means",
        "top_service_deviation",
        "export_churn",
        "approx_frequent_flows",
    ],
)
def test_simple_aggregations_are_not_eagerly_materialised(plan, name):
    assert "ExistingRDD" not in plan(name)


def test_top_export_report_materialises_only_aggregates_and_top_rows(
    spark, facts_of, tmp_path
):
    facts_df = facts_of(
        [
            make_export_row(202003, "CN" if n % 3 else "AU", n, status=f"note {n}")
            for n in range(20_000)
        ]
    )
    facts_df.withColumn("row_id", monotonically_increasing_id()).repartition(
        4
    ).write.parquet(str(tmp_path / "inbox"))
    facts_df = spark.read.parquet(str(tmp_path / "inbox"))
    goods_df = clean_goods(frame_of(spark, EXAMPLE_GOODS, schemas.GOODS_CLASSES))
    job = TopExportJob(spark, str(tmp_path / "home"), goods_df)
    actions = {
        "rows": lambda: exports.top_export_rows(clean_trade(facts_df)).collect(),
        "report": lambda: exports.top_export_deviation(
            clean_trade(facts_df), goods_df
        ).collect(),
        "stream": lambda: job.catch_up(
            arriving_facts(spark, str(tmp_path / "inbox"), schema=facts_df.schema)
        ),
    }
    for name, action in actions.items():
        assert 0 < count_materialised_rows(spark, action, tmp_path / name) < 100
    assert collect_sorted_rows(job.report(), "country_code", "value") == [
        ("AU", 19_998),
        ("CN", 19_999),
    ]
    assert "row_id" in job.report().columns
