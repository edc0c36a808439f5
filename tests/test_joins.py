"""Test lookup joins above and below the broadcast threshold."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame_of,
    get_physical_plan,
    collect_sorted_rows,
)
from tradeloom.operators import joins
from tradeloom.operators.joins import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    Lookup,
    join_lookup,
)
from tradeloom.queries.catalog import all_queries


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(9000, numPartitions=30).select(key.alias("key"))


@pytest.fixture
def labels(spark):
    rows = [(0, "hot"), (1, "one"), (1, "uno"), (None, "none"), (-1, "unused")]
    return frame_of(spark, rows, "key long, label string")


@pytest.fixture
def no_broadcasts(configure):
    configure(BROADCAST_BYTES_SETTING, 0)
    configure(ROWS_PER_TASK_SETTING, 20)


def test_lookup_is_broadcast_only_up_to_threshold(configure, skewed, labels):
    lookup = Lookup(labels)
    configure(BROADCAST_BYTES_SETTING, lookup.size_in_bytes)
    assert "SortMergeJoin" not in get_physical_plan(lookup.join(skewed, ["key"]))
    configure(BROADCAST_BYTES_SETTING, lookup.size_in_bytes - 1)
    assert "SortMergeJoin" in get_physical_plan(lookup.join(skewed, ["key"]))


def test_lookup_size_includes_string_bytes(spark):
    assert Lookup(spark.range(3).select(repeat(lit("é"), 1000))).size_in_bytes > 6000
    assert Lookup(spark.range(0)).is_empty


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcasts, skewed, labels, how):
    assert_same_rows(
        join_lookup(skewed, labels, ["key"], how), skewed.join(labels, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(
    no_broadcasts, configure, skewed, labels
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    partition_counts_df = (
        join_lookup(skewed, labels, ["key"], "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1000


def test_hot_key_list_is_bounded_and_complete(
    no_broadcasts, configure, skewed, labels, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 64)
    monkeypatch.setattr(joins, "_MOST_HOT_KEYS", 30)
    repeated_keys_df = skewed.withColumn("key", col("key") % 100)
    partition_counts_df = (
        join_lookup(repeated_keys_df, labels, ["key"], "left")
        .groupBy("key", spark_partition_id())
        .count()
    )
    assert collect_sorted_rows(
        partition_counts_df.groupBy("key").count().where("count > 1"), "key"
    ) == [(0,), (None,)]
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1000


def test_rejects_join_types_that_would_duplicate_salted_rows(skewed, labels):
    with pytest.raises(ValueError):
        join_lookup(skewed, labels, ["key"], "full")


@pytest.mark.parametrize(
    "name",
    [
        "top_export_deviation",
        "labelled_facts",
        "export_outliers",
        "top_export_percentile",
        "csv_load_by_header",
        "duplicate_deliveries",
        "report_refresh_diff",
    ],
)
def test_queries_match_sql_with_broadcast_disabled(
    spark, no_broadcasts, configure, awkward_dir, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    query = all_queries()[name]
    assert_matches_sql(query.run(spark, awkward_dir), awkward_dir, query.sql)
