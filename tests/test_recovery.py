"""Test that results do not depend on executor-local state."""

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tradeloom.queries.catalog import all_queries


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle outputs and remove all cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "top_export_deviation_pct",
        "clipped_category_means",
        "stratified_sample",
        "partner_groups",
        "partner_segments",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, name):
    result_df = all_queries()[name].run(spark, awkward_dir)
    expected = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", ["clipped_category_means", "ingest_clean_stage"])
def test_jobs_do_not_leak_cached_rdds(spark, awkward_dir, name):
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    all_queries()[name].run(spark, awkward_dir)
    assert set(spark._jsc.getPersistentRDDs()) <= initial_rdd_ids
