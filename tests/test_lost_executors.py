"""Tests that results can be recomputed after an executor's shuffle files and cached blocks are lost."""

import pytest

from leadflow.operators.ordered import HOT_KEY_ROWS_SETTING
from leadflow.queries import queries
from leadflow.session import overridden
from tests.brute_force import EXPECTED
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "contact_identity_clusters",
        "multi_round_tool_loop",
        "point_in_time_enrichment",
        "review_summary_tree",
    ],
)
def test_multi_pass_query_recovers_from_executor_loss(spark, odd, name):
    with overridden(spark, {HOT_KEY_ROWS_SETTING: "20"}):
        result = queries()[name](spark, odd.folder)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result, EXPECTED[name].rows(odd))
