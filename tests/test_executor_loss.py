"""Tests that query results can be recomputed after executor loss."""

import pytest

from tillwatch.plans.catalog import QUERIES


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "name",
    ["pr_curve", "rolling_latency", "alert_rings", "alerted_funds_trace", "fit_forest"],
)
def test_query_with_truncated_lineage_recovers_from_executor_loss(
    spark, like_a_cluster, odd, name
):
    result_df = QUERIES[name](spark, odd)
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected != []
