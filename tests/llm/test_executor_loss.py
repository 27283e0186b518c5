"""Test that results can be recomputed after all executor state is lost."""

import pytest

from tests.test_executor_loss import simulate_executor_loss
from tillwatch.llm import queries


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicates, queries.source_mix]
)
def test_query_with_truncated_lineage_survives_executor_loss(
    spark, like_a_cluster, small, query
):
    result_df = query(spark, small)
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected != []
