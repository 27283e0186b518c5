"""Tests that each catalog query with reference SQL matches DuckDB's result for that SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, run_sql, settings
from tillwatch.plans.catalog import QUERIES

# These queries require data and raise ValueError on empty input.
QUERIES_REQUIRING_EXAMPLES = {
    "fit_forest",
    "forest_size_search",
    "model_promotion_job",
    "novel_fraud_benchmark",
    "rule_evaluation_report",
    "train_model_job",
    "train_publish_score_job",
    "unlabelled_outliers",
}


def get_reference_sql(query_name):
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def submit_queries(request, spark, data_dir):
    """Yield a test class's query futures by name. Queries run concurrently because small ones leave cores idle."""
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_ordinary(request, spark, medium):
    yield from submit_queries(request, spark, medium)


@pytest.fixture(scope="class")
def on_odd(request, spark, odd):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield from submit_queries(request, spark, odd)


@pytest.fixture(scope="class")
def on_empty(request, spark, empty):
    yield from submit_queries(request, spark, empty)


class TestOrdinaryTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_result(self, on_ordinary, medium, name):
        assert_same_rows(
            on_ordinary[name].result(), run_sql(get_reference_sql(name), medium)
        )


class TestOddTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_result(self, on_odd, odd, name):
        expected = run_sql(get_reference_sql(name), odd)
        assert expected.num_rows
        assert_same_rows(on_odd[name].result(), expected)


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, on_empty, empty, name):
        if name in QUERIES_REQUIRING_EXAMPLES:
            with pytest.raises(ValueError, match="takes"):
                on_empty[name].result()
        elif name in QUERIES_WITH_SQL:
            assert_same_rows(
                on_empty[name].result(), run_sql(get_reference_sql(name), empty)
            )
        else:
            assert on_empty[name].result().num_rows == 0
