"""Verify each named query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from dealflow import catalog
from tests.support import (
    assert_same_rows,
    use_non_utc_time_zone,
    like_large_tables,
    run_sql,
    sample_folder,
)

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.has_sql(name)]


@contextmanager
def running(spark, request, folder):
    """Run the queries for a class's selected tests concurrently, since a single query leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(result, query_name, folder):
    assert_same_rows(result, run_sql(folder, catalog.get_query_sql(query_name)))


@pytest.fixture(scope="class")
def sample_results(spark, request):
    with running(spark, request, sample_folder("sf0.01")) as futures:
        yield futures


@pytest.fixture(scope="class")
def awkward_results(spark, request, awkward_folder):
    with like_large_tables(spark), use_non_utc_time_zone(spark), running(
        spark, request, awkward_folder
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def empty_results(spark, request, empty_folder):
    with running(spark, request, empty_folder) as futures:
        yield futures


class TestSampleTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, name, sample_results):
        result = sample_results[name].result()
        assert result.num_rows > 0
        assert_matches_sql(result, name, sample_folder("sf0.01"))


class TestAwkwardTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, name, awkward_results, awkward_folder):
        result = awkward_results[name].result()
        assert result.num_rows > 0
        assert_matches_sql(result, name, awkward_folder)


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, name, empty_results, empty_folder):
        result = empty_results[name].result()
        if catalog.has_sql(name):
            assert_matches_sql(result, name, empty_folder)
        else:
            assert result.num_rows == 0
