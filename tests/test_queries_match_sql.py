"""Queries return what their SQL and plain Python say they do, with the promised columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from starlode.plans.lineage import materialize
from starlode.queries.catalog import Query, all_queries, get_reference_sql
from tests.by_hand import EXPECTED, Tables
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.limits import lowered_limits

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

EXPECTED_RESULTS = ConfigParser()
EXPECTED_RESULTS.read(Path(__file__).with_name("result_columns.ini"))

# What the queries without SQL return for empty tables: one row per setting, or nothing.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_by_month": 1,
    "lsh_banding_sweep": 4,
    "als_parameter_search": 9,
    "suggestion_backtest": 3,
}


def submit_selected_checks(
    request, check: Callable[[Query], int]
) -> Iterator[dict[str, Future]]:
    """Check the selected queries of a test class side by side, as they mostly wait for Spark."""
    selected = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(check, QUERIES[name]) for name in names}
        pool.shutdown(cancel_futures=True)


def make_sql_check(spark, folder: str) -> Callable[[Query], int]:
    return lambda query: assert_matches_sql(
        query(spark, folder), get_reference_sql(query), folder
    )


@pytest.fixture(scope="class")
def on_sample(request, spark, sample_folder):
    yield from submit_selected_checks(request, make_sql_check(spark, sample_folder))


@pytest.fixture(scope="class")
def on_odd_rows(request, spark, odd_folder):
    def check(query: Query) -> int:
        if query.__name__ not in EXPECTED:
            return make_sql_check(spark, odd_folder)(query)
        result = materialize(query(spark, odd_folder))
        expected = list(EXPECTED[query.__name__](Tables(odd_folder)))
        assert_rows_equal(result, expected)
        if get_reference_sql(query):
            assert_matches_sql(result, get_reference_sql(query), odd_folder)
        return len(expected)

    with lowered_limits(spark):
        yield from submit_selected_checks(request, check)


@pytest.fixture(scope="class")
def on_nothing(request, spark, empty_folder):
    def check(query: Query) -> int:
        result = query(spark, empty_folder)
        if columns := EXPECTED_RESULTS["columns"].get(query.__name__):
            assert (
                result.schema.simpleString()
                == StructType.fromDDL(columns).simpleString()
            )
        if get_reference_sql(query):
            return assert_matches_sql(result, get_reference_sql(query), empty_folder)
        n_rows = len(result.collect())
        assert n_rows == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)
        return n_rows

    yield from submit_selected_checks(request, check)


class TestSampleData:
    @pytest.mark.parametrize("name", WITH_SQL)
    def test_matches_sql(self, on_sample, name):
        assert on_sample[name].result() > 0


class TestOddRowsOnThePathsForLargeInputs:
    @pytest.mark.parametrize("name", dict.fromkeys([*WITH_SQL, *EXPECTED]))
    def test_matches_sql_and_plain_python(self, on_odd_rows, name):
        assert on_odd_rows[name].result() > 0


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_gives_the_empty_result(self, on_nothing, name):
        on_nothing[name].result()


def test_suggestions_are_backtested_on_the_sample_as_in_plain_python(
    spark, sample_folder
):
    expected = list(EXPECTED["suggestion_backtest"](Tables(sample_folder)))
    assert all(n_hits > 0 for *_, n_hits in expected)
    assert_rows_equal(QUERIES["suggestion_backtest"](spark, sample_folder), expected)
