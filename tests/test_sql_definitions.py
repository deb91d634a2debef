"""Tests that every query with a SQL definition returns exactly the same result as that SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from voltspan.operators.timeline import MIN_HOT_ROWS_SETTING
from voltspan.plans.catalog import QUERIES

# These queries report on a fixed grid, so they return rows even for empty input.
FIXED_ROW_COUNTS = {"parking_threshold_sweep": 5, "charging_load_forecast": 168}


def get_sql_definition(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.fixture(scope="module")
def results(request, spark, medium_archive, awkward_archive, empty_archive):
    """Run the selected test cases concurrently, since a single small query leaves most cores idle.

    Queries on the edge-case archive (``awkward_archive``) run with hot key splitting enabled.
    """
    hot_key_spark = spark.newSession()
    hot_key_spark.conf.set(MIN_HOT_ROWS_SETTING, "1")
    inputs = {
        "sample": (spark, medium_archive),
        "awkward": (hot_key_spark, awkward_archive),
        "empty": (spark, empty_archive),
    }

    def run_query(name: str, dataset: str):
        spark_session, archive = inputs[dataset]
        return QUERIES[name](spark_session, archive).toArrow(), archive

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, case["name"], case["data"])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_definition(name)])
def test_query_matches_sql_definition(results, name, data):
    result, archive = results[name, data].result()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(get_sql_definition(name), archive))


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, name, data):
    result, _ = results[name, data].result()
    assert result.num_rows == FIXED_ROW_COUNTS.get(name, 0)
