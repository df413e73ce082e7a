"""Test that every catalog query returns the expected row count and a typed schema on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from airshed.queries import catalog
from airshed.queries.sql import build_statement
from tests.build import write_folder

QUERIES = catalog()

# Report queries return a fixed set of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_report": 4,
    "preprocess_full_run": 9,
    "quality_report": 16,
    "dataset_summary": 4,
    "cleaning_funnel": 9,
    "country_coverage": 1,
    "profile_repair_audit": 20,
}


@pytest.fixture(scope="module")
def folders(sample, odd, tmp_path_factory):
    return {
        "sample": sample,
        "odd": odd,
        "empty": write_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def running(request, spark, folders):
    """Submit the selected tests' queries to a thread pool, since a single query leaves most cores idle."""

    def run_query(name, tables="empty"):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        test.nodeid: pool.submit(run_query, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running) -> pa.Table:
    return running[request.node.nodeid].result()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_typed_result(result, name):
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert pa.null() not in result.schema.types
