"""Tests for every built-in report on three lakes: realistic data, edge cases under stress, and no data.

Reports with a deterministic result are compared with their SQL definitions. The others are checked against their
guarantees by brute force.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lakesounder.queries import all_queries
from lakesounder.queries.definitions import sql_definition
from tests.comparing import assert_tables_equal, run_sql
from tests.promises import GUARANTEE_CHECKS

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Precompute the selected reports concurrently, since a single report leaves most cores idle."""

    def run_report(name, lake):
        return QUERIES[name](lake.spark, lake.folder).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_report"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["lake"]): pool.submit(
            run_report, case["name"], request.getfixturevalue(case["lake"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("lake", ["sample_lake", "strained_lake", "empty_lake"])
def test_report(lake, name, results, request):
    actual = results[name, lake].result()
    lake_dir = request.getfixturevalue(lake).folder
    if definition := sql_definition(QUERIES[name]):
        assert_tables_equal(actual, run_sql(lake_dir, definition))
    else:
        GUARANTEE_CHECKS[name](actual.to_pylist(), lake_dir)
    if lake != "empty_lake":
        assert actual.num_rows > 0
