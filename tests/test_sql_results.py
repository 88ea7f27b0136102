"""Check that each query with a SQL statement returns the same rows as that statement run in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from reelwright.commands import discover_commands
from reelwright.sql_files import statement_names
from tests.support import assert_same_rows, expected_result

QUERIES = discover_commands()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & statement_names())
# Reports must produce output even when the input is empty.
REPORTS = [
    "activity_distribution",
    "data_quality_report",
    "dataset_info",
    "enrichment_summary",
    "etl_full_load",
    "exploration_report",
    "feature_availability",
    "genre_pattern_statistics",
    "hybrid_weight_search",
    "integrity_checks",
    "split_overlap_report",
]
CASES = [
    (folder, name) for folder in ("medium_dir", "odd_dir") for name in QUERIES_WITH_SQL
]
CASES += [("empty_dir", name) for name in REPORTS]


@pytest.fixture(scope="module")
def results(
    spark, request, medium_dir, odd_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since Spark scheduling overhead dominates small queries."""
    input_dirs = {"medium_dir": medium_dir, "odd_dir": odd_dir, "empty_dir": empty_dir}

    def run_query(folder: str, name: str) -> pa.Table:
        return QUERIES[name](spark, input_dirs[folder]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["folder"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_query_matches_reference_sql(results, request, folder, name):
    assert_same_rows(
        results[folder, name].result(),
        expected_result(name, request.getfixturevalue(folder)),
    )
