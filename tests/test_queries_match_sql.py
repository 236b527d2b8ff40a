"""Tests that each query with a reference SQL statement matches that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from kinetrace import queries
from tests.support import force_large_data_paths, assert_same_rows, run_sql


def _collect_queries_with_sql() -> dict:
    queries_by_name = {}
    for module_name in queries.QUERY_MODULES:
        members = vars(import_module(f"{queries.__name__}.{module_name}"))
        statements = {name: members.get(f"{name.upper()}_SQL") for name in members}
        queries_by_name |= {
            name: (members[name], sql) for name, sql in statements.items() if sql
        }
    return queries_by_name


QUERIES_WITH_SQL = _collect_queries_with_sql()

# One query for each code path that only runs for hot keys, large lookup tables or multiple range partitions.
QUERIES_WITH_LARGE_DATA_PATHS = (
    "chronological_split",
    "compare_models",
    "drop_short_tracks",
    "engineer_turn_features",
    "label_pedestrian_stops",
    "merge_highway_recordings",
    "order_frames",
    "precision_recall_curve",
    "read_track_files",
    "roc_curve",
    "sequence_overview",
    "stop_blocks",
    "stop_training_set",
    "stream_turn_windows",
    "track_sequences",
    "turn_labels_by_file",
    "turn_segments",
    "turn_windows",
    "unusable_annotations",
)


def _run_comparisons(request, spark, input_dir: str) -> dict:
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""

    def assert_matches_sql(name: str) -> None:
        query, sql = QUERIES_WITH_SQL[name]
        assert_same_rows(
            query(spark, input_dir), run_sql(sql, input_dir), tolerance=1e-6
        )

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_matches_sql, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def realistic(request, spark, data_dir):
    return _run_comparisons(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward(request, spark, odd_dir):
    return _run_comparisons(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty(request, spark, empty_dir):
    return _run_comparisons(request, spark, empty_dir)


@pytest.fixture(scope="module")
def huge(request, spark, odd_dir):
    with force_large_data_paths(spark):
        return _run_comparisons(request, spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_data(realistic, name):
    realistic[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(awkward, name):
    awkward[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(empty, name):
    empty[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_DATA_PATHS)
def test_matches_sql_on_large_data_paths(huge, name):
    huge[name].result()
