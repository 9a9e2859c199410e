"""Tests that every catalog query returns the expected row count on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import QUERIES

# These queries report on a fixed set of items, so they return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_order_counts": 1,
    "build_layers": 11,
    "check_key_constraints": 13,
    "check_violations": 7,
    "dimension_checks": 22,
    "full_refresh_run": 12,
    "mart_checks": 24,
    "mart_reconciliation": 8,
    "orders_checks": 17,
    "quality_report": 71,
    "raw_column_profile": 11,
    "raw_layer_checks": 8,
    "rerun_load_and_build": 2,
    "revenue_map": 1,
    "sales_kpis": 1,
}


@pytest.fixture(scope="module")
def running(request, spark):
    """Start this module's selected queries concurrently, since one query leaves most cores idle."""
    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    inputs = [
        (case["name"], request.getfixturevalue(f"{case['data_dir']}_dir"))
        for case in cases
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data_dir): pool.submit(QUERIES[name], spark, data_dir)
        for name, data_dir in inputs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_dir", ["empty"], indirect=True)
@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(running, name, data_dir):
    assert len(
        running[name, data_dir].result().collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
