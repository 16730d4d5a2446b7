"""Compare every exact query with its DuckDB reference SQL on realistic and adversarial data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.operators.sequences import SLICE_ROWS_SETTING
from tests.comparing import assert_same_rows, records, run_duckdb_query
from tests.stated_results import REFERENCE_QUERIES


@pytest.fixture(scope="module")
def results(request, spark, data_root, hostile_dir):
    """Run the selected comparisons concurrently, since one small query underutilizes the cores."""
    # Force large-scale query plans on the adversarial data: sliced groups and no broadcast joins.
    large_scale_session = spark.newSession()
    large_scale_session.conf.set(SLICE_ROWS_SETTING, "16")
    large_scale_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    setups = {
        "realistic": (spark, data_root / "sf0.01"),
        "hostile": (large_scale_session, hostile_dir),
    }

    def compute_actual_and_expected(query, tables: str):
        session, data_dir = setups[tables]
        return records(query(session, str(data_dir))), run_duckdb_query(
            REFERENCE_QUERIES[query], data_dir
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compute_actual_and_expected, **case
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["realistic", "hostile"])
def test_query_matches_reference_sql(results, query, tables):
    actual, expected = results[query, tables].result()
    assert expected, "an empty result would prove nothing"
    assert_same_rows(actual, expected)
