"""Tests comparing catalog queries with their reference SQL, where a SQL equivalent exists."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from gaugeline.queries import forecasts
from gaugeline.queries.catalog import all_queries
from tests.support.archives import make_edge_case_tables, write_archive
from tests.support.compare import assert_same_rows, run_duckdb

QUERIES = all_queries()
EXACT_FORECASTS = {
    "approx_forecast_all_sites": forecasts.EXACT_FORECAST_ALL_SITES_SQL,
    "leave_one_station_out": forecasts.EXACT_LEAVE_ONE_STATION_OUT_SQL,
}
# These queries return invalid records unchanged, including NaN values.
QUERIES_ALLOWING_NAN = {"temperature_quality_job"}
# Expected row counts on empty input for estimates and fitted models. Other test modules check their values.
WITHOUT_SQL = {
    "learned_temperature_forecast": 0,
    "refine_bandwidths": 1,
    "temperature_regression": 7,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def archive(kind, spark, sample_archive, tmp_path_factory) -> str:
    if kind == "sample":
        return sample_archive
    return write_archive(
        tmp_path_factory.mktemp(kind),
        make_edge_case_tables() if kind == "awkward" else {},
    )


@pytest.fixture(scope="module")
def results(request, spark, archive) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since query planning dominates runtime on small data."""
    selected_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    )

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, archive).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_FORECASTS)
def test_network_forecast_matches_exact_sql_within_tolerance(name, archive, results):
    assert_same_rows(
        results[name].result(), run_duckdb(EXACT_FORECASTS[name], archive), within=0.05
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_returns_expected_row_count(name, kind, results):
    row_count = results[name].result().num_rows
    assert row_count == WITHOUT_SQL[name] if kind == "empty" else row_count > 0
