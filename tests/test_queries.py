"""Tests for every named query on sample data, edge-case data (using large-scale query plans) and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse.analytics import sql as analytics_sql
from farehouse.plans import sql as plans_sql
from farehouse.quality import sql as quality_sql
from farehouse.queries import QUERIES
from farehouse.reports import sql as reports_sql
from tests.compare import (
    assert_matches_sql,
    get_query_plan,
    collect_rows,
    watching_writes,
)

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (plans_sql, reports_sql, quality_sql, analytics_sql)
    if hasattr(module, name.upper())
}
SQL_STATEMENTS["gold_layer_publish"] = reports_sql.REPORT_MANIFEST

# Queries with no SQL equivalent, mapped to the number of leading columns that form their unique key.
# Their values are checked in test_sketches, test_iterative and test_models.
KEY_WIDTHS = {
    "approx_active_users": 3,
    "approx_fare_quantiles": 2,
    "approx_heavy_riders": 2,
    "city_flow_rank": 1,
    "driver_adjusted_completion": 1,
    "cancellation_risk_model": 1,
    "city_demand_forecast": 2,
    "fare_imputation_model": 1,
    "payment_method_model": 1,
    "rider_segments": 1,
    "trip_anomaly_scores": 1,
}
SESSION_FIXTURES = {"small": "spark", "awkward": "large_scale", "empty": "spark"}


def check_plan(plan: str) -> None:
    for slow_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "Coalesce 1",
    ):
        assert slow_operator not in plan


def check(session, data_dir: str, name: str, expect_rows: bool) -> None:
    result_df = QUERIES[name](session, data_dir)
    check_plan(get_query_plan(result_df))
    if name in KEY_WIDTHS:
        rows = collect_rows(result_df)
        assert len(rows) == len({row[: KEY_WIDTHS[name]] for row in rows})
    else:
        rows = assert_matches_sql(result_df, data_dir, SQL_STATEMENTS[name])
    assert (
        rows or not expect_rows
    ), "the awkward extract should give every query something to find"


@pytest.fixture(scope="module", params=SESSION_FIXTURES)
def outcomes(request):
    """Check the selected queries concurrently, since a single query would leave most cores idle."""
    session = request.getfixturevalue(SESSION_FIXTURES[request.param])
    data_dir = request.getfixturevalue(f"{request.param}_extract")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    with watching_writes(check_plan), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                check, session, data_dir, name, request.param == "awkward"
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
