"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from farehouse.analytics import dashboard
from farehouse.analytics.queries import approx_active_users, approx_fare_quantiles
from farehouse.plans.sql import TRIPS
from tests.compare import collect_rows, run_sql


def test_approx_distinct_users_are_within_tolerance_at_every_grain(
    spark, medium_extract
):
    exact_rows = run_sql(
        medium_extract,
        f"""WITH {TRIPS}
        SELECT ['day_city', 'day', 'city', 'all'][1 + grouping(trip_date, pickup_city)], trip_date, pickup_city,
               count(*), count(DISTINCT rider_id), count(DISTINCT driver_id)
        FROM trips GROUP BY CUBE (trip_date, pickup_city)""",
    )
    expected = {
        row[:3]: (
            row[3],
            *(
                pytest.approx(user_count, rel=0.05, abs=2) if user_count else 0
                for user_count in row[4:]
            ),
        )
        for row in exact_rows
    }
    assert {
        row[:3]: row[3:]
        for row in collect_rows(approx_active_users(spark, medium_extract))
    } == expected


def test_approx_quantiles_are_observed_fares_within_rank_tolerance(
    spark, medium_extract
):
    groups = run_sql(
        medium_extract,
        f"""WITH {TRIPS} SELECT pickup_city, payment_method, list(fare_amount ORDER BY fare_amount) FROM trips
        WHERE trip_status = 'COMPLETED' AND fare_amount > 0 GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(approx_fare_quantiles(spark, medium_extract))
    }
    assert len(actual) == len(groups)
    for city, method, fares in groups:
        count, *estimates = actual[city, method]
        assert count == len(fares) and estimates == sorted(estimates)
        tolerance = 0.005 * count + 1
        for quantile, fare in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(fares, fare) + 1
            max_rank = bisect_right(fares, fare)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    "place",
    ["id", "499999 - id", "id * 7919 % 500000"],
    ids=["first", "last", "scattered"],
)
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, place):
    # Rider -1 has a third of the rows, -2 just over 0.2% and -3 just under 0.1%; all others have one row each.
    rider_id_expr = "CASE WHEN place < 1001 THEN -2 WHEN place < 1500 THEN -3 WHEN place < 168000 THEN -1 ELSE place END"
    positions_df = spark.range(500_000, numPartitions=5).selectExpr(f"{place} AS place")
    feed_df = positions_df.selectExpr(f"{rider_id_expr} AS rider_id", "1 AS file_day")
    assert sorted(collect_rows(dashboard.find_heavy_hitter_riders(feed_df))) == [
        (1, -2, 500_000, pytest.approx(1001, abs=500)),
        (1, -1, 500_000, pytest.approx(166_500, abs=500)),
    ]
