"""DuckDB SQL reference implementations of the reports, used to verify results in tests."""

from __future__ import annotations

from farehouse.functions.sql import to_decimal_sql, rounded_ratio_sql, rounded_sum_sql
from farehouse.plans.sql import DRIVERS, RIDERS, TRIPS

_FARES = rounded_sum_sql("fare_amount")


def _mean_sql(column: str) -> str:
    return rounded_ratio_sql(f"sum({to_decimal_sql(column)})", "count(*)")


def _cancellation_rates_sql(group_key: str) -> str:
    return f"""WITH {TRIPS}
SELECT {group_key}, count(trip_id) AS total_trips, count(*) FILTER (WHERE trip_status = 'CANCELLED') AS cancelled_trips,
       {rounded_ratio_sql("100 * cancelled_trips", "total_trips")} AS cancellation_rate_pct
FROM trips GROUP BY {group_key}"""


REPORT_DAILY_REVENUE = f"""WITH {TRIPS}
SELECT trip_date, {_FARES} AS total_revenue FROM trips WHERE trip_status = 'COMPLETED' GROUP BY ALL"""

REPORT_STATUS_DISTRIBUTION = f"WITH {TRIPS} SELECT trip_status, count(trip_id) AS trip_count FROM trips GROUP BY ALL"

REPORT_DRIVER_PERFORMANCE = f"""WITH {TRIPS}, {DRIVERS}
SELECT driver_id, driver_name, count(trip_id) AS total_trips, {_FARES} AS total_earnings
FROM trips LEFT JOIN drivers USING (driver_id) GROUP BY ALL"""

REPORT_CITY_DEMAND = f"WITH {TRIPS} SELECT pickup_city, count(trip_id) AS trip_count FROM trips GROUP BY ALL"

REPORT_TRIP_INSIGHTS = f"""WITH {TRIPS}
SELECT {_mean_sql("distance_km")} AS avg_distance_km, {_mean_sql("fare_amount")} AS avg_fare FROM trips"""

REPORT_DOD_REVENUE = f"""
SELECT *, {rounded_ratio_sql("100 * revenue_diff", "prev_revenue")} AS revenue_change_pct FROM (
    SELECT trip_date, total_revenue AS revenue,
           lag(total_revenue) OVER (ORDER BY trip_date NULLS FIRST) AS prev_revenue,
           ({to_decimal_sql("revenue")} - {to_decimal_sql("prev_revenue")})::DOUBLE AS revenue_diff
    FROM ({REPORT_DAILY_REVENUE})
)"""

REPORT_TRIP_GROWTH = f"""WITH {TRIPS}
SELECT *, {rounded_ratio_sql("100 * (trip_count - prev_count)", "prev_count")} AS growth_pct FROM (
    SELECT trip_date, count(trip_id) AS trip_count,
           lag(count(trip_id)) OVER (ORDER BY trip_date NULLS FIRST) AS prev_count
    FROM trips GROUP BY trip_date
)"""

REPORT_CANCELLATION_RATE = _cancellation_rates_sql("trip_date")

REPORT_LATE_DATA = f"""WITH {TRIPS}
SELECT trip_id, trip_date, last_updated, trip_status, fare_amount, (last_updated::DATE - trip_date)::INT AS days_late
FROM trips WHERE last_updated::DATE > trip_date"""

REPORT_PAYMENT_DISTRIBUTION = f"""WITH {TRIPS}
SELECT payment_method, count(trip_id) AS trip_count, {_FARES} AS total_revenue,
       {rounded_ratio_sql("100 * count(trip_id)", "SELECT count(*) FROM trips")} AS pct_share
FROM trips GROUP BY payment_method"""

REPORT_DAILY_PAYMENT_TREND = f"""WITH {TRIPS}
SELECT trip_date, payment_method, count(trip_id) AS trip_count, {_FARES} AS daily_revenue FROM trips GROUP BY ALL"""

REPORT_REPEAT_PAYMENT_BEHAVIOR = f"""WITH {TRIPS}, {RIDERS}
SELECT rider_id, rider_name, payment_method, count(trip_id) AS usage_count,
       (row_number() OVER (PARTITION BY rider_id ORDER BY count(trip_id) DESC, payment_method NULLS FIRST))::INT
           AS payment_rank
FROM trips LEFT JOIN riders USING (rider_id) GROUP BY rider_id, rider_name, payment_method"""

REPORT_RIDER_PAYMENT_PREFERENCE = f"""
SELECT rider_id, rider_name, payment_method, usage_count AS trip_count
FROM ({REPORT_REPEAT_PAYMENT_BEHAVIOR}) WHERE payment_rank = 1"""

REPORT_DRIVER_EARNINGS_BY_PAYMENT = f"""WITH {TRIPS}, {DRIVERS}
SELECT driver_id, driver_name, payment_method, {_FARES} AS total_earnings
FROM trips LEFT JOIN drivers USING (driver_id) GROUP BY ALL"""

REPORT_CITY_PAYMENT_PREFERENCE = f"""WITH {TRIPS}
SELECT pickup_city, payment_method, count(trip_id) AS trip_count FROM trips GROUP BY ALL"""

REPORT_CANCELLATION_BY_PAYMENT = _cancellation_rates_sql("payment_method")

REPORT_AVG_FARE_BY_PAYMENT = f"""WITH {TRIPS}
SELECT payment_method, {_mean_sql("fare_amount")} AS avg_fare FROM trips GROUP BY ALL"""

REPORT_PEAK_HOUR_PAYMENT = f"""WITH {TRIPS}
SELECT hour(trip_start_time)::INT AS hour_of_day, payment_method, count(trip_id) AS trip_count
FROM trips GROUP BY ALL"""

# A report has one row for each distinct value of these expressions among the current trips.
_REPORT_ROWS = {
    "daily_revenue": "trip_date FROM trips WHERE trip_status = 'COMPLETED'",
    "status_distribution": "trip_status FROM trips",
    "driver_performance": "driver_id FROM trips",
    "city_demand": "pickup_city FROM trips",
    "trip_insights": "1",
    "dod_revenue": "trip_date FROM trips WHERE trip_status = 'COMPLETED'",
    "trip_growth": "trip_date FROM trips",
    "cancellation_rate": "trip_date FROM trips",
    "late_data": "trip_id FROM trips WHERE last_updated::DATE > trip_date",
    "payment_distribution": "payment_method FROM trips",
    "daily_payment_trend": "trip_date, payment_method FROM trips",
    "rider_payment_preference": "rider_id FROM trips",
    "driver_earnings_by_payment": "driver_id, payment_method FROM trips",
    "city_payment_preference": "pickup_city, payment_method FROM trips",
    "cancellation_by_payment": "payment_method FROM trips",
    "avg_fare_by_payment": "payment_method FROM trips",
    "repeat_payment_behavior": "rider_id, payment_method FROM trips",
    "peak_hour_payment": "hour(trip_start_time), payment_method FROM trips",
}

REPORT_MANIFEST = f"WITH {TRIPS} " + " UNION ALL ".join(
    f"SELECT 'report_{name}' AS report_name, count(*) AS row_count FROM (SELECT DISTINCT {grain_sql})"
    for name, grain_sql in _REPORT_ROWS.items()
)
