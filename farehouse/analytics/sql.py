"""DuckDB SQL equivalents of the exact analytics queries, used as reference implementations in tests."""

from __future__ import annotations

from farehouse.functions.sql import to_decimal_sql, parse_timestamp_sql, rounded_sum_sql
from farehouse.plans.sql import DRIVERS, RIDERS, RIDES, TRIPS, VERSIONS

_FARES = rounded_sum_sql("fare_amount")

RIDER_PAYMENT_SWITCHING = f"""WITH {TRIPS},
numbered AS (
    SELECT rider_id, payment_method,
           row_number() OVER (PARTITION BY rider_id ORDER BY trip_start_time, trip_id) AS trip_no,
           row_number() OVER (PARTITION BY rider_id, payment_method ORDER BY trip_start_time, trip_id) AS use_no
    FROM trips
    WHERE trip_id IS NOT NULL AND rider_id IS NOT NULL AND payment_method IS NOT NULL AND trip_date IS NOT NULL
),
runs AS (
    SELECT rider_id, payment_method, min(trip_no) AS first_trip, count(*) AS run_length
    FROM numbered GROUP BY rider_id, payment_method, trip_no - use_no
)
SELECT rider_id, sum(run_length)::BIGINT AS trip_count, count(DISTINCT payment_method) AS method_count,
       count(*) - 1 AS switch_count, max(run_length) AS longest_run,
       arg_min(payment_method, first_trip) AS first_method, arg_max(payment_method, first_trip) AS last_method
FROM runs GROUP BY rider_id"""

RIDER_COHORT_ACTIVITY = f"""WITH {TRIPS}, {RIDERS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM (
        SELECT rider_id, date_trunc('month', {parse_timestamp_sql("signup_date")})::DATE AS cohort_month
        FROM riders WHERE rider_id IS NOT NULL)
)
SELECT cohort_month, date_trunc('week', trip_date)::DATE AS week_start, cohort_size,
       count(DISTINCT rider_id) AS active_riders, count(DISTINCT rider_id) / cohort_size AS active_share,
       {_FARES} AS revenue
FROM trips JOIN cohorts USING (rider_id) WHERE trip_status = 'COMPLETED' AND trip_date IS NOT NULL
GROUP BY cohort_month, week_start, cohort_size"""

RIDER_SPEND_RANKING = f"""WITH {TRIPS}, {RIDERS}
SELECT *, row_number() OVER w AS spend_rank,
       (1 + 10 * (row_number() OVER w - 1) // count(*) OVER ())::INT AS spend_decile,
       (sum({to_decimal_sql("spend")}) OVER w)::DECIMAL(30, 2)::DOUBLE AS running_spend
FROM (
    SELECT r.rider_id, count(t.rider_id) AS trip_count, {_FARES} AS spend, max(trip_date) AS last_trip_date
    FROM riders r LEFT JOIN (FROM trips WHERE trip_status = 'COMPLETED') t ON t.rider_id = r.rider_id
    WHERE r.rider_id IS NOT NULL GROUP BY r.rider_id
) WINDOW w AS (ORDER BY spend DESC, rider_id)"""

TOP_DRIVERS_PER_CITY = f"""WITH {TRIPS}, {DRIVERS}
SELECT trip_date, pickup_city,
       (row_number() OVER (PARTITION BY trip_date, pickup_city ORDER BY earnings DESC, driver_id))::INT
           AS earnings_rank,
       driver_id, driver_name, trip_count, earnings
FROM (
    SELECT trip_date, pickup_city, driver_id, count(*) AS trip_count, {_FARES} AS earnings FROM trips
    WHERE trip_status = 'COMPLETED' AND driver_id IS NOT NULL AND pickup_city IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY ALL
) LEFT JOIN drivers USING (driver_id)
QUALIFY earnings_rank <= 10"""

DRIVER_SHIFTS = f"""WITH {RIDES},
ordered AS (
    SELECT *, max(trip_end_time) OVER (
        PARTITION BY driver_id ORDER BY trip_start_time, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_end FROM rides WHERE driver_id IS NOT NULL
),
numbered AS (
    SELECT *, epoch_us(trip_start_time) - epoch_us(latest_end) AS pause, coalesce(pause > 90 * 60e6, true) AS opens,
           sum(opens::INT) OVER (PARTITION BY driver_id ORDER BY trip_start_time, trip_id) AS shift_no
    FROM ordered
)
SELECT driver_id, shift_no::INT AS shift_no, min(trip_start_time) AS shift_start, max(trip_end_time) AS shift_end,
       count(*) AS trip_count, {_FARES} AS earnings,
       1 - sum(if(opens OR pause < 0, 0, pause)) / (epoch_us(shift_end) - epoch_us(shift_start)) AS busy_share
FROM numbered GROUP BY driver_id, shift_no"""

REPEAT_PAIR_GROUPS = f"""WITH RECURSIVE {TRIPS},
links AS (
    SELECT rider_id, driver_id, count(*) AS trip_count FROM trips
    WHERE trip_status = 'COMPLETED' AND trip_id IS NOT NULL AND rider_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY rider_id, driver_id
    QUALIFY count(*) >= 3 AND 5 * count(*) >= sum(count(*)) OVER (PARTITION BY rider_id)
),
reach AS (
    SELECT driver_id, driver_id AS reached FROM links
    UNION
    SELECT reach.driver_id, b.driver_id
    FROM reach JOIN links a ON a.driver_id = reach.reached JOIN links b ON b.rider_id = a.rider_id
)
SELECT *, count(DISTINCT rider_id) OVER w AS group_riders, count(DISTINCT driver_id) OVER w AS group_drivers
FROM links JOIN (SELECT driver_id, min(reached) AS group_driver_id FROM reach GROUP BY ALL) USING (driver_id)
WINDOW w AS (PARTITION BY group_driver_id)"""

ROUTE_MATRIX = f"""WITH {TRIPS},
routes AS (
    SELECT pickup_city, drop_city, count(*) AS trip_count, {_FARES} AS revenue,
           median(minutes) FILTER (WHERE minutes > 0 AND minutes <= 24 * 60) AS median_minutes
    FROM (SELECT *, (epoch_us(trip_end_time) - epoch_us(trip_start_time)) / 60e6 AS minutes FROM trips)
    WHERE trip_status = 'COMPLETED' AND pickup_city IS NOT NULL AND drop_city IS NOT NULL GROUP BY ALL
)
SELECT r.pickup_city, r.drop_city, r.trip_count, r.revenue,
       r.trip_count / sum(r.trip_count) OVER (PARTITION BY r.pickup_city) AS pickup_share,
       coalesce(back.trip_count, 0) AS return_trips, r.median_minutes
FROM routes r LEFT JOIN routes back ON back.pickup_city = r.drop_city AND back.drop_city = r.pickup_city"""

CITY_PEAK_CONCURRENCY = f"""WITH {RIDES},
events AS (
    SELECT pickup_city, trip_start_time AS moment, 1 AS step FROM rides
    UNION ALL SELECT pickup_city, trip_end_time, -1 FROM rides
)
SELECT pickup_city, moment::DATE AS trip_date, under_way::BIGINT AS peak_trips, moment AS peak_time
FROM (SELECT *, sum(step) OVER (PARTITION BY pickup_city ORDER BY moment) AS under_way FROM events)
WHERE step = 1 AND pickup_city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pickup_city, moment::DATE ORDER BY under_way DESC, moment) = 1"""

ROLLING_CITY_DEMAND = f"""WITH {TRIPS},
hourly AS (
    SELECT pickup_city, date_trunc('hour', trip_start_time) AS hour_start, count(*) AS trip_count,
           count(*) FILTER (WHERE trip_status = 'CANCELLED') AS cancelled
    FROM trips WHERE trip_id IS NOT NULL AND trip_start_time IS NOT NULL GROUP BY ALL
),
neighbours AS (
    SELECT h.pickup_city, h.hour_start, h.trip_count, o.trip_count AS n, o.cancelled,
           date_diff('hour', o.hour_start, h.hour_start) AS hours_back
    FROM hourly h JOIN hourly o ON o.pickup_city IS NOT DISTINCT FROM h.pickup_city
        AND o.hour_start BETWEEN h.hour_start - INTERVAL 24 HOURS AND h.hour_start
)
SELECT pickup_city, hour_start, trip_count, sum(if(hours_back < 24, n, 0))::BIGINT AS trips_24h,
       sum(if(hours_back < 24, cancelled, 0)) / trips_24h AS cancelled_share_24h,
       sum(if(hours_back = 24, n, 0))::BIGINT AS prev_day_count
FROM neighbours GROUP BY pickup_city, hour_start, trip_count"""

TRIP_KPI_CUBE = f"""WITH {TRIPS}
SELECT grouping(trip_date, pickup_city, payment_method)::INT AS rollup_level, trip_date, pickup_city, payment_method,
       count(*) AS trip_count, count(*) FILTER (WHERE trip_status = 'COMPLETED') AS completed_trips,
       count(*) FILTER (WHERE trip_status = 'CANCELLED') AS cancelled_trips, count(DISTINCT rider_id) AS rider_count,
       {rounded_sum_sql("fare_amount", where="trip_status = 'COMPLETED'")} AS completed_revenue
FROM trips GROUP BY CUBE (trip_date, pickup_city, payment_method) HAVING count(*) > 0"""

CANCELLATION_REBOOKING = f"""WITH {TRIPS},
daily AS (SELECT *, count(trip_date) OVER (PARTITION BY rider_id, trip_date) AS that_day FROM trips),
followed AS (
    SELECT *, rider_id IS NOT NULL AND trip_date IS NOT NULL
               AND max(that_day) OVER (PARTITION BY rider_id) <= 20 AS known,
           known AND lead(trip_start_time) OVER w <= trip_start_time + INTERVAL 30 MINUTES AS rebooked,
           rebooked AND lead(trip_status) OVER w = 'COMPLETED' AS recovered, lead(fare_amount) OVER w AS next_fare
    FROM daily
    WINDOW w AS (PARTITION BY rider_id ORDER BY trip_start_time NULLS FIRST, trip_id NULLS FIRST)
)
SELECT pickup_city, trip_date, count(*) AS cancelled_trips, count(*) FILTER (WHERE NOT known) AS untraceable_trips,
       count(*) FILTER (WHERE rebooked) AS rebooked_trips,
       count(*) FILTER (WHERE recovered) AS recovered_trips,
       {rounded_sum_sql("next_fare", where="recovered")} AS recovered_revenue
FROM followed WHERE trip_status = 'CANCELLED' GROUP BY pickup_city, trip_date"""

PICKUP_WAIT_TIMES = f"""WITH {VERSIONS},
firsts AS (
    FROM versions WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, trip_status ORDER BY last_updated, pickup_city NULLS FIRST) = 1
),
waits AS (
    SELECT r.pickup_city, hour(r.last_updated)::INT AS hour_of_day,
           (epoch_us(p.last_updated) - epoch_us(r.last_updated)) / 1e6 AS wait
    FROM firsts r JOIN firsts p ON p.trip_id = r.trip_id AND r.trip_status = 'REQUESTED' AND p.trip_status = 'ONGOING'
)
SELECT pickup_city, hour_of_day, count(*) AS trip_count,
       median(wait) AS median_seconds,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM waits WHERE wait BETWEEN 0 AND 86400 GROUP BY pickup_city, hour_of_day"""
