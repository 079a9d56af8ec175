"""DuckDB SQL reference implementations of the data quality checks, used to verify results in tests."""

from __future__ import annotations

from farehouse.functions.sql import (
    to_decimal_sql,
    parse_id_sql,
    parse_double_sql,
    parse_timestamp_sql,
    rounded_sum_sql,
    normalize_city_sql,
)
from farehouse.plans.sql import (
    NEWEST_FIRST,
    RAW_TRIPS,
    RIDES,
    SOURCE_COLUMNS,
    TRIPS,
    VERSIONS,
    clean_versions_sql,
)
from farehouse.quality.backfill import BACKFILL_COLUMNS
from farehouse.quality.drift import DISTANCE_BANDS, FARE_BANDS
from farehouse.schemas import NUMBER_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from farehouse.sources.sql import SPLIT_LINES

CSV_SCHEMA_DRIFT = f"""WITH {SPLIT_LINES},
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS v
    FROM split_lines JOIN headers USING (file_name) WHERE len(fields) = len(names) AND line_text <> header_text
),
typed AS (
    SELECT file_name, column_no::INT AS column_no, column_name, count(v) AS value_count, CASE
        WHEN count(v) = 0 THEN 'empty'
        WHEN count({parse_id_sql("v")}) = count(v) THEN 'bigint'
        WHEN count({parse_double_sql("v")}) = count(v) THEN 'double'
        WHEN count({parse_timestamp_sql("v")}) = count(v) THEN 'timestamp'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type
    FROM (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
    LEFT JOIN (FROM cells WHERE v <> '') USING (file_name, column_no)
    GROUP BY file_name, column_no, column_name
)
SELECT *, EXISTS (
    FROM typed o WHERE lower(trim(o.column_name, ' ')) = lower(trim(t.column_name, ' '))
        AND o.inferred_type <> t.inferred_type AND 'empty' NOT IN (o.inferred_type, t.inferred_type)
) AS drifts FROM typed t"""


def _column_profile_sql(column: str) -> str:
    parsed = (
        parse_timestamp_sql("v")
        if column in TIME_COLUMNS
        else parse_double_sql("v") if column in NUMBER_COLUMNS else "v"
    )
    return f"""
SELECT file_day, '{column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS missing_count,
       count(v) - count({parsed}) AS unreadable_count, count(DISTINCT v) AS distinct_count
FROM (SELECT file_day, nullif({column}::VARCHAR, '') AS v FROM trip_feed) GROUP BY file_day"""


FEED_COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, TRIP_COLUMNS))

FEED_RECONCILIATION = f"""WITH {TRIPS},
files AS (
    SELECT file_day, count(*) AS feed_rows, count(DISTINCT row({SOURCE_COLUMNS})) AS distinct_rows,
           {rounded_sum_sql("fare_amount")} AS feed_fare
    FROM versions GROUP BY file_day
),
winners AS (SELECT file_day, count(*) AS n, {rounded_sum_sql("fare_amount")} AS fares FROM trips GROUP BY file_day)
SELECT file_day, feed_rows, feed_rows - distinct_rows AS repeat_rows,
       distinct_rows - coalesce(n, 0) AS superseded_rows, coalesce(n, 0) AS current_rows,
       feed_fare, coalesce(fares, 0) AS current_fare
FROM files LEFT JOIN winners USING (file_day)"""

VERSION_TIE_CONFLICTS = f"""WITH {VERSIONS},
variants AS (
    SELECT DISTINCT {SOURCE_COLUMNS} FROM versions WHERE trip_id IS NOT NULL
    QUALIFY last_updated IS NOT DISTINCT FROM max(last_updated) OVER (PARTITION BY trip_id)
)
SELECT trip_id, last_updated, count(*) AS variant_count, count(DISTINCT [trip_status]) AS status_count,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM variants GROUP BY ALL HAVING count(*) > 1"""

TRIP_RULE_QUARANTINE = f"""WITH {TRIPS}
SELECT trip_id, trip_status, fare_amount, concat_ws(',',
    if(trip_id IS NULL, 'no_trip_id', NULL),
    if(trip_start_time IS NULL, 'no_start', NULL),
    if(last_updated IS NULL, 'no_update_time', NULL),
    if(trip_end_time < trip_start_time, 'end_before_start', NULL),
    if(fare_amount < 0, 'negative_fare', NULL),
    if(distance_km < 0, 'negative_distance', NULL),
    if(trip_status = 'COMPLETED' AND driver_id IS NULL, 'completed_without_driver', NULL),
    if(trip_status = 'COMPLETED' AND fare_amount = 0, 'completed_without_fare', NULL)) AS broken_rules
FROM trips WHERE broken_rules <> ''"""


def _reference_status_sql(role: str) -> str:
    return f"""CASE
        WHEN {role}_id IS NULL THEN 'absent'
        WHEN {role}_id IN (SELECT {role}_id FROM {role}_export) THEN 'known'
        WHEN {role}_id IN (SELECT {role}_id FROM {role}_export_next) THEN 'late'
        ELSE 'unknown' END AS {role}_state"""


TRIP_ORPHAN_KEYS = f"""WITH {TRIPS}
SELECT * FROM (
    SELECT trip_id, rider_id, driver_id, {_reference_status_sql("rider")}, {_reference_status_sql("driver")}, fare_amount FROM trips
) WHERE rider_state IN ('late', 'unknown') OR driver_state IN ('late', 'unknown')"""

FARE_OUTLIERS = f"""WITH {TRIPS},
peers AS (
    SELECT *, count(*) OVER w AS n, row_number() OVER (w ORDER BY fare_amount) AS place FROM trips
    WHERE trip_status = 'COMPLETED' AND pickup_city IS NOT NULL AND fare_amount > 0 AND distance_km > 0
    WINDOW w AS (PARTITION BY pickup_city, floor(distance_km))
),
judged AS (
    SELECT trip_id, pickup_city, distance_km, fare_amount,
           max(if(place = ceil(n / 4), fare_amount, NULL)) OVER w AS q1_fare,
           max(if(place = ceil(3 * n / 4), fare_amount, NULL)) OVER w AS q3_fare
    FROM peers WHERE n >= 20 WINDOW w AS (PARTITION BY pickup_city, floor(distance_km))
)
SELECT *, CASE
    WHEN {to_decimal_sql("fare_amount")} > {to_decimal_sql("q3_fare")} + 1.5 * ({to_decimal_sql("q3_fare")} - {to_decimal_sql("q1_fare")}) THEN 'high'
    WHEN {to_decimal_sql("fare_amount")} < {to_decimal_sql("q1_fare")} - 1.5 * ({to_decimal_sql("q3_fare")} - {to_decimal_sql("q1_fare")}) THEN 'low'
    END AS side
FROM judged WHERE side IS NOT NULL"""

DRIVER_OVERLAPPING_TRIPS = f"""WITH {RIDES}
SELECT a.trip_id, a.driver_id, a.trip_start_time, a.trip_end_time, count(*) AS overlap_count
FROM rides a JOIN rides b ON a.driver_id = b.driver_id AND a.trip_id <> b.trip_id
    AND a.trip_start_time < b.trip_end_time AND b.trip_start_time < a.trip_end_time
GROUP BY ALL"""

DUPLICATE_BOOKINGS = f"""WITH {TRIPS}
SELECT trip_id, lag(trip_id) OVER w AS previous_trip_id, rider_id,
       (epoch_us(trip_start_time) - lag(epoch_us(trip_start_time)) OVER w) / 1e6 AS gap_seconds,
       coalesce(trip_status = 'COMPLETED' AND lag(trip_status) OVER w = 'COMPLETED', false) AS both_completed
FROM trips WHERE trip_id IS NOT NULL AND rider_id IS NOT NULL AND trip_start_time IS NOT NULL
WINDOW w AS (PARTITION BY rider_id, pickup_city, drop_city, distance_km ORDER BY trip_start_time, trip_id)
QUALIFY gap_seconds <= 120"""

LATE_ARRIVAL_PROFILE = f"""WITH {TRIPS}
SELECT *, sum(trip_count) OVER (w ORDER BY days_late) / sum(trip_count) OVER w AS settled_share FROM (
    SELECT pickup_city, greatest(last_updated::DATE - trip_date, 0)::INT AS days_late, count(*) AS trip_count,
           {rounded_sum_sql("fare_amount")} AS fare_total
    FROM trips WHERE trip_date IS NOT NULL AND last_updated IS NOT NULL GROUP BY ALL
) WINDOW w AS (PARTITION BY pickup_city)"""

ZERO_FILL_BIAS = f"""WITH {TRIPS}
SELECT trip_date, count(*) AS trip_count,
       count(*) FILTER (WHERE fare_amount = 0) AS zero_fares, avg(fare_amount) AS avg_fare,
       avg(nullif(fare_amount, 0)) AS avg_nonzero_fare,
       count(*) FILTER (WHERE distance_km = 0) AS zero_distances, avg(distance_km) AS avg_distance_km,
       avg(nullif(distance_km, 0)) AS avg_nonzero_distance_km
FROM trips WHERE trip_status = 'COMPLETED' GROUP BY trip_date"""

CITY_SPELLING_AUDIT = f"""
WITH uses AS (
    SELECT unnest([pickup_city, drop_city]) AS spelling, true AS in_trip FROM trip_feed
    UNION ALL SELECT city, false FROM rider_export
    UNION ALL SELECT city, false FROM driver_export
),
spellings AS (
    SELECT spelling, count(*) FILTER (WHERE in_trip) AS trip_uses, count(*) FILTER (WHERE NOT in_trip) AS export_uses,
           {normalize_city_sql("spelling")} AS mapped_city
    FROM uses WHERE spelling <> '' GROUP BY spelling
)
SELECT * EXCLUDE (city_uses),
       first_value(mapped_city) OVER (PARTITION BY lower(trim(mapped_city, ' ')) ORDER BY city_uses DESC, mapped_city)
           AS suggested_city,
       suggested_city <> mapped_city AS needs_alias
FROM (SELECT *, sum(trip_uses + export_uses) OVER (PARTITION BY mapped_city) AS city_uses FROM spellings)"""

CITY_ALIAS_DISCOVERY = """
WITH RECURSIVE sightings AS (
    SELECT DISTINCT trip_id, pickup_city AS spelling FROM trip_feed WHERE trip_id IS NOT NULL AND pickup_city <> ''
),
spellings AS (
    SELECT spelling, count(*) AS trip_count, row_number() OVER (ORDER BY count(*) DESC, spelling) AS place
    FROM sightings GROUP BY spelling
),
ranked AS (SELECT * FROM sightings JOIN spellings USING (spelling)),
parents AS (
    SELECT a.spelling, b.spelling AS parent_spelling, count(*) AS shared_trips
    FROM ranked a JOIN ranked b ON a.trip_id = b.trip_id AND b.place < a.place
    GROUP BY a.spelling, a.trip_count, b.spelling, b.place HAVING 10 * count(*) >= a.trip_count
    QUALIFY row_number() OVER (PARTITION BY a.spelling ORDER BY count(*) DESC, b.place) = 1
),
ancestors AS (
    SELECT spelling, spelling AS ancestor FROM spellings
    UNION ALL
    SELECT a.spelling, p.parent_spelling FROM ancestors a JOIN parents p ON p.spelling = a.ancestor
)
SELECT spelling, trip_count, parent_spelling, coalesce(shared_trips, 0) AS shared_trips, ancestor AS canonical_city
FROM spellings LEFT JOIN parents USING (spelling) JOIN ancestors USING (spelling)
WHERE ancestor NOT IN (SELECT spelling FROM parents)"""


def _band_sql(column: str, upper_bounds: tuple[int, ...]) -> str:
    when_clauses = " ".join(
        f"WHEN {column} <= {bound} THEN 'up to {bound}'" for bound in upper_bounds
    )
    return f"CASE {when_clauses} ELSE 'over {upper_bounds[-1]}' END"


FEED_DISTRIBUTION_DRIFT = f"""WITH {VERSIONS},
cells AS (
    SELECT file_day,
           unnest(['trip_status', 'payment_method', 'pickup_city', 'hour_of_day', 'fare_amount', 'distance_km'])
               AS feature,
           unnest([trip_status, payment_method, pickup_city, hour(trip_start_time)::VARCHAR,
                   {_band_sql("fare_amount", FARE_BANDS)}, {_band_sql("distance_km", DISTANCE_BANDS)}]) AS v
    FROM versions
),
files AS (
    SELECT file_day AS day, count(*) AS n, lag(file_day) OVER w AS day_before, lag(count(*)) OVER w AS n_before
    FROM versions GROUP BY file_day WINDOW w AS (ORDER BY file_day) QUALIFY day_before IS NOT NULL
),
changes AS (
    SELECT day, feature, v,
           count(*) FILTER (WHERE file_day = day) / n - count(*) FILTER (WHERE file_day < day) / n_before AS change
    FROM cells JOIN files ON file_day BETWEEN day_before AND day GROUP BY day, feature, v, n, n_before
)
SELECT day AS file_day, feature, sum(abs(change)) OVER w / 2 AS moved_share, v AS top_value, change AS top_change
FROM changes WINDOW w AS (PARTITION BY day, feature)
QUALIFY row_number() OVER (w ORDER BY abs(change) DESC, v NULLS FIRST) = 1"""


def _without_zero_fill_sql(row: str, column: str) -> str:
    return f"{row}.written_{column}" if column in NUMBER_COLUMNS else f"{row}.{column}"


_LAST_KNOWN = ", ".join(
    f"first(v.{c} ORDER BY last_updated DESC NULLS LAST, file_day DESC, v.{c} DESC)"
    f" FILTER (WHERE {_without_zero_fill_sql('v', c)} IS NOT NULL) AS {c}"
    for c in BACKFILL_COLUMNS
)
_RESTORED = ", ".join(
    (
        f"coalesce({_without_zero_fill_sql('t', c)}, k.{c}, t.{c}) AS {c}"
        if c in BACKFILL_COLUMNS
        else f"t.{c}"
    )
    for c in TRIP_COLUMNS
)
_LOST = ", ".join(
    f"if({_without_zero_fill_sql('t', c)} IS NULL AND k.{c} IS NOT NULL, '{c}', NULL)"
    for c in BACKFILL_COLUMNS
)
_WRITTEN = ", ".join(f"{parse_double_sql(c)} AS written_{c}" for c in NUMBER_COLUMNS)
_WRITTEN_FIRST = ", ".join(f"written_{c} DESC NULLS LAST" for c in NUMBER_COLUMNS)

TRIP_VALUE_BACKFILL = f"""WITH {RAW_TRIPS}, versions AS ({clean_versions_sql(f"(SELECT *, {_WRITTEN} FROM raw_trips)")}),
trips AS (FROM versions QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {NEWEST_FIRST}, {_WRITTEN_FIRST}) = 1),
known AS (SELECT trip_id, {_LAST_KNOWN} FROM versions v GROUP BY trip_id)
SELECT {_RESTORED}, concat_ws(',', {_LOST}) AS restored_columns
FROM trips t JOIN known k ON k.trip_id = t.trip_id WHERE t.trip_status = 'COMPLETED' AND restored_columns <> ''"""
