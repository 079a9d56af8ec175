"""DuckDB SQL reference implementations of the layer jobs, used to compute expected results in tests."""

from __future__ import annotations

from farehouse.functions.sql import (
    capitalize_words_sql,
    to_decimal_sql,
    parse_boolean_sql,
    parse_double_sql,
    parse_timestamp_sql,
    rounded_sum_sql,
    normalize_city_sql,
)
from farehouse.schemas import DRIVER, RIDER, TRIP_COLUMNS, Role
from farehouse.sources.sql import PARSED_LINES

SOURCE_COLUMNS = ", ".join(TRIP_COLUMNS)

NEWEST_FIRST = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("last_updated", "file_day", *TRIP_COLUMNS[1:-1], "file_name")
)


def clean_versions_sql(raw_table: str) -> str:
    return f"""SELECT * REPLACE (
        {parse_timestamp_sql("trip_start_time")} AS trip_start_time,
        {parse_timestamp_sql("trip_end_time")} AS trip_end_time,
        {parse_timestamp_sql("last_updated")} AS last_updated,
        {normalize_city_sql("pickup_city")} AS pickup_city,
        {normalize_city_sql("drop_city")} AS drop_city,
        coalesce({parse_double_sql("fare_amount")}, 0) AS fare_amount,
        coalesce({parse_double_sql("distance_km")}, 0) AS distance_km,
        upper(trim(nullif(trip_status, ''), ' ')) AS trip_status,
        {capitalize_words_sql("trim(nullif(payment_method, ''), ' ')")} AS payment_method
    ) FROM {raw_table}"""


def _latest(versions: str, per: str = "trip_id") -> str:
    return f"""SELECT *, trip_start_time::DATE AS trip_date FROM {versions}
    QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {NEWEST_FIRST}) = 1"""


def _clean_people_sql(table: str, role: Role) -> str:
    return f"""SELECT {role.key}, nullif({role.full_name}, '') AS {role.full_name}, nullif(city, '') AS city,
        coalesce({parse_double_sql(role.rating)}, 0) AS {role.rating}, {parse_boolean_sql(role.flag)} AS {role.flag},
        nullif({role.joined}, '') AS {role.joined}, nullif(last_updated, '') AS last_updated,
        {parse_timestamp_sql("last_updated")} AS version_time
    FROM {table}"""


def _version_order_sql(role: Role) -> str:
    return ", ".join(
        f"p.{column} DESC NULLS LAST" for column in ("version_time", *role.columns)
    )


def _current_people_sql(table: str, role: Role) -> str:
    return f"""SELECT * EXCLUDE (version_time) FROM ({_clean_people_sql(table, role)}) p
    QUALIFY row_number() OVER (PARTITION BY {role.key} ORDER BY {_version_order_sql(role)}) = 1"""


def _enriched_trips_sql(trips: str, riders: str, drivers: str) -> str:
    return f"""SELECT {", ".join(f"t.{column}" for column in TRIP_COLUMNS)}, t.load_date, t.file_name,
        r.rider_name, r.city AS rider_city, r.rating AS rider_rating, r.is_active AS rider_is_active,
        r.signup_date AS rider_signup_date, r.last_updated AS rider_last_updated,
        d.driver_name, d.city AS driver_city, d.driver_rating, d.is_available AS driver_is_available,
        d.joining_date AS driver_joining_date, d.last_updated AS driver_last_updated, t.trip_date
    FROM {trips} t
    LEFT JOIN {riders} r ON t.rider_id = r.rider_id
    LEFT JOIN {drivers} d ON t.driver_id = d.driver_id"""


def _changed_columns_sql(columns: tuple[str, ...]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in columns
    )
    return f"concat_ws(',', {case_exprs})"


# Base CTEs shared by the reference queries in all packages.
RAW_TRIPS = """raw_trips AS (
    SELECT *, DATE '2024-03-04' AS load_date, 'trips_day_' || file_day || '.csv' AS file_name FROM trip_feed
)"""
VERSIONS = f"{RAW_TRIPS}, versions AS ({clean_versions_sql('raw_trips')})"
TRIPS = f"{VERSIONS}, trips AS ({_latest('versions')})"
RIDES = f"""{TRIPS}, rides AS (
    FROM trips WHERE trip_status = 'COMPLETED' AND trip_id IS NOT NULL
        AND trip_end_time > trip_start_time AND trip_end_time <= trip_start_time + INTERVAL 24 HOURS
)"""
RIDERS = f"riders AS ({_current_people_sql('rider_export', RIDER)})"
DRIVERS = f"drivers AS ({_current_people_sql('driver_export', DRIVER)})"

_NEXT_RIDERS = f"next_riders AS ({_current_people_sql('rider_export_next', RIDER)})"
_NEXT_DRIVERS = f"next_drivers AS ({_current_people_sql('driver_export_next', DRIVER)})"
_NEXT_TRIPS = f"""{PARSED_LINES},
raw_lines AS (
    SELECT {SOURCE_COLUMNS}, (SELECT coalesce(max(file_day), 0) + 1 FROM trip_feed) AS file_day,
           DATE '2024-03-05' AS load_date, file_name, line_no
    FROM parsed_lines WHERE problem IS NULL
),
line_versions AS ({clean_versions_sql("raw_lines")}),
next_trips AS ({_latest("(FROM versions UNION ALL BY NAME FROM line_versions)")})"""
_STATES = f"""
days AS (
    SELECT file_day AS day, lag(file_day) OVER (ORDER BY file_day) AS day_before
    FROM (SELECT DISTINCT file_day FROM trip_feed)
),
states AS ({_latest("versions JOIN days ON file_day <= day", per="day, trip_id")})"""
_HISTORY = f"""
history AS (
    SELECT trip_id, (row_number() OVER w)::INT AS version_no, last_updated AS valid_from,
           lead(last_updated) OVER w AS valid_to, driver_id, trip_status, payment_method, fare_amount
    FROM ({_latest("versions", per="trip_id, last_updated")})
    WHERE trip_id IS NOT NULL AND last_updated IS NOT NULL
    WINDOW w AS (PARTITION BY trip_id ORDER BY last_updated)
)"""

CLEAN_TRIP_VERSIONS = f"WITH {VERSIONS} SELECT {SOURCE_COLUMNS}, file_day FROM versions"

CSV_TRIPS_PARSE = f"WITH {PARSED_LINES} SELECT * FROM parsed_lines"

SILVER_RIDERS_CLEAN = f"""WITH {RIDERS}
SELECT *, DATE '2024-03-04' AS load_date, 'riders_full.csv' AS file_name FROM riders"""

SILVER_DRIVERS_CLEAN = f"""WITH {DRIVERS}
SELECT *, DATE '2024-03-04' AS load_date, 'drivers_full.csv' AS file_name FROM drivers"""

SILVER_TRIPS_UPSERT = (
    f"WITH {TRIPS} SELECT {SOURCE_COLUMNS}, load_date, file_name FROM trips"
)

GOLD_TRIPS_ENRICHED = f"WITH {TRIPS}, {RIDERS}, {DRIVERS} {_enriched_trips_sql('trips', 'riders', 'drivers')}"

MEDALLION_NEXT_DAY_RUN = f"""WITH {VERSIONS}, {_NEXT_TRIPS}, {_NEXT_RIDERS}, {_NEXT_DRIVERS}
{_enriched_trips_sql("next_trips", "next_riders", "next_drivers")}"""

GOLD_TOUCHED_DATES_REFRESH = f"""WITH {TRIPS}, {_NEXT_TRIPS},
won AS (SELECT * FROM next_trips WHERE load_date = DATE '2024-03-05'),
touched AS (
    SELECT trip_date FROM won
    UNION SELECT t.trip_date FROM trips t JOIN won ON t.trip_id IS NOT DISTINCT FROM won.trip_id
),
trend AS (
    SELECT trip_date, payment_method, count(trip_id) AS trip_count, {rounded_sum_sql("fare_amount")} AS daily_revenue
    FROM next_trips GROUP BY trip_date, payment_method
)
SELECT *, EXISTS (FROM touched WHERE touched.trip_date IS NOT DISTINCT FROM trend.trip_date) AS refreshed
FROM trend"""

TRIPS_DAILY_MERGE = f"""WITH {VERSIONS}, {_STATES},
offers AS (
    SELECT days.day, CASE
        WHEN o.day IS NULL THEN 'inserted'
        WHEN coalesce(n.last_updated, '-infinity') < coalesce(o.last_updated, '-infinity') THEN 'stale'
        ELSE 'replaced' END AS outcome
    FROM ({_latest("versions", per="file_day, trip_id")}) n
    JOIN days ON days.day = n.file_day
    LEFT JOIN states o ON o.day = days.day_before AND o.trip_id IS NOT DISTINCT FROM n.trip_id
)
SELECT day AS file_day, (SELECT count(*) FROM trip_feed WHERE file_day = offers.day) AS rows_read,
       count(*) FILTER (WHERE outcome = 'inserted') AS inserted_trips,
       count(*) FILTER (WHERE outcome = 'replaced') AS replaced_trips,
       count(*) FILTER (WHERE outcome = 'stale') AS stale_trips,
       (SELECT count(*) FROM states WHERE states.day = offers.day) AS table_rows
FROM offers GROUP BY day"""

TRIPS_REPLACE_MERGE = f"""WITH {TRIPS}, {_NEXT_TRIPS}, batch AS ({_latest("line_versions")})
SELECT {", ".join(f"n.{column}" for column in TRIP_COLUMNS)},
       if(o.file_day IS NULL, 'inserted', 'replaced') AS merge_action,
       coalesce(n.last_updated, '-infinity') < coalesce(o.last_updated, '-infinity') AS went_back
FROM batch n LEFT JOIN trips o ON n.trip_id IS NOT DISTINCT FROM o.trip_id
UNION ALL
SELECT {SOURCE_COLUMNS}, 'kept', false FROM trips o ANTI JOIN batch n ON n.trip_id IS NOT DISTINCT FROM o.trip_id"""

TRIPS_WITHDRAW_FILE = f"""WITH {TRIPS}, remaining AS ({_latest("(FROM versions WHERE file_day <> 3)")})
SELECT t.trip_id, if(r.file_day IS NULL, 'deleted', 'restored') AS repair,
       r.file_day, r.last_updated, r.trip_status, r.fare_amount
FROM trips t LEFT JOIN remaining r ON t.trip_id IS NOT DISTINCT FROM r.trip_id
WHERE t.file_day = 3"""

TRIP_CHANGE_FEED = f"""WITH {VERSIONS}, {_STATES}
SELECT n.trip_id, n.day AS file_day, if(o.day IS NULL, 'insert', 'update') AS change_type,
       if(o.day IS NULL, NULL, {_changed_columns_sql(TRIP_COLUMNS)}) AS changed_columns,
       o.trip_status AS old_status, n.trip_status AS new_status, o.fare_amount AS old_fare, n.fare_amount AS new_fare
FROM states n LEFT JOIN states o ON o.day = n.day_before AND o.trip_id IS NOT DISTINCT FROM n.trip_id
WHERE changed_columns IS DISTINCT FROM ''"""

TRIP_VERSION_HISTORY = f"WITH {VERSIONS}, {_HISTORY} SELECT * FROM history"

TRIP_STATUS_TRANSITIONS = f"""WITH {VERSIONS}, {_HISTORY}
SELECT o.trip_status AS from_status, n.trip_status AS to_status, count(*) AS move_count,
       count(DISTINCT n.trip_id) AS trip_count,
       avg(epoch_us(n.valid_from) - epoch_us(o.valid_from)) / 1e6 AS avg_seconds,
       round(sum({to_decimal_sql("n.fare_amount")} - {to_decimal_sql("o.fare_amount")}), 2)::DOUBLE AS fare_change
FROM history o JOIN history n ON n.trip_id = o.trip_id AND n.version_no = o.version_no + 1
GROUP BY ALL"""

DAILY_REVENUE_RESTATEMENT = f"""WITH {VERSIONS}, {_STATES},
reported AS (
    SELECT trip_date, day, round(sum({to_decimal_sql("fare_amount")}), 2) AS revenue
    FROM states WHERE trip_status = 'COMPLETED' GROUP BY ALL
),
sides AS (
    SELECT trip_date, day, revenue AS now, 0 AS earlier FROM reported
    UNION ALL
    SELECT trip_date, days.day, 0, revenue FROM reported JOIN days ON days.day_before = reported.day
)
SELECT trip_date, day AS file_day, sum(now)::DOUBLE AS revenue, sum(earlier)::DOUBLE AS prev_revenue,
       sum(now - earlier)::DOUBLE AS revenue_change
FROM sides GROUP BY ALL HAVING sum(now) <> sum(earlier)"""

DRIVER_PAYOUT_LEDGER = f"""WITH {VERSIONS}, {_STATES},
owed AS (
    SELECT day, driver_id, trip_id, {to_decimal_sql("fare_amount")} AS fare FROM states
    WHERE trip_status = 'COMPLETED' AND driver_id IS NOT NULL
),
compared AS (
    SELECT day, driver_id, trip_id, max(now) AS now, max(earlier) AS earlier FROM (
        SELECT day, driver_id, trip_id, fare AS now, NULL AS earlier FROM owed
        UNION ALL
        SELECT days.day, driver_id, trip_id, NULL, fare FROM owed JOIN days ON days.day_before = owed.day
    ) GROUP BY day, driver_id, trip_id
)
SELECT driver_id, day AS file_day, {rounded_sum_sql("now", where="earlier IS NULL")} AS earned,
       {rounded_sum_sql("now - earlier")} AS corrected, {rounded_sum_sql("-earlier", where="now IS NULL")} AS reversed,
       {rounded_sum_sql("now")} AS balance
FROM compared GROUP BY driver_id, day HAVING earned <> 0 OR corrected <> 0 OR reversed <> 0"""

RIDER_EXPORT_CHANGES = f"""WITH {RIDERS}, {_NEXT_RIDERS}
SELECT coalesce(o.rider_id, n.rider_id) AS rider_id,
       CASE WHEN o.rider_id IS NULL THEN 'added' WHEN n.rider_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       if(o.rider_id = n.rider_id, {_changed_columns_sql(RIDER.columns[1:-1])}, NULL) AS changed_columns,
       o.city AS old_city, n.city AS new_city, o.rating AS old_rating, n.rating AS new_rating
FROM riders o FULL JOIN next_riders n ON o.rider_id = n.rider_id
WHERE coalesce(o.rider_id, n.rider_id) IS NOT NULL AND changed_columns IS DISTINCT FROM ''"""

DRIVER_HISTORY_MERGE = f"""WITH {DRIVERS}, {_NEXT_DRIVERS},
o AS (SELECT * EXCLUDE (joining_date, last_updated) FROM drivers WHERE driver_id IS NOT NULL),
n AS (SELECT * EXCLUDE (joining_date, last_updated) FROM next_drivers WHERE driver_id IS NOT NULL),
periods AS (
    SELECT DATE '2024-03-04' AS valid_from, NULL::DATE AS valid_to, * FROM (FROM o INTERSECT FROM n)
    UNION ALL SELECT DATE '2024-03-04', DATE '2024-03-05', * FROM (FROM o EXCEPT FROM n)
    UNION ALL SELECT DATE '2024-03-05', NULL, * FROM (FROM n EXCEPT FROM o)
)
SELECT driver_id, * EXCLUDE (driver_id) FROM periods"""

TRIPS_RIDER_AS_OF_START = f"""WITH {TRIPS}
SELECT t.trip_id, t.rider_id, t.trip_start_time, p.version_time AS rider_version_time,
       p.city AS rider_city, p.rating AS rider_rating, p.is_active AS rider_is_active
FROM trips t LEFT JOIN ({_clean_people_sql("rider_export", RIDER)}) p
    ON p.rider_id = t.rider_id AND p.version_time <= t.trip_start_time
QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY {_version_order_sql(RIDER)}) = 1"""

TRIPS_SCHEMA_EVOLUTION = f"""WITH {VERSIONS}, {_NEXT_TRIPS},
line_values AS (
    SELECT file_name, line_no, title AS column_name,
           nullif(fields[list_position(header_keys, title)], '') AS column_value
    FROM split_lines JOIN (SELECT *, unnest(list_distinct(header_keys)) AS title FROM headers) USING (file_name)
    WHERE title NOT IN {("", "load_date", "file_name", *TRIP_COLUMNS)} AND column_value IS NOT NULL
),
winners AS (
    FROM (FROM versions UNION ALL BY NAME FROM line_versions)
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {NEWEST_FIRST}, line_no DESC) = 1
)
SELECT trip_id, column_name, column_value, trip_status, fare_amount, file_name
FROM winners LEFT JOIN line_values USING (file_name, line_no)"""


def _dimension_members_sql(role: Role) -> str:
    key = role.key
    old_table = f"{role.name}s"
    new_table = f"next_{role.name}s"
    return f"""SELECT '{role.name}' AS dimension, id AS member_id,
        row_number() OVER (ORDER BY first_load, id NULLS FIRST) - 1 AS member_key, first_load,
        CASE WHEN id IS NULL THEN 'none' WHEN n.{key} IS NOT NULL THEN 'listed'
             WHEN o.{key} IS NOT NULL THEN 'removed' ELSE 'placeholder' END AS member_state,
        if(n.{key} IS NOT NULL, n.{role.full_name}, o.{role.full_name}) AS member_name,
        coalesce(facts, 0) AS trip_count, coalesce(fares, 0) AS revenue
    FROM (
        SELECT id, min(load_no) AS first_load FROM (
            SELECT NULL::BIGINT AS id, 1 AS load_no
            UNION ALL SELECT {key}, 1 FROM {old_table} UNION ALL SELECT {key}, 1 FROM trips
            UNION ALL SELECT {key}, 2 FROM {new_table} UNION ALL SELECT {key}, 2 FROM next_trips
        ) GROUP BY id
    )
    LEFT JOIN {old_table} o ON o.{key} = id
    LEFT JOIN {new_table} n ON n.{key} = id
    LEFT JOIN (
        SELECT {key}, count(*) AS facts, {rounded_sum_sql("fare_amount", "trip_status = 'COMPLETED'")} AS fares
        FROM next_trips GROUP BY {key}
    ) t ON t.{key} IS NOT DISTINCT FROM id"""


GOLD_STAR_SCHEMA_LOAD = f"""WITH {TRIPS}, {_NEXT_TRIPS}, {RIDERS}, {DRIVERS}, {_NEXT_RIDERS}, {_NEXT_DRIVERS}
{_dimension_members_sql(RIDER)} UNION ALL {_dimension_members_sql(DRIVER)}"""


def _release_level_sql(level: int, level_columns: str) -> str:
    has_min_riders = f"count(DISTINCT rider_id) OVER (PARTITION BY detail_level, {level_columns}) >= 5"
    assigned_level = f"coalesce(detail_level, if({has_min_riders}, {level}, NULL))"
    return f"level_{level} AS (SELECT * REPLACE ({assigned_level} AS detail_level) FROM level_{level - 1})"


TRIPS_DEIDENTIFIED_RELEASE = f"""WITH {TRIPS},
level_0 AS (
    SELECT *, hour(trip_start_time)::INT AS hour_of_day, NULL::INT AS detail_level
    FROM trips WHERE trip_id IS NOT NULL AND trip_status = 'COMPLETED' AND trip_date IS NOT NULL
),
{_release_level_sql(1, "trip_date, hour_of_day, pickup_city, drop_city")},
{_release_level_sql(2, "trip_date, pickup_city, drop_city")},
{_release_level_sql(3, "trip_date, pickup_city")},
{_release_level_sql(4, "trip_date")}
SELECT detail_level, trip_date, if(detail_level < 2, hour_of_day, NULL) AS hour_of_day,
       if(detail_level < 4, pickup_city, NULL) AS pickup_city, if(detail_level < 3, drop_city, NULL) AS drop_city,
       floor(distance_km) AS distance_km, 10 * floor(fare_amount / 10) AS fare_amount
FROM level_4 WHERE detail_level IS NOT NULL"""


def _audit_counts_sql(rider_export: str, raw_trips: str, trips: str) -> str:
    relations = {
        "riders_raw": rider_export,
        "trips_raw": raw_trips,
        "riders_clean": f"(SELECT DISTINCT rider_id FROM {rider_export})",
        "trips_clean": trips,
        "trips_enriched": trips,
        "report_rider_payment_preference": f"(SELECT DISTINCT rider_id FROM {trips})",
        "report_repeat_payment_behavior": f"(SELECT DISTINCT rider_id, payment_method FROM {trips})",
    }
    return " UNION ALL ".join(
        f"""SELECT '{table_name}' AS table_name, count(*) AS total, count(erased_id) AS named,
            count(*) - count(rider_id) AS unnamed FROM {relation} LEFT JOIN erased ON rider_id = erased_id"""
        for table_name, relation in relations.items()
    )


RIDER_ERASURE_RUN = f"""WITH {TRIPS},
erased AS (
    SELECT rider_id AS erased_id FROM rider_export WHERE rider_id IS NOT NULL
    EXCEPT SELECT rider_id FROM rider_export_next
),
export_after AS (FROM rider_export ANTI JOIN erased ON rider_id = erased_id),
raw_after AS (
    SELECT raw_trips.* REPLACE (nullif(rider_id, erased_id) AS rider_id)
    FROM raw_trips LEFT JOIN erased ON rider_id = erased_id
),
trips_after AS ({_latest(f"({clean_versions_sql('raw_after')})")})
SELECT table_name, b.total AS rows_before, a.total AS rows_after, b.named AS named_before, a.named AS named_after,
       a.unnamed AS null_rider_rows
FROM ({_audit_counts_sql("rider_export", "raw_trips", "trips")}) b
JOIN ({_audit_counts_sql("export_after", "raw_after", "trips_after")}) a USING (table_name)"""
