"""DuckDB SQL equivalent of the line-by-line trip file validation, expressed as CTEs."""

from __future__ import annotations

from farehouse.functions.sql import parse_id_sql
from farehouse.schemas import ID_COLUMNS, TRIP_COLUMNS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

SPLIT_LINES = f"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM trip_csv_lines WHERE line_text <> ''
),
headers AS (
    SELECT file_name, line_text AS header_text, fields AS names,
           list_transform(fields, lambda f: lower(trim(f, ' '))) AS header_keys
    FROM split_lines WHERE line_no = 1 AND fields IS NOT NULL
)"""

_RAW_COLUMNS_SQL = ", ".join(
    f"nullif(fields[list_position(header_keys, '{c}')], '') AS {c}"
    for c in TRIP_COLUMNS
)
_TYPED_COLUMNS_SQL = ", ".join(
    f"{parse_id_sql(f't.{c}')} AS {c}" if c in ID_COLUMNS else c for c in TRIP_COLUMNS
)
_INVALID_ID_CONDITION = " OR ".join(
    f"(t.{c} IS NOT NULL AND {parse_id_sql(f't.{c}')} IS NULL)" for c in ID_COLUMNS
)

PARSED_LINES = f"""{SPLIT_LINES},
parsed_lines AS (
    SELECT file_name, line_no, {_TYPED_COLUMNS_SQL},
           CASE WHEN names IS NULL THEN 'header' WHEN fields IS NULL THEN 'quoting'
                WHEN len(fields) <> len(names) THEN 'field_count' WHEN {_INVALID_ID_CONDITION} THEN 'bad_id' END AS problem
    FROM (SELECT *, {_RAW_COLUMNS_SQL} FROM split_lines LEFT JOIN headers USING (file_name) WHERE line_no <> 1) t
)"""
