"""The column rules restated in DuckDB SQL.

Each package has a `sql` module that states its queries plainly, with no thought for scale, over the
tables of an extract. The jobs never run this SQL; the tests compare their results with it.
"""

from __future__ import annotations


def parse_timestamp_sql(text: str) -> str:
    bare = rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"
    clock = r"[ T]([01]?\d|2[0-3]):\d\d?(:\d\d?(\.\d+)?)?"
    date = r"\d{4}-\d\d?-\d\d?"
    return rf"""CASE
        WHEN starts_with({bare}, '0000') THEN NULL
        WHEN regexp_full_match({bare}, '{date}({clock})?') THEN try_cast({bare} AS TIMESTAMP)
        WHEN regexp_full_match({bare}, '{date}{clock}(Z|[+-][\d:]+| [A-Za-z/_]+)')
            THEN make_timestamp(epoch_us(try_cast({bare} AS TIMESTAMPTZ)))
        WHEN regexp_full_match({bare}, '\d{{4}}-\d\d?') THEN try_cast({bare} || '-01' AS TIMESTAMP)
        WHEN regexp_full_match({bare}, '\d{{4}}') THEN try_cast({bare} || '-01-01' AS TIMESTAMP)
    END"""


def parse_double_sql(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast({text} AS DOUBLE))
        THEN try_cast({text} AS DOUBLE)
    END"""


def parse_boolean_sql(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match(lower({text}), '\s*(true|t|yes|y|1)\s*') THEN true
        WHEN regexp_full_match(lower({text}), '\s*(false|f|no|n|0)\s*') THEN false
    END"""


def parse_id_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def normalize_city_sql(text: str) -> str:
    return f"""CASE {text}
        WHEN 'kolkata' THEN 'Kolkata' WHEN 'HYD' THEN 'Hyderabad' WHEN 'BLR' THEN 'Bangalore'
        WHEN 'delhi' THEN 'Delhi' WHEN 'mumbai' THEN 'Mumbai' WHEN 'chennai' THEN 'Chennai'
        ELSE nullif({text}, '')
    END"""


def capitalize_words_sql(text: str) -> str:
    words = f"list_transform(string_split(lower({text}), ' '), lambda w: upper(w[1]) || w[2:])"
    return f"array_to_string({words}, ' ')"


def to_decimal_sql(value: str) -> str:
    return f"({value})::VARCHAR::DECIMAL(28, 12)"


def rounded_sum_sql(value: str, where: str = "true") -> str:
    return f"round(coalesce(sum({to_decimal_sql(value)}) FILTER (WHERE {where}), 0), 2)::DOUBLE"


def rounded_ratio_sql(top: str, bottom: str) -> str:
    """top / bottom to two decimals, in whole numbers throughout so that halves are seen exactly."""
    top, bottom = (
        f"(({side})::DECIMAL(30, 6) * 1000000)::HUGEINT" for side in (top, bottom)
    )
    hundredths = f"(200 * abs({top}) + abs({bottom})) // nullif(2 * abs({bottom}), 0)"
    return f"(sign({top}) * sign({bottom}) * ({hundredths}))::DOUBLE / 100"
