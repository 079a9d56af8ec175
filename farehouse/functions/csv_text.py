"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and needs the field count in advance. These
expressions are for lines that must be validated individually against their source file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    Each field must either contain no double quotes or be fully enclosed in them, with embedded
    quotes escaped by doubling.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(quoted_fields, _unquote)
    )


def header_key(name: Column) -> Column:
    """Normalize a header name for matching by trimming spaces and lowercasing."""
    return F.lower(F.trim(name))
