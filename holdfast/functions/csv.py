"""Strict CSV field parsing.

Spark's CSV reader repairs malformed quoting and supports only one null token. Neither suits an export in which every
line must be accounted for, so these expressions parse the format with built-in string functions. Per-field
expressions are built as SQL strings, which are sent to the JVM in a single call.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# Tokens that represent a missing value in an export.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into unquoted fields, or return null for malformed quoting. Lines without quotes use a fast path."""
    sep_regex = re.escape(separator)
    field_regex = f'{_QUOTED}|[^{sep_regex}"][^{sep_regex}]*+'
    record_regex = rf"\A(?:{field_regex})?+(?:{sep_regex}(?:{field_regex})?+)*+\z"
    fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field_regex}|){sep_regex}")
    )
    return when(~line.contains('"'), split(line, sep_regex)).when(
        line.rlike(record_regex), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_missing_sql(expr: str) -> str:
    return f"{expr} IN {MISSING_TOKENS}"


def value_sql(expr: str, data_type: str) -> str:
    """Build SQL that parses a field as 'string', finite 'double' or an integer type; null if missing or invalid."""
    if data_type == "string":
        return f"if({is_missing_sql(expr)}, NULL, {expr})"
    if data_type == "double":
        cast_expr = f"try_cast({expr} AS double)"
        return f"if({expr} RLIKE r'{_DECIMAL}' AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return f"if({expr} RLIKE r'{_INTEGER}', try_cast({expr} AS {data_type}), NULL)"
    raise ValueError(f"CSV fields cannot be read as {data_type}")
