"""Helpers for embedding Python values as literals in a query plan."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Values are sent to the JVM in one call, whereas ``F.lit`` needs several per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map literal. Spark map lookups are linear scans, so use this only for small dictionaries."""
    return map_from_arrays(
        array_literal(entries.keys(), key_type),
        array_literal(entries.values(), value_type),
    )
