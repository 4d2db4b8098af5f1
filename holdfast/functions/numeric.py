"""Expressions for missing values, ratios and binning.

Expressions applied to every column of a table are built as SQL strings, which are sent to the JVM in a single call.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, try_divide
from pyspark.sql.types import DoubleType, FloatType

from holdfast.functions.literals import double_sql, quoted


def _is_floating(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, FloatType | DoubleType)


def finite_or_null_sql(df: DataFrame, col_name: str) -> str:
    """Build SQL that casts a column to double, mapping NaN and infinities to null. Spark orders NaN above infinity."""
    cast_expr = f"double({quoted(col_name)})"
    return (
        f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
        if _is_floating(df, col_name)
        else cast_expr
    )


def finite_or_null(df: DataFrame, col_name: str) -> Column:
    return expr(finite_or_null_sql(df, col_name))


def nan_to_null_sql(df: DataFrame, col_name: str) -> str:
    """Build SQL that replaces NaN with null, preserving the column's type."""
    return (
        f"nanvl({quoted(col_name)}, NULL)"
        if _is_floating(df, col_name)
        else quoted(col_name)
    )


def nan_to_null(df: DataFrame, col_name: str) -> Column:
    return expr(nan_to_null_sql(df, col_name))


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL conditions that are true for each row."""
    return expr(" + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 where the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def equal_width_bin(col_name: str, low: float, high: float, num_bins: int) -> Column:
    """Map a finite value in ``low..high`` to a zero-based bin. The maximum falls in the last bin; null stays null."""
    position = (
        f"{num_bins} * ({quoted(col_name)} - {double_sql(low)}) / {double_sql(high - low)}"
        if low < high
        else "0"
    )
    return expr(
        f"if({quoted(col_name)} IS NULL, NULL, int(least({position}, {num_bins - 1})))"
    )
