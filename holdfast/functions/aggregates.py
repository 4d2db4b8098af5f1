"""Aggregates that are exact for constant columns.

Summing doubles accumulates rounding error: the mean of a constant column can differ from its value, and its variance
can be slightly above zero. Callers divide by these statistics, so constants are detected by comparing min and max.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, var_pop, var_samp, when


def is_non_constant(column: Column | str) -> Column:
    """Return whether the column has at least two distinct values, or null if it has no non-null values."""
    return F.min(column) < F.max(column)


def mean(column: Column | str) -> Column:
    return when(is_non_constant(column), avg(column)).otherwise(F.min(column))


def population_variance(column: Column | str) -> Column:
    """Return the population variance: 0 for a constant column, null if there are no non-null values."""
    return when(is_non_constant(column), var_pop(column)).when(count(column) > 0, 0.0)


def sample_variance(column: Column | str) -> Column:
    """Return the sample variance: 0 for a constant column, null if there are fewer than two non-null values."""
    return when(is_non_constant(column), var_samp(column)).when(count(column) > 1, 0.0)


def summary_aggregates(column: Column | str) -> list[Column]:
    """Return the value_count, mean, std (sample), min_value and max_value aggregate expressions."""
    return [
        count(column).alias("value_count"),
        mean(column).alias("mean"),
        sqrt(sample_variance(column)).alias("std"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    ]
