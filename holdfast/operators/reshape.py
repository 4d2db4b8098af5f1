"""Reshape DataFrames between wide and long format."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, expr, posexplode, posexplode_outer

from holdfast.functions.literals import array_literal, quoted
from holdfast.functions.numeric import finite_or_null, finite_or_null_sql

_MIN_SPLIT_BYTES = 4 * 2**20


def select_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then ``columns`` as doubles with NaN and infinities replaced by null."""
    return df.select(
        *keep,
        *[
            expr(f"{finite_or_null_sql(df, name)} AS {quoted(name)}")
            for name in columns
        ],
    )


def melt(
    df: DataFrame, columns: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``position`` (index in ``columns``) and ``value`` (null if not finite).

    Positions are cheaper to hash and shuffle than names; ``lookup_column_name`` restores the names after aggregation.
    """
    values = expr(f"cast(array({', '.join(map(quoted, columns))}) AS array<double>)")
    melted_df = df.select(*keep, posexplode(values).alias("position", "value"))
    return melted_df.withColumn("value", finite_or_null(melted_df, "value"))


def lookup_column_name(names: Sequence[str], position_col: str = "position") -> Column:
    return array_literal(names, "string")[col(position_col)]


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    build_agg_sql: Callable[[str], str],
) -> DataFrame:
    """Aggregate every column in one scan; ``build_agg_sql`` returns the SQL select list for a column name.

    The result has one row per column, with its name in ``name_col``, even if the input is empty.
    """
    structs_sql = ", ".join(f"struct({build_agg_sql(name)})" for name in columns)
    exploded_df = df.selectExpr(f"array({structs_sql}) AS figures").select(
        posexplode_outer("figures")
    )
    return exploded_df.select(
        lookup_column_name(columns, "pos").alias(name_col), "col.*"
    )


def collect_column_statistics(
    df: DataFrame, columns: Sequence[str], aggregates: Sequence[Column]
) -> dict[str, Row]:
    """Collect value_count and ``aggregates`` of the melted ``value`` for each column that has finite values."""
    stats_df = (
        melt(df, columns)
        .groupBy("position")
        .agg(count("value").alias("value_count"), *aggregates)
    )
    return {
        columns[row.position]: row
        for row in sorted(stats_df.collect())
        if row.value_count
    }


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work. Return a large one unchanged.

    Spark sizes tasks by bytes, so it assigns a few megabytes to one or two tasks regardless of processing cost.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(parallelism)
        if estimated_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )
