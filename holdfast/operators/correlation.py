"""Pearson correlation over pairwise-complete rows."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    covar_pop,
    explode,
    get,
    inline,
    isnotnull,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from holdfast.functions.aggregates import is_non_constant
from holdfast.functions.literals import array_literal
from holdfast.functions.numeric import finite_or_null
from holdfast.operators.reshape import lookup_column_name


class Redundancy(NamedTuple):
    """Whether a column is retained, and the previously retained column it is most strongly correlated with."""

    measure: str
    closest_kept: str | None
    correlation: float | None
    kept: bool


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full correlation matrix in long format with a single scan.

    The correlation is null if either column is constant over the pair's complete rows. Only the upper triangle is
    computed and then mirrored, so the matrix is exactly symmetric.
    """
    upper_triangle = [
        {"a": a, "b": b}
        for a, b in itertools.combinations_with_replacement(range(len(columns)), 2)
    ]
    pair_indices = inline(array_literal(upper_triangle, "struct<a: int, b: int>"))
    pairs_df = (
        df.select(
            array(*[finite_or_null(df, name) for name in columns]).alias("values")
        )
        .select("values", pair_indices)
        .select("a", "b", get("values", "a").alias("x"), get("values", "b").alias("y"))
        .filter(isnotnull("x") & isnotnull("y"))
        .unionByName(
            df.sparkSession.range(0, 1, 1, 1).select(pair_indices),
            allowMissingColumns=True,
        )
    )
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clipped = (
        when(col("a") == col("b"), 1.0)
        .when(F.abs(pearson) > 1, signum(pearson))
        .otherwise(pearson)
    )
    triangle_df = pairs_df.groupBy("a", "b").agg(
        count("x").alias("pair_count"),
        when(is_non_constant("x") & is_non_constant("y"), clipped).alias("correlation"),
    )
    mirrored_df = triangle_df.select(
        "*", explode(array_distinct(array("a", "b"))).alias("first")
    )
    return mirrored_df.withColumn("second", col("a") + col("b") - col("first")).select(
        lookup_column_name(columns, "first").alias("column_a"),
        lookup_column_name(columns, "second").alias("column_b"),
        "pair_count",
        "correlation",
    )


def find_redundant_columns(
    df: DataFrame, columns: Sequence[str], limit: float = 0.9
) -> list[Redundancy]:
    """Check ``columns`` in order, flagging any whose absolute correlation with a retained column exceeds ``limit``."""
    matrix = {
        (row.column_a, row.column_b): row.correlation
        for row in compute_correlations(df, columns).collect()
    }
    results: list[Redundancy] = []
    for name in columns:
        candidates = [
            result.measure
            for result in results
            if result.kept and matrix.get((name, result.measure)) is not None
        ]
        most_correlated = max(
            candidates, key=lambda candidate: abs(matrix[name, candidate]), default=None
        )
        coefficient = matrix.get((name, most_correlated))
        results.append(
            Redundancy(
                name,
                most_correlated,
                coefficient,
                most_correlated is None or abs(coefficient) <= limit,
            )
        )
    return results
