"""Measure data drift between a model's training data and new data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, log, when, zip_with

from holdfast.operators.binning import tile_limits, tile_of
from holdfast.operators.reshape import melt, lookup_column_name

# Conventional PSI thresholds: stable below the first, shifted at or above the second.
STABLE_BELOW, SHIFTED_FROM = 0.1, 0.25
_PSEUDO_COUNT = 0.5


def population_stability(
    baseline_df: DataFrame,
    current_df: DataFrame,
    period_col: str,
    columns: Sequence[str],
    tiles: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) of each column for each period in ``current_df``.

    Both inputs are binned by the exact quantiles of ``baseline_df``. Missing values, values below and above the
    baseline range, and any value frequent enough to span several quantile boundaries each get a separate bin, so
    downward and upward shifts are equally detectable. PSI sums (current - baseline) * ln(current / baseline) over the
    proportions of bins that are non-empty in either input. A pseudocount of 0.5 prevents zero proportions.
    """
    bin_edges = [
        _compute_bin_edges(quantiles)
        for quantiles in tile_limits(baseline_df, columns, tiles, with_extremes=True)
    ]
    bin_ids = range(max(map(len, bin_edges), default=0) + 2)

    def count_by_bin(df: DataFrame, group_cols: list[str], name: str) -> DataFrame:
        counts_df = (
            melt(df, columns, keep=group_cols)
            .groupBy(*group_cols, "position", tile_of(bin_edges).alias("cell"))
            .count()
        )
        bin_counts = expr(
            f"array({', '.join(f'sum(if(cell = {bin_id}, count, 0))' for bin_id in bin_ids)})"
        )
        return counts_df.groupBy(*group_cols, "position").agg(
            F.sum("count").alias(f"{name}_total"), bin_counts.alias(name)
        )

    def compute_psi_term(current_count: Column, baseline_count: Column) -> Column:
        current, baseline = (
            (count + _PSEUDO_COUNT) / (col(total_col) + _PSEUDO_COUNT * (tiles + 1))
            for count, total_col in (
                (current_count, "new_total"),
                (baseline_count, "old_total"),
            )
        )
        return when(
            current_count + baseline_count > 0,
            (current - baseline) * log(current / baseline),
        ).otherwise(0.0)

    joined_df = count_by_bin(current_df, [period_col], "new").join(
        count_by_bin(baseline_df, [], "old"), "position"
    )
    psi_terms = zip_with("new", "old", compute_psi_term)
    psi_df = joined_df.withColumn(
        "stability_index", aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
    )
    psi = col("stability_index")
    row_count = col("new_total").alias("row_count")
    status = (
        when(psi < STABLE_BELOW, "stable")
        .when(psi < SHIFTED_FROM, "watch")
        .otherwise("shifted")
    )
    return psi_df.select(
        period_col,
        lookup_column_name(columns).alias("measure"),
        row_count,
        psi,
        status.alias("verdict"),
    )


def _compute_bin_edges(quantiles: list[float]) -> list[float]:
    """Return exclusive lower bin edges, given a column's minimum, quantile boundaries and maximum."""
    inner_quantiles = quantiles[1:-1]
    inclusive_edges = quantiles[:1] + [
        quantile for quantile in inner_quantiles if inner_quantiles.count(quantile) > 1
    ]
    return sorted(
        {*quantiles[1:], *[math.nextafter(edge, -math.inf) for edge in inclusive_edges]}
    )
