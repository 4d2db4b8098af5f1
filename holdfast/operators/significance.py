"""Hypothesis tests. Spark aggregates the data to one row per test; only those rows are collected to compute p-values."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    posexplode,
    try_divide,
    when,
)

from holdfast.functions.aggregates import mean, population_variance, sample_variance
from holdfast.functions.distributions import (
    chi_square_p_value,
    f_p_value,
    two_sided_t_p_value,
)
from holdfast.functions.tables import create_local_dataframe
from holdfast.operators.reshape import melt
from holdfast.problem import CLASSES
from holdfast.storage.scratch import materialize

ALPHA = 0.05
MIN_P_VALUE = 1e-12
_SIGNIFICANCE_SCHEMA = "p_value double, significant boolean"


def _evaluate_significance(p_value: float, alpha: float) -> tuple[float, bool]:
    return (0.0 if p_value < MIN_P_VALUE else p_value), p_value < alpha


def _melt_factors(
    df: DataFrame, factors: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot ``factors`` into rows of ``factor`` index and ``level``, dropping null levels."""
    levels = posexplode(array(*[col(name).cast("string") for name in factors])).alias(
        "factor", "level"
    )
    return df.select(levels, *keep).filter(col("level").isNotNull())


def run_chi_square_tests(
    df: DataFrame, factors: Sequence[str], label: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Pearson's test of independence between each factor and a 0/1 label, without continuity correction."""
    size = col("size")
    positives = col("positives")
    by_level = _melt_factors(
        df.filter(col(label).isin(*CLASSES)), factors, [label]
    ).groupBy("factor", "level")
    counts_df = by_level.agg(
        count("*").alias("size"), count_if(col(label) == 1).alias("positives")
    )
    rates_df = counts_df.groupBy("factor").agg(
        (F.sum(positives) / F.sum(size)).alias("rate")
    )

    # With two classes, both cells of a level deviate from their expected count by the same amount.
    rate = col("rate")
    term = try_divide((positives - size * rate) ** 2, size * rate * (1 - rate))
    dof = when(F.max(rate * (1 - rate)) > 0, count("*") - 1).otherwise(0)
    stats_df = (
        counts_df.join(rates_df, "factor")
        .groupBy("factor")
        .agg(F.sum(size), dof, F.sum(term))
    )
    factor_stats = {factor: stats for factor, *stats in stats_df.collect()}

    def run_test(index: int) -> tuple:
        row_count, dof, statistic = factor_stats.get(index, (0, 0, None))
        if dof == 0:
            return factors[index], row_count, dof, None, None, None
        return (
            factors[index],
            row_count,
            dof,
            statistic,
            *_evaluate_significance(chi_square_p_value(statistic, dof), alpha),
        )

    schema = f"factor string, row_count bigint, dof bigint, statistic double, {_SIGNIFICANCE_SCHEMA}"
    return create_local_dataframe(
        df.sparkSession, map(run_test, range(len(factors))), schema
    )


def run_welch_tests(
    df: DataFrame, measures: Sequence[str], label: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's two-sided t-test on each measure for a difference in means between class 1 and class 0."""
    by_class = melt(
        df.filter(col(label).isin(*CLASSES)), measures, keep=[label]
    ).groupBy("position", label)
    stats_df = by_class.agg(count("value"), mean("value"), sample_variance("value"))
    class_stats = {
        (position, value): stats for position, value, *stats in stats_df.collect()
    }

    def run_test(position: int) -> tuple:
        (n0, mean0, variance0), (n1, mean1, variance1) = (
            class_stats.get((position, c), (0, None, None)) for c in CLASSES
        )
        summary = (measures[position], n1, n0, mean1, mean0)
        if min(n0, n1) < 2 or variance0 + variance1 == 0:
            return *summary, None, None, None, None
        se_squared = variance1 / n1 + variance0 / n0
        statistic = (mean1 - mean0) / math.sqrt(se_squared)
        dof = 1 / (
            (variance1 / n1 / se_squared) ** 2 / (n1 - 1)
            + (variance0 / n0 / se_squared) ** 2 / (n0 - 1)
        )
        return (
            *summary,
            statistic,
            dof,
            *_evaluate_significance(two_sided_t_p_value(statistic, dof), alpha),
        )

    schema = "measure string, n1 bigint, n0 bigint, mean1 double, mean0 double, statistic double, dof double"
    return create_local_dataframe(
        df.sparkSession,
        map(run_test, range(len(measures))),
        f"{schema}, {_SIGNIFICANCE_SCHEMA}",
    )


def compute_anova_statistics(
    df: DataFrame, factors: Sequence[str], measures: Sequence[str]
) -> dict[tuple[str, str], Row]:
    """Return row_count, group_count, total variance and the one-way F statistic per factor-measure pair with data."""
    values_df = melt(
        _melt_factors(df, factors, measures), measures, keep=["factor", "level"]
    ).dropna(subset="value")
    group_stats_df = materialize(
        values_df.groupBy("factor", "position", "level").agg(
            count("*").alias("size"),
            mean("value").alias("mean"),
            population_variance("value").alias("variance"),
        )
    )
    size = col("size")
    pair_keys = ["factor", "position"]
    grand_mean = when(F.min("mean") == F.max("mean"), F.min("mean")).otherwise(
        F.sum(size * col("mean")) / F.sum(size)
    )
    grand_means_df = group_stats_df.groupBy(*pair_keys).agg(grand_mean.alias("centre"))

    ss_between = F.sum(size * (col("mean") - col("centre")) ** 2)
    ss_within = F.sum(size * col("variance"))
    statistic = try_divide(
        try_divide(ss_between, count("*") - 1),
        try_divide(ss_within, F.sum(size) - count("*")),
    )
    by_pair = group_stats_df.join(grand_means_df, pair_keys).groupBy(*pair_keys)
    stats_df = by_pair.agg(
        F.sum(size).alias("row_count"),
        count("*").alias("group_count"),
        ((ss_between + ss_within) / F.sum(size)).alias("variance"),
        statistic.alias("statistic"),
    )
    return {
        (factors[row.factor], measures[row.position]): row for row in stats_df.collect()
    }


def run_anova_tests(
    df: DataFrame, factors: Sequence[str], measures: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Run a one-way ANOVA of each measure across the levels of each factor."""
    stats = compute_anova_statistics(df, factors, measures)

    def run_test(pair: tuple[str, str]) -> tuple:
        if pair not in stats:
            return *pair, 0, 0, None, None, None
        n = stats[pair].row_count
        k = stats[pair].group_count
        statistic = stats[pair].statistic
        significance = (
            (None, None)
            if statistic is None
            else _evaluate_significance(f_p_value(statistic, k - 1, n - k), alpha)
        )
        return *pair, n, k, statistic, *significance

    schema = f"factor string, measure string, row_count bigint, group_count bigint, statistic double, {_SIGNIFICANCE_SCHEMA}"
    return create_local_dataframe(
        df.sparkSession, map(run_test, itertools.product(factors, measures)), schema
    )


def rank_by_f_statistic(
    df: DataFrame, measures: Sequence[str], label: str, keep: int
) -> DataFrame:
    """Rank measures by their between-class F statistic and select the top ``keep``. Constant measures are unranked."""
    stats = {
        measure: row
        for (_, measure), row in compute_anova_statistics(df, [label], measures).items()
    }
    scores = {
        name: stats[name].statistic
        for name in measures
        if name in stats and stats[name].statistic is not None
    }
    ranks = {
        name: rank
        for rank, name in enumerate(
            sorted(scores, key=scores.get, reverse=True), start=1
        )
    }

    def build_result_row(name: str) -> tuple:
        variance = stats[name].variance if name in stats else None
        return (
            name,
            variance,
            scores.get(name),
            ranks.get(name),
            name in ranks and ranks[name] <= keep,
        )

    schema = (
        "measure string, variance double, f_score double, f_rank int, selected boolean"
    )
    return create_local_dataframe(
        df.sparkSession, map(build_result_row, measures), schema
    )
