"""Jobs that run correlations and significance tests on customer variables. P-values below 1e-12 are reported as 0."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.bank import CATEGORIES, MEASURES, read_customers
from holdfast.operators.correlation import compute_correlations
from holdfast.operators.reshape import spread
from holdfast.operators.significance import (
    run_anova_tests,
    run_chi_square_tests,
    run_welch_tests,
)

__all__ = ["correlation_matrix", "chi_square_test", "welch_t_test", "anova_test"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all measures and the label, using pairwise-complete observations."""
    return compute_correlations(
        spread(read_customers(spark, data_dir)), [*MEASURES, "churn"]
    )


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between churn and each of gender, region, segment and branch."""
    return run_chi_square_tests(
        read_customers(spark, data_dir), [*CATEGORIES, "branch_id"], "churn"
    )


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test to compare each measure's mean between churned and retained customers."""
    return run_welch_tests(read_customers(spark, data_dir), MEASURES, "churn")


def anova_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA to compare each measure's mean across regions and, separately, across segments."""
    return run_anova_tests(
        read_customers(spark, data_dir), ["region", "segment"], MEASURES
    )
