"""Jobs that profile the customer table: row counts, missing values, duplicates and chart data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.bank import (
    CATEGORIES,
    CHURN,
    MEASURES,
    read_customers,
    read_table,
    get_table_path,
)
from holdfast.operators import binning, contingency, density, quality, summary
from holdfast.operators.profile import preview
from holdfast.operators.reshape import spread

__all__ = [
    "preview_rows",
    "table_info",
    "describe_numeric",
    "describe_approx",
    "null_counts",
    "missing_patterns",
    "duplicate_count",
    "unique_values",
    "distinct_counts_approx",
    "measure_histogram",
    "pair_grid",
    "class_density",
    "class_density_approx",
    "branch_profile",
    "category_crosstab",
    "churn_rate_cube",
    "churn_rate_by_decile",
]

_CHURN_WORDING = {
    "row_count": "customers",
    "positives": "churned",
    "rate": "churn_rate",
}


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    report_dfs = [
        df.select(lit(table_name).alias("table_name"), "*")
        for table_name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the smallest ids, unchanged."""
    return preview(read_customers(spark, data_dir), "customer_id")


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the raw customer and scoring request tables, with data types and non-missing counts."""
    raw_tables = {
        name: spark.read.parquet(get_table_path(data_dir, name))
        for name in ("bank_customers", "scoring_requests")
    }
    return _union_table_reports(
        {name: quality.column_overview(df) for name, df in raw_tables.items()}
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every measure and of the label."""
    return summary.describe(read_customers(spark, data_dir), [*MEASURES, "churn"])


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentile of every measure in a single scan."""
    return summary.estimated_percentiles(
        spread(read_customers(spark, data_dir)), MEASURES, (1, 25, 50, 75, 99)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in each customer column. Sentinel values such as 999 do not count as missing."""
    return quality.missing_counts(read_customers(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customer columns are missing together, and how often."""
    return quality.missing_combinations(read_customers(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate customers (ignoring id), redelivered requests and messages with identical text."""
    return _union_table_reports(
        {
            "bank_customers": quality.duplicate_summary(
                read_customers(spark, data_dir).drop("customer_id")
            ),
            "scoring_requests": quality.duplicate_summary(
                read_table(spark, data_dir, "scoring_requests")
            ),
            "customer_feedback": quality.duplicate_summary(
                read_table(spark, data_dir, "customer_feedback"), ["body"]
            ),
        }
    )


def unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values and the exact distinct count of each customer variable."""
    variables_df = read_customers(spark, data_dir).drop("customer_id")
    return quality.frequent_values(spread(variables_df), variables_df.columns)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every customer column, to distinguish categories from ids and continuous values."""
    return quality.estimated_distinct_counts(read_customers(spark, data_dir))


def measure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and churned customers in twenty equal-width bins of each measure."""
    bins_df = binning.histograms(read_customers(spark, data_dir), MEASURES, "churn")
    return bins_df.withColumnRenamed("positives", "churned")


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each churn class on a 20 by 20 grid per pair of measures, for scalable pair plot scatter panels."""
    return binning.pair_counts(
        spread(CHURN.labelled(read_customers(spark, data_dir))), MEASURES, "churn"
    )


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gaussian kernel density of each measure per churn class, for a pair plot's diagonal."""
    return density.density_curves(
        spread(CHURN.labelled(read_customers(spark, data_dir))), MEASURES, "churn"
    )


def class_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves from finely binned values, with error within 1% of each curve's peak."""
    return density.estimated_density_curves(
        CHURN.labelled(read_customers(spark, data_dir)), MEASURES, "churn"
    )


def branch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of every measure per branch, regardless of branch size."""
    return summary.describe_by(
        spread(read_customers(spark, data_dir)), ["branch_id"], MEASURES
    )


def category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each pair of gender, region and segment, including empty cells and row and column proportions."""
    return contingency.cross_tables(read_customers(spark, data_dir), CATEGORIES)


def churn_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and mean balance by gender, region and segment, with all subtotals.

    rollup_level is a bitmask of the rolled-up dimensions: 4 for gender, 2 for region and 1 for segment.
    """
    cube_df = contingency.rate_cube(
        CHURN.labelled(read_customers(spark, data_dir)),
        CATEGORIES,
        "churn",
        ["balance"],
    )
    return cube_df.withColumnsRenamed(_CHURN_WORDING)


def churn_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per decile of each measure. Decile 0 holds the missing values."""
    rates_df = binning.rates_by_tile(
        CHURN.labelled(read_customers(spark, data_dir)), MEASURES, "churn", tiles=10
    )
    return rates_df.withColumnsRenamed({"tile": "decile", **_CHURN_WORDING})
