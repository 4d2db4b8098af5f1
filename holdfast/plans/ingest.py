"""Ingestion jobs for the raw CSV export, ``bank_csv``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, lower, nullif, trim, when

from holdfast.bank import CATEGORIES, CHURN, CUSTOMER_TYPES, read_table, get_table_path
from holdfast.operators.dedupe import latest_per_key
from holdfast.operators.profile import write_profile
from holdfast.operators.reshape import spread
from holdfast.problem import CLASSES
from holdfast.sources.csv_export import CsvExport, infer_columns, split_records
from holdfast.sources.csv_files import read_lines
from holdfast.sources.csv_profile import profile_lines
from holdfast.storage.workspace import Workspace

__all__ = [
    "load_bank_csv",
    "validate_bank_csv",
    "infer_csv_schema",
    "load_and_profile",
    "profile_any_csv",
    "wrangle_bank_csv",
]

EXPORT = CsvExport(CUSTOMER_TYPES, key="customer_id")

# Sentinel values that the bank's source systems use for missing data.
UNKNOWN_TEXTS = ("", "?", "-", "unknown")
UNKNOWN_NUMBERS = {"age": 999, "credit_score": -1}


def import_csv_files(spark: SparkSession, files: str, data_dir: str) -> None:
    """Append raw lines from CSV files to ``bank_csv``, assigning line IDs after the current maximum."""
    path = get_table_path(data_dir, "bank_csv")
    last_line_id = None
    if Workspace(spark, path).is_folder():
        (last_line_id,) = (
            read_table(spark, data_dir, "bank_csv").agg(F.max("line_id")).first()
        )
    read_lines(spark, files, first_line_id=(last_line_id or 0) + 1).write.parquet(
        path, mode="append"
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "bank_csv"))


def get_latest_records(records: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest record for each customer. A correction replaces the entire earlier record."""
    return latest_per_key(records, ["customer_id"], ["line_id"], count_as).drop(
        "line_id"
    )


def normalize_text_columns(customers: DataFrame) -> DataFrame:
    """Trim text columns, lowercase categories and replace sentinel values and invalid churn labels with null."""

    def trim_or_null(name: str) -> Column:
        return when(~lower(trim(name)).isin(*UNKNOWN_TEXTS), trim(name))

    return customers.withColumns(
        {
            "employer": trim_or_null("employer"),
            **{name: lower(trim_or_null(name)) for name in CATEGORIES},
            **{
                name: nullif(col(name), lit(sentinel))
                for name, sentinel in UNKNOWN_NUMBERS.items()
            },
            "churn": when(col("churn").isin(*CLASSES), col("churn")),
        }
    )


def load_bank_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the export into a typed table with one row per valid line, and quarantine invalid lines.

    A line is invalid if it has malformed quoting, the wrong field count, an invalid number or a missing
    customer_id. Headers and blank lines are skipped. Records are not deduplicated. Writes ``records``.
    """
    return EXPORT.load(read_export_lines(spark, data_dir), Workspace(spark, output_dir))


def validate_bank_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file by counting malformed lines, unlabelled records and duplicate customer IDs."""
    return EXPORT.audit(
        read_export_lines(spark, data_dir),
        isnull("churn") | ~col("churn").isin(*CLASSES),
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the export's schema from all records. A single non-numeric value makes a column a string."""
    return infer_columns(
        *split_records(
            read_export_lines(spark, data_dir), EXPORT.is_header(col("line"))
        )
    )


def load_and_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export and profile the uncleaned records, with missing-value counts and statistics per column.

    Writes ``records``, and under ``profile`` the tables ``preview``, ``summary``, ``pair_counts`` and ``densities``.
    """
    workspace = Workspace(spark, output_dir)
    records = EXPORT.load(read_export_lines(spark, data_dir), workspace)
    return write_profile(records, CHURN, "line_id", workspace.folder("profile"))


def profile_any_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    class_column: str | None = None,
) -> DataFrame:
    """Profile the export with an inferred schema: types, missing and distinct counts, and summary statistics.

    See ``profile_lines`` for the outputs written. The pair plot is grouped by ``class_column`` if provided.
    """
    is_header = EXPORT.is_header(col("line"))
    return profile_lines(
        read_export_lines(spark, data_dir),
        is_header,
        Workspace(spark, output_dir),
        class_column,
    )


def wrangle_bank_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the export, deduplicate by customer, normalise text and replace sentinel values with null.

    version_count is the customer's record count before deduplication. Writes ``records`` and ``customers``.
    """
    workspace = Workspace(spark, output_dir)
    records = EXPORT.load(read_export_lines(spark, data_dir), workspace)
    return workspace.write(
        "customers",
        normalize_text_columns(get_latest_records(records, count_as="version_count")),
    )
