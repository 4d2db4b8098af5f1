"""Schemas, column roles and readers for the bank tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.dedupe import deduplicate_by_key
from holdfast.problem import Problem

MEASURE_TYPES = {
    "age": "int",
    "tenure_months": "int",
    "credit_score": "int",
    "product_count": "int",
    "complaint_count": "int",
    "days_inactive": "int",
    "statement_days": "int",
    "balance": "double",
    "salary": "double",
    "monthly_inflow": "double",
}
CATEGORY_TYPES = {"gender": "string", "region": "string", "segment": "string"}
CUSTOMER_TYPES = {
    "customer_id": "bigint",
    "branch_id": "bigint",
    "employer": "string",
    **CATEGORY_TYPES,
    **MEASURE_TYPES,
    "churn": "int",
}

TABLES = {
    "bank_customers": CUSTOMER_TYPES,
    "bank_csv": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "scoring_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "customer_id": "bigint",
        "branch_id": "bigint",
        **CATEGORY_TYPES,
        **MEASURE_TYPES,
    },
    "risk_reviews": {
        "review_id": "bigint",
        "reviewed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "customer_id": "bigint",
        "desk": "string",
        "risk_score": "double",
        "expected_outcome": "string",
        "actual_outcome": "string",
    },
    "customer_feedback": {
        "feedback_id": "bigint",
        "customer_id": "bigint",
        "written_at": "timestamp_ntz",
        "channel": "string",
        "body": "string",
    },
    "contractions": {"contraction": "string", "expansion": "string"},
    "stop_words": {"word": "string", "list_name": "string"},
    "lexicon": {
        "word": "string",
        "lemma": "string",
        "pos": "string",
        "frequency": "int",
    },
}

MEASURES = tuple(MEASURE_TYPES)
CATEGORIES = tuple(CATEGORY_TYPES)
CHURN = Problem(
    key="customer_id", label="churn", categories=CATEGORIES, measures=MEASURES
)


def get_table_schema(table: str) -> str:
    """Return the declared schema of a bank table as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in TABLES[table].items())


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a bank table. The explicit schema avoids a Spark job to infer it from the file footers."""
    return spark.read.schema(get_table_schema(table)).parquet(
        get_table_path(data_dir, table)
    )


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer snapshot: one row per customer, including unlabelled customers."""
    return read_table(spark, data_dir, "bank_customers")


def read_requests(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``request_id`` and ``columns`` from the scoring requests, deduplicated by ``request_id``."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "scoring_requests"), "request_id", columns
    )


def read_reviews(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``review_id`` and ``columns`` from the risk reviews, deduplicated by ``review_id``."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "risk_reviews"), "review_id", columns
    )
