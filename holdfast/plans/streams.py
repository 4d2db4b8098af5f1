"""Structured Streaming jobs for the bank's feeds.

Each run processes the data received since the last run with the same ``output_dir`` in several micro-batches, then
returns the stored table. Results are independent of batch boundaries, duplicate deliveries, late data and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, to_date, trunc

from holdfast.bank import CHURN, MEASURES, get_table_schema, get_table_path
from holdfast.functions.aggregates import summary_aggregates
from holdfast.operators.reshape import select_finite_values
from holdfast.plans.ingest import EXPORT
from holdfast.plans.reviews import OUTCOMES
from holdfast.plans.scoring import deployed_model
from holdfast.storage.workspace import Workspace
from holdfast.streaming.feeds import run_available_now, deduplicate_stream, replay_table
from holdfast.streaming.sinks import AppendSink, CsvIngestSink, AggregateSink

__all__ = [
    "stream_ingest_csv",
    "stream_score_requests",
    "stream_request_profile",
    "stream_confusion_matrix",
]


def _read_table_stream(data_dir: str, table: str, workspace: Workspace) -> DataFrame:
    return replay_table(
        get_table_path(data_dir, table), get_table_schema(table), workspace
    )


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV export as a stream. Writes ``current`` (latest record per customer) and ``quarantine``."""
    workspace = Workspace(spark, output_dir)
    sink = CsvIngestSink(
        _read_table_stream(data_dir, "bank_csv", workspace), EXPORT, workspace
    )
    run_available_now(spark, sink.writer)
    return sink.read()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the request stream with a saved model, appending each request to ``scores`` exactly once."""
    workspace = Workspace(spark, output_dir)
    model = deployed_model(spark, data_dir, workspace, model_dir)
    requests = deduplicate_stream(
        _read_table_stream(data_dir, "scoring_requests", workspace), "request_id"
    )
    scores = model.score(
        requests, ["request_id", "customer_id", "requested_at"], CHURN.probability
    )
    sink = AppendSink(scores, workspace, "scores")
    run_available_now(spark, sink.writer)
    return sink.read()


def stream_request_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily request statistics and missing value counts in ``daily_profile`` to monitor feature drift."""
    workspace = Workspace(spark, output_dir)
    requests = _read_table_stream(data_dir, "scoring_requests", workspace).dropna(
        subset="requested_at"
    )
    measures_df = select_finite_values(
        requests,
        MEASURES,
        keep=["request_id", to_date("requested_at").alias("request_date")],
    )
    group_cols = ["request_date", "measure"]
    stats_df = (
        deduplicate_stream(measures_df, "request_id")
        .unpivot("request_date", list(MEASURES), "measure", "value")
        .groupBy(*group_cols)
        .agg(
            count_if(isnull("value")).alias("missing_count"),
            *summary_aggregates("value")
        )
    )
    sink = AggregateSink(stats_df, group_cols, workspace, "daily_profile")
    run_available_now(spark, sink.writer)
    return sink.read()


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of labelled reviews by month, actual and expected outcome in ``monthly_matrix``."""
    workspace = Workspace(spark, output_dir)
    month = trunc(to_date("reviewed_at"), "month").alias("review_month")
    labelled_reviews = (
        _read_table_stream(data_dir, "risk_reviews", workspace)
        .select("review_id", month, *OUTCOMES)
        .dropna()
    )
    group_cols = ["review_month", *OUTCOMES]
    counts_df = (
        deduplicate_stream(labelled_reviews, "review_id")
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"))
    )
    sink = AggregateSink(counts_df, group_cols, workspace, "monthly_matrix")
    run_available_now(spark, sink.writer)
    return sink.read()
