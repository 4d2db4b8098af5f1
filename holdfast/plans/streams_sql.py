"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from holdfast.plans.ingest_sql import LATEST_RECORDS, RECORD_COLUMNS
from holdfast.plans.shared_sql import MOMENTS, REQUESTS, REVIEWS, melt_sql

STREAM_INGEST_CSV = f"SELECT {RECORD_COLUMNS}, line_id, file_name FROM {LATEST_RECORDS}"

STREAM_REQUEST_PROFILE = f"""
    SELECT requested_at::DATE AS request_date, measure, count(*) - count(v) AS missing_count, {MOMENTS},
           min(v) AS min_value, max(v) AS max_value
    FROM {melt_sql(REQUESTS)} WHERE requested_at IS NOT NULL GROUP BY 1, 2"""

STREAM_CONFUSION_MATRIX = f"""
    SELECT date_trunc('month', reviewed_at)::DATE AS review_month, actual_outcome, expected_outcome,
           count(*) AS row_count
    FROM {REVIEWS} WHERE reviewed_at IS NOT NULL AND actual_outcome IS NOT NULL AND expected_outcome IS NOT NULL
    GROUP BY ALL"""
