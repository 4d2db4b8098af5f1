"""DuckDB SQL equivalents of the churn study's preprocessed feature tables."""

from holdfast.bank import CATEGORIES, CHURN
from holdfast.plans.ingest_sql import LATEST_RECORDS
from holdfast.plans.shared_sql import MEAN, each, melt_sql, split_sql, union_all_sql

_MELTED_CATEGORIES = union_all_sql(
    "SELECT customer_id, subset, churn, '@' AS measure, @ AS text FROM split",
    CATEGORIES,
)

PREPARE_TRAINING_DATA = f"""
    WITH split AS MATERIALIZED {split_sql(LATEST_RECORDS)},
    numbers AS {melt_sql("split")},
    texts AS {_MELTED_CATEGORIES},
    codes AS (
        SELECT *, row_number() OVER (PARTITION BY measure ORDER BY text) - 1 AS code
        FROM (SELECT DISTINCT measure, text FROM texts WHERE subset = 'train' AND text IS NOT NULL)),
    filled AS (
        SELECT customer_id, subset, churn, measure, coalesce(v, mean, 0) AS v FROM numbers
        LEFT JOIN (SELECT measure, {MEAN} AS mean FROM numbers WHERE subset = 'train' GROUP BY 1) USING (measure)
        UNION ALL
        SELECT customer_id, subset, churn, measure, coalesce(code, size, 0) FROM texts
        LEFT JOIN codes USING (measure, text)
        LEFT JOIN (SELECT measure, count(*) AS size FROM codes GROUP BY 1) USING (measure)),
    scales AS (SELECT measure, {MEAN} AS mean, stddev_pop(v) AS std FROM filled WHERE subset = 'train' GROUP BY 1),
    scaled AS (
        SELECT * REPLACE (coalesce((v - mean) / coalesce(nullif(std, 0), 1), 0) AS v)
        FROM filled LEFT JOIN scales USING (measure))
    SELECT customer_id, subset, churn, {each("max(v) FILTER (measure = '@') AS @", CHURN.features)}
    FROM scaled GROUP BY ALL"""
