"""DuckDB SQL equivalents of the imputation, outlier, encoding and scaling jobs."""

from holdfast.bank import CATEGORIES
from holdfast.plans.shared_sql import (
    MEAN,
    MEASURE_NAMES,
    REQUESTS,
    SPLIT,
    TRAINING,
    PIVOTED_MEASURES,
    each,
    melt_sql,
    union_all_sql,
)

_WITH_STATISTICS = f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
           q1 < q3 AND v NOT BETWEEN low AND high AS outside
    FROM {melt_sql("bank_customers")} JOIN (
        SELECT measure, {MEAN} AS mean, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3
        FROM {melt_sql("bank_customers")} GROUP BY measure) USING (measure))"""

IMPUTE_MEAN = f"""
    SELECT customer_id, {PIVOTED_MEASURES}, count(*) FILTER (is_filled)::INT AS filled_count
    FROM (SELECT customer_id, measure, v IS NULL AND mean IS NOT NULL AS is_filled, coalesce(v, mean) AS v
          FROM {_WITH_STATISTICS})
    GROUP BY customer_id"""

_MODE = "(SELECT b.@ FROM bank_customers b WHERE b.@ IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
IMPUTE_MEDIAN_MODE = f"""
    SELECT customer_id, employer, {each("@", CATEGORIES)}, {PIVOTED_MEASURES}
    FROM (SELECT * REPLACE (coalesce(v, median) AS v, coalesce(employer, 'unknown') AS employer,
                            {each(f"coalesce(@, {_MODE}) AS @", CATEGORIES)})
          FROM {_WITH_STATISTICS})
    GROUP BY ALL"""

FLAG_OUTLIERS = f"""
    SELECT customer_id, measure, v AS observed, if(v < low, 'low', 'high') AS side, if(v < low, low, high) AS fence
    FROM {_WITH_STATISTICS} WHERE outside"""

CAP_OUTLIERS = f"""
    SELECT customer_id, {PIVOTED_MEASURES}, count(*) FILTER (outside)::INT AS capped_count
    FROM (SELECT * REPLACE (if(outside, if(v < low, low, high), v) AS v) FROM {_WITH_STATISTICS})
    GROUP BY customer_id"""

_LABEL_CODE = "dense_rank() OVER (ORDER BY @ NULLS LAST) - 1"
LABEL_ENCODE = f"""
    SELECT customer_id, {each(f"{_LABEL_CODE} AS @_code", [*CATEGORIES, "employer"])},
           {each(_LABEL_CODE, ["branch_id"])} AS branch_code
    FROM bank_customers"""

ONE_HOT_ENCODE = f"""
    WITH known AS {union_all_sql("SELECT DISTINCT '@' AS name, @ AS text FROM bank_customers WHERE @ NOTNULL", CATEGORIES)},
    slots AS (
        SELECT *, row_number() OVER (ORDER BY name, text)::INT - 1 AS slot, count(*) OVER ()::INT AS slot_count
        FROM known)
    SELECT request_id, slot, name || '=' || text AS indicator, slot_count
    FROM {union_all_sql(f"SELECT request_id, '@' AS name, @ AS text FROM {REQUESTS}", CATEGORIES)}
    JOIN slots USING (name, text)"""

SCALE_FIT = f"""
    SELECT measure, count(v) AS value_count, {MEAN} AS mean, stddev_pop(v) AS std, if(std = 0, 1, std) AS divisor
    FROM {MEASURE_NAMES} LEFT JOIN {melt_sql(TRAINING)} USING (measure) GROUP BY measure"""

SCALE_APPLY = f"""
    SELECT request_id, {PIVOTED_MEASURES}
    FROM (SELECT * REPLACE ((v - mean) / divisor AS v) FROM {melt_sql(REQUESTS)} JOIN ({SCALE_FIT}) USING (measure))
    GROUP BY request_id"""

SCALE_MIN_MAX = f"""
    SELECT customer_id, subset, {PIVOTED_MEASURES}
    FROM (SELECT * REPLACE ((v - lo) / if(hi = lo, 1, hi - lo) AS v) FROM {melt_sql(SPLIT)}
          LEFT JOIN (SELECT measure, min(v) AS lo, max(v) AS hi FROM {melt_sql(TRAINING)} GROUP BY 1) USING (measure))
    GROUP BY customer_id, subset"""

SCALE_ROBUST = f"""
    SELECT customer_id, {PIVOTED_MEASURES}
    FROM (SELECT * REPLACE ((v - median) / if(q1 = q3, 1, q3 - q1) AS v) FROM {_WITH_STATISTICS})
    GROUP BY customer_id"""


def _smoothed_rate_sql(column: str) -> str:
    def oof_sum(expr: str, *partition_cols: str) -> str:
        """Return SQL for the out-of-fold sum: the group's training total, excluding the current row's fold."""
        window_prefix = f"sum(if(fold IS NULL, 0, {expr})) OVER (PARTITION BY {', '.join(['true', *partition_cols])}"
        return f"({window_prefix}) - {window_prefix}, fold))"

    return f"({oof_sum('churn', column)} + 10 * {oof_sum('churn')} / nullif({oof_sum('1')}, 0)) / ({oof_sum('1', column)} + 10)"


TARGET_ENCODE = f"""
    SELECT customer_id, subset, fold, churn,
           {_smoothed_rate_sql("employer")} AS employer_rate, {_smoothed_rate_sql("branch_id")} AS branch_rate
    FROM (SELECT *, ('0x' || left(md5('42:' || customer_id), 8))::BIGINT AS draw,
                 CASE WHEN subset = 'train' THEN (draw % 3 + 1)::INT END AS fold
          FROM {SPLIT})"""
