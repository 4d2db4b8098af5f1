"""DuckDB SQL equivalents of the statistics jobs. P-values are omitted because SQL has no tail probability functions."""

from holdfast.bank import CATEGORIES, MEASURES
from holdfast.plans.shared_sql import (
    LABELLED,
    MEAN,
    MEASURE_NAMES,
    melt_sql,
    union_all_sql,
)

_CORRELATION_COLUMNS = [*MEASURES, "churn"]
_FACTORS = [*CATEGORIES, "branch_id"]

CORRELATION_MATRIX = f"""
    WITH cells AS (SELECT customer_id, measure, v FROM {melt_sql("bank_customers", _CORRELATION_COLUMNS)} WHERE v IS NOT NULL),
    pairs AS (
        SELECT a.measure AS column_a, b.measure AS column_b, count(*) AS n,
               CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
        FROM cells a JOIN cells b USING (customer_id) GROUP BY ALL)
    SELECT column_a, column_b, coalesce(n, 0) AS pair_count, correlation
    FROM {union_all_sql(f"SELECT '@' AS column_a, unnest({_CORRELATION_COLUMNS}) AS column_b", _CORRELATION_COLUMNS)}
    LEFT JOIN pairs USING (column_a, column_b)"""

CHI_SQUARE_STATISTICS = f"""
    WITH seen AS {union_all_sql(f"SELECT '@' AS factor, @::TEXT AS level, churn FROM {LABELLED} WHERE @ NOTNULL", _FACTORS)},
    cells AS (
        SELECT factor, level, churn, n, coalesce(observed, 0) AS observed, of_level * of_class / n AS expected
        FROM (SELECT factor, count(*) AS n FROM seen GROUP BY ALL)
        JOIN (SELECT factor, level, count(*) AS of_level FROM seen GROUP BY ALL) USING (factor)
        JOIN (SELECT factor, churn, count(*) AS of_class FROM seen GROUP BY ALL) USING (factor)
        LEFT JOIN (SELECT *, count(*) AS observed FROM seen GROUP BY ALL) USING (factor, level, churn))
    SELECT factor, coalesce(max(n), 0) AS row_count,
           greatest(count(DISTINCT level) - 1, 0) * greatest(count(DISTINCT churn) - 1, 0) AS dof,
           CASE WHEN dof > 0 THEN sum(pow(observed - expected, 2) / expected) END AS statistic
    FROM {union_all_sql("SELECT '@' AS factor", _FACTORS)} LEFT JOIN cells USING (factor) GROUP BY factor"""

WELCH_STATISTICS = f"""
    SELECT measure, n1, n0, mean1, mean0, (mean1 - mean0) / nullif(sqrt(a + b), 0) AS statistic,
           pow(nullif(a + b, 0), 2) / (a * a / (n1 - 1) + b * b / (n0 - 1)) AS dof
    FROM (SELECT measure, count(v) FILTER (churn = 1) AS n1, count(v) FILTER (churn = 0) AS n0,
                 avg(v) FILTER (churn = 1) AS mean1, avg(v) FILTER (churn = 0) AS mean0,
                 var_samp(v) FILTER (churn = 1) / n1 AS a, var_samp(v) FILTER (churn = 0) / n0 AS b
          FROM {MEASURE_NAMES} LEFT JOIN {melt_sql(LABELLED)} USING (measure) GROUP BY measure)"""

_FACTOR_LEVELS = union_all_sql(
    "SELECT *, '@' AS factor, @ AS level FROM bank_customers WHERE @ IS NOT NULL",
    ["region", "segment"],
)
ANOVA_STATISTICS = f"""
    WITH cells AS (SELECT factor, level, measure, v FROM {melt_sql(_FACTOR_LEVELS)} WHERE v IS NOT NULL),
    levels AS (SELECT factor, measure, level, count(*) AS n, {MEAN} AS mean, var_pop(v) AS var FROM cells GROUP BY ALL)
    SELECT factor, measure, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS group_count,
           (sum(n * pow(mean - centre, 2)) / nullif(group_count - 1, 0))
               / (nullif(sum(n * var), 0) / (row_count - group_count)) AS statistic
    FROM (SELECT unnest(['region', 'segment']) AS factor, measure FROM {MEASURE_NAMES})
    LEFT JOIN levels USING (factor, measure)
    LEFT JOIN (SELECT factor, measure, {MEAN} AS centre FROM cells GROUP BY ALL) USING (factor, measure)
    GROUP BY factor, measure"""
