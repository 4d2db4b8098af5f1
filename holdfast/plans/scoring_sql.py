"""DuckDB SQL equivalents of the model-independent parts of the scoring jobs."""

from holdfast.bank import CATEGORIES
from holdfast.plans.shared_sql import LABELLED, REQUESTS, melt_sql, union_all_sql

_CATEGORY_CHECKS = f"""
    SELECT '@' AS feature, count(*) AS request_count, count(*) - count(@) AS missing_count,
           count(@) FILTER (@ NOT IN (SELECT k.@ FROM {LABELLED} k WHERE k.@ IS NOT NULL)) AS unseen_count,
           0 AS below_count, 0 AS above_count
    FROM {REQUESTS}"""
_MEASURE_CHECKS = f"""
    SELECT '@', count(*), count(*) - count(v), 0,
           count(*) FILTER (v < (SELECT min(@) FROM {LABELLED} WHERE isfinite(@::DOUBLE))),
           count(*) FILTER (v > (SELECT max(@) FROM {LABELLED} WHERE isfinite(@::DOUBLE)))
    FROM (SELECT CASE WHEN isfinite(@::DOUBLE) THEN @ END AS v FROM {REQUESTS})"""

VALIDATE_UNSEEN_ROWS = f"{union_all_sql(_CATEGORY_CHECKS, CATEGORIES)} UNION ALL {union_all_sql(_MEASURE_CHECKS)}"

FEATURE_DRIFT = f"""
    WITH known AS (
        SELECT measure, sorted[1] AS low, sorted[-1] AS high,
               [sorted[(tile * len(sorted) - 1) // 10 + 1] FOR tile IN range(1, 10)] AS limits
        FROM (SELECT measure, list(v ORDER BY v) FILTER (v IS NOT NULL) AS sorted FROM {melt_sql(LABELLED)} GROUP BY 1)),
    counts AS (
        SELECT received_month, measure, count(*) AS n,
               CASE WHEN v IS NULL THEN 'missing' WHEN v < low THEN 'below' WHEN v > high THEN 'above'
                    ELSE concat(len([l FOR l IN limits IF l < v]), len([l FOR l IN limits IF l = v]) > 1) END AS cell
        FROM (SELECT NULL AS received_month, measure, v FROM {melt_sql(LABELLED)}
              UNION ALL SELECT date_trunc('month', received_at)::DATE, measure, v FROM {melt_sql(REQUESTS)})
        JOIN known USING (measure) GROUP BY ALL),
    months AS (SELECT DISTINCT received_month AS month, measure FROM counts WHERE received_month IS NOT NULL),
    shares AS (
        SELECT month, measure, sum(new) OVER w AS row_count,
               (new + 0.5) / (sum(new) OVER w + 5.5) AS new_share, (old + 0.5) / (sum(old) OVER w + 5.5) AS old_share
        FROM (SELECT month, measure, cell, sum(if(received_month IS NULL, 0, n)) AS new, sum(n) - new AS old
              FROM months JOIN counts USING (measure) WHERE coalesce(received_month, month) = month GROUP BY 1, 2, 3)
        WINDOW w AS (PARTITION BY month, measure))
    SELECT month AS received_month, measure, row_count::BIGINT AS row_count,
           sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index,
           CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'watch' ELSE 'shifted' END
               AS verdict
    FROM shares GROUP BY 1, 2, 3"""

LATEST_REQUESTS = f"""
    SELECT customer_id, request_id, requested_at FROM {REQUESTS}
    WHERE customer_id IS NOT NULL AND requested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1"""
