"""DuckDB SQL equivalents of the review jobs, derived from the metric definitions."""

from holdfast.operators.metrics import CLASS_METRIC_COLUMNS
from holdfast.plans.shared_sql import REVIEWS, each

_LABELLED_REVIEW_CTES = f"""
    judged AS (SELECT * FROM {REVIEWS} WHERE actual_outcome IS NOT NULL AND expected_outcome IS NOT NULL),
    classes AS (SELECT actual_outcome AS label FROM judged UNION SELECT expected_outcome FROM judged)"""
_SCORED_REVIEWS = f"""(
    SELECT desk, risk_score, actual_outcome = 'leave' AS has_left FROM {REVIEWS}
    WHERE actual_outcome IS NOT NULL AND risk_score BETWEEN 0 AND 1 AND isfinite(risk_score))"""

CONFUSION_MATRIX = f"""
    WITH {_LABELLED_REVIEW_CTES}
    SELECT actual_outcome, expected_outcome, count(review_id) AS row_count
    FROM (SELECT label AS actual_outcome, unnest((SELECT list(label) FROM classes)) AS expected_outcome FROM classes)
    LEFT JOIN judged USING (actual_outcome, expected_outcome) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
    WITH {_LABELLED_REVIEW_CTES},
    scores AS (
        SELECT label, count(*) FILTER (actual_outcome = label) AS support,
               count(*) FILTER (actual_outcome = expected_outcome) AS hits,
               coalesce(hits / nullif(count(*) FILTER (expected_outcome = label), 0), 0) AS precision_score,
               coalesce(hits / nullif(support, 0), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
        FROM classes JOIN judged ON label IN (actual_outcome, expected_outcome) GROUP BY label),
    total AS (SELECT count(*) FROM judged)
    SELECT 'class' AS row_kind, label, {each("@", CLASS_METRIC_COLUMNS)}, support FROM scores
    UNION ALL SELECT 'macro avg', '', {each("coalesce(avg(@), 0)", CLASS_METRIC_COLUMNS)}, (FROM total) FROM scores
    UNION ALL SELECT 'weighted avg', '', {each("coalesce(sum(@ * support) / sum(support), 0)", CLASS_METRIC_COLUMNS)}, (FROM total)
    FROM scores
    UNION ALL SELECT 'accuracy', '', {each("coalesce(sum(hits) / sum(support), 0)", CLASS_METRIC_COLUMNS)}, (FROM total)
    FROM scores"""

RANKING_QUALITY = f"""
    SELECT desk, count(*) FILTER (has_left) AS positives, count(*) FILTER (NOT has_left) AS negatives,
           (sum(mid_rank) FILTER (has_left) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
               AS roc_auc,
           avg(precision_here) FILTER (has_left) AS average_precision
    FROM (SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
                 avg(has_left::INT) OVER (PARTITION BY desk ORDER BY risk_score DESC) AS precision_here
          FROM {_SCORED_REVIEWS} WHERE desk IS NOT NULL WINDOW upward AS (PARTITION BY desk ORDER BY risk_score))
    GROUP BY desk"""

SCORE_CALIBRATION = f"""
    SELECT desk, len([k FOR k IN range(1, 10) IF risk_score >= k / 10])::INT AS band, count(*) AS row_count,
           avg(risk_score) AS mean_score, avg(has_left::INT) AS observed_rate,
           avg(pow(risk_score - has_left::INT, 2)) AS brier_score
    FROM {_SCORED_REVIEWS} WHERE desk IS NOT NULL GROUP BY 1, 2"""

THRESHOLD_SWEEP = f"""
    WITH flags AS (
        SELECT threshold_pct, has_left, risk_score >= threshold_pct / 100 AS flagged
        FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM {_SCORED_REVIEWS}))
    SELECT threshold_pct::INT AS threshold_pct,
           count(*) FILTER (flagged AND has_left) AS true_positives,
           count(*) FILTER (flagged AND NOT has_left) AS false_positives,
           count(*) FILTER (NOT flagged AND has_left) AS false_negatives,
           count(*) FILTER (NOT flagged AND NOT has_left) AS true_negatives,
           coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision_score,
           coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM (SELECT unnest(range(101)) AS threshold_pct) LEFT JOIN flags USING (threshold_pct) GROUP BY 1"""
