"""DuckDB SQL reference queries for the feature jobs."""

from holdfast.bank import MEASURES
from holdfast.plans.shared_sql import (
    FINITE,
    LABELLED,
    MEAN,
    MEASURE_NAMES,
    SPLIT,
    TRAINING,
    PIVOTED_MEASURES,
    each,
    melt_sql,
)

_DERIVED_FEATURES = [
    "balance_to_salary",
    "inflow_to_salary",
    "products_per_year",
    "complaints_by_inactivity",
]


def _skewness_sql(relation: str) -> str:
    return f"""(
        SELECT measure, CASE WHEN min(v) < max(v) THEN abs(avg(pow(d, 3)) / pow(avg(d * d), 1.5)) ELSE 0 END AS skew
        FROM (SELECT measure, v, v - avg(v) OVER (PARTITION BY measure) AS d FROM {relation}) GROUP BY measure)"""


FEATURES_TARGET = (
    f"SELECT customer_id, churn AS label, [{each(FINITE)}] AS features FROM {LABELLED}"
)

DERIVE_FEATURES = f"""
    SELECT customer_id, {each(f"{FINITE} AS @", _DERIVED_FEATURES)}
    FROM (SELECT customer_id, balance / nullif(salary, 0) AS balance_to_salary,
                 12 * monthly_inflow / nullif(salary, 0) AS inflow_to_salary,
                 12 * product_count / nullif(tenure_months, 0) AS products_per_year,
                 complaint_count * days_inactive AS complaints_by_inactivity
          FROM (SELECT customer_id, {each(f"{FINITE} AS @")} FROM bank_customers))"""

SELECT_FEATURES = f"""
    WITH cells AS (SELECT measure, churn, v FROM {melt_sql(TRAINING)} WHERE v IS NOT NULL),
    classes AS (SELECT measure, churn, count(*) AS n, avg(v) AS mean, var_pop(v) AS var FROM cells GROUP BY ALL),
    scores AS (
        SELECT measure, variance, CASE WHEN count(*) = 2 THEN
               sum(n * pow(mean - centre, 2)) / (nullif(sum(n * var), 0) / (sum(n) - 2)) END AS f_score
        FROM {MEASURE_NAMES} LEFT JOIN classes USING (measure)
        LEFT JOIN (SELECT measure, avg(v) AS centre, var_pop(v) AS variance FROM cells GROUP BY 1) USING (measure)
        GROUP BY measure, variance)
    SELECT *, CASE WHEN f_score IS NOT NULL THEN
              row_number() OVER (ORDER BY f_score DESC NULLS LAST, list_position({list(MEASURES)}, measure))
              END::INT AS f_rank,
           coalesce(f_rank <= 5, false) AS selected
    FROM scores"""

TRANSFORM_SKEW = f"""
    WITH cells AS {melt_sql("bank_customers")}
    SELECT customer_id, {PIVOTED_MEASURES}
    FROM (SELECT * REPLACE (CASE WHEN skew > 1 THEN sign(v) * ln(1 + abs(v))
                                 WHEN skew > 0.5 THEN sign(v) * sqrt(abs(v)) ELSE v END AS v)
          FROM cells JOIN {_skewness_sql("cells")} USING (measure))
    GROUP BY customer_id"""

ENGINEER_FEATURES = f"""
    WITH cells AS (SELECT customer_id, subset, churn, measure, v FROM {melt_sql(SPLIT)}),
    filled AS (
        SELECT * REPLACE (CASE WHEN median IS NOT NULL THEN coalesce(v, median) END AS v) FROM cells
        LEFT JOIN (SELECT measure, median(v) AS median FROM cells WHERE subset = 'train' GROUP BY 1) USING (measure)),
    capped AS (
        SELECT * REPLACE (if(q1 < q3, least(greatest(v, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)), v) AS v)
        FROM filled LEFT JOIN (SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
                               FROM filled WHERE subset = 'train' GROUP BY 1) USING (measure)),
    shortened AS (
        SELECT * REPLACE (if(skew > 1, sign(v) * ln(1 + abs(v)), v) AS v)
        FROM capped LEFT JOIN {_skewness_sql("capped WHERE subset = 'train'")} USING (measure)),
    scaled AS (
        SELECT * REPLACE ((v - mean) / if(std = 0, 1, std) AS v)
        FROM shortened LEFT JOIN (SELECT measure, {MEAN} AS mean, stddev_pop(v) AS std
                                  FROM shortened WHERE subset = 'train' GROUP BY 1) USING (measure))
    SELECT customer_id, subset, churn, {PIVOTED_MEASURES} FROM scaled GROUP BY ALL"""
