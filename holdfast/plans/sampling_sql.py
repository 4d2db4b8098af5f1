"""DuckDB SQL equivalents of the train/test split and class weight jobs."""

from holdfast.plans.shared_sql import LABELLED, SPLIT, TRAINING

TRAIN_TEST_SPLIT = f"SELECT customer_id, churn, subset FROM {SPLIT}"

THRESHOLD_SPLIT = f"""
    SELECT customer_id, churn,
           CASE WHEN ('0x' || left(md5('42:' || customer_id), 8))::BIGINT < 0.2 * pow(2, 32) THEN 'test' ELSE 'train'
           END AS subset
    FROM {LABELLED}"""

CLASS_WEIGHTS = f"""
    SELECT customer_id, churn, count(*) OVER (PARTITION BY churn) AS class_rows,
           class_rows / count(*) OVER () AS class_share,
           count(*) OVER () / (count(DISTINCT churn) OVER () * class_rows) AS weight
    FROM {TRAINING}"""
