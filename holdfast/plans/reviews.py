"""Jobs that evaluate the manual staff predictions in ``risk_reviews`` against actual outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.bank import read_reviews
from holdfast.operators.metrics import (
    compute_calibration,
    build_classification_report,
    compute_confusion_matrix,
    compute_threshold_metrics,
    compute_binary_metrics,
)

__all__ = [
    "confusion_matrix",
    "classification_report",
    "ranking_quality",
    "score_calibration",
    "threshold_sweep",
]

OUTCOMES = ("actual_outcome", "expected_outcome")


def _read_scored_reviews(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Read reviews with a known outcome and a score in [0, 1]. Percentage scores are dropped, not rescaled."""
    reviews = read_reviews(spark, data_dir, [*by, "risk_score", "actual_outcome"])
    return reviews.dropna().filter(col("risk_score").between(0, 1))


def _has_churned() -> Column:
    return col("actual_outcome") == "leave"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by actual and expected outcome, covering every pair of labels found in either column."""
    return compute_confusion_matrix(read_reviews(spark, data_dir, OUTCOMES), *OUTCOMES)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per outcome, plus accuracy and the macro and weighted averages."""
    return build_classification_report(
        read_reviews(spark, data_dir, OUTCOMES), *OUTCOMES
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each desk's churn risk scores."""
    metrics_df = compute_binary_metrics(
        _read_scored_reviews(spark, data_dir, ["desk"]),
        ["desk"],
        "risk_score",
        _has_churned(),
    )
    return metrics_df.select(
        "desk", "positives", "negatives", "roc_auc", "average_precision"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of each desk's risk scores using the observed churn rate in ten equal-width bins."""
    return compute_calibration(
        _read_scored_reviews(spark, data_dir, ["desk"]),
        ["desk"],
        "risk_score",
        _has_churned(),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall trade-off at each score threshold from 0% to 100%."""
    return compute_threshold_metrics(
        _read_scored_reviews(spark, data_dir), "risk_score", _has_churned()
    )
