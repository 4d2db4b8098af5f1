"""Tests for query plan properties that affect job scalability."""

import re

import pytest

from holdfast.catalog import JOBS
from tests.support import get_query_plan


@pytest.mark.parametrize(
    "name",
    [
        "train_test_split",
        "cv_folds",
        "class_weights",
        "impute_median_mode",
        "cap_outliers",
        "scale_min_max",
        "transform_skew",
        "reduce_dimensions",
    ],
)
def test_fitted_jobs_use_single_scan_without_shuffle(spark, small_dir, name):
    plan = get_query_plan(JOBS[name](spark, small_dir))
    assert not re.search("Exchange|Python|Window", plan)
    assert plan.count("ReadSchema") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(JOBS["threshold_sweep"](spark, small_dir))
    assert (
        "ReadSchema: struct<review_id:bigint,risk_score:double,actual_outcome:string>"
        in plan
    )
    assert "LessThanOrEqual(risk_score,1.0)" in plan


def test_each_value_is_binned_once(spark, small_dir):
    num_non_constant_cols = 9
    assert (
        get_query_plan(JOBS["measure_histogram"](spark, small_dir)).count("least(")
        == num_non_constant_cols
    )


def test_top_values_use_partial_window_limit_and_reuse_exchange(spark, small_dir):
    result = JOBS["unique_values"](spark, small_dir)
    result.collect()
    assert re.search(r"row_number\(\), 10, Partial", get_query_plan(result))
    assert "ReusedExchange" in get_query_plan(result)


@pytest.mark.parametrize(
    "name",
    [
        "pair_grid",
        "class_density",
        "correlation_matrix",
        "category_crosstab",
        "confusion_matrix",
        "ranking_quality",
    ],
)
def test_pairwise_jobs_avoid_cross_joins(spark, small_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_query_plan(JOBS[name](spark, small_dir))
    )
