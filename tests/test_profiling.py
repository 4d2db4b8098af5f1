"""Tests for approximation error bounds, p-values, and jobs whose results cannot be expressed in SQL."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from holdfast.bank import CUSTOMER_TYPES, MEASURES
from holdfast.functions.distributions import (
    chi_square_p_value,
    f_p_value,
    two_sided_t_p_value,
)
from holdfast.functions.tables import create_local_dataframe
from holdfast.operators.correlation import find_redundant_columns
from holdfast.operators.metrics import build_classification_report
from holdfast.operators.significance import (
    run_anova_tests,
    run_chi_square_tests,
    run_welch_tests,
)
from holdfast.plans import exploration, exploration_sql, features
from tests.support import query_duckdb, read_workspace_table


def customers(data_dir: str) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/bank_customers.parquet")
        .set_index("customer_id", drop=False)
        .sort_index()
    )


def read_finite_measures(data_dir: str) -> pd.DataFrame:
    return (
        customers(data_dir)[list(MEASURES)]
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    measures_pdf = read_finite_measures(data_dir)
    estimates = exploration.describe_approx(spark, data_dir).collect()
    assert len(estimates) == 5 * len(MEASURES)
    for row in estimates:
        values = measures_pdf[row.measure].dropna()
        assert row.value_count == len(values)
        if values.empty:
            assert row.estimate is None
            continue
        assert (values < row.estimate).sum() <= (row.pct / 100 + 0.001) * len(
            values
        ) + 1
        assert (values <= row.estimate).sum() >= (row.pct / 100 - 0.001) * len(
            values
        ) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    customers_pdf = customers(data_dir)
    estimates = exploration.distinct_counts_approx(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(CUSTOMER_TYPES)
    for row in estimates:
        assert row.value_count == customers_pdf[row.column_name].count()
        assert row.distinct_estimate == pytest.approx(
            customers_pdf[row.column_name].nunique(), rel=0.05
        )


def test_approx_density_error_is_within_one_percent_of_peak(spark, data_dir):
    keys = ["measure", "churn", "grid_point"]
    exact = (
        query_duckdb(exploration_sql.CLASS_DENSITY, data_dir)
        .to_pandas()
        .set_index(keys)
        .sort_index()
    )
    estimate = (
        exploration.class_density_approx(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(keys)
        .sort_index()
    )
    assert list(estimate.index) == list(exact.index)
    np.testing.assert_allclose(
        estimate[["x", "bandwidth"]], exact[["x", "bandwidth"]], rtol=1e-9
    )
    peaks = exact.density.groupby(level=keys[:2]).transform("max")
    assert ((estimate.density - exact.density).abs() <= 0.01 * peaks).all()


@pytest.mark.parametrize("tables", ["usual_dir", "awkward_dir"])
def test_pca_matches_numpy_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    measures_pdf = read_finite_measures(data_dir)
    imputed = measures_pdf.loc[:, measures_pdf.nunique() > 1].fillna(
        measures_pdf.mean()
    )
    standardised = (imputed - imputed.mean()) / imputed.std(ddof=0)
    _, singular_values, axes = np.linalg.svd(standardised, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:5]])

    components_pdf = features.principal_components(spark, data_dir).toPandas()
    loadings = components_pdf.pivot(
        index="component", columns="measure", values="loading"
    )
    assert set(loadings.columns) == set(standardised.columns)
    np.testing.assert_allclose(loadings[standardised.columns], axes, atol=1e-9)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    np.testing.assert_allclose(
        components_pdf.groupby("component").explained_share.first(), variance_ratios[:5]
    )
    scores = (
        features.reduce_dimensions(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    np.testing.assert_allclose(scores, standardised.to_numpy() @ axes.T, atol=1e-9)


def test_pca_returns_no_components_for_empty_input(spark, empty_dir):
    assert features.principal_components(spark, empty_dir).isEmpty()
    assert features.reduce_dimensions(spark, empty_dir).columns == [
        "customer_id",
        "pc1",
        "pc2",
        "pc3",
        "pc4",
        "pc5",
    ]


def test_redundancy_check_ignores_already_dropped_columns(spark):
    base, noise = np.random.default_rng(1).normal(size=(2, 2000))
    rows = zip(base, -(base + 0.35 * noise), base + 0.75 * noise, [0.1] * 2000)
    df = create_local_dataframe(
        spark, rows, "a double, b double, c double, flat double"
    )
    results = find_redundant_columns(df, df.columns)
    assert [(r.closest_kept, r.kept) for r in results] == [
        (None, True),
        ("a", False),
        ("a", True),
        (None, True),
    ]
    assert results[1].correlation == pytest.approx(
        -np.corrcoef(base, base + 0.35 * noise)[0, 1]
    )


def test_pruning_writes_table_without_redundant_measures(spark, usual_dir, tmp_path):
    results = features.prune_correlated_features(
        spark, usual_dir, str(tmp_path)
    ).collect()
    assert [(row.measure, row.closest_kept) for row in results if not row.kept] == [
        ("monthly_inflow", "salary")
    ]
    pruned_df = read_workspace_table(spark, tmp_path, "customers")
    assert pruned_df.columns == [
        name for name in CUSTOMER_TYPES if name != "monthly_inflow"
    ]
    assert pruned_df.count() == len(customers(usual_dir))


def test_report_includes_declared_classes_with_zero_support(spark):
    df = create_local_dataframe(spark, [(0, 0), (0, 0)], "actual int, predicted int")
    report_df = build_classification_report(df, "actual", "predicted", classes=[0, 1])
    scores = {row.label or row.row_kind: row.f1_score for row in report_df.collect()}
    assert scores == {
        "0": 1,
        "1": 0,
        "accuracy": 1,
        "macro avg": 0.5,
        "weighted avg": 1,
    }


@pytest.mark.parametrize("statistic", [1e-9, 0.3, 1, 2.5, 7, 40])
def test_p_values_match_closed_forms(statistic):
    def close_to(expected):
        return pytest.approx(expected, rel=1e-10, abs=0)

    poisson_terms = [
        math.exp(-statistic / 2) * (statistic / 2) ** k / math.factorial(k)
        for k in range(10)
    ]
    assert chi_square_p_value(statistic, 1) == close_to(
        math.erfc(math.sqrt(statistic / 2))
    )
    assert chi_square_p_value(statistic, 20) == close_to(sum(poisson_terms))
    assert two_sided_t_p_value(-statistic, 1) == close_to(
        1 - 2 * math.atan(statistic) / math.pi
    )
    assert two_sided_t_p_value(statistic, 2) == close_to(
        1 - statistic / math.sqrt(2 + statistic**2)
    )
    for dof in (3, 17.5, 100_000):
        assert f_p_value(statistic, 2, dof) == close_to(
            math.exp(-dof / 2 * math.log1p(2 * statistic / dof))
        )


@pytest.mark.parametrize("statistic", [0.1, 1.5, 1.96, 6])
def test_p_values_are_accurate_for_large_degrees_of_freedom(statistic):
    assert two_sided_t_p_value(statistic, 1e12) == pytest.approx(
        math.erfc(statistic / math.sqrt(2)), rel=1e-4
    )
    p_value = chi_square_p_value(1e8 + statistic * math.sqrt(2e8), 1e8)
    assert p_value == pytest.approx(NormalDist().cdf(-statistic), rel=0.02)


def test_significance_tests_use_correct_distributions(spark):
    rows = [
        ("a", 1.0, 0),
        ("a", 3.0, 0),
        ("b", 4.0, 1),
        ("b", 6.0, 1),
        ("c", 20.0, None),
    ]
    df = create_local_dataframe(spark, rows, "level string, x double, label int")
    assert run_chi_square_tests(
        df, ["level"], "label"
    ).first().p_value == pytest.approx(math.erfc(math.sqrt(4 / 2)))
    assert run_welch_tests(df, ["x"], "label").first().p_value == pytest.approx(
        1 - math.sqrt(4.5 / 6.5)
    )
    anova = run_anova_tests(df, ["level"], ["x"]).first()
    assert anova.p_value == pytest.approx(1 / (1 + anova.statistic))
