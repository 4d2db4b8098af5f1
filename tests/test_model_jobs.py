"""Evaluate the customer churn models on held-out data."""

import numpy as np
import pytest

from holdfast.bank import CHURN, MEASURES
from holdfast.ml.training import TrainedModel
from holdfast.operators.splitting import get_train_test_subsets
from holdfast.plans import models
from holdfast.plans.sampling import split_customers
from holdfast.plans.shared_sql import SPLIT
from holdfast.storage.workspace import Workspace
from tests.support import query_duckdb, roc_auc, write_tables

pytestmark = pytest.mark.slow


def subset(data_dir: str, name: str):
    return query_duckdb(
        f"SELECT * FROM {SPLIT} WHERE subset = '{name}' ORDER BY customer_id", data_dir
    ).to_pandas()


@pytest.mark.parametrize("job", [models.forest_predict, models.boosted_trees_predict])
def test_predictions_cover_test_set_and_meet_quality_thresholds(spark, usual_dir, job):
    test = subset(usual_dir, "test")
    scores = job(spark, usual_dir).orderBy("customer_id").toPandas()
    assert scores[["customer_id", "churn"]].equals(test[["customer_id", "churn"]])
    assert scores.churn_probability.between(0, 1).all()
    assert (scores.prediction == (scores.churn_probability > 0.5)).all()
    assert roc_auc(scores.churn, scores.churn_probability) >= 0.82
    assert (scores.prediction == scores.churn).mean() > 1 - test.churn.mean()


@pytest.mark.parametrize("tables", ["usual_dir", "awkward_dir"])
def test_logistic_coefficients_match_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = subset(data_dir, "train")
    features = train[list(MEASURES)].astype(float).replace([np.inf, -np.inf], np.nan)
    scaled = (
        (features - features.mean()) / features.std(ddof=0) * (features.nunique() > 1)
    ).fillna(0)
    design = scaled.assign(intercept=1).to_numpy()
    ridge = np.array([0.001] * len(MEASURES) + [0])
    coefs = np.zeros(len(ridge))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (probs - train.churn) / len(train) + ridge * coefs
        coefs -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(train) + np.diag(ridge),
            gradient,
        )
    actual = dict(models.logistic_regression_fit(spark, data_dir).collect())
    assert actual == pytest.approx(dict(zip([*MEASURES, "intercept"], coefs)), abs=1e-5)


@pytest.mark.parametrize("customers", [0, 20])
def test_logistic_coefficients_are_null_without_both_classes(
    spark, tmp_path, customers
):
    churners = [
        {"customer_id": key, "age": key, "churn": 1} for key in range(customers)
    ]
    data_dir = write_tables(tmp_path, bank_customers=churners)
    assert [
        row.coefficient
        for row in models.logistic_regression_fit(spark, data_dir).collect()
    ] == [None] * 11


def test_model_comparison_metrics_match_confusion_counts(spark, usual_dir):
    test = subset(usual_dir, "test")
    metrics = models.compare_models(spark, usual_dir).toPandas()
    assert list(metrics.model) == ["forest", "logistic", "boosted"]
    assert (metrics.test_rows == len(test)).all() and (
        metrics.test_churners == test.churn.sum()
    ).all()
    num_errors = (
        metrics.false_positives + metrics.test_churners - metrics.true_positives
    )
    np.testing.assert_allclose(metrics.accuracy, 1 - num_errors / metrics.test_rows)
    np.testing.assert_allclose(
        metrics.f1_score,
        2 * metrics.true_positives / (2 * metrics.true_positives + num_errors),
    )
    assert (metrics.roc_auc >= 0.8).all()
    assert list(metrics.index[metrics.is_best]) == [metrics.accuracy.idxmax()]


def test_all_models_are_cross_validated_on_the_same_folds(spark, usual_dir):
    metrics = models.cross_validate_models(spark, usual_dir).toPandas()
    fold_sizes = metrics.pivot(index="fold", columns="model", values="fold_rows")
    assert fold_sizes.shape == (3, 3) and (fold_sizes.nunique(axis=1) == 1).all()
    assert (
        set(fold_sizes.sum())
        == set(metrics.train_rows)
        == {len(subset(usual_dir, "train"))}
    )
    assert (metrics.roc_auc >= 0.8).all()


def test_rebalancing_trades_precision_for_recall(spark, usual_dir):
    metrics = (
        models.compare_rebalancing(spark, usual_dir).toPandas().set_index("method")
    )
    rebalanced = metrics.loc[["weights", "undersample", "oversample"]]
    assert set(metrics.test_rows) == {len(subset(usual_dir, "test"))}
    assert (rebalanced.f1_score >= 0.5).all()
    assert (rebalanced.recall_score > metrics.recall_score["none"]).all()
    assert (rebalanced.precision_score < metrics.precision_score["none"]).all()


def test_bayesian_search_evaluates_distinct_candidates_and_flags_best(spark, small_dir):
    trials = models.bayesian_search(spark, small_dir, trials=4).toPandas()
    assert len(trials.drop_duplicates(["rounds", "max_depth", "learning_rate"])) == 4
    assert list(trials.expected_improvement.notna()) == [False, False, False, True]
    assert list(trials.index[trials.is_best]) == [trials.mean_accuracy.idxmax()]
    assert trials.mean_accuracy.max() > 1 - subset(small_dir, "train").churn.mean()
    assert trials.test_accuracy.notna().equals(trials.is_best)
    assert trials.test_accuracy.max() > 1 - subset(small_dir, "test").churn.mean()


def test_logistic_tuning_selects_penalty_below_max_and_saves_best_model(
    spark, usual_dir, tmp_path
):
    trials = models.tune_logistic_regression(spark, usual_dir, str(tmp_path)).toPandas()
    np.testing.assert_allclose(
        trials.mean_accuracy, trials.filter(like="accuracy_").mean(axis=1)
    )
    assert trials[trials.is_best].penalty.item() < trials.penalty.max()
    saved_model = TrainedModel.load(Workspace(spark, str(tmp_path)).current("model"))
    _, test_df = get_train_test_subsets(split_customers(spark, usual_dir))
    assert (
        saved_model.accuracy(test_df, "churn")
        == trials[trials.is_best].test_accuracy.item()
    )


def test_impurity_importance_ranks_inactivity_and_complaints_highly(spark, usual_dir):
    result = (
        models.impurity_importance(spark, usual_dir).toPandas().set_index("feature")
    )
    assert result.importance.sum() == pytest.approx(1)
    assert result.importance["statement_days"] == 0
    assert sorted(result.importance_rank) == list(range(1, 14))
    assert result.importance_rank["days_inactive"] <= 3
    assert result.importance_rank["complaint_count"] < result.importance_rank["gender"]


def test_permutation_importance_ranks_inactivity_first(spark, usual_dir):
    result = (
        models.permutation_importance(spark, usual_dir).toPandas().set_index("feature")
    )
    assert set(result.test_rows) == {len(subset(usual_dir, "test"))}
    assert result.importance_rank["days_inactive"] == 1
    assert result.importance["days_inactive"] > 0.03
    assert result.importance["statement_days"] == 0


def test_explain_predictions_handles_edge_case_customers(spark, awkward_dir):
    explanations = models.explain_predictions(spark, awkward_dir).toPandas()
    contributions = explanations.pivot(
        index="customer_id", columns="feature", values="contribution"
    )
    assert list(contributions.index) == list(subset(awkward_dir, "test").customer_id)
    assert set(contributions.columns) == set(CHURN.features)
    assert np.isfinite(contributions).all(axis=None)


def test_partial_dependence_increases_with_inactivity(spark, small_dir):
    curves = (
        models.partial_dependence(spark, small_dir)
        .toPandas()
        .set_index(["measure", "pct"])
        .mean_probability
    )
    assert curves["days_inactive", 95] > curves["days_inactive", 5] + 0.2
    assert curves["statement_days", 95] == pytest.approx(curves["statement_days", 5])


def test_campaign_gains_show_high_lift_in_top_decile(spark, small_dir):
    gains = models.campaign_gains(spark, small_dir).orderBy("decile").toPandas()
    assert gains.customers.sum() == len(subset(small_dir, "test"))
    assert gains.lift.iloc[0] > 2
    assert gains.lift.iloc[-1] == 1
