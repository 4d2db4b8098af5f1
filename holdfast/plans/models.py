"""Jobs that train, compare and explain churn models on the customer table.

All jobs use the same split as ``train_test_split``. Imputation, encoding and scaling are fit on the training set only.
"""

from dataclasses import replace
from functools import partial
from operator import attrgetter

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from holdfast.bank import CHURN, MEASURES
from holdfast.functions.tables import create_local_dataframe
from holdfast.ml.classifiers import BoostedTrees, Classifier, Forest, Logistic
from holdfast.ml.explanation import (
    dependence_curves,
    impurity_ranking,
    path_contributions,
    permutation_ranking,
)
from holdfast.ml.guided_search import guided_search
from holdfast.ml.scaling import ZeroFillStandardiser
from holdfast.ml.search import CrossValidation, best_of
from holdfast.ml.selection import LOGISTIC_GRID
from holdfast.ml.training import TrainingSet, evaluate_models
from holdfast.operators import rebalancing
from holdfast.operators.metrics import CLASS_METRIC_COLUMNS, compute_cumulative_gains
from holdfast.operators.splitting import get_train_test_subsets
from holdfast.plans.sampling import materialize_split, read_training_customers
from holdfast.problem import CLASSES
from holdfast.session import run_concurrently
from holdfast.storage.workspace import Workspace

__all__ = [
    "forest_predict",
    "boosted_trees_predict",
    "logistic_regression_fit",
    "compare_models",
    "cross_validate_models",
    "compare_rebalancing",
    "bayesian_search",
    "tune_logistic_regression",
    "campaign_gains",
    "impurity_importance",
    "permutation_importance",
    "partial_dependence",
    "explain_predictions",
]

# Increasing max_depth by 2 would more than double the runtime for a ROC AUC gain below 0.01. The depth limit bounds
# the model size, so it is trained on all rows.
COMPACT_FOREST = Forest(max_depth=6, max_rows=None)
RIVALS = {"forest": COMPACT_FOREST, "logistic": Logistic(), "boosted": BoostedTrees()}
BOOSTING_SPACE = {
    "rounds": [4, 6, 8, 10],
    "max_depth": [2, 3, 4, 5],
    "learning_rate": [0.1, 0.2, 0.3, 0.45, 0.6, 0.8],
}

_TEST_WORDING = {"row_count": "test_rows", "positives": "test_churners"}
_TEST_COUNTS = ("test_rows", "test_churners", "true_positives", "false_positives")


def _load_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    train_df, test_df = get_train_test_subsets(
        materialize_split(spark, data_dir, CHURN.features)
    )
    return TrainingSet(train_df, CHURN), test_df


def _predict_test_set(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> DataFrame:
    training_set, test_df = _load_train_test(spark, data_dir)
    return training_set.fit(classifier).score(
        test_df, ["customer_id", "churn"], CHURN.probability
    )


def _refit_and_evaluate_best(
    trials: DataFrame,
    best_classifier: Classifier,
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str | None,
) -> DataFrame:
    """Refit the best classifier on all training rows, save it as ``model``, and add ``test_accuracy`` to its row."""
    model = TrainingSet(train_df, CHURN).fit(best_classifier)
    Workspace(train_df.sparkSession, output_dir).publish("model", model.save)
    return trials.withColumn(
        "test_accuracy", when(col("is_best"), model.accuracy(test_df, CHURN.label))
    )


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 100-tree random forest and predict the churn probability of each test customer."""
    return _predict_test_set(spark, data_dir, COMPACT_FOREST)


def boosted_trees_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees as a challenger to the random forest and predict test set churn probabilities."""
    return _predict_test_set(spark, data_dir, BoostedTrees())


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularised logistic regression of churn on the standardised numeric features until convergence.

    Return the coefficients. They are null unless the training set contains both classes, as no optimum exists otherwise.
    """
    train_df, _ = get_train_test_subsets(materialize_split(spark, data_dir, MEASURES))
    terms = [*MEASURES, "intercept"]
    coefficients = [None] * len(terms)
    if train_df.agg(F.min("churn"), F.max("churn")).first() == CLASSES:
        training_set = TrainingSet(
            train_df, replace(CHURN, categories=()), scaler=ZeroFillStandardiser
        )
        model = Logistic(tolerance=1e-8).fit(training_set.examples)
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
    return create_local_dataframe(
        spark, zip(terms, coefficients), "term string, coefficient double"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest, logistic regression and boosted trees on the test set and flag the most accurate."""
    training_set, test_df = _load_train_test(spark, data_dir)
    models = run_concurrently(
        spark,
        [
            partial(classifier.fit, training_set.examples)
            for classifier in RIVALS.values()
        ],
    )
    metrics_df = evaluate_models(
        dict(zip(RIVALS, models)), training_set.examples_of(test_df), "model"
    )
    comparison_df = metrics_df.withColumnsRenamed(_TEST_WORDING).select(
        "model", *_TEST_COUNTS, "accuracy", *CLASS_METRIC_COLUMNS, "roc_auc"
    )

    rows = sorted(
        comparison_df.collect(), key=lambda row: list(RIVALS).index(row.model)
    )
    best_row = max(rows, key=lambda row: row.accuracy)
    return create_local_dataframe(
        spark,
        [(*row, row is best_row) for row in rows],
        f"{comparison_df.schema.toDDL()}, is_best boolean",
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the three classifiers on the same three folds of the training set to assess their stability."""
    cv = CrossValidation(read_training_customers(spark, data_dir), CHURN)
    count_columns = [
        lit(cv.size).cast("bigint").alias("train_rows"),
        col("row_count").alias("fold_rows"),
    ]
    return cv.quality(RIVALS).select(
        "model", "fold", *count_columns, "accuracy", "roc_auc"
    )


def compare_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how class weights, undersampling and oversampling affect logistic regression precision and recall."""
    training_set, test_df = _load_train_test(spark, data_dir)
    methods = {
        "none": lambda df: df,
        "weights": lambda df: rebalancing.with_class_weights(df, "label"),
        "undersample": lambda df: rebalancing.undersample(df, "key", "label").balanced,
        "oversample": lambda df: rebalancing.oversample(df, "key", "label").balanced,
    }

    def fit_with_rebalancing(method: str) -> Model:
        return Logistic().fit(methods[method](training_set.examples))

    models = run_concurrently(
        spark, [partial(fit_with_rebalancing, method) for method in methods]
    )
    metrics_df = evaluate_models(
        dict(zip(methods, models)), training_set.examples_of(test_df), "method"
    )
    return metrics_df.withColumnsRenamed(_TEST_WORDING).select(
        "method", *_TEST_COUNTS, *CLASS_METRIC_COLUMNS
    )


def bayesian_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, trials: int = 7
) -> DataFrame:
    """Tune the gradient-boosted trees using Bayesian optimisation of cross-validated accuracy.

    Return one row per trial, in order. The first three trials are random; later ones include the predicted accuracy
    and expected improvement at selection time. The best model is refit, evaluated on the test set and saved as ``model``.
    """
    train_df, test_df = get_train_test_subsets(
        materialize_split(spark, data_dir, CHURN.features)
    )
    cv = CrossValidation(train_df, CHURN)
    steps = guided_search(cv.trials, BoostedTrees(), BOOSTING_SPACE, trials)
    best_trial = best_of([step.trial for step in steps])
    get_hyperparameters = attrgetter(*BOOSTING_SPACE)
    rows = [
        (
            trial_number,
            *get_hyperparameters(trial.classifier),
            *estimates,
            trial.mean_accuracy,
            trial is best_trial,
        )
        for trial_number, (trial, *estimates) in enumerate(steps, start=1)
    ]
    schema = (
        "trial int, rounds int, max_depth int, learning_rate double, predicted_accuracy double, "
        "expected_improvement double, mean_accuracy double, is_best boolean"
    )
    trials_df = create_local_dataframe(spark, rows, schema).withColumn(
        "train_rows", lit(cv.size).cast("bigint")
    )
    return _refit_and_evaluate_best(
        trials_df, best_trial.classifier, train_df, test_df, output_dir
    )


def tune_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate logistic regression from strong to weak regularisation. Ties go to the stronger penalty.

    The best model is refit, evaluated on the test set and saved as ``model``.
    """
    train_df, test_df = get_train_test_subsets(
        materialize_split(spark, data_dir, CHURN.features)
    )
    trials = CrossValidation(train_df, CHURN).trials(LOGISTIC_GRID)
    best_trial = best_of(trials)
    rows = [
        (
            trial.classifier.penalty,
            *trial.accuracies,
            trial.mean_accuracy,
            trial is best_trial,
        )
        for trial in trials
    ]
    schema = "penalty double, accuracy_1 double, accuracy_2 double, accuracy_3 double, mean_accuracy double"
    trials_df = create_local_dataframe(spark, rows, f"{schema}, is_best boolean")
    return _refit_and_evaluate_best(
        trials_df, best_trial.classifier, train_df, test_df, output_dir
    )


def campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains by random forest score decile, showing how many churners a retention campaign reaches."""
    gains_df = compute_cumulative_gains(
        forest_predict(spark, data_dir), CHURN.probability, "churn", tiles=10
    )
    return gains_df.withColumnsRenamed(
        {"tile": "decile", "row_count": "customers", "positives": "churned"}
    )


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by mean decrease in impurity in the random forest."""
    training_set, _ = _load_train_test(spark, data_dir)
    return impurity_ranking(
        spark, COMPACT_FOREST.fit(training_set.examples), CHURN.features
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by the drop in the random forest's test accuracy when each is permuted."""
    training_set, test_df = _load_train_test(spark, data_dir)
    return permutation_ranking(
        COMPACT_FOREST.fit(training_set.examples),
        training_set.examples_of(test_df),
        CHURN.features,
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's mean test set probability with each numeric feature fixed at selected percentiles."""
    training_set, test_df = _load_train_test(spark, data_dir)
    return dependence_curves(
        training_set.fit(COMPACT_FOREST),
        test_df,
        MEASURES,
        percents=(5, 25, 50, 75, 95),
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed contributions to the churn probability, one row per test customer and feature.

    For each customer, base_probability plus the 13 contributions equals the random forest's churn_probability.
    """
    training_set, test_df = _load_train_test(spark, data_dir)
    return path_contributions(training_set.fit(COMPACT_FOREST), test_df, CHURN)
