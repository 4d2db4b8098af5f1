"""Feature engineering, feature selection and dimensionality reduction jobs."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, try_divide

from holdfast.bank import CHURN, MEASURES, read_customers
from holdfast.functions.numeric import finite_or_null
from holdfast.functions.tables import create_local_dataframe
from holdfast.ml.components import PCAEstimator
from holdfast.ml.experiment import write_prepared
from holdfast.ml.imputation import MedianImputer
from holdfast.ml.outliers import OutlierClipper
from holdfast.ml.scaling import Standardiser
from holdfast.ml.skew import SkewReducer
from holdfast.operators.correlation import find_redundant_columns
from holdfast.operators.reshape import select_finite_values, spread
from holdfast.operators.significance import rank_by_f_statistic
from holdfast.operators.splitting import get_train_test_subsets
from holdfast.plans.preparation import read_customer_measures
from holdfast.plans.sampling import materialize_split, read_training_customers
from holdfast.storage.workspace import Workspace

__all__ = [
    "features_target",
    "derive_features",
    "prune_correlated_features",
    "select_features",
    "transform_skew",
    "principal_components",
    "reduce_dimensions",
    "engineer_features",
]


def features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled customer's label and a feature array of the ten measures, with null for missing values."""
    labelled = CHURN.labelled(read_customers(spark, data_dir))
    features = array(*[finite_or_null(labelled, name) for name in MEASURES])
    return labelled.select(
        "customer_id", col("churn").alias("label"), features.alias("features")
    )


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ratio and interaction features. Missing inputs, division by zero and overflow produce null."""
    feature_exprs = {
        "balance_to_salary": try_divide("balance", "salary"),
        "inflow_to_salary": try_divide(12 * col("monthly_inflow"), "salary"),
        "products_per_year": try_divide(12 * col("product_count"), "tenure_months"),
        "complaints_by_inactivity": col("complaint_count") * col("days_inactive"),
    }
    measures = select_finite_values(
        read_customers(spark, data_dir), MEASURES, keep=["customer_id"]
    )
    return select_finite_values(
        measures.withColumns(feature_exprs), list(feature_exprs), keep=["customer_id"]
    )


def prune_correlated_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop measures correlated above 0.9 with an earlier retained measure. Writes the pruned ``customers`` table."""
    customers = read_customers(spark, data_dir)
    results = find_redundant_columns(spread(customers), MEASURES, limit=0.9)
    redundant_columns = [result.measure for result in results if not result.kept]
    Workspace(spark, output_dir).write("customers", customers.drop(*redundant_columns))
    return create_local_dataframe(
        spark,
        results,
        "measure string, closest_kept string, correlation double, kept boolean",
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top five measures by ANOVA F statistic against churn on the training set."""
    return rank_by_f_statistic(
        read_training_customers(spark, data_dir), MEASURES, "churn", keep=5
    )


def transform_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce skew with a signed log if absolute skewness exceeds 1, or else a signed square root if it exceeds 0.5."""
    customers = read_customer_measures(spark, data_dir)
    return SkewReducer(MEASURES).fit(customers).transform(customers)


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the measures' first five principal components."""
    return (
        PCAEstimator(MEASURES, count=5)
        .fit(read_customer_measures(spark, data_dir))
        .loadings(spark)
    )


def reduce_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every customer onto the first five principal components."""
    customers = read_customer_measures(spark, data_dir)
    return PCAEstimator(MEASURES, count=5).fit(customers).transform(customers)


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute medians, clip outliers, log-transform skewed measures and standardise, in that order.

    Each stage is fitted on the previous stage's training output and applied to both the training and test sets.
    Writes the tables as ``prepared`` and the fitted pipeline as ``preparation``.
    """
    split = materialize_split(spark, data_dir, MEASURES)
    train, _ = get_train_test_subsets(split)
    log_transform = SkewReducer(MEASURES, log_above=1.0, sqrt_above=1.0)
    pipeline = Pipeline(
        stages=[
            MedianImputer(MEASURES),
            OutlierClipper(MEASURES),
            log_transform,
            Standardiser(MEASURES),
        ]
    )
    return write_prepared(
        split, pipeline.fit(train), split.columns, Workspace(spark, output_dir)
    )
