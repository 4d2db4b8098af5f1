"""Jobs that split and rebalance the labelled customers. Sampling depends only on IDs, never on storage order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, isnull

from holdfast.bank import CHURN, MEASURES, read_customers
from holdfast.ml.scaling import ZeroFillStandardiser
from holdfast.operators import rebalancing
from holdfast.operators.reshape import spread
from holdfast.operators.splitting import (
    exact_split,
    stable_split,
    assign_stratified_folds,
    get_train_test_subsets,
)
from holdfast.storage.scratch import materialize
from holdfast.storage.workspace import Workspace

__all__ = [
    "train_test_split",
    "threshold_split",
    "cv_folds",
    "class_weights",
    "undersample_majority",
    "oversample_minority",
    "synthesize_minority",
]


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled customers with a ``subset`` column holding the train/test split shared by all jobs."""
    return exact_split(CHURN.labelled(read_customers(spark, data_dir)), "customer_id")


def read_training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, _ = get_train_test_subsets(split_customers(spark, data_dir))
    return train_df


def materialize_split(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Materialize the split with only the given features so that repeated reads do not recompute it."""
    return materialize(
        spread(
            split_customers(spark, data_dir).select(
                "customer_id", "subset", "churn", *features
            )
        )
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the labelled customers, rounded up, selected by a seeded hash of the customer ID."""
    return split_customers(spark, data_dir).select("customer_id", "churn", "subset")


def threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the labelled customers, keeping assignments stable as the table grows."""
    return stable_split(
        CHURN.labelled(read_customers(spark, data_dir)).select("customer_id", "churn"),
        "customer_id",
    )


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training customers to three cross-validation folds, stratified by churn."""
    return assign_stratified_folds(
        read_training_customers(spark, data_dir).select("customer_id", "churn"),
        "customer_id",
        "churn",
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance in the training set and add weights so that both classes contribute equally."""
    return rebalancing.with_class_weights(
        read_training_customers(spark, data_dir).select("customer_id", "churn"), "churn"
    )


def undersample_majority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly undersample the training set's majority class to the minority class size. Writes ``balanced``."""
    annotated_df, balanced_df = rebalancing.undersample(
        read_training_customers(spark, data_dir), "customer_id", "churn"
    )
    Workspace(spark, output_dir).write("balanced", balanced_df)
    return annotated_df.select("customer_id", "churn", "kept")


def oversample_minority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the training set by duplicating minority rows until the class sizes match. Writes ``balanced``."""
    annotated_df, balanced_df = rebalancing.oversample(
        read_training_customers(spark, data_dir), "customer_id", "churn"
    )
    Workspace(spark, output_dir).write("balanced", balanced_df)
    return annotated_df.select("customer_id", "churn", "copies")


def synthesize_minority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the training set's minority class with SMOTE and return the synthetic rows.

    Each row is interpolated between a training customer and one of its five nearest neighbours. ``features`` holds the
    ten standardised measures. Writes all training and synthetic rows to ``balanced``, with an ``is_synthetic`` flag.
    """
    train_df = materialize(
        spread(
            read_training_customers(spark, data_dir).select(
                "customer_id", "churn", *MEASURES
            )
        )
    )
    standardised_df = ZeroFillStandardiser(MEASURES).fit(train_df).transform(train_df)
    customers = standardised_df.select(
        "customer_id", "churn", array(*MEASURES).alias("features")
    )
    synthetic_df = rebalancing.generate_smote_samples(
        customers, "customer_id", "churn", "features"
    )
    combined_df = customers.unionByName(synthetic_df, allowMissingColumns=True)
    balanced_df = Workspace(spark, output_dir).write(
        "balanced", combined_df.withColumn("is_synthetic", isnull("customer_id"))
    )
    return balanced_df.filter("is_synthetic").select(synthetic_df.columns)
