"""Jobs that impute, cap, encode and scale customer columns. Null, NaN and infinite values are treated as missing."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from holdfast.bank import CATEGORIES, MEASURES, read_customers, read_requests
from holdfast.functions.tables import create_local_dataframe
from holdfast.ml.encoding import LabelEncoder
from holdfast.ml.imputation import MeanImputer, MedianImputer, ModeImputer
from holdfast.ml.outliers import OutlierClipper
from holdfast.ml.scaling import RobustScaler, MinMaxScaler, Standardiser
from holdfast.ml.target_encoding import TargetEncoding
from holdfast.operators.splitting import (
    FOLDS,
    TRAIN,
    compute_sampling_hash,
    get_train_test_subsets,
)
from holdfast.plans.sampling import split_customers, read_training_customers
from holdfast.problem import SEED
from holdfast.session import run_concurrently
from holdfast.storage.workspace import Workspace

__all__ = [
    "impute_mean",
    "impute_median_mode",
    "flag_outliers",
    "cap_outliers",
    "label_encode",
    "one_hot_encode",
    "target_encode",
    "scale_fit",
    "scale_apply",
    "scale_min_max",
    "scale_robust",
]

CODE_COLUMNS = {
    "gender": "gender_code",
    "region": "region_code",
    "segment": "segment_code",
    "employer": "employer_code",
    "branch_id": "branch_code",
}


def read_customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customers(spark, data_dir).select("customer_id", *MEASURES)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the unrounded column mean and count the imputed values per customer."""
    customers = read_customer_measures(spark, data_dir)
    imputer = MeanImputer(MEASURES).fit(customers)
    return imputer.transform(
        customers.withColumn("filled_count", imputer.filled_count(customers))
    )


def impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measures with the exact median, categorical columns with the mode, and employer with 'unknown'."""
    customers = read_customers(spark, data_dir).select(
        "customer_id", "employer", *CATEGORIES, *MEASURES
    )
    imputers = run_concurrently(
        spark,
        [
            lambda: MedianImputer(MEASURES).fit(customers),
            lambda: ModeImputer(CATEGORIES).fit(customers),
        ],
    )
    return PipelineModel(imputers).transform(customers).fillna({"employer": "unknown"})


def flag_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the values outside the IQR fences and write the customers with no outliers to ``inliers``."""
    customers = read_customers(spark, data_dir)
    clipper = OutlierClipper(MEASURES).fit(customers)
    Workspace(spark, output_dir).write(
        "inliers", customers.filter(clipper.outlier_count(customers) == 0)
    )
    return clipper.outliers(customers, "customer_id")


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap outliers at the IQR fences and count the capped values per customer. No rows are dropped."""
    customers = read_customer_measures(spark, data_dir)
    clipper = OutlierClipper(MEASURES).fit(customers)
    return clipper.transform(
        customers.withColumn("capped_count", clipper.outlier_count(customers))
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical features, employer and branch in sorted order. Null gets the last code."""
    customers = read_customers(spark, data_dir).select("customer_id", *CODE_COLUMNS)
    return (
        LabelEncoder(CODE_COLUMNS)
        .fit(customers)
        .transform(customers)
        .withColumnsRenamed(CODE_COLUMNS)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoding on the customers and return the active indicators for each request."""
    encoder = LabelEncoder(CATEGORIES).fit(read_customers(spark, data_dir))
    return encoder.indicators(read_requests(spark, data_dir, CATEGORIES), "request_id")


def target_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode employer and branch as smoothed churn rates, computed out of fold to avoid target leakage.

    Training rows use rates from the other two folds, and test rows use rates from the full training set.
    Saves the counts and rates to ``encoding``, which ``TargetEncoding.load`` reads to encode unseen rows.
    """
    fold = (
        when(
            col("subset") == TRAIN,
            compute_sampling_hash("customer_id", SEED) % FOLDS + 1,
        )
        .cast("int")
        .alias("fold")
    )
    customers = split_customers(spark, data_dir).select(
        "customer_id", "subset", fold, "churn", "employer", "branch_id"
    )
    train_df, _ = get_train_test_subsets(customers)
    encoding = TargetEncoding.fit(train_df, ["employer", "branch_id"], "churn", FOLDS)
    Workspace(spark, output_dir).publish("encoding", partial(encoding.save, spark))
    encoded_df = encoding.transform(customers, "customer_id", own_fold=col("fold"))
    return encoded_df.drop(*encoding.tables).withColumnRenamed(
        "branch_id_rate", "branch_rate"
    )


def scale_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each measure's mean and population standard deviation on the training set.

    Returns these statistics and writes the standardised training set to ``standardised``.
    """
    train_df = read_training_customers(spark, data_dir)
    scaler = Standardiser(MEASURES).fit(train_df)
    standardised_df = scaler.transform(
        train_df.select("customer_id", "churn", *MEASURES)
    )
    Workspace(spark, output_dir).write("standardised", standardised_df)

    stats_by_measure = {
        name: (
            stats["value_count"],
            stats["centre"],
            stats["spread"],
            stats["spread"] or 1.0,
        )
        for name, stats in scaler.figures.items()
    }
    rows = [
        (name, *stats_by_measure.get(name, (0, None, None, None))) for name in MEASURES
    ]
    return create_local_dataframe(
        spark,
        rows,
        "measure string, value_count bigint, mean double, std double, divisor double",
    )


def scale_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each request's measures using the training set statistics."""
    scaler = Standardiser(MEASURES).fit(read_training_customers(spark, data_dir))
    return scaler.transform(read_requests(spark, data_dir, MEASURES))


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each measure to [0, 1] using its training range. Test values may fall outside [0, 1]."""
    split_df = split_customers(spark, data_dir).select(
        "customer_id", "subset", *MEASURES
    )
    train_df, _ = get_train_test_subsets(split_df)
    return MinMaxScaler(MEASURES).fit(train_df).transform(split_df)


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each measure using its exact median and interquartile range to limit the influence of outliers."""
    customers = read_customer_measures(spark, data_dir)
    return RobustScaler(MEASURES).fit(customers).transform(customers)
