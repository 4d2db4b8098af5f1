"""Tests for fitted preprocessing stages: exact results on small inputs, persistence, and test set leakage."""

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import avg, lit

from holdfast.bank import MEASURES, read_customers
from holdfast.functions.tables import create_local_dataframe
from holdfast.ml.components import PCAEstimator
from holdfast.ml.encoding import LabelEncoder
from holdfast.ml.imputation import MeanImputer, MedianImputer, ModeImputer
from holdfast.ml.outliers import OutlierClipper
from holdfast.ml.persistence import save_pipeline
from holdfast.ml.scaling import (
    ImputingStandardiser,
    RobustScaler,
    MinMaxScaler,
    Standardiser,
)
from holdfast.ml.skew import SkewReducer
from holdfast.ml.target_encoding import TargetEncoding
from holdfast.plans import features, preparation, sampling
from holdfast.problem import Problem
from holdfast.storage.workspace import Workspace
from tests.support import assert_same_rows, column, read_workspace_table, write_tables


def make_single_column_df(spark, values, data_type="double"):
    return create_local_dataframe(spark, enumerate(values), f"id int, x {data_type}")


def test_mean_imputer_fills_integer_column_with_unrounded_mean(spark):
    df = make_single_column_df(spark, [1, 2, None, 2], "int")
    assert column(MeanImputer(["x"]).fit(df).transform(df), "x") == pytest.approx(
        [1, 2, 5 / 3, 2]
    )


def test_standardiser_uses_population_stddev_of_training_data(spark):
    scaler = Standardiser(["x"]).fit(make_single_column_df(spark, [1, 2, 3, 10]))
    assert column(
        scaler.transform(make_single_column_df(spark, [11, float("inf")])), "x"
    ) == [pytest.approx(1.979899), None]


def test_constant_column_scales_to_exactly_zero_despite_rounding_error(spark):
    df = make_single_column_df(spark, [0.1] * 37).repartition(5)
    assert set(column(Standardiser(["x"]).fit(df).transform(df), "x")) == {0}


def test_imputing_standardiser_matches_two_stage_pipeline(spark):
    df = make_single_column_df(spark, [1, None, 4, float("nan"), 10])
    expected_df = (
        Pipeline(stages=[MeanImputer(["x"]), Standardiser(["x"])]).fit(df).transform(df)
    )
    assert_same_rows(
        ImputingStandardiser(["x"]).fit(df).transform(df).toArrow(),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize("inline_limit", [0, 100])
@pytest.mark.parametrize(
    ("data_type", "known", "unseen", "codes"),
    [
        ("string", ["b", "b", "a", "c"], "B", [1, 1, 0, 2]),
        ("int", [10, 2, 1], 5, [2, 1, 0]),
    ],
)
def test_label_encoder_sorts_codes_and_treats_unseen_as_null(
    spark, inline_limit, data_type, known, unseen, codes
):
    encoder = LabelEncoder(["x"], inline_limit).fit(
        make_single_column_df(spark, known, data_type)
    )
    assert column(
        encoder.transform(
            make_single_column_df(spark, [*known, unseen, None], data_type)
        ),
        "x",
    ) == [*codes, 3, 3]


def test_stages_round_trip_through_save_and_load(spark, tmp_path):
    rows = [
        (i, f"firm {i}", [None, "x", "y"][i % 3], i**4 if i % 7 else None, i % 5, 0.1)
        for i in range(40)
    ]
    df = create_local_dataframe(
        spark, rows, "id int, many string, few string, a double, b int, flat double"
    )
    stage_types = [
        MedianImputer,
        SkewReducer,
        OutlierClipper,
        RobustScaler,
        MinMaxScaler,
        Standardiser,
        PCAEstimator,
    ]
    numeric_stages = [stage_type(["a", "b", "flat"]) for stage_type in stage_types]
    model = Pipeline(
        stages=[
            ModeImputer(["few"]),
            LabelEncoder(["many", "few"], inline_limit=10),
            *numeric_stages,
        ]
    ).fit(df)
    save_pipeline(model, str(tmp_path / "pipeline"))
    loaded_model = PipelineModel.load(str(tmp_path / "pipeline"))
    assert_same_rows(
        loaded_model.transform(df).toArrow(), model.transform(df).toArrow(), tolerance=0
    )


def test_label_cannot_be_a_feature():
    with pytest.raises(ValueError, match="cannot be features"):
        Problem("id", "left", categories=(), measures=("age", "left"))


def test_feature_engineering_does_not_leak_test_data(spark, small_dir, tmp_path):
    before_df = features.engineer_features(spark, small_dir, str(tmp_path / "out"))
    model = PipelineModel.load(str(tmp_path / "out" / "preparation" / "v00000001"))
    assert_same_rows(
        model.transform(
            sampling.materialize_split(spark, small_dir, MEASURES)
        ).toArrow(),
        before_df.toArrow(),
    )

    test_ids = set(
        column(before_df.where("subset = 'test'"), "customer_id", "customer_id")
    )
    customers = pq.read_table(f"{small_dir}/bank_customers.parquet").to_pylist()
    perturbed = [
        row | dict.fromkeys(MEASURES, 10**6) if row["customer_id"] in test_ids else row
        for row in customers
    ]
    after_df = features.engineer_features(
        spark, write_tables(tmp_path / "changed", bank_customers=perturbed)
    )
    assert_same_rows(
        after_df.where("subset = 'train'").toArrow(),
        before_df.where("subset = 'train'").toArrow(),
    )


def test_inliers_are_exactly_the_unflagged_customers(spark, awkward_dir, tmp_path):
    outlier_ids = {
        row.customer_id
        for row in preparation.flag_outliers(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    inlier_ids = column(
        read_workspace_table(spark, tmp_path, "inliers"), "customer_id", "customer_id"
    )
    all_ids = pq.read_table(f"{awkward_dir}/bank_customers.parquet")[
        "customer_id"
    ].to_pylist()
    assert outlier_ids
    assert inlier_ids == sorted(set(all_ids) - outlier_ids)


def test_scale_fit_writes_standardised_training_rows(spark, small_dir, tmp_path):
    preparation.scale_fit(spark, small_dir, str(tmp_path))
    salaries = read_workspace_table(spark, tmp_path, "standardised").toPandas().salary
    assert len(salaries) == sampling.read_training_customers(spark, small_dir).count()
    assert (salaries.mean(), salaries.std(ddof=0)) == pytest.approx((0, 1))


def test_saved_target_encoding_treats_unseen_rows_like_test_set(
    spark, small_dir, tmp_path
):
    encoded_df = preparation.target_encode(spark, small_dir, str(tmp_path))
    encoding = TargetEncoding.load(
        spark, Workspace(spark, str(tmp_path)).current("encoding")
    )
    test_df = encoded_df.where("subset = 'test'")
    unseen_df = read_customers(spark, small_dir).join(
        test_df, "customer_id", "left_semi"
    )
    reencoded_df = encoding.transform(
        unseen_df.withColumn("branch_id", lit(-1).cast("bigint")), "customer_id"
    )
    assert column(reencoded_df, "employer_rate", "customer_id") == column(
        test_df, "employer_rate", "customer_id"
    )
    (prior,) = encoded_df.where("subset = 'train'").agg(avg("churn")).first()
    assert column(reencoded_df, "branch_id_rate", "customer_id") == pytest.approx(
        [prior] * test_df.count()
    )
