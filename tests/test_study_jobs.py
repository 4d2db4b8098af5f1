"""End-to-end tests for training and saving a model from the CSV export, then using it to score and store requests."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.bank import CHURN, read_requests
from holdfast.ml.training import TrainedModel
from holdfast.plans import scoring, scoring_sql, streams, study_sql
from holdfast.storage.workspace import Workspace
from tests.support import query_duckdb, assert_same_rows, write_rows

pytestmark = pytest.mark.slow


def labels(data_dir: str, subset: str):
    prepared_pdf = query_duckdb(study_sql.PREPARE_TRAINING_DATA, data_dir).to_pandas()
    return prepared_pdf[prepared_pdf.subset == subset].churn


@pytest.fixture(scope="module")
def model_dir(spark, usual_dir, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("deployed")))
    scoring.deployed_model(spark, usual_dir, workspace, model_dir=None)
    return workspace.current("model")


@pytest.fixture(scope="module")
def batch_scores(spark, awkward_dir, model_dir):
    passthrough_cols = ["request_id", "customer_id", "requested_at"]
    requests_df = read_requests(
        spark, awkward_dir, [*passthrough_cols[1:], *CHURN.features]
    )
    return (
        TrainedModel.load(model_dir)
        .score(requests_df, passthrough_cols, CHURN.probability)
        .toArrow()
    )


def test_loaded_model_scores_all_requests_and_ranks_inactive_customers_higher(
    spark, usual_dir
):
    requests_df = read_requests(spark, usual_dir, ["days_inactive"])
    scores = (
        scoring.load_and_score(spark, usual_dir)
        .join(requests_df, "request_id", "full")
        .toPandas()
    )
    assert len(scores) == requests_df.count()
    assert scores.churn_probability.between(0, 1).all()
    inactive = scores[scores.days_inactive > 60]
    active = scores[scores.days_inactive < 10]
    assert inactive.churn_probability.mean() > active.churn_probability.mean()


def test_merge_is_idempotent_and_keeps_latest_score_per_customer(
    spark, awkward_dir, model_dir, batch_scores, tmp_path
):
    expected = query_duckdb(scoring_sql.LATEST_REQUESTS, awkward_dir)
    expected = expected.join(
        batch_scores.drop_columns(["customer_id", "requested_at"]), "request_id"
    )
    for _ in range(2):
        assert_same_rows(
            scoring.merge_latest_scores(
                spark, awkward_dir, str(tmp_path), model_dir
            ).toArrow(),
            expected,
        )


def test_streaming_scores_match_batch_scores_after_restart(
    spark, awkward_dir, model_dir, batch_scores, tmp_path
):
    requests = pq.read_table(f"{awkward_dir}/scoring_requests.parquet").to_pylist()
    for name, batch in (("some", requests[::3]), ("all", requests)):
        write_rows(
            tmp_path / "scoring_requests.parquet" / f"{name}.parquet",
            "scoring_requests",
            batch,
        )
        streamed_df = streams.stream_score_requests(
            spark, str(tmp_path), str(tmp_path / "out"), model_dir
        )
    assert_same_rows(streamed_df.toArrow(), batch_scores)


def test_empty_input_produces_no_scores(spark, empty_dir, model_dir):
    assert streams.stream_score_requests(
        spark, empty_dir, model_dir=model_dir
    ).isEmpty()
    assert scoring.merge_latest_scores(spark, empty_dir, model_dir=model_dir).isEmpty()
