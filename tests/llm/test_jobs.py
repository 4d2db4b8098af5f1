"""End-to-end job tests against reference SQL and held-out labels, and on edge-case, duplicate and empty inputs."""

import hashlib
import re

import pandas as pd
import pytest

from holdfast.llm import __main__ as command_line
from holdfast.llm import jobs, jobs_sql
from tests.llm.corpus import query_duckdb, write_corpus
from tests.losses import simulate_executor_loss, repeated_losses
from tests.support import assert_same_rows, get_query_plan

REFERENCE_SQL = {
    jobs.nearest_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
    jobs.license_findings: jobs_sql.LICENSE_MENTIONS,
    jobs.source_mix: jobs_sql.SOURCE_SIZES,
    jobs.secret_findings: jobs_sql.SECRET_COUNTS,
}
PER_DOCUMENT_JOBS = [
    job for job in jobs.JOBS.values() if job is not jobs.nearest_embeddings
]


def join_ground_truth(result, data_dir: str, table_name: str) -> pd.DataFrame:
    return result.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize("tables", ["usual_dir", "awkward_corpus"])
@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    expected = query_duckdb(REFERENCE_SQL[job], data_dir)
    assert_same_rows(
        job(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("job", jobs.JOBS.values())
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_returns_one_result_per_edge_case_or_duplicate_row(
    spark, awkward_rows, repeated_corpus, job
):
    result = job(spark, repeated_corpus).toPandas()
    assert result.doc_id.value_counts().to_dict() == {
        row[0]: 2 for row in awkward_rows["documents"]
    }
    assert result.doc_id.isna().sum() == 3
    assert (
        result.drop(
            columns=["doc_id", "source", "first_word", "last_word"], errors="ignore"
        )
        .notna()
        .all(axis=None)
    )
    if "score" in result and job is not jobs.language_model_scores:
        assert result.score.between(0, 1).all()


def test_held_out_toxic_documents_are_detected(spark, usual_dir):
    held_out = join_ground_truth(
        jobs.toxicity_scores(spark, usual_dir), usual_dir, "labels"
    ).query("held_out")
    assert held_out.query("toxic == 1").predicted.mean() > 0.7
    assert held_out.query("toxic == 0").predicted.mean() < 0.02


def test_held_out_languages_are_identified(spark, usual_dir):
    held_out = join_ground_truth(
        jobs.document_languages(spark, usual_dir), usual_dir, "documents"
    ).query("held_out")
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.rejected.mean() < 0.02


def test_quality_predictions_match_unseen_labels(spark, usual_dir):
    labelled = join_ground_truth(
        jobs.quality_scores(spark, usual_dir), usual_dir, "labels"
    )
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.95


def test_job_runs_from_command_line(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["license_findings", "--data", small_dir, "--result", str(tmp_path / "found")]
    )
    assert len(pd.read_parquet(tmp_path / "found")) == len(
        pd.read_parquet(f"{small_dir}/documents.parquet")
    )


def test_secret_assignment_span_covers_name_and_value(spark, tmp_path):
    # These are fake test credentials.
    text = f"😀 Token = '{'ab' * 12}' passwd=short"
    (row,) = jobs.secret_findings(
        spark, write_corpus(tmp_path, documents=[(1, text)])
    ).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:35,hex:11:35",
    )
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_secret_scan_plan_has_no_python_operators(spark, small_dir):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        get_query_plan(jobs.secret_findings(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job", [jobs.benchmark_overlap, jobs.license_findings, jobs.document_languages]
)
def test_scan_prunes_columns_and_evaluates_udf_once(spark, small_dir, job):
    plan = get_query_plan(job(spark, small_dir))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]


@pytest.mark.slow
@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.source_mix, jobs.toxicity_scores]
)
def test_executor_loss_does_not_change_result(spark, small_dir, many_slices, job):
    expected = job(spark, small_dir).toArrow()
    with repeated_losses(spark):
        result = job(spark, small_dir)
        simulate_executor_loss(spark)
        assert_same_rows(result.toArrow(), expected)
