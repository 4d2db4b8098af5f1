"""Compare every job that has a reference SQL query against DuckDB on typical, edge-case and empty tables."""

import importlib.util

import pytest

from holdfast.catalog import JOBS
from holdfast.plans import exploration_sql, statistics, statistics_sql
from tests.support import query_duckdb, assert_same_rows


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir).toArrow(),
        query_duckdb(get_reference_sql(name), data_dir),
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (statistics.chi_square_test, statistics_sql.CHI_SQUARE_STATISTICS),
        (statistics.welch_t_test, statistics_sql.WELCH_STATISTICS),
        (statistics.anova_test, statistics_sql.ANOVA_STATISTICS),
    ],
    ids=["chi_square", "welch", "anova"],
)
def test_hypothesis_test_statistic_matches_reference_sql(spark, data_dir, job, sql):
    result = job(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns(["p_value", "significant"]), query_duckdb(sql, data_dir)
    )
    for row in result.to_pylist():
        assert (row["p_value"] is None) == (row["statistic"] is None)
        assert row["significant"] == (
            None if row["p_value"] is None else row["p_value"] < 0.05
        )


def test_density_is_accurate_in_extreme_tails(spark, usual_dir):
    result = JOBS["class_density"](spark, usual_dir).drop("x").toArrow()
    assert_same_rows(
        result,
        query_duckdb(exploration_sql.CLASS_DENSITY, usual_dir).drop_columns("x"),
        tolerance=0,
    )
