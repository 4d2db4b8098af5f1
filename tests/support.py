"""Test helpers for writing input tables, querying DuckDB and comparing results."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.bank import TABLES
from holdfast.storage.workspace import Workspace

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the given bank table's schema. Missing columns are filled with nulls."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in TABLES[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all bank tables to ``data_dir``. Tables that are not provided are written empty."""
    for table_name in TABLES:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_keys = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys]).to_pylist()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order.

    The non-float, non-nested columns are used as sort keys and must uniquely identify each row.
    """
    assert actual.schema.names == expected.schema.names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        mismatches = [
            name
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ: {actual_row} instead of {expected_row}"


def read_workspace_table(spark, workspace_dir: Path, table_name: str):
    return Workspace(spark, str(workspace_dir)).read(table_name)


def column(df, name: str, order_by: str = "id") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC from pandas Series by brute-force comparison of all positive-negative pairs."""
    margins = scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    return float((margins > 0).mean() + (margins == 0).mean() / 2)
