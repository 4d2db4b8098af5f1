"""Readers for CSV files on any file system that Spark supports."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    when,
)

from holdfast.functions.csv import is_missing_sql, value_sql
from holdfast.functions.literals import quoted
from holdfast.operators.ordering import add_row_numbers
from holdfast.problem import RESERVED_COLUMNS
from holdfast.sources.csv_export import infer_types

_FILE_ORDER_COLUMNS = ("_path", "_split", "_place")


def column_name(heading: str) -> str:
    """Sanitize a header: replace non-alphanumeric characters with ``_``, and append ``_`` if reserved or empty."""
    name = re.sub(r"\W", "_", heading)
    return f"{name}_" if name.lower() in RESERVED_COLUMNS or not name else name


def column_names(headings: Iterable[str]) -> list[str]:
    """Sanitize each header with ``column_name``, appending underscores to resolve name collisions."""
    names: dict[str, str] = {}
    for name in map(column_name, headings):
        while name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())


def read_lines(spark: SparkSession, path: str, first_line_id: int = 1) -> DataFrame:
    """Read the files at ``path`` as a table of lines for ``CsvExport``. File names must sort in delivery order."""
    lines = _with_file_position(
        spark.read.text(path).select(
            col("_metadata.file_name"), col("value").alias("line")
        )
    )
    return _with_row_numbers(lines, "index").select(
        (col("index") + first_line_id).alias("line_id"), "file_name", "line"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    types: Mapping[str, str] | None = None,
    row_id: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files with a header row and infer their schema. Headers are sanitized with ``column_names``.

    Each column not listed in ``types`` gets the narrowest of bigint, double and string that fits all its values, which
    costs one extra scan. Common missing-value markers become null. The read fails on a record with the wrong field
    count, or on text in a column declared as numeric. ``row_id`` names an optional row number column.

    A file with quoted line breaks must be read by a single task. By default a quick scan detects such files, and all
    others are split across tasks. Set ``multiline`` to skip that scan and treat all files, or none, as multiline.
    """
    raw_df = _scan_csv(spark, path, separator, multiline)
    names = raw_df.columns[: -len(_FILE_ORDER_COLUMNS)]
    declared_types = dict(types or {})
    inferred_types = {}
    if untyped_columns := [name for name in names if name not in declared_types]:
        fields = raw_df.select(
            posexplode(array(*untyped_columns)).alias("position", "text")
        )
        inferred_types = dict(
            infer_types(fields, untyped_columns)
            .select("column_name", "inferred_type")
            .collect()
        )

    def cast_column(name: str) -> Column:
        value = expr(value_sql(quoted(name), (declared_types | inferred_types)[name]))
        if name in inferred_types:
            return value
        cast_error = raise_error(f"{path} has text where numbers are expected: {name}")
        return coalesce(value, when(~expr(is_missing_sql(quoted(name))), cast_error))

    records = _with_row_numbers(raw_df, row_id) if row_id else raw_df
    return records.select(
        *filter(None, [row_id]), *[cast_column(name).alias(name) for name in names]
    )


def _scan_csv(
    spark: SparkSession, path: str, separator: str, multiline: bool | None
) -> DataFrame:
    """Read all fields as strings, followed by the ``_FILE_ORDER_COLUMNS``."""

    def read_files(is_multiline: bool, file_filter: Column = lit(True)) -> DataFrame:
        reader = spark.read.options(
            header=True, escape='"', mode="FAILFAST", enforceSchema=False
        )
        raw_df = reader.csv(path, sep=separator, multiLine=is_multiline)
        return _with_file_position(raw_df.filter(file_filter)).toDF(
            *column_names(raw_df.columns), *_FILE_ORDER_COLUMNS
        )

    if multiline is not None:
        return read_files(multiline)
    # Detect multiline files: a line that ends inside a quoted field has an odd number of quotes.
    file = col("_metadata.file_path")
    quote_count = expr("octet_length(value) - octet_length(replace(value, '\"'))")
    paths = [
        name
        for (name,) in spark.read.text(path)
        .filter(quote_count % 2 == 1)
        .select(file)
        .distinct()
        .collect()
    ]
    return (
        read_files(True, file.isin(paths)).union(read_files(False, ~file.isin(paths)))
        if paths
        else read_files(False)
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    positions = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    return df.withColumns(dict(zip(_FILE_ORDER_COLUMNS, positions)))


def _with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Add zero-based row numbers to a file scan, ordered by file path and then by position within the file."""
    numbered_df, _ = add_row_numbers(df, _FILE_ORDER_COLUMNS, name)
    return numbered_df.drop(*_FILE_ORDER_COLUMNS)
