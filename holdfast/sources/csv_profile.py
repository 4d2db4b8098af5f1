"""Exploratory profiling of CSV files. No schema, key or label is required."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from holdfast.functions.csv import is_blank, value_sql
from holdfast.functions.tables import create_local_dataframe
from holdfast.operators.profile import column_profile, preview, write_pair_plot
from holdfast.session import run_concurrently
from holdfast.sources.csv_export import infer_columns, split_records
from holdfast.sources.csv_files import column_names, read_lines
from holdfast.storage.scratch import materialize
from holdfast.storage.workspace import Workspace

ALL_ROWS = "all"


def profile_csv(
    path: str,
    workspace: Workspace,
    class_column: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Run ``profile_lines`` on the CSV files at ``path``. Any line equal to the first non-blank line is a header."""
    lines = read_lines(workspace.spark, path)
    header = lines.filter(~is_blank(col("line"))).orderBy("line_id").first()
    return profile_lines(
        lines,
        col("line") == (header.line if header else ""),
        workspace,
        class_column,
        separator,
    )


def profile_lines(
    lines: DataFrame,
    is_header: Column,
    workspace: Workspace,
    class_column: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Infer the schema of a table of CSV lines and return each column's type, counts and statistics.

    Writes the result to ``column_profile``, the typed records to ``records``, the first five to ``preview``, and lines
    with malformed quoting or the wrong field count to ``quarantine``. ``pair_counts`` and ``densities`` cover the
    numeric columns per ``class_label``: each non-null value of ``class_column``, or 'all' if none is given. If the
    header cannot be parsed, no columns are inferred.
    """
    spark = workspace.spark
    headings, split_df = split_records(lines, is_header, separator)
    if class_column is not None and class_column not in headings:
        raise ValueError(f"there is no column {class_column} among {headings}")
    is_valid = col("fields").isNotNull()
    split_df = materialize(split_df.withColumn("line", when(~is_valid, col("line"))))
    column_info = sorted(
        infer_columns(headings, split_df)
        .select("column_position", "column_name", "inferred_type")
        .collect()
    )

    _, _, *names = column_names(["line_id", "class_label", *headings])
    types = {name: column.inferred_type for name, column in zip(names, column_info)}
    value_exprs = [
        expr(value_sql(f"fields[{index}]", types[name])).alias(name)
        for index, name in enumerate(names)
    ]
    records = workspace.write(
        "records", split_df.filter(is_valid).select("line_id", *value_exprs)
    )

    label_column = None if class_column is None else names[headings.index(class_column)]
    numeric_columns = [
        name for name in names if types[name] != "string" and name != label_column
    ]
    labelled_df = records.withColumn(
        "class_label", col(label_column) if label_column else lit(ALL_ROWS)
    )

    def write_column_profile() -> DataFrame:
        schema = (
            "name string, column_position int, column_name string, inferred_type string"
        )
        columns = create_local_dataframe(
            spark, [(name, *column) for name, column in zip(names, column_info)], schema
        )
        stats = column_profile(
            records.select(names) if names else records
        ).withColumnRenamed("column_name", "name")
        return workspace.write(
            "column_profile", columns.join(stats, "name").drop("name")
        )

    profile, *_ = run_concurrently(
        spark,
        [
            write_column_profile,
            lambda: write_pair_plot(
                labelled_df.dropna(subset="class_label"),
                numeric_columns,
                "class_label",
                workspace,
            ),
            lambda: workspace.write("preview", preview(records, "line_id")),
            lambda: workspace.write(
                "quarantine", split_df.filter(~is_valid).drop("fields")
            ),
        ],
    )
    return profile
