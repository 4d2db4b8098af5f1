"""A CSV export with headers, stored as a table of lines: line_id (delivery order), file_name and line."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    min_by,
    posexplode,
    struct,
    when,
)

from holdfast.functions.csv import is_blank, is_missing_sql, split_fields, value_sql
from holdfast.functions.literals import quoted
from holdfast.functions.numeric import count_true
from holdfast.operators.reshape import lookup_column_name
from holdfast.storage.workspace import Workspace

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
BLANK, HEADER = "blank", "header"
BAD_SHAPE, BAD_NUMBER, MISSING_ID = REJECTIONS = (
    "bad_shape",
    "bad_number",
    "missing_id",
)


@dataclass(frozen=True)
class CsvExport:
    """The schema of a CSV export: its ordered column names and types, and its key column."""

    types: Mapping[str, str]
    key: str

    def is_header(self, line: Column) -> Column:
        return line.startswith(f"{next(iter(self.types))},")

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add each line's typed fields and its ``verdict``: blank, header, one of ``REJECTIONS``, or accepted."""
        line = col("line")
        value_exprs = [
            f"{value_sql(f'get(_fields, {index})', data_type)} AS {quoted(name)}"
            for index, (name, data_type) in enumerate(self.types.items())
        ]
        non_missing_count_sql = f"array_size(filter(_fields, field -> NOT {is_missing_sql('field')})) AS _written"
        typed_df = lines.withColumn("_fields", split_fields(line)).selectExpr(
            "*", non_missing_count_sql, *value_exprs
        )
        # A non-missing field that parses to null is an invalid number.
        parsed_count = count_true(f"{quoted(name)} IS NOT NULL" for name in self.types)
        verdict = (
            when(is_blank(line), BLANK)
            .when(self.is_header(line), HEADER)
            .when(~array_size("_fields").eqNullSafe(len(self.types)), BAD_SHAPE)
            .when(parsed_count < col("_written"), BAD_NUMBER)
            .when(isnull(self.key), MISSING_ID)
            .otherwise(ACCEPTED)
        )
        # The generator blocks predicate pushdown, which would split the line again for every field.
        return typed_df.select(
            *lines.columns, inline(array(struct(verdict.alias("verdict"), *self.types)))
        )

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return the accepted, typed records with their line_id and file_name."""
        return parsed_df.filter(col("verdict") == ACCEPTED).select(
            *self.types, "line_id", "file_name"
        )

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return the lines to quarantine: line_id, file_name, reason and the raw line."""
        rejected_df = parsed_df.filter(col("verdict").isin(*REJECTIONS))
        return rejected_df.select(
            "line_id", "file_name", col("verdict").alias("reason"), "line"
        )

    def load(self, lines: DataFrame, workspace: Workspace) -> DataFrame:
        """Write the export to ``records`` and return the accepted records with their line_id.

        Typed records go to the partition ``status=accepted``; rejected lines go to ``status=quarantined`` with their
        file name, reason and text. A single write populates both, so the export is parsed once and they stay consistent.
        """
        is_accepted = col("verdict") == ACCEPTED
        parsed_df = self.parse(lines).filter(~col("verdict").isin(BLANK, HEADER))
        records = parsed_df.select(
            "line_id",
            "file_name",
            *self.types,
            when(~is_accepted, col("verdict")).alias("reason"),
            when(~is_accepted, col("line")).alias("line"),
            when(is_accepted, ACCEPTED).otherwise(QUARANTINED).alias("status"),
        )
        return self._typed(workspace.write("records", records, partition_by=["status"]))

    def loaded(self, workspace: Workspace) -> DataFrame:
        """Read the accepted records written by ``load``."""
        return self._typed(self._stored(workspace))

    def quarantine(self, workspace: Workspace) -> DataFrame:
        """Read the rejected lines written by ``load``."""
        rejected_df = self._stored(workspace).filter(col("status") == QUARANTINED)
        return rejected_df.select("line_id", "file_name", "reason", "line")

    def _stored(self, workspace: Workspace) -> DataFrame:
        fields = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.types.items()
        )
        schema = f"line_id bigint, file_name string, {fields}, reason string, line string, status string"
        return workspace.spark.read.schema(schema).parquet(workspace.current("records"))

    def _typed(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(col("status") == ACCEPTED).select(
            "line_id", *self.types
        )

    def audit(self, lines: DataFrame, is_unlabelled: Column) -> DataFrame:
        """Count each file's lines by verdict, and its accepted lines that are unlabelled or duplicate an earlier key."""
        verdict = col("verdict")
        counts = {
            "line_count": F.count("*"),
            "blank_lines": count_if(verdict == BLANK),
            "header_lines": count_if(verdict == HEADER),
            **{name: count_if(verdict == name) for name in (*REJECTIONS, ACCEPTED)},
            "unlabelled": count_if((verdict == ACCEPTED) & is_unlabelled),
        }
        keyed_df = self.parse(lines).withColumn(
            "key", when(verdict == ACCEPTED, col(self.key))
        )
        # A single pass yields one row of counts per file and one row per key, attributed to the key's first file.
        grouped_df = keyed_df.groupingSets(
            [["file_name"], ["key"]], "file_name", "key"
        ).agg(
            min_by("file_name", "line_id").alias("first_file"),
            *[count.alias(name) for name, count in counts.items()],
        )
        totals = {
            name: F.sum(when(isnotnull("file_name"), col(name))) for name in counts
        }
        totals["repeated_ids"] = totals[ACCEPTED] - F.count("key")
        file_totals = grouped_df.groupBy("first_file").agg(
            *[total.alias(name) for name, total in totals.items()]
        )
        return file_totals.withColumnRenamed("first_file", "file_name")


def split_records(
    lines: DataFrame, is_header: Column, separator: str = ","
) -> tuple[list[str], DataFrame]:
    """Return the column names from the first header, and the non-blank data lines split into ``fields``.

    ``fields`` is null if the field count does not match the header.
    """
    line = col("line")
    header = (
        lines.filter(is_header)
        .orderBy("line_id")
        .limit(1)
        .select(split_fields(line, separator))
        .first()
    )
    names = (header and header[0]) or []
    data_lines = lines.filter(~is_header & ~is_blank(line))
    split_df = data_lines.withColumn(
        "fields", explode(array(split_fields(line, separator)))
    )
    return names, split_df.withColumn(
        "fields", when(array_size("fields") == len(names), col("fields"))
    )


def infer_columns(names: list[str], records: DataFrame) -> DataFrame:
    """Run ``infer_types`` on the output of ``split_records``."""
    return infer_types(
        records.select(posexplode("fields").alias("position", "text")), names
    )


def infer_types(fields: DataFrame, names: list[str]) -> DataFrame:
    """Count ``text`` values by type at each ``position`` and infer the narrowest of bigint, double and string."""
    checks = {
        "missing_count": f"text IS NULL OR {is_missing_sql('text')}",
        "integer_count": f"{value_sql('text', 'bigint')} IS NOT NULL",
        "decimal_count": f"{value_sql('text', 'double')} IS NOT NULL",
        "text_count": "true",
    }
    type_index = coalesce(
        *[
            when(expr(condition), index)
            for index, condition in enumerate(checks.values())
        ]
    )
    type_counts = fields.groupBy("position", type_index.alias("kind")).count()
    all_positions = fields.sparkSession.range(0, len(names), 1, 1).select(
        col("id").cast("int").alias("position")
    )
    counts = (
        type_counts.unionByName(all_positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            *[
                F.sum(when(col("kind") == i, col("count")).otherwise(0)).alias(n)
                for i, n in enumerate(checks)
            ]
        )
    )
    inferred_type = (
        when(col("text_count") > 0, "string")
        .when((col("integer_count") > 0) & (col("decimal_count") == 0), "bigint")
        .otherwise("double")
    )
    return counts.select(
        (col("position") + 1).alias("column_position"),
        lookup_column_name(names).alias("column_name"),
        inferred_type.alias("inferred_type"),
        *checks,
    )
