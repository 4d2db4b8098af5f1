"""Streaming sinks that update a stored table with exactly-once semantics.

Each sink exposes ``writer``, which can be started with any trigger, and ``read``, which returns the current table.
Progress is stored under ``checkpoint`` in the same workspace, so a recreated query resumes where it stopped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from holdfast.session import run_concurrently
from holdfast.sources.csv_export import CsvExport
from holdfast.sources.keyed_table import KeyedTable
from holdfast.storage.workspace import Workspace


def _create_checkpointed_writer(
    stream: DataFrame, workspace: Workspace
) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", workspace.path("checkpoint"))


class AppendSink:
    """Appends a stream to a Parquet table. Spark's file sink log hides files from uncommitted batches."""

    def __init__(self, stream: DataFrame, workspace: Workspace, name: str) -> None:
        self._reader = workspace.spark.read.schema(stream.schema)
        self._path = workspace.path(name)
        self.writer = (
            _create_checkpointed_writer(stream, workspace)
            .format("parquet")
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        return self._reader.parquet(self._path)


class AggregateSink:
    """Stores a streaming aggregation. Each batch upserts the groups it changed, so retries are idempotent."""

    def __init__(
        self, agg_df: DataFrame, key: Sequence[str], workspace: Workspace, name: str
    ) -> None:
        self._table = KeyedTable(
            workspace, name, self._stamped(agg_df, 0).schema, key, ["batch_id"]
        )
        self.writer = (
            _create_checkpointed_writer(agg_df, workspace)
            .outputMode("update")
            .foreachBatch(self._store)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(self._stamped(batch_df, batch_id))

    @staticmethod
    def _stamped(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


class CsvIngestSink:
    """Upserts valid records from a stream of CSV lines into ``current``, and rejected lines into ``quarantine``.

    The row with the highest line_id is kept for each key, so file order and redelivery do not affect the tables.
    """

    def __init__(
        self, lines: DataFrame, export: CsvExport, workspace: Workspace
    ) -> None:
        parsed_df = export.parse(lines)
        line_key = ["line_id"]
        self._export = export
        self._records = KeyedTable(
            workspace,
            "current",
            export.accepted(parsed_df).schema,
            [export.key],
            line_key,
        )
        self.quarantine = KeyedTable(
            workspace,
            "quarantine",
            export.rejected(parsed_df).schema,
            line_key,
            line_key,
        )
        self.writer = _create_checkpointed_writer(parsed_df, workspace).foreachBatch(
            self._store
        )

    def read(self) -> DataFrame:
        return self._records.read()

    def _store(self, batch_df: DataFrame, _batch_id: int) -> None:
        upserts = [
            lambda: self._records.upsert(self._export.accepted(batch_df)),
            lambda: self.quarantine.upsert(self._export.rejected(batch_df)),
        ]
        batch_df.persist()
        try:
            run_concurrently(batch_df.sparkSession, upserts)
        finally:
            batch_df.unpersist()
