"""Helpers for streaming Parquet files from a directory and running queries over all available input."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from holdfast.session import is_local_mode
from holdfast.storage.workspace import Workspace

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3

# Use RocksDB to keep per-event state on executor disks rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream every file in ``input_dir``. By default Spark would skip files over a week older than the newest one."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(input_dir)


def replay_table(
    path: str, schema: str, workspace: Workspace, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, leaving its rows unchanged.

    A directory is streamed in place, and files added to it later are picked up. A single-file table is first split
    into smaller files under ``landing``.
    """
    spark = workspace.spark
    source_df = spark.read.schema(schema).parquet(path)
    if not Workspace(spark, path).is_folder():
        workspace.bind_to(source_df)
        writer = source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / num_batches)
        )
        workspace.once("landing", lambda: workspace.publish("landing", writer.parquet))
        path = workspace.current("landing")
        source_df = spark.read.schema(schema).parquet(path)
    files_per_batch = min(
        FILES_PER_BATCH, max(1, math.ceil(len(source_df.inputFiles()) / num_batches))
    )
    return read_file_stream(spark, path, schema, files_per_batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``. State never expires, so duplicates are dropped however late they arrive."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    # Streaming deduplication has no map-side step. Deduplicate each Arrow batch first so a hot key can't overload a task.
    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the RocksDB state store, without overriding explicit session settings."""
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Spark never coalesces a stateful query's partitions, and each of the default 200 opens a state store.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        return writer.start()
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the query's checkpoint, then stop."""
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()
