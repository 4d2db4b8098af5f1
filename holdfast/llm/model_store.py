"""Save and load a model's arrays and settings as a single Parquet row on any Spark-supported file system."""

from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession


def save_fields(path: str, **fields: Any) -> None:
    """Write numbers, strings and one-dimensional arrays to a new directory."""
    table = pa.table({name: [value] for name, value in fields.items()})
    SparkSession.active().createDataFrame(table).coalesce(1).write.parquet(path)


def load_fields(path: str) -> dict[str, Any]:
    """Load the fields written by ``save_fields``, returning array fields as NumPy arrays."""
    table = SparkSession.active().read.parquet(path).toArrow()
    return {
        name: column.to_numpy()[0]
        for name, column in zip(table.column_names, table.columns)
    }
