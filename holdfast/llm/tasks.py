"""Helpers for running Arrow UDFs with bounded memory and broadcasting models with a size limit."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 4 * 2**20
MAX_MODEL_BYTES = 256 * 2**20


class _PickledByValue:
    """Cloudpickle wrapper that unpickles as the wrapped object, whose classes need not be importable on executors."""

    def __init__(self, value: Any) -> None:
        self.content = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model, raising ``ValueError`` if its serialised size exceeds ``MAX_MODEL_BYTES``.

    The model's size should depend only on its settings, never on the corpus.
    """
    pickled = _PickledByValue(model)
    if len(pickled.content) > MAX_MODEL_BYTES:
        raise ValueError(
            f"the model takes {len(pickled.content)} bytes; choose settings that stay in {MAX_MODEL_BYTES}"
        )
    return spark.sparkContext.broadcast(pickled)


def readable(text: Column | str) -> Column:
    """Sanitise text for all operators: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` to bound memory use. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop].cast(pa.string())


def map_texts(
    text: Column | str, func: Callable[[pa.Array], Sequence], dtype: pa.DataType
) -> Column:
    """Apply ``func`` to chunks of a text column. It must return one value of type ``dtype`` per text."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [func(chunk) for chunk in iter_chunks(texts)] or [[]]
        arrays = [
            (
                result.cast(dtype)
                if isinstance(result, pa.Array)
                else pa.array(result, dtype)
            )
            for result in results
        ]
        return pa.concat_arrays(arrays)

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return arrow_udf(apply, from_arrow_type(dtype)).asNondeterministic()(readable(text))


def struct_array(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
